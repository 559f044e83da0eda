"""A manifest of a dataset's rows as a tree of digests, with a proof for each row.

Every row has a digest. Rows of one group, such as a language, are put in order
and their digests joined two by two until one is left, the group's root. The
groups' roots are joined in the same way into the root of the dataset, which
changes with any row. A row's proof lists the digests beside its path to the
root: whoever knows the root can check a row without seeing the others.

The tree is kept as a table. Each node carries the interval of row ranks that it
covers, so a node's ancestors are those whose intervals contain its own. Within
a level, nodes of equal size divide the ranks into buckets, and a row meets its
ancestor in the bucket of its rank. Taking the row's side away from the
ancestor's interval leaves the sibling that belongs into the proof.

Ten levels at a time make a band. Rows are joined with the nodes of the lowest
band only, a band's top nodes with those of the next, and proofs are put
together from their parts. So no node is joined with more than 1024 others,
and a block of that size is all that a task holds at once.

A null value counts as such in a row's digest. Null groups and keys come first.
Rows with the same key are ordered by their digests, and equal rows get a leaf
each. An empty table has no root.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.plans.lineage import cut_lineage
from tradelens.plans.reports import number_in_order

LEVELS = 10

NODES = (
    "tree bigint, size bigint, level int, low bigint, high bigint, "
    "left binary, right binary, digest binary"
)


def row_digest(*columns: Column) -> Column:
    """The SHA-256 digest of a row: each value with its length in bytes, or a dash for null."""
    values = [column.cast("string") for column in columns]
    parts = [
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")) for value in values
    ]
    return F.sha2(F.concat(*parts), 256)


def _height(size: str = "size") -> Column:
    """Levels above the leaves of a tree."""
    return F.when(F.col(size) > 1, F.length(F.bin(F.col(size) - 1))).otherwise(0).cast("int")


def _nodes_above(level: int):
    """Builds the nodes above blocks of neighbouring ones, up to ``LEVELS`` or the tree's root."""

    def build(size: int, height: int, at: int, digests: list[bytes]) -> list[dict]:
        nodes = []
        for upper in range(level + 1, min(level + LEVELS, height) + 1):
            joined = []
            for k in range(0, len(digests), 2):
                left, *right = digests[k : k + 2]
                digest = hashlib.sha256("".join(d.hex() for d in (left, *right)).encode()).digest()
                low = at + (k // 2 << upper)
                nodes.append(
                    {
                        "level": upper, "low": low, "high": min(low + (1 << upper), size),
                        "left": left, "right": right[0] if right else None, "digest": digest,
                    }
                )
                joined.append(digest)
            digests = joined
        return nodes

    kind = pa.list_(
        pa.struct(
            [
                ("level", pa.int32()), ("low", pa.int64()), ("high", pa.int64()),
                ("left", pa.binary()), ("right", pa.binary()), ("digest", pa.binary()),
            ]
        )
    )

    def built(*columns: pa.Array) -> pa.Array:
        return pa.array(map(build, *(column.to_pylist() for column in columns)), kind)

    return F.arrow_udf(
        built,
        "array<struct<level: int, low: bigint, high: bigint, left: binary, right: binary, digest: binary>>",
    )


def _grow(leaves: DataFrame, path: str) -> None:
    """Write all nodes above the leaves (tree, size, rank, digest) to a folder per band."""
    spark = leaves.sparkSession
    tallest = leaves.agg(F.max(_height())).first()[0] or 0
    members = leaves
    for band in range(max(1, -(-tallest // LEVELS))):
        level = band * LEVELS
        blocks = (
            members.where(_height() > level)
            .groupBy("tree", "size", F.shiftright("rank", level + LEVELS).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("rank", "digest"))).alias("nodes"))
        )
        above = _nodes_above(level)(
            F.col("size"), _height(), F.shiftleft("block", level + LEVELS), F.col("nodes.digest")
        )
        nodes = blocks.select("tree", "size", F.explode(above).alias("node"))
        nodes.select("tree", "size", "node.*").write.mode("errorifexists").parquet(f"{path}/band={band}")
        members = _tops(_band(spark, path, band), level + LEVELS)


def _band(spark: SparkSession, path: str, band: int) -> DataFrame:
    return spark.read.schema(NODES).parquet(f"{path}/band={band}")


def _tops(nodes: DataFrame, level: int) -> DataFrame:
    """A band's uppermost nodes, as members of the next band."""
    return nodes.where(F.col("level") == level).select("tree", "size", F.col("low").alias("rank"), "digest")


def _roots(leaves: DataFrame, path: str) -> DataFrame:
    """(tree, digest) of each tree's root."""
    nodes = leaves.sparkSession.read.schema(f"{NODES}, band int").parquet(path)
    return (
        leaves.where("size = 1").select("tree", "digest")
        .unionByName(nodes.where(F.col("level") == _height()).select("tree", "digest"))
    )


def _proofs(leaves: DataFrame, path: str) -> DataFrame:
    """(tree, rank, proof) of all leaves in trees of more than one.

    A proof has a step per level from the leaf up, each with the sibling's
    digest on the left or right, or neither. Digests stay binary until they
    are read, which halves what the joins move.
    """
    spark = leaves.sparkSession
    tallest = leaves.agg(F.max(_height())).first()[0] or 0
    above = None
    for band in reversed(range(max(1, -(-tallest // LEVELS)))):
        level = band * LEVELS
        members = _tops(_band(spark, path, band - 1), level) if band else leaves
        levels = F.sequence(F.lit(level + 1), F.least(F.lit(level + LEVELS), _height()))
        below = (
            members.where(_height() > level)
            .select("tree", "rank", F.explode(levels).alias("level"))
            .withColumn("bucket", F.expr("shiftright(rank, level)"))
        )
        nodes = _band(spark, path, band).withColumn("bucket", F.expr("shiftright(low, level)"))
        contained = (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
        # The sibling covers what the ancestor's interval holds beside the row's half.
        in_left = F.col("rank") < F.col("low") + F.expr("shiftleft(1L, level - 1)")
        step = F.struct(
            "level", F.when(~in_left, F.col("left")).alias("left"), F.when(in_left, F.col("right")).alias("right")
        )
        found = (
            below.join(nodes, ["tree", "level", "bucket"]).where(contained)
            .groupBy("tree", "rank").agg(F.sort_array(F.collect_list(step)).alias("proof"))
        )
        if above is not None:
            up = above.select(
                F.col("tree"), F.shiftright("rank", level + LEVELS).alias("block"),
                F.col("proof").alias("rest"),
            )
            found = (
                found.withColumn("block", F.shiftright("rank", level + LEVELS))
                .join(up, ["tree", "block"], "left")
                .select("tree", "rank", F.concat("proof", F.coalesce("rest", F.array())).alias("proof"))
            )
        above = found
    return above


def write_manifest(
    docs: DataFrame, path: str, columns: list[str], key: str = "doc_id", group: str = "lang",
    keep: Column | None = None,
) -> None:
    """Write the manifest of ``docs`` under ``path``, which must be new.

    A row's digest covers ``columns``. Rows are ordered by ``key`` within their
    ``group``. ``keep`` is stored with each row and returned with its proof.
    """
    leaves = cut_lineage(
        docs.select(
            docs[group].alias("group"), docs[key].alias("key"),
            F.unhex(row_digest(*(docs[c] for c in columns))).alias("digest"),
            (F.lit(None).cast("string") if keep is None else keep).alias("kept"),
        )
    )
    numbered = number_in_order(leaves, ["group", "key", "digest"], "number")
    # A tree is known by the number of its first leaf.
    trees = numbered.groupBy(F.col("group").alias("name")).agg(
        F.min("number").alias("tree"), F.count("*").alias("size")
    )
    numbered.join(trees, F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", "size", (F.col("number") - F.col("tree")).alias("rank"), "group", "key", "digest", "kept"
    ).write.mode("errorifexists").parquet(f"{path}/rows")
    rows = docs.sparkSession.read.parquet(f"{path}/rows")
    _grow(rows, f"{path}/nodes")
    # Trees are numbered in the order of their groups.
    roots = number_in_order(_roots(rows, f"{path}/nodes"), ["tree"], "number")
    size = roots.agg(F.count("*").alias("size"))
    roots.join(F.broadcast(size)).select(
        F.lit(0).cast("bigint").alias("tree"), "size", (F.col("number") - 1).alias("rank"),
        F.col("tree").alias("group_tree"), "digest",
    ).write.mode("errorifexists").parquet(f"{path}/groups")
    _grow(docs.sparkSession.read.parquet(f"{path}/groups"), f"{path}/group-nodes")


def read_proofs(spark: SparkSession, path: str) -> DataFrame:
    """Each row of a manifest with its proof.

    Columns: group, key, kept, leaf (the row's digest), subroot (its group's
    root), root (the dataset's) and proof.
    """
    rows, groups = (spark.read.parquet(f"{path}/{name}") for name in ("rows", "groups"))
    root = _roots(groups, f"{path}/group-nodes").select(F.col("digest").alias("root"))
    upper = (
        groups.join(_proofs(groups, f"{path}/group-nodes"), ["tree", "rank"], "left")
        .join(F.broadcast(root))
        .select(F.col("group_tree").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("upper"))
    )
    proofs = _proofs(rows, f"{path}/nodes")
    return rows.join(proofs, ["tree", "rank"], "left").join(upper, "tree").select(
        "group", "key", "kept", _text(F.col("digest")).alias("leaf"),
        _text(F.col("subroot")).alias("subroot"), _text(F.col("root")).alias("root"),
        F.transform(
            F.concat(F.coalesce("proof", F.array()), F.coalesce("upper", F.array())),
            lambda step: F.struct(
                step["level"].alias("level"), _text(step["left"]).alias("left"), _text(step["right"]).alias("right")
            ),
        ).alias("proof"),
    )


def _text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def fold(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""

    def joined(inner, step):
        sides = F.coalesce(step["left"], F.lit("")), F.coalesce(step["right"], F.lit(""))
        return F.sha2(F.concat(sides[0], inner, sides[1]), 256)

    return F.aggregate(proof, digest, joined)


def proof_digest(proof: Column) -> Column:
    """One digest over all siblings of a proof, from the row up."""
    siblings = F.transform(proof, lambda step: F.coalesce(step["left"], step["right"], F.lit("")))
    return F.sha2(F.array_join(siblings, ""), 256)
