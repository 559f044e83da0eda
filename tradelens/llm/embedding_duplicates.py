"""Near-duplicate vectors: links between all pairs of a given cosine, and their groups.

Equal vectors are compared once and count as often as they occur. The distinct
ones are packed into tiles and written once; each task then reads some tiles and
compares every pair of them, so vectors aren't copied for their comparisons and
the room on disk grows with the table, not with the pairs.

A pair of tiles is compared by one product in single precision. Only cosines so
close to the threshold that rounding may decide are worked out again in double
precision. Pairs are never listed: a task adds up the links of each vector and
keeps one link per vector that joins it to its group, so a large group of near
copies gives few rows.

The work is one pass over all pairs of distinct vectors. Vectors that are null,
empty or zero, or hold a null or a number that isn't finite, have no links. Only
vectors of equal dimension are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.components import connected_components
from tradelens.llm.nearest import usable
from tradelens.plans.lineage import cut_lineage

VECTORS_PER_TILE = 1024
# Pairs whose cosines are worked out in double precision at a time.
_STEP = 65_536
_DIGEST = ["digest_a", "digest_b"]


def directions(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors of the same directions."""
    # Scaled first, so that squares neither overflow nor vanish.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def linked_pairs(mine: np.ndarray, theirs: np.ndarray, threshold: float, step: int = _STEP):
    """Rows of two sets of unit vectors whose cosine is at least ``threshold``."""
    cosines = mine.astype(np.float32) @ theirs.astype(np.float32).T
    rounding = (mine.shape[1] + 8) * 2.0**-23
    if not cosines.max() >= threshold - rounding:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows, columns = np.nonzero(cosines >= threshold - rounding)
    linked = cosines[rows, columns] >= threshold + rounding
    unsure = np.flatnonzero(~linked)
    for at in range(0, len(unsure), step):
        some = unsure[at : at + step]
        linked[some] = np.einsum("ij,ij->i", mine[rows[some]], theirs[columns[some]]) >= threshold
    return rows[linked], columns[linked]


class _Links:
    """The links that a task has found: how many each vector has, and their groups."""

    def __init__(self):
        self.starts: dict[int, int] = {}  # by a tile's first node
        self.nodes = self.links = self.above = np.zeros(0, np.int64)

    def start(self, nodes: np.ndarray) -> int:
        """The place of a tile's first node."""
        if nodes[0] not in self.starts:
            self.starts[nodes[0]] = end = len(self.nodes)
            self.nodes = np.concatenate([self.nodes, nodes])
            self.links = np.concatenate([self.links, np.zeros(len(nodes), np.int64)])
            self.above = np.concatenate([self.above, np.arange(end, end + len(nodes))])
        return self.starts[nodes[0]]

    def first(self, places: np.ndarray) -> np.ndarray:
        """The first place of each one's group."""
        found = self.above[places]
        while not np.array_equal(higher := self.above[found], found):
            found = higher
        self.above[places] = found
        return found

    def add(self, places: np.ndarray, others: np.ndarray, copies: np.ndarray, their_copies: np.ndarray):
        """Count links between places and others, which occur so often, and unite their groups."""
        np.add.at(self.links, places, their_copies)
        np.add.at(self.links, others, copies)
        while True:
            a, b = self.first(places), self.first(others)
            apart = a != b
            if not apart.any():
                return
            places, others = a[apart], b[apart]
            np.minimum.at(self.above, np.maximum(places, others), np.minimum(places, others))


def _list(column: pa.Array, row: int) -> np.ndarray:
    return column[row].values.to_numpy()


def pack_tiles(distinct: DataFrame) -> DataFrame:
    """Rows with a node and a vector, and any other columns, in tiles of equal dimension.

    A tile has its vectors as one matrix of doubles or, if they were floats, of
    floats, and all other columns as lists.
    """
    kind, size = _kind(distinct), VECTORS_PER_TILE
    others = [field for field in distinct.schema if field.name != "vector"]

    def packed(batches):
        for batch in batches:
            vectors = batch.column(len(others))
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            for dimensions in np.unique(lengths):
                same = pa.array(np.flatnonzero(lengths == dimensions))
                for at in range(0, len(same), size):
                    rows = batch.take(same[at : at + size])
                    bounds = pa.array([0, len(rows)], pa.int32())
                    lists = [pa.ListArray.from_arrays(bounds, column) for column in rows.columns[:-1]]
                    matrix = rows.column(len(others)).flatten().to_numpy(zero_copy_only=False).astype(kind)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([dimensions], pa.int32()), pa.array([matrix.tobytes()]), *lists],
                        ["dimensions", "matrix", *(field.name for field in others)],
                    )

    lists = ", ".join(f"{field.name} array<{field.dataType.simpleString()}>" for field in others)
    return distinct.select(*(field.name for field in others), "vector").mapInArrow(
        packed, f"dimensions int, matrix binary, {lists}"
    )


def _kind(rows: DataFrame) -> type:
    """The type of the numbers of a tile's matrix."""
    return np.float32 if rows.schema["vector"].dataType.elementType.typeName() == "float" else np.float64


def near_links(tiles: DataFrame, kind: type, threshold: float) -> DataFrame:
    """(a, b, links): partial numbers of links of each node a, and nodes b of the same group.

    ``tiles`` are packed from distinct vectors with columns node and copies. A
    link counts as often as the other vector occurs.
    """
    step = _STEP

    def compared(batches):
        found, left, mine = _Links(), None, None
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))

            def units(side, row):
                matrix = np.frombuffer(columns[f"{side}_matrix"][row].as_buffer(), kind)
                return directions(matrix.reshape(-1, columns["dimensions"][row].as_py()).astype(np.float64))

            for row in range(len(batch)):
                nodes, others = _list(columns["a_node"], row), _list(columns["b_node"], row)
                if left != nodes[0]:
                    left, mine = nodes[0], units("a", row)
                same = nodes[0] == others[0]
                rows, theirs = linked_pairs(mine, mine if same else units("b", row), threshold, step)
                if same:
                    rows, theirs = rows[rows < theirs], theirs[rows < theirs]
                if len(rows):
                    found.add(
                        found.start(nodes) + rows, found.start(others) + theirs,
                        _list(columns["a_copies"], row)[rows], _list(columns["b_copies"], row)[theirs],
                    )
        linked = np.flatnonzero(found.links)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (found.nodes[linked], found.nodes[found.first(linked)], found.links[linked])],
            ["a", "b", "links"],
        )

    def side(name: str) -> DataFrame:
        return tiles.select(
            "dimensions", *(F.col(c).alias(f"{name}_{c}") for c in ("node", "copies", "matrix"))
        )

    # Each task reads two parts of the tiles as they are stored; nothing is shuffled.
    pairs = side("a").join(
        side("b").withColumnRenamed("dimensions", "_dimensions").hint("shuffle_replicate_nl"),
        (F.col("dimensions") == F.col("_dimensions")) & (F.col("a_node")[0] <= F.col("b_node")[0]),
    ).drop("_dimensions")
    return pairs.mapInArrow(compared, "a bigint, b bigint, links bigint")


def _digest(vector: Column) -> list[Column]:
    """Two 64-bit hashes that together stand for a vector, null without one."""
    return [F.when(vector.isNotNull(), F.xxhash64(F.lit(k), vector)).alias(name) for k, name in enumerate(_DIGEST)]


def embedding_groups(
    vectors: DataFrame, threshold: float = 0.95, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Each vector's key, ``n_links`` and ``component_id``.

    ``n_links`` counts the other rows whose cosine with it is at least
    ``threshold``, equal vectors included; ``component_id`` is the smallest key
    that links lead to, its own included.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vectors = vectors.select(
        F.col(key).alias("key"), F.when(usable(F.col(vector)), F.col(vector)).alias("vector")
    )
    distinct = (
        vectors.where("vector IS NOT NULL").groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("key").alias("first"))
        .select(F.monotonically_increasing_id().alias("node"), "copies", "first", *_digest(F.col("vector")), "vector")
    )
    tiles = cut_lineage(pack_tiles(distinct))
    links = cut_lineage(near_links(tiles, _kind(distinct), threshold))
    roots = connected_components(links)
    # From here on, a digest stands for each vector.
    nodes = tiles.select(F.inline(F.arrays_zip("node", "copies", "first", *_DIGEST)))
    grouped = cut_lineage(
        nodes.join(links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
        .join(roots, "node", "left")
        .select(
            *_DIGEST, "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "node").alias("root"),
        )
    )
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    members = grouped.join(least, "root").select(*_DIGEST, "n_links", "component_id")
    return vectors.select("key", *_digest(F.col("vector"))).join(members, _DIGEST, "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"),
    )
