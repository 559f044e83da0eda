"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each set if it is set in more than half of the
hashes of a text's word runs. Documents are linked when their fingerprints
differ in at most two bits, and grouped by reachability over links.

Only distinct fingerprints are compared, so a group of copies counts once.
A fingerprint is cut into three segments. Of two differing bits, some segment
has none, and the segment after it at most one. That one error is absorbed by
the Golay code: the second segment is replaced by the number of its nearest
codeword on one side, and by the numbers of all codewords within four bits on
the other, up to six keys. Pairs that share the exact segment and a codeword
are then verified. No linked pair is missed.

Texts are lower-cased (A-Z), words are separated by ASCII white space, and a
text shorter than a word run is one run. Null and empty texts have the
fingerprint 0 and are linked like any others.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.columns import free_name
from tradelens.llm.components import connected_components
from tradelens.llm.golay import Decoder
from tradelens.plans.lineage import cut_lineage

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
HASH_SEED = 42


def fingerprint(text: str | None, run: int) -> int:
    """The fingerprint of one text, as an unsigned number."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(run))) if len(words) >= run else [words]
    hashes = list(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), map(b" ".join, runs)))
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1)
    common = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(common).view("<u8")[0])


def fingerprints(texts: Column, run: int = 3) -> Column:
    """The fingerprint of each text, as a signed 64-bit number."""

    def hashed(column: pa.Array) -> pa.Array:
        values = [fingerprint(text, run) for text in column.to_pylist()]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return F.arrow_udf(hashed, "bigint")(texts)


def _keys(fingerprints: Column, probe: bool) -> Column:
    """The keys under which a fingerprint is stored, or all those to look under."""

    def keyed(column: pa.Array) -> pa.Array:
        decoder = Decoder()
        values = column.to_numpy(zero_copy_only=False).view(np.uint64)
        parts = [
            (values >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1)
            for first, width in SEGMENTS
        ]
        keys = []
        for k, exact in enumerate(parts):
            following = parts[(k + 1) % len(parts)]
            near = decoder.within_four(following) if probe else decoder.nearest(following)[:, None]
            key = ((k << 22 | exact)[:, None] << 12) | near
            keys.append(np.where(near < 0, -1, key))
        table = np.column_stack(keys)
        used = table >= 0
        ends = np.concatenate([[0], np.cumsum(used.sum(axis=1))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(table[used]))

    return F.arrow_udf(keyed, "array<bigint>")(fingerprints)


def near_pairs(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs a < b of fingerprints at most ``max_distance`` (0 to 2) bits apart.

    ``distinct`` has each fingerprint once, in its first column.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    value = F.col(distinct.columns[0])
    stored = distinct.select(value.alias("a"), F.explode(_keys(value, False)).alias("key"))
    probes = distinct.select(value.alias("b"), F.explode(_keys(value, True)).alias("key"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (
        stored.join(probes, "key").where((F.col("a") < F.col("b")) & (apart <= max_distance))
        .select("a", "b").distinct()
    )


def _with_roots(distinct: DataFrame, max_distance: int) -> DataFrame:
    """(fingerprint, first, root): distinct fingerprints with the root of their group."""
    roots = connected_components(near_pairs(distinct.select("fingerprint"), max_distance))
    return distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", run: int = 3, max_distance: int = 2
) -> DataFrame:
    """Each document's key, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest key in its group, its own included.
    Repeated rows are in the same group.
    """
    hashed = cut_lineage(docs.select(key, fingerprints(F.col(text), run).alias("fingerprint")))
    distinct = cut_lineage(hashed.groupBy("fingerprint").agg(F.min(key).alias("first")))
    rooted = _with_roots(distinct, max_distance)
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = rooted.join(groups, "root").select("fingerprint", "component_id")
    return hashed.join(members, "fingerprint").select(key, "fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", run: int = 3, max_distance: int = 2
) -> DataFrame:
    """``docs`` with the document of the smallest key of each group, once.

    A document without a key is kept only if its group has no key at all.
    Documents are told apart by key and text, so neither missing nor repeated
    keys make different texts one.
    """
    hashed = cut_lineage(
        docs.select(
            F.struct(
                F.col(key).isNull().alias("keyless"), F.col(key).alias("key"),
                F.xxhash64(text).alias("text_hash"),
            ).alias("document"),
            fingerprints(F.col(text), run).alias("fingerprint"),
        )
    )
    distinct = cut_lineage(hashed.groupBy("fingerprint").agg(F.min("document").alias("first")))
    first = _with_roots(distinct, max_distance).groupBy("root").agg(F.min("first").alias("first"))
    kept_key, kept_hash = free_name(docs, "kept_key"), free_name(docs, "kept_hash")
    kept = first.select(F.col("first.key").alias(kept_key), F.col("first.text_hash").alias(kept_hash))
    same = docs[key].eqNullSafe(F.col(kept_key)) & (F.xxhash64(docs[text]) == F.col(kept_hash))
    return docs.join(kept, same).dropDuplicates([kept_key, kept_hash]).drop(kept_key, kept_hash)
