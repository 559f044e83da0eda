"""Nearest neighbours by inner product, searched through one-bit codes.

All vectors are turned by the same random rotation and reduced to the signs of
their coordinates, one bit each, with two correcting numbers: the vector's
length, and how well the signs align with it. From these, inner products with
a query are estimated without bias, and a bound on the error is known. Only
vectors whose upper bound reaches the best found so far are compared exactly.

Vectors that are null, zero, or hold a null or a number that isn't finite
are left out, and so are those without an id. Rows that share an id count once,
with the first of their vectors in order. Only vectors of equal dimension are
compared. Of vectors with equal scores, those with smaller ids come first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.plans.lineage import cut_lineage

# Standard deviations by which a vector's estimate may be too low.
CERTAINTY = 2.0
# A task compares so many queries with so many vectors.
QUERIES_PER_TILE = 4096
VECTORS_PER_TILE = 16_384
# Queries whose estimates are held in memory at once.
_STEP = 256


def usable(vector: Column) -> Column:
    """Whether a vector has a direction."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix, the same for every task and run."""
    normal = np.random.default_rng(dimensions).normal(size=(dimensions, dimensions))
    return np.linalg.qr(normal)[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, length and alignment of each vector."""
    turned = vectors @ rotation(vectors.shape[1])
    lengths = np.linalg.norm(vectors, axis=1)
    alignment = np.abs(turned).sum(axis=1) / (lengths * np.sqrt(vectors.shape[1]))
    return np.packbits(turned > 0, axis=1), lengths, np.minimum(alignment, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def build_index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The codes of all usable vectors: id, dimensions, code, length, alignment, vector."""

    def coded(batches):
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                values = _matrix(rows.column(1)).astype(np.float64)
                codes, lengths, alignment = encode(values)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0), pa.array(np.full(len(values), size, np.int32)),
                        pa.array([code.tobytes() for code in codes], pa.binary()),
                        pa.array(lengths), pa.array(alignment), rows.column(1),
                    ],
                    ["id", "dimensions", "code", "length", "alignment", "vector"],
                )

    kinds = [vectors.schema[name].dataType.simpleString() for name in (key, vector)]
    rows = vectors.where(F.col(key).isNotNull() & usable(F.col(vector)))
    return cut_lineage(
        rows.groupBy(key).agg(F.min(vector).alias(vector)).mapInArrow(
            coded,
            f"id {kinds[0]}, dimensions int, code binary, length double, alignment double, "
            f"vector {kinds[1]}",
        )
    )


class _Search:
    """The best neighbours so far of the queries of one tile."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, count: int):
        self.ids, self.queries, self.count = ids, queries, count
        self.turned = (queries @ rotation(queries.shape[1])).astype(np.float32)
        self.lengths = np.linalg.norm(queries, axis=1).astype(np.float32)
        # Rows of (query's place, neighbour's id, score), best first per query.
        self.found = [(np.zeros(0, np.int64), ids[:0], np.zeros(0))] * (-(-len(ids) // _STEP))

    def compare(self, ids, vectors, codes, lengths, alignment):
        """Take in more vectors."""
        dimensions = self.queries.shape[1]
        signs = np.unpackbits(codes, axis=1, count=dimensions).astype(np.float32) * 2 - 1
        scale = (lengths / (alignment * np.sqrt(dimensions))).astype(np.float32)
        spread = lengths * np.sqrt(1 - alignment**2) / alignment
        margin = (CERTAINTY * spread / np.sqrt(max(dimensions - 1, 1))).astype(np.float32)
        longest = lengths.max(initial=0)
        for step, at in enumerate(range(0, len(self.ids), _STEP)):
            part = slice(at, at + _STEP)
            estimate = self.turned[part] @ signs.T * scale
            error = self.lengths[part, None] * margin
            least = self._least(step, part, ids, vectors, estimate - error)
            query, other = self._best(part, vectors, longest, estimate + error >= least[:, None])
            query, other = (side[self.ids[at + query] != ids[other]] for side in (query, other))
            score = self._scores(at + query, other, vectors)
            reached = score >= least[query]
            self._keep(step, query[reached], ids[other[reached]], score[reached])

    def _best(self, part, vectors, longest, possible):
        """Pairs of queries and possible neighbours, without those that enough others surpass."""
        some = np.flatnonzero(possible.any(axis=0))
        possible = possible[:, some]
        if len(some) > self.count:
            # Many vectors are still possible for some query, and one matrix product
            # compares them sooner than pair by pair.
            score = self.queries[part] @ vectors[some].T
            score[~possible] = -np.inf
            # One more than wanted, as the query itself may be among them.
            place = len(some) - self.count - 1
            least = np.partition(score, place, axis=1)[:, place]
            # Room for the rounding of both scores, which are added up in another order.
            room = 2 * vectors.shape[1] * np.finfo(float).eps * self.lengths[part] * longest
            possible &= ~(score < (least - room)[:, None])
        query, other = np.nonzero(possible)
        return query, some[other]

    def _scores(self, query, other, vectors):
        """Exact inner products of queries and vectors, place by place."""
        # Added up in the order of dimensions, so equal vectors score equally.
        score = np.zeros(np.broadcast(query, other).shape)
        for mine, theirs in zip(self.queries.T, vectors.T):
            score += mine[query] * theirs[other]
        return score

    def _least(self, step, part, ids, vectors, lower):
        """A score that enough vectors reach, for each query."""
        query, _, score = self.found[step]
        least = np.full(len(lower), -np.inf)
        full = np.bincount(query, minlength=len(lower)) == self.count
        worst = np.full(len(lower), np.inf)
        np.minimum.at(worst, query, score)
        least[full] = worst[full]
        if len(ids) > self.count:
            # The likeliest neighbours are compared first. There is one more
            # than wanted, as the query itself may be among them.
            likely = np.argpartition(-lower, self.count, axis=1)[:, : self.count + 1]
            places = np.arange(len(self.ids))[part, None]
            scores = self._scores(places, likely, vectors)
            scores[self.ids[places] == ids[likely]] = np.inf
            least = np.maximum(least, scores.min(axis=1))
        # Room for the rounding of the estimates.
        return least - 1e-5 * np.abs(np.where(np.isfinite(least), least, 0))

    def _keep(self, step, *fresh):
        query, ids, score = (np.concatenate(c) for c in zip(self.found[step], fresh))
        order = np.lexsort([ids, -score, query])
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < self.count
        self.found[step] = (query[best], ids[order][best], score[order][best])

    def batch(self) -> pa.RecordBatch:
        mine = np.concatenate([f[0] + k * _STEP for k, f in enumerate(self.found)])
        theirs, scores = (np.concatenate([f[k] for f in self.found]) for k in (1, 2))
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[mine]), pa.array(theirs), pa.array(scores)],
            ["query_id", "id", "score"],
        )


def nearest_neighbours(index: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """The ``count`` nearest others of each row of the index that ``is_query`` selects.

    Returns query_id, rank (from 1), id and score. Queries and vectors are
    dealt out in tiles that a task holds in part only: its queries stay in
    memory while its vectors stream past.
    """
    queries = index.where(is_query)
    across = max(1, -(-queries.count() // QUERIES_PER_TILE))
    down = max(1, -(-index.count() // VECTORS_PER_TILE))

    def group(groups, seed):
        return F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(groups)).cast("int")

    def every(groups):
        return F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))

    rows = [F.col(c) for c in ("dimensions", "id", "code", "length", "alignment", "vector")]
    tiles = (
        queries.select(group(across, 1).alias("across"), every(down).alias("down"), F.lit(0).alias("kind"), *rows)
        .unionByName(
            index.select(every(across).alias("across"), group(down, 2).alias("down"), F.lit(1).alias("kind"), *rows)
        )
        .repartition("dimensions", "across", "down")
        .sortWithinPartitions("dimensions", "across", "down", "kind")
    )

    def searched(batches):
        tile, search, asked = None, None, []
        for batch in batches:
            heads = np.column_stack(
                [batch.column(k).to_numpy(zero_copy_only=False) for k in range(4)]
            )
            changes = np.flatnonzero(np.any(heads[1:] != heads[:-1], axis=1)) + 1
            for start, end in zip([0, *changes], [*changes, len(heads)]):
                rows, (*this, kind) = batch.slice(start, end - start), heads[start].tolist()
                if this != tile:
                    if search:
                        yield search.batch()
                    tile, search, asked = this, None, []
                ids = rows.column(4).to_numpy(zero_copy_only=False)
                vectors = _matrix(rows.column(8)).astype(np.float64)
                if kind == 0:
                    asked.append((ids, vectors))
                    continue
                if asked:
                    search = _Search(*(np.concatenate(c) for c in zip(*asked)), count)
                    asked = []
                if search:
                    codes = np.frombuffer(b"".join(rows.column(5).to_pylist()), np.uint8)
                    search.compare(
                        ids, vectors, codes.reshape(len(ids), -1),
                        *(rows.column(k).to_numpy() for k in (6, 7)),
                    )
        if search:
            yield search.batch()

    kind = index.schema["id"].dataType.simpleString()
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (
        tiles.select("dimensions", "across", "down", "kind", "id", "code", "length", "alignment", "vector")
        .mapInArrow(searched, f"query_id {kind}, id {kind}, score double")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "id", "score")
    )
