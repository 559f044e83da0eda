"""Packing documents into training sequences of a fixed size.

Each task packs its own documents online in bounded space: it keeps a fixed
number of open windows, places a document in the one it fills best, and gives
out the fullest window when none has room. The windows still open at the end
of all tasks are merged: their pieces are lined up over all tasks, by sums
per task, and cut at the window size.

A document longer than a window is cut into full windows and a rest. A window
that would leave with more than ``max_padding`` free tokens is filled up with
the start of the document that didn't fit. Every token lands in exactly one
piece. A null or empty text is a document of its end token alone. Repeated
rows are packed each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.tokens import document_ids
from tradelens.plans.lineage import cut_lineage

OPEN_WINDOWS = 32
MAX_PADDING = 32

# Windows are numbered within their task, under the task's number; merged
# windows come after those of any task.
_TASK_BITS = 32
_MERGED = 1 << 62


class OpenWindows:
    """The open windows of one task: lists of (document, start, length) pieces."""

    def __init__(self, size: int, count: int, max_padding: int):
        self.size, self.count, self.max_padding = size, count, max_padding
        self.free: list[int] = []
        self.pieces: list[list[tuple]] = []

    def place(self, document, length: int):
        """Place a document of ``length`` tokens; yield the windows that this closes."""
        start = 0
        while length - start >= self.size:
            yield [(document, start, self.size)]
            start += self.size
        if start == length:
            return
        fitting = [(free, k) for k, free in enumerate(self.free) if free >= length - start]
        if fitting:
            _, k = min(fitting)
            self._add(k, document, start, length)
            if not self.free[k]:
                yield self._close(k)
            return
        if len(self.free) == self.count:
            fullest = self.free.index(min(self.free))
            if self.free[fullest] > self.max_padding:
                filled = start + self.free[fullest]
                self._add(fullest, document, start, filled)
                start = filled
            yield self._close(fullest)
        self.free.append(self.size)
        self.pieces.append([])
        self._add(len(self.free) - 1, document, start, length)

    def _add(self, k, document, start, end):
        self.free[k] -= end - start
        self.pieces[k].append((document, start, end - start))

    def _close(self, k) -> list[tuple]:
        del self.free[k]
        return self.pieces.pop(k)


class _Documents:
    """The ids of documents that open windows still refer to."""

    def __init__(self, kind):
        self.rows, self.kind = [], kind

    def add(self, pieces, closed, window):
        offset = 0
        for (key, ids), start, length in pieces:
            part = ids[start : start + length].astype("<u4").tobytes()
            self.rows.append((key, start, length, part, len(ids), closed, window, offset))
            offset += length

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[]] * 8
        kinds = [self.kind, *map(pa.type_for_alias, _KINDS)]
        self.rows = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], _COLUMNS
        )


_COLUMNS = ["key", "start", "length", "ids", "doc_tokens", "closed", "window", "offset"]
_KINDS = ["int64", "int64", "binary", "int64", "bool", "int64", "int64"]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, size: int = 4096,
    key: str = "doc_id", text: str = "text",
    open_windows: int = OPEN_WINDOWS, max_padding: int = MAX_PADDING,
) -> DataFrame:
    """The pieces of all sequences, with their token ids.

    Columns: the document's key; ``start`` and ``length`` of the piece in its
    document; ``ids``, its little-endian unsigned 32-bit ids; ``doc_tokens``,
    the document's length; ``sequence_id``; and ``offset``, where the piece
    begins in its sequence.
    """

    def packed(batches):
        task = TaskContext.get().partitionId() << _TASK_BITS
        windows = OpenWindows(size, open_windows, max_padding)
        done, number = None, 0
        for batch in batches:
            done = done or _Documents(batch.column(0).type)
            for at in range(0, batch.num_rows, 256):
                keys, texts = (column.slice(at, 256).to_pylist() for column in batch.columns)
                encoded = document_ids(texts, tokenizer_path, end_id)
                for document in zip(keys, encoded):
                    for closed in windows.place(document, len(document[1])):
                        done.add(closed, True, task + number)
                        number += 1
                if len(done.rows) >= 2048:
                    yield done.batch()
        if done:
            # Open windows follow each other: offsets run on through the task.
            done.add([piece for window in windows.pieces for piece in window], False, task)
            yield done.batch()

    kind = docs.schema[key].dataType.simpleString()
    pieces = cut_lineage(
        docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
            packed,
            f"key {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, "
            "closed boolean, window bigint, offset bigint",
        )
    )
    full = pieces.where("closed").withColumn("sequence_id", F.col("window"))
    output = [
        F.col("key").alias(key), "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    ]
    return full.select(output).unionByName(_merged(pieces.where("NOT closed"), size).select(output))


def _merged(pieces: DataFrame, size: int) -> DataFrame:
    """Leftover pieces lined up over all tasks and cut into windows."""
    # One row per task that had documents.
    before = F.sum("tokens").over(Window.orderBy("window")) - F.col("tokens")
    tasks = (
        pieces.groupBy("window").agg(F.sum("length").alias("tokens"))
        .select("window", before.alias("before"))
    )
    # Where the piece begins in the whole line, and the windows it touches.
    placed = pieces.join(tasks, "window").withColumn("at", F.col("before") + F.col("offset"))
    touched = F.expr(f"explode(sequence(at div {size}, (at + length - 1) div {size}))")
    cut = placed.withColumn("number", touched).withColumn(
        "skipped", F.greatest(F.lit(0), F.col("number") * size - F.col("at"))
    )
    length = F.least(F.col("length"), (F.col("number") + 1) * size - F.col("at")) - F.col("skipped")
    return cut.select(
        "key",
        (F.col("start") + F.col("skipped")).alias("start"),
        length.alias("length"),
        F.substring("ids", (4 * F.col("skipped") + 1).cast("int"), (4 * length).cast("int")).alias("ids"),
        "doc_tokens",
        (F.lit(_MERGED) + F.col("number")).alias("sequence_id"),
        (F.col("at") + F.col("skipped") - F.col("number") * size).alias("offset"),
    )
