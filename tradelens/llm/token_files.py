"""Token ids of a corpus in ORC files, in ascending order of document id.

ORC stores whole numbers in run-length encoded stripes with their own
statistics, so many tasks read one file stripe by stripe. A row index and
Bloom filters on the document id let a reader that looks for a few documents
skip nearly everything else.

Each row is a document: its id, its token ids (an end token last) and where
they start among the tokens of its file. Files follow each other in document
order, so the start in the whole corpus needs one sum per file. A null or
empty text has only the end token; a null document id comes first; repeated
rows are stored each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.tokens import document_ids

STRIPE_BYTES = 64 << 20
ROWS_PER_INDEX_ENTRY = 1000


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
    key: str = "doc_id", text: str = "text",
) -> None:
    """Encode every text and write the ids under ``path``, which must be new."""

    def encoded(batches):
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            keys, texts = batch.columns
            for at in range(0, len(keys), 256):
                some = texts.slice(at, 256).to_pylist()
                ids = document_ids(some, tokenizer_path, end_id)
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
                tokens = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32))
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.slice(at, 256),
                        pa.array(np.full(len(ids), part, np.int32)),
                        pa.array(start + ends[:-1]),
                        pa.array(np.diff(ends)),
                        tokens,
                    ],
                    ["doc_id", "part", "start_in_part", "n_tokens", "ids"],
                )
                start += int(ends[-1])

    kind = docs.schema[key].dataType.simpleString()
    (
        docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            encoded,
            f"doc_id {kind}, part int, start_in_part bigint, n_tokens bigint, ids array<int>",
        )
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", ROWS_PER_INDEX_ENTRY)
        .option("orc.stripe.size", STRIPE_BYTES)
        # Run-length encoding leaves a general compressor little to do.
        .option("compression", "none")
        .mode("errorifexists")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start in the whole corpus, n_tokens, ids."""
    stored = spark.read.orc(path)
    # One row per file, so the window over all of them stays small.
    tokens = F.sum("n_tokens")
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    parts = (
        stored.groupBy("part").agg(tokens.alias("tokens")).select("part", before.alias("before"))
    )
    return stored.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"
    )
