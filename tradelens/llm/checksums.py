"""Checksums of token ids."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def ids_crc32(ids: Column) -> Column:
    """The unsigned CRC-32 of an array of ids, as little-endian 32-bit integers."""

    def summed(column: pa.Array) -> pa.Array:
        data = memoryview(column.values.to_numpy().astype("<u4", copy=False)).cast("B")
        ends = column.offsets.to_numpy().astype("int64") * 4
        return pa.array(
            [zlib.crc32(data[start:end]) for start, end in zip(ends, ends[1:])], pa.int64()
        )

    return F.arrow_udf(summed, "bigint")(ids)
