"""Helpers shared by the jobs of this package: written intermediate tables, fixed-size bit filters, batch slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.session import scratch_path

FILTER_BITS = 26


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back, so that later steps don't recompute it."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_classes(rows: DataFrame, classes: DataFrame, key: str, size: str) -> DataFrame:
    """Attach each row's class; ``classes`` has one row per ``key``, and ``size`` is its number of rows.

    Classes with more than a ten-thousandth of the rows, of which there are fewer than ten
    thousand, are sent to the rows, so no task gets all rows of a large class. Both tables are
    read twice and should be written ones.
    """
    large = F.col(size) > (classes.agg(F.sum(size)).first()[0] or 0) / 10_000
    hot = F.broadcast(classes.where(large))
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(classes.where(~large), key))


def bit_filter(df: DataFrame, column: Column) -> np.ndarray:
    """A bitmap of 8 MB, whatever the number of rows, that marks the low bits of a long column.

    It lets tasks drop most rows that a later join would drop anyway; the join stays exact.
    """
    spot = column.bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1
    rows = (
        df.select(spot.alias("spot"))
        .groupBy(F.bitmap_bucket_number("spot").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits"))
        .collect()
    )
    out = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in rows:
        at = (row["bucket"] - 1) * 4096
        out[at : at + 4096] = np.frombuffer(row["bits"], np.uint8)
    return out


def passes(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which 64-bit values a bit filter lets through."""
    spot = (values.view(np.uint64) & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return (bits[spot >> 3] >> (spot & 7).astype(np.uint8)) & 1 == 1


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text each, or of one row if that is longer."""
    for batch in batches:
        sizes = batch.column(column).cast(pa.large_string())
        lengths = np.diff(np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]) if len(sizes) else np.zeros(0, np.int64)
        before = np.cumsum(lengths) - lengths
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(before, before[at] + limit - lengths[at], side="right")))
            yield batch.slice(at, to - at)
            at = to


def binary_column(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a two-dimensional array."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def packed_lists(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Runs of a flat array as binary values."""
    flat = np.ascontiguousarray(flat)
    offsets = (bounds * flat.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(flat)]).cast(pa.binary())
