"""Row numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.session import scratch_path


def ranked(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``rank``, the row's number in its group from 0, and ``size``, the group's number of rows.

    The table is sorted by ranges and written, so a group with most of the rows spreads over many
    tasks. A rank is the row's place in its own part plus the rows of its group in earlier
    parts. The group must not be null. Rows that are equal in ``order`` get their numbers in any
    order; end it with a column that differs between them where many rows may be equal.
    """
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = placed.withColumn("_place", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_place", 33))
    path = scratch_path(rows.sparkSession, "ranked")
    placed.write.option("compression", "zstd").parquet(path)
    placed = rows.sparkSession.read.schema(placed.schema).parquet(path)
    parts = placed.groupBy(group, "_part").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    before = F.sum("_rows").over(whole.orderBy("_part")) - F.col("_rows") - F.col("_first")
    parts = parts.select(group, "_part", before.alias("_shift"), F.sum("_rows").over(whole).alias("size"))
    return placed.join(parts, [group, "_part"]).withColumn("rank", F.col("_place") + F.col("_shift")).drop("_place", "_part", "_shift")
