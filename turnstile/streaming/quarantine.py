"""Keys checked on arrival: fact rows without a parent are held back until the parent is there.

:class:`GuardedStore` is a settled store that looks up the parents of every delivered row before
it merges the batch. Two more tables lie under its folder, one partition per batch:

* ``held``: every row that came before one of its parents, with all columns and the names of
  those that had no parent;
* ``released``: when the last missing parent of a held row arrived.

A batch replaces its own partitions only, so it can be repeated after a stop. A released row enters
the delivery log like any other, and the settled fact keeps the latest delivery, so a row that is
released late never replaces a newer one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.schema import FACT_COLUMNS, FACT_EMPLOYMENT, FOREIGN_KEYS, PRIMARY_KEYS
from turnstile.session import scratch_path
from turnstile.streaming.settle import SettledStore

#: Foreign-key columns of the fact, in reporting order, with the table each refers to.
PARENTS: dict[str, str] = {column: parent for child, column, parent, _ in FOREIGN_KEYS if child == "fact_employment"}

_KEY = ("EmploymentSK", "LoadedAt")
_HELD = T.StructType([*FACT_EMPLOYMENT.fields, T.StructField("missing_parents", T.ArrayType(T.StringType())), T.StructField("batch_id", T.LongType())])
_RELEASED = T.StructType([*(FACT_EMPLOYMENT[c] for c in _KEY), T.StructField("released_at", T.TimestampType()), T.StructField("batch_id", T.LongType())])


def parent_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The keys of all parent tables as ``parent_table, key, arrived_at``.

    A table may say in a column ``arrived_at`` when each row came; without it, or where it is
    NULL, a row counts as there from the start.
    """
    start = F.timestamp_seconds(F.lit(0))
    parts = []
    for name in dict.fromkeys(PARENTS.values()):
        df = tables[name]
        arrived = F.coalesce("arrived_at", start) if "arrived_at" in df.columns else start
        parts.append(df.select(F.lit(name).alias("parent_table"), F.col(PRIMARY_KEYS[name]).alias("key"), arrived.alias("arrived_at")))
    return reduce(DataFrame.unionByName, parts).groupBy("parent_table", "key").agg(F.min("arrived_at").alias("arrived_at"))


def late_parents(rows: DataFrame, parents: DataFrame) -> DataFrame:
    """Add ``late``: the foreign keys whose parent wasn't there at ``LoadedAt``, each with the time it arrived, if it has.

    Each key value is looked up once, however many rows hold it, and only values with a late or
    missing parent, normally few, are joined back to the rows.
    """
    links = F.array(*(F.struct(F.lit(c).alias("column"), F.lit(p).alias("parent_table"), F.col(c).alias("key")) for c, p in PARENTS.items()))
    used = rows.select("LoadedAt", F.explode(links).alias("link")).where("link.key is not null").groupBy("link").agg(F.min("LoadedAt").alias("first_used"))
    late = (
        used.select("link.*", "first_used")
        .join(parents, ["parent_table", "key"], "left")
        .where("arrived_at is null or arrived_at > first_used")
        .select("column", "key", "arrived_at")
    )
    path = scratch_path(rows.sparkSession, "late-parents")
    late.write.parquet(path)
    late = rows.sparkSession.read.schema(late.schema).parquet(path)
    for column in PARENTS:
        mine = late.where(F.col("column") == column).select(F.col("key").alias(column), F.struct("column", "arrived_at").alias(f"_{column}"))
        rows = rows.join(mine, column, "left")
    missing = F.filter(F.array(*(f"_{c}" for c in PARENTS)), lambda p: p.isNotNull() & (p["arrived_at"].isNull() | (p["arrived_at"] > F.col("LoadedAt"))))
    return rows.withColumn("late", missing).drop(*(f"_{c}" for c in PARENTS))


class GuardedStore(SettledStore):
    """A settled store that accepts a fact row only once all its parents have arrived.

    ``parents`` are the keys stored so far, as from :func:`parent_keys`. Every merge also looks
    at the rows still held and accepts those whose parents have come since.
    """

    def __init__(self, spark: SparkSession, root: str, parents: DataFrame):
        super().__init__(spark, root)
        self.parents = parents
        self.held_path = f"{self.root}/held"
        self.released_path = f"{self.root}/released"

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path) if self._exists(path) else self.spark.createDataFrame([], schema)

    def merge(self, batch: DataFrame, batch_id: int, reached: dt.datetime | None = None) -> list[int]:
        """Check and merge one delivery batch; returns the snapshot months it touched. Safe to repeat."""
        earlier = F.col("batch_id") < int(batch_id)
        released = self._read(self.released_path, _RELEASED).where(earlier).select(*_KEY)
        waiting = self._read(self.held_path, _HELD).where(earlier).select(*FACT_COLUMNS).join(released, list(_KEY), "left_anti")
        rows = batch.select(*FACT_COLUMNS, F.lit(True).alias("new")).unionByName(waiting.withColumn("new", F.lit(False)))
        released_at = F.when(~F.exists("late", lambda p: p["arrived_at"].isNull()), F.array_max("late.arrived_at"))
        checked = late_parents(rows, self.parents).withColumn("released_at", released_at)
        path = scratch_path(self.spark, "checked-delivery")
        checked.write.parquet(path)
        checked = self.spark.read.schema(checked.schema).parquet(path)

        held = checked.where("size(late) > 0")
        new = held.where("new").select(*FACT_COLUMNS, F.col("late.column").alias("missing_parents"))
        new.write.mode("overwrite").parquet(f"{self.held_path}/batch_id={int(batch_id)}")
        held.where("released_at is not null").select(*_KEY, "released_at").write.mode("overwrite").parquet(f"{self.released_path}/batch_id={int(batch_id)}")
        return super().merge(checked.where("size(late) = 0 or released_at is not null"), batch_id, reached)

    def quarantine(self) -> DataFrame:
        """Every row ever held, once, with all its columns, ``missing_parents`` and ``released_at`` (NULL while it is held)."""
        released = self._read(self.released_path, _RELEASED).groupBy(*_KEY).agg(F.min("released_at").alias("released_at"))
        held = self._read(self.held_path, _HELD).drop("batch_id").dropDuplicates(list(_KEY))
        return held.join(released, list(_KEY), "left")
