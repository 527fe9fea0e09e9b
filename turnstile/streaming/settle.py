"""Incremental and streaming maintenance of the settled fact.

Deliveries of ``fact_employment`` arrive in batches: late rows for long-past
months, restatements under an existing ``EmploymentSK`` and identical
repeats. A :class:`SettledStore` keeps two Parquet tables under one folder:

* ``log``: every delivered row, partitioned by ``SnapshotDateID`` and
  ``batch_id``. A batch only ever (re)writes its own partitions, so
  replaying a batch after a failure replaces exactly what it wrote.
* ``settled``: per ``EmploymentSK`` the row with the latest ``LoadedAt``,
  partitioned by ``SnapshotDateID``. After each batch only the months the
  batch touched are recomputed from the log (partition pruning) and
  replaced with dynamic partition overwrite.

``progress`` records each merged batch and the ``LoadedAt`` it reached, from
which an incremental job resumes; a streaming job gets the same from its
checkpoint. Because the merged result of a month depends only on the log,
re-merging a batch changes nothing and a crash at any point is repaired by
running the batch again. An ``EmploymentSK`` names one employee-month, so
its restatements stay in the same month partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.schema import FACT_COLUMNS, FACT_EMPLOYMENT
from turnstile.session import path_exists, scratch_path
from turnstile.sources.star import by_month, settle_fact

#: Size of the delivered files that a stream merges at once.
BYTES_PER_BATCH = 1 << 30
#: Up to so many keys delivered again, every task holds them all; with more, rows are matched with them in a shuffle.
MOST_KEYS_HELD = 3_000_000

_DYNAMIC = {"partitionOverwriteMode": "dynamic", "compression": "zstd"}
_LOG = T.StructType([*FACT_EMPLOYMENT.fields, T.StructField("batch_id", T.LongType())])
_MARKER = T.StructType([T.StructField("merged_at", T.TimestampType()), T.StructField("reached", T.TimestampType())])


def settle_log(log: DataFrame) -> DataFrame:
    """As :func:`settle_fact`, for stored rows.

    Most keys are delivered once, and their rows stay in the tasks that read them. Only the keys are
    counted in a shuffle; the rows of those delivered again are then brought together and compared.
    """
    path = scratch_path(log.sparkSession, "delivered-again")
    log.groupBy(F.col("EmploymentSK").alias("key")).count().where("count > 1 and key is not null").select("key").write.parquet(path)
    again = log.sparkSession.read.schema("key long").parquet(path)
    if again.count() <= MOST_KEYS_HELD:
        again = F.broadcast(again)
    same, unnamed = F.col("EmploymentSK") == F.col("key"), F.col("EmploymentSK").isNull()
    compared = log.join(again, same, "left_semi").unionByName(log.where(unnamed))
    return log.where(~unnamed).join(again, same, "left_anti").unionByName(settle_fact(compared))


class SettledStore:
    """The delivery log, the settled fact and the merge progress under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/log"
        self.settled_path = f"{self.root}/settled"
        self.progress_path = f"{self.root}/progress"

    # -------------------------------------------------------------- reading

    def _exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    def settled(self) -> DataFrame:
        """The settled fact: one row per ``EmploymentSK``, the latest delivery, every fact column."""
        if not self._exists(self.settled_path):
            return self.spark.createDataFrame([], FACT_EMPLOYMENT)
        return self.spark.read.schema(FACT_EMPLOYMENT).parquet(self.settled_path).select(*FACT_COLUMNS)

    def merged_batches(self) -> set[int]:
        if not self._exists(self.progress_path):
            return set()
        return {r["batch_id"] for r in self.spark.read.parquet(self.progress_path).select("batch_id").distinct().collect()}

    # -------------------------------------------------------------- merging

    def reached(self) -> dt.datetime | None:
        """The ``LoadedAt`` from which an incremental merge continues; earlier deliveries are all merged."""
        if not self._exists(self.progress_path):
            return None
        marks = self.spark.read.schema(_MARKER).parquet(self.progress_path)
        return marks.agg(F.max("reached")).first()[0]

    def merge(self, batch: DataFrame, batch_id: int, reached: dt.datetime | None = None) -> list[int]:
        """Merge one delivery batch; returns the snapshot months it touched. Safe to repeat.

        ``reached`` is recorded as the ``LoadedAt`` before which every delivery is merged.
        """
        rows = batch.select(*FACT_COLUMNS).withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        by_month(rows).write.mode("overwrite").options(**_DYNAMIC).partitionBy("SnapshotDateID", "batch_id").parquet(self.log_path)
        log = self.spark.read.schema(_LOG).parquet(self.log_path)
        months = sorted(r[0] for r in log.where(F.col("batch_id") == batch_id).select("SnapshotDateID").distinct().collect())
        if months:
            fresh = settle_log(log.where(F.col("SnapshotDateID").isin(months)).select(*FACT_COLUMNS))
            fresh.write.mode("overwrite").options(**_DYNAMIC).partitionBy("SnapshotDateID").parquet(self.settled_path)
            self.months_changed(months)
        self._mark(batch_id, reached)
        return months

    def months_changed(self, months: list[int]) -> None:
        """Called when snapshot months have new rows, before the batch counts as merged; for results kept beside the fact."""

    def _mark(self, batch_id: int, reached: dt.datetime | None) -> None:
        marker = self.spark.createDataFrame([(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), reached)], _MARKER)
        marker.write.mode("overwrite").parquet(f"{self.progress_path}/batch_id={int(batch_id)}")


# ---------------------------------------------------------------- batch-incremental merge


def delivery_batches(deliveries: DataFrame, unit: str = "month") -> list[tuple[int, dt.datetime, dt.datetime]]:
    """Consecutive ``LoadedAt`` ranges (one per ``unit``) that cover the deliveries, numbered from 0."""
    starts = sorted(
        r[0] for r in deliveries.select(F.date_trunc(unit, "LoadedAt").alias("s")).distinct().collect() if r[0] is not None
    )
    bounds = []
    for i, start in enumerate(starts):
        end = starts[i + 1] if i + 1 < len(starts) else None
        bounds.append((i, start, end))
    return bounds


def incremental_merge(store: SettledStore, deliveries: DataFrame, batches, stop_after: int | None = None) -> DataFrame:
    """Merge delivery batches in ``LoadedAt`` order, from the time that earlier runs have reached.

    What counts is the recorded ``LoadedAt``, not a batch's place in the list, so runs may split
    the deliveries differently, and rows that arrive later in the newest range are merged by
    the next run. ``stop_after`` ends the run after that many batches (a planned stop).
    """
    since = store.reached()
    next_id = max(store.merged_batches(), default=-1) + 1
    merged = 0
    for _, start, end in batches:
        if since is not None and end is not None and end <= since:
            continue
        if stop_after is not None and merged >= stop_after:
            break
        start = start if since is None else max(start, since)
        rows = deliveries.where(F.col("LoadedAt") >= F.lit(start))
        if end is not None:
            rows = rows.where(F.col("LoadedAt") < F.lit(end))
        # The newest range is still filling: the next run starts at its last delivery, inclusive.
        reached = end or rows.agg(F.max("LoadedAt")).first()[0] or start
        store.merge(rows, next_id + merged, reached)
        merged += 1
    return store.settled()


# ---------------------------------------------------------------- streaming


def settle_stream(spark: SparkSession, source_dir: str, store: SettledStore, checkpoint: str,
                  files_per_batch: int | None = None, on_batch=None) -> None:
    """Read fact deliveries from ``source_dir`` as a stream and merge each micro-batch into ``store``.

    Runs until every file now in the folder is processed (``availableNow``);
    a restart with the same ``checkpoint`` continues with files not yet
    processed. ``on_batch(months)`` is called after each merge with the
    snapshot months the batch touched.

    A merge rewrites whole months, so waiting files are merged together, up to ``BYTES_PER_BATCH``;
    ``files_per_batch`` limits their number instead.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    stream = spark.readStream.schema(FACT_EMPLOYMENT).options(**limit).parquet(source_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        months = store.merge(batch, batch_id)
        if on_batch is not None and months:
            on_batch(months)

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
