"""Monthly attrition kept current while fact deliveries stream in.

After each micro-batch is merged into the settled store, the report is
recomputed for the snapshot months that batch touched only, from the
settled rows of those months, and those months are replaced in the
published table (dynamic partition overwrite). Late rows land in their old
month, and a restatement replaces its earlier row, so once the stream is
drained the table equals the batch report over the whole settled fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.reports import monthly_attrition
from turnstile.sources.star import Star
from turnstile.streaming.settle import SettledStore, settle_stream

REPORT_COLUMNS = (
    "snapshot_month", "FiscalQuarter", "DepartmentName", "DeptTier", "headcount", "exits", "attrition_rate_pct",
)


def publish_months(spark: SparkSession, star: Star, store: SettledStore, months: list[int], report_path: str) -> None:
    """Recompute monthly attrition for ``months`` and replace those months in the published table."""
    settled = store.settled().where(F.col("SnapshotDateID").isin(months))
    report = monthly_attrition(star.with_settled(settled))
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_month").parquet(report_path)


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    report = spark.read.parquet(report_path)
    out = report.select(F.col("snapshot_month").cast("date").alias("snapshot_month"), *REPORT_COLUMNS[1:])
    return out.orderBy("snapshot_month", F.col("attrition_rate_pct").desc_nulls_last(), "DepartmentName")


def stream_monthly_attrition(spark: SparkSession, star: Star, source_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream deliveries from ``source_dir`` into a settled store under ``root`` and keep the report current.

    ``star`` supplies the calendar and department tables. Restarting with
    the same ``root`` resumes from the stream checkpoint.
    """
    store = SettledStore(spark, f"{root}/store")
    report_path = f"{root}/monthly_attrition"
    settle_stream(
        spark, source_dir, store, f"{root}/checkpoint", files_per_batch,
        on_batch=lambda months: publish_months(spark, star, store, months, report_path),
    )
    return read_report(spark, report_path)
