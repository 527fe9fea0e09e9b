"""How reported attrition changed as late and restated deliveries came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions import measures as M
from turnstile.operators.joins import with_department, with_month
from turnstile.schema import FACT_EMPLOYMENT
from turnstile.streaming.settle import SettledStore

_MONTH = ("SnapshotDateID", "delivery_month")
_TEAM = ("SnapshotDateID", "DepartmentID")


def revisions(deliveries: DataFrame) -> DataFrame:
    """Headcount and exits of every snapshot month and department as they stood after each of its delivery months.

    A delivery month is the UTC calendar month of ``LoadedAt``. A delivered row counts from its month
    until the month that restates it, so each row is turned into the changes it makes, and what
    is summed up over time is a few numbers per department, not rows.
    """
    day = F.date_from_unix_date(F.expr("cast(unix_seconds(LoadedAt) div 86400 as int)"))
    rows = deliveries.select("EmploymentSK", "LoadedAt", *_TEAM, "AttritionFlag", F.trunc(day, "month").alias("delivery_month"))
    last = rows.groupBy("EmploymentSK", "delivery_month").agg(F.max_by(F.struct(*_TEAM, "AttritionFlag"), "LoadedAt").alias("row"))
    restated = F.lead("delivery_month").over(Window.partitionBy("EmploymentSK").orderBy("delivery_month"))
    changes = F.array(F.struct(F.col("delivery_month"), F.lit(1).alias("n")), F.struct(F.col("restated").alias("delivery_month"), F.lit(-1).alias("n")))
    changed = last.withColumn("restated", restated).select("row.*", F.explode(changes).alias("change")).select(*_TEAM, "AttritionFlag", "change.*")
    changed = changed.where("delivery_month is not null").groupBy(*_TEAM, "delivery_month").agg(
        F.sum("n").alias("headcount"), F.sum(F.when(F.col("AttritionFlag"), F.col("n")).otherwise(0)).alias("exits")
    )
    shown = rows.select(*_MONTH).distinct().join(changed.select(*_TEAM).distinct(), "SnapshotDateID").withColumn("shown", F.lit(True))
    so_far = Window.partitionBy(*_TEAM).orderBy("delivery_month")
    moments = changed.unionByName(shown, allowMissingColumns=True)
    totals = moments.select(*_TEAM, "delivery_month", "shown", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("headcount", "exits")))
    return totals.where("shown and headcount > 0").drop("shown")


class RevisionStore(SettledStore):
    """A settled store that also keeps the revision history of every snapshot month.

    A merged delivery recomputes the history of the snapshot months it holds, from those months of
    the delivery log alone, and replaces it.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.revisions_path = f"{self.root}/revisions"

    def months_changed(self, months: list[int]) -> None:
        log = self.spark.read.schema(FACT_EMPLOYMENT).parquet(self.log_path).where(F.col("SnapshotDateID").isin(months))
        revisions(log).coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("SnapshotDateID").parquet(self.revisions_path)

    def history(self, date: DataFrame, department: DataFrame) -> DataFrame:
        """The stored history with month and department names and the attrition rate."""
        stored = self.spark.read.parquet(self.revisions_path).withColumn("SnapshotDateID", F.col("SnapshotDateID").cast("long"))
        rows = with_department(with_month(stored, date, ["FullDate"]), department, ["DepartmentName"])
        return rows.select(
            F.col("FullDate").alias("snapshot_month"), "DepartmentName", "delivery_month", "headcount", "exits", M.rate_pct("exits", "headcount", 2).alias("attrition_rate_pct")
        )
