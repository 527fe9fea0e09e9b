"""Reports kept up to date from the snapshot months that a delivery changed.

Beside the settled fact a :class:`ReportStore` keeps two small tables, partitioned by snapshot month:

* ``exits``: the settled rows of people who left. Reports on exits need no other rows.
* ``teams``: per manager, department and store the headcount, exits and engagement of the month, and
  who was in the team, as bitmaps of 64 neighbouring employee ids. Counts of months add up;
  bitmaps of months are merged, so a person counts once in a team however long they stayed.

A merged delivery replaces the partitions of its own months, from the settled rows of those months
alone. A report then adds up the stored parts and never reads the fact. As a team is spread over
one row per 64 ids, no task gets all members of a very large one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import measures as M
from turnstile.operators import reports
from turnstile.operators.joins import with_department, with_store
from turnstile.schema import FACT_COLUMNS, FACT_EMPLOYMENT
from turnstile.sources.star import Star
from turnstile.streaming.settle import SettledStore

_SUMS = ("headcount", "team_exits", "team_regretted_exits", "engagement", "engaged")


#: Parts of a month that different tasks add up.
BLOCKS = 16


def team_parts(rows: DataFrame) -> DataFrame:
    """Counts and member bitmaps per snapshot month, manager, department and store; rows without a manager too.

    One shuffle adds them up and leaves each month in ``BLOCKS`` tasks at most, ready to be written by month.
    """
    word = F.shiftright("EmployeeID", 6)
    rows = rows.withColumn("word", word).withColumn("block", F.pmod("word", F.lit(BLOCKS))).repartition("SnapshotDateID", "block")
    return rows.groupBy("SnapshotDateID", "block", "ManagerID", "DepartmentID", "StoreID", "word").agg(
        F.bit_or(F.expr("shiftleft(1L, cast(pmod(EmployeeID, 64) as int))")).alias("members"),
        F.count(F.lit(1)).alias("headcount"),
        F.count_if("AttritionFlag").alias("team_exits"),
        F.count_if("RegrettedAttritionFlag").alias("team_regretted_exits"),
        F.sum("EngagementScore").alias("engagement"),
        F.count("EngagementScore").alias("engaged"),
    ).drop("block")


def merged_teams(parts: DataFrame, *keys: str) -> DataFrame:
    """Teams over all months of ``parts``, with their number of different people."""
    sums = [F.sum(c).alias(c) for c in _SUMS]
    words = parts.groupBy(*keys, "word").agg(F.bit_or("members").alias("members"), *sums)
    return words.groupBy(*keys).agg(F.coalesce(F.sum(F.bit_count("members")), F.lit(0)).alias("team_size"), *sums)


class ReportStore(SettledStore):
    """A settled store that also keeps what the attrition reports are added up from."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.exits_path = f"{self.root}/exits"
        self.teams_path = f"{self.root}/teams"

    def months_changed(self, months: list[int]) -> None:
        rows = self.settled().where(F.col("SnapshotDateID").isin(months))
        # An otherwise empty row per month: a month whose last exit was taken back is replaced as well.
        marks = self.spark.createDataFrame([(m,) for m in months], "SnapshotDateID long")
        left = rows.where("AttritionFlag").unionByName(marks, allowMissingColumns=True)
        for table, path in ((left.hint("rebalance", "SnapshotDateID"), self.exits_path), (team_parts(rows), self.teams_path)):
            table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("SnapshotDateID").parquet(path)

    def exits(self, star: Star) -> Star:
        """The star with the stored exits as its fact, for every report that counts exits only."""
        return star.with_settled(self.spark.read.schema(FACT_EMPLOYMENT).parquet(self.exits_path).select(*FACT_COLUMNS))

    def _teams(self) -> DataFrame:
        return self.spark.read.parquet(self.teams_path).withColumn("SnapshotDateID", F.col("SnapshotDateID").cast("long"))

    def monthly_attrition(self, star: Star) -> DataFrame:
        """As :func:`turnstile.operators.reports.vw_monthly_attrition_by_dept`."""
        names = {"headcount": "headcount", "team_exits": "exits", "team_regretted_exits": "regretted_exits"}
        return reports.monthly_by_department(self._teams(), star, [F.sum(c).alias(name) for c, name in names.items()])

    def top_managers(self, star: Star) -> DataFrame:
        """As :func:`turnstile.operators.reports.top_managers`."""
        return reports.top_teams(merged_teams(self._teams().where("ManagerID is not null"), "ManagerID"), star)

    def manager_clustering(self, star: Star) -> DataFrame:
        """As :func:`turnstile.operators.reports.vw_manager_clustering`."""
        parts = with_department(self._teams().where("ManagerID is not null"), star.department, ["DepartmentName"])
        teams = merged_teams(with_store(parts, star.store, ["Region"]), "ManagerID", "DepartmentName", "Region")
        return reports.clustered_teams(teams.withColumn("avg_team_engagement", M.exact_mean("engagement", "engaged", 2, input_scale=2)), star)
