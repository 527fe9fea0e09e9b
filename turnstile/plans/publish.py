"""Publishing jobs: report tables, SQL views, the monthly snapshot and the CSV export.

Each job settles the fact once and writes it to a table before computing
anything else from it, which cuts the lineage (a lost executor recomputes
from the written table, not from the raw deliveries) and lets every report
reuse the same settled rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.operators import history, reports
from turnstile.schema import FACT_EMPLOYMENT, STAR_TABLES
from turnstile.sources.files import read_csv_table, write_csv_table
from turnstile.sources.star import Star, by_month
from turnstile.streaming.settle import settle_log

# Report name -> operator, in publishing order.
REPORTS = {
    "monthly_attrition": reports.monthly_attrition,
    "regretted_by_department": reports.regretted_by_department,
    "cost_by_level": reports.cost_by_level,
    "tenure_cohorts": reports.tenure_cohorts,
    "top_managers": reports.top_managers,
    "ranked_watchlist": reports.ranked_watchlist,
    "vw_monthly_attrition_by_dept": reports.vw_monthly_attrition_by_dept,
    "vw_regretted_attrition": reports.vw_regretted_attrition,
    "vw_cost_of_attrition": reports.vw_cost_of_attrition,
    "vw_tenure_cohort": reports.vw_tenure_cohort,
    "vw_manager_clustering": reports.vw_manager_clustering,
    "vw_high_risk_employees": reports.vw_high_risk_employees,
}

VIEWS = {name: fn for name, fn in REPORTS.items() if name.startswith("vw_")}

PUBLISH_REPORT = T.StructType(
    [T.StructField("report", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


def settled_table(spark: SparkSession, star: Star, path: str) -> Star:
    """Write the settled fact once and return a star that reads it back.

    Rows stay in the tasks that read them. Those of an employee lie together there, as they have most
    fields in common: that makes the files smaller, and what the reports shuffle too.
    """
    settled = star.__dict__.get("settled")
    settled = settle_log(star.fact) if settled is None else settled
    settled.sortWithinPartitions("EmployeeID", "SnapshotDateID").write.mode("overwrite").option("compression", "zstd").parquet(path)
    return star.with_settled(spark.read.schema(FACT_EMPLOYMENT).parquet(path))


def refresh_reports(spark: SparkSession, star: Star, out_dir: str) -> DataFrame:
    """Recompute the twelve reports over the settled star and write each as a table named after it.

    Returns the rows written per report; a rerun overwrites every table.
    """
    out = out_dir.rstrip("/")
    star = settled_table(spark, star, f"{out}/_settled_fact")
    counts = []
    for name, report in REPORTS.items():
        path = f"{out}/{name}"
        report(star).write.mode("overwrite").option("compression", "zstd").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, PUBLISH_REPORT)


def register_views(spark: SparkSession, star: Star) -> DataFrame:
    """Register the nine tables (the fact as settled) and the six dashboard views for SQL clients.

    Returns each registered name with the rows a SQL client reads from it.
    """
    names = []
    for name in STAR_TABLES:
        df = star.settled if name == "fact_employment" else star.table(name)
        df.createOrReplaceTempView(name)
        names.append(name)
    for name, view in VIEWS.items():
        view(star).createOrReplaceTempView(name)
        names.append(name)
    parts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}") for n in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dataset_summary(star: Star) -> DataFrame:
    """Headline counts: employees, settled snapshot rows, interviewed exits and regretted exits with shares.

    The three tables are tagged and unioned on a single column, so one
    aggregation pass with map-side combine produces the one-row summary.
    """
    tagged = (
        star.employee.select(F.lit("employee").alias("_t"), F.lit(None).cast("boolean").alias("_r"))
        .unionByName(star.settled.select(F.lit("fact").alias("_t"), F.lit(None).cast("boolean").alias("_r")))
        .unionByName(star.exit_interview.select(F.lit("exit").alias("_t"), F.col("RegrettedExit").alias("_r")))
    )
    row = tagged.agg(
        F.count_if(F.col("_t") == "employee").alias("employees"),
        F.count_if(F.col("_t") == "fact").alias("fact_rows"),
        F.count_if(F.col("_t") == "exit").alias("exits"),
        F.count_if((F.col("_t") == "exit") & F.col("_r")).alias("regretted_exits"),
        F.count(F.when(F.col("_t") == "exit", F.col("_r"))).alias("_known"),
    )
    return row.select(
        "employees", "fact_rows", "exits",
        F.try_divide(F.col("exits").cast("double"), F.col("employees").cast("double")).alias("exit_share"),
        "regretted_exits",
        F.try_divide(F.col("regretted_exits").cast("double"), F.col("_known").cast("double")).alias("regretted_share"),
    )


def export_settled_csv(spark: SparkSession, star: Star, path: str) -> DataFrame:
    """Write the settled fact as CSV files with a header and read them back with the fact's schema."""
    write_csv_table(star.settled, path)
    return read_csv_table(spark, path, FACT_EMPLOYMENT)


def build_monthly_snapshot(spark: SparkSession, star: Star, path: str) -> DataFrame:
    """Rebuild the monthly snapshot from roster, calendar, pay, surveys and interviews; write and read it back."""
    by_month(history.monthly_snapshot(star)).write.mode("overwrite").parquet(path)
    snap = spark.read.parquet(path)
    return snap.select("EmploymentSK", "EmployeeID", "SnapshotDateID", "TenureMonths", "EngagementScore", "PayRate", "AttritionFlag")
