"""A lasting SQL catalog of the star tables and the dashboard views.

The fact (as settled), the roster and the pay versions are stored in buckets of ``EmployeeID``, the
column they are joined on, so reports that read them join without a shuffle. Views are stored
as SQL, not as copies: they show whatever the tables hold. The statements that define all names lie
beside the data, so a session whose metastore doesn't know them can open the catalog, too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.plans.catalog_views import view_statements
from turnstile.schema import STAR_TABLES
from turnstile.sources.star import Star, star_from_tables

BUCKETED = ("fact_employment", "dim_employee", "dim_compensation")
DESCRIPTION = "object_name string, column_name string, data_type string, row_count bigint, null_values bigint"


def publish_catalog(spark: SparkSession, star: Star, root: str, database: str, buckets: int = 32) -> list[str]:
    """Write the nine tables under ``root`` and define them and the six views in ``database``; returns the names.

    A rerun replaces every table and view. ``buckets`` should give files that a task can sort in
    memory, a few hundred megabytes each. The tables must not be read from ``root`` itself.
    """
    root = root.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    for name in STAR_TABLES:
        rows = star.settled if name == "fact_employment" else star.table(name)
        if name in BUCKETED:
            writer = rows.repartition(buckets, "EmployeeID").write.bucketBy(buckets, "EmployeeID").sortBy("EmployeeID")
        else:
            writer = rows.write
        writer.mode("overwrite").format("parquet").option("path", f"{root}/{name}").saveAsTable(f"{database}.{name}")
    views = view_statements(database)
    for name, statement in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {statement}")
    names = [*STAR_TABLES, *views]
    made = [(k, name, spark.sql(f"SHOW CREATE TABLE {database}.{name}").first()[0]) for k, name in enumerate(names)]
    spark.createDataFrame(made, "place int, name string, statement string").coalesce(1).write.mode("overwrite").parquet(f"{root}/_definitions")
    return names


def open_catalog(spark: SparkSession, root: str, database: str) -> list[str]:
    """Make the names of a published catalog known to this session's metastore, as far as they aren't; returns them."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root.rstrip('/')}'")
    names = []
    for row in spark.read.parquet(f"{root.rstrip('/')}/_definitions").orderBy("place").collect():
        if not spark.catalog.tableExists(f"{database}.{row['name']}"):
            spark.sql(row["statement"])
        names.append(row["name"])
    return names


def catalog_star(spark: SparkSession, database: str) -> Star:
    """The star as the catalog's tables hold it; its fact is settled already."""
    star = star_from_tables({name: spark.table(f"{database}.{name}") for name in STAR_TABLES})
    return star.with_settled(star.fact)


def describe_catalog(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """Every column of every name as this session reads it, with the object's rows and the column's NULLs."""
    parts = []
    for name in names:
        df = spark.table(f"{database}.{name}")
        counted = df.agg(F.count("*").alias("row_count"), *(F.count_if(F.col(c).isNull()).alias(f"_{k}") for k, c in enumerate(df.columns)))
        columns = F.array(
            *(
                F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_{k}").alias("null_values"))
                for k, f in enumerate(df.schema)
            )
        )
        part = counted.select(F.lit(name).alias("object_name"), "row_count", F.explode(columns).alias("c"))
        parts.append(part.select("object_name", "c.column_name", "c.data_type", "row_count", "c.null_values"))
    return reduce(DataFrame.unionByName, parts)
