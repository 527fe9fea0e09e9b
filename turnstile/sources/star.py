"""Reading the HR star and settling the monthly fact.

``fact_employment`` arrives as deliveries: rows come late, some are
restated later under the same ``EmploymentSK`` and some are delivered twice.
The *settled fact* keeps, per ``EmploymentSK``, the row with the latest
``LoadedAt``; every report reads the settled fact.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.schema import FACT_COLUMNS, STAR_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one star table stored as ``<data_dir>/<name>.parquet`` with its typed schema."""
    return spark.read.schema(STAR_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def settle_fact(fact: DataFrame) -> DataFrame:
    """Keep, per ``EmploymentSK``, the delivered row with the latest ``LoadedAt``.

    Rows equal in ``EmploymentSK`` and ``LoadedAt`` are identical copies, so
    which one survives does not matter. A ``row_number() == 1`` filter lets
    Spark put a partial group limit before the shuffle, so repeats are
    dropped map-side and one hash shuffle on the key does the rest; no key
    can be hot because each one is a single employee-month.
    """
    by_key = Window.partitionBy("EmploymentSK").orderBy(F.col("LoadedAt").desc())
    return (
        fact.withColumn("_delivery_rank", F.row_number().over(by_key))
        .where(F.col("_delivery_rank") == 1)
        .select(*FACT_COLUMNS)
    )


def by_month(rows: DataFrame) -> DataFrame:
    """Bring the rows of a month together before a write, in tasks of even size.

    The number of files then follows the data, not the tasks of the shuffle before, and the
    value ranges in the files let a reader skip other months.
    """
    return rows.hint("rebalance", "SnapshotDateID").sortWithinPartitions("SnapshotDateID")


@dataclass(frozen=True)
class Star:
    """The nine star tables as DataFrames; ``fact`` holds the raw deliveries."""

    department: DataFrame
    date: DataFrame
    store: DataFrame
    employee: DataFrame
    compensation: DataFrame
    promotion: DataFrame
    survey: DataFrame
    exit_interview: DataFrame
    fact: DataFrame

    @cached_property
    def settled(self) -> DataFrame:
        """The settled fact: one row per ``EmploymentSK``, latest delivery."""
        return settle_fact(self.fact)

    @cached_property
    def current_pay(self) -> DataFrame:
        """Pay versions flagged current (a NULL flag is not current)."""
        return self.compensation.where(F.col("IsCurrent") == F.lit(True))

    def table(self, name: str) -> DataFrame:
        return getattr(self, _ATTRS[name])

    def with_settled(self, settled: DataFrame) -> "Star":
        """A star whose settled fact is already computed (for example, read from a written table)."""
        star = Star(**{attr: getattr(self, attr) for attr in _ATTRS.values()})
        star.__dict__["settled"] = settled
        return star


_ATTRS = {
    "dim_department": "department",
    "dim_date": "date",
    "dim_store": "store",
    "dim_employee": "employee",
    "dim_compensation": "compensation",
    "dim_promotionhistory": "promotion",
    "dim_engagementsurvey": "survey",
    "dim_exitinterview": "exit_interview",
    "fact_employment": "fact",
}


def load_star(spark: SparkSession, data_dir: str) -> Star:
    """Open the nine typed tables stored under ``data_dir``; nothing is read until an action."""
    return Star(**{attr: read_table(spark, data_dir, name) for name, attr in _ATTRS.items()})


def star_from_tables(tables: dict[str, DataFrame]) -> Star:
    """Build a star from DataFrames keyed by table name (used by tests and streaming jobs)."""
    return Star(**{attr: tables[name] for name, attr in _ATTRS.items()})
