"""Profiling of the model's training rows: NULLs, class balance, exit rates by driver, histograms, tiers.

Every profile is one aggregation pass (partial aggregation before the
shuffle) over the rows; wide-to-long reshaping uses ``stack`` so no profile
loops over columns with separate jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import measures as M

HISTOGRAM_BINS = 20


def _stack(pairs: list[tuple[str, str]], names: tuple[str, str]) -> F.Column:
    """``stack(n, 'a', col_a, 'b', col_b, ...)`` as a generator column."""
    args = ", ".join(f"'{label}', {expr}" for label, expr in pairs)
    return F.expr(f"stack({len(pairs)}, {args}) as ({names[0]}, {names[1]})")


def profile_nulls(rows: DataFrame) -> DataFrame:
    """Row and column counts, and the NULL count of each column that has any."""
    cols = rows.columns
    counts = rows.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in cols])
    long = counts.select("_rows", _stack([(c, f"`_n_{c}`") for c in cols], ("column_name", "null_count")))
    return long.where(F.col("null_count") > 0).select(
        "column_name", "null_count", F.col("_rows").alias("row_count"), F.lit(len(cols)).alias("column_count")
    )


def class_balance(rows: DataFrame) -> DataFrame:
    """Rows per exit label with the overall exit rate and regretted share (the same on each row)."""
    per_label = rows.groupBy(F.col("AttritionFlag").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("AttritionFlag")).alias("_exits"),
        F.count_if(F.col("RegrettedAttritionFlag")).alias("_regretted"),
    )
    everything = Window.partitionBy()
    total = F.sum("rows").over(everything)
    return per_label.select(
        "label", "rows",
        M.share(F.sum("_exits").over(everything), total).alias("exit_rate"),
        F.sum("_regretted").over(everything).alias("regretted_rows"),
        M.share(F.sum("_regretted").over(everything), total).alias("regretted_share"),
    )


def rate_by_driver(rows: DataFrame) -> DataFrame:
    """Exit rate by job level, department tier, region and profiling tenure bin; NULL values dropped."""
    drivers = rows.select(
        "AttritionFlag",
        _stack(
            [("JobLevel", "JobLevel"), ("DeptTier", "DeptTier"), ("Region", "Region"),
             ("tenure_bin", M.TENURE_BIN_SQL.format(t="TenureMonths"))],
            ("driver", "value"),
        ),
    )
    out = drivers.where(F.col("value").isNotNull()).groupBy("driver", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("AttritionFlag")).alias("_exits")
    )
    return out.select("driver", "value", "rows", M.share("_exits", "rows").alias("exit_rate"))


def class_histogram(rows: DataFrame, variables=("EngagementScore", "OvertimeHours"), bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histograms per variable and exit class, each class over its own range; the maximum goes in the last bin.

    Bin numbers are computed in exact decimal arithmetic, so values on a bin
    edge never drift into the neighbouring bin.
    """
    long = rows.select(
        F.col("AttritionFlag").alias("label"),
        _stack([(v, f"cast(`{v}` as decimal(12,4))") for v in variables], ("variable", "value")),
    ).where(F.col("value").isNotNull())
    ranges = long.groupBy("variable", "label").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    joined = long.join(F.broadcast(ranges), on=["variable", "label"])
    width = F.col("_hi") - F.col("_lo")
    raw_bin = F.floor(F.try_divide((F.col("value") - F.col("_lo")) * bins, width)) + 1
    binned = joined.withColumn("bin", F.when(width > 0, F.least(raw_bin, F.lit(bins))).otherwise(F.lit(1)).cast("int"))
    counts = binned.groupBy("variable", "label", "bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("count"))
    low = F.col("_lo") + (F.col("bin") - 1) * (F.col("_hi") - F.col("_lo")) / bins
    return counts.select("variable", "label", "bin", low.cast("double").alias("bin_low"), "count")


def tier_counts(tiered: DataFrame) -> DataFrame:
    """Rows per probability tier (NULL tier as its own row)."""
    return tiered.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("rows"))
