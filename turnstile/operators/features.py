"""Model features: the training table, fitted preprocessing, the feature matrix and the split.

Preprocessing statistics (category codes, the overtime cap and the median
band position) are small fitted values: codes come from the distinct values
of five low-cardinality columns, and the cap and median are exact
percentiles that Spark computes from per-value counts, so their memory
follows the number of distinct values, not rows. Everything else is a
column expression applied where the rows are.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import measures as M
from turnstile.operators.joins import with_current_pay, with_department, with_employee, with_store
from turnstile.settings import CATEGORICAL_FEATURES, DATA_AS_OF, NUMERIC_FEATURES
from turnstile.sources.star import Star

NULL_CATEGORY = "None"
CAP_QUANTILE = 0.99
SPLIT_BUCKET_BITS = 20


# ---------------------------------------------------------------- training table


def training_table(star: Star, as_of: dt.date = DATA_AS_OF, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per settled employee-month and current pay version with the 17 model columns, and ``extra`` ones of the fact."""
    rows = with_employee(star.settled, star.employee, ["JobLevel", "EmploymentType", "CommuteDistanceKM"])
    rows = with_current_pay(rows, star.current_pay, ["CompensationID", "EffectiveDate", "PayBandMin", "PayBandMax"])
    rows = with_department(rows, star.department)
    rows = with_store(rows, star.store, ["Region", "StoreFormat"])
    return rows.select(
        "EmploymentSK", "CompensationID", "EmployeeID", "TenureMonths", "PerformanceRating", "EngagementScore",
        "OvertimeHours", "PTOHoursUsed", "AttritionFlag", "RegrettedAttritionFlag", "JobLevel", "EmploymentType",
        "CommuteDistanceKM", "DepartmentName", "DeptTier", "Region", "StoreFormat",
        M.pay_band_position(hourly_only=False, scale=3).alias("pay_band_position"),
        F.expr(f"cast(datediff(DATE'{as_of.isoformat()}', EffectiveDate) div 30 as int)").alias("months_since_last_raise"),
        *extra,
    )


# ---------------------------------------------------------------- fitted preprocessing


@dataclass(frozen=True)
class Preprocessing:
    """Fitted statistics of the model input: category codes, overtime cap and median band position."""

    codes: dict[str, list[str]] = field(default_factory=dict)
    cap: float | None = None
    median: float | None = None

    def encode(self, column: str, value: F.Column | None = None) -> F.Column:
        """Position of the value (NULL as 'None') among the fitted sorted values; -1 when unseen."""
        values = F.array(*[F.lit(v) for v in self.codes[column]]) if self.codes[column] else F.array().cast("array<string>")
        v = F.coalesce(F.col(column) if value is None else value, F.lit(NULL_CATEGORY))
        return (F.array_position(values, v) - 1).cast("int")

    def capped_overtime(self, value: F.Column | None = None) -> F.Column:
        v = (F.col("OvertimeHours") if value is None else value).cast("double")
        if self.cap is None:
            return v
        return F.when(v > F.lit(self.cap), F.lit(self.cap)).otherwise(v)

    def filled_position(self, value: F.Column | None = None) -> F.Column:
        v = (F.col("pay_band_position") if value is None else value).cast("double")
        return v if self.median is None else F.coalesce(v, F.lit(self.median))

    def feature_columns(self) -> list[F.Column]:
        """The 13 features in model order as doubles (NULL stays NULL)."""
        numeric = {
            "OvertimeHours": self.capped_overtime(),
            "pay_band_position": self.filled_position(),
        }
        cols = [numeric.get(name, F.col(name)).cast("double") for name in NUMERIC_FEATURES]
        cols += [self.encode(c).cast("double") for c in CATEGORICAL_FEATURES]
        return cols

    def features_array(self) -> F.Column:
        """The 13 features as ``array<double>``, NULL as NaN."""
        return F.array(*[F.coalesce(c, F.lit(float("nan"))) for c in self.feature_columns()])

    def feature_sql(self, defaults: dict) -> dict[str, str]:
        """The 13 features in model order as SQL over training rows; NULLs take ``defaults``, a missing band position the median."""
        out = {}
        for name in NUMERIC_FEATURES:
            value = f"CAST({name} AS double)"
            if name == "pay_band_position":
                out[name] = value if self.median is None else f"coalesce({value}, {self.median!r}D)"
                continue
            value = f"coalesce({value}, {float(defaults[name])!r}D)"
            out[name] = f"least({value}, {self.cap!r}D)" if name == "OvertimeHours" and self.cap is not None else value
        for name in CATEGORICAL_FEATURES:
            values = ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in self.codes[name])
            found = f"array_position(CAST(array({values}) AS array<string>), coalesce({name}, '{NULL_CATEGORY}'))"
            out[f"{name}_encoded"] = f"CAST({found} - 1 AS double)"
        return out


def fit_codes(rows: DataFrame, columns=CATEGORICAL_FEATURES) -> dict[str, list[str]]:
    """Sorted distinct values (NULL as 'None') of each categorical column; Spark sorts strings by code point."""
    row = rows.agg(
        *[F.sort_array(F.collect_set(F.coalesce(F.col(c), F.lit(NULL_CATEGORY)))).alias(c) for c in columns]
    ).first()
    return {c: list(row[c]) for c in columns}


def fit_preprocessing(rows: DataFrame) -> Preprocessing:
    """Fit codes, the exact 99th-percentile overtime cap and the exact median band position on ``rows``."""
    stats = rows.agg(
        F.percentile(F.col("OvertimeHours").cast("double"), F.lit(CAP_QUANTILE)).alias("cap"),
        F.median(F.col("pay_band_position").cast("double")).alias("median"),
    ).first()
    return Preprocessing(codes=fit_codes(rows), cap=stats["cap"], median=stats["median"])


def label_encode(rows: DataFrame, prep: Preprocessing) -> DataFrame:
    return rows.select("EmploymentSK", "CompensationID", *[prep.encode(c).alias(f"{c}_encoded") for c in CATEGORICAL_FEATURES])


def clip_quantile(rows: DataFrame, prep: Preprocessing) -> DataFrame:
    return rows.select(
        "EmploymentSK", "CompensationID", F.lit(prep.cap).cast("double").alias("cap"),
        prep.capped_overtime().alias("OvertimeHours_capped"),
    )


def impute_median(rows: DataFrame, prep: Preprocessing) -> DataFrame:
    return rows.select(
        "EmploymentSK", "CompensationID", F.lit(prep.median).cast("double").alias("median"),
        prep.filled_position().alias("pay_band_position_filled"),
    )


def approx_overtime_cap(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 99th-percentile overtime (rank error at most n / accuracy), one pass, bounded memory."""
    return rows.agg(
        F.percentile_approx(F.col("OvertimeHours").cast("double"), CAP_QUANTILE, accuracy).alias("cap_approx")
    )


def feature_matrix(rows: DataFrame, prep: Preprocessing) -> DataFrame:
    """The 13-feature vector (``array<double>``, NULL as NaN) and the 0/1 exit label per training row."""
    return rows.select(
        "EmploymentSK", "CompensationID", prep.features_array().alias("features"),
        F.when(F.col("AttritionFlag"), F.lit(1)).otherwise(F.lit(0)).alias("label"),
    )


# ---------------------------------------------------------------- split and weights


def stratified_split(rows: DataFrame, label: str = "AttritionFlag", test_fraction: float = 0.2, seed: int = 42,
                     keys: tuple[str, ...] = ("EmploymentSK", "CompensationID")) -> DataFrame:
    """Exact per-class test share: ``round(test_fraction * n_class)`` rows, chosen by a seeded hash of the keys.

    Rows are ordered within their class by ``xxhash64(seed, keys)``; the
    first ``round(f * n)`` are test. The order is found without a global
    sort: counts per (class, hash bucket) are prefix-summed over at most
    2^20 buckets, whole buckets are assigned directly, and only the one
    boundary bucket per class is ranked row by row.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    hashed = rows.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(F.col("_h"), 64 - SPLIT_BUCKET_BITS))
    counts = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    per_class = Window.partitionBy(label)
    cum = F.sum("_n").over(per_class.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counts = counts.withColumn("_cum", cum).withColumn("_total", F.sum("_n").over(per_class))
    counts = counts.withColumn("_t", F.round(F.col("_total").cast("decimal(20,0)") * F.lit(Decimal(str(test_fraction))), 0))
    boundary = counts.where((F.col("_cum") - F.col("_n") < F.col("_t")) & (F.col("_cum") >= F.col("_t"))).select(
        label, F.col("_b").alias("_edge"), (F.col("_t") - (F.col("_cum") - F.col("_n"))).cast("long").alias("_need")
    )
    tagged = hashed.join(F.broadcast(boundary), on=label, how="left")
    inside = F.col("_edge").isNotNull() & (F.col("_b") == F.col("_edge"))
    whole = tagged.where(~inside).withColumn(
        "split", F.when(F.col("_edge").isNotNull() & (F.col("_b") < F.col("_edge")), F.lit("test")).otherwise(F.lit("train"))
    )
    order = Window.partitionBy(label).orderBy("_h", *keys)
    edge = tagged.where(inside).withColumn(
        "split", F.when(F.row_number().over(order) <= F.col("_need"), F.lit("test")).otherwise(F.lit("train"))
    )
    return whole.unionByName(edge).drop("_h", "_b", "_edge", "_need")


def balanced_weights(train: DataFrame, label: str = "AttritionFlag") -> DataFrame:
    """Row weight ``n / (k * n_class)`` over the training rows; each class's weights sum to ``n / k``."""
    per_class = train.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    classes = Window.partitionBy()  # over the per-class counts: one row per class
    factors = per_class.select(
        label,
        (F.sum("_nc").over(classes).cast("double")
         / (F.count(F.lit(1)).over(classes).cast("double") * F.col("_nc").cast("double"))).alias("weight"),
    )
    return train.join(F.broadcast(factors), on=label, how="inner")


# ---------------------------------------------------------------- serving


def serving_features(rows: DataFrame, prep: Preprocessing, defaults: dict,
                     keep: tuple[str, ...] = ("EmploymentSK", "CompensationID")) -> DataFrame:
    """Model inputs for watchlist rows: NULLs filled with serving defaults, then the training transformation.

    ``rows`` carries the training-table columns (``pay_band_position`` with
    three decimals and whole ``months_since_last_raise``).
    """
    filled = rows
    for name, value in defaults.items():
        filled = filled.withColumn(name, F.coalesce(F.col(name).cast("double"), F.lit(float(value))))
    return filled.select(*keep, prep.features_array().alias("features"))

