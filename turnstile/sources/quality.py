"""Key checks and type coercion for raw HR extracts.

The checks replace the database constraints of a relational load: primary
keys (NULL or repeated first-column values) and the star's twelve foreign
keys. Both pre-aggregate per key value before any join, so a hot value costs
one row, not all of its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.schema import FOREIGN_KEYS, PRIMARY_KEYS

# Column names (matched without case) that hold dates in the HR extracts.
DATE_COLUMNS: tuple[str, ...] = ("HireDate", "DOB", "EffectiveDate", "EndDate", "SurveyDate", "ExitDate", "FullDate")

# Words (matched without case) that a boolean text column may hold.
TRUE_WORDS: tuple[str, ...] = ("true",)
FALSE_WORDS: tuple[str, ...] = ("false",)


def pk_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Primary-key values that are NULL or held by more than one row, per table."""
    parts = []
    for name, df in tables.items():
        pk = PRIMARY_KEYS[name]
        counted = df.groupBy(F.col(pk).cast("long").alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
        bad = counted.where(F.col("key_value").isNull() | (F.col("row_count") > 1))
        parts.append(bad.select(F.lit(name).alias("table_name"), "key_value", "row_count"))
    return _union(parts)


def fk_orphans(tables: Mapping[str, DataFrame], links: Sequence[tuple[str, str, str, str]] = FOREIGN_KEYS) -> DataFrame:
    """Non-NULL foreign-key values with no parent row, with the number of child rows holding each."""
    parts = []
    for child, column, parent, parent_key in links:
        values = (
            tables[child]
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("long").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        parents = tables[parent].select(F.col(parent_key).cast("long").alias("key_value"))
        orphans = values.join(parents, on="key_value", how="left_anti")
        parts.append(orphans.select(F.lit(f"{child}.{column}").alias("link"), "key_value", "row_count"))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def coerce_dates(df: DataFrame, names: Sequence[str] = DATE_COLUMNS, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Parse known date columns (names matched without case) held as text; invalid dates become NULL.

    Matched columns take the canonical spelling of their name; other columns
    are untouched.
    """
    canonical = {n.lower(): n for n in names}
    cols = []
    for field in df.schema.fields:
        target = canonical.get(field.name.lower())
        if target is None:
            cols.append(F.col(f"`{field.name}`"))
        elif isinstance(field.dataType, T.StringType):
            cols.append(F.try_to_date(F.col(f"`{field.name}`"), fmt).alias(target))
        else:
            cols.append(F.col(f"`{field.name}`").cast("date").alias(target))
    return df.select(*cols)


def boolean_text_columns(df: DataFrame) -> list[str]:
    """Text columns whose non-NULL values are all true/false words (any case), with at least one value."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text_cols:
        return []
    words = [*TRUE_WORDS, *FALSE_WORDS]
    checks = []
    for c in text_cols:
        col = F.col(f"`{c}`")
        checks.append(F.bool_and(F.lower(col).isin(*words)).alias(f"{c}__all"))
        checks.append(F.count(col).alias(f"{c}__n"))
    row = df.agg(*checks).first()
    return [c for c in text_cols if row[f"{c}__n"] > 0 and row[f"{c}__all"]]


def coerce_booleans(df: DataFrame) -> DataFrame:
    """Turn text columns holding only true/false words (any case) into booleans; other text stays text."""
    detected = set(boolean_text_columns(df))
    cols = []
    for name in df.columns:
        col = F.col(f"`{name}`")
        if name in detected:
            low = F.lower(col)
            cols.append(F.when(low.isin(*TRUE_WORDS), F.lit(True)).when(low.isin(*FALSE_WORDS), F.lit(False)).alias(name))
        else:
            cols.append(col)
    return df.select(*cols)
