"""CSV extracts whose columns aren't known beforehand: every column is kept, with the type its values show."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from turnstile.session import observing_session
from turnstile.sources.files import CSV_OPTIONS, csv_headers
from turnstile.sources.quality import DATE_COLUMNS

_DATES = {name.lower() for name in DATE_COLUMNS}
#: The types that fields are tested for, from the narrowest on.
_KINDS = ("boolean", "bigint", "decimal", "date", "timestamp")
#: Rows that are looked at before all are.
FIRST_ROWS = 1_000
#: What a field of each type looks like, from the narrowest type on; text fits all else.
_NUMBER = r"^-?(\d+\.?\d*|\.\d+)$"
_WHOLE = r"^-?\d+$"
_DAY = r"^\d{4}-\d{2}-\d{2}$"
_MOMENT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?$"


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """All columns of all CSV files under ``path`` as text, matched by header name; an empty field is NULL.

    A file that lacks a column of another one has NULL there. Names that differ in case only are one column.
    """
    parts = []
    for names, files in csv_headers(spark, path).items():
        text = spark.read.options(**CSV_OPTIONS, multiLine="true").schema(", ".join(f"`{n.replace('`', '``')}` string" for n in names)).csv(files)
        parts.append(text.select(*(F.nullif(_named(n), F.lit("")).alias(n) for n in names)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _named(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _fits(text: DataFrame, kinds: dict[str, list[str]]) -> dict[str, dict]:
    """Whether all fields of each column fit each of its ``kinds`` (None without a field), and the digits of its numbers; in one pass."""
    checks = []
    for k, (name, tested) in enumerate(kinds.items()):
        c = _named(name)
        fits = {
            "boolean": F.lower(c).isin("true", "false"),
            "bigint": c.rlike(_WHOLE) & c.try_cast("bigint").isNotNull(),
            "decimal": c.rlike(_NUMBER),
            "date": c.rlike(_DAY) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
            "timestamp": c.rlike(_MOMENT) & c.try_cast("timestamp").isNotNull(),
        }
        judged = [F.bool_and(F.when(c.isNotNull(), fits[kind])).alias(kind) for kind in tested]
        if "decimal" in tested:
            whole, places = F.length(F.ltrim(F.substring_index(c, ".", 1), F.lit("-0"))), F.length(c) - F.instr(c, ".")
            judged += [F.max(whole).alias("whole"), F.max(F.when(F.contains(c, F.lit(".")), places).when(c.isNotNull(), 0)).alias("places")]
        checks.append(F.struct(*judged).alias(f"_{k}"))
    found = text.agg(*checks).first() if checks else ()
    return {name: seen.asDict() for name, seen in zip(kinds, found, strict=True)}


def column_types(text: DataFrame) -> dict[str, str]:
    """The first type that all fields of each column fit: boolean, bigint, decimal, date, timestamp or string.

    The first rows rule out most types. All rows are then tested for the narrowest type left, in one
    pass, and a second one is made for columns that don't fit it. A number must fit 64 bits to be
    a ``bigint`` and 38 digits to be a ``decimal``, which gets as many places as the longest field. A
    column without a value is text. Columns that are known to hold dates are dates, whatever stands in them.
    """
    types = {name: "date" for name in text.columns if name.lower() in _DATES}
    left = {name: list(_KINDS) for name in text.columns if name not in types}
    for name, seen in _fits(text.limit(FIRST_ROWS), left).items():
        left[name] = [kind for kind in _KINDS if seen[kind] is not False]
    for most in (1, len(_KINDS)):
        tested = {name: kinds[:most] for name, kinds in left.items() if kinds and name not in types}
        for name, seen in _fits(text, tested).items():
            kind = next((kind for kind in tested[name] if seen[kind]), None)
            left[name] = left[name][most:] if seen[tested[name][0]] is not None else []
            if kind == "decimal":
                digits = seen["whole"] + seen["places"]
                kind = f"decimal({max(digits, 1)},{seen['places']})" if digits <= 38 else "string"
            if kind:
                types[name] = kind
    return {name: types.get(name, "string") for name in text.columns}


def _cast(name: str, kind: str) -> Column:
    c = _named(name)
    if kind == "date":
        return F.when(c.rlike(_DAY), F.try_to_date(c, "yyyy-MM-dd")).alias(name)
    return (c if kind == "string" else c.try_cast(kind)).alias(name)


def load_untyped(spark: SparkSession, src_dir: str, dst_dir: str, tables: list[str]) -> DataFrame:
    """Load the CSV folders ``<src_dir>/<table>`` into typed Parquet tables under ``dst_dir``, replacing earlier ones.

    Returns ``table_name, column_name, data_type, null_values`` for every column; the NULLs are
    counted while the table is written.
    """
    report = []
    session = observing_session(spark)
    for table in tables:
        text = read_text_table(session, f"{src_dir.rstrip('/')}/{table}")
        types = column_types(text)
        nulls = Observation()
        typed = text.select(*(_cast(name, kind) for name, kind in types.items()))
        counted = typed.observe(nulls, *(F.count_if(_named(name).isNull()).alias(f"_{k}") for k, name in enumerate(types)))
        counted.write.mode("overwrite").parquet(f"{dst_dir.rstrip('/')}/{table}")
        found = nulls.get
        report += [(table.lower(), name, kind.split("(")[0], found[f"_{k}"]) for k, (name, kind) in enumerate(types.items())]
    return spark.createDataFrame(report, "table_name string, column_name string, data_type string, null_values long")
