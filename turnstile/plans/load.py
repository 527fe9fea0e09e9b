"""Loading the raw extracts into the typed star, with key reports and row accounting.

``load_star_tables`` is the nightly reload: it reads the nine extracts,
drops repeated rows, settles the fact, writes nine typed Parquet tables
(replacing any earlier load), and writes the primary- and foreign-key
reports beside them. The settled fact is laid out by snapshot month, so
monthly reports skip the files of other months. ``load_star_csv`` does the
same from CSV extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.schema import STAR_SCHEMAS, STAR_TABLES
from turnstile.session import observing_session
from turnstile.sources.files import read_csv_table
from turnstile.sources.quality import fk_orphans, pk_violations
from turnstile.sources.star import by_month, read_table
from turnstile.streaming.settle import settle_log

LOAD_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rows_read", T.LongType(), False),
        T.StructField("rows_kept", T.LongType(), False),
    ]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_table(name: str, df: DataFrame, path: str) -> None:
    if name == "fact_employment":
        df = by_month(df)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def read_loaded(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table written by :func:`load_star_tables`."""
    return spark.read.schema(STAR_SCHEMAS[name]).parquet(table_path(root, name))


def load_star_tables(spark: SparkSession, src_dir: str, dst_dir: str) -> DataFrame:
    """Load the nine extracts under ``src_dir`` into typed tables under ``dst_dir``.

    Returns one row per table: rows read (repeats included) and rows kept.
    Also writes ``_keys/pk_violations`` and ``_keys/fk_orphans`` over the
    loaded tables. A rerun replaces every output.
    """
    counts = []
    session = observing_session(spark)
    for name in STAR_TABLES:
        read, kept = Observation(), Observation()
        rows = F.count(F.lit(1)).alias("rows")
        raw = read_table(session, src_dir, name)
        if name == "fact_employment":
            # Its few restated rows are found by their keys; Parquet files know how many rows they hold.
            write_table(name, settle_log(raw).observe(kept, rows), table_path(dst_dir, name))
            counts.append((name, raw.count(), kept.get["rows"]))
            continue
        # Both counts are taken while the table is written, so the source is read once.
        write_table(name, raw.observe(read, rows).dropDuplicates().observe(kept, rows), table_path(dst_dir, name))
        counts.append((name, read.get["rows"], kept.get["rows"]))
    loaded = {name: read_loaded(spark, dst_dir, name) for name in STAR_TABLES}
    pk_violations(loaded).write.mode("overwrite").parquet(table_path(dst_dir, "_keys/pk_violations"))
    fk_orphans(loaded).write.mode("overwrite").parquet(table_path(dst_dir, "_keys/fk_orphans"))
    return spark.createDataFrame(counts, LOAD_REPORT)


def load_star_csv(spark: SparkSession, src_dir: str, dst_dir: str) -> DataFrame:
    """Load nine CSV extracts, one folder ``<src_dir>/<table>`` each, as :func:`load_star_tables` does.

    Columns are found by header name in every file. The typed rows are written once to
    ``_typed`` under ``dst_dir``, so the text is parsed a single time. The result adds
    ``null_values``: the NULL fields over all columns of the rows kept.
    """
    typed = table_path(dst_dir, "_typed")
    for name, schema in STAR_SCHEMAS.items():
        read_csv_table(spark, table_path(src_dir, name), schema).write.mode("overwrite").option("compression", "zstd").parquet(f"{typed}/{name}.parquet")
    report = load_star_tables(spark, typed, dst_dir)
    nulls = []
    for name in STAR_TABLES:
        rows = read_loaded(spark, dst_dir, name)
        missing = [F.count_if(F.col(c).isNull()) for c in rows.columns]
        nulls.append((name, sum(rows.agg(*missing).first())))
    return report.join(spark.createDataFrame(nulls, "table_name string, null_values long"), "table_name")
