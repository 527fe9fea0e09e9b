"""Clean a text corpus for language-model training, stage by stage.

Each stage takes the documents that the one before kept and is written before the next one
reads it, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.decontamination import benchmark_matches
from turnstile.llm.near_duplicates import near_duplicates
from turnstile.llm.pieces import load_vocabulary
from turnstile.llm.quality import fit_quality, quality_score
from turnstile.llm.sampled_pieces import sampled_segmentations
from turnstile.llm.surrogates import pseudonymised
from turnstile.llm.tables import saved, table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network scores below 0.7."""
    score = quality_score(fit_quality(docs, table(spark, sf_dir, "labels")))
    return docs.where(score("text") >= 0.7)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest id.

    Rows are told apart by themselves, so repeated and missing ids lose no text and keep no copy.
    Texts without words have no duplicates and stay.
    """
    rows = saved(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text")).select(F.col("doc_id").alias("__row"), "component_id")
    groups = saved(groups.join(rows.select("__row", "doc_id"), "__row"), "groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first"))
    dropped = saved(groups.select("__row").join(first.select("first.__row"), "__row", "left_anti"), "duplicates")
    return rows.join(dropped, "__row", "left_anti").drop("__row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = saved(benchmark_matches(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    columns = [F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns]
    return pseudonymised(docs, key=b"corpus-surrogates").select(*columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add sampled SentencePiece ids, from which the text can be decoded exactly."""
    return sampled_segmentations(docs, load_vocabulary())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
