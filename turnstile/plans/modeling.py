"""Model jobs: training with hold-out evaluation, batch scoring, and the model round trip.

The training rows are written once to a table under the job's folder, which
cuts the lineage before the many passes of fitting (a lost executor
recomputes from that table) and keeps every pass reading the same rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions import measures as M
from turnstile.operators import features as X
from turnstile.operators import model as ML
from turnstile.session import path_exists, scratch_path
from turnstile.settings import ForestParams
from turnstile.sources.files import write_csv_table
from turnstile.sources.star import Star

KEYS = ("EmploymentSK", "CompensationID")


def written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and read it back (a lineage cut that survives executor loss)."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def split_rows(rows: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    return X.stratified_split(rows, test_fraction=params.test_fraction, seed=params.seed)


def _training_rows(spark: SparkSession, star: Star, work_dir: str, params: ForestParams) -> DataFrame:
    """The training rows of the current tables with their split, written once."""
    return written(spark, split_rows(X.training_table(star), params), f"{work_dir}/training_rows")


def _mark(rows: DataFrame) -> DataFrame:
    """One row that tells whether two sets of training rows are the same."""
    return rows.agg(F.count("*").alias("rows"), F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)")).alias("digest"))


def _fitted(spark: SparkSession, rows: DataFrame, work_dir: str, params: ForestParams) -> ML.ExitModel:
    model = ML.train_exit_model(rows.where("split = 'train'"), params)
    model.save(f"{work_dir}/model")
    _mark(rows).write.mode("overwrite").parquet(f"{work_dir}/fitted_on")
    return model


def fit_on_split(spark: SparkSession, star: Star, work_dir: str, params: ForestParams = ForestParams()):
    """Training rows (written once), their split, and a forest fitted on the training part and saved in ``model``."""
    rows = _training_rows(spark, star, work_dir, params)
    model = _fitted(spark, rows, work_dir, params)
    return rows, rows.where("split = 'train'"), rows.where("split = 'test'"), model


def published_on_split(spark: SparkSession, star: Star, work_dir: str, params: ForestParams = ForestParams()):
    """The training rows of the current tables, their split, and the model saved under ``work_dir``.

    The model is fitted where none is saved yet, and again when the tables have changed since: their
    split is another one then, and rows held out now may have been trained on.
    """
    rows = _training_rows(spark, star, work_dir, params)
    mark = f"{work_dir}/fitted_on"
    if path_exists(spark, f"{mark}/_SUCCESS") and spark.read.parquet(mark).first() == _mark(rows).first():
        model = ML.ExitModel.load(spark, f"{work_dir}/model")
    else:
        model = _fitted(spark, rows, work_dir, params)
    return rows, rows.where("split = 'train'"), rows.where("split = 'test'"), model


def holdout_metrics(spark: SparkSession, model: ML.ExitModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """ROC AUC, accuracy, precision and recall of exits on the held-out rows, plus the row counts."""
    scored = model.score(test.withColumn("label", F.col("AttritionFlag").cast("int")), keep=(*KEYS, "label"))
    # Both metrics read the same predictions; keep them (memory, spilling to disk) instead of scoring twice.
    scored = scored.withColumnRenamed("attrition_probability", "probability").persist(StorageLevel.MEMORY_AND_DISK)
    auc = ML.roc_auc(spark, scored).first()["roc_auc"]
    report = {r["row_label"]: r for r in ML.classification_report(scored).collect()}
    scored.unpersist()
    rows = [
        ("roc_auc", auc),
        ("accuracy", report["accuracy"]["f1"]),
        ("precision_exited", report["Exited"]["precision"]),
        ("recall_exited", report["Exited"]["recall"]),
        ("train_rows", float(train.count())),
        ("test_rows", float(test.count())),
    ]
    schema = T.StructType([T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def train_and_publish(spark: SparkSession, star: Star, work_dir: str, params: ForestParams = ForestParams()) -> DataFrame:
    """Fit preprocessing and the forest on a stratified 80% split, save the model, write hold-out metrics."""
    _, train, test, model = fit_on_split(spark, star, work_dir, params)
    metrics = holdout_metrics(spark, model, train, test)
    return written(spark, metrics, f"{work_dir}/metrics")


def batch_score(spark: SparkSession, star: Star, model_dir: str, out_dir: str) -> DataFrame:
    """Score every non-exit employee-month and current pay version with the saved model.

    Writes the scores as CSV and the number of rows per tier.
    """
    model = ML.ExitModel.load(spark, model_dir)
    rows = X.training_table(star, extra=("SnapshotDateID",)).where(~F.col("AttritionFlag"))
    scored = model.score(rows, keep=(*KEYS, "EmployeeID", "SnapshotDateID")).drop("prediction")
    scores = written(spark, scored.withColumn("risk_tier", M.probability_tier("attrition_probability")), f"{out_dir}/scores_table")
    write_csv_table(scores, f"{out_dir}/risk_scores_csv")
    scores.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{out_dir}/tier_counts")
    return scores


def model_roundtrip(spark: SparkSession, star: Star, work_dir: str, params: ForestParams = ForestParams()) -> DataFrame:
    """Save the model in use to a folder of its own, reload it in a new session, and score every training row with both."""
    rows, _, _, model = published_on_split(spark, star, work_dir, params)
    saved = model.score(rows).select(*KEYS, F.col("attrition_probability").alias("probability_saved"))
    folder = scratch_path(spark, "saved-model")
    model.save(folder)
    other = spark.newSession()
    reloaded = ML.ExitModel.load(other, folder)
    loaded = reloaded.score(other.read.parquet(f"{work_dir}/training_rows")).select(
        *KEYS, F.col("attrition_probability").alias("probability_loaded")
    )
    loaded.write.mode("overwrite").parquet(f"{work_dir}/reloaded_scores")
    return saved.join(spark.read.parquet(f"{work_dir}/reloaded_scores"), on=list(KEYS), how="inner")
