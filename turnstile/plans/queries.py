"""Path-level entry points: each opens the star stored under ``data_dir`` and runs one operator.

These are what a scheduler or notebook calls: ``fn(spark, data_dir)``
returns the operator's DataFrame without collecting it.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import asof, features, history, joins, measures, profile, reports
from turnstile.plans import catalog, load, modeling, publish
from turnstile.schema import STAR_TABLES
from turnstile.session import output_path, scratch_path
from turnstile.settings import DATA_AS_OF, ServingDefaults
from turnstile.sources import quality
from turnstile.sources.star import load_star, read_table
from turnstile.streaming import settle
from turnstile.streaming.maintained import ReportStore
from turnstile.streaming.revisions import RevisionStore


# ---------------------------------------------------------------- reports


def monthly_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_attrition(load_star(spark, data_dir))


def regretted_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.regretted_by_department(load_star(spark, data_dir))


def cost_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cost_by_level(load_star(spark, data_dir))


def tenure_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tenure_cohorts(load_star(spark, data_dir))


def top_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_managers(load_star(spark, data_dir))


def ranked_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ranked_watchlist(load_star(spark, data_dir))


def vw_monthly_attrition_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vw_monthly_attrition_by_dept(load_star(spark, data_dir))


def vw_regretted_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vw_regretted_attrition(load_star(spark, data_dir))


def vw_cost_of_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vw_cost_of_attrition(load_star(spark, data_dir))


def vw_tenure_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vw_tenure_cohort(load_star(spark, data_dir))


def vw_manager_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vw_manager_clustering(load_star(spark, data_dir))


def vw_high_risk_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vw_high_risk_employees(load_star(spark, data_dir))


# ---------------------------------------------------------------- joins


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.star_join(load_star(spark, data_dir))


def manager_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.manager_join(load_star(spark, data_dir))


def current_version_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.current_version_join(load_star(spark, data_dir))


def exit_comments_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.exit_comments_join(load_star(spark, data_dir))


# ---------------------------------------------------------------- row-level measures


def exit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.exit_rows(load_star(spark, data_dir))


def annual_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.annual_pay(load_star(spark, data_dir))


def replacement_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.replacement_cost(load_star(spark, data_dir))


def tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.tenure_band(load_star(spark, data_dir))


def cut_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.cut_bins(load_star(spark, data_dir))


def pay_band_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.pay_band_position(load_star(spark, data_dir))


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.risk_flags(load_star(spark, data_dir))


def rule_risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.rule_risk_tier(load_star(spark, data_dir))


def raise_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.raise_recency(load_star(spark, data_dir))


def hazard_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.hazard_score(load_star(spark, data_dir))


# ---------------------------------------------------------------- history


def month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.calendar_like(load_star(spark, data_dir).date)


def scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.scd2_history(load_star(spark, data_dir).compensation)


def promotion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.promotion_history(load_star(spark, data_dir).employee)


def latest_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.latest_pay(load_star(spark, data_dir).compensation)


def survey_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.survey_schedule(load_star(spark, data_dir).employee, DATA_AS_OF)


def snapshot_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir)
    return history.snapshot_expand(star.employee, star.date).select("EmployeeID", "DateID", "TenureMonths")


def asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.asof_join(load_star(spark, data_dir))


def stop_at_first_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.stop_at_first_exit(load_star(spark, data_dir).settled)


def exit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.exit_events(load_star(spark, data_dir))


def regretted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.regretted_labels(load_star(spark, data_dir))


def pay_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.pay_columns(load_star(spark, data_dir))


def lookup_default(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.manager_quality(load_star(spark, data_dir))


# ---------------------------------------------------------------- loading, checks and publishing


def _raw_tables(spark: SparkSession, data_dir: str) -> dict:
    return {name: read_table(spark, data_dir, name) for name in STAR_TABLES}


def pk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.pk_violations(_raw_tables(spark, data_dir))


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fk_orphans(_raw_tables(spark, data_dir))


def star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.load_star_tables(spark, data_dir, output_path(spark, "star"))


def attrition_reports_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.refresh_reports(spark, load_star(spark, data_dir), output_path(spark, "reports"))


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.register_views(spark, load_star(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.dataset_summary(load_star(spark, data_dir))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.export_settled_csv(spark, load_star(spark, data_dir), scratch_path(spark, "fact-csv"))


def monthly_snapshot_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.build_monthly_snapshot(spark, load_star(spark, data_dir), scratch_path(spark, "snapshot"))


# ---------------------------------------------------------------- features and model


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.training_table(load_star(spark, data_dir))


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training(spark, data_dir)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _training(spark, data_dir)
    return features.label_encode(rows, features.Preprocessing(codes=features.fit_codes(rows)))


def clip_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _training(spark, data_dir)
    return features.clip_quantile(rows, features.fit_preprocessing(rows))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _training(spark, data_dir)
    return features.impute_median(rows, features.fit_preprocessing(rows))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _training(spark, data_dir)
    return features.feature_matrix(rows, features.fit_preprocessing(rows))


def approx_overtime_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.approx_overtime_cap(_training(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.split_rows(_training(spark, data_dir)).select("EmploymentSK", "CompensationID", "split")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train = modeling.split_rows(_training(spark, data_dir)).where("split = 'train'")
    return features.balanced_weights(train).select("EmploymentSK", "CompensationID", "AttritionFlag", "weight")


def published_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job's result for a data folder lies, in every run."""
    return output_path(spark, f"{name}-{zlib.crc32(data_dir.encode()):08x}")


def model_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the exit model of a data folder is published."""
    return published_path(spark, data_dir, "exit-model")


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, test, model = modeling.published_on_split(spark, load_star(spark, data_dir), model_dir(spark, data_dir))
    test = test.withColumn("label", test["AttritionFlag"].cast("int"))
    return model.score(test, keep=("EmploymentSK", "CompensationID", "label"))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.model_roundtrip(spark, load_star(spark, data_dir), model_dir(spark, data_dir))


def attrition_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.train_and_publish(spark, load_star(spark, data_dir), model_dir(spark, data_dir))


def batch_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir)
    work = model_dir(spark, data_dir)
    modeling.published_on_split(spark, star, work)
    return modeling.batch_score(spark, star, f"{work}/model", f"{work}/scores")


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_nulls(_training(spark, data_dir).drop("EmploymentSK", "CompensationID"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_balance(_training(spark, data_dir))


def rate_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rate_by_driver(_training(spark, data_dir))


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_histogram(_training(spark, data_dir))


# ---------------------------------------------------------------- briefs


def approx_team_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_team_size(load_star(spark, data_dir))


# ---------------------------------------------------------------- incremental maintenance


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = read_table(spark, data_dir, "fact_employment")
    store = settle.SettledStore(spark, published_path(spark, data_dir, "settled-fact"))
    return settle.incremental_merge(store, fact, settle.delivery_batches(fact, "quarter"))


def attrition_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = read_table(spark, data_dir, "fact_employment")
    store = RevisionStore(spark, published_path(spark, data_dir, "revised-fact"))
    settle.incremental_merge(store, fact, settle.delivery_batches(fact, "year"))
    star = load_star(spark, data_dir)
    return store.history(star.date, star.department)


def _report_store(spark: SparkSession, data_dir: str) -> ReportStore:
    """The maintained reports of a data folder, after merging what was delivered since the last call."""
    fact = read_table(spark, data_dir, "fact_employment")
    store = ReportStore(spark, published_path(spark, data_dir, "maintained-reports"))
    settle.incremental_merge(store, fact, settle.delivery_batches(fact, "year"))
    return store


def maintained_monthly_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_store(spark, data_dir).monthly_attrition(load_star(spark, data_dir))


def maintained_top_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_store(spark, data_dir).top_managers(load_star(spark, data_dir))


def maintained_manager_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_store(spark, data_dir).manager_clustering(load_star(spark, data_dir))


def maintained_cost_of_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vw_cost_of_attrition(_report_store(spark, data_dir).exits(load_star(spark, data_dir)))


# ---------------------------------------------------------------- lasting tables


def dashboard_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog of a data folder, and describe it as a new session reads it."""
    database = f"workforce_{zlib.crc32(data_dir.encode()):08x}"
    root = output_path(spark, database)
    catalog.publish_catalog(spark, load_star(spark, data_dir), root, database)
    later = spark.newSession()
    return catalog.describe_catalog(later, database, catalog.open_catalog(later, root, database))


# ---------------------------------------------------------------- added reports


def hazard_with_manager_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.hazard_with_manager_quality(load_star(spark, data_dir))


def current_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ranked_watchlist(load_star(spark, data_dir), current_only=True)


def regretted_exit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.regretted_exit_concentration(load_star(spark, data_dir))


def risk_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_concentration(load_star(spark, data_dir))


def exit_interview_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return asof.exit_interview_context(load_star(spark, data_dir))


def exit_reasons_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.exit_reasons_by_department(load_star(spark, data_dir))
