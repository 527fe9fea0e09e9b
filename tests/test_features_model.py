"""Model features against reference SQL, laws of the split and weights, and the forest's contracts."""

from __future__ import annotations

import pandas as pd
import pytest
from oracle import assert_matches_sql
from pyspark.sql import functions as F

from turnstile.operators import features as X
from turnstile.operators import features_sql as S
from turnstile.operators import reports
from turnstile.operators.joins import with_manager
from turnstile.plans import modeling
from turnstile.plans import queries as Q
from turnstile.settings import ForestParams
from turnstile.sources.star import load_star

CASES = [
    (Q.training_table, S.TRAINING_TABLE_SQL),
    (Q.label_encode, S.LABEL_ENCODE_SQL),
    (Q.clip_quantile, S.CLIP_QUANTILE_SQL),
    (Q.impute_median, S.IMPUTE_MEDIAN_SQL),
    (Q.feature_matrix, S.FEATURE_MATRIX_SQL),
    (Q.profile_nulls, S.PROFILE_NULLS_SQL),
    (Q.class_balance, S.CLASS_BALANCE_SQL),
    (Q.rate_by_driver, S.RATE_BY_DRIVER_SQL),
    (Q.class_histogram, S.CLASS_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, query, sql):
    assert_matches_sql(query(spark, medium_dir), sql, medium_dir)


def test_stratified_split_is_exact_and_stable(spark, medium_dir):
    rows = X.training_table(load_star(spark, medium_dir))
    split = X.stratified_split(rows)
    counts = {(r.AttritionFlag, r.split): r["count"] for r in split.groupBy("AttritionFlag", "split").count().collect()}
    for label in (True, False):
        n = counts.get((label, "test"), 0) + counts.get((label, "train"), 0)
        assert counts.get((label, "test"), 0) == int(n * 0.2 + 0.5)
    again = X.stratified_split(rows.repartition(5).orderBy(F.rand(7)))
    key = ["EmploymentSK", "CompensationID"]
    a = {(r.EmploymentSK, r.CompensationID): r.split for r in split.select(*key, "split").collect()}
    b = {(r.EmploymentSK, r.CompensationID): r.split for r in again.select(*key, "split").collect()}
    assert a == b


def test_stratified_split_small_classes(spark):
    rows = spark.createDataFrame([(i, 1, i % 7 == 0) for i in range(40)], "EmploymentSK long, CompensationID long, AttritionFlag boolean")
    counts = {(r.AttritionFlag, r.split): r["count"] for r in X.stratified_split(rows).groupBy("AttritionFlag", "split").count().collect()}
    assert counts[(True, "test")] == 1 and counts[(False, "test")] == 7


def test_balanced_weights_sum_per_class(spark, medium_dir):
    train = modeling.split_rows(X.training_table(load_star(spark, medium_dir))).where("split = 'train'")
    w = X.balanced_weights(train)
    n = w.count()
    sums = [r[1] for r in w.groupBy("AttritionFlag").agg(F.sum("weight")).collect()]
    assert all(s == pytest.approx(n / len(sums)) for s in sums)


def test_approx_overtime_cap_rank_tolerance(spark, medium_dir):
    rows = X.training_table(load_star(spark, medium_dir))
    cap = X.approx_overtime_cap(rows).first().cap_approx
    values = sorted(float(r[0]) for r in rows.select("OvertimeHours").where("OvertimeHours IS NOT NULL").collect())
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == cap]
    assert ranks and any(abs(r - 0.99 * n) <= 0.001 * n + 1 for r in ranks)


def test_approx_team_size_error_bounds(spark, medium_dir):
    star = load_star(spark, medium_dir)
    approx = reports.approx_team_size(star)
    exact = with_manager(star.settled, star.employee).groupBy("ManagerID").agg(F.count_distinct("EmployeeID").alias("exact"))
    rows = approx.join(exact, on="ManagerID").collect()
    errors = [abs(r.team_size_approx - r.exact) for r in rows]
    assert len(rows) == exact.count()
    assert all(e <= 0.15 * r.exact + 1 for e, r in zip(errors, rows))
    assert sum(e <= 0.05 * r.exact + 1 for e, r in zip(errors, rows)) >= 0.95 * len(rows)


@pytest.fixture(scope="module")
def small_model(spark, data_root, tmp_path_factory):
    star = load_star(spark, f"{data_root}/sf0.01")
    work = str(tmp_path_factory.mktemp("model"))
    rows, train, test, model = modeling.fit_on_split(spark, star, work, ForestParams(num_trees=12))
    return rows, train, test, model, work


def test_predictions_are_probabilities(spark, small_model):
    _, _, test, model, _ = small_model
    scored = model.score(test).collect()
    assert all(0.0 <= r.attrition_probability <= 1.0 for r in scored)
    assert all(r.prediction == int(r.attrition_probability > 0.5) for r in scored)
