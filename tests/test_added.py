"""Laws of the added reports: the full scorecard and the current-staff watchlist."""

from __future__ import annotations

from pyspark.sql import functions as F

from turnstile.operators import measures, reports
from turnstile.sources.star import load_star


def test_full_scorecard_bounds_and_agreement(spark, medium_dir):
    star = load_star(spark, medium_dir)
    full = measures.hazard_with_manager_quality(star)
    plain = measures.hazard_score(star).withColumnRenamed("hazard", "plain")
    rows = full.join(plain, on=["EmploymentSK", "CompensationID"])
    assert rows.count() == plain.count()
    bad = rows.where(
        (F.col("hazard") < 0.002) | (F.col("hazard") > 0.35)
        | (F.col("manager_quality") < 0) | (F.col("manager_quality") > 1)
        | ((F.col("manager_quality") >= 0.4) & (F.col("hazard") != F.col("plain")))
        | ((F.col("manager_quality") < 0.4) & (F.col("hazard") < F.col("plain")))
    )
    assert bad.count() == 0


def test_current_staff_has_no_leavers(spark, small_dir):
    """Made-up months: 1 stays, 2 left in the newest month, 3 left before, 4 left but has one row too many."""
    star = load_star(spark, small_dir)
    months = {1: [(59, False), (60, False)], 2: [(59, False), (60, True)], 3: [(58, True)], 4: [(59, True), (60, False)]}
    rows = [(e * 100 + m, e, m, left) for e, seen in months.items() for m, left in seen]
    fact = spark.createDataFrame(rows, "EmploymentSK long, EmployeeID long, SnapshotDateID long, AttritionFlag boolean")
    assert [r["EmploymentSK"] for r in reports.current_staff(star.with_settled(fact)).collect()] == [160]


def test_exit_reasons_match_reference_sql(spark, medium_dir):
    from oracle import assert_matches_sql

    from turnstile.operators.reports_sql import EXIT_REASONS_SQL

    assert assert_matches_sql(reports.exit_reasons_by_department(load_star(spark, medium_dir)), EXIT_REASONS_SQL, medium_dir)


def test_current_watchlist_matches_reference_sql(spark, medium_dir):
    from oracle import assert_matches_sql

    from turnstile.operators.reports_sql import CURRENT_WATCHLIST_SQL

    assert_matches_sql(reports.ranked_watchlist(load_star(spark, medium_dir), current_only=True), CURRENT_WATCHLIST_SQL, medium_dir)
