"""The twelve reports agree with their reference SQL on the sample data."""

from __future__ import annotations

import pytest
from oracle import assert_matches_sql

from turnstile.operators import reports
from turnstile.operators import reports_sql as S
from turnstile.sources.star import load_star

CASES = [
    (reports.monthly_attrition, S.MONTHLY_ATTRITION_SQL),
    (reports.regretted_by_department, S.REGRETTED_BY_DEPARTMENT_SQL),
    (reports.cost_by_level, S.COST_BY_LEVEL_SQL),
    (reports.tenure_cohorts, S.TENURE_COHORTS_SQL),
    (reports.top_managers, S.TOP_MANAGERS_SQL),
    (reports.ranked_watchlist, S.RANKED_WATCHLIST_SQL),
    (reports.vw_monthly_attrition_by_dept, S.VW_MONTHLY_ATTRITION_BY_DEPT_SQL),
    (reports.vw_regretted_attrition, S.VW_REGRETTED_ATTRITION_SQL),
    (reports.vw_cost_of_attrition, S.VW_COST_OF_ATTRITION_SQL),
    (reports.vw_tenure_cohort, S.VW_TENURE_COHORT_SQL),
    (reports.vw_manager_clustering, S.VW_MANAGER_CLUSTERING_SQL),
    (reports.vw_high_risk_employees, S.VW_HIGH_RISK_EMPLOYEES_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, medium_dir, report, sql):
    df = report(load_star(spark, medium_dir))
    assert assert_matches_sql(df, sql, medium_dir) > 0


def test_exit_totals_agree_across_views(spark, small_dir):
    star = load_star(spark, small_dir)
    totals = [
        reports.vw_monthly_attrition_by_dept(star).agg({"exits": "sum"}).first()[0],
        reports.regretted_by_department(star).agg({"total_exits": "sum"}).first()[0],
        reports.tenure_cohorts(star).agg({"total_exits": "sum"}).first()[0],
    ]
    assert len(set(totals)) == 1
