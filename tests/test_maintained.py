"""Reports added up from stored months equal those over the whole fact, and a delivery touches its own months only."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_matches_sql, normalized
from starfixture import employee, fact, make_star

from turnstile.operators import reports, reports_sql
from turnstile.sources.star import load_star
from turnstile.streaming.maintained import ReportStore
from turnstile.streaming.settle import delivery_batches, incremental_merge


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_maintained_reports_match_reference_sql(spark, data_root, scratch, folder):
    data_dir = f"{data_root}/{folder}"
    star, store = load_star(spark, data_dir), ReportStore(spark, f"{scratch}/store")
    incremental_merge(store, star.fact, delivery_batches(star.fact, "year"))
    left = store.exits(star)
    for report, sql in (
        (store.monthly_attrition(star), reports_sql.VW_MONTHLY_ATTRITION_BY_DEPT_SQL),
        (store.top_managers(star), reports_sql.TOP_MANAGERS_SQL),
        (store.manager_clustering(star), reports_sql.VW_MANAGER_CLUSTERING_SQL),
        (reports.vw_regretted_attrition(left), reports_sql.VW_REGRETTED_ATTRITION_SQL),
        (reports.vw_cost_of_attrition(left), reports_sql.VW_COST_OF_ATTRITION_SQL),
        (reports.vw_tenure_cohort(left), reports_sql.VW_TENURE_COHORT_SQL),
    ):
        assert_matches_sql(report, sql, data_dir)


def test_a_delivery_rewrites_its_own_months_and_takes_exits_back(spark, scratch):
    """Person 2's exit in month 1 is taken back by a later delivery; people who stay count once in their team."""
    people = [employee(i, manager=9) for i in (1, 2, 3, 4, 5, 70)] + [employee(9, level="Manager")]
    first, late = dt.datetime(2023, 3, 3), dt.datetime(2023, 5, 9)
    rows = [fact(100 * month + i, i, month, manager=9, exit=(i, month) in ((2, 1), (70, 2)), loaded=first) for month in (1, 2) for i in (1, 2, 3, 4, 5, 70)]
    star = make_star(spark, dim_employee=people, fact_employment=[*rows, fact(102, 2, 1, manager=9, loaded=late)])
    store = ReportStore(spark, f"{scratch}/store")
    store.merge(star.fact.where("LoadedAt < '2023-05-01'"), 0)

    def files(path: str, month: int) -> list[str]:
        return sorted(f for f in spark.read.parquet(path).inputFiles() if f"SnapshotDateID={month}/" in f)

    assert [(r.team_size, r.team_exits) for r in store.top_managers(star).collect()] == [(6, 2)]
    before = {path: (files(path, 1), files(path, 2)) for path in (store.exits_path, store.teams_path)}
    store.merge(star.fact.where("LoadedAt > '2023-05-01'"), 1)
    for path, (one, two) in before.items():
        assert files(path, 1) != one and files(path, 2) == two
    assert [(r.team_size, r.team_exits) for r in store.top_managers(star).collect()] == [(6, 1)]
    assert normalized(reports.cost_by_level(store.exits(star)).collect()) == normalized(reports.cost_by_level(star).collect())
