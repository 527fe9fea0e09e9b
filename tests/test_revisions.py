"""The revision history of reported attrition, and that a delivery touches only the months it holds."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_matches_sql, normalized
from starfixture import fact, make_star

from turnstile.operators.history_sql import ATTRITION_REVISION_HISTORY_SQL
from turnstile.operators.reports import monthly_attrition
from turnstile.plans import queries as Q
from turnstile.sources.star import load_star, read_table
from turnstile.streaming.revisions import RevisionStore
from turnstile.streaming.settle import delivery_batches, incremental_merge


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_reference_sql(spark, data_root, folder):
    assert_matches_sql(Q.attrition_revision_history(spark, f"{data_root}/{folder}"), ATTRITION_REVISION_HISTORY_SQL, f"{data_root}/{folder}")


def test_the_last_revision_is_the_report_however_deliveries_are_split(spark, small_dir, scratch):
    star = load_star(spark, small_dir)
    deliveries = read_table(spark, small_dir, "fact_employment").where("SnapshotDateID < 20")
    histories = []
    for unit in ("quarter", "year"):
        store = RevisionStore(spark, f"{scratch}/{unit}")
        incremental_merge(store, deliveries, delivery_batches(deliveries, unit))
        histories.append(store.history(star.date, star.department).collect())
    assert normalized(histories[0]) == normalized(histories[1])
    last = {}
    for row in sorted(histories[0], key=lambda r: r.delivery_month):
        last[row.snapshot_month, row.DepartmentName] = (row.headcount, row.exits, row.attrition_rate_pct)
    report = monthly_attrition(star.with_settled(store.settled())).collect()
    assert last == {(r.snapshot_month, r.DepartmentName): (r.headcount, r.exits, r.attrition_rate_pct) for r in report}


def test_a_delivery_replaces_the_history_of_its_own_months_only(spark, scratch):
    """An exit reported late in month 1; month 2 is not read again."""
    star = make_star(spark, fact_employment=[
        fact(1, 1, 1, loaded=dt.datetime(2023, 2, 3)), fact(2, 2, 1, loaded=dt.datetime(2023, 2, 3)), fact(3, 1, 2, loaded=dt.datetime(2023, 3, 3)),
        fact(2, 2, 1, exit=True, loaded=dt.datetime(2023, 5, 9)),
    ])
    store = RevisionStore(spark, f"{scratch}/store")
    store.merge(star.fact.where("LoadedAt < '2023-05-01'"), 0)

    def files(month: int) -> list[str]:
        return sorted(f for f in spark.read.parquet(store.revisions_path).where(f"SnapshotDateID = {month}").inputFiles() if f"SnapshotDateID={month}/" in f)

    before = files(1), files(2)
    store.merge(star.fact.where("LoadedAt > '2023-05-01'"), 1)
    assert files(1) != before[0]
    assert files(2) == before[1]
    found = [(r.snapshot_month.month, r.delivery_month.month, r.headcount, r.exits) for r in store.history(star.date, star.department).collect()]
    assert sorted(found) == [(1, 2, 2, 0), (1, 5, 2, 1), (2, 3, 1, 0)]
