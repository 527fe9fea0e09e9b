"""Fact rows without a parent are held, and released when the parent arrives."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import normalized
from starfixture import fact

from turnstile.schema import FACT_COLUMNS, FACT_EMPLOYMENT
from turnstile.streaming.quarantine import GuardedStore


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


@pytest.fixture()
def parents(spark):
    """Keys 1 of every table, employee 7 from the tenth of January, and store 3 from the twentieth."""
    always = [(name, 1, dt.datetime(1970, 1, 1)) for name in ("dim_employee", "dim_date", "dim_department", "dim_store")]
    rows = [*always, ("dim_employee", 7, at(10)), ("dim_store", 3, at(20))]
    return spark.createDataFrame(rows, "parent_table string, key long, arrived_at timestamp")


@pytest.fixture()
def deliveries(spark):
    def rows(*changes: dict):
        full = [fact(sk=0, eid=1, month=1) | change for change in changes]
        return spark.createDataFrame([tuple(r[c] for c in FACT_COLUMNS) for r in full], FACT_EMPLOYMENT)

    return rows


def accepted(store: GuardedStore) -> set[tuple]:
    return {(r.EmploymentSK, r.LoadedAt.day) for r in store.settled().collect()}


def held(store: GuardedStore) -> dict[tuple, tuple]:
    return {(r.EmploymentSK, r.LoadedAt.day): (r.missing_parents, r.released_at) for r in store.quarantine().collect()}


def test_orphans_are_held_until_their_parents_arrive(spark, scratch, parents, deliveries):
    first = deliveries(
        {"EmploymentSK": 1, "LoadedAt": at(2)},
        {"EmploymentSK": 2, "LoadedAt": at(2), "EmployeeID": 7, "StoreID": 3},
        {"EmploymentSK": 3, "LoadedAt": at(2), "ManagerID": 99},
        {"EmploymentSK": 4, "LoadedAt": at(3), "ManagerID": 7, "DepartmentID": None},
    )
    store = GuardedStore(spark, f"{scratch}/store", parents.where("arrived_at < '2024-01-05'"))
    store.merge(first, 0)
    assert accepted(store) == {(1, 2)}
    assert held(store) == {(2, 2): (["EmployeeID", "StoreID"], None), (3, 2): (["ManagerID"], None), (4, 3): (["ManagerID"], None)}

    # The employee arrives; the newer delivery of row 4 is there before the held one is released.
    store = GuardedStore(spark, f"{scratch}/store", parents.where("arrived_at < '2024-01-15'"))
    store.merge(deliveries({"EmploymentSK": 4, "LoadedAt": at(12)}), 1)
    assert accepted(store) == {(1, 2), (4, 12)}
    assert held(store)[4, 3] == (["ManagerID"], at(10))

    store = GuardedStore(spark, f"{scratch}/store", parents)
    store.merge(deliveries(), 2)
    assert accepted(store) == {(1, 2), (2, 2), (4, 12)}
    assert held(store) == {(2, 2): (["EmployeeID", "StoreID"], at(20)), (3, 2): (["ManagerID"], None), (4, 3): (["ManagerID"], at(10))}
    kept = store.quarantine().where("EmploymentSK = 2").select(*FACT_COLUMNS).first()
    assert kept == first.where("EmploymentSK = 2").first()


def test_merging_again_and_other_batches_give_the_same(spark, scratch, parents, deliveries):
    rows = deliveries(*({"EmploymentSK": k, "LoadedAt": at(1 + k), "EmployeeID": 7 if k % 2 else 1, "StoreID": 3 if k % 5 == 0 else 1} for k in range(25)))
    whole, parts = GuardedStore(spark, f"{scratch}/whole", parents), GuardedStore(spark, f"{scratch}/parts", parents)
    whole.merge(rows, 0)
    for batch_id, part in ((0, "LoadedAt < '2024-01-09'"), (1, "LoadedAt >= '2024-01-09'"), (1, "LoadedAt >= '2024-01-09'"), (2, "LoadedAt > '2024-01-07'")):
        parts.merge(rows.where(part), batch_id)
    assert accepted(whole) == accepted(parts) == {(k, 1 + k) for k in range(25)}
    assert normalized(whole.quarantine().collect()) == normalized(parts.quarantine().collect())
