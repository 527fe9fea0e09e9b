"""As-of joins at any date or time against a search through all events."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from oracle import assert_matches_sql

from turnstile.operators.asof import latest_event
from turnstile.operators.asof_sql import EXIT_INTERVIEW_CONTEXT_SQL
from turnstile.plans import queries as Q


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exit_interview_context_matches_reference_sql(spark, data_root, folder):
    assert_matches_sql(Q.exit_interview_context(spark, f"{data_root}/{folder}"), EXIT_INTERVIEW_CONTEXT_SQL, f"{data_root}/{folder}")


@pytest.mark.parametrize("unit,span,kind", [("days", "month", "date"), ("minutes", "hour", "timestamp")])
def test_latest_event_equals_a_search_through_all(spark, unit, span, kind):
    """Key 1 holds half of all rows; times repeat, and some keys, times and values are NULL."""
    draw = random.Random(11)
    start = dt.date(2023, 1, 1) if kind == "date" else dt.datetime(2023, 1, 1)

    def moment() -> object:
        return None if draw.random() < 0.02 else start + dt.timedelta(**{unit: draw.randrange(700)})

    def person() -> int | None:
        return draw.choice([1] * 12 + [*range(2, 13), None])

    events = [(person(), moment(), k, draw.choice([None, k * 2])) for k in range(1500)]
    rows = [(k, person(), moment(), "kept") for k in range(1500)]
    table = spark.createDataFrame(rows, f"row int, EmployeeID long, asked {kind}, _extra string")
    known = spark.createDataFrame(events, f"EmployeeID long, happened {kind}, number int, value int")
    out = latest_event(table, "asked", known, "happened", "number", ["value"], "found", span=span).collect()
    assert len(out) == len(rows)
    found = {r.row: None if r.found is None else tuple(r.found) for r in out}
    for row, key, asked, _ in rows:
        past = [(at, n, v) for k, at, n, v in events if None not in (k, key, at, asked) and k == key and at <= asked]
        assert found[row] == max(past, key=lambda e: e[:2], default=None)
