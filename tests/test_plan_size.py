"""Joins and aggregates keep to a memory that doesn't grow with the workforce."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F
from starfixture import D, employee, fact, make_star, pay
from turnstile.operators.history import monthly_snapshot
from turnstile.operators.reports import approx_team_size
from turnstile.plans.publish import settled_table
from turnstile.schema import STAR_TABLES
from turnstile.sources.star import load_star
from turnstile.streaming.maintained import team_parts
from turnstile.streaming.settle import settle_log


def plan(df) -> list[str]:
    """The operators of the physical plan, each above its inputs."""
    with contextlib.redirect_stdout(out := io.StringIO()):
        df.explain()
    return [line.lstrip(" :+-*()0123456789") for line in out.getvalue().splitlines()]


def small_star(spark, folder: str):
    """A star read from files, whose sizes the planner knows."""
    people = [employee(1), employee(2, manager=1), employee(3, manager=1)]
    facts = [fact(e * 100 + m, e, m, manager=None if e == 1 else 1) for e in (1, 2, 3) for m in (1, 2, 3)]
    star = make_star(spark, dim_employee=people, fact_employment=facts, dim_compensation=[pay(e, e, D(2022, 1, 1)) for e in (1, 2, 3)])
    for name in STAR_TABLES:
        star.table(name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return load_star(spark, folder)


def month_joins(df) -> list[str]:
    return [re.match(r"\w+", line)[0] for line in plan(df) if re.match(r"\w+Join \[EmployeeID#\w+, FullDate", line)]


def test_snapshot_months_are_not_broadcast(spark, scratch):
    assert month_joins(monthly_snapshot(small_star(spark, scratch))) == ["SortMergeJoin"] * 2


def test_a_task_sketches_only_its_own_managers(spark, scratch):
    teams = approx_team_size(small_star(spark, scratch))
    lines = plan(teams)
    sketch = next(i for i, line in enumerate(lines) if "partial_approx_count_distinct" in line)
    assert lines[sketch + 1].startswith("Exchange hashpartitioning(ManagerID")
    assert [tuple(r) for r in teams.collect()] == [(1, 2)]


def test_rows_delivered_once_are_settled_where_they_are(spark, scratch):
    rows = small_star(spark, scratch).fact
    again = rows.where("EmploymentSK = 101").withColumn("LoadedAt", F.expr("LoadedAt + interval 1 day")).withColumn("TenureMonths", F.lit(99))
    rows.unionByName(again).unionByName(again).write.parquet(f"{scratch}/log")
    settled = settle_log(spark.read.schema(rows.schema).parquet(f"{scratch}/log"))
    lines = plan(settled)
    once = next(i for i, line in enumerate(lines) if "LeftAnti" in line)
    compared = next(i for i, line in enumerate(lines) if line.startswith("Window "))
    assert once < compared and not any(line.startswith("Exchange") for line in lines[once:compared])
    found = {r["EmploymentSK"]: r["TenureMonths"] for r in settled.collect()}
    assert settled.count() == len(found) == rows.count() and [k for k, v in found.items() if v == 99] == [101]


def test_teams_of_a_month_are_shuffled_once(spark, scratch):
    (shuffle,) = [line for line in plan(team_parts(small_star(spark, scratch).fact)) if line.startswith("Exchange")]
    assert re.match(r"Exchange hashpartitioning\(SnapshotDateID#\w+, block#", shuffle)


def test_rows_delivered_once_stay_there_however_small_broadcast_tables_must_be(spark, scratch):
    fact = small_star(spark, scratch).fact
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert not any(line.startswith("SortMergeJoin") for line in plan(settle_log(fact)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_reports_read_the_months_of_an_employee_together(spark, scratch):
    settled = settled_table(spark, small_star(spark, scratch), f"{scratch}/settled").settled
    assert [r["EmployeeID"] for r in settled.collect()] == [1, 1, 1, 2, 2, 2, 3, 3, 3]
