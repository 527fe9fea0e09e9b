"""The SQL catalog: names that a later session reads, views that follow their tables, joins without a shuffle."""

from __future__ import annotations

import re

import pytest
from oracle import normalized

from turnstile.operators.reports import ranked_watchlist
from turnstile.plans import catalog
from turnstile.plans.publish import VIEWS
from turnstile.schema import STAR_TABLES
from turnstile.sources.star import load_star

DATABASE = "catalog_test"


@pytest.fixture(scope="module")
def star(spark, data_root):
    return load_star(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def root(spark, star, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("catalog"))
    catalog.publish_catalog(spark, star, path, DATABASE, buckets=4)
    return path


@pytest.mark.parametrize("name", VIEWS)
def test_views_equal_the_reports(spark, star, root, name):
    view, report = spark.newSession().table(f"{DATABASE}.{name}"), VIEWS[name](star)
    assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in report.schema]
    assert normalized(view.collect()) == normalized(report.collect())


def test_a_metastore_that_lost_the_names_gets_them_back(spark, root):
    spark.sql(f"DROP VIEW {DATABASE}.vw_tenure_cohort")
    before = spark.table(f"{DATABASE}.dim_employee").count()
    spark.sql(f"DROP TABLE {DATABASE}.dim_employee")
    later = spark.newSession()
    assert catalog.open_catalog(later, root, DATABASE) == [*STAR_TABLES, *VIEWS]
    assert later.table(f"{DATABASE}.dim_employee").count() == before
    assert later.table(f"{DATABASE}.vw_tenure_cohort").count() > 0


def test_views_follow_the_tables_and_a_rerun_replaces(spark, star, root, tmp_path):
    def exits() -> int:
        return sum(r.exits for r in spark.newSession().table("replaced.vw_monthly_attrition_by_dept").collect())

    first = star.with_settled(star.settled.where("not AttritionFlag"))
    catalog.publish_catalog(spark, first, str(tmp_path), "replaced", buckets=2)
    assert exits() == 0
    for _ in range(2):
        names = catalog.publish_catalog(spark, star, str(tmp_path), "replaced", buckets=2)
        assert exits() == sum(r.exits for r in VIEWS["vw_monthly_attrition_by_dept"](star).collect())
    described = catalog.describe_catalog(spark.newSession(), "replaced", names).collect()
    assert len({(r.object_name, r.column_name) for r in described}) == len(described)
    rows = {r.object_name: r.row_count for r in described}
    assert rows["fact_employment"] == star.settled.count()
    assert set(rows) == set(names)


def test_employee_and_pay_joins_need_no_shuffle(spark, root):
    """With tables too large to broadcast, the watchlist is shuffled for its stores and its order only."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    watchlist = ranked_watchlist(catalog.catalog_star(session, DATABASE))
    plan = watchlist._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan
    assert not re.search(r"Exchange hashpartitioning\(EmployeeID", plan)
