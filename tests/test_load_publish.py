"""Key checks, the star load, publishing jobs and file round trips."""

from __future__ import annotations

import gzip

import pytest
from oracle import assert_matches_sql
from turnstile.plans import plans_sql as S
from turnstile.plans import queries as Q
from turnstile.plans.load import load_star_tables, read_loaded

CASES = [
    (Q.pk_violations, S.PK_VIOLATIONS_SQL),
    (Q.fk_orphans, S.FK_ORPHANS_SQL),
    (Q.star_load, S.STAR_LOAD_SQL),
    (Q.attrition_reports_refresh, S.ATTRITION_REPORTS_REFRESH_SQL),
    (Q.register_views, S.REGISTER_VIEWS_SQL),
    (Q.dataset_summary, S.DATASET_SUMMARY_SQL),
    (Q.csv_export, S.CSV_EXPORT_SQL),
    (Q.monthly_snapshot_build, S.MONTHLY_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, query, sql):
    assert_matches_sql(query(spark, medium_dir), sql, medium_dir)


def test_key_checks_find_planted_faults(spark, data_root):
    """The odd copy holds repeated keys and orphans; both checks must report them."""
    odd = f"{data_root}/odd"
    assert Q.pk_violations(spark, odd).count() > 0
    assert Q.fk_orphans(spark, odd).count() > 0
    assert_matches_sql(Q.pk_violations(spark, odd), S.PK_VIOLATIONS_SQL, odd)
    assert_matches_sql(Q.fk_orphans(spark, odd), S.FK_ORPHANS_SQL, odd)


def test_star_load_rerun_gives_same_tables(spark, small_dir, scratch):
    first = sorted(load_star_tables(spark, small_dir, scratch).collect())
    before = read_loaded(spark, scratch, "fact_employment").count()
    second = sorted(load_star_tables(spark, small_dir, scratch).collect())
    assert first == second
    assert read_loaded(spark, scratch, "fact_employment").count() == before
