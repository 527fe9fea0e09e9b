"""Reference SQL (DuckDB dialect) for the loading, checking and publishing jobs."""

from __future__ import annotations

from turnstile.operators import reports_sql as R
from turnstile.operators.history_sql import MONTHLY_SNAPSHOT_BUILD_SQL
from turnstile.operators.measures_sql import FACT_SELECT
from turnstile.schema import FOREIGN_KEYS, PRIMARY_KEYS, STAR_TABLES

PK_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k}::BIGINT AS key_value, count(*)::BIGINT AS row_count FROM {t} "
    f"GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in PRIMARY_KEYS.items()
)

FK_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{col}' AS link, c.{col}::BIGINT AS key_value, count(*)::BIGINT AS row_count FROM {c} c "
    f"WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL) GROUP BY c.{col}"
    for c, col, p, pk in FOREIGN_KEYS
)


def _kept(table: str) -> str:
    if table == "fact_employment":
        return f"(SELECT count(*) FROM {R.SETTLED_FACT} f)"
    return f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d)"


STAR_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS rows_read, {_kept(t)}::BIGINT AS rows_kept"
    for t in STAR_TABLES
)

_REPORT_SQL = {
    "monthly_attrition": R.MONTHLY_ATTRITION_SQL,
    "regretted_by_department": R.REGRETTED_BY_DEPARTMENT_SQL,
    "cost_by_level": R.COST_BY_LEVEL_SQL,
    "tenure_cohorts": R.TENURE_COHORTS_SQL,
    "top_managers": R.TOP_MANAGERS_SQL,
    "ranked_watchlist": R.RANKED_WATCHLIST_SQL,
    "vw_monthly_attrition_by_dept": R.VW_MONTHLY_ATTRITION_BY_DEPT_SQL,
    "vw_regretted_attrition": R.VW_REGRETTED_ATTRITION_SQL,
    "vw_cost_of_attrition": R.VW_COST_OF_ATTRITION_SQL,
    "vw_tenure_cohort": R.VW_TENURE_COHORT_SQL,
    "vw_manager_clustering": R.VW_MANAGER_CLUSTERING_SQL,
    "vw_high_risk_employees": R.VW_HIGH_RISK_EMPLOYEES_SQL,
}

ATTRITION_REPORTS_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS report, (SELECT count(*) FROM ({sql}) q)::BIGINT AS row_count" for n, sql in _REPORT_SQL.items()
)


def _registered_count(name: str) -> str:
    if name == "fact_employment":
        return f"(SELECT count(*) FROM {R.SETTLED_FACT} f)"
    if name in _REPORT_SQL:
        return f"(SELECT count(*) FROM ({_REPORT_SQL[name]}) q)"
    return f"(SELECT count(*) FROM {name})"


REGISTER_VIEWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS view_name, {_registered_count(n)}::BIGINT AS row_count"
    for n in [*STAR_TABLES, *(k for k in _REPORT_SQL if k.startswith("vw_"))]
)

DATASET_SUMMARY_SQL = f"""
SELECT e.n::BIGINT AS employees, f.n::BIGINT AS fact_rows, x.n::BIGINT AS exits,
       CASE WHEN e.n > 0 THEN x.n::DOUBLE / e.n END AS exit_share,
       x.r::BIGINT AS regretted_exits,
       CASE WHEN x.k > 0 THEN x.r::DOUBLE / x.k END AS regretted_share
FROM (SELECT count(*) AS n FROM dim_employee) e,
     (SELECT count(*) AS n FROM {R.SETTLED_FACT} s) f,
     (SELECT count(*) AS n, count(*) FILTER (WHERE RegrettedExit) AS r, count(RegrettedExit) AS k FROM dim_exitinterview) x
"""

CSV_EXPORT_SQL = f"SELECT {FACT_SELECT} FROM {R.SETTLED_FACT} f"

MONTHLY_SNAPSHOT_SQL = MONTHLY_SNAPSHOT_BUILD_SQL
