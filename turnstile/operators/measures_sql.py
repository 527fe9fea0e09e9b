"""Reference SQL (DuckDB dialect) for the row-level measures and the published joins."""

from __future__ import annotations

from turnstile.operators.reports_sql import (
    ANNUAL_PAY_SQL_EXPR,
    AS_OF_SQL,
    FACTOR_SQL_EXPR,
    SETTLED_FACT,
    flags_sql,
    position_sql,
    rate_sql,
    tenure_band_sql,
)
from turnstile.schema import FACT_COLUMNS

# Settled fact columns in table order, with the delivery time as a plain UTC timestamp.
FACT_SELECT = ", ".join(f"f.{c}" if c != "LoadedAt" else "f.LoadedAt::TIMESTAMP AS LoadedAt" for c in FACT_COLUMNS)

EXIT_ROWS_SQL = f"SELECT {FACT_SELECT} FROM {SETTLED_FACT} f WHERE f.AttritionFlag"

ANNUAL_PAY_SQL = f"""
SELECT f.EmploymentSK, e.EmploymentType, {ANNUAL_PAY_SQL_EXPR} AS annual_pay
FROM {SETTLED_FACT} f JOIN dim_employee e ON f.EmployeeID = e.EmployeeID
"""

REPLACEMENT_COST_SQL = f"""
SELECT EmploymentSK, JobLevel, annual_pay, replacement_cost_factor,
       (annual_pay * replacement_cost_factor)::DECIMAL(21,4) AS replacement_cost
FROM (
  SELECT f.EmploymentSK, e.JobLevel, {ANNUAL_PAY_SQL_EXPR} AS annual_pay,
         {FACTOR_SQL_EXPR.format(lvl="e.JobLevel")} AS replacement_cost_factor
  FROM {SETTLED_FACT} f JOIN dim_employee e ON f.EmployeeID = e.EmployeeID
  WHERE f.AttritionFlag
) x
"""

TENURE_BAND_SQL = f"""
SELECT EmploymentSK, TenureMonths, {tenure_band_sql("TenureMonths", False)} AS tenure_band,
       {tenure_band_sql("TenureMonths", True)} AS tenure_band_numbered
FROM {SETTLED_FACT} f
"""

CUT_BINS_SQL = f"""
SELECT EmploymentSK, TenureMonths,
       CASE WHEN TenureMonths > 0 AND TenureMonths <= 3 THEN '0-3m'
            WHEN TenureMonths > 3 AND TenureMonths <= 12 THEN '3-12m'
            WHEN TenureMonths > 12 AND TenureMonths <= 24 THEN '1-2yr'
            WHEN TenureMonths > 24 AND TenureMonths <= 36 THEN '2-3yr'
            WHEN TenureMonths > 36 AND TenureMonths <= 48 THEN '3-4yr'
            WHEN TenureMonths > 48 AND TenureMonths <= 999 THEN '4+yr' END AS tenure_bin
FROM {SETTLED_FACT} f
"""

CURRENT_PAY = "(SELECT * FROM dim_compensation WHERE IsCurrent)"

PAY_BAND_POSITION_SQL = f"""
SELECT f.EmploymentSK, c.CompensationID,
       {position_sql("f.HourlyRate", 2)} AS position_hourly,
       {position_sql("coalesce(f.HourlyRate, f.MonthlySalary * 12)", 2)} AS position_both,
       {position_sql("coalesce(f.HourlyRate, f.MonthlySalary * 12)", 3)} AS position_both_3
FROM {SETTLED_FACT} f JOIN {CURRENT_PAY} c ON f.EmployeeID = c.EmployeeID
"""

SCORED_FROM = f"""
FROM {SETTLED_FACT} f
JOIN dim_employee e ON f.EmployeeID = e.EmployeeID
JOIN {CURRENT_PAY} c ON f.EmployeeID = c.EmployeeID
"""

_FLAGS = flags_sql()

RISK_FLAGS_SQL = f"""
SELECT f.EmploymentSK, c.CompensationID, {", ".join(f"{v} AS {k}" for k, v in _FLAGS.items())}
{SCORED_FROM}
"""

RULE_RISK_TIER_SQL = f"""
SELECT EmploymentSK, CompensationID, risk_flag_count,
       CASE WHEN risk_flag_count >= 4 THEN 'High' WHEN risk_flag_count >= 2 THEN 'Medium' ELSE 'Low' END AS risk_tier
FROM (SELECT f.EmploymentSK, c.CompensationID, ({" + ".join(_FLAGS.values())})::INTEGER AS risk_flag_count {SCORED_FROM}) x
"""

RAISE_RECENCY_SQL = f"""
SELECT CompensationID, EmployeeID, EffectiveDate,
       ({AS_OF_SQL} - EffectiveDate)::INTEGER AS days_since_last_raise,
       trunc(({AS_OF_SQL} - EffectiveDate) / 30.0)::INTEGER AS months_since_last_raise
FROM {CURRENT_PAY} c
"""


def _add(cond: str, weight: float) -> str:
    return f"(CASE WHEN {cond} THEN {weight!r}::DOUBLE ELSE 0.0::DOUBLE END)"


_PAY = "coalesce(f.HourlyRate, f.MonthlySalary * 12)"
_WIDTH = "(c.PayBandMax - c.PayBandMin)"
_LOW_BAND = (
    f"(CASE WHEN {_WIDTH} > 0 THEN 4 * ({_PAY} - c.PayBandMin) < {_WIDTH} "
    f"WHEN {_WIDTH} < 0 THEN 4 * ({_PAY} - c.PayBandMin) > {_WIDTH} ELSE false END)"
)
HAZARD_LOG_ODDS_SQL = " + ".join(
    [
        "(-4.2)::DOUBLE",
        _add("f.TenureMonths < 3", 0.5),
        _add("f.TenureMonths BETWEEN 10 AND 14", 0.9),
        _add("f.TenureMonths BETWEEN 34 AND 50", 0.6),
        _add(_LOW_BAND, 0.8),
        _add("f.EngagementScore < 2.5", 1.1),
        _add("f.EngagementScore >= 2.5 AND f.EngagementScore < 3.2", 0.4),
        _add("0.7 < 0.4", 0.7),
        _add("f.OvertimeHours > 15", 0.5),
        _add("e.CommuteDistanceKM > 25", 0.3),
    ]
)

HAZARD_SCORE_SQL = f"""
SELECT f.EmploymentSK, c.CompensationID,
       least(greatest(1.0::DOUBLE / (1.0::DOUBLE + exp(-({HAZARD_LOG_ODDS_SQL}))), 0.002::DOUBLE), 0.35::DOUBLE) AS hazard
{SCORED_FROM}
"""

# ---------------------------------------------------------------- joins

STAR_JOIN_SQL = f"""
SELECT f.EmploymentSK, e.FullName, e.JobLevel, p.DepartmentName, p.DeptTier, s.StoreName, s.Region, d.FullDate
FROM {SETTLED_FACT} f
JOIN dim_employee e ON f.EmployeeID = e.EmployeeID
JOIN dim_department p ON f.DepartmentID = p.DepartmentID
JOIN dim_store s ON f.StoreID = s.StoreID
JOIN dim_date d ON f.SnapshotDateID = d.DateID
"""

MANAGER_JOIN_SQL = f"""
SELECT f.EmploymentSK, f.ManagerID, m.FullName AS manager_name, m.JobLevel AS manager_level
FROM {SETTLED_FACT} f JOIN dim_employee m ON f.ManagerID = m.EmployeeID
"""

CURRENT_VERSION_JOIN_SQL = f"""
SELECT f.EmploymentSK, c.CompensationID, c.EffectiveDate, c.PayRate, c.PayBandMin, c.PayBandMax
FROM {SETTLED_FACT} f JOIN {CURRENT_PAY} c ON f.EmployeeID = c.EmployeeID
"""

EXIT_COMMENTS_JOIN_SQL = """
SELECT x.ExitID, p.DepartmentName, x.ExitDate, x.ExitInterviewText
FROM dim_exitinterview x
JOIN dim_employee e ON x.EmployeeID = e.EmployeeID
JOIN dim_department p ON e.DepartmentID = p.DepartmentID
WHERE x.ExitInterviewText IS NOT NULL
"""

RECENT_EXIT_COMMENTS_SQL = f"""
SELECT DepartmentName, rank::INTEGER AS rank, ExitID, ExitDate, ExitInterviewText
FROM (SELECT *, row_number() OVER (PARTITION BY DepartmentName ORDER BY ExitDate DESC, ExitID DESC) AS rank
      FROM ({EXIT_COMMENTS_JOIN_SQL}) j) r
WHERE rank <= 20
"""

RISK_CONCENTRATION_SQL = f"""
WITH newest AS (
  SELECT f.*, c.CompensationID, c.EffectiveDate, c.PayRate, c.PayBandMin, c.PayBandMax, e.JobLevel, e.EmploymentType, e.CommuteDistanceKM,
         ({" + ".join(_FLAGS.values())}) >= 4 AS high,
         {ANNUAL_PAY_SQL_EXPR} * {FACTOR_SQL_EXPR.format(lvl="e.JobLevel")} AS cost
  {SCORED_FROM}
  WHERE f.SnapshotDateID = (SELECT max(SnapshotDateID) FROM fact_employment)
    AND f.EmployeeID NOT IN (SELECT EmployeeID FROM {SETTLED_FACT} x WHERE AttritionFlag AND EmployeeID IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY f.EmploymentSK ORDER BY c.EffectiveDate DESC NULLS LAST, c.CompensationID DESC) = 1
), g AS (
  SELECT 'department' AS "grouping", DepartmentID AS group_id, * FROM newest
  UNION ALL SELECT 'store', StoreID, * FROM newest
  UNION ALL SELECT 'manager', ManagerID, * FROM newest
)
SELECT "grouping", group_id, count(*)::BIGINT AS employees, count(*) FILTER (WHERE high)::BIGINT AS high_risk,
       count(*) FILTER (WHERE high AND PerformanceRating >= 4)::BIGINT AS high_performers_at_risk,
       {rate_sql("count(*) FILTER (WHERE high)", "count(*)", 1)} AS high_risk_pct,
       round(coalesce(sum(cost) FILTER (WHERE high), 0), 0)::DECIMAL(20,0) AS cost_at_risk
FROM g WHERE group_id IS NOT NULL GROUP BY 1, 2
"""

REGRETTED_EXIT_CONCENTRATION_SQL = f"""
WITH m AS (
  SELECT ManagerID, count(*) FILTER (WHERE RegrettedAttritionFlag) AS n FROM {SETTLED_FACT} f WHERE ManagerID IS NOT NULL GROUP BY 1
), r AS (
  SELECT *, row_number() OVER w AS place, sum(n) OVER w AS running, sum(n) OVER () AS exits, count(*) OVER () AS managers
  FROM m WINDOW w AS (ORDER BY n DESC, ManagerID ROWS UNBOUNDED PRECEDING)
)
SELECT ManagerID, place::BIGINT AS manager_rank, n::BIGINT AS regretted_exits,
       {rate_sql("running", "exits", 2)}::DECIMAL(5,2) AS running_exit_pct, {rate_sql("place", "managers", 2)}::DECIMAL(5,2) AS running_manager_pct
FROM r WHERE n > 0
"""

EARLY_WARNING_SQL = f"""
WITH s AS (SELECT f.*, d.FullDate AS month FROM {SETTLED_FACT} f JOIN dim_date d ON d.DateID = f.SnapshotDateID),
x AS (SELECT EmployeeID, min(month) AS exit_month FROM s WHERE AttritionFlag GROUP BY 1),
pay AS (
  SELECT s.EmploymentSK, c.EffectiveDate, c.PayBandMin, c.PayBandMax
  FROM s JOIN dim_compensation c ON c.EmployeeID = s.EmployeeID AND c.EffectiveDate <= s.month
  QUALIFY row_number() OVER (PARTITION BY s.EmploymentSK ORDER BY c.EffectiveDate DESC, c.CompensationID DESC) = 1
), level AS (
  SELECT s.EmploymentSK, p.JobLevel FROM s JOIN dim_promotionhistory p ON p.EmployeeID = s.EmployeeID AND p.EffectiveDate <= s.month
  QUALIFY row_number() OVER (PARTITION BY s.EmploymentSK ORDER BY p.EffectiveDate DESC, p.PromotionID DESC) = 1
)
SELECT f.EmploymentSK, f.EmployeeID, f.month, f.TenureMonths, f.PerformanceRating, f.EngagementScore, f.OvertimeHours, f.PTOHoursUsed,
       level.JobLevel, {position_sql("coalesce(f.HourlyRate, f.MonthlySalary * 12)", 3).replace("c.", "pay.")} AS pay_band_position,
       (f.month - pay.EffectiveDate)::INTEGER AS days_since_last_raise,
       CASE WHEN f.month + INTERVAL 3 MONTH <= (SELECT max(month) FROM s)
            THEN coalesce(x.exit_month <= f.month + INTERVAL 3 MONTH, false) END AS exit_within_3_months
FROM s f LEFT JOIN x USING (EmployeeID) LEFT JOIN pay USING (EmploymentSK) LEFT JOIN level USING (EmploymentSK)
WHERE x.exit_month IS NULL OR f.month < x.exit_month
"""
