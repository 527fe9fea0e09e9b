"""Reference SQL (DuckDB dialect) for the twelve reports, used by the test-suite.

Each statement reads the raw tables registered under their own names and
settles the fact itself. Rates and means are rounded half away from zero in
exact integer arithmetic, then cast to the reported decimal type.
"""

from __future__ import annotations

SETTLED_FACT = (
    "(SELECT * FROM fact_employment "
    "QUALIFY row_number() OVER (PARTITION BY EmploymentSK ORDER BY LoadedAt DESC) = 1)"
)


def rate_sql(num: str, den: str, k: int) -> str:
    """SQL for 100 * num / den (non-negative integers) rounded half up to k decimals."""
    return (
        f"CASE WHEN ({den}) > 0 THEN "
        f"((((({num})::HUGEINT * {200 * 10**k} + ({den})) // (2 * ({den})::HUGEINT)))::DOUBLE / {10**k})"
        f"::DECIMAL(10,{k}) END"
    )


def mean_sql(total: str, count: str, k: int, input_scale: int = 0) -> str:
    """SQL for total / count rounded half away from zero to k decimals (total exact, scale input_scale)."""
    a = f"((({total}) * {10**input_scale})::HUGEINT * {10**k})"
    b = f"(({count})::HUGEINT * {10**input_scale})"
    return (
        f"CASE WHEN ({count}) > 0 THEN "
        f"((sign({a}) * ((2 * abs({a}) + {b}) // (2 * {b})))::DOUBLE / {10**k})::DECIMAL(10,{k}) END"
    )


def round0_sql(total: str, input_scale: int) -> str:
    """SQL rounding an exact decimal half away from zero to a whole number, as DECIMAL(20,0)."""
    a = f"(({total}) * {10**input_scale})::HUGEINT"
    b = 10**input_scale
    return f"(sign({a}) * ((2 * abs({a}) + {b}) // (2 * {b})))::DECIMAL(20,0)"


ANNUAL_PAY_SQL_EXPR = (
    "(CASE WHEN e.EmploymentType = 'Hourly' THEN f.HourlyRate * 2080 ELSE f.MonthlySalary * 12 END)::DECIMAL(18,2)"
)
FACTOR_SQL_EXPR = (
    "(CASE {lvl} WHEN 'Frontline' THEN 0.5 WHEN 'Team Lead' THEN 0.75 WHEN 'Store Manager' THEN 1.5 "
    "WHEN 'Regional' THEN 2.0 WHEN 'Corporate' THEN 2.0 ELSE 1.0 END)::DECIMAL(3,2)"
)

MONTHLY_ATTRITION_SQL = f"""
SELECT FullDate AS snapshot_month, FiscalQuarter, DepartmentName, DeptTier,
       count(*)::BIGINT AS headcount,
       count(*) FILTER (WHERE AttritionFlag)::BIGINT AS exits,
       {rate_sql("count(*) FILTER (WHERE AttritionFlag)", "count(*)", 2)} AS attrition_rate_pct
FROM {SETTLED_FACT} f
JOIN dim_date d ON f.SnapshotDateID = d.DateID
JOIN dim_department p ON f.DepartmentID = p.DepartmentID
GROUP BY ALL
ORDER BY snapshot_month, attrition_rate_pct DESC
"""

VW_MONTHLY_ATTRITION_BY_DEPT_SQL = f"""
SELECT FullDate AS snapshot_month, Year, Month, MonthName, FiscalQuarter, DepartmentName, DeptTier,
       count(*)::BIGINT AS headcount,
       count(*) FILTER (WHERE AttritionFlag)::BIGINT AS exits,
       count(*) FILTER (WHERE RegrettedAttritionFlag)::BIGINT AS regretted_exits,
       {rate_sql("count(*) FILTER (WHERE AttritionFlag)", "count(*)", 2)} AS attrition_rate_pct,
       {rate_sql("count(*) FILTER (WHERE RegrettedAttritionFlag)", "count(*)", 2)} AS regretted_rate_pct
FROM {SETTLED_FACT} f
JOIN dim_date d ON f.SnapshotDateID = d.DateID
JOIN dim_department p ON f.DepartmentID = p.DepartmentID
GROUP BY ALL
"""

REGRETTED_BY_DEPARTMENT_SQL = f"""
SELECT DepartmentName,
       count(*)::BIGINT AS total_exits,
       count(*) FILTER (WHERE RegrettedAttritionFlag)::BIGINT AS regretted_exits,
       count(*) FILTER (WHERE NOT RegrettedAttritionFlag)::BIGINT AS non_regretted_exits,
       {rate_sql("count(*) FILTER (WHERE RegrettedAttritionFlag)", "count(*)", 1)} AS regretted_pct
FROM {SETTLED_FACT} f
JOIN dim_department p ON f.DepartmentID = p.DepartmentID
WHERE f.AttritionFlag
GROUP BY DepartmentName
ORDER BY regretted_exits DESC
"""

VW_REGRETTED_ATTRITION_SQL = f"""
SELECT DepartmentName, DeptTier, Region, JobLevel, FiscalQuarter, Year,
       count(*)::BIGINT AS total_exits,
       count(*) FILTER (WHERE RegrettedAttritionFlag)::BIGINT AS regretted_exits,
       count(*) FILTER (WHERE NOT RegrettedAttritionFlag)::BIGINT AS non_regretted_exits,
       {rate_sql("count(*) FILTER (WHERE RegrettedAttritionFlag)", "count(*)", 1)} AS regretted_pct
FROM {SETTLED_FACT} f
JOIN dim_employee e ON f.EmployeeID = e.EmployeeID
JOIN dim_department p ON f.DepartmentID = p.DepartmentID
JOIN dim_store s ON f.StoreID = s.StoreID
JOIN dim_date d ON f.SnapshotDateID = d.DateID
WHERE f.AttritionFlag
GROUP BY ALL
"""

_COST_ROWS = f"""
SELECT e.JobLevel, e.EmploymentType, f.DepartmentID, f.StoreID, f.SnapshotDateID,
       {ANNUAL_PAY_SQL_EXPR} AS pay,
       {FACTOR_SQL_EXPR.format(lvl="e.JobLevel")} AS factor
FROM {SETTLED_FACT} f
JOIN dim_employee e ON f.EmployeeID = e.EmployeeID
WHERE f.AttritionFlag
"""

COST_BY_LEVEL_SQL = f"""
SELECT JobLevel,
       count(*)::BIGINT AS total_exits,
       {mean_sql("sum(pay)", "count(pay)", 0, 2)}::DECIMAL(20,0) AS avg_annual_salary,
       {mean_sql("sum(pay) * any_value(factor)", "count(pay)", 0, 4)}::DECIMAL(20,0) AS avg_replacement_cost,
       {round0_sql("sum(pay * factor)", 4)} AS total_replacement_cost
FROM ({_COST_ROWS}) c
GROUP BY JobLevel
ORDER BY total_replacement_cost DESC NULLS LAST
"""

VW_COST_OF_ATTRITION_SQL = f"""
SELECT JobLevel, EmploymentType, DepartmentName, Region, Year, FiscalQuarter,
       count(*)::BIGINT AS total_exits,
       {mean_sql("sum(pay)", "count(pay)", 0, 2)}::DECIMAL(20,0) AS avg_annual_salary,
       {round0_sql("sum(pay * factor)", 4)} AS total_replacement_cost,
       any_value(factor) AS replacement_cost_factor
FROM ({_COST_ROWS}) c
JOIN dim_department p ON c.DepartmentID = p.DepartmentID
JOIN dim_store s ON c.StoreID = s.StoreID
JOIN dim_date d ON c.SnapshotDateID = d.DateID
GROUP BY JobLevel, EmploymentType, DepartmentName, Region, Year, FiscalQuarter
"""

TENURE_BAND_SQL_EXPR = (
    "CASE WHEN {t} < 3 THEN '{p1}0-3 months' WHEN {t} < 12 THEN '{p2}3-12 months' "
    "WHEN {t} < 24 THEN '{p3}1-2 years' WHEN {t} < 36 THEN '{p4}2-3 years' "
    "WHEN {t} < 48 THEN '{p5}3-4 years' ELSE '{p6}4+ years' END"
)


def tenure_band_sql(t: str, numbered: bool) -> str:
    prefixes = {f"p{i}": (f"{i}. " if numbered else "") for i in range(1, 7)}
    return TENURE_BAND_SQL_EXPR.format(t=t, **prefixes)


TENURE_COHORTS_SQL = f"""
SELECT {tenure_band_sql("TenureMonths", False)} AS tenure_band,
       count(*)::BIGINT AS total_exits,
       count(*) FILTER (WHERE RegrettedAttritionFlag)::BIGINT AS regretted_exits,
       {mean_sql("sum(EngagementScore)", "count(EngagementScore)", 2, 2)} AS avg_engagement_at_exit,
       {mean_sql("sum(PerformanceRating)", "count(PerformanceRating)", 2, 0)} AS avg_performance_at_exit
FROM {SETTLED_FACT} f
WHERE AttritionFlag
GROUP BY 1
ORDER BY min(TenureMonths)
"""

VW_TENURE_COHORT_SQL = f"""
SELECT {tenure_band_sql("f.TenureMonths", True)} AS tenure_band, DepartmentName, e.JobLevel,
       count(*)::BIGINT AS total_exits,
       count(*) FILTER (WHERE RegrettedAttritionFlag)::BIGINT AS regretted_exits,
       {mean_sql("sum(f.EngagementScore)", "count(f.EngagementScore)", 2, 2)} AS avg_engagement_at_exit,
       {mean_sql("sum(f.PerformanceRating)", "count(f.PerformanceRating)", 2, 0)} AS avg_performance_at_exit,
       {mean_sql("sum(f.OvertimeHours)", "count(f.OvertimeHours)", 1, 1)} AS avg_overtime_at_exit
FROM {SETTLED_FACT} f
JOIN dim_employee e ON f.EmployeeID = e.EmployeeID
JOIN dim_department p ON f.DepartmentID = p.DepartmentID
WHERE AttritionFlag
GROUP BY 1, 2, 3
"""

TOP_MANAGERS_SQL = f"""
SELECT m.EmployeeID AS manager_id, m.FullName AS manager_name, m.JobLevel AS manager_level,
       count(DISTINCT f.EmployeeID)::BIGINT AS team_size,
       count(*) FILTER (WHERE AttritionFlag)::BIGINT AS team_exits,
       count(*) FILTER (WHERE RegrettedAttritionFlag)::BIGINT AS team_regretted_exits,
       {rate_sql("count(*) FILTER (WHERE AttritionFlag)", "count(DISTINCT f.EmployeeID)", 1)} AS team_attrition_rate_pct
FROM {SETTLED_FACT} f
JOIN dim_employee m ON f.ManagerID = m.EmployeeID
GROUP BY 1, 2, 3
HAVING count(DISTINCT f.EmployeeID) >= 5
ORDER BY team_attrition_rate_pct DESC, manager_id
LIMIT 20
"""

VW_MANAGER_CLUSTERING_SQL = f"""
SELECT m.EmployeeID AS manager_id, m.FullName AS manager_name, m.JobLevel AS manager_level, DepartmentName, Region,
       count(DISTINCT f.EmployeeID)::BIGINT AS team_headcount,
       count(*) FILTER (WHERE AttritionFlag)::BIGINT AS team_exits,
       count(*) FILTER (WHERE RegrettedAttritionFlag)::BIGINT AS team_regretted_exits,
       {rate_sql("count(*) FILTER (WHERE AttritionFlag)", "count(DISTINCT f.EmployeeID)", 1)} AS team_attrition_rate_pct,
       {mean_sql("sum(f.EngagementScore)", "count(f.EngagementScore)", 2, 2)} AS avg_team_engagement
FROM {SETTLED_FACT} f
JOIN dim_employee m ON f.ManagerID = m.EmployeeID
JOIN dim_department p ON f.DepartmentID = p.DepartmentID
JOIN dim_store s ON f.StoreID = s.StoreID
GROUP BY 1, 2, 3, 4, 5
HAVING count(DISTINCT f.EmployeeID) >= 5
"""

AS_OF_SQL = "DATE '2026-01-01'"


def flags_sql(prefix_f: str = "f", prefix_e: str = "e", prefix_c: str = "c") -> dict[str, str]:
    """SQL for the seven 0/1 risk flags over fact, employee and current pay rows."""
    return {
        "flag_low_engagement": f"CASE WHEN {prefix_f}.EngagementScore < 3.0 THEN 1 ELSE 0 END",
        "flag_high_overtime": f"CASE WHEN {prefix_f}.OvertimeHours > 15 THEN 1 ELSE 0 END",
        "flag_long_commute": f"CASE WHEN {prefix_e}.CommuteDistanceKM > 25 THEN 1 ELSE 0 END",
        "flag_no_raise_1yr": f"CASE WHEN {AS_OF_SQL} - {prefix_c}.EffectiveDate > 365 THEN 1 ELSE 0 END",
        "flag_low_pto_use": f"CASE WHEN {prefix_f}.PTOHoursUsed < 8 THEN 1 ELSE 0 END",
        "flag_tenure_spike_1yr": f"CASE WHEN {prefix_f}.TenureMonths BETWEEN 10 AND 14 THEN 1 ELSE 0 END",
        "flag_tenure_spike_4yr": f"CASE WHEN {prefix_f}.TenureMonths BETWEEN 34 AND 50 THEN 1 ELSE 0 END",
    }


def position_sql(pay: str, k: int) -> str:
    """SQL for the band position of ``pay`` rounded half away from zero to k decimals (NULL for zero width)."""
    n = f"((({pay}) - c.PayBandMin) * 100)::HUGEINT"
    w = "((c.PayBandMax - c.PayBandMin) * 100)::HUGEINT"
    return (
        f"CASE WHEN {w} <> 0 THEN ((sign({n}) * sign({w}) * ((2 * abs({n}) * {10**k} + abs({w})) // (2 * abs({w}))))"
        f"::DOUBLE / {10**k})::DECIMAL(10,{k}) END"
    )


_F = flags_sql()
_SIX = [n for n in _F if n != "flag_low_pto_use"]

WATCHLIST_FROM = f"""
FROM {SETTLED_FACT} f
JOIN dim_employee e ON f.EmployeeID = e.EmployeeID
JOIN dim_department p ON f.DepartmentID = p.DepartmentID
JOIN dim_store s ON f.StoreID = s.StoreID
JOIN (SELECT * FROM dim_compensation WHERE IsCurrent) c ON f.EmployeeID = c.EmployeeID
"""

RANKED_WATCHLIST_SQL = f"""
SELECT f.EmploymentSK, c.CompensationID, f.EmployeeID, e.FullName, e.JobLevel, e.EmploymentType, p.DepartmentName,
       s.Region, f.TenureMonths, f.PerformanceRating, f.EngagementScore, f.OvertimeHours, e.CommuteDistanceKM,
       {position_sql("f.HourlyRate", 2)} AS pay_band_position,
       ({AS_OF_SQL} - c.EffectiveDate)::INTEGER AS days_since_last_raise,
       {", ".join(f"{_F[n]} AS {n}" for n in _SIX)},
       ({" + ".join(_F[n] for n in _SIX)})::INTEGER AS risk_flag_count
{WATCHLIST_FROM}
WHERE f.IsActive
ORDER BY risk_flag_count DESC, f.EngagementScore ASC NULLS LAST
"""

_TIER = "CASE WHEN risk_flag_count >= 4 THEN 'High' WHEN risk_flag_count >= 2 THEN 'Medium' ELSE 'Low' END"

HIGH_RISK_ROWS_SQL = f"""
SELECT f.EmploymentSK, c.CompensationID, f.SnapshotDateID, f.EmployeeID, e.FullName, e.JobLevel, e.EmploymentType,
       e.CommuteDistanceKM, p.DepartmentName, p.DeptTier, s.StoreName, s.Region, m.FullName AS manager_name,
       f.TenureMonths, f.PerformanceRating, f.EngagementScore, f.OvertimeHours, f.PTOHoursUsed, f.PTOHoursAvailable,
       {position_sql("coalesce(f.HourlyRate, f.MonthlySalary * 12)", 2)} AS pay_band_position,
       c.PayBandMin, c.PayBandMax, c.EffectiveDate AS last_raise_date,
       ({AS_OF_SQL} - c.EffectiveDate)::INTEGER AS days_since_last_raise,
       {", ".join(f"{_F[n]} AS {n}" for n in _F)},
       ({" + ".join(_F[n] for n in _F)})::INTEGER AS risk_flag_count
{WATCHLIST_FROM}
JOIN dim_employee m ON f.ManagerID = m.EmployeeID
WHERE f.IsActive
"""

VW_HIGH_RISK_EMPLOYEES_SQL = f"SELECT *, {_TIER} AS risk_tier FROM ({HIGH_RISK_ROWS_SQL}) h"

CURRENT_WATCHLIST_SQL = f"""
SELECT w.* FROM ({RANKED_WATCHLIST_SQL.replace("ORDER BY risk_flag_count DESC, f.EngagementScore ASC NULLS LAST", "")}) w
JOIN {SETTLED_FACT} f2 ON f2.EmploymentSK = w.EmploymentSK
WHERE f2.SnapshotDateID = (SELECT max(SnapshotDateID) FROM fact_employment)
  AND f2.EmployeeID NOT IN (SELECT EmployeeID FROM {SETTLED_FACT} x WHERE AttritionFlag)
"""

EXIT_REASONS_SQL = """
WITH first AS (SELECT * FROM dim_exitinterview QUALIFY row_number() OVER (PARTITION BY EmployeeID ORDER BY ExitID) = 1),
counts AS (
  SELECT DepartmentName, year(ExitDate)::INT AS exit_year, lower(trim(ExitReasonCategory)) AS exit_reason,
         count(*) AS exits, count(*) FILTER (RegrettedExit) AS regretted_exits
  FROM first JOIN dim_employee USING (EmployeeID) JOIN dim_department USING (DepartmentID) GROUP BY ALL)
SELECT *, round((100 * exits / sum(exits) OVER (PARTITION BY DepartmentName, exit_year))::DECIMAL(18, 10), 1)::DECIMAL(10, 1) AS share_pct
FROM counts
"""
