"""The dashboard views as Spark SQL, for catalogs that outlast a session.

Each is the report of the same name in :mod:`turnstile.operators.reports`. Rates and means divide
decimals with a dozen places or more before they are rounded, half away from zero.
"""

from __future__ import annotations

from turnstile.settings import DATA_AS_OF, DEFAULT_REPLACEMENT_FACTOR, HOURS_PER_YEAR, REPLACEMENT_FACTORS, RiskRules

R = RiskRules()


def _mean(total: str, count: str, scale: int) -> str:
    quotient = f"try_divide(CAST({total} AS decimal(24,2)), CAST({count} AS decimal(12,0)))"
    return f"CAST(round({quotient}, {scale}) AS decimal(10,{scale}))"


def _percent(part: str, whole: str, scale: int) -> str:
    return _mean(f"100 * {part}", whole, scale)


EXITS = "count_if(f.AttritionFlag)"
REGRETTED = "count_if(f.RegrettedAttritionFlag)"
FACTOR = (
    "CAST(CASE e.JobLevel "
    + " ".join(f"WHEN '{level}' THEN {factor}" for level, factor in REPLACEMENT_FACTORS.items())
    + f" ELSE {DEFAULT_REPLACEMENT_FACTOR} END AS decimal(3,2))"
)
PAY = f"CAST(CASE WHEN e.EmploymentType = 'Hourly' THEN f.HourlyRate * {HOURS_PER_YEAR} ELSE f.MonthlySalary * 12 END AS decimal(18,2))"
BAND = """CASE WHEN f.TenureMonths < 3 THEN '1. 0-3 months' WHEN f.TenureMonths < 12 THEN '2. 3-12 months'
    WHEN f.TenureMonths < 24 THEN '3. 1-2 years' WHEN f.TenureMonths < 36 THEN '4. 2-3 years'
    WHEN f.TenureMonths < 48 THEN '5. 3-4 years' ELSE '6. 4+ years' END"""
RAISE_DAYS = f"datediff(DATE'{DATA_AS_OF}', c.EffectiveDate)"
FLAGS = {
    "flag_low_engagement": f"f.EngagementScore < {R.low_engagement_below}",
    "flag_high_overtime": f"f.OvertimeHours > {R.high_overtime_above}",
    "flag_long_commute": f"e.CommuteDistanceKM > {R.long_commute_above}",
    "flag_no_raise_1yr": f"{RAISE_DAYS} > {R.no_raise_days_above}",
    "flag_low_pto_use": f"f.PTOHoursUsed < {R.low_pto_below}",
    "flag_tenure_spike_1yr": f"f.TenureMonths BETWEEN {R.tenure_spike_1yr[0]} AND {R.tenure_spike_1yr[1]}",
    "flag_tenure_spike_4yr": f"f.TenureMonths BETWEEN {R.tenure_spike_4yr[0]} AND {R.tenure_spike_4yr[1]}",
}
POSITION = """CAST(round(try_divide(CAST(coalesce(f.HourlyRate, f.MonthlySalary * 12) - c.PayBandMin AS decimal(20,2)),
    c.PayBandMax - c.PayBandMin), 2) AS decimal(10,2))"""


def view_statements(database: str) -> dict[str, str]:
    """The query of each view over the tables of ``database``."""
    fact = f"{database}.fact_employment f"
    month = f"JOIN {database}.dim_date d ON f.SnapshotDateID = d.DateID"
    employee = f"JOIN {database}.dim_employee e ON f.EmployeeID = e.EmployeeID"
    manager = f"JOIN {database}.dim_employee m ON f.ManagerID = m.EmployeeID"
    department = f"JOIN {database}.dim_department p ON f.DepartmentID = p.DepartmentID"
    store = f"JOIN {database}.dim_store s ON f.StoreID = s.StoreID"
    pay = f"JOIN {database}.dim_compensation c ON f.EmployeeID = c.EmployeeID AND c.IsCurrent"
    flags = ", ".join(f"CASE WHEN {test} THEN 1 ELSE 0 END AS {name}" for name, test in FLAGS.items())
    return {
        "vw_monthly_attrition_by_dept": f"""
            SELECT d.FullDate AS snapshot_month, d.Year, d.Month, d.MonthName, d.FiscalQuarter, p.DepartmentName, p.DeptTier,
                   count(*) AS headcount, {EXITS} AS exits, {REGRETTED} AS regretted_exits,
                   {_percent(EXITS, "count(*)", 2)} AS attrition_rate_pct, {_percent(REGRETTED, "count(*)", 2)} AS regretted_rate_pct
            FROM {fact} {month} {department}
            GROUP BY d.FullDate, d.Year, d.Month, d.MonthName, d.FiscalQuarter, p.DepartmentName, p.DeptTier""",
        "vw_regretted_attrition": f"""
            SELECT p.DepartmentName, p.DeptTier, s.Region, e.JobLevel, d.FiscalQuarter, d.Year, count(*) AS total_exits,
                   {REGRETTED} AS regretted_exits, count_if(NOT f.RegrettedAttritionFlag) AS non_regretted_exits,
                   {_percent(REGRETTED, "count(*)", 1)} AS regretted_pct
            FROM {fact} {employee} {department} {store} {month}
            WHERE f.AttritionFlag
            GROUP BY p.DepartmentName, p.DeptTier, s.Region, e.JobLevel, d.FiscalQuarter, d.Year""",
        "vw_cost_of_attrition": f"""
            SELECT e.JobLevel, e.EmploymentType, p.DepartmentName, s.Region, d.Year, d.FiscalQuarter, count(*) AS total_exits,
                   CAST({_mean(f"sum({PAY})", f"count({PAY})", 0)} AS decimal(20,0)) AS avg_annual_salary,
                   CAST(round(sum({PAY} * {FACTOR}), 0) AS decimal(20,0)) AS total_replacement_cost,
                   {FACTOR} AS replacement_cost_factor
            FROM {fact} {employee} {department} {store} {month}
            WHERE f.AttritionFlag
            GROUP BY e.JobLevel, e.EmploymentType, p.DepartmentName, s.Region, d.Year, d.FiscalQuarter""",
        "vw_tenure_cohort": f"""
            SELECT {BAND} AS tenure_band, p.DepartmentName, e.JobLevel, count(*) AS total_exits, {REGRETTED} AS regretted_exits,
                   {_mean("sum(f.EngagementScore)", "count(f.EngagementScore)", 2)} AS avg_engagement_at_exit,
                   {_mean("sum(f.PerformanceRating)", "count(f.PerformanceRating)", 2)} AS avg_performance_at_exit,
                   {_mean("sum(f.OvertimeHours)", "count(f.OvertimeHours)", 1)} AS avg_overtime_at_exit
            FROM {fact} {employee} {department}
            WHERE f.AttritionFlag
            GROUP BY {BAND}, p.DepartmentName, e.JobLevel""",
        "vw_manager_clustering": f"""
            SELECT m.EmployeeID AS manager_id, m.FullName AS manager_name, m.JobLevel AS manager_level, p.DepartmentName, s.Region,
                   count(DISTINCT f.EmployeeID) AS team_headcount, {EXITS} AS team_exits, {REGRETTED} AS team_regretted_exits,
                   {_percent(EXITS, "count(DISTINCT f.EmployeeID)", 1)} AS team_attrition_rate_pct,
                   {_mean("sum(f.EngagementScore)", "count(f.EngagementScore)", 2)} AS avg_team_engagement
            FROM {fact} {manager} {department} {store}
            GROUP BY m.EmployeeID, m.FullName, m.JobLevel, p.DepartmentName, s.Region
            HAVING count(DISTINCT f.EmployeeID) >= 5""",
        "vw_high_risk_employees": f"""
            SELECT *, CASE WHEN risk_flag_count >= {R.high_tier_at} THEN 'High' WHEN risk_flag_count >= {R.medium_tier_at} THEN 'Medium' ELSE 'Low' END AS risk_tier
            FROM (SELECT *, {" + ".join(FLAGS)} AS risk_flag_count FROM (
              SELECT f.EmploymentSK, c.CompensationID, f.SnapshotDateID, f.EmployeeID, e.FullName, e.JobLevel, e.EmploymentType,
                   e.CommuteDistanceKM, p.DepartmentName, p.DeptTier, s.StoreName, s.Region, m.FullName AS manager_name, f.TenureMonths,
                   f.PerformanceRating, f.EngagementScore, f.OvertimeHours, f.PTOHoursUsed, f.PTOHoursAvailable,
                   {POSITION} AS pay_band_position,
                   c.PayBandMin, c.PayBandMax, c.EffectiveDate AS last_raise_date, {RAISE_DAYS} AS days_since_last_raise, {flags}
              FROM {fact} {employee} {department} {store} {pay} {manager}
              WHERE f.IsActive))""",
    }
