"""Reference SQL (DuckDB dialect) for the training table, fitted preprocessing and profiles."""

from __future__ import annotations

from turnstile.operators.measures_sql import CURRENT_PAY
from turnstile.operators.reports_sql import AS_OF_SQL, SETTLED_FACT, position_sql

TRAINING_TABLE_SQL = f"""
SELECT f.EmploymentSK, c.CompensationID, f.EmployeeID, f.TenureMonths, f.PerformanceRating, f.EngagementScore,
       f.OvertimeHours, f.PTOHoursUsed, f.AttritionFlag, f.RegrettedAttritionFlag, e.JobLevel, e.EmploymentType,
       e.CommuteDistanceKM, p.DepartmentName, p.DeptTier, s.Region, s.StoreFormat,
       {position_sql("coalesce(f.HourlyRate, f.MonthlySalary * 12)", 3)} AS pay_band_position,
       trunc(({AS_OF_SQL} - c.EffectiveDate) / 30.0)::INTEGER AS months_since_last_raise
FROM {SETTLED_FACT} f
JOIN dim_employee e ON f.EmployeeID = e.EmployeeID
JOIN dim_department p ON f.DepartmentID = p.DepartmentID
JOIN dim_store s ON f.StoreID = s.StoreID
JOIN {CURRENT_PAY} c ON f.EmployeeID = c.EmployeeID
"""

_T = f"WITH t AS ({TRAINING_TABLE_SQL})"
_CATS = ("JobLevel", "EmploymentType", "DeptTier", "Region", "StoreFormat")

LABEL_ENCODE_SQL = f"""
{_T}, codes AS (SELECT {", ".join(f"list_sort(list(DISTINCT coalesce({c}, 'None'))) AS {c}_codes" for c in _CATS)} FROM t)
SELECT EmploymentSK, CompensationID,
       {", ".join(f"(list_position({c}_codes, coalesce({c}, 'None')) - 1)::INTEGER AS {c}_encoded" for c in _CATS)}
FROM t, codes
"""

_STATS = "stats AS (SELECT quantile_cont(OvertimeHours::DOUBLE, 0.99) AS cap, median(pay_band_position::DOUBLE) AS median FROM t)"

CLIP_QUANTILE_SQL = f"""
{_T}, {_STATS}
SELECT EmploymentSK, CompensationID, cap,
       CASE WHEN OvertimeHours IS NULL THEN NULL WHEN OvertimeHours::DOUBLE > cap THEN cap ELSE OvertimeHours::DOUBLE END
         AS OvertimeHours_capped
FROM t, stats
"""

IMPUTE_MEDIAN_SQL = f"""
{_T}, {_STATS}
SELECT EmploymentSK, CompensationID, median, coalesce(pay_band_position::DOUBLE, median) AS pay_band_position_filled
FROM t, stats
"""


def _nan(expr: str) -> str:
    return f"coalesce(({expr})::DOUBLE, 'NaN'::DOUBLE)"


FEATURE_MATRIX_SQL = f"""
{_T}, {_STATS},
codes AS (SELECT {", ".join(f"list_sort(list(DISTINCT coalesce({c}, 'None'))) AS {c}_codes" for c in _CATS)} FROM t)
SELECT EmploymentSK, CompensationID,
       [{_nan("TenureMonths")}, {_nan("PerformanceRating")}, {_nan("EngagementScore")},
        {_nan("CASE WHEN OvertimeHours::DOUBLE > cap THEN cap ELSE OvertimeHours::DOUBLE END")},
        {_nan("PTOHoursUsed")}, {_nan("CommuteDistanceKM")}, {_nan("coalesce(pay_band_position::DOUBLE, median)")},
        {_nan("months_since_last_raise")},
        {", ".join(_nan(f"list_position({c}_codes, coalesce({c}, 'None')) - 1") for c in _CATS)}] AS features,
       AttritionFlag::INTEGER AS label
FROM t, stats, codes
"""

_TRAINING_COLUMNS = (
    "EmployeeID", "TenureMonths", "PerformanceRating", "EngagementScore", "OvertimeHours", "PTOHoursUsed",
    "AttritionFlag", "RegrettedAttritionFlag", "JobLevel", "EmploymentType", "CommuteDistanceKM", "DepartmentName",
    "DeptTier", "Region", "StoreFormat", "pay_band_position", "months_since_last_raise",
)

PROFILE_NULLS_SQL = f"""
{_T}
SELECT * FROM (
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS row_count, "
    f"{len(_TRAINING_COLUMNS)} AS column_count FROM t" for c in _TRAINING_COLUMNS)}
) x WHERE null_count > 0
"""

CLASS_BALANCE_SQL = f"""
{_T}, tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE AttritionFlag) AS e,
                     count(*) FILTER (WHERE RegrettedAttritionFlag) AS r FROM t)
SELECT AttritionFlag AS label, count(*)::BIGINT AS rows, any_value(tot.e)::DOUBLE / any_value(tot.n) AS exit_rate,
       any_value(tot.r)::BIGINT AS regretted_rows, any_value(tot.r)::DOUBLE / any_value(tot.n) AS regretted_share
FROM t, tot GROUP BY AttritionFlag
"""

_BIN = (
    "CASE WHEN TenureMonths > 0 AND TenureMonths <= 3 THEN '0-3m' WHEN TenureMonths > 3 AND TenureMonths <= 12 THEN '3-12m' "
    "WHEN TenureMonths > 12 AND TenureMonths <= 24 THEN '1-2yr' WHEN TenureMonths > 24 AND TenureMonths <= 36 THEN '2-3yr' "
    "WHEN TenureMonths > 36 AND TenureMonths <= 48 THEN '3-4yr' WHEN TenureMonths > 48 AND TenureMonths <= 999 THEN '4+yr' END"
)

RATE_BY_DRIVER_SQL = f"""
{_T}, d AS (
  SELECT 'JobLevel' AS driver, JobLevel AS value, AttritionFlag FROM t
  UNION ALL SELECT 'DeptTier', DeptTier, AttritionFlag FROM t
  UNION ALL SELECT 'Region', Region, AttritionFlag FROM t
  UNION ALL SELECT 'tenure_bin', {_BIN}, AttritionFlag FROM t
)
SELECT driver, value, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE AttritionFlag))::DOUBLE / count(*) AS exit_rate
FROM d WHERE value IS NOT NULL GROUP BY driver, value
"""

CLASS_HISTOGRAM_SQL = f"""
{_T}, v AS (
  SELECT 'EngagementScore' AS variable, AttritionFlag AS label, (EngagementScore * 10000)::HUGEINT AS x FROM t
    WHERE EngagementScore IS NOT NULL
  UNION ALL
  SELECT 'OvertimeHours', AttritionFlag, (OvertimeHours * 10000)::HUGEINT FROM t WHERE OvertimeHours IS NOT NULL
), r AS (SELECT variable, label, min(x) AS lo, max(x) AS hi FROM v GROUP BY ALL),
b AS (
  SELECT v.variable, v.label, lo, hi,
         CASE WHEN hi > lo THEN least((v.x - lo) * 20 // (hi - lo) + 1, 20) ELSE 1 END AS bin
  FROM v JOIN r USING (variable, label)
)
SELECT variable, label, bin::INTEGER AS bin, ((lo * 20 + (bin - 1) * (hi - lo))::DOUBLE / 200000) AS bin_low,
       count(*)::BIGINT AS count
FROM b GROUP BY variable, label, bin, lo, hi
"""
