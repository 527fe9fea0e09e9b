"""Reference SQL (DuckDB dialect) for the history-building operators."""

from __future__ import annotations

from turnstile.operators.measures_sql import CURRENT_PAY, FACT_SELECT
from turnstile.operators.reports_sql import AS_OF_SQL, SETTLED_FACT, rate_sql

MONTH_CALENDAR_SQL = """
WITH b AS (SELECT date_trunc('month', min(FullDate))::DATE AS s, count(*) AS n FROM dim_date),
m AS (SELECT i, (s + to_months(i::INTEGER))::DATE AS d FROM b, range(0, n) t(i))
SELECT (i + 1)::BIGINT AS DateID, d AS FullDate, year(d)::INTEGER AS Year, month(d)::INTEGER AS Month,
       strftime(d, '%b') AS MonthName, 'Q' || quarter(d) || ' ' || year(d) AS FiscalQuarter
FROM m
"""

SCD2_HISTORY_SQL = """
SELECT CompensationID, EmployeeID, EffectiveDate,
       (lead(EffectiveDate) OVER w - 1)::DATE AS EndDate,
       lead(EffectiveDate) OVER w IS NULL AS IsCurrent
FROM dim_compensation
WINDOW w AS (PARTITION BY EmployeeID ORDER BY EffectiveDate, CompensationID)
"""

PROMOTION_HISTORY_SQL = """
SELECT EmployeeID AS PromotionID, EmployeeID, HireDate AS EffectiveDate, NULL::DATE AS EndDate, JobLevel, true AS IsCurrent
FROM dim_employee
"""

LATEST_PAY_SQL = """
SELECT EmployeeID, EffectiveDate AS last_raise_date, PayRate
FROM dim_compensation
QUALIFY row_number() OVER (PARTITION BY EmployeeID ORDER BY EffectiveDate DESC, CompensationID DESC) = 1
"""

SURVEY_SCHEDULE_SQL = f"""
SELECT EmployeeID, w::INTEGER AS wave, (HireDate + (90 * (w + 1))::INTEGER)::DATE AS due_date
FROM (SELECT EmployeeID, HireDate,
             unnest(range(0, CASE WHEN {AS_OF_SQL} - HireDate > 0 THEN ({AS_OF_SQL} - HireDate - 1) // 90 ELSE 0 END)) AS w
      FROM dim_employee) s
"""

SNAPSHOT_EXPAND_SQL = """
SELECT e.EmployeeID, d.DateID,
       (12 * (year(d.FullDate) - year(e.HireDate)) + (month(d.FullDate) - month(e.HireDate)))::INTEGER AS TenureMonths
FROM dim_employee e JOIN dim_date d ON d.FullDate >= e.HireDate
"""

ASOF_JOIN_SQL = f"""
SELECT EmploymentSK, survey_id,
       CASE WHEN survey_id IS NULL THEN 3.50::DECIMAL(4,2) ELSE score END AS survey_engagement
FROM (
  SELECT f.EmploymentSK, s.SurveyID AS survey_id, s.EngagementScore AS score
  FROM {SETTLED_FACT} f
  JOIN dim_date d ON f.SnapshotDateID = d.DateID
  LEFT JOIN dim_engagementsurvey s ON s.EmployeeID = f.EmployeeID AND s.SurveyDate <= d.FullDate
  QUALIFY row_number() OVER (PARTITION BY f.EmploymentSK ORDER BY s.SurveyDate DESC NULLS LAST, s.SurveyID DESC NULLS LAST) = 1
) x
"""

STOP_AT_FIRST_EXIT_SQL = f"""
SELECT {FACT_SELECT}
FROM {SETTLED_FACT} f
LEFT JOIN (SELECT EmployeeID, min(SnapshotDateID) AS first_exit FROM {SETTLED_FACT} x WHERE AttritionFlag GROUP BY 1) x
  ON f.EmployeeID = x.EmployeeID
WHERE x.first_exit IS NULL OR f.SnapshotDateID <= x.first_exit
"""

_REGRET = "coalesce(PerformanceRating >= 4, false) AND NOT coalesce(contains(ExitReasonCategory, 'Involuntary'), false)"

EXIT_EVENTS_SQL = f"""
WITH leavers AS (
  SELECT EmployeeID, SnapshotDateID, PerformanceRating FROM {SETTLED_FACT} f WHERE AttritionFlag
  QUALIFY row_number() OVER (PARTITION BY EmployeeID ORDER BY SnapshotDateID) = 1
), firsts AS (
  SELECT * FROM dim_exitinterview QUALIFY row_number() OVER (PARTITION BY EmployeeID ORDER BY ExitID) = 1
)
SELECT l.EmployeeID, d.FullDate AS ExitDate, i.ExitReasonCategory, i.ExitInterviewText,
       ({_REGRET}) AS RegrettedExit,
       CASE WHEN {_REGRET} THEN 'Y' ELSE i.WouldRehire END AS WouldRehire
FROM leavers l JOIN dim_date d ON l.SnapshotDateID = d.DateID
LEFT JOIN firsts i ON l.EmployeeID = i.EmployeeID
"""

REGRETTED_LABELS_SQL = f"""
SELECT i.ExitID, f.EmploymentSK,
       coalesce(f.PerformanceRating >= 4, false) AS fact_regretted,
       coalesce(f.PerformanceRating >= 4, false) AND NOT coalesce(contains(i.ExitReasonCategory, 'Involuntary'), false)
         AS interview_regretted
FROM dim_exitinterview i
JOIN {SETTLED_FACT} f ON f.EmployeeID = i.EmployeeID AND f.AttritionFlag
JOIN dim_date d ON f.SnapshotDateID = d.DateID AND d.FullDate = date_trunc('month', i.ExitDate)::DATE
"""

MONTHLY_SNAPSHOT_BUILD_SQL = """
WITH ex AS (SELECT EmployeeID, date_trunc('month', min(ExitDate))::DATE AS exit_month FROM dim_exitinterview GROUP BY 1),
months AS (
  SELECT e.EmployeeID, d.DateID, d.FullDate, x.exit_month,
         (12 * (year(d.FullDate) - year(e.HireDate)) + (month(d.FullDate) - month(e.HireDate)))::INTEGER AS TenureMonths
  FROM dim_employee e JOIN dim_date d ON d.FullDate >= e.HireDate
  LEFT JOIN ex x ON x.EmployeeID = e.EmployeeID
  WHERE x.exit_month IS NULL OR d.FullDate <= x.exit_month
), eng AS (
  SELECT m.EmployeeID, m.DateID, s.EngagementScore
  FROM months m JOIN dim_engagementsurvey s
    ON s.EmployeeID = m.EmployeeID AND s.SurveyDate <= m.FullDate AND s.EngagementScore IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m.EmployeeID, m.DateID ORDER BY s.SurveyDate DESC, s.SurveyID DESC) = 1
), pay AS (
  SELECT m.EmployeeID, m.DateID, c.PayRate
  FROM months m JOIN dim_compensation c ON c.EmployeeID = m.EmployeeID AND c.EffectiveDate <= m.FullDate
  QUALIFY row_number() OVER (PARTITION BY m.EmployeeID, m.DateID ORDER BY c.EffectiveDate DESC, c.CompensationID DESC) = 1
)
SELECT m.EmployeeID * 100 + m.DateID AS EmploymentSK, m.EmployeeID, m.DateID AS SnapshotDateID, m.TenureMonths,
       coalesce(g.EngagementScore, 3.50::DECIMAL(4,2)) AS EngagementScore, p.PayRate,
       coalesce(m.FullDate = m.exit_month, false) AS AttritionFlag
FROM months m
LEFT JOIN eng g ON g.EmployeeID = m.EmployeeID AND g.DateID = m.DateID
LEFT JOIN pay p ON p.EmployeeID = m.EmployeeID AND p.DateID = m.DateID
"""

PAY_COLUMNS_SQL = f"""
SELECT e.EmployeeID, c.CompensationID,
       CASE WHEN e.JobLevel IN ('Frontline', 'Team Lead') THEN 'Hourly' ELSE 'Salaried' END AS derived_type,
       c.PayBandMin, c.PayBandMax,
       CASE WHEN e.JobLevel IN ('Frontline', 'Team Lead') THEN c.PayRate END AS HourlyRate,
       CASE WHEN e.JobLevel IN ('Frontline', 'Team Lead') THEN NULL
            ELSE ((sign(c.PayRate * 100) * ((2 * abs((c.PayRate * 100)::HUGEINT) + 12) // 24))::DOUBLE / 100)::DECIMAL(12,2)
       END AS MonthlySalary
FROM dim_employee e JOIN {CURRENT_PAY} c ON e.EmployeeID = c.EmployeeID
"""

ATTRITION_REVISION_HISTORY_SQL = f"""
WITH loads AS (SELECT *, date_trunc('month', LoadedAt)::DATE AS delivery FROM fact_employment),
shown AS (SELECT DISTINCT SnapshotDateID, delivery FROM loads),
known AS (
  SELECT l.*, s.delivery AS delivery_month FROM shown s JOIN loads l ON l.SnapshotDateID = s.SnapshotDateID AND l.delivery <= s.delivery
  QUALIFY row_number() OVER (PARTITION BY s.delivery, l.EmploymentSK ORDER BY l.LoadedAt DESC) = 1)
SELECT FullDate AS snapshot_month, DepartmentName, delivery_month, count(*)::BIGINT AS headcount,
       count(*) FILTER (WHERE AttritionFlag)::BIGINT AS exits, {rate_sql("count(*) FILTER (WHERE AttritionFlag)", "count(*)", 2)} AS attrition_rate_pct
FROM known k JOIN dim_date d ON k.SnapshotDateID = d.DateID JOIN dim_department p ON k.DepartmentID = p.DepartmentID
GROUP BY ALL
"""
