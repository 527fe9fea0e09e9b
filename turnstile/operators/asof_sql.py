"""Reference SQL (DuckDB dialect) for the as-of reports, used by the test-suite."""

from __future__ import annotations


def _latest(table: str, columns: str, at: str, order: str, until: str, where: str = "true") -> str:
    """The latest record of the leaver dated until a given day."""
    return (
        f"LEFT JOIN LATERAL (SELECT {columns} FROM {table} r WHERE r.EmployeeID = x.EmployeeID AND r.{at} <= {until} AND {where} "
        f"ORDER BY r.{at} DESC, r.{order} DESC LIMIT 1)"
    )


EXIT_INTERVIEW_CONTEXT_SQL = f"""
SELECT x.ExitID, x.EmployeeID, c.CompensationID, (x.ExitDate - c.EffectiveDate)::INTEGER AS days_since_last_raise, l.JobLevel,
       s.SurveyID, s.EngagementScore, (s.EngagementScore - e.EngagementScore)::DECIMAL(5,2) AS engagement_change
FROM dim_exitinterview x
{_latest("dim_compensation", "CompensationID, EffectiveDate", "EffectiveDate", "CompensationID", "x.ExitDate")} c ON true
{_latest("dim_promotionhistory", "JobLevel", "EffectiveDate", "PromotionID", "x.ExitDate")} l ON true
{_latest("dim_engagementsurvey", "SurveyID, EngagementScore", "SurveyDate", "SurveyID", "x.ExitDate", "r.EngagementScore IS NOT NULL")} s ON true
{_latest("dim_engagementsurvey", "EngagementScore", "SurveyDate", "SurveyID", "x.ExitDate - 180", "r.EngagementScore IS NOT NULL")} e ON true
"""
