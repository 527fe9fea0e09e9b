"""Row-level measures per employee-month: pay, cost, tenure bands, band position, risk flags and scores.

Each operator keeps the grain of its input (one row per settled
``EmploymentSK``, or per ``EmploymentSK`` and current ``CompensationID``)
and adds columns with built-in expressions only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions import measures as M
from turnstile.operators.history import lookup_default, manager_quality_by_manager
from turnstile.operators.joins import with_current_pay, with_employee
from turnstile.operators.reports import exits
from turnstile.settings import DATA_AS_OF, RiskRules, Scorecard
from turnstile.sources.star import Star


def exit_rows(star: Star) -> DataFrame:
    """Settled employee-months in which the person left; a restatement to no exit removes the key."""
    return exits(star)


def annual_pay(star: Star) -> DataFrame:
    """Annual pay per settled employee-month: hourly rate x 2080 for ``Hourly``, else monthly salary x 12."""
    rows = with_employee(star.settled.select("EmploymentSK", "EmployeeID", "HourlyRate", "MonthlySalary"), star.employee, ["EmploymentType"])
    return rows.select("EmploymentSK", "EmploymentType", M.annual_pay().alias("annual_pay"))


def replacement_cost(star: Star) -> DataFrame:
    """Each exit priced at its level's replacement-cost factor times annual pay (exact)."""
    rows = exits(star).select("EmploymentSK", "EmployeeID", "HourlyRate", "MonthlySalary")
    rows = with_employee(rows, star.employee, ["JobLevel", "EmploymentType"])
    rows = rows.select("EmploymentSK", "JobLevel", M.annual_pay().alias("annual_pay"), M.replacement_factor().alias("replacement_cost_factor"))
    return rows.withColumn("replacement_cost", (F.col("annual_pay") * F.col("replacement_cost_factor")).cast("decimal(21,4)"))


def tenure_band(star: Star) -> DataFrame:
    """Reporting tenure band per settled employee-month, plain and numbered."""
    return star.settled.select(
        "EmploymentSK", "TenureMonths", M.tenure_band().alias("tenure_band"), M.tenure_band(numbered=True).alias("tenure_band_numbered")
    )


def cut_bins(star: Star) -> DataFrame:
    """Right-closed profiling tenure bin per settled employee-month."""
    return star.settled.select("EmploymentSK", "TenureMonths", M.cut_bins("TenureMonths").alias("tenure_bin"))


def pay_band_position(star: Star) -> DataFrame:
    """Pay position in the current band: hourly only (2 decimals) and both pay types (2 and 3 decimals)."""
    rows = with_current_pay(
        star.settled.select("EmploymentSK", "EmployeeID", "HourlyRate", "MonthlySalary"), star.current_pay,
        ["CompensationID", "PayBandMin", "PayBandMax"],
    )
    return rows.select(
        "EmploymentSK", "CompensationID",
        M.pay_band_position(hourly_only=True, scale=2).alias("position_hourly"),
        M.pay_band_position(hourly_only=False, scale=2).alias("position_both"),
        M.pay_band_position(hourly_only=False, scale=3).alias("position_both_3"),
    )


def scored_rows(star: Star) -> DataFrame:
    """Settled employee-months joined to the employee and to each current pay version."""
    rows = with_employee(star.settled, star.employee, ["CommuteDistanceKM", "JobLevel", "EmploymentType"])
    return with_current_pay(rows, star.current_pay)


def risk_flags(star: Star, as_of: dt.date = DATA_AS_OF, rules: RiskRules = RiskRules()) -> DataFrame:
    """The seven 0/1 retention-risk flags per employee-month and current pay version."""
    flags = M.risk_flags(as_of, rules)
    return scored_rows(star).select("EmploymentSK", "CompensationID", *[flags[n].alias(n) for n in M.RISK_FLAG_NAMES])


def rule_risk_tier(star: Star, as_of: dt.date = DATA_AS_OF, rules: RiskRules = RiskRules()) -> DataFrame:
    """Flag count (0-6) and its High / Medium / Low tier."""
    flagged = risk_flags(star, as_of, rules).withColumn("risk_flag_count", M.flag_count(M.RISK_FLAG_NAMES))
    return flagged.select("EmploymentSK", "CompensationID", "risk_flag_count", M.rule_tier("risk_flag_count", rules).alias("risk_tier"))


def raise_recency(star: Star, as_of: dt.date = DATA_AS_OF) -> DataFrame:
    """Days and whole months (days / 30, truncated) since each current pay version began."""
    days = M.days_since("EffectiveDate", as_of)
    return star.current_pay.select(
        "CompensationID", "EmployeeID", "EffectiveDate",
        days.alias("days_since_last_raise"), F.expr("cast(datediff(DATE'%s', EffectiveDate) div 30 as int)" % as_of.isoformat()).alias("months_since_last_raise"),
    )


def hazard_score(star: Star, card: Scorecard = Scorecard()) -> DataFrame:
    """Monthly exit probability from the transparent logistic scorecard, per employee-month and pay version."""
    return scored_rows(star).select("EmploymentSK", "CompensationID", M.hazard(card).alias("hazard"))


def hazard_with_manager_quality(star: Star, card: Scorecard = Scorecard()) -> DataFrame:
    """The full scorecard: the month's manager quality (from their reports' survey scores, 0.7 when unknown) included."""
    rows = lookup_default(scored_rows(star), manager_quality_by_manager(star), "ManagerID", "manager_quality",
                          card.default_manager_quality)
    return rows.select("EmploymentSK", "CompensationID", "manager_quality",
                       M.hazard(card, manager_quality=F.col("manager_quality")).alias("hazard"))
