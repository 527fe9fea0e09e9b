"""Column expressions shared by the reports, features and briefs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation. Rates and means are rounded half away from
zero from the exact value: counts use integer arithmetic, decimal means use
decimal division with enough scale that the intermediate rounding can never
move a result across a rounding boundary.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnstile.settings import (
    DEFAULT_REPLACEMENT_FACTOR,
    HOURS_PER_YEAR,
    PROBABILITY_TIERS,
    REPLACEMENT_FACTORS,
    RiskRules,
    Scorecard,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- rounding


def rate_pct(numerator: str, denominator: str, scale: int) -> Column:
    """``100 * numerator / denominator`` for non-negative counts, rounded half up to ``scale``.

    Integer arithmetic keeps it exact for any count; a zero denominator gives NULL.
    """
    unit = 10**scale
    rounded = F.expr(f"(`{numerator}` * {200 * unit} + `{denominator}`) div (2 * `{denominator}`)")
    value = rounded.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-scale))
    return F.when(F.col(denominator) > 0, value.cast(f"decimal(10,{scale})"))


def exact_mean(total: Column | str, count: Column | str, scale: int, input_scale: int = 0) -> Column:
    """``total / count`` rounded half away from zero to ``scale``; NULL when ``count`` is 0.

    ``total`` is an exact sum (decimal with ``input_scale`` digits, or integer).
    """
    num = _col(total).cast(f"decimal(24,{input_scale})")
    den = _col(count).cast("decimal(12,0)")
    return F.round(F.try_divide(num, den), scale).cast(f"decimal(10,{scale})")


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """An unrounded double ratio; NULL for a zero denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


# ---------------------------------------------------------------- pay and cost


def annual_pay(employment_type: Column | str = "EmploymentType") -> Column:
    """Hourly rate x 2080 when the type is exactly ``Hourly``, otherwise monthly salary x 12."""
    hourly = F.col("HourlyRate") * F.lit(HOURS_PER_YEAR)
    salaried = F.col("MonthlySalary") * F.lit(12)
    return F.when(_col(employment_type) == F.lit("Hourly"), hourly).otherwise(salaried).cast("decimal(18,2)")


def replacement_factor(job_level: Column | str = "JobLevel", factors: dict[str, str] | None = None) -> Column:
    """Replacement cost as a multiple of annual pay; levels are compared exactly."""
    factors = REPLACEMENT_FACTORS if factors is None else factors
    expr = None
    for level, factor in factors.items():
        cond = _col(job_level) == F.lit(level)
        value = F.lit(Decimal(factor)).cast("decimal(3,2)")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    default = F.lit(Decimal(DEFAULT_REPLACEMENT_FACTOR)).cast("decimal(3,2)")
    return default if expr is None else expr.otherwise(default)


# ---------------------------------------------------------------- tenure

# Reporting tenure bands: left-closed upper bounds in months and labels.
TENURE_BANDS: tuple[tuple[int | None, str], ...] = (
    (3, "0-3 months"),
    (12, "3-12 months"),
    (24, "1-2 years"),
    (36, "2-3 years"),
    (48, "3-4 years"),
    (None, "4+ years"),
)

# Profiling bins, right-closed: edges and labels.
TENURE_BIN_EDGES: tuple[int, ...] = (0, 3, 12, 24, 36, 48, 999)
TENURE_BIN_LABELS: tuple[str, ...] = ("0-3m", "3-12m", "1-2yr", "2-3yr", "3-4yr", "4+yr")


def tenure_band(tenure: Column | str = "TenureMonths", numbered: bool = False) -> Column:
    """Left-closed reporting band; NULL tenure falls in the last band."""
    t = _col(tenure)
    expr = None
    for i, (upper, label) in enumerate(TENURE_BANDS, start=1):
        text = f"{i}. {label}" if numbered else label
        if upper is None:
            return expr.otherwise(F.lit(text))
        expr = F.when(t < upper, F.lit(text)) if expr is None else expr.when(t < upper, F.lit(text))
    raise AssertionError("the last band must be open")


# The profiling bins as a SQL expression over a tenure column ``{t}`` (for ``stack`` and SQL clients).
TENURE_BIN_SQL = " ".join(
    ["CASE"]
    + [f"WHEN {{t}} > {lo} AND {{t}} <= {hi} THEN '{label}'" for lo, hi, label in zip(TENURE_BIN_EDGES[:-1], TENURE_BIN_EDGES[1:], TENURE_BIN_LABELS)]
    + ["END"]
)


def cut_bins(value: Column | str, edges=TENURE_BIN_EDGES, labels=TENURE_BIN_LABELS) -> Column:
    """Right-closed bins ``(edge[i], edge[i+1]]``; values at or below the lowest edge, above the top or NULL give NULL."""
    v = _col(value)
    expr = None
    for low, high, label in zip(edges[:-1], edges[1:], labels):
        cond = (v > low) & (v <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


# ---------------------------------------------------------------- pay band position


def band_pay(hourly_only: bool) -> Column:
    """Pay on the band's scale: the hourly rate, or (unless ``hourly_only``) 12 x monthly salary."""
    if hourly_only:
        return F.col("HourlyRate")
    return F.coalesce(F.col("HourlyRate"), F.col("MonthlySalary") * F.lit(12))


def band_position_exact(pay: Column) -> Column:
    """``(pay - PayBandMin) / (PayBandMax - PayBandMin)`` as a decimal; NULL for zero width or NULL pay."""
    width = F.col("PayBandMax") - F.col("PayBandMin")
    return F.try_divide(pay - F.col("PayBandMin"), F.when(width != 0, width))


def pay_band_position(hourly_only: bool = False, scale: int = 2) -> Column:
    """Unclamped position of pay in the current band, rounded half away from zero."""
    return F.round(band_position_exact(band_pay(hourly_only)), scale).cast(f"decimal(10,{scale})")


# ---------------------------------------------------------------- risk flags and tiers

RISK_FLAG_NAMES: tuple[str, ...] = (
    "flag_low_engagement",
    "flag_high_overtime",
    "flag_long_commute",
    "flag_no_raise_1yr",
    "flag_low_pto_use",
    "flag_tenure_spike_1yr",
    "flag_tenure_spike_4yr",
)

# Report-card labels of the flags, in flag order.
RISK_FLAG_LABELS: tuple[str, ...] = (
    "Low Engagement",
    "High Overtime",
    "Long Commute",
    "No Raise >1yr",
    "Low PTO Use",
    "1-Year Tenure Risk",
    "4-Year Tenure Risk",
)


def days_since(date_col: Column | str, as_of: dt.date) -> Column:
    return F.datediff(F.lit(as_of), _col(date_col))


def risk_flags(as_of: dt.date, rules: RiskRules = RiskRules()) -> dict[str, Column]:
    """The seven 0/1 flags; a NULL input gives 0."""

    def flag(cond: Column) -> Column:
        return F.when(cond, F.lit(1)).otherwise(F.lit(0))

    lo1, hi1 = rules.tenure_spike_1yr
    lo4, hi4 = rules.tenure_spike_4yr
    return {
        "flag_low_engagement": flag(F.col("EngagementScore") < F.lit(Decimal(rules.low_engagement_below))),
        "flag_high_overtime": flag(F.col("OvertimeHours") > F.lit(Decimal(rules.high_overtime_above))),
        "flag_long_commute": flag(F.col("CommuteDistanceKM") > F.lit(Decimal(rules.long_commute_above))),
        "flag_no_raise_1yr": flag(days_since("EffectiveDate", as_of) > rules.no_raise_days_above),
        "flag_low_pto_use": flag(F.col("PTOHoursUsed") < F.lit(Decimal(rules.low_pto_below))),
        "flag_tenure_spike_1yr": flag(F.col("TenureMonths").between(lo1, hi1)),
        "flag_tenure_spike_4yr": flag(F.col("TenureMonths").between(lo4, hi4)),
    }


def flag_count(names) -> Column:
    total = None
    for name in names:
        total = F.col(name) if total is None else total + F.col(name)
    return total


def rule_tier(count: Column | str = "risk_flag_count", rules: RiskRules = RiskRules()) -> Column:
    c = _col(count)
    return (
        F.when(c >= rules.high_tier_at, F.lit("High"))
        .when(c >= rules.medium_tier_at, F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def probability_tier(probability: Column | str) -> Column:
    """Right-closed tiers over (0, 1]; exactly 0 or outside [0, 1] gives NULL."""
    p = _col(probability)
    expr = None
    for low, high, label in PROBABILITY_TIERS:
        cond = (p > low) & (p <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


# ---------------------------------------------------------------- exit scorecard


def hazard(card: Scorecard = Scorecard(), manager_quality: Column | None = None) -> Column:
    """Monthly exit probability from the logistic scorecard; NULL inputs add nothing.

    Expects ``TenureMonths``, ``EngagementScore``, ``OvertimeHours``,
    ``CommuteDistanceKM``, the fact's pay columns and the band limits.
    """

    def add(cond: Column, weight: float) -> Column:
        return F.when(cond, F.lit(weight)).otherwise(F.lit(0.0))

    tenure = F.col("TenureMonths")
    width = F.col("PayBandMax") - F.col("PayBandMin")
    position = F.when(width == 0, F.lit(Decimal("0.5"))).otherwise(band_position_exact(band_pay(False)))
    engagement = F.col("EngagementScore")
    quality = F.lit(card.default_manager_quality) if manager_quality is None else manager_quality
    log_odds = (
        F.lit(card.intercept)
        + add(tenure < card.tenure_new_below, card.tenure_new)
        + add(tenure.between(*card.tenure_1yr), card.tenure_1yr_weight)
        + add(tenure.between(*card.tenure_4yr), card.tenure_4yr_weight)
        + add(position < F.lit(Decimal(str(card.low_band_below))), card.low_band)
        + add(engagement < F.lit(Decimal(str(card.engagement_very_low_below))), card.engagement_very_low)
        + add(
            (engagement >= F.lit(Decimal(str(card.engagement_very_low_below))))
            & (engagement < F.lit(Decimal(str(card.engagement_low_below)))),
            card.engagement_low,
        )
        + add(quality < card.manager_quality_below, card.manager_quality_weight)
        + add(F.col("OvertimeHours") > F.lit(Decimal(str(card.overtime_above))), card.overtime)
        + add(F.col("CommuteDistanceKM") > F.lit(Decimal(str(card.commute_above))), card.commute)
    )
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-log_odds))
    return F.least(F.greatest(probability, F.lit(card.clip_low)), F.lit(card.clip_high))
