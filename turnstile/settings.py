"""Business rules as frozen, overridable parameters.

The defaults are the retailer's published rules: risk-flag thresholds,
replacement-cost factors, the transparent exit scorecard, tier cuts and the
model's hyper-parameters. Operators take these objects as arguments so a team
can tune a rule without touching code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The data set's reference date: snapshots run to 2025-12, "today" is 2026-01-01.
DATA_AS_OF = dt.date(2026, 1, 1)


@dataclass(frozen=True)
class RiskRules:
    """Thresholds of the seven 0/1 retention-risk flags (boundaries give 0)."""

    low_engagement_below: str = "3.0"
    high_overtime_above: str = "15"
    long_commute_above: str = "25"
    no_raise_days_above: int = 365
    low_pto_below: str = "8"
    tenure_spike_1yr: tuple[int, int] = (10, 14)
    tenure_spike_4yr: tuple[int, int] = (34, 50)
    high_tier_at: int = 4
    medium_tier_at: int = 2


# Replacement cost as a multiple of annual pay, by job level (any other level: 1.0).
REPLACEMENT_FACTORS: dict[str, str] = {
    "Frontline": "0.5",
    "Team Lead": "0.75",
    "Store Manager": "1.5",
    "Regional": "2.0",
    "Corporate": "2.0",
}
DEFAULT_REPLACEMENT_FACTOR = "1.0"

# Hours in a paid working year, used to annualise hourly rates.
HOURS_PER_YEAR = 2080


@dataclass(frozen=True)
class Scorecard:
    """Logistic exit scorecard: log-odds contributions and output clip."""

    intercept: float = -4.2
    tenure_new_below: int = 3
    tenure_new: float = 0.5
    tenure_1yr: tuple[int, int] = (10, 14)
    tenure_1yr_weight: float = 0.9
    tenure_4yr: tuple[int, int] = (34, 50)
    tenure_4yr_weight: float = 0.6
    low_band_below: float = 0.25
    low_band: float = 0.8
    zero_width_position: float = 0.5
    engagement_very_low_below: float = 2.5
    engagement_very_low: float = 1.1
    engagement_low_below: float = 3.2
    engagement_low: float = 0.4
    manager_quality_below: float = 0.4
    manager_quality_weight: float = 0.7
    default_manager_quality: float = 0.7
    overtime_above: float = 15.0
    overtime: float = 0.5
    commute_above: float = 25.0
    commute: float = 0.3
    clip_low: float = 0.002
    clip_high: float = 0.35


# Probability tiers, right-closed: (0, 0.3] Low, (0.3, 0.6] Medium, (0.6, 1] High.
PROBABILITY_TIERS: tuple[tuple[float, float, str], ...] = (
    (0.0, 0.3, "Low"),
    (0.3, 0.6, "Medium"),
    (0.6, 1.0, "High"),
)


@dataclass(frozen=True)
class ForestParams:
    """Hyper-parameters of the exit random forest."""

    num_trees: int = 200
    max_depth: int = 10
    seed: int = 42
    test_fraction: float = 0.2
    feature_subset: str = "sqrt"
    max_bins: int = 32
    # Each leaf keeps at least this share of the (class-balanced) training weight. Exits are
    # rare, so unconstrained depth-10 trees memorise noise; a share scales with the data.
    min_weight_fraction: float = 0.005


# Feature order of the exit model.
NUMERIC_FEATURES: tuple[str, ...] = (
    "TenureMonths",
    "PerformanceRating",
    "EngagementScore",
    "OvertimeHours",
    "PTOHoursUsed",
    "CommuteDistanceKM",
    "pay_band_position",
    "months_since_last_raise",
)
CATEGORICAL_FEATURES: tuple[str, ...] = ("JobLevel", "EmploymentType", "DeptTier", "Region", "StoreFormat")
FEATURE_NAMES: tuple[str, ...] = NUMERIC_FEATURES + tuple(f"{c}_encoded" for c in CATEGORICAL_FEATURES)


@dataclass(frozen=True)
class ServingDefaults:
    """Values used for NULL inputs when scoring watchlist rows."""

    values: dict = field(
        default_factory=lambda: {
            "TenureMonths": 0,
            "PerformanceRating": 3,
            "EngagementScore": 3.5,
            "OvertimeHours": 0.0,
            "PTOHoursUsed": 0.0,
            "CommuteDistanceKM": 5.0,
            "pay_band_position": 0.5,
            "months_since_last_raise": 0,
        }
    )
