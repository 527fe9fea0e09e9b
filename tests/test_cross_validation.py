"""People are dealt to folds whole, and scored by models that never saw them."""

from __future__ import annotations

from decimal import Decimal

import pytest
from starfixture import employee, make_star

from turnstile.operators import history
from turnstile.operators.features import training_table
from turnstile.plans import modeling
from turnstile.settings import ForestParams
from turnstile.sources.star import load_star


def test_a_model_is_fitted_again_when_its_tables_change(spark, small_dir, scratch):
    star, params = load_star(spark, small_dir), ForestParams(num_trees=2, max_depth=3)
    first = modeling.published_on_split(spark, star, scratch, params)[3]
    assert modeling.published_on_split(spark, star, scratch, params)[3].forest.uid == first.forest.uid
    changed = star.with_settled(star.settled.where("EmployeeID % 7 <> 0"))
    assert modeling.published_on_split(spark, changed, scratch, params)[3].forest.uid != first.forest.uid


def test_manager_quality_is_the_exact_mean_rounded_half_away_from_zero(spark):
    """Manager 1: (4.10 + 3.20) / 2 gives 0.6625; manager 2: 1.02 gives 0.005, rounded up; manager 3 has no answer."""
    reports = [(10, 1), (11, 1), (12, 2), (13, 3), (14, None)]
    given = {10: "4.10", 11: "3.20", 12: "1.02", 13: None}
    surveys = [{"SurveyID": k, "EmployeeID": k, "SurveyDate": None, "ManagerRelationshipScore": v and Decimal(v)} for k, v in given.items()]
    star = make_star(spark, dim_employee=[employee(e, manager=m) for e, m in reports], dim_engagementsurvey=surveys)
    found = history.manager_quality(star)
    assert found.schema["manager_quality"].dataType.simpleString() == "decimal(4,2)"
    assert {r.EmployeeID: r.manager_quality for r in found.collect()} == {
        10: Decimal("0.66"), 11: Decimal("0.66"), 12: Decimal("0.01"), 13: Decimal("0.70"), 14: Decimal("0.70")
    }
