"""Edge cases on small hand-built rows: bands, flags, tiers, pay, rounding, joins, history and briefs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from starfixture import D, T0, calendar, employee, fact, make_star, pay

from turnstile.functions import measures as M
from turnstile.operators import history, measures, reports
from turnstile.operators.features import fit_preprocessing


def _values(df, col):
    return [r[col] for r in df.collect()]


def test_tenure_band_and_bins(spark):
    df = spark.createDataFrame([(0,), (3,), (12,), (None,)], "TenureMonths int")
    out = df.select(M.tenure_band().alias("b"), M.cut_bins("TenureMonths").alias("c")).collect()
    assert [r.b for r in out] == ["0-3 months", "3-12 months", "1-2 years", "4+ years"]
    assert [r.c for r in out] == [None, "0-3m", "3-12m", None]
    numbered = df.select(M.tenure_band(numbered=True).alias("b")).collect()
    assert numbered[-1].b == "6. 4+ years"


def test_flags_are_zero_on_boundaries_and_nulls(spark):
    as_of = D(2026, 1, 1)
    rows = [
        (Decimal("3.00"), Decimal("15.0"), Decimal("25.0"), as_of - dt.timedelta(days=365), Decimal("8.0"), 5),
        (None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "EngagementScore decimal(4,2), OvertimeHours decimal(6,1), CommuteDistanceKM decimal(6,1), "
        "EffectiveDate date, PTOHoursUsed decimal(6,1), TenureMonths int",
    )
    flags = M.risk_flags(as_of)
    out = df.select(*[flags[n].alias(n) for n in M.RISK_FLAG_NAMES]).collect()
    assert all(v == 0 for row in out for v in row)


def test_tenure_flags_bounds(spark):
    df = spark.createDataFrame([(t,) for t in (9, 10, 14, 15, 33, 34, 50, 51)], "TenureMonths int")
    flags = M.risk_flags(D(2026, 1, 1))
    out = df.select("TenureMonths", flags["flag_tenure_spike_1yr"].alias("a"), flags["flag_tenure_spike_4yr"].alias("b"))
    on = {r.TenureMonths for r in out.collect() if r.a or r.b}
    assert on == {10, 14, 34, 50}


def test_rule_and_probability_tiers(spark):
    counts = spark.createDataFrame([(1,), (2,), (3,), (4,)], "risk_flag_count int")
    assert _values(counts.select(M.rule_tier().alias("t")), "t") == ["Low", "Medium", "Medium", "High"]
    probs = spark.createDataFrame([(0.0,), (0.3,), (0.6,), (1.0,), (1.5,)], "p double")
    assert _values(probs.select(M.probability_tier("p").alias("t")), "t") == [None, "Low", "Medium", "High", None]


def test_band_position_forms(spark):
    star = make_star(
        spark,
        dim_employee=[employee(1), employee(2, "Store Manager", "Salaried"), employee(3)],
        fact_employment=[
            fact(101, 1, 1, hourly=14),
            fact(201, 2, 1, hourly=None, monthly=5000),
            fact(301, 3, 1, hourly=16),
        ],
        dim_compensation=[pay(10, 1), pay(20, 2, rate=60000, low=55000, high=75000), pay(30, 3, low=15, high=15)],
    )
    out = {r.EmploymentSK: r for r in measures.pay_band_position(star).collect()}
    assert out[101].position_hourly == Decimal("-0.25")
    assert out[201].position_hourly is None and out[201].position_both == Decimal("0.25")
    assert out[301].position_both is None


def test_replacement_cost_and_unknown_level(spark):
    star = make_star(
        spark,
        dim_employee=[employee(1, "Frontline"), employee(2, "Frontline ", "Hourly")],
        fact_employment=[fact(101, 1, 1, hourly=15, exit=True), fact(201, 2, 1, hourly=15, exit=True)],
    )
    out = {r.EmploymentSK: r for r in measures.replacement_cost(star).collect()}
    assert out[101].replacement_cost == Decimal("15600.0000")
    assert out[201].replacement_cost_factor == Decimal("1.00")


def test_rate_rounds_from_exact_ratio(spark):
    df = spark.createDataFrame([(23, 80), (1, 0)], "e long, n long")
    assert _values(df.select(M.rate_pct("e", "n", 1).alias("r")), "r") == [Decimal("28.8"), None]


def _team(manager_id, size, dept_split=False, start=1):
    staff, rows = [], []
    for i in range(size):
        eid = manager_id * 100 + i + start
        dept = 2 if dept_split and i % 2 else 1
        staff.append(employee(eid, dept=dept, manager=manager_id))
        rows.append(fact(eid * 100 + 1, eid, 1, dept=dept, manager=manager_id))
    return staff, rows


def test_team_size_thresholds(spark):
    managers = [employee(m, "Team Lead") for m in (4, 5, 6)]
    staff, rows = [], []
    for m, size, split in ((4, 4, False), (5, 5, False), (6, 6, True)):
        s, r = _team(m, size, split)
        staff += s
        rows += r
    star = make_star(spark, dim_employee=managers + staff, fact_employment=rows)
    assert {r.manager_id for r in reports.top_managers(star).collect()} == {5, 6}
    assert {r.manager_id for r in reports.vw_manager_clustering(star).collect()} == {5}


def test_watchlist_join_rules(spark):
    star = make_star(
        spark,
        dim_employee=[employee(1), employee(2), employee(9, "Team Lead")],
        fact_employment=[fact(101, 1, 1, manager=None), fact(201, 2, 1, manager=9)],
        dim_compensation=[pay(10, 1), pay(20, 2, current=None)],
    )
    assert {r.EmploymentSK for r in reports.ranked_watchlist(star).collect()} == {101}
    assert reports.vw_high_risk_employees(star).count() == 0


def test_settled_fact_keeps_latest_delivery(spark):
    later = T0 + dt.timedelta(days=40)
    star = make_star(
        spark,
        dim_employee=[employee(1)],
        fact_employment=[
            fact(101, 1, 1, rating=2, exit=True),
            fact(101, 1, 1, rating=5, exit=False, loaded=later),
            fact(102, 1, 2),
            fact(102, 1, 2),
        ],
    )
    settled = {r.EmploymentSK: r for r in star.settled.collect()}
    assert len(settled) == 2 and settled[101].PerformanceRating == 5
    assert measures.exit_rows(star).count() == 0


def test_asof_survey_rules(spark):
    survey = [
        {"SurveyID": 1, "EmployeeID": 1, "SurveyDate": D(2023, 2, 1), "EngagementScore": Decimal("2.10")},
        {"SurveyID": 2, "EmployeeID": 2, "SurveyDate": D(2023, 5, 1), "EngagementScore": Decimal("4.00")},
    ]
    star = make_star(
        spark,
        dim_employee=[employee(1), employee(2)],
        fact_employment=[fact(101, 1, 2), fact(201, 2, 2)],
        dim_engagementsurvey=survey,
    )
    out = {r.EmploymentSK: r for r in history.asof_join(star).collect()}
    assert out[101].survey_id == 1 and out[101].survey_engagement == Decimal("2.10")
    assert out[201].survey_id is None and out[201].survey_engagement == Decimal("3.50")


def test_snapshot_expand_month_starts(spark):
    star = make_star(spark, dim_employee=[employee(1, hire=D(2023, 1, 1)), employee(2, hire=D(2023, 1, 15))],
                     dim_date=calendar(D(2023, 1, 1), 3))
    out = history.snapshot_expand(star.employee, star.date).orderBy("EmployeeID", "DateID").collect()
    first = {}
    for r in out:
        first.setdefault(r.EmployeeID, (r.DateID, r.TenureMonths))
    assert first == {1: (1, 0), 2: (2, 1)}


def test_scd2_history_ends_day_before(spark):
    star = make_star(spark, dim_compensation=[pay(1, 7, D(2023, 1, 1)), pay(2, 7, D(2023, 7, 1))])
    out = {r.CompensationID: r for r in history.scd2_history(star.compensation).collect()}
    assert out[1].EndDate == D(2023, 6, 30) and out[1].IsCurrent is False
    assert out[2].EndDate is None and out[2].IsCurrent is True


def test_regret_rules(spark):
    interviews = [{
        "ExitID": 1, "EmployeeID": 1, "ExitDate": D(2023, 1, 4), "ExitReasonCategory": "Involuntary - Performance",
        "ExitInterviewText": None, "WouldRehire": "N", "RegrettedExit": False,
    }]
    star = make_star(spark, dim_employee=[employee(1)], fact_employment=[fact(101, 1, 1, rating=4, exit=True)],
                     dim_exitinterview=interviews)
    row = history.regretted_labels(star).first()
    assert row.fact_regretted is True and row.interview_regretted is False


def test_scorecard_extremes(spark):
    base = dict(TenureMonths=20, EngagementScore=Decimal("4.00"), OvertimeHours=Decimal("5.0"), CommuteDistanceKM=Decimal("5.0"),
                HourlyRate=Decimal("18.00"), MonthlySalary=None, PayBandMin=Decimal("15.00"), PayBandMax=Decimal("19.00"))
    worst = dict(TenureMonths=12, EngagementScore=Decimal("2.00"), OvertimeHours=Decimal("20.0"), CommuteDistanceKM=Decimal("30.0"),
                 HourlyRate=Decimal("15.00"), MonthlySalary=None, PayBandMin=Decimal("15.00"), PayBandMax=Decimal("19.00"))
    schema = ("TenureMonths int, EngagementScore decimal(4,2), OvertimeHours decimal(6,1), CommuteDistanceKM decimal(6,1), "
              "HourlyRate decimal(12,2), MonthlySalary decimal(12,2), PayBandMin decimal(12,2), PayBandMax decimal(12,2)")
    df = spark.createDataFrame([tuple(base.values()), tuple(worst.values())], schema)
    low, high = _values(df.select(M.hazard().alias("h")), "h")
    assert low == pytest.approx(0.0148, abs=1e-4)
    assert high == 0.35


def test_cap_and_median_statistics(spark):
    rows = spark.createDataFrame(
        [(Decimal(v), Decimal(v), None, None, None, None, None) for v in ("1", "2", "4", "10")],
        "OvertimeHours decimal(6,1), pay_band_position decimal(10,3), JobLevel string, EmploymentType string, "
        "DeptTier string, Region string, StoreFormat string",
    )
    prep = fit_preprocessing(rows)
    assert prep.cap == pytest.approx(9.82)
    assert prep.median == 3.0
    assert prep.codes["JobLevel"] == ["None"]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from turnstile.sources.star import load_star

    star = load_star(spark, small_dir)
    spread = star.with_settled(star.settled.repartition(7))
    a = sorted(map(tuple, reports.vw_monthly_attrition_by_dept(star).collect()))
    b = sorted(map(tuple, reports.vw_monthly_attrition_by_dept(spread).collect()))
    assert a == b


def test_scd2_history_same_day_versions(spark):
    star = make_star(spark, dim_compensation=[pay(3, 7, D(2023, 3, 1)), pay(4, 7, D(2023, 3, 1)), pay(5, 8, D(2023, 1, 1))])
    out = {r.CompensationID: r for r in history.scd2_history(star.compensation).collect()}
    assert out[3].EndDate == D(2023, 2, 28) and out[3].IsCurrent is False
    assert out[4].EndDate is None and out[4].IsCurrent is True
    assert out[5].EndDate is None and out[5].IsCurrent is True
