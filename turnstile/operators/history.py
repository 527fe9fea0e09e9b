"""History building: calendars, type-2 versions, schedules, snapshots and as-of lookups.

Per-entity logic never sorts all of one employee's rows together: a
dirty or placeholder key could hold a large share of a table. As-of lookups
reduce events to the latest one per (employee, month) with map-side
combine, carry it forward over at most one row per calendar month, and
equi-join the resulting month grid to the snapshots. Type-2 versioning
reduces versions to one row per employee and start day before its window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.operators.joins import with_month
from turnstile.sources.star import Star

DEFAULT_ENGAGEMENT = "3.50"
SURVEY_EVERY_DAYS = 90


# ---------------------------------------------------------------- calendar


def month_calendar(start: DataFrame) -> DataFrame:
    """Month calendar from a one-row frame holding ``start`` (a month start) and ``n`` (months).

    DateID runs from 1; MonthName is the English three-letter abbreviation and
    FiscalQuarter the calendar quarter label such as ``Q3 2024``.
    """
    months = start.select(
        F.posexplode(
            F.when(
                F.col("n") > 0,
                F.sequence(F.col("start"), F.add_months(F.col("start"), F.col("n") - 1), F.expr("INTERVAL 1 MONTH")),
            ).otherwise(F.array().cast(T.ArrayType(T.DateType())))
        ).alias("pos", "FullDate")
    )
    return months.select(
        (F.col("pos") + 1).cast("long").alias("DateID"),
        "FullDate",
        F.year("FullDate").alias("Year"),
        F.month("FullDate").alias("Month"),
        F.date_format("FullDate", "MMM").alias("MonthName"),
        F.format_string("Q%d %d", F.quarter("FullDate"), F.year("FullDate")).alias("FiscalQuarter"),
    )


def calendar_like(date: DataFrame) -> DataFrame:
    """Rebuild a calendar with the first month and the month count of an existing one."""
    bounds = date.agg(F.trunc(F.min("FullDate"), "month").alias("start"), F.count(F.lit(1)).cast("int").alias("n"))
    return month_calendar(bounds)


# ---------------------------------------------------------------- versions


def scd2_history(changes: DataFrame, key: str = "EmployeeID", effective: str = "EffectiveDate", version: str = "CompensationID") -> DataFrame:
    """Type-2 versions from change events: each ends the day before the next starts; the last is open and current.

    Versions are ordered by start date, then version ID; of several versions
    starting on one day, all but the last end the day before that day.
    Versions are first reduced to one row per (key, start date) with
    map-side combine, so the window that finds the next start sees at most
    one row per calendar day of a key, however many versions the key has;
    the result is equi-joined back to the versions.
    """
    days = changes.groupBy(key, effective).agg(F.max(version).alias("_last_of_day"))
    w = Window.partitionBy(key).orderBy(effective)
    days = days.withColumn("_next_start", F.lead(effective).over(w))
    rows = changes.select(version, key, effective).join(days, on=[key, effective], how="inner")
    last_of_day = F.col(version) == F.col("_last_of_day")
    end = F.when(last_of_day, F.date_sub(F.col("_next_start"), 1)).otherwise(F.date_sub(F.col(effective), 1))
    current = last_of_day & F.col("_next_start").isNull()
    return rows.select(version, key, effective, end.alias("EndDate"), current.alias("IsCurrent"))


def promotion_history(employee: DataFrame) -> DataFrame:
    """One open job-level version per employee, effective from the hire date."""
    return employee.select(
        F.col("EmployeeID").alias("PromotionID"),
        "EmployeeID",
        F.col("HireDate").alias("EffectiveDate"),
        F.lit(None).cast("date").alias("EndDate"),
        "JobLevel",
        F.lit(True).alias("IsCurrent"),
    )


def latest_pay(compensation: DataFrame) -> DataFrame:
    """Each employee's latest pay version (ties: greatest CompensationID), ignoring the current flag."""
    order = F.struct("EffectiveDate", "CompensationID")
    latest = compensation.groupBy("EmployeeID").agg(F.max_by(F.struct("EffectiveDate", "PayRate"), order).alias("v"))
    return latest.select("EmployeeID", F.col("v.EffectiveDate").alias("last_raise_date"), F.col("v.PayRate").alias("PayRate"))


# ---------------------------------------------------------------- schedules and snapshots


def survey_schedule(employee: DataFrame, as_of: dt.date, every: int = SURVEY_EVERY_DAYS) -> DataFrame:
    """Survey due dates every ``every`` days after hire, strictly before ``as_of``; wave numbers from 0."""
    days = F.datediff(F.lit(as_of), F.col("HireDate"))
    waves = F.when(days > 0, F.floor((days - 1) / every)).otherwise(F.lit(0)).cast("int")
    seq = F.when(waves > 0, F.sequence(F.lit(0), waves - 1)).otherwise(F.array().cast(T.ArrayType(T.IntegerType())))
    rows = employee.select("EmployeeID", "HireDate", F.explode(seq).alias("wave"))
    return rows.select("EmployeeID", "wave", F.date_add(F.col("HireDate"), (F.col("wave") + 1) * every).alias("due_date"))


def calendar_bounds(date: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last month start of a calendar (one aggregate row)."""
    row = date.agg(F.min("FullDate"), F.max("FullDate")).first()
    return row[0], row[1]


def snapshot_expand(employee: DataFrame, date: DataFrame, cols: Sequence[str] = (), until: str | None = None) -> DataFrame:
    """One row per calendar month start on or after the hire date, with whole calendar months of tenure.

    The column ``until`` may hold each employee's last month; NULL is no end.
    Each employee generates its own months from its first month start on or
    after hire to the calendar's end, then an equi-join to the (broadcast)
    calendar attaches ``DateID``; the work is proportional to the output.
    """
    first, last = calendar_bounds(date)
    hire = F.col("HireDate")
    first_month = F.when(F.dayofmonth(hire) == 1, hire).otherwise(F.add_months(F.trunc(hire, "month"), 1))
    start = F.greatest(first_month, F.lit(first))
    end = F.lit(last) if until is None else F.least(F.col(until), F.lit(last))
    months = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast(T.ArrayType(T.DateType()))
    )
    rows = employee.select("EmployeeID", "HireDate", *cols, F.explode(months).alias("FullDate"))
    rows = rows.join(F.broadcast(date.select("DateID", "FullDate")), on="FullDate", how="inner")
    tenure = (F.year("FullDate") - F.year("HireDate")) * 12 + (F.month("FullDate") - F.month("HireDate"))
    return rows.withColumn("TenureMonths", tenure.cast("int"))


# ---------------------------------------------------------------- as-of lookups


def month_visible(date_col: str) -> F.Column:
    """The first month start on or after a date: from that snapshot on, an event dated then is known."""
    d = F.col(date_col)
    return F.when(F.dayofmonth(d) == 1, d).otherwise(F.add_months(F.trunc(d, "month"), 1))


def asof_by_month(events: DataFrame, key: str, event_date: str, event_order: str, values: Sequence[str],
                  months: tuple[dt.date, dt.date], name: str) -> DataFrame:
    """Per key and month start, the latest event dated on or before that month start.

    Returns ``(key, FullDate, name)`` where ``name`` is a struct of
    ``event_order`` and ``values``, for every calendar month (``months`` is
    the first and last month start) from the key's first event on. Among events of one date the greatest
    ``event_order`` wins. Events are first reduced to the latest one per
    (key, month) by an aggregation with map-side combine, so a key with very
    many events costs one row per month; the per-key window that carries the
    latest event forward then sees at most one row per calendar month.

    Joins with the result are asked to merge sorted rows: the planner measures the events before
    each becomes a row per month, and would broadcast a grid many times larger than it expects.
    """
    first_month, last_month = months
    payload = F.struct(F.col(event_order).alias(event_order), *[F.col(v).alias(v) for v in values])
    rank = F.struct(F.col(event_date), F.col(event_order))
    monthly = (
        events.where(F.col(key).isNotNull() & F.col(event_date).isNotNull())
        .withColumn("_m", F.greatest(month_visible(event_date), F.lit(first_month)))
        .where(F.col("_m") <= F.lit(last_month))
        .groupBy(key, "_m")
        .agg(F.max_by(payload, rank).alias(name))
    )
    w = Window.partitionBy(key).orderBy("_m")
    until = F.coalesce(F.add_months(F.lead("_m").over(w), -1), F.lit(last_month))
    spans = monthly.withColumn("_until", until)
    grid = spans.select(key, name, F.explode(F.sequence("_m", "_until", F.expr("INTERVAL 1 MONTH"))).alias("FullDate"))
    return grid.hint("merge")


def asof_join(star: Star, default: str = DEFAULT_ENGAGEMENT) -> DataFrame:
    """Engagement of each settled employee-month's latest survey on or before the month start (3.50 without one)."""
    bounds = calendar_bounds(star.date)
    rows = with_month(star.settled.select("EmploymentSK", "EmployeeID", "SnapshotDateID"), star.date)
    latest = asof_by_month(star.survey, "EmployeeID", "SurveyDate", "SurveyID", ["EngagementScore"], bounds, "survey")
    found = rows.join(latest, on=["EmployeeID", "FullDate"], how="left")
    return found.select(
        "EmploymentSK",
        F.col("survey.SurveyID").alias("survey_id"),
        F.when(F.col("survey").isNull(), F.lit(default).cast("decimal(4,2)"))
        .otherwise(F.col("survey.EngagementScore"))
        .alias("survey_engagement"),
    )


# ---------------------------------------------------------------- exits


def stop_at_first_exit(settled: DataFrame) -> DataFrame:
    """Drop every employee-month after the employee's first exit month.

    The first exit per employee is an aggregation (map-side combine), joined
    back on the employee key; no employee's rows are sorted together.
    """
    first_exit = (
        settled.where(F.col("AttritionFlag"))
        .groupBy("EmployeeID")
        .agg(F.min("SnapshotDateID").alias("_first_exit"))
    )
    kept = settled.join(first_exit, on="EmployeeID", how="left")
    kept = kept.where(F.col("_first_exit").isNull() | (F.col("SnapshotDateID") <= F.col("_first_exit")))
    return kept.select(*settled.columns)


def _regretted(rating: str = "PerformanceRating", reason: str = "ExitReasonCategory") -> tuple:
    fact_rule = F.coalesce(F.col(rating) >= 4, F.lit(False))
    interview_rule = fact_rule & ~F.coalesce(F.col(reason).contains("Involuntary"), F.lit(False))
    return fact_rule, interview_rule


def first_interviews(exit_interview: DataFrame) -> DataFrame:
    """Each employee's interview with the least ExitID (repeated keyings are dropped)."""
    w = Window.partitionBy("EmployeeID").orderBy("ExitID")
    return exit_interview.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def exit_events(star: Star) -> DataFrame:
    """One exit record per leaver, dated at the first exit snapshot, with interview reason, text and regret."""
    leavers = (
        star.settled.where(F.col("AttritionFlag"))
        .groupBy("EmployeeID")
        .agg(F.min("SnapshotDateID").alias("SnapshotDateID"), F.min_by("PerformanceRating", "SnapshotDateID").alias("PerformanceRating"))
    )
    leavers = with_month(leavers, star.date)
    interviews = first_interviews(star.exit_interview).select("EmployeeID", "ExitReasonCategory", "ExitInterviewText", "WouldRehire")
    rows = leavers.join(interviews, on="EmployeeID", how="left")
    _, regretted = _regretted()
    return rows.select(
        "EmployeeID",
        F.col("FullDate").alias("ExitDate"),
        "ExitReasonCategory",
        "ExitInterviewText",
        regretted.alias("RegrettedExit"),
        F.when(regretted, F.lit("Y")).otherwise(F.col("WouldRehire")).alias("WouldRehire"),
    )


def regretted_labels(star: Star) -> DataFrame:
    """Each interview matched to its settled exit month, labelled by the fact rule and the interview rule."""
    exits = with_month(star.settled.where(F.col("AttritionFlag")).select("EmploymentSK", "EmployeeID", "SnapshotDateID", "PerformanceRating"), star.date)
    interviews = star.exit_interview.select(
        "ExitID", "EmployeeID", "ExitReasonCategory", F.trunc("ExitDate", "month").alias("FullDate")
    )
    rows = interviews.join(exits, on=["EmployeeID", "FullDate"], how="inner")
    fact_rule, interview_rule = _regretted()
    return rows.select("ExitID", "EmploymentSK", fact_rule.alias("fact_regretted"), interview_rule.alias("interview_regretted"))


# ---------------------------------------------------------------- snapshot rebuild


def monthly_snapshot(star: Star, default_engagement: str = DEFAULT_ENGAGEMENT) -> DataFrame:
    """Rebuild the monthly employee snapshot from roster, calendar, pay versions, surveys and interviews.

    One row per employee and month start from hire up to the month of the
    earliest exit interview date (or the calendar's end), with tenure, the
    latest scored survey and the pay version in force, and the exit flag in
    the exit month. The survey and pay lookups are month grids joined on
    (employee, month), so no employee's events are sorted with the snapshot.
    """
    bounds = calendar_bounds(star.date)
    first_exit = star.exit_interview.groupBy("EmployeeID").agg(F.trunc(F.min("ExitDate"), "month").alias("_exit_month"))
    people = star.employee.select("EmployeeID", "HireDate").join(first_exit, on="EmployeeID", how="left")
    months = snapshot_expand(people, star.date, ["_exit_month"], until="_exit_month")
    scored = star.survey.where(F.col("EngagementScore").isNotNull())
    surveys = asof_by_month(scored, "EmployeeID", "SurveyDate", "SurveyID", ["EngagementScore"], bounds, "_survey")
    pays = asof_by_month(star.compensation, "EmployeeID", "EffectiveDate", "CompensationID", ["PayRate"], bounds, "_version")
    found = months.join(surveys, on=["EmployeeID", "FullDate"], how="left").join(pays, on=["EmployeeID", "FullDate"], how="left")
    return found.select(
        (F.col("EmployeeID") * 100 + F.col("DateID")).alias("EmploymentSK"),
        "EmployeeID",
        F.col("DateID").alias("SnapshotDateID"),
        "TenureMonths",
        F.coalesce(F.col("_survey.EngagementScore"), F.lit(default_engagement).cast("decimal(4,2)")).alias("EngagementScore"),
        F.col("_version.PayRate").alias("PayRate"),
        F.coalesce(F.col("FullDate") == F.col("_exit_month"), F.lit(False)).alias("AttritionFlag"),
    )


def lookup_default(rows: DataFrame, lookup: DataFrame, key: str, value: str, default) -> DataFrame:
    """Left-join a per-key value and fill keys without one with ``default``."""
    joined = rows.join(lookup.select(key, value), on=key, how="left")
    return joined.withColumn(value, F.coalesce(F.col(value), F.lit(default)))


def manager_quality_by_manager(star: Star) -> DataFrame:
    """Quality score in [0, 1] per manager: the mean manager-relationship score (1-5) given by their reports, rescaled.

    It is rounded to two decimals, half away from zero, from the exact mean.
    """
    team = star.survey.where(F.col("ManagerRelationshipScore").isNotNull()).select("EmployeeID", "ManagerRelationshipScore")
    team = team.join(star.employee.select("EmployeeID", "ManagerID").where(F.col("ManagerID").isNotNull()), on="EmployeeID")
    total, answers = F.sum("ManagerRelationshipScore"), F.count("ManagerRelationshipScore")
    quality = (total - answers).cast("decimal(24,2)") / (4 * answers).cast("decimal(12,0)")
    return team.groupBy("ManagerID").agg(F.round(quality, 2).cast("decimal(4,2)").alias("manager_quality"))


def manager_quality(star: Star, default: Decimal = Decimal("0.70")) -> DataFrame:
    """Each employee's manager-quality score in [0, 1], 0.7 when there is none.

    A manager's quality is the mean manager-relationship survey score (1-5)
    given by the people who report to them, rescaled to 0-1. Employees with
    no manager, or whose manager has no scored responses, get the default.
    """
    rows = star.employee.select("EmployeeID", "ManagerID")
    return lookup_default(rows, manager_quality_by_manager(star), "ManagerID", "manager_quality", default).select(
        "EmployeeID", "ManagerID", F.col("manager_quality").cast("decimal(4,2)").alias("manager_quality")
    )


def pay_columns(star: Star) -> DataFrame:
    """Employment type from the level and the hourly or monthly pay of each current pay version."""
    rows = star.employee.select("EmployeeID", "JobLevel").join(
        star.current_pay.select("EmployeeID", "CompensationID", "PayRate", "PayBandMin", "PayBandMax"), on="EmployeeID"
    )
    hourly = F.coalesce(F.col("JobLevel").isin("Frontline", "Team Lead"), F.lit(False))
    derived = F.when(hourly, F.lit("Hourly")).otherwise(F.lit("Salaried"))
    return rows.select(
        "EmployeeID", "CompensationID", derived.alias("derived_type"), "PayBandMin", "PayBandMax",
        F.when(hourly, F.col("PayRate")).cast("decimal(12,2)").alias("HourlyRate"),
        F.when(~hourly, F.round(F.col("PayRate") / F.lit(12), 2)).cast("decimal(12,2)").alias("MonthlySalary"),
    )
