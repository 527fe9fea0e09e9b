"""The twelve attrition reports: six analytical queries and six dashboard views.

Each is a single Spark plan over the settled fact: one shuffle on
``EmploymentSK`` to settle deliveries, broadcast joins to the fixed-size
department and calendar tables, and partial (map-side) aggregation before
the shuffle on the report's grouping keys. Rates are exact (see
``turnstile.functions.measures``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import measures as M
from turnstile.operators.joins import (
    with_current_pay,
    with_department,
    with_employee,
    with_manager,
    with_month,
    with_store,
)
from turnstile.settings import DATA_AS_OF, RiskRules
from turnstile.sources.star import Star

MIN_TEAM = 5
TOP_MANAGERS = 20


def exits(star: Star) -> DataFrame:
    """Settled employee-months in which the person left."""
    return star.settled.where(F.col("AttritionFlag") == F.lit(True))


def active_rows(star: Star) -> DataFrame:
    """Settled employee-months flagged active (leavers' exit months included, as delivered)."""
    return star.settled.where(F.col("IsActive") == F.lit(True))


def current_staff(star: Star) -> DataFrame:
    """The newest month's rows of people who have not left in any month."""
    newest = star.settled.agg(F.max("SnapshotDateID").alias("SnapshotDateID"))
    rows = star.settled.join(F.broadcast(newest), on="SnapshotDateID", how="left_semi")
    return rows.join(exits(star).select("EmployeeID"), on="EmployeeID", how="left_anti")


def exit_reasons_by_department(star: Star) -> DataFrame:
    """Exits per department, year and stated reason, with the reason's share of that year's exits.

    A person interviewed twice counts once, by the first interview; letter case and outer
    spaces of a reason don't matter, and exits without a reason are a group of their own.
    """
    interview = star.table("dim_exitinterview")
    first = interview.groupBy("EmployeeID").agg(F.min_by(F.struct("ExitDate", "ExitReasonCategory", "RegrettedExit"), "ExitID").alias("x"))
    rows = first.join(star.employee.select("EmployeeID", "DepartmentID"), "EmployeeID").join(F.broadcast(star.department), "DepartmentID")
    year = ["DepartmentName", "exit_year"]
    counts = (
        rows.groupBy("DepartmentName", F.year("x.ExitDate").alias("exit_year"), F.lower(F.trim("x.ExitReasonCategory")).alias("exit_reason"))
        .agg(F.count(F.lit(1)).alias("exits"), F.count_if(F.col("x.RegrettedExit")).alias("regretted_exits"))
        .withColumn("all_exits", F.sum("exits").over(Window.partitionBy(*year)))
    )
    return counts.select(*year, "exit_reason", "exits", "regretted_exits", M.rate_pct("exits", "all_exits", 1).cast("decimal(10,1)").alias("share_pct"))


def _counts(exits_col: str = "exits", regretted_col: str | None = None) -> list:
    aggs = [F.count(F.lit(1)).alias("headcount"), F.count_if(F.col("AttritionFlag")).alias(exits_col)]
    if regretted_col:
        aggs.append(F.count_if(F.col("RegrettedAttritionFlag")).alias(regretted_col))
    return aggs


# ---------------------------------------------------------------- monthly


def monthly_attrition(star: Star) -> DataFrame:
    """Headcount (rows, leavers included), exits and exit rate by month and department."""
    rows = star.settled.select("SnapshotDateID", "DepartmentID", "AttritionFlag")
    rows = with_month(rows, star.date, ["FullDate", "FiscalQuarter"])
    rows = with_department(rows, star.department)
    out = rows.groupBy(
        F.col("FullDate").alias("snapshot_month"), "FiscalQuarter", "DepartmentName", "DeptTier"
    ).agg(*_counts())
    out = out.withColumn("attrition_rate_pct", M.rate_pct("exits", "headcount", 2))
    return out.orderBy("snapshot_month", F.col("attrition_rate_pct").desc_nulls_last(), "DepartmentName")


def vw_monthly_attrition_by_dept(star: Star) -> DataFrame:
    """Monthly attrition by department with calendar fields and regretted exits."""
    rows = star.settled.select("SnapshotDateID", "DepartmentID", "AttritionFlag", "RegrettedAttritionFlag")
    return monthly_by_department(rows, star, _counts(regretted_col="regretted_exits"))


def monthly_by_department(rows: DataFrame, star: Star, counts: list) -> DataFrame:
    """Rates by month and department; ``counts`` gives ``headcount``, ``exits`` and ``regretted_exits`` of the rows."""
    rows = with_month(rows, star.date, ["FullDate", "Year", "Month", "MonthName", "FiscalQuarter"])
    rows = with_department(rows, star.department)
    out = rows.groupBy(
        F.col("FullDate").alias("snapshot_month"), "Year", "Month", "MonthName", "FiscalQuarter", "DepartmentName", "DeptTier"
    ).agg(*counts)
    return out.select(
        "snapshot_month", "Year", "Month", "MonthName", "FiscalQuarter", "DepartmentName", "DeptTier",
        "headcount", "exits", "regretted_exits",
        M.rate_pct("exits", "headcount", 2).alias("attrition_rate_pct"),
        M.rate_pct("regretted_exits", "headcount", 2).alias("regretted_rate_pct"),
    )


# ---------------------------------------------------------------- regretted exits


def _regret_measures() -> list:
    return [
        F.count(F.lit(1)).alias("total_exits"),
        F.count_if(F.col("RegrettedAttritionFlag") == F.lit(True)).alias("regretted_exits"),
        F.count_if(F.col("RegrettedAttritionFlag") == F.lit(False)).alias("non_regretted_exits"),
    ]


def regretted_by_department(star: Star) -> DataFrame:
    """Exits per department split into regretted and not, with the regretted share."""
    rows = with_department(exits(star).select("DepartmentID", "RegrettedAttritionFlag"), star.department, ["DepartmentName"])
    out = rows.groupBy("DepartmentName").agg(*_regret_measures())
    out = out.withColumn("regretted_pct", M.rate_pct("regretted_exits", "total_exits", 1))
    return out.orderBy(F.col("regretted_exits").desc(), "DepartmentName")


def vw_regretted_attrition(star: Star) -> DataFrame:
    """Regretted exits by department, tier, region, job level and quarter."""
    rows = exits(star).select("EmployeeID", "DepartmentID", "StoreID", "SnapshotDateID", "RegrettedAttritionFlag")
    rows = with_employee(rows, star.employee, ["JobLevel"])
    rows = with_department(rows, star.department)
    rows = with_store(rows, star.store, ["Region"])
    rows = with_month(rows, star.date, ["FiscalQuarter", "Year"])
    out = rows.groupBy("DepartmentName", "DeptTier", "Region", "JobLevel", "FiscalQuarter", "Year").agg(*_regret_measures())
    return out.withColumn("regretted_pct", M.rate_pct("regretted_exits", "total_exits", 1))


# ---------------------------------------------------------------- cost


def _cost_rows(star: Star, employee_cols) -> DataFrame:
    rows = exits(star).select("EmployeeID", "DepartmentID", "StoreID", "SnapshotDateID", "HourlyRate", "MonthlySalary")
    rows = with_employee(rows, star.employee, employee_cols)
    return rows.withColumn("annual_pay", M.annual_pay()).withColumn("replacement_cost_factor", M.replacement_factor())


def _cost_measures() -> list:
    return [
        F.count(F.lit(1)).alias("total_exits"),
        F.sum("annual_pay").alias("_pay_sum"),
        F.count("annual_pay").alias("_pay_n"),
        F.sum(F.col("annual_pay") * F.col("replacement_cost_factor")).alias("_cost_sum"),
    ]


def cost_by_level(star: Star) -> DataFrame:
    """Exits, mean annual pay and replacement cost by job level (as stored)."""
    rows = _cost_rows(star, ["JobLevel", "EmploymentType"])
    out = rows.groupBy("JobLevel").agg(*_cost_measures())
    factor = M.replacement_factor("JobLevel")
    out = out.select(
        "JobLevel",
        "total_exits",
        M.exact_mean("_pay_sum", "_pay_n", 0, input_scale=2).cast("decimal(20,0)").alias("avg_annual_salary"),
        M.exact_mean(F.col("_pay_sum") * factor, "_pay_n", 0, input_scale=4).cast("decimal(20,0)").alias("avg_replacement_cost"),
        F.round(F.col("_cost_sum"), 0).cast("decimal(20,0)").alias("total_replacement_cost"),
    )
    return out.orderBy(F.col("total_replacement_cost").desc_nulls_last(), "JobLevel")


def vw_cost_of_attrition(star: Star) -> DataFrame:
    """Exit count, mean annual pay and replacement cost by level, pay type, department, region and quarter."""
    rows = _cost_rows(star, ["JobLevel", "EmploymentType"])
    rows = with_department(rows, star.department, ["DepartmentName"])
    rows = with_store(rows, star.store, ["Region"])
    rows = with_month(rows, star.date, ["Year", "FiscalQuarter"])
    out = rows.groupBy("JobLevel", "EmploymentType", "DepartmentName", "Region", "Year", "FiscalQuarter").agg(*_cost_measures())
    return out.select(
        "JobLevel", "EmploymentType", "DepartmentName", "Region", "Year", "FiscalQuarter", "total_exits",
        M.exact_mean("_pay_sum", "_pay_n", 0, input_scale=2).cast("decimal(20,0)").alias("avg_annual_salary"),
        F.round(F.col("_cost_sum"), 0).cast("decimal(20,0)").alias("total_replacement_cost"),
        M.replacement_factor("JobLevel").alias("replacement_cost_factor"),
    )


# ---------------------------------------------------------------- tenure


def _tenure_measures(with_overtime: bool) -> list:
    aggs = [
        F.count(F.lit(1)).alias("total_exits"),
        F.count_if(F.col("RegrettedAttritionFlag") == F.lit(True)).alias("regretted_exits"),
        M.exact_mean(F.sum("EngagementScore"), F.count("EngagementScore"), 2, input_scale=2).alias("avg_engagement_at_exit"),
        M.exact_mean(F.sum("PerformanceRating"), F.count("PerformanceRating"), 2).alias("avg_performance_at_exit"),
    ]
    if with_overtime:
        aggs.append(M.exact_mean(F.sum("OvertimeHours"), F.count("OvertimeHours"), 1, input_scale=1).alias("avg_overtime_at_exit"))
    return aggs


def tenure_cohorts(star: Star) -> DataFrame:
    """Exits by reporting tenure band, with regretted count and means at exit."""
    rows = exits(star).select("TenureMonths", "EngagementScore", "PerformanceRating", "RegrettedAttritionFlag")
    out = rows.groupBy(M.tenure_band().alias("tenure_band")).agg(
        *_tenure_measures(False), F.min("TenureMonths").alias("_least_tenure")
    )
    return out.orderBy(F.col("_least_tenure").asc_nulls_last(), "tenure_band").drop("_least_tenure")


def vw_tenure_cohort(star: Star) -> DataFrame:
    """Exits by numbered tenure band, department and job level with means at exit."""
    rows = exits(star).select(
        "EmployeeID", "DepartmentID", "TenureMonths", "EngagementScore", "PerformanceRating", "OvertimeHours", "RegrettedAttritionFlag"
    )
    rows = with_employee(rows, star.employee, ["JobLevel"])
    rows = with_department(rows, star.department, ["DepartmentName"])
    return rows.groupBy(M.tenure_band(numbered=True).alias("tenure_band"), "DepartmentName", "JobLevel").agg(
        *_tenure_measures(True)
    )


# ---------------------------------------------------------------- managers


def _team_measures() -> list:
    return [
        F.count_distinct("EmployeeID").alias("team_size"),
        F.count_if(F.col("AttritionFlag")).alias("team_exits"),
        F.count_if(F.col("RegrettedAttritionFlag") == F.lit(True)).alias("team_regretted_exits"),
    ]


def _with_manager_names(teams: DataFrame, star: Star, *more: str) -> DataFrame:
    """Attach names to teams that are one row each by now, so that a very large team is no hot join key.

    A manager stored in two equal records counts exits twice, as a join of every month would.
    """
    return with_manager(teams, star.employee).groupBy(F.col("ManagerID").alias("manager_id"), "manager_name", "manager_level", *more).agg(
        *[F.max(c).alias(c) for c in teams.columns if c in ("team_size", "avg_team_engagement")],
        F.sum("team_exits").alias("team_exits"),
        F.sum("team_regretted_exits").alias("team_regretted_exits"),
    )


def top_managers(star: Star, min_team: int = MIN_TEAM, k: int = TOP_MANAGERS) -> DataFrame:
    """The ``k`` managers with the highest team exit rate among teams of ``min_team`` or more people."""
    rows = star.settled.where(F.col("ManagerID").isNotNull())
    return top_teams(rows.groupBy("ManagerID").agg(*_team_measures()), star, min_team, k)


def top_teams(teams: DataFrame, star: Star, min_team: int = MIN_TEAM, k: int = TOP_MANAGERS) -> DataFrame:
    """The ``k`` managers with the highest exit rate, from one row per team with its size and exits."""
    out = _with_manager_names(teams.where(F.col("team_size") >= min_team), star).select(
        "manager_id", "manager_name", "manager_level", "team_size", "team_exits", "team_regretted_exits",
        M.rate_pct("team_exits", "team_size", 1).alias("team_attrition_rate_pct"),
    )
    return out.orderBy(F.col("team_attrition_rate_pct").desc(), F.col("manager_id").asc()).limit(k)


def vw_manager_clustering(star: Star, min_team: int = MIN_TEAM) -> DataFrame:
    """Manager teams split by the members' department and region, kept with ``min_team`` or more people."""
    rows = star.settled.where(F.col("ManagerID").isNotNull()).select(
        "EmployeeID", "ManagerID", "DepartmentID", "StoreID", "AttritionFlag", "RegrettedAttritionFlag", "EngagementScore"
    )
    rows = with_department(rows, star.department, ["DepartmentName"])
    rows = with_store(rows, star.store, ["Region"])
    teams = rows.groupBy("ManagerID", "DepartmentName", "Region").agg(
        *_team_measures(),
        M.exact_mean(F.sum("EngagementScore"), F.count("EngagementScore"), 2, input_scale=2).alias("avg_team_engagement"),
    )
    return clustered_teams(teams, star, min_team)


def clustered_teams(teams: DataFrame, star: Star, min_team: int = MIN_TEAM) -> DataFrame:
    """The published rows of teams split by department and region, from one row per team."""
    return _with_manager_names(teams.where(F.col("team_size") >= min_team), star, "DepartmentName", "Region").select(
        "manager_id", "manager_name", "manager_level", "DepartmentName", "Region", F.col("team_size").alias("team_headcount"),
        "team_exits", "team_regretted_exits", M.rate_pct("team_exits", "team_size", 1).alias("team_attrition_rate_pct"),
        "avg_team_engagement",
    )


#: Managers ranked together in one task by :func:`regretted_exit_concentration`, at most.
RANK_BLOCK = 1 << 16


def regretted_exit_concentration(star: Star) -> DataFrame:
    """Managers ranked by regretted exits, with the running share of those exits and of all managers.

    Managers with equal counts are ranked in blocks of neighbouring ids; only the totals per
    block are summed in one place, so no task sorts all managers.
    """
    managers = (
        star.settled.where(F.col("ManagerID").isNotNull()).groupBy("ManagerID")
        .agg(F.count_if("RegrettedAttritionFlag").alias("regretted_exits"))
        .withColumn("block", F.floor(F.col("ManagerID") / RANK_BLOCK))
    )
    block = ["regretted_exits", "block"]
    better = Window.orderBy(F.col("regretted_exits").desc(), "block").rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = managers.groupBy(*block).agg(F.count(F.lit(1)).alias("n")).select(
        *block,
        F.coalesce(F.sum("n").over(better), F.lit(0)).alias("managers_before"),
        F.coalesce(F.sum(F.col("n") * F.col("regretted_exits")).over(better), F.lit(0)).alias("exits_before"),
        F.sum("n").over(everyone).alias("all_managers"),
        F.sum(F.col("n") * F.col("regretted_exits")).over(everyone).alias("all_exits"),
    )
    place = F.row_number().over(Window.partitionBy(*block).orderBy("ManagerID"))
    ranked = managers.where("regretted_exits > 0").withColumn("place", place).join(blocks, block)
    return ranked.select(
        "ManagerID", "regretted_exits", "all_managers", "all_exits",
        (F.col("managers_before") + F.col("place")).alias("manager_rank"),
        (F.col("exits_before") + F.col("place") * F.col("regretted_exits")).alias("running_exits"),
    ).select(
        "ManagerID", "manager_rank", "regretted_exits",
        M.rate_pct("running_exits", "all_exits", 2).cast("decimal(5,2)").alias("running_exit_pct"),
        M.rate_pct("manager_rank", "all_managers", 2).cast("decimal(5,2)").alias("running_manager_pct"),
    )


# ---------------------------------------------------------------- watchlists

SIX_FLAGS = tuple(n for n in M.RISK_FLAG_NAMES if n != "flag_low_pto_use")


def watchlist_rows(star: Star, current_only: bool = False) -> DataFrame:
    """Active settled employee-months with employee, department, store and current pay attached."""
    rows = current_staff(star).where("IsActive") if current_only else active_rows(star)
    # Both employee-keyed joins first, so a shuffled plan partitions the fact by EmployeeID once.
    rows = with_employee(rows, star.employee, ["FullName", "JobLevel", "EmploymentType", "CommuteDistanceKM"])
    rows = with_current_pay(rows, star.current_pay)
    rows = with_department(rows, star.department)
    return with_store(rows, star.store, ["StoreName", "Region", "StoreFormat"])


def ranked_watchlist(star: Star, as_of: dt.date = DATA_AS_OF, rules: RiskRules = RiskRules(),
                     current_only: bool = False) -> DataFrame:
    """Employee-month watchlist with six risk flags and their count, highest count and lowest engagement first.

    ``current_only`` lists current staff: the newest month's rows of people who haven't left.
    """
    flags = M.risk_flags(as_of, rules)
    rows = watchlist_rows(star, current_only)
    out = rows.select(
        "EmploymentSK", "CompensationID", "EmployeeID", "FullName", "JobLevel", "EmploymentType", "DepartmentName", "Region",
        "TenureMonths", "PerformanceRating", "EngagementScore", "OvertimeHours", "CommuteDistanceKM",
        M.pay_band_position(hourly_only=True, scale=2).alias("pay_band_position"),
        M.days_since("EffectiveDate", as_of).alias("days_since_last_raise"),
        *[flags[name].alias(name) for name in SIX_FLAGS],
    ).withColumn("risk_flag_count", M.flag_count(SIX_FLAGS))
    return out.orderBy(
        F.col("risk_flag_count").desc(), F.col("EngagementScore").asc_nulls_last(), "EmploymentSK", "CompensationID"
    )


def risk_concentration(star: Star, as_of: dt.date = DATA_AS_OF, rules: RiskRules = RiskRules()) -> DataFrame:
    """Current staff at high risk per department, store and manager, with high performers and replacement cost at stake.

    A person counts once, by the newest month and the current pay version that started last.
    """
    newest_pay = star.current_pay.groupBy("EmployeeID").agg(
        F.max_by(F.struct("CompensationID", "EffectiveDate", "PayRate", "PayBandMin", "PayBandMax"), F.struct("EffectiveDate", "CompensationID")).alias("v")
    ).select("EmployeeID", "v.*")
    staff = with_employee(current_staff(star), star.employee, ["JobLevel", "EmploymentType", "CommuteDistanceKM"])
    flags = M.risk_flags(as_of, rules)
    staff = with_current_pay(staff, newest_pay).select("*", *[flags[name].alias(name) for name in M.RISK_FLAG_NAMES])
    high = M.rule_tier(M.flag_count(M.RISK_FLAG_NAMES), rules) == "High"
    groups = [("department", "DepartmentID"), ("store", "StoreID"), ("manager", "ManagerID")]
    people = staff.select(
        high.alias("high"), (high & (F.col("PerformanceRating") >= 4)).alias("performer"),
        F.when(high, M.annual_pay() * M.replacement_factor()).alias("cost"),
        F.explode(F.array(*[F.struct(F.lit(name).alias("grouping"), F.col(c).alias("group_id")) for name, c in groups])).alias("g"),
    ).where("g.group_id is not null")
    out = people.groupBy("g.grouping", "g.group_id").agg(
        F.count(F.lit(1)).alias("employees"), F.count_if("high").alias("high_risk"), F.count_if("performer").alias("high_performers_at_risk"),
        F.round(F.coalesce(F.sum("cost"), F.lit(0)), 0).cast("decimal(20,0)").alias("cost_at_risk"),
    )
    return out.select(
        "grouping", "group_id", "employees", "high_risk", "high_performers_at_risk",
        M.rate_pct("high_risk", "employees", 1).cast("decimal(10,1)").alias("high_risk_pct"), "cost_at_risk",
    )


def high_risk_rows(star: Star, as_of: dt.date = DATA_AS_OF, rules: RiskRules = RiskRules(),
                   current_only: bool = False, more: tuple = ()) -> DataFrame:
    """Watchlist rows with a known manager, all seven flags, their count and the rule tier, and ``more`` columns."""
    flags = M.risk_flags(as_of, rules)
    rows = with_manager(watchlist_rows(star, current_only), star.employee)
    out = rows.select(
        "EmploymentSK", "CompensationID", "SnapshotDateID", "EmployeeID", "FullName", "JobLevel", "EmploymentType",
        "CommuteDistanceKM", "DepartmentName", "DeptTier", "StoreName", "Region", "manager_name", "TenureMonths",
        "PerformanceRating", "EngagementScore", "OvertimeHours", "PTOHoursUsed", "PTOHoursAvailable",
        M.pay_band_position(hourly_only=False, scale=2).alias("pay_band_position"),
        "PayBandMin", "PayBandMax", F.col("EffectiveDate").alias("last_raise_date"),
        M.days_since("EffectiveDate", as_of).alias("days_since_last_raise"),
        *[flags[name].alias(name) for name in M.RISK_FLAG_NAMES], *more,
    )
    out = out.withColumn("risk_flag_count", M.flag_count(M.RISK_FLAG_NAMES))
    return out.withColumn("risk_tier", M.rule_tier("risk_flag_count", rules))


def vw_high_risk_employees(star: Star, as_of: dt.date = DATA_AS_OF, current_only: bool = False) -> DataFrame:
    """Every active employee-month with store, manager, pay band, seven flags, count and rule tier (all tiers)."""
    return high_risk_rows(star, as_of, current_only=current_only)


def approx_team_size(star: Star, relative_error: float = 0.025) -> DataFrame:
    """Approximate distinct team members per manager (HyperLogLog++), for dashboard-scale rollups.

    Each manager has a sketch of fixed size, whatever the team's; the relative standard error is
    ``relative_error``. Rows are brought together by manager first, two numbers each, so a task holds
    the sketches of its own managers and not one for every manager there is.
    """
    members = star.settled.where(F.col("ManagerID").isNotNull()).select("ManagerID", "EmployeeID").repartition("ManagerID")
    teams = members.groupBy("ManagerID").agg(F.approx_count_distinct("EmployeeID", relative_error).alias("team_size_approx"))
    return teams.join(star.employee.select(F.col("EmployeeID").alias("ManagerID")), "ManagerID", "left_semi")
