"""Joins of the employee-month fact to its dimensions.

All are inner equi-joins on the fact's own keys, so a transfer shows up
under the department and store of that month. The department table (ten
rows) and the month calendar (one row per month) have a fixed size and are
broadcast; the store, employee and pay tables grow with the workforce, so
the planner chooses the strategy from their measured size, with adaptive
execution splitting a hot key (a large store or manager) when it shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.sources.star import Star


def with_employee(rows: DataFrame, employee: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Attach employee attributes on ``EmployeeID``; rows without an employee drop out."""
    return rows.join(employee.select("EmployeeID", *cols), on="EmployeeID", how="inner")


def with_department(rows: DataFrame, department: DataFrame, cols: Sequence[str] = ("DepartmentName", "DeptTier")) -> DataFrame:
    """Attach department attributes on the rows' ``DepartmentID``."""
    return rows.join(F.broadcast(department.select("DepartmentID", *cols)), on="DepartmentID", how="inner")


def with_store(rows: DataFrame, store: DataFrame, cols: Sequence[str] = ("StoreName", "Region")) -> DataFrame:
    """Attach store attributes on the rows' ``StoreID``."""
    return rows.join(store.select("StoreID", *cols), on="StoreID", how="inner")


def with_month(rows: DataFrame, date: DataFrame, cols: Sequence[str] = ("FullDate",)) -> DataFrame:
    """Attach calendar attributes on ``SnapshotDateID = DateID``."""
    months = date.select(F.col("DateID").alias("SnapshotDateID"), *cols)
    return rows.join(F.broadcast(months), on="SnapshotDateID", how="inner")


def with_manager(rows: DataFrame, employee: DataFrame) -> DataFrame:
    """Attach the manager's name and level through ``ManagerID``; no or unknown manager drops the row."""
    managers = employee.select(
        F.col("EmployeeID").alias("ManagerID"),
        F.col("FullName").alias("manager_name"),
        F.col("JobLevel").alias("manager_level"),
    )
    return rows.join(managers, on="ManagerID", how="inner")


def with_current_pay(
    rows: DataFrame,
    current_pay: DataFrame,
    cols: Sequence[str] = ("CompensationID", "EffectiveDate", "PayRate", "PayBandMin", "PayBandMax"),
) -> DataFrame:
    """Attach the pay version(s) flagged current; none drops the row, two give two rows."""
    return rows.join(current_pay.select("EmployeeID", *cols), on="EmployeeID", how="inner")


# ---------------------------------------------------------------- published joins


def star_join(star: Star) -> DataFrame:
    """Each settled employee-month with employee, department, store and month attributes."""
    rows = star.settled.select("EmploymentSK", "EmployeeID", "DepartmentID", "StoreID", "SnapshotDateID")
    rows = with_employee(rows, star.employee, ["FullName", "JobLevel"])
    rows = with_department(rows, star.department)
    rows = with_store(rows, star.store)
    rows = with_month(rows, star.date)
    return rows.select("EmploymentSK", "FullName", "JobLevel", "DepartmentName", "DeptTier", "StoreName", "Region", "FullDate")


def manager_join(star: Star) -> DataFrame:
    """Each settled employee-month with its manager's name and level."""
    rows = with_manager(star.settled.select("EmploymentSK", "ManagerID"), star.employee)
    return rows.select("EmploymentSK", "ManagerID", "manager_name", "manager_level")


def current_version_join(star: Star) -> DataFrame:
    """Each settled employee-month with its current pay version(s)."""
    rows = with_current_pay(star.settled.select("EmploymentSK", "EmployeeID"), star.current_pay)
    return rows.select("EmploymentSK", "CompensationID", "EffectiveDate", "PayRate", "PayBandMin", "PayBandMax")


def exit_comments_join(star: Star) -> DataFrame:
    """Interview comments with the leaver's department (from the employee record, not the fact).

    NULL texts drop out; empty and blank texts are kept byte for byte.
    """
    interviews = star.exit_interview.where(F.col("ExitInterviewText").isNotNull()).select(
        "ExitID", "EmployeeID", "ExitDate", "ExitInterviewText"
    )
    rows = with_employee(interviews, star.employee, ["DepartmentID"])
    rows = with_department(rows, star.department, ["DepartmentName"])
    return rows.select("ExitID", "DepartmentName", "ExitDate", "ExitInterviewText")
