"""Typed schemas of the nine HR star tables and their key relationships.

Money is decimal(12,2), hours and kilometres decimal(6,1), survey scores
decimal(4,2). Keys are longs so they never overflow at scale. Column names
keep the source spelling (case-sensitive).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
HOURS = T.DecimalType(6, 1)
SCORE = T.DecimalType(4, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DIM_DEPARTMENT = _struct(
    ("DepartmentID", T.LongType()),
    ("DepartmentName", T.StringType()),
    ("DeptTier", T.StringType()),
)

DIM_DATE = _struct(
    ("DateID", T.LongType()),
    ("FullDate", T.DateType()),
    ("Year", T.IntegerType()),
    ("Month", T.IntegerType()),
    ("MonthName", T.StringType()),
    ("FiscalQuarter", T.StringType()),
)

DIM_STORE = _struct(
    ("StoreID", T.LongType()),
    ("StoreName", T.StringType()),
    ("Region", T.StringType()),
    ("StoreFormat", T.StringType()),
    ("StoreSizeCategory", T.StringType()),
)

DIM_EMPLOYEE = _struct(
    ("EmployeeID", T.LongType()),
    ("FullName", T.StringType()),
    ("Gender", T.StringType()),
    ("DOB", T.DateType()),
    ("HireDate", T.DateType()),
    ("CommuteDistanceKM", HOURS),
    ("JobLevel", T.StringType()),
    ("EmploymentType", T.StringType()),
    ("DepartmentID", T.LongType()),
    ("StoreID", T.LongType()),
    ("ManagerID", T.LongType()),
)

DIM_COMPENSATION = _struct(
    ("CompensationID", T.LongType()),
    ("EmployeeID", T.LongType()),
    ("EffectiveDate", T.DateType()),
    ("EndDate", T.DateType()),
    ("PayRate", MONEY),
    ("PayBandMin", MONEY),
    ("PayBandMax", MONEY),
    ("IsCurrent", T.BooleanType()),
)

DIM_PROMOTIONHISTORY = _struct(
    ("PromotionID", T.LongType()),
    ("EmployeeID", T.LongType()),
    ("EffectiveDate", T.DateType()),
    ("EndDate", T.DateType()),
    ("JobLevel", T.StringType()),
    ("IsCurrent", T.BooleanType()),
)

DIM_ENGAGEMENTSURVEY = _struct(
    ("SurveyID", T.LongType()),
    ("EmployeeID", T.LongType()),
    ("SurveyDate", T.DateType()),
    ("EngagementScore", SCORE),
    ("ManagerRelationshipScore", SCORE),
    ("WorkloadScore", SCORE),
    ("CareerGrowthScore", SCORE),
)

DIM_EXITINTERVIEW = _struct(
    ("ExitID", T.LongType()),
    ("EmployeeID", T.LongType()),
    ("ExitDate", T.DateType()),
    ("ExitReasonCategory", T.StringType()),
    ("ExitInterviewText", T.StringType()),
    ("WouldRehire", T.StringType()),
    ("RegrettedExit", T.BooleanType()),
)

FACT_EMPLOYMENT = _struct(
    ("EmploymentSK", T.LongType()),
    ("EmployeeID", T.LongType()),
    ("SnapshotDateID", T.LongType()),
    ("DepartmentID", T.LongType()),
    ("StoreID", T.LongType()),
    ("ManagerID", T.LongType()),
    ("MonthlySalary", MONEY),
    ("HourlyRate", MONEY),
    ("OvertimeHours", HOURS),
    ("PTOHoursUsed", HOURS),
    ("PTOHoursAvailable", HOURS),
    ("PerformanceRating", T.IntegerType()),
    ("EngagementScore", SCORE),
    ("TenureMonths", T.IntegerType()),
    ("IsActive", T.BooleanType()),
    ("AttritionFlag", T.BooleanType()),
    ("RegrettedAttritionFlag", T.BooleanType()),
    ("LoadedAt", T.TimestampType()),
)

# Table name -> schema, parents before children (the load order).
STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_department": DIM_DEPARTMENT,
    "dim_date": DIM_DATE,
    "dim_store": DIM_STORE,
    "dim_employee": DIM_EMPLOYEE,
    "dim_compensation": DIM_COMPENSATION,
    "dim_promotionhistory": DIM_PROMOTIONHISTORY,
    "dim_engagementsurvey": DIM_ENGAGEMENTSURVEY,
    "dim_exitinterview": DIM_EXITINTERVIEW,
    "fact_employment": FACT_EMPLOYMENT,
}

STAR_TABLES: tuple[str, ...] = tuple(STAR_SCHEMAS)

# Primary key of every table: its first column.
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in STAR_SCHEMAS.items()}

# The star's twelve foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("dim_employee", "DepartmentID", "dim_department", "DepartmentID"),
    ("dim_employee", "StoreID", "dim_store", "StoreID"),
    ("dim_employee", "ManagerID", "dim_employee", "EmployeeID"),
    ("dim_compensation", "EmployeeID", "dim_employee", "EmployeeID"),
    ("dim_promotionhistory", "EmployeeID", "dim_employee", "EmployeeID"),
    ("dim_engagementsurvey", "EmployeeID", "dim_employee", "EmployeeID"),
    ("dim_exitinterview", "EmployeeID", "dim_employee", "EmployeeID"),
    ("fact_employment", "EmployeeID", "dim_employee", "EmployeeID"),
    ("fact_employment", "SnapshotDateID", "dim_date", "DateID"),
    ("fact_employment", "DepartmentID", "dim_department", "DepartmentID"),
    ("fact_employment", "StoreID", "dim_store", "StoreID"),
    ("fact_employment", "ManagerID", "dim_employee", "EmployeeID"),
)

FACT_COLUMNS: tuple[str, ...] = tuple(FACT_EMPLOYMENT.fieldNames())
