"""Build a small in-memory star from hand-written rows (every value invented for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from turnstile.schema import STAR_SCHEMAS
from turnstile.sources.star import Star, star_from_tables

D = dt.date
T0 = dt.datetime(2024, 1, 5, 12, 0, 0)

DEPARTMENTS = [
    {"DepartmentID": 1, "DepartmentName": "Sales Floor", "DeptTier": "Frontline"},
    {"DepartmentID": 2, "DepartmentName": "Cashier", "DeptTier": "Frontline"},
    {"DepartmentID": 6, "DepartmentName": "Merchandising", "DeptTier": "Mid"},
]
STORES = [
    {"StoreID": 1, "StoreName": "Head Office", "Region": "North", "StoreFormat": "Flagship", "StoreSizeCategory": "Large"},
    {"StoreID": 2, "StoreName": "Riverside", "Region": "South", "StoreFormat": None, "StoreSizeCategory": "Small"},
]


def calendar(start: dt.date = D(2023, 1, 1), months: int = 24) -> list[dict]:
    rows = []
    for i in range(months):
        y, m = start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1
        d = D(y, m, 1)
        rows.append({
            "DateID": i + 1, "FullDate": d, "Year": y, "Month": m, "MonthName": d.strftime("%b"),
            "FiscalQuarter": f"Q{(m - 1) // 3 + 1} {y}",
        })
    return rows


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def hours(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.1"))


def score(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def employee(eid, level="Frontline", kind="Hourly", dept=1, store=1, manager=None, hire=D(2022, 1, 1), commute=5, name=None):
    return {
        "EmployeeID": eid, "FullName": name or f"Person {eid}", "Gender": None, "DOB": None, "HireDate": hire,
        "CommuteDistanceKM": hours(commute), "JobLevel": level, "EmploymentType": kind, "DepartmentID": dept,
        "StoreID": store, "ManagerID": manager,
    }


def fact(sk, eid, month, dept=1, store=1, manager=None, hourly=16, monthly=None, overtime=5, pto=10, rating=3,
         engagement=3.5, tenure=12, exit=False, regretted=False, loaded=T0, active=True):
    return {
        "EmploymentSK": sk, "EmployeeID": eid, "SnapshotDateID": month, "DepartmentID": dept, "StoreID": store,
        "ManagerID": manager, "MonthlySalary": money(monthly), "HourlyRate": money(hourly), "OvertimeHours": hours(overtime),
        "PTOHoursUsed": hours(pto), "PTOHoursAvailable": hours(80), "PerformanceRating": rating,
        "EngagementScore": score(engagement), "TenureMonths": tenure, "IsActive": active, "AttritionFlag": exit,
        "RegrettedAttritionFlag": regretted, "LoadedAt": loaded,
    }


def pay(cid, eid, effective=D(2025, 6, 1), rate=16, low=15, high=19, current=True, end=None):
    return {
        "CompensationID": cid, "EmployeeID": eid, "EffectiveDate": effective, "EndDate": end, "PayRate": money(rate),
        "PayBandMin": money(low), "PayBandMax": money(high), "IsCurrent": current,
    }


def make_star(spark: SparkSession, **tables) -> Star:
    """A star whose tables are the given row lists; departments, stores and a calendar by default."""
    defaults = {"dim_department": DEPARTMENTS, "dim_store": STORES, "dim_date": calendar()}
    frames = {}
    for name, schema in STAR_SCHEMAS.items():
        rows = tables.get(name, defaults.get(name, []))
        tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        frames[name] = spark.createDataFrame(tuples, schema)
    return star_from_tables(frames)
