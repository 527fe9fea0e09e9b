"""As-of joins: what was known at any date or time, for keys of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.sources.star import Star

#: Days over which the movement of a leaver's engagement is measured.
ENGAGEMENT_WINDOW = 180


def latest_event(rows: DataFrame, on: str, events: DataFrame, event_on: str, order: str, values: Sequence[str], name: str, key: str = "EmployeeID", span: str = "month") -> DataFrame:
    """Add ``name``: for each row, the key's latest event at or before ``on``, as a struct of ``event_on``, ``order`` and ``values``.

    Of events at the same time the greatest ``order`` wins. A row without an event, a key or a
    time gets NULL. ``on`` and ``event_on`` are both dates or both timestamps.

    Time is cut into ranges of one ``span`` (a unit of ``date_trunc``). Inside a range each asked time
    finds its latest event; the last event of every range is carried into the next ones. So a
    window sees one range of one key, or one row per range of a key, never all rows of a key;
    for timestamps and very large keys choose a shorter span.
    """
    event = F.struct(*(F.col(c).alias(c) for c in dict.fromkeys([event_on, order, *values])))
    known = events.where(F.col(key).isNotNull() & F.col(event_on).isNotNull()).groupBy(key, F.col(event_on).alias("_at")).agg(F.max_by(event, order).alias("_event"))
    asked = rows.where(F.col(key).isNotNull() & F.col(on).isNotNull()).select(key, F.col(on).alias("_at")).distinct()
    moments = known.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    moments = moments.withColumn("_range", F.date_trunc(span, "_at"))

    ranges = moments.groupBy(key, "_range").agg(F.max_by("_event", F.when(F.col("_event").isNotNull(), F.col("_at"))).alias("_last"))
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select(key, "_range", F.last("_last", ignorenulls=True).over(before).alias("_carried"))

    inside = Window.partitionBy(key, "_range").orderBy("_at", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = moments.withColumn("_event", F.last("_event", ignorenulls=True).over(inside)).where("_asked").join(carried, [key, "_range"])
    found = found.select(key, F.col("_at").alias(on), F.coalesce("_event", "_carried").alias(name))
    return rows.join(found, [key, on], "left")


def exit_interview_context(star: Star, window: int = ENGAGEMENT_WINDOW) -> DataFrame:
    """Pay version, job level and engagement of every interviewed leaver as they stood on the exit date.

    ``engagement_change`` compares the latest score with the one that was the latest ``window`` days
    before. Records are taken by their dates alone, not by end dates or current flags; surveys without
    a score don't count.
    """
    rows = star.exit_interview.select("ExitID", "EmployeeID", "ExitDate", F.date_sub("ExitDate", window).alias("_earlier"))
    surveys = star.survey.where("EngagementScore is not null")
    rows = latest_event(rows, "ExitDate", star.compensation, "EffectiveDate", "CompensationID", [], "pay")
    rows = latest_event(rows, "ExitDate", star.promotion, "EffectiveDate", "PromotionID", ["JobLevel"], "level")
    rows = latest_event(rows, "ExitDate", surveys, "SurveyDate", "SurveyID", ["EngagementScore"], "survey")
    rows = latest_event(rows, "_earlier", surveys, "SurveyDate", "SurveyID", ["EngagementScore"], "earlier")
    return rows.select(
        "ExitID",
        "EmployeeID",
        "pay.CompensationID",
        F.datediff("ExitDate", "pay.EffectiveDate").alias("days_since_last_raise"),
        "level.JobLevel",
        "survey.SurveyID",
        "survey.EngagementScore",
        (F.col("survey.EngagementScore") - F.col("earlier.EngagementScore")).cast("decimal(5,2)").alias("engagement_change"),
    )
