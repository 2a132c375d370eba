"""Per-province day series: regressions, gaps and a gap-free filled series.

Windows here are partitioned by province; a partition holds one row per
reported day of that province, a size bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casegrid.functions.time import parse_day
from casegrid.schemas import FIVE_COUNTERS

CHECKED = ["confirmedCount", "curedCount", "deadCount"]


def cumulative_regressions(snapshot: DataFrame) -> DataFrame:
    """Days on which a cumulative counter fell below the previous reported day's value."""
    w = Window.partitionBy("locationId").orderBy("datetime")
    prev = snapshot.select("datetime", "locationId", *CHECKED,
                           F.lag("datetime").over(w).alias("previous_datetime"),
                           *[F.lag(c).over(w).alias("_p_" + c) for c in CHECKED])
    per_counter = prev.where(F.col("previous_datetime").isNotNull()).select(
        "datetime", "locationId", "previous_datetime",
        F.explode(F.array(*[F.struct(F.lit(c).alias("counter"),
                                     F.col("_p_" + c).alias("previous"),
                                     F.col(c).alias("current")) for c in CHECKED])).alias("_c"))
    return (per_counter.where(F.col("_c.current") < F.col("_c.previous"))
            .select("datetime", "locationId", F.col("_c.counter").alias("counter"),
                    "previous_datetime", F.col("_c.previous").alias("previous"),
                    F.col("_c.current").alias("current")))


def _valid_days(snapshot: DataFrame) -> DataFrame:
    return (snapshot.withColumn("_d", parse_day(F.col("datetime")))
            .where(F.col("_d").isNotNull()))


def reporting_gaps(snapshot: DataFrame) -> DataFrame:
    """Calendar days strictly between a province's first and last report that have none.

    Consecutive reported days are paired by ``lead``; each gap expands to
    its missing days only, so the output is never larger than needed.
    """
    days = _valid_days(snapshot).select("locationId", "_d").distinct()
    w = Window.partitionBy("locationId").orderBy("_d")
    pairs = days.withColumn("_next", F.lead("_d").over(w)).where(
        F.datediff("_next", "_d") > 1)
    missing = pairs.select("locationId", F.explode(F.sequence(
        F.date_add("_d", 1), F.date_sub("_next", 1))).alias("_m"))
    return missing.select("locationId", F.date_format("_m", "yyyy-MM-dd").alias("missing_day"))


def filled_province_series(snapshot: DataFrame) -> DataFrame:
    """One row per province and day from its first report to the newest day overall.

    Each reported row is spread over the days until the province's next
    report (or the global last day), carrying its values forward.
    """
    rows = _valid_days(snapshot)
    last = rows.agg(F.max("_d")).scalar()
    w = Window.partitionBy("locationId").orderBy("_d")
    spans = rows.withColumn("_next", F.lead("_d").over(w))
    end = F.coalesce(F.date_sub("_next", 1), last)
    filled = spans.select("locationId", "provinceShortName", *FIVE_COUNTERS, "_d",
                          F.explode(F.sequence(F.col("_d"), end)).alias("_day"))
    return filled.select(F.date_format("_day", "yyyy-MM-dd").alias("day"), "locationId",
                         "provinceShortName", *FIVE_COUNTERS,
                         (F.col("_day") == F.col("_d")).alias("reported"))
