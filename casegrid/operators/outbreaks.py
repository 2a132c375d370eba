"""How an outbreak develops: waves of new cases and the reproduction number.

Both read the current history, one row per province and day. Windows are partitioned by province
and hold one row per day, a size bounded by the calendar. Days whose ``dateId`` is no date are left out.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casegrid.operators.history import history_day

#: Prior of the reproduction number: a gamma distribution with mean 5 and standard deviation 5.
PRIOR_SHAPE, PRIOR_SCALE = 1.0, 5.0
#: Standard normal quantile of a 95 % interval.
Z_95 = 1.959964


def _days(history: DataFrame) -> DataFrame:
    return (history.select("locationId", history_day(F.col("dateId")).alias("day"), "confirmedIncr")
            .where(F.col("day").isNotNull()))


def outbreak_waves(history: DataFrame, min_new: int = 10, max_gap: int = 7) -> DataFrame:
    """One row per province and wave: its first, last and peak day and its new cases.

    A wave is a run of days with at least ``min_new`` new cases, each at most ``max_gap`` days
    after the one before. ``new_cases`` also counts the quieter days in between.
    """
    in_order = Window.partitionBy("locationId").orderBy("day")
    new = F.col("confirmedIncr")
    active = (_days(history).withColumn("_total", F.sum("confirmedIncr").over(in_order))
              .where(new >= min_new)
              .withColumn("_gap", F.datediff("day", F.lag("day").over(in_order)))
              .withColumn("_wave", F.count(F.when(F.col("_gap") > max_gap, 1)).over(in_order)))
    peak = F.max_by("day", F.struct(new, -F.unix_date("day")))
    return (active.groupBy("locationId", "_wave")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), peak.alias("peak_day"),
                 F.max(new).alias("peak_new"),
                 (F.max_by("_total", "day") - F.min_by(F.col("_total") - new, "day")).cast("bigint").alias("new_cases"))
            .drop("_wave"))


def generation_weights(mean: float, deviation: float) -> list[float]:
    """Share of infections passed on 1, 2, ... days after one's own, from a gamma distribution.

    Ends four standard deviations past the mean; the shares add up to one.
    """
    shape, scale = (mean / deviation) ** 2, deviation ** 2 / mean
    heights = [math.exp((shape - 1) * math.log(k) - k / scale) for k in range(1, math.ceil(mean + 4 * deviation) + 1)]
    return [h / sum(heights) for h in heights]


def reproduction_number(history: DataFrame, window: int = 7, generation_mean: float = 4.0,
                        generation_deviation: float = 2.5) -> DataFrame:
    """Effective reproduction number per province and history day, with a 95 % credible interval.

    The renewal equation expects a day's new cases to be the reproduction number times the earlier
    cases, weighted by how long people pass the infection on. With Poisson counts and a gamma
    prior, the number over the last ``window`` days has a gamma posterior: ``r_mean`` is its mean,
    ``r_low`` and ``r_high`` bound the interval (Wilson and Hilferty's approximation), and
    ``growing`` says whether the whole interval lies above 1. A missing day counts as one without
    cases, and so does a negative correction. All four are null in a province's first ``window``
    days and where no earlier cases could have passed the infection on.
    """
    days = _days(history).withColumn("_new", F.greatest("confirmedIncr", F.lit(0)))
    weights = F.array(*[F.lit(w) for w in generation_weights(generation_mean, generation_deviation)])
    # Each day's cases press on the days after it; every day also gets a row of its own.
    pressed = (days.where("_new > 0").select("locationId", "day", "_new", F.posexplode(weights).alias("_after", "_weight"))
               .select("locationId", F.date_add("day", F.col("_after") + 1).alias("day"),
                       F.lit(None).cast("bigint").alias("_new"), (F.col("_new") * F.col("_weight")).alias("_pressure")))
    both = (days.select("locationId", "day", "_new", F.lit(0.0).alias("_pressure")).unionByName(pressed)
            .groupBy("locationId", "day").agg(F.max("_new").alias("_new"), F.sum("_pressure").alias("_pressure")))
    province = Window.partitionBy("locationId")
    recent = province.orderBy(F.unix_date("day")).rangeBetween(1 - window, 0)
    summed = (both.withColumns({"_cases": F.coalesce(F.sum("_new").over(recent), F.lit(0)),
                                "_force": F.sum("_pressure").over(recent), "_first": F.min("day").over(province)})
              .where(F.col("_new").isNotNull()))
    shape = F.col("_cases") + F.lit(PRIOR_SHAPE)
    mean = shape / (F.col("_force") + F.lit(1 / PRIOR_SCALE))
    known = (F.col("_force") > 0) & (F.datediff("day", "_first") >= window)

    def bound(z):
        root = 1 - 1 / (9 * shape) + z / (3 * F.sqrt(shape))
        return mean * F.pow(F.greatest(root, F.lit(0.0)), F.lit(3.0))

    return (summed.select("locationId", "day", F.col("_new").alias("new_cases"), F.when(known, mean).alias("r_mean"),
                          F.when(known, bound(-Z_95)).alias("r_low"), F.when(known, bound(Z_95)).alias("r_high"))
            .withColumn("growing", F.col("r_low") > 1))
