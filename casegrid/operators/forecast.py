"""Short-range forecasts and anomaly scores from daily series.

Both forecasts fit a least-squares line to the whole of each series, in
which a day weighs half as much as one a week later, from sums computed by
ordinary aggregates (no per-group Python), and project it forward with a
band of two residual standard deviations.
Anomalies are robust z-scores against each province's trailing days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casegrid.functions.time import local_date, parse_day

#: Days after which an observation weighs half as much.
HALF_LIFE = 7


def _line_forecast(series: DataFrame, keys: list[str], horizon: int,
                   half_life: float = HALF_LIFE) -> DataFrame:
    """Fit y = a + b*x to each key's days, weighted by age, and project ``horizon`` days.

    ``series`` has ``keys``, ``_d`` (DATE) and ``y``, one row per key and day
    with no gaps. Forecasts are floored at zero because counts cannot be
    negative.
    """
    last = series.groupBy(*keys).agg(F.max("_d").alias("_last"))
    aged = (series.join(last, keys)
            .withColumn("x", F.datediff("_d", "_last").cast("double"))
            .withColumn("w", F.pow(F.lit(2.0), F.col("x") / F.lit(half_life))))
    w, x, y = F.col("w"), F.col("x"), F.col("y")
    fit = aged.groupBy(*keys, "_last").agg(
        F.sum(w).alias("n"), F.sum(w * x).alias("sx"), F.sum(w * y).alias("sy"),
        F.sum(w * x * x).alias("sxx"), F.sum(w * x * y).alias("sxy"), F.sum(w * y * y).alias("syy"),
        F.count(F.lit(1)).alias("days"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(F.col("days") > 1, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom) \
        .otherwise(F.lit(0.0))
    coef = fit.select(*keys, "_last", "n", "sx", "sy", "sxx", "sxy", "syy",
                      slope.alias("b")).withColumn("a", (F.col("sy") - F.col("b") * F.col("sx")) / F.col("n"))
    # Residual sum of squares from the sums, for the forecast band.
    sse = (F.col("syy") - 2 * F.col("a") * F.col("sy") - 2 * F.col("b") * F.col("sxy")
           + F.col("n") * F.col("a") * F.col("a") + 2 * F.col("a") * F.col("b") * F.col("sx")
           + F.col("b") * F.col("b") * F.col("sxx"))
    sigma = F.sqrt(F.greatest(sse, F.lit(0.0)) / F.greatest(F.col("n") - 2, F.lit(1.0)))
    ahead = coef.select(*keys, "_last", "a", "b", sigma.alias("sigma"),
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    point = F.col("a") + F.col("b") * F.col("horizon")
    return ahead.select(*keys, F.date_add("_last", F.col("horizon")).alias("_day"), "horizon",
                        F.greatest(point, F.lit(0.0)).alias("forecast"),
                        F.greatest(point - 2 * F.col("sigma"), F.lit(0.0)).alias("lower"),
                        F.greatest(point + 2 * F.col("sigma"), F.lit(0.0)).alias("upper"))


def _province_days(history: DataFrame) -> DataFrame:
    return (history.withColumn("_d", parse_day(F.col("dateId"), "yyyyMMdd"))
            .where(F.col("_d").isNotNull()))


def case_incr_forecast(history: DataFrame, horizon: int = 7) -> DataFrame:
    """Next ``horizon`` days of new confirmed cases per province.

    Columns: locationId, provinceShortName, dateId (the forecast day,
    yyyyMMdd), horizon, forecast, lower, upper.
    """
    days = _province_days(history)
    names = days.groupBy("locationId").agg(F.max_by("provinceShortName", "_d")
                                           .alias("provinceShortName"))
    span = days.groupBy("locationId").agg(F.min("_d").alias("_lo"), F.max("_d").alias("_hi"))
    calendar = span.select("locationId", F.explode(F.sequence("_lo", "_hi")).alias("_d"))
    series = (calendar.join(days.select("locationId", "_d", F.col("confirmedIncr").alias("y")),
                            ["locationId", "_d"], "left")
              .select("locationId", "_d", F.coalesce("y", F.lit(0)).cast("double").alias("y")))
    out = _line_forecast(series, ["locationId"], horizon)
    return (out.join(names, "locationId")
            .select("locationId", "provinceShortName",
                    F.date_format("_day", "yyyyMMdd").alias("dateId"),
                    "horizon", "forecast", "lower", "upper"))


def supply_demand_forecast(movements: DataFrame, horizon: int = 14,
                           utc_offset_hours: int = 8) -> DataFrame:
    """Next ``horizon`` days of consumption plus demand per item.

    The daily series is the unsigned quantity of consumption (消耗) and
    demand (需求) movements per local day, with zero on days without any.
    Columns: name, day, horizon, forecast, lower, upper.
    """
    taken = movements.where(F.col("from").isin("消耗", "需求"))
    daily = (taken.groupBy("name", local_date(F.col("ts"), utc_offset_hours).alias("_d"))
             .agg(F.sum("num").cast("double").alias("y")))
    span = daily.groupBy("name").agg(F.min("_d").alias("_lo"), F.max("_d").alias("_hi"))
    calendar = span.select("name", F.explode(F.sequence("_lo", "_hi")).alias("_d"))
    series = (calendar.join(daily, ["name", "_d"], "left")
              .select("name", "_d", F.coalesce("y", F.lit(0.0)).alias("y")))
    out = _line_forecast(series, ["name"], horizon)
    return out.select("name", F.col("_day").alias("day"), "horizon", "forecast", "lower", "upper")


def increment_anomalies(history: DataFrame, trailing: int = 14, threshold: float = 3.5) -> DataFrame:
    """Score each province's history day against its own trailing days.

    score = (incr - median) / (1.4826 * MAD) over the previous ``trailing``
    rows of the same province (a robust z-score; MAD floored at 1 so flat
    series do not divide by zero). Days with fewer than 7 trailing rows
    get no score. ``is_outlier`` flags |score| >= ``threshold``.
    Columns: locationId, dateId, provinceShortName, confirmedIncr,
    baseline, score, is_outlier.
    """
    days = _province_days(history)
    w = Window.partitionBy("locationId").orderBy("_d").rowsBetween(-trailing, -1)
    trailing_rows = days.select("locationId", "dateId", "provinceShortName", "confirmedIncr",
                                F.array_sort(F.collect_list("confirmedIncr").over(w)).alias("_prev"))
    baseline = trailing_rows.withColumn("baseline", _sorted_median("_prev"))
    spread = baseline.withColumn(
        "_dev", F.array_sort(F.transform("_prev", lambda x: F.abs(x - F.col("baseline")))))
    scale = F.greatest(_sorted_median("_dev") * F.lit(1.4826), F.lit(1.0))
    score = F.when(F.size("_prev") >= 7, (F.col("confirmedIncr") - F.col("baseline")) / scale)
    return spread.select("locationId", "dateId", "provinceShortName", "confirmedIncr",
                         "baseline", score.alias("score"),
                         F.coalesce(F.abs(score) >= threshold, F.lit(False)).alias("is_outlier"))


def _sorted_median(name: str):
    """Median of a sorted numeric array column; null when it is empty."""
    arr = F.col(name)
    n = F.size(arr)
    low = F.element_at(arr, F.floor((n - 1) / 2).cast("int") + 1)
    high = F.element_at(arr, F.floor(n / 2).cast("int") + 1)
    return F.when(n > 0, (low + high) / F.lit(2.0))
