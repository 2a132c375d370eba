"""Approximate answers that stay cheap at very large scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles
use Greenwald-Khanna summaries (``percentile_approx``); both merge
partial sketches per task, so no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrid.functions.time import local_date

# Relative standard deviation of the distinct-count sketches: errors stay
# far inside a 5% bound.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: 1/QUANTILE_ACCURACY of n.
QUANTILE_ACCURACY = 10_000


def approx_city_count_by_day(cities: DataFrame) -> DataFrame:
    """Estimated distinct (parentLocationId, cityName) pairs per crawl day."""
    pair = F.struct("parentLocationId", "cityName")
    return (cities.groupBy("datetime")
            .agg(F.approx_count_distinct(pair, DISTINCT_RSD).cast("double").alias("cities")))


def approx_distinct_items_by_day(movements: DataFrame, utc_offset_hours: int = 8) -> DataFrame:
    """Estimated distinct item names moved per local day."""
    return (movements.groupBy(local_date(F.col("ts"), utc_offset_hours).alias("day"))
            .agg(F.approx_count_distinct("name", DISTINCT_RSD).cast("double").alias("items")))


def approx_movement_quantiles(movements: DataFrame) -> DataFrame:
    """Per item: exact movement count, approximate median and 95th percentile of num."""
    q = F.percentile_approx("num", [0.5, 0.95], QUANTILE_ACCURACY)
    return (movements.groupBy("name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("movements"), q.alias("_q"))
            .select("name", "movements", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p95")))


def heavy_hitter_items(movements: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Items with at least ``threshold`` percent of all accepted movements.

    Counts per item are exact (a partial aggregate per task); the total is
    a scalar subquery over those counts, so the shares are exact, inside
    any tolerance.
    """
    per_item = movements.groupBy("name").agg(F.count(F.lit(1)).alias("_n"))
    # Summed from the per-item counts, so the subquery reuses their shuffle.
    total = per_item.agg(F.sum("_n")).scalar()
    share = F.col("_n") * F.lit(100.0) / total
    return (per_item.select("name", share.cast("double").alias("est_share"))
            .where(F.col("est_share") >= threshold))
