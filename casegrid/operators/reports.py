"""Dashboard answers: one day's values, top-k lists, shares, map joins, series.

The "day" of a dashboard request defaults to the newest crawl day. It is
a scalar subquery over the snapshot, evaluated once inside the plan, so no
value is collected by the caller and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casegrid.operators.history import TREND_SUMS

RANKED = ["rank", "name", "value", "locationId"]


def newest_day(snapshot: DataFrame) -> Column:
    """The greatest datetime of the province snapshot, as a scalar subquery."""
    return snapshot.agg(F.max("datetime")).scalar()


def on_day(df: DataFrame, day: str | Column) -> DataFrame:
    """Rows of ``df`` whose ``datetime`` equals the day (a string or a scalar Column)."""
    value = F.lit(day) if isinstance(day, str) else day
    return df.where(F.col("datetime") == value)


def top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Top ``k`` of (name, value, locationId) by value desc, name, locationId; ranked 1..k.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge
    of k rows per task, never a full sort.
    """
    order = [F.col("value").desc(), F.col("name").asc(), F.col("locationId").asc()]
    top = candidates.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "name", "value", "locationId")


def day_candidates(df: DataFrame, day, name: str, value: str, location: str) -> DataFrame:
    return on_day(df, day).select(F.col(name).alias("name"), F.col(value).alias("value"),
                                  F.col(location).alias("locationId"))


def top_imported(imported: DataFrame, day, k: int = 10) -> DataFrame:
    return top_k(day_candidates(imported, day, "provinceShortName", "confirmedCount",
                                "parentLocationId"), k)


def top_high_risk(risk: DataFrame, day, k: int = 3) -> DataFrame:
    return top_k(day_candidates(risk, day, "provinceShortName", "highDangerCount",
                                "locationId"), k)


def top_mid_risk(risk: DataFrame, day, k: int = 10) -> DataFrame:
    return top_k(day_candidates(risk, day, "provinceShortName", "midDangerCount",
                                "locationId"), k)


def top_test_sites(facilities: DataFrame, day, k: int = 5) -> DataFrame:
    return top_k(day_candidates(facilities, day, "provinceShortName", "detectOrgCount",
                                "locationId"), k)


def topk_share(ranked: DataFrame) -> DataFrame:
    """Each row's percentage of the rows shown, rounded half away from zero to 2 places.

    The input is a top-k list (k rows), so one window over all of it is small.
    """
    total = F.sum("value").over(Window.partitionBy(F.lit(0)))
    share = F.when(total != 0, F.round(F.lit(100.0) * F.col("value") / total, 2))
    return ranked.select(*RANKED, share.cast("double").alias("share"))


def national_summary_on(summary: DataFrame, day) -> DataFrame:
    return on_day(summary, day).select(*summary.columns)


def province_map(snapshot: DataFrame, day) -> DataFrame:
    return on_day(snapshot, day).select("locationId", F.col("provinceShortName").alias("name"),
                                        F.col("confirmedCount").alias("value"))


def vaccination_sites(facilities: DataFrame, day) -> DataFrame:
    return on_day(facilities, day).select("locationId", F.col("provinceShortName").alias("name"),
                                          F.col("vaccinationOrgCount").alias("value"))


def facility_comparison(top_sites: DataFrame, vaccination: DataFrame) -> DataFrame:
    """Top test-site provinces with their vaccination-site counts, matched by name.

    A name shared by several provinces takes the row with the same id.
    """
    v = vaccination.select(F.col("name").alias("_vname"), F.col("locationId").alias("_vloc"),
                           F.col("value").alias("_vval"))
    joined = top_sites.join(v, top_sites["name"] == v["_vname"], "left")
    preference = F.struct((F.col("_vloc") == F.col("locationId")).alias("_same"),
                          (-F.col("_vloc")).alias("_low"))
    best = (joined.groupBy("rank", "name", "value")
            .agg(F.max_by("_vval", preference).alias("vaccination_sites")))
    return best.select("rank", "name", F.col("value").alias("test_sites"), "vaccination_sites")


def region_values(regions: DataFrame, values: DataFrame) -> DataFrame:
    """Every map region with the sum and number of same-named province values."""
    per_name = values.groupBy("name").agg(F.sum("value").cast("bigint").alias("value"),
                                          F.count(F.lit(1)).cast("int").alias("matches"))
    joined = regions.select("region_name").join(
        per_name, regions["region_name"] == per_name["name"], "left")
    return joined.select("region_name", "value",
                         F.coalesce("matches", F.lit(0)).cast("int").alias("matches"))


def unmatched_regions(snapshot: DataFrame, regions: DataFrame) -> DataFrame:
    """Names on one side of the map join only: feed_only and map_only."""
    names = snapshot.select(F.col("provinceShortName").alias("name")).where(
        F.col("name").isNotNull()).distinct()
    labels = regions.select(F.col("region_name").alias("name")).where(
        F.col("name").isNotNull()).distinct()
    feed_only = names.join(labels, "name", "left_anti").withColumn("side", F.lit("feed_only"))
    map_only = labels.join(names, "name", "left_anti").withColumn("side", F.lit("map_only"))
    return feed_only.unionByName(map_only)


def trend_series(trend: DataFrame) -> DataFrame:
    """The whole trend as one row of aligned arrays in day order.

    The trend has one row per history day, so the single collected row
    holds a few hundred entries per array.
    """
    numeric = F.col("dateId").try_cast("decimal(38,0)")  # a day that is no number sorts first
    packed = F.array_sort(F.collect_list(F.struct(
        numeric.alias("_n"), F.col("dateId").alias("_t"),
        *[F.col(c).alias(c) for c in TREND_SUMS])))
    row = trend.agg(packed.alias("_s"))
    return row.select(
        F.coalesce(F.col("_s._t"), F.array().cast("array<string>")).alias("days"),
        *[F.coalesce(F.col("_s." + c), F.array().cast("array<bigint>")).alias(c)
          for c in TREND_SUMS])


# Column labels the dashboard's charts show, by column: new confirmed, cumulative
# confirmed, suspected, cured and dead cases of the trend, and the stock of an item.
DASHBOARD_LABELS = {
    "confirmedIncr": "新增确诊",
    "confirmedCount": "累计确诊",
    "suspectedCount": "疑似病例",
    "curedCount": "累计治愈",
    "deadCount": "累计死亡",
    "stock": "库存",
}


def with_dashboard_labels(df: DataFrame) -> DataFrame:
    """Rename the columns that have a dashboard label; other columns keep their names."""
    return df.select(*[F.col(c).alias(DASHBOARD_LABELS.get(c, c)) for c in df.columns])
