"""Daily history carried inside province records, and the national trend.

Every crawl repeats a province's whole history, so the same (province,
day) appears once per crawl. The current value of a day comes from the
newest carrying record; the raw sum over every copy is kept as a separate
result because it is what a naive consumer reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casegrid.functions import json as J
from casegrid.functions.ordering import latest_by_key
from casegrid.functions.time import parse_day
from casegrid.operators.cases import province_records
from casegrid.schemas import HISTORY_COUNTERS

RECORD_ORDER = ["datetime", "ts", "topic", "partition", "offset"]
HISTORY_KEY = ["locationId", "dateId"]
TREND_SUMS = ["confirmedIncr", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]
HISTORY_COLUMNS = ["locationId", "dateId", "provinceShortName", "confirmedCount",
                   "confirmedIncr", "currentConfirmedCount", "currentConfirmedIncr",
                   "suspectedCount", "suspectedCountIncr", "curedCount", "curedIncr",
                   "deadCount", "deadIncr"]


def history_elements(records: DataFrame) -> DataFrame:
    """Every history element of every province record, tied to its carrier.

    ``statisticsData`` is parsed as a JSON array; non-arrays give nothing,
    and elements that are not objects or have no ``dateId`` are skipped. A day may be
    written as a string or a number (``20220301.0`` is the day ``20220301``).
    The carrier's short name and id replace the element's own.
    """
    # Else Spark copies the parsing into a filter for empty arrays, and parses every history several times.
    provinces = J.computed_once(province_records(records), [
        *[F.col(c) for c in ("locationId", "provinceShortName", *RECORD_ORDER)],
        J.parse_array(F.col("statisticsData")).alias("_arr")])
    exploded = provinces.select("locationId", "provinceShortName", *RECORD_ORDER,
                                F.posexplode("_arr").alias("pos", "_el"))
    fields = F.col("_f")
    with_fields = J.computed_once(exploded, [
        *[F.col(c) for c in ("locationId", "provinceShortName", *RECORD_ORDER, "pos")],
        J.members_as_text(F.col("_el"), HISTORY_COUNTERS).alias("_f"),
        J.as_text(J.member(F.col("_el"), "dateId")).alias("dateId")])
    # The day is null for an element that is not an object or has none.
    kept = with_fields.where(F.col("dateId").isNotNull())
    return kept.select("locationId", "dateId", "provinceShortName",
                       *[J.count_from_text(fields[c]).alias(c) for c in HISTORY_COUNTERS],
                       *RECORD_ORDER, "pos").select(*HISTORY_COLUMNS, *RECORD_ORDER, "pos")


def explode_history(records: DataFrame) -> DataFrame:
    """One current row per (locationId, dateId), from the newest carrying record."""
    latest = latest_by_key(history_elements(records), HISTORY_KEY, [*RECORD_ORDER, "pos"])
    return latest.select(*HISTORY_COLUMNS)


def national_trend(history: DataFrame) -> DataFrame:
    """Per history day: sums of new and cumulative confirmed, suspected, cured, dead."""
    return history.groupBy("dateId").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in TREND_SUMS])


def national_trend_raw(records: DataFrame) -> DataFrame:
    """The trend summed over every history element of every distinct message."""
    return national_trend(history_elements(records))


def history_revisions(records: DataFrame) -> DataFrame:
    """History days whose cumulative confirmed count changed between crawls.

    Two plain aggregation levels (per value, then per day) instead of a
    distinct count, so no row is expanded and both levels combine map-side.
    """
    order = F.struct(*[F.col(c) for c in RECORD_ORDER], F.col("pos"))
    per_value = (history_elements(records)
                 .groupBy(*HISTORY_KEY, "confirmedCount")
                 .agg(F.min(order).alias("_first"), F.max(order).alias("_last")))
    return (per_value.groupBy(*HISTORY_KEY)
            .agg(F.count(F.lit(1)).cast("bigint").alias("versions"),
                 F.min_by("confirmedCount", "_first").alias("first_value"),
                 F.max_by("confirmedCount", "_last").alias("last_value"))
            .where(F.col("versions") > 1))


def history_increment_mismatch(history: DataFrame) -> DataFrame:
    """Rows whose new-confirmed figure differs from the cumulative change since the previous day.

    Windows are per province, whose size is bounded by its number of
    history days.
    """
    numeric = history.where(F.col("dateId").rlike("^[0-9]+$")).withColumn(
        "_day", F.col("dateId").cast("decimal(38,0)"))
    w = Window.partitionBy("locationId").orderBy("_day")
    with_prev = (numeric
                 .withColumn("previous_dateId", F.lag("dateId").over(w))
                 .withColumn("_prev", F.lag("confirmedCount").over(w)))
    expected = (F.col("confirmedCount") - F.col("_prev")).cast("bigint")
    return (with_prev.where(F.col("previous_dateId").isNotNull()
                            & (F.col("confirmedIncr") != expected))
            .select("locationId", "dateId", "previous_dateId", "confirmedIncr",
                    expected.alias("expected_incr")))


def history_day(date_id):
    """A yyyyMMdd dateId -> DATE, null when it is not a valid date."""
    return parse_day(date_id, "yyyyMMdd")


def rolling_new_cases(trend: DataFrame) -> DataFrame:
    """Seven-calendar-day national sum and mean of new confirmed cases per history day.

    Each day's count is sent to itself and the six following days and
    summed there, so the work is an ordinary distributed aggregate.
    """
    days = (trend.withColumn("_d", history_day(F.col("dateId")))
            .where(F.col("_d").isNotNull()))
    spread = days.select(F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_shift"),
                         "_d", "confirmedIncr")
    sums = (spread.groupBy(F.date_add("_d", F.col("_shift")).alias("_d"))
            .agg(F.sum("confirmedIncr").cast("bigint").alias("incr7")))
    return (days.select("dateId", "_d").join(sums, "_d", "left")
            .select("dateId", F.coalesce("incr7", F.lit(0)).cast("bigint").alias("incr7"))
            .withColumn("avg7", F.col("incr7") / F.lit(7.0)))


def province_growth_ranking(history: DataFrame, day: str | None = None, k: int = 10) -> DataFrame:
    """The k provinces with most new confirmed cases in the 7 days ending on ``day``.

    Without ``day`` the greatest valid dateId is used, as a scalar subquery.
    """
    valid = history.withColumn("_d", history_day(F.col("dateId"))).where(F.col("_d").isNotNull())
    end = valid.agg(F.max("_d")).scalar() if day is None else F.to_date(F.lit(day), "yyyyMMdd")
    windowed = valid.where((F.col("_d") <= end) & (F.col("_d") >= F.date_sub(end, 6)))
    per_province = windowed.groupBy("locationId").agg(
        F.sum("confirmedIncr").cast("bigint").alias("incr7"),
        F.max_by("provinceShortName", "_d").alias("provinceShortName"))
    order = [F.col("incr7").desc(), F.col("provinceShortName").asc(), F.col("locationId").asc()]
    top = per_province.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "locationId", "provinceShortName", "incr7")
