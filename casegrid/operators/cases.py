"""Case records: decoding, quarantine, newest-wins snapshots and national results.

A case message is a snapshot of cumulative counters, so a newer record for
the same key replaces an older one; sums are taken over the current
records only. Every snapshot is a ``max_by`` aggregate (see
``latest_by_key``), which needs no sort and no whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casegrid.functions import json as J
from casegrid.functions.ordering import global_rank, latest_by_key
from casegrid.operators.messages import MESSAGE_ID, distinct_messages
from casegrid.schemas import (AREA_COUNTERS, CASE_RECORD_COLUMNS, FIVE_COUNTERS,
                              IMPORTED_MARKER)

ARRIVAL_ORDER = ["ts", "topic", "partition", "offset"]
PROVINCE_KEY = ["datetime", "locationId"]
CITY_KEY = ["datetime", "parentLocationId", "cityName"]

_STRING_MEMBERS = ["provinceName", "provinceShortName", "cityName"]
_INT_MEMBERS = ["locationId", "parentLocationId"] + FIVE_COUNTERS + AREA_COUNTERS


def decode_case_messages(feed: DataFrame) -> DataFrame:
    """Every landed row decoded, with ``reason`` null for a usable record.

    Landed copies are not removed here: newest-wins steps absorb them, and
    ``decode_cases`` removes them where messages are counted.
    """
    text = F.col("value").cast("string")
    parsed = J.accept_repeated_names(feed).select(
        *MESSAGE_ID, F.col("timestamp").alias("ts"),
        F.when(F.is_valid_utf8(text), J.parse_object(text)).alias("_obj"))
    obj = F.col("_obj")
    members = ["dateTime", "statisticsData"] + _STRING_MEMBERS
    extracted = parsed.select(*MESSAGE_ID, "ts", "_obj",
                              *[J.member(obj, m).alias("_m_" + m) for m in members],
                              J.members_as_text(obj, _INT_MEMBERS).alias("_ints"))

    def m(name):
        return F.col("_m_" + name)

    is_province = m("statisticsData").isNotNull() & (J.json_type(m("statisticsData")) != "VOID")
    kind = F.when(is_province, F.lit("province")).otherwise(F.lit("city"))
    reason = (F.when(obj.isNull(), F.lit("bad_json"))
              .when(~J.is_string(m("dateTime")), F.lit("missing_day"))
              .when(~J.is_string(m("provinceShortName")), F.lit("missing_name"))
              .when(~is_province & ~J.is_string(m("cityName")), F.lit("missing_name")))
    return J.computed_once(extracted, [
        *[F.col(c) for c in MESSAGE_ID], F.col("ts"),
        kind.alias("kind"),
        J.as_string(m("dateTime")).alias("datetime"),
        *[J.as_string(m(c)).alias(c) for c in _STRING_MEMBERS],
        *[J.count_from_text(F.col("_ints")[c]).alias(c) for c in _INT_MEMBERS],
        J.as_text(m("statisticsData")).alias("statisticsData"),
        reason.alias("reason")])


def accepted_records(decoded: DataFrame) -> DataFrame:
    """Usable records of ``decode_case_messages``, in the decoded column order."""
    return decoded.where(F.col("reason").isNull()).select(*CASE_RECORD_COLUMNS)


def decode_cases(feed: DataFrame) -> DataFrame:
    """Distinct usable case messages as typed province and city records."""
    return distinct_messages(accepted_records(decode_case_messages(feed)))


def case_rejects(feed: DataFrame) -> DataFrame:
    """Distinct messages that cannot be used, each with its first failing reason."""
    return distinct_messages(
        decode_case_messages(feed).where(F.col("reason").isNotNull())
        .select(*MESSAGE_ID, "reason"))


def province_records(records: DataFrame) -> DataFrame:
    """Records that carry a history (even an empty one)."""
    return records.where(F.col("kind") == "province")


def city_records(records: DataFrame) -> DataFrame:
    """All other records: cities and imported-case pseudo-cities."""
    return records.where(F.col("kind") == "city")


def latest_provinces(records: DataFrame) -> DataFrame:
    """The newest province record per (datetime, locationId), all columns."""
    cols = ["datetime", "locationId", "provinceShortName", *FIVE_COUNTERS, *AREA_COUNTERS,
            *ARRIVAL_ORDER]
    return latest_by_key(province_records(records).select(*cols), PROVINCE_KEY, ARRIVAL_ORDER)


def province_snapshot(records: DataFrame) -> DataFrame:
    """Current province record per crawl day: id, short name, five counters."""
    return latest_provinces(records).select(*PROVINCE_KEY, "provinceShortName", *FIVE_COUNTERS)


def province_record_versions(records: DataFrame) -> DataFrame:
    """Every version of each province's record for a crawl day, with the time it was valid.

    The newest record stamped at or before a moment is valid then. A record with the values of the
    one before it starts no new version. ``valid_to`` is null for the version that still holds.
    Records of one time are reduced to the newest before the windows, which hold one row per time.
    """
    values = ["provinceShortName", *FIVE_COUNTERS, *AREA_COUNTERS]
    newest = latest_by_key(province_records(records).select(*PROVINCE_KEY, *MESSAGE_ID, "ts", *values),
                           [*PROVINCE_KEY, "ts"], MESSAGE_ID)
    in_order = Window.partitionBy(*PROVINCE_KEY).orderBy("ts")
    now = F.struct(*values)
    changes = newest.withColumn("_same", now.eqNullSafe(F.lag(now).over(in_order))).where(~F.col("_same"))
    return changes.select(*PROVINCE_KEY, F.col("ts").alias("valid_from"), F.lead("ts").over(in_order).alias("valid_to"),
                          *values)


def risk_areas(records: DataFrame) -> DataFrame:
    """High- and medium-risk area counts of the current province records."""
    return latest_provinces(records).select(*PROVINCE_KEY, "provinceShortName",
                                            "highDangerCount", "midDangerCount")


def facility_counts(records: DataFrame) -> DataFrame:
    """Test-site and vaccination-site counts of the current province records."""
    return latest_provinces(records).select(*PROVINCE_KEY, "provinceShortName",
                                            "detectOrgCount", "vaccinationOrgCount")


def latest_city_records(records: DataFrame) -> DataFrame:
    """The newest city record per (datetime, parentLocationId, cityName)."""
    cols = [*CITY_KEY, "provinceShortName", "locationId", *FIVE_COUNTERS, *ARRIVAL_ORDER]
    latest = latest_by_key(city_records(records).select(*cols), CITY_KEY, ARRIVAL_ORDER)
    return latest.select(*CITY_KEY, "provinceShortName", "locationId", *FIVE_COUNTERS)


def national_summary(snapshot: DataFrame) -> DataFrame:
    """Sums of the five counters per crawl day over current province records."""
    return snapshot.groupBy("datetime").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in FIVE_COUNTERS])


def imported_rows(cities: DataFrame, marker: str = IMPORTED_MARKER) -> DataFrame:
    """Current pseudo-city rows whose name contains the imported-case marker."""
    return (cities.where(F.col("cityName").contains(marker))
            .select(*CITY_KEY, "provinceShortName", "locationId", "confirmedCount"))


def imported_by_province(cities: DataFrame, marker: str = IMPORTED_MARKER) -> DataFrame:
    """Imported confirmed cases per crawl day and province."""
    return (imported_rows(cities, marker)
            .groupBy("datetime", "provinceShortName", "parentLocationId")
            .agg(F.sum("confirmedCount").cast("bigint").alias("confirmedCount")))


def imported_ranking(imported: DataFrame) -> DataFrame:
    """All imported totals with their 1-based place, most first."""
    order = [F.col("confirmedCount").desc(), F.col("provinceShortName").asc(),
             F.col("datetime").asc(), F.col("parentLocationId").asc()]
    ranked = global_rank(imported, order, name="position")
    return ranked.select("position", "datetime", "provinceShortName", "parentLocationId",
                         "confirmedCount")


def province_totals_from_cities(cities: DataFrame) -> DataFrame:
    """Confirmed totals per day and province rebuilt from its city rows."""
    return (cities.groupBy("datetime", "provinceShortName")
            .agg(F.sum("confirmedCount").cast("bigint").alias("confirmedCount")))


def default_province(records: DataFrame) -> Column:
    """Short name of the province record with the smallest id (then name), as a scalar."""
    best = F.min(F.struct("locationId", "provinceShortName"))
    return province_records(records).agg(best["provinceShortName"]).scalar()


def city_drilldown(cities: DataFrame, province: str | Column) -> DataFrame:
    """One province's current city rows, pseudo-cities included.

    ``province`` is a short name or a scalar Column such as ``default_province``.
    """
    value = F.lit(province) if isinstance(province, str) else province
    chosen = cities.where(F.col("provinceShortName") == value)
    return chosen.select("datetime", "parentLocationId", "cityName", "locationId",
                         "provinceShortName", *FIVE_COUNTERS)


def city_sum_gap(snapshot: DataFrame, cities: DataFrame) -> DataFrame:
    """Each province record against the sum of its cities' confirmed counts."""
    per_parent = (cities.groupBy(F.col("datetime"), F.col("parentLocationId").alias("locationId"))
                  .agg(F.count(F.lit(1)).alias("cities"),
                       F.sum("confirmedCount").alias("cities_confirmed")))
    joined = snapshot.join(per_parent, ["datetime", "locationId"], "left")
    covered = F.coalesce(F.col("cities_confirmed"), F.lit(0)).cast("bigint")
    return joined.select("datetime", "locationId", "confirmedCount",
                         F.coalesce("cities", F.lit(0)).cast("bigint").alias("cities"),
                         covered.alias("cities_confirmed"),
                         (F.col("confirmedCount") - covered).cast("bigint").alias("gap"))


def imported_ratio(imported: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Imported share of each province's cumulative confirmed cases per day."""
    per_parent = (imported.groupBy(F.col("datetime"), F.col("parentLocationId").alias("locationId"))
                  .agg(F.sum("confirmedCount").alias("_imp")))
    joined = snapshot.join(per_parent, ["datetime", "locationId"], "left")
    imp = F.coalesce(F.col("_imp"), F.lit(0)).cast("bigint")
    return joined.select("datetime", "locationId", "confirmedCount", imp.alias("imported"),
                         F.when(F.col("confirmedCount") != 0,
                                imp.cast("double") / F.col("confirmedCount").cast("double"))
                         .alias("ratio"))


def recovery_rate(snapshot: DataFrame) -> DataFrame:
    """Share of each province's cumulative confirmed cases that are cured, per crawl day.

    recovery_rate = curedCount / confirmedCount, null when confirmedCount is 0;
    fatality_rate likewise with deadCount.
    """
    confirmed = F.col("confirmedCount").cast("double")
    return snapshot.select(
        "datetime", "locationId", "provinceShortName", "confirmedCount", "curedCount", "deadCount",
        F.when(confirmed != 0, F.col("curedCount") / confirmed).alias("recovery_rate"),
        F.when(confirmed != 0, F.col("deadCount") / confirmed).alias("fatality_rate"))
