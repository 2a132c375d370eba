"""Explicit schemas of every landed table and of the records inside messages.

Nothing is inferred from data: readers pass these to ``spark.read`` so a
scan never samples files, and a missing column fails loudly.
"""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

# Topic envelope shared by the case and supply topics (one row per message).
ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])

# Landed HTTP responses of the crawler.
FETCHED_PAGES = StructType([
    StructField("fetch_id", LongType()),
    StructField("url", StringType()),
    StructField("status", IntegerType()),
    StructField("fetched_at", TimestampType()),
    StructField("content_type", StringType()),
    StructField("body", StringType()),
])

# Commit log of consumer groups.
OFFSET_COMMITS = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("groupid", StringType()),
    StructField("offset", LongType()),
    StructField("committed_at", TimestampType()),
])

# Notes of the depots about when the goods of a movement message moved.
MOVEMENT_TIMES = StructType([
    StructField("note_id", LongType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("moved_at", TimestampType()),
    StructField("noted_at", TimestampType()),
])

# Region names of the dashboard map.
MAP_REGIONS = StructType([
    StructField("region_name", StringType()),
    StructField("full_name", StringType()),
    StructField("location_id", LongType()),
    StructField("draw_order", IntegerType()),
])

# Raw web pages.
PAGES = StructType([
    StructField("page_id", LongType()),
    StructField("url", StringType()),
    StructField("html", StringType()),
])

TABLE_SCHEMAS = {
    "case_feed": ENVELOPE,
    "supply_feed": ENVELOPE,
    "fetched_pages": FETCHED_PAGES,
    "offset_commits": OFFSET_COMMITS,
    "movement_times": MOVEMENT_TIMES,
    "map_regions": MAP_REGIONS,
    "pages": PAGES,
}

# The five case counters, in dashboard order.
FIVE_COUNTERS = ["currentConfirmedCount", "confirmedCount", "suspectedCount",
                 "curedCount", "deadCount"]
# Area and site counts carried by province records only.
AREA_COUNTERS = ["highDangerCount", "midDangerCount", "detectOrgCount",
                 "vaccinationOrgCount"]
# Members of one daily history element, besides dateId.
HISTORY_COUNTERS = ["confirmedCount", "confirmedIncr", "currentConfirmedCount",
                    "currentConfirmedIncr", "suspectedCount", "suspectedCountIncr",
                    "curedCount", "curedIncr", "deadCount", "deadIncr"]

# Columns of one decoded case record.
CASE_RECORD_COLUMNS = (["topic", "partition", "offset", "ts", "kind", "datetime",
                        "provinceName", "provinceShortName", "cityName",
                        "locationId", "parentLocationId"]
                       + FIVE_COUNTERS + AREA_COUNTERS + ["statisticsData"])

# Movement kinds and the ledger column each one fills, with its sign:
# purchase, allocation and donation add to stock; consumption and demand take from it.
MOVEMENT_KINDS = [
    ("采购", "purchase", 1),
    ("下拨", "allocation", 1),
    ("捐赠", "donation", 1),
    ("消耗", "consumption", -1),
    ("需求", "demand", -1),
]
LEDGER_COLUMNS = [column for _, column, _ in MOVEMENT_KINDS] + ["stock"]

# Name marker of the pseudo-city holding imported cases ("imported from abroad").
IMPORTED_MARKER = "境外输入"
