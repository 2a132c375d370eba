"""Repair of the case topic from the crawled pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrid.operators.cases import ARRIVAL_ORDER
from casegrid.operators.crawl import COUNTERS, RECORD_KEY, is_named, record_key

VALUES = ["provinceShortName", *COUNTERS]
REPAIR_COLUMNS = [*RECORD_KEY, "reason", *VALUES]


def feed_repairs(crawled: DataFrame, received: DataFrame) -> DataFrame:
    """Crawled records to publish again: ``lost`` ones, and ``changed`` ones whose current message differs.

    ``crawled`` are complete records of ``crawl_records``, ``received`` those of ``decode_cases``. A record
    takes its values from the newest page that gives it (its last place there), and from the newest message.
    Both sides meet in one aggregate, where each keeps only its newest row per record.

    Beside ``REPAIR_COLUMNS`` the rows have what ``case_messages`` needs, and ``repair``: the crawled record
    and the message that it replaces. A repair that is worked out again before it has arrived has the same.
    """
    page_order = ["fetched_at", "fetch_id", "_pos", "_city"]
    record = [c for c in crawled.columns if c not in RECORD_KEY]
    sides = crawled.where(is_named()).select(
        *record_key(), F.struct(*page_order).alias("_page"), F.struct(*record).alias("_crawled")
    ).unionByName(received.select(
        *record_key(), F.struct(*ARRIVAL_ORDER).alias("_message"), F.struct(*VALUES).alias("_received")),
        allowMissingColumns=True)
    newest = sides.groupBy(*RECORD_KEY).agg(
        F.max_by("_crawled", "_page").alias("_crawled"), F.max_by("_received", "_message").alias("_received"),
        F.max("_message").alias("_message")).where(F.col("_crawled").isNotNull())
    same = F.struct(*[F.col("_crawled")[c].alias(c) for c in VALUES]).eqNullSafe(F.col("_received"))
    reason = F.when(F.col("_received").isNull(), "lost").when(~same, "changed")
    replaced = [F.col("_message")[c] for c in ("topic", "partition", "offset")]
    return (newest.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*RECORD_KEY, "reason", "_crawled.*",
                    F.concat_ws("/", *[F.col("_crawled")[c] for c in page_order[1:]], *replaced).alias("repair")))
