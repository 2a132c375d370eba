"""The crawl job as a stream: landed pages in, case messages and quarantined pages out.

A province's history document may land long before or after its overview page, so pages are kept in
parts by crawl day. A batch works out the days that it has pages of again, and publishes what has
become complete. The topic takes every record once, so batches may be cut, repeated and stopped anywhere.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from casegrid.functions.time import local_day
from casegrid.operators import cases as C
from casegrid.operators import crawl as W
from casegrid.operators.messages import MESSAGE_ID
from casegrid.schemas import AREA_COUNTERS, FETCHED_PAGES, FIVE_COUNTERS
from casegrid.sinks.topic import land_messages
from casegrid.sinks.upsert import publish_partitions, read_stored
from casegrid.sources.tables import spread_rows
from casegrid.streaming.cases import PART, CaseStore, read_case_table
from casegrid.streaming.ledger import trigger_options

REJECTS = StructType([StructField("fetch_id", LongType()), StructField("locationId", LongType()),
                      StructField("reason", StringType())])


def process_page_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, topic_path: str,
                       topic: str, partitions: int) -> None:
    """Keep the batch's pages, and publish the records that its days have become complete for."""
    kept = os.path.join(root, "pages")
    (spread_rows(batch).withColumn(PART, local_day(F.col("fetched_at"))).write.mode("overwrite")
     .partitionBy(PART).parquet(os.path.join(kept, f"batch_id={batch_id}")))
    schema = StructType([*FETCHED_PAGES.fields, StructField(PART, StringType()), StructField("batch_id", LongType())])
    pages = read_stored(spark, kept, schema)
    # At most one value per day, which lets Spark skip the folders of all other days.
    days = pages.where(F.col("batch_id") == batch_id).select(PART).distinct().collect()
    touched = pages.where(F.col(PART).isin([day for (day,) in days]))
    found = W.crawl_results(touched.select(*FETCHED_PAGES.names)).persist()
    land_messages(W.case_messages(found.where(F.col("reason").isNull()), topic, partitions, F.col("fetched_at"), W.RECORD_ID),
                  topic_path, W.RECORD_ID)
    rejects = (found.where(F.col("reason").isNotNull()).select(*REJECTS.names, F.col("datetime").alias(PART))
               .dropDuplicates(["fetch_id", "locationId"]))
    publish_partitions(spark, rejects, os.path.join(root, "crawl_rejects"), PART,
                       spark.createDataFrame(days, f"{PART} STRING"))
    found.unpersist()


def start_crawl_job(spark: SparkSession, pages: DataFrame, root: str, topic_path: str, checkpoint: str,
                    topic: str = "case-reports", partitions: int = 3, trigger: dict | None = None) -> StreamingQuery:
    """Start the crawl job on a streaming DataFrame of landed pages.

    Messages are appended to the landed topic at ``topic_path``; the pages and the quarantine are kept under ``root``.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        process_page_batch(batch.sparkSession, batch, batch_id, root, topic_path, topic, partitions)

    return (pages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(trigger)).start())


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined fetches and provinces, as they stand now."""
    return read_stored(spark, os.path.join(root, "crawl_rejects"), REJECTS).select(*REJECTS.names)


def read_dashboard(spark: SparkSession, store: CaseStore) -> DataFrame:
    """Every province's current record of each crawl day, from the tables of the case job.

    With the number of its cities and the confirmed cases of those that stand for imported ones.
    """
    order = "ts TIMESTAMP, topic STRING, partition INT, offset BIGINT"
    counters = ", ".join(f"{c} BIGINT" for c in FIVE_COUNTERS)
    areas = ", ".join(f"{c} BIGINT" for c in AREA_COUNTERS)
    schema = lambda text: spark.createDataFrame([], text).schema
    provinces = read_case_table(spark, store, "base_provinces", schema(
        f"datetime STRING, locationId BIGINT, provinceShortName STRING, {counters}, {areas}, {order}"))
    cities = read_case_table(spark, store, "base_cities", schema(
        f"datetime STRING, parentLocationId BIGINT, cityName STRING, provinceShortName STRING, locationId BIGINT, {counters}, {order}"))
    imported = F.sum(F.when(F.col("cityName").contains(C.IMPORTED_MARKER), F.col("confirmedCount")))
    per_province = (cities.groupBy("datetime", F.col("parentLocationId").alias("locationId"))
                    .agg(F.count(F.lit(1)).alias("cities"), imported.alias("imported")))
    none = F.lit(0).cast("bigint")
    return (provinces.drop("ts", *MESSAGE_ID).join(per_province, C.PROVINCE_KEY, "left")
            .withColumns({"cities": F.coalesce("cities", none), "imported": F.coalesce("imported", none)}))
