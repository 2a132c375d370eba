"""Stream jobs run over a landed topic copy until it is drained.

Each query starts its job on the table's Parquet files in ``tables_dir``
with an ``availableNow`` trigger, waits for it to drain, and returns the
job's result tables. Checkpoints and stores go to a new folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.operators.cases import imported_ranking
from casegrid.operators.offsets import stored_offsets
from casegrid.schemas import AREA_COUNTERS, FETCHED_PAGES, FIVE_COUNTERS, MOVEMENT_TIMES
from casegrid.session import run_dir
from casegrid.sources.tables import read_table, table_path
from casegrid.sources.topics import read_landed_topic, stream_landed_topic, stream_table
from casegrid.streaming import cases as SC
from casegrid.streaming import crawl as SP
from casegrid.streaming import export as SE
from casegrid.streaming import moves as SM
from casegrid.streaming import supplies as SS
from casegrid.streaming.ledger import read_stored_batches

RESULT_SCHEMAS = {
    "national_summary": "datetime STRING, " + ", ".join(f"{c} BIGINT" for c in FIVE_COUNTERS),
    "province_snapshot": "datetime STRING, locationId BIGINT, provinceShortName STRING, "
                         + ", ".join(f"{c} BIGINT" for c in FIVE_COUNTERS),
    "national_trend": "dateId STRING, confirmedIncr BIGINT, confirmedCount BIGINT, "
                      "suspectedCount BIGINT, curedCount BIGINT, deadCount BIGINT",
    "imported_by_province": "datetime STRING, provinceShortName STRING, parentLocationId BIGINT, "
                            "confirmedCount BIGINT",
    "city_drilldown": "datetime STRING, parentLocationId BIGINT, cityName STRING, locationId BIGINT, "
                      "provinceShortName STRING, "
                      + ", ".join(f"{c} BIGINT" for c in FIVE_COUNTERS),
    "risk_areas": "datetime STRING, locationId BIGINT, provinceShortName STRING, "
                  "highDangerCount BIGINT, midDangerCount BIGINT",
    "facility_counts": "datetime STRING, locationId BIGINT, provinceShortName STRING, "
                       "detectOrgCount BIGINT, vaccinationOrgCount BIGINT",
}


def _schema(spark: SparkSession, name: str):
    return spark.createDataFrame([], RESULT_SCHEMAS[name]).schema


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_case_job(spark: SparkSession, tables_dir: str, results=tuple(SC.RESULT_TABLES),
                 emit=None) -> str:
    """Run the case job over the landed case topic; returns its store folder."""
    root = run_dir(spark, "case-job")
    messages = stream_landed_topic(spark, table_path(tables_dir, "case_feed"))
    _drain(SC.start_case_job(spark, messages, os.path.join(root, "store"),
                             os.path.join(root, "checkpoint"), results=results, emit=emit,
                             emit_schema=_schema(spark, results[0])))
    return os.path.join(root, "store")


def case_results_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the seven result tables the case job keeps."""
    store = SC.CaseStore(run_case_job(spark, tables_dir))
    counts = [SC.read_case_table(spark, store, name, _schema(spark, name))
              .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name in SC.RESULT_TABLES]
    return reduce(DataFrame.unionByName, counts)


def _live_result(spark: SparkSession, tables_dir: str, name: str, emit=None, view=None) -> DataFrame:
    """Drains the case topic, emitting the whole current table ``name`` after every micro-batch.

    ``view`` turns the table into what is emitted. ``emit`` gets that and the batch's number; by
    default every emitted result is kept as Parquet in a folder of its own. The last one is returned.
    """
    view = view or (lambda table: table)
    emitted = run_dir(spark, "live-results")

    def keep(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(os.path.join(emitted, f"batch_id={batch_id}"))

    store = SC.CaseStore(run_case_job(
        spark, tables_dir, results=(name,),
        emit=lambda table, batch_id: (emit or keep)(view(table), batch_id)))
    return view(SC.read_case_table(spark, store, name, _schema(spark, name)))


def national_summary_stream(spark: SparkSession, tables_dir: str, emit=None) -> DataFrame:
    """The live national totals per crawl day, emitted in full after every micro-batch."""
    return _live_result(spark, tables_dir, "national_summary", emit)


def national_trend_stream(spark: SparkSession, tables_dir: str, emit=None) -> DataFrame:
    """The live national trend per history day, emitted in full after every micro-batch."""
    return _live_result(spark, tables_dir, "national_trend", emit)


def imported_ranking_stream(spark: SparkSession, tables_dir: str, emit=None) -> DataFrame:
    """The live ranking of imported-case totals, emitted in full after every micro-batch."""
    return _live_result(spark, tables_dir, "imported_by_province", emit, imported_ranking)


PROJECTED = ("topic STRING, partition INT, offset BIGINT, datetime STRING, locationId BIGINT, "
             "provinceShortName STRING")


def _projections(spark: SparkSession, tables_dir: str, tables, province=None) -> dict[str, DataFrame]:
    """Runs the projection stream over the case topic; the tables that it appended to, by name."""
    root = run_dir(spark, "projections")
    messages = stream_landed_topic(spark, table_path(tables_dir, "case_feed"))
    _drain(SC.start_projection_stream(spark, messages, os.path.join(root, "store"),
                                      os.path.join(root, "checkpoint"), tables=tables, province=province))
    result = {}
    for name in tables:
        more = [f"{c} {'STRING' if c == 'cityName' else 'BIGINT'}" for c in SC.PROJECTIONS[name][1]]
        schema = spark.createDataFrame([], ", ".join([PROJECTED, *more])).schema
        result[name] = read_stored_batches(spark, os.path.join(root, "store", name), schema)
    return result


def province_projection_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every province record appended once by the projection stream."""
    return _projections(spark, tables_dir, ("province_records",))["province_records"]


def case_projections_stream(spark: SparkSession, tables_dir: str, province: str | None = None) -> DataFrame:
    """The drill-down, risk-area and facility projections of every record, as they were appended.

    Rows name their table; columns that a table lacks are null. ``province`` limits the drill-down.
    """
    tables = _projections(spark, tables_dir, ("city_drilldown", "risk_areas", "facility_counts"), province)
    named = [rows.withColumn("table_name", F.lit(name)) for name, rows in tables.items()]
    return (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
            .select("table_name", "topic", "partition", "offset", "datetime", "locationId",
                    "provinceShortName", "cityName", *FIVE_COUNTERS, *AREA_COUNTERS))


def pages_to_dashboard_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole way from landed pages to the dashboard, in two stream jobs joined by a topic.

    The crawl job publishes the pages' records, the case job keeps its seven tables from them; the
    result is each province's current record per crawl day.
    """
    root = run_dir(spark, "dashboard")
    topic, store = os.path.join(root, "case-topic"), os.path.join(root, "tables")
    pages = stream_table(spark, table_path(tables_dir, "fetched_pages"), FETCHED_PAGES)
    _drain(SP.start_crawl_job(spark, pages, os.path.join(root, "crawl"), topic, os.path.join(root, "crawl-checkpoint")))
    _drain(SC.start_case_job(spark, stream_landed_topic(spark, topic), store, os.path.join(root, "case-checkpoint")))
    return SP.read_dashboard(spark, SC.CaseStore(store))


def run_supply_job(spark: SparkSession, tables_dir: str) -> str:
    """Run the supply job over the landed movement topic; returns its store folder."""
    root = run_dir(spark, "supply-job")
    messages = stream_landed_topic(spark, table_path(tables_dir, "supply_feed"))
    _drain(SS.start_supply_job(spark, messages, os.path.join(root, "store"),
                               os.path.join(root, "checkpoint")))
    return os.path.join(root, "store")


def supply_inventory_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inventory table after the movement topic is drained."""
    return SS.read_inventory(spark, run_supply_job(spark, tables_dir))


def daily_item_flow_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily flow table after the movement topic is drained."""
    return SS.read_daily_flow(spark, run_supply_job(spark, tables_dir))


def moved_flow_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily flow by the day that goods moved, after the movement topic and the depots' notes are drained."""
    root = run_dir(spark, "moved-flow")
    store = os.path.join(root, "store")
    _drain(SM.start_move_job(spark, stream_landed_topic(spark, table_path(tables_dir, "supply_feed")),
                             stream_table(spark, table_path(tables_dir, "movement_times"), MOVEMENT_TIMES),
                             store, os.path.join(root, "checkpoint")))
    return SM.read_moved_flow(spark, store)


def resumed_export_stream(spark: SparkSession, tables_dir: str, group: str = "audit-export") -> DataFrame:
    """What ``group`` read and exported when it took up the movement topic at its stored positions."""
    root, topic = run_dir(spark, "export"), table_path(tables_dir, "supply_feed")
    store = os.path.join(root, "store")
    stored = stored_offsets(read_table(spark, tables_dir, "offset_commits"))
    starting = SE.first_positions(spark, read_landed_topic(spark, topic), stored, store, group)
    _drain(SE.start_export_job(spark, stream_landed_topic(spark, topic, starting=starting), store,
                               os.path.join(root, "checkpoint"), group))
    return SE.export_summary(spark, store)
