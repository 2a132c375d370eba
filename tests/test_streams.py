import json
import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from casegrid.plans import cases as case_plans
from casegrid.plans import streams as stream_plans
from casegrid.plans import supplies as supply_plans
from casegrid.operators import history as H
from casegrid.schemas import CASE_RECORD_COLUMNS
from casegrid.sinks.upsert import upsert
from casegrid.sources.topics import stream_landed_topic
from casegrid.streaming import supplies as SS
from casegrid.streaming.ledger import RANGES, fresh_messages, read_parts, record_applied

from conftest import rows


def land_in_parts(table_path, folder, parts, copies_every=0):
    """Split a landed topic into ``parts`` files in offset order per partition.

    With ``copies_every`` a copy of every n-th message is landed again in the
    next file, as a re-delivered message would be.
    """
    table = pq.read_table(table_path).to_pylist()
    table.sort(key=lambda r: (r["partition"], r["offset"]))
    by_partition = {}
    for r in table:
        by_partition.setdefault(r["partition"], []).append(r)
    chunks = [[] for _ in range(parts)]
    for rows_ in by_partition.values():
        size = -(-len(rows_) // parts)
        for i in range(parts):
            chunks[i].extend(rows_[i * size:(i + 1) * size])
    if copies_every:
        for i in range(parts - 1):
            chunks[i + 1].extend(chunks[i][::copies_every])
    schema = pq.read_schema(table_path)
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(chunk, schema=schema), path)
        paths.append(path)
    return paths


def hide(paths):
    """Move files out of the landing folder until they 'arrive'."""
    for p in paths:
        os.rename(p, p + ".pending")


def arrive(paths):
    for p in paths:
        os.rename(p + ".pending", p)


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def test_supply_stream_equals_batch_across_restart(spark, small_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    paths = land_in_parts(os.path.join(small_dir, "supply_feed.parquet"), str(landing), 6,
                          copies_every=50)
    later = paths[3:]
    hide(later)
    store, checkpoint = str(tmp_path / "store"), str(tmp_path / "checkpoint")
    drain(SS.start_supply_job(spark, stream_landed_topic(spark, str(landing), 1),
                              store, checkpoint))
    arrive(later)
    drain(SS.start_supply_job(spark, stream_landed_topic(spark, str(landing), 1),
                              store, checkpoint))
    assert rows(SS.read_inventory(spark, store)) == rows(
        supply_plans.inventory_balance(spark, small_dir))
    assert rows(SS.read_daily_flow(spark, store)) == rows(
        supply_plans.daily_item_flow(spark, small_dir))
    positions = {(r["partition"], r["offset"]) for r in SS.read_positions(spark, store).collect()}
    ranges = {(r["partition"], r["next_offset"])
              for r in supply_plans.offset_ranges(spark, small_dir).collect()}
    assert positions == ranges


def shuffled_batches(feed, parts):
    """The feed dealt into batches without regard to offsets; some messages are in two of them."""
    dealt = feed.withColumn("_n", F.pmod(F.xxhash64("partition", "offset"), F.lit(parts)))
    again = F.pmod(F.xxhash64("offset"), F.lit(5)) == 0
    return [dealt.where((F.col("_n") == i) | (again & (F.col("_n") == i - 1))).drop("_n")
            for i in range(parts)]


def test_supply_batches_in_any_order_count_once(spark, small_dir, tmp_path):
    feed = spark.read.parquet(os.path.join(small_dir, "supply_feed.parquet"))
    store = str(tmp_path / "store")
    for number, batch in enumerate(shuffled_batches(feed, 3)):
        SS.process_supply_batch(spark, batch, number, store)
        SS.process_supply_batch(spark, batch, number, store)  # a replay after a failure
    assert rows(SS.read_inventory(spark, store)) == rows(supply_plans.inventory_balance(spark, small_dir))
    assert rows(SS.read_daily_flow(spark, store)) == rows(supply_plans.daily_item_flow(spark, small_dir))


def test_applied_ranges_grow_together(spark, tmp_path):
    path = str(tmp_path / "applied")
    for number, offsets in enumerate([[0, 2, 4], [1, 2, 3, 3], [7, 1_000_000], [5, 6, 0]]):
        batch = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset bigint")
        fresh = fresh_messages(spark, batch, path, number)
        seen = [[0, 2, 4], [1, 3], [7, 1_000_000], [5, 6]][number]
        assert sorted(r["offset"] for r in fresh.collect()) == seen
        record_applied(spark, fresh, path, number, "g")
    stored = read_parts(spark, path, RANGES).select("first_offset", "next_offset")
    assert rows(stored) == [(0, 8), (1_000_000, 1_000_001)]


def case_message(offset, **members):
    """A made-up case message."""
    return (None, json.dumps(members).encode(), "cases", 0, offset, datetime(2022, 3, 1, 0, 0, offset))


def province(offset, day, number, name):
    return case_message(offset, dateTime=day, provinceShortName=name, locationId=number,
                        confirmedCount=1, statisticsData="[]")


def city(offset, day, name, province_name):
    return case_message(offset, dateTime=day, provinceShortName=province_name, parentLocationId=1,
                        cityName=name, confirmedCount=1)


def test_stream_reads_a_table_stored_as_a_folder(spark, small_dir, tmp_path):
    feed = spark.read.parquet(os.path.join(small_dir, "supply_feed.parquet"))
    feed.repartition(3).write.parquet(str(tmp_path / "supply_feed.parquet"))
    expected = rows(supply_plans.inventory_balance(spark, small_dir))
    assert rows(stream_plans.supply_inventory_stream(spark, str(tmp_path))) == expected
    assert rows(stream_plans.supply_inventory_stream(spark, small_dir)) == expected


@pytest.mark.parametrize("name", ["national_summary", "national_trend", "imported_ranking"])
def test_live_results_equal_batch_queries(spark, small_dir, name):
    emitted = []
    got = getattr(stream_plans, f"{name}_stream")(
        spark, small_dir, emit=lambda df, batch_id: emitted.append(rows(df)))
    want = rows(getattr(case_plans, name)(spark, small_dir))
    assert rows(got) == want
    assert emitted[-1] == want


def test_case_projections_hold_every_record_once(spark, odd_dir):
    records = case_plans.decode_cases(spark, odd_dir)
    chosen = records.where("kind = 'city'").agg(F.min("provinceShortName")).first()[0]
    got = stream_plans.case_projections_stream(spark, odd_dir, province=chosen)
    record = ["topic", "partition", "offset", "datetime", "locationId", "provinceShortName"]
    for table, kind, more in [("city_drilldown", "city", ["cityName", "confirmedCount", "deadCount"]),
                              ("risk_areas", "province", ["highDangerCount", "midDangerCount"]),
                              ("facility_counts", "province", ["detectOrgCount", "vaccinationOrgCount"])]:
        want = records.where(F.col("kind") == kind)
        if kind == "city":
            want = want.where(F.col("provinceShortName") == chosen)
        assert rows(got.where(F.col("table_name") == table).select(*record, *more)) == rows(want.select(*record, *more))


def test_histories_are_not_parsed_in_a_filter(spark):
    # Made-up histories, with missing, empty and broken ones.
    texts = [None, "", "[]", "{}", "null", '[{"dateId": "1"}] more', '[7, null, {}, {"dateId": null}, {"dateId": "1"}, {"dateId": 1}]',
             '[{"dateId": "2", "deadCount": "3"}]']
    records = spark.createDataFrame(list(enumerate(texts)), "locationId BIGINT, statisticsData STRING").select(
        "*", F.lit("province").alias("kind"), F.lit(0).cast("timestamp").alias("ts"),
        *[F.lit(None).cast("string").alias(c) for c in CASE_RECORD_COLUMNS if c not in ("locationId", "statisticsData", "kind", "ts")])
    found = H.history_elements(records)
    assert rows(found.select("locationId", "dateId", "pos", "deadCount")) == [(6, "1", 4, 0), (6, "1", 5, 0), (7, "2", 0, 3)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "parseJson" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "parseJson" in line]


def test_an_upsert_reads_only_the_partitions_that_it_changes(spark, tmp_path):
    path = str(tmp_path / "table")
    table = lambda *given: spark.createDataFrame(list(given), "id INT, version INT, month STRING")
    upsert(spark, table((1, 1, "2022-01"), (2, 1, "2022-02"), (3, 1, "2022-02")), path, ["id"], "month", ["version"])
    # Made up for the test: a file that cannot be read, in the month that stays as it is.
    (tmp_path / "table" / "month=2022-01" / "part-unreadable.parquet").write_text("no table")
    merged = upsert(spark, table((2, 2, "2022-02"), (3, 0, "2022-02"), (4, 1, None)), path, ["id"], "month", ["version"])
    assert rows(merged) == [(2, 2, "2022-02"), (3, 1, "2022-02"), (4, 1, None)]
    assert rows(upsert(spark, table(), path, ["id"], "month", ["version"])) == []


def test_applied_ranges_of_other_parts_are_not_read(spark, tmp_path):
    path = str(tmp_path / "applied")
    batch = lambda *offsets: spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset bigint")
    record_applied(spark, batch(0, 2_000_000_000), path, 0, "g")
    # Made up for the test: a file that cannot be read, in a part that the next batch has no offsets of.
    (tmp_path / "applied" / "_part=2" / "_slot=0" / "part-unreadable.parquet").write_text("no table")
    assert rows(fresh_messages(spark, batch(0, 1), path, 1)) == [("t", 0, 1)]
