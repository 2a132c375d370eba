"""The flow by the day that goods moved, over messages and notes that land in parts and in any order."""

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import model
from casegrid.plans import streams as plans
from casegrid.plans.supplies import daily_item_flow
from casegrid.schemas import ENVELOPE, MOVEMENT_TIMES
from casegrid.sources.topics import stream_landed_topic, stream_table
from casegrid.streaming import moves as SM

from conftest import data_root, rows


def expected(folder):
    notes = {}
    for n in sorted(model.load(folder, "movement_times"), key=lambda n: (n["noted_at"], n["note_id"])):
        notes[n["topic"], n["partition"], n["offset"]] = n["moved_at"]
    flow = defaultdict(lambda: [0, 0])
    for m in model.decode_movements(model.load(folder, "supply_feed"))[0]:
        moved = notes.get((m["topic"], m["partition"], m["offset"])) or m["ts"]
        total = flow[(moved + timedelta(hours=8)).date(), m["name"], m["from"]]
        total[0] += 1
        total[1] += m["num"]
    return sorted(((*key, *total) for key, total in flow.items()), key=repr)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_flow_by_moved_day(spark, name):
    folder = os.path.join(data_root(), name)
    assert rows(plans.moved_flow_stream(spark, folder)) == expected(folder)


def test_parts_in_any_order_with_stops(spark, odd_dir, tmp_path):
    landing = {}
    for name in ("supply_feed", "movement_times"):
        table = pq.read_table(os.path.join(odd_dir, f"{name}.parquet"))
        order = list(range(len(table)))
        random.Random(5).shuffle(order)
        landing[name] = (str(tmp_path / name), [table.take(pa.array(order[part::3])) for part in range(3)])
        os.mkdir(landing[name][0])
    for part in range(3):
        for folder, parts in landing.values():
            pq.write_table(parts[part], os.path.join(folder, f"{part}.parquet"))
        if part != 1:  # the second and the third files arrive together, after a stop
            plans._drain(SM.start_move_job(
                spark, stream_landed_topic(spark, landing["supply_feed"][0], files_per_batch=1),
                stream_table(spark, landing["movement_times"][0], MOVEMENT_TIMES, files_per_batch=1),
                str(tmp_path / "store"), str(tmp_path / "checkpoint")))
    assert rows(SM.read_moved_flow(spark, str(tmp_path / "store"))) == expected(odd_dir)


def test_a_repeated_batch_and_a_correction(spark, tmp_path):
    root = str(tmp_path)
    columns = ("key binary, value binary, topic string, partition int, offset long, timestamp string, "
               "note_id long, moved_at string, noted_at string")

    def batch(*given):
        df = spark.createDataFrame(list(given), columns)
        return df.withColumns({c: F.col(c).cast("timestamp") for c in ("timestamp", "moved_at", "noted_at")})

    def moved(offset, value, at):
        return None, value.encode(), "t", 0, offset, at, None, None, None

    def note(number, offset, at, noted):
        return None, None, "t", 0, offset, None, number, at, noted

    masks = '{"name": "masks", "from": "采购", "num": %d}'
    first = batch(moved(1, masks % 5, "2022-03-02 00:00:00"), note(1, 2, "2022-02-10 00:00:00", "2022-03-03 00:00:00"),
                  note(2, 3, "2022-02-10 00:00:00", "2022-03-03 00:00:00"), moved(3, "no movement", "2022-03-02 00:00:00"))
    second = batch(note(3, 1, "2022-02-28 20:00:00", "2022-03-04 00:00:00"), moved(2, masks % 7, "2022-03-02 00:00:00"),
                   moved(1, masks % 5, "2022-03-02 00:00:00"))
    # Older than the note before, and then a newer one that takes the time back.
    third = batch(note(4, 1, "2022-01-01 00:00:00", "2022-03-03 00:00:00"), note(5, 2, None, "2022-03-09 00:00:00"))

    def flow():
        return [(str(r.day), r.movements, r.quantity) for r in SM.read_moved_flow(spark, root).orderBy("day").collect()]

    for number, (given, wanted) in enumerate([
            (first, [("2022-03-02", 1, 5)]),
            (second, [("2022-02-10", 1, 7), ("2022-03-01", 1, 5)]),
            (third, [("2022-03-01", 1, 5), ("2022-03-02", 1, 7)])]):
        for _ in range(2):
            SM.process_move_batch(spark, given, number, root)
            assert flow() == wanted


def test_totals_are_those_of_the_sent_flow(spark, small_dir):
    sums = lambda df: rows(df.groupBy("name", "from").agg(F.sum("movements"), F.sum("quantity")))
    assert sums(plans.moved_flow_stream(spark, small_dir)) == sums(daily_item_flow(spark, small_dir))


def test_a_batch_is_read_once(spark, tmp_path):
    # Made-up movements and notes; the notes include one without a number and one about a message that never came.
    moved = [(None, bytearray(f'{{"name": "masks", "from": "采购", "num": {i}}}'.encode()), "t", 0, i, datetime(2022, 3, 2)) for i in range(6)]
    moved += [(None, None, "t", 0, 6, datetime(2022, 3, 2)), (None, bytearray(b"no movement"), None, None, None, None)]
    noted = [(i, "t", 0, offset, datetime(2022, 2, 10), datetime(2022, 3, 3)) for i, offset in [(1, 0), (None, 1), (3, 6), (4, 99)]]
    both = (spark.createDataFrame(moved, ENVELOPE)
            .unionByName(spark.createDataFrame(noted, MOVEMENT_TIMES), allowMissingColumns=True))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    SM.process_move_batch(spark, both.mapInArrow(counted, both.schema), 0, str(tmp_path))
    assert rows(SM.read_moved_flow(spark, str(tmp_path)).select(F.col("day").cast("string"), "movements", "quantity")) == [
        ("2022-02-10", 1, 0), ("2022-03-02", 5, 15)]
    assert read.value == len(moved) + len(noted)
