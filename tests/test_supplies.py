import json
import os
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from casegrid.operators import supplies as P
from casegrid.plans import supplies as plans
from casegrid.schemas import ENVELOPE, LEDGER_COLUMNS
from casegrid.sinks.console import write_console
from casegrid.sources.topics import starting_offsets, stream_landed_topic

from conftest import rows
import model


def naive(ts):
    return ts.replace(tzinfo=None)


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def decoded_model(folder):
    return model.decode_movements(model.load(folder, "supply_feed"))


def messages(spark, values, start=0):
    """Envelope rows for hand-written movement values (made up for the test)."""
    from datetime import datetime, timedelta
    base = datetime(2022, 3, 1)
    data = [(None, v if v is None else v.encode(), "supply-moves.test", 0, start + i,
             base + timedelta(minutes=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(data, ENVELOPE)


def test_decode_and_rejects_match_model(spark, folder, decoded_model):
    accepted, rejects = decoded_model
    want = [(m["topic"], m["partition"], m["offset"], naive(m["ts"]), m["name"], m["from"], m["num"])
            for m in accepted]
    assert rows(plans.decode_movements(spark, folder)) == sorted(want, key=repr)
    assert rows(plans.movement_rejects(spark, folder)) == sorted(rejects, key=repr)


def test_inventory_matches_model(spark, folder, decoded_model):
    accepted, _ = decoded_model
    want = [(k, *v) for k, v in model.inventory(accepted).items()]
    assert rows(plans.inventory_balance(spark, folder)) == sorted(want, key=repr)


def test_first_negative_stock_matches_model(spark, folder, decoded_model):
    accepted, _ = decoded_model
    want = [(k, naive(v[0]), *v[1:]) for k, v in model.first_negative(accepted).items()]
    assert rows(plans.first_negative_stock(spark, folder)) == sorted(want, key=repr)


def test_balance_of_a_few_movements(spark):
    # Movements made up for the test: every kind once or more, one item below zero.
    moves = [("采购", "毛毯/条", 1200), ("下拨", "帐篷/顶", 40), ("捐赠", "毛毯/条", 75), ("消耗", "毛毯/条", 310),
             ("需求", "帐篷/顶", 55), ("捐赠", "净水片/盒", 640), ("消耗", "净水片/盒", 15), ("采购", "手电筒/支", 88)]
    values = [json.dumps({"from": kind, "name": name, "num": num}, ensure_ascii=False) for kind, name, num in moves]
    balance = P.inventory_balance(P.signed_movements(P.decode_movements(messages(spark, values))))
    got = {r["name"]: tuple(r[c] for c in LEDGER_COLUMNS) for r in balance.collect()}
    assert got == {"毛毯/条": (1200, 0, 75, -310, 0, 965), "帐篷/顶": (0, 40, 0, 0, -55, -15),
                   "净水片/盒": (0, 0, 640, -15, 0, 625), "手电筒/支": (88, 0, 0, 0, 0, 88)}
    top = [r["name"] for r in P.top_stock(balance).orderBy("rank").collect()]
    assert top == ["毛毯/条", "净水片/盒", "手电筒/支", "帐篷/顶"]


def test_odd_movement_values(spark):
    # Made-up dirty values: each line states the expected outcome.
    values = ['{"from":"采购","name":"x/个","num":"12"}',      # quoted integer: accepted
              '{"from":"采购","name":"x/个","num":12.5}',      # not an integer
              '{"from":"采购","name":"x/个","num":null}',      # null num
              '{"from":"采购","num":3}',                       # no name
              '{"from":"退货","name":"x/个","num":3}',          # unknown kind
              '{"from":"采购 ","name":"x/个","num":3}',         # kind with trailing space
              '{"from":"采购","name":"x/个","num":-4}',         # negative: accepted
              '{"from":"采购","name":"x/个","num":true}',       # boolean is not an integer
              '{"from":"采购","name":"x/个","num":3} tail',     # trailing text
              '{"from":"采购","name":',                        # truncated
              None,                                            # no value
              '["采购","x/个",3]']                              # not an object
    decoded = P.decode_movement_messages(messages(spark, values)).orderBy("offset").collect()
    assert [r["reason"] for r in decoded] == [
        None, "missing_field", "missing_field", "missing_field", "unknown_kind", "unknown_kind",
        None, "missing_field", "bad_json", "bad_json", "bad_json", "bad_json"]
    assert decoded[0]["num"] == 12 and decoded[6]["num"] == -4


def test_landed_copies_count_once(spark):
    values = ['{"from":"采购","name":"x/个","num":5}'] * 2
    feed = messages(spark, values)
    doubled = feed.unionByName(feed)
    balance = P.inventory_balance(P.signed_movements(P.decode_movements(doubled))).collect()
    assert balance[0]["stock"] == 10


def test_ledger_law(spark, small_dir):
    balance = plans.inventory_balance(spark, small_dir)
    broken = balance.where(F.col("stock") != F.col("purchase") + F.col("allocation")
                           + F.col("donation") + F.col("consumption") + F.col("demand"))
    assert broken.count() == 0


def test_quantiles_within_rank_tolerance(spark, small_dir, decoded_model=None):
    accepted, _ = model.decode_movements(model.load(small_dir, "supply_feed"))
    per = {}
    for m in accepted:
        per.setdefault(m["name"], []).append(m["num"])
    for r in plans.approx_movement_quantiles(spark, small_dir).collect():
        values = sorted(per[r["name"]])
        n = len(values)
        assert r["movements"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(p - q * n) <= slack for p in positions)


def test_heavy_hitters_bounds(spark, small_dir):
    accepted, _ = model.decode_movements(model.load(small_dir, "supply_feed"))
    counts = {}
    for m in accepted:
        counts[m["name"]] = counts.get(m["name"], 0) + 1
    total = sum(counts.values())
    got = {r["name"]: r["est_share"] for r in plans.heavy_hitter_items(spark, small_dir).collect()}
    for name, c in counts.items():
        share = 100.0 * c / total
        if share >= 5:
            assert abs(got[name] - share) <= 0.1 * share
        if share < 4:
            assert name not in got


def test_days_of_cover(spark, small_dir):
    accepted, _ = model.decode_movements(model.load(small_dir, "supply_feed"))
    inventory = model.inventory(accepted)
    cover = {r["name"]: r for r in plans.supply_days_of_cover(spark, small_dir).collect()}
    assert set(cover) == set(inventory)
    for name, r in cover.items():
        assert r["stock"] == inventory[name][5]
        if r["stock"] <= 0:
            assert r["days_of_cover"] == 0.0
        elif r["daily_use"] > 0:
            assert abs(r["days_of_cover"] * r["daily_use"] - r["stock"]) < 1e-6


def test_use_after_cases(spark):
    """Made-up days on which demand follows the new cases two days later."""
    days = [date(2022, 3, 1) + timedelta(days=k) for k in range(8)]
    new = [3, 1, 4, 1, 5, 9, 2, 6]
    trend = spark.createDataFrame([(d.strftime("%Y%m%d"), n) for d, n in zip(days, new)] + [("unknown", 1)],
                                  "dateId string, confirmedIncr long")
    flow = spark.createDataFrame([(d + timedelta(days=2), "需求", 10 * n) for d, n in zip(days, new)]
                                 + [(days[0], "采购", 7)], "day date, from string, quantity long")
    got = {r["lag_days"]: (r["days"], r["correlation"]) for r in P.use_after_cases(trend, flow).collect()}
    assert sorted(got) == list(range(15))
    assert got[2] == (8, pytest.approx(1.0)) and got[0][0] == 6 and got[14] == (0, None) and got[9] == (1, None)


def test_stored_positions_reach_the_scan(spark, small_dir, capsys):
    plans.resume_from_offsets(spark, small_dir).explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(offset," in line for line in pushed)


def test_stream_from_stored_positions(spark, small_dir, tmp_path):
    starting = starting_offsets(plans.stored_offsets(spark, small_dir), "audit-export")
    feed = stream_landed_topic(spark, os.path.join(small_dir, "supply_feed.parquet"), starting=starting)
    (feed.writeStream.option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True)
     .start(str(tmp_path / "out"), format="parquet").awaitTermination())
    got = spark.read.parquet(str(tmp_path / "out")).select("topic", "partition", "offset").distinct()
    assert starting and rows(got) == rows(plans.resume_from_offsets(spark, small_dir).drop("ts"))


def test_console_prints_every_batch(spark, small_dir):
    feed = stream_landed_topic(spark, os.path.join(small_dir, "supply_feed.parquet"))
    query = write_console(feed.groupBy("topic").count(), "complete", trigger={"availableNow": True})
    query.awaitTermination()
    topics = spark.read.parquet(os.path.join(small_dir, "supply_feed.parquet")).select("topic").distinct().count()
    assert query.exception() is None and query.lastProgress["sink"]["numOutputRows"] == topics
