"""Retried movements, matched lots, record versions, waves and the reproduction number."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from casegrid.operators.lots import match_lots
from casegrid.operators.outbreaks import generation_weights, outbreak_waves, reproduction_number
from casegrid.operators.retries import retried_movements
from casegrid.plans import cases as plans
from casegrid.plans import supplies as supply_plans
from casegrid.schemas import AREA_COUNTERS, FIVE_COUNTERS

from conftest import rows
import model

START = datetime(2022, 3, 1)
SIGNS = {"采购": 1, "下拨": 1, "捐赠": 1, "消耗": -1, "需求": -1}


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def movements(folder):
    return [{**m, "ts": m["ts"].replace(tzinfo=None)}
            for m in model.decode_movements(model.load(folder, "supply_feed"))[0]]


def repeats(moves, window=timedelta(seconds=1)):
    groups, found = {}, []
    for m in sorted(moves, key=lambda m: m["offset"]):
        same = groups.setdefault((m["topic"], m["partition"], m["name"], m["from"], m["num"]), [])
        earlier = [o for o, ts in same if m["ts"] - window <= ts <= m["ts"]]
        if earlier:
            found.append((m["topic"], m["partition"], m["offset"], max(earlier), m["ts"], m["name"], m["from"], m["num"]))
        same.append((m["offset"], m["ts"]))
    return sorted(found, key=repr)


def lots(moves):
    """First in first out with two plain queues per item."""
    found, items = [], {}
    for m in sorted(moves, key=lambda m: (m["ts"], m["topic"], m["partition"], m["offset"])):
        stock = SIGNS[m["from"]] * m["num"]
        if stock:
            items.setdefault(m["name"], ([], []))[stock < 0].append([abs(stock), m])
    for name, (arrivals, withdrawals) in items.items():
        while arrivals or withdrawals:
            a, w = arrivals[0] if arrivals else None, withdrawals[0] if withdrawals else None
            shared = min(x[0] for x in (a, w) if x)
            sides = [tuple(x[1][c] for c in ("topic", "partition", "offset", "ts")) if x else (None,) * 4 for x in (a, w)]
            hours = (w[1]["ts"] - a[1]["ts"]) / timedelta(hours=1) if a and w else None
            found.append((name, *sides[0], *sides[1], shared, hours))
            for x, queue in ((a, arrivals), (w, withdrawals)):
                if x:
                    x[0] -= shared
                    if not x[0]:
                        queue.pop(0)
    return sorted(found, key=repr)


def rounded(found):
    return sorted([(*r[:-1], None if r[-1] is None else round(r[-1], 6)) for r in found], key=repr)


def made_up(spark, moves):
    data = [tuple(m[c] for c in ("topic", "partition", "offset", "ts", "name", "from", "num")) for m in moves]
    return spark.createDataFrame(data, "topic string, partition int, offset bigint, ts timestamp, name string, "
                                       "`from` string, num bigint")


@pytest.fixture(scope="module")
def busy():
    """Movements made up for the test: one item with most rows, in bursts, with offsets out of time order."""
    dice = random.Random(5)
    return [{"topic": "supply-moves.test", "partition": dice.choice([0, 0, 0, 1]), "offset": k,
             "ts": START + timedelta(microseconds=dice.choice([0, 250_000, 59_999_000, 60_900_000, 3_600_000_000])
                                     + dice.choice([0, 1, 500_000, 999_999, 1_000_000, 1_000_001, 1_700_000])),
             "name": dice.choice(["手套/双"] * 9 + ["帐篷/顶"]), "from": dice.choice(list(SIGNS)),
             "num": dice.choice([5, 5, 5, 0, -3, 120_000])} for k in range(1500)]


def test_retries_match_a_plain_search(spark, folder, movements, busy):
    want = repeats(movements)
    assert want
    assert rows(supply_plans.retried_movements(spark, folder)) == want
    assert rows(retried_movements(made_up(spark, busy))) == repeats(busy)
    assert rows(retried_movements(made_up(spark, busy), 0)) == repeats(busy, timedelta(0))


def test_lots_match_two_queues(spark, folder, movements, busy):
    assert rounded(rows(supply_plans.supply_lot_matching(spark, folder))) == rounded(lots(movements))
    stock = F.when(F.col("from").isin("消耗", "需求"), -F.col("num")).otherwise(F.col("num"))
    assert rounded(rows(match_lots(made_up(spark, busy).withColumn("stock", stock)))) == rounded(lots(busy))
    assert match_lots(made_up(spark, busy).withColumn("stock", stock).where("false")).count() == 0


def test_versions_follow_every_change(spark, folder):
    per = {}
    values = ["provinceShortName", *FIVE_COUNTERS, *AREA_COUNTERS]
    for r in sorted(model.decode_cases(model.load(folder, "case_feed"))[0], key=model.arrival):
        if r["kind"] == "province":
            at = per.setdefault((r["datetime"], r["locationId"]), {})
            at[r["ts"].replace(tzinfo=None)] = tuple(r[c] for c in values)
    want = []
    for key, at in per.items():
        periods = []
        for ts, value in at.items():
            if not periods or periods[-1][1] != value:
                periods.append((ts, value))
        ends = [ts for ts, _ in periods[1:]] + [None]
        want += [(*key, ts, end, *value) for (ts, value), end in zip(periods, ends)]
    assert rows(plans.province_record_versions(spark, folder)) == sorted(want, key=repr)


def waves(history, min_new=10, max_gap=7):
    per, found = {}, []
    for r in history:
        try:
            day = datetime.strptime(r["dateId"], "%Y%m%d").date()
        except ValueError:
            continue
        if day.strftime("%Y%m%d") == r["dateId"]:
            per.setdefault(r["locationId"], {})[day] = r["confirmedIncr"]
    for place, days in per.items():
        runs = []
        for day in sorted(d for d, new in days.items() if new >= min_new):
            if runs and (day - runs[-1][-1]).days <= max_gap:
                runs[-1].append(day)
            else:
                runs.append([day])
        for run in runs:
            peak = min(run, key=lambda d: (-days[d], d))
            found.append((place, run[0], run[-1], peak, days[peak],
                          sum(new for d, new in days.items() if run[0] <= d <= run[-1])))
    return sorted(found, key=repr)


def history_table(spark, series):
    return spark.createDataFrame([(place, day, new) for place, days in series.items() for day, new in days],
                                 "locationId bigint, dateId string, confirmedIncr bigint")


def test_waves_match_plain_runs(spark, folder):
    history = model.explode_history(model.decode_cases(model.load(folder, "case_feed"))[0]).values()
    assert rows(plans.outbreak_waves(spark, folder)) == waves(history)
    # Made-up days: quiet ones inside a wave, a tie for the peak, gaps that are too long, no date.
    days = [("20220301", 12), ("20220302", 3), ("20220303", 40), ("20220310", 40), ("20220311", -2),
            ("20220318", 10), ("20220326", 11), ("2022-03-27", 99), ("20220230", 99)]
    series = {1: days, 2: [("20220301", 9)]}
    want = waves([{"locationId": p, "dateId": d, "confirmedIncr": n} for p, ds in series.items() for d, n in ds])
    assert rows(outbreak_waves(history_table(spark, series))) == want and len(want) == 3


def test_reproduction_number_recovers_a_known_one(spark, folder):
    weights = generation_weights(4.0, 2.5)
    # Made-up outbreaks that follow the renewal equation exactly, one growing and one fading.
    series = {}
    for place, number in ((1, 1.6), (2, 0.7)):
        new = [4000.0] * len(weights)
        for _ in range(40):
            new.append(number * sum(w * new[-k - 1] for k, w in enumerate(weights)))
        series[place] = [((date(2022, 3, 1) + timedelta(days=k)).strftime("%Y%m%d"), round(n)) for k, n in enumerate(new)]
    series[3] = [((date(2022, 3, 1) + timedelta(days=k)).strftime("%Y%m%d"), 0) for k in range(20)]
    got = reproduction_number(history_table(spark, series)).orderBy("locationId", "day").collect()
    assert len(got) == sum(len(days) for days in series.values())
    for place, number in ((1, 1.6), (2, 0.7)):
        settled = [r for r in got if r["locationId"] == place][len(weights) + 14:]
        assert all(abs(r["r_mean"] - number) < 0.02 and r["r_low"] < r["r_mean"] < r["r_high"] for r in settled)
        assert all(r["growing"] == (number > 1) for r in settled)
    assert all(r["r_mean"] is None and r["growing"] is None for r in got if r["locationId"] == 3)
    assert plans.reproduction_number(spark, folder).where("r_mean > 0").count() > 0
