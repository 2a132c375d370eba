from datetime import date, datetime, timedelta

import pytest

from casegrid.operators import cases as C
from casegrid.operators import forecast
from casegrid.operators import supplies as P
from casegrid.schemas import ENVELOPE


def test_forecast_continues_a_straight_line(spark):
    start = date(2022, 1, 1)
    history = [(7, "A", (start + timedelta(days=i)).strftime("%Y%m%d"), 3 + 2 * i) for i in range(40)]
    days = spark.createDataFrame(history, "locationId bigint, provinceShortName string, dateId string, confirmedIncr bigint")
    got = {r["horizon"]: r for r in forecast.case_incr_forecast(days, horizon=3).collect()}
    assert sorted(got) == [1, 2, 3] and got[1]["dateId"] == "20220210"
    for ahead, row in got.items():
        assert row["forecast"] == pytest.approx(3 + 2 * (39 + ahead), rel=1e-6)
        assert row["lower"] <= row["forecast"] <= row["upper"]


def test_old_days_of_demand_count_less_but_count(spark):
    def demand(quantities):
        moves = [("mask", "需求", q, datetime(2022, 1, 1, 4) + timedelta(days=i)) for i, q in enumerate(quantities)]
        table = spark.createDataFrame(moves, "name string, `from` string, num bigint, ts timestamp")
        return forecast.supply_demand_forecast(table, horizon=1).first()["forecast"]

    level = demand([10] * 40)
    assert level == pytest.approx(10)
    early, late = demand([40] + [10] * 39), demand([10] * 39 + [40])
    assert 0 < abs(early - level) < abs(late - level)


def test_messages_must_be_one_whole_json_object(spark):
    # Made-up messages, some damaged on purpose.
    move = '{"from": "采购", "name": "mask", "num": 5}'
    values = [move, move + "]", move + "] junk", move + ", 1", '{"num": 1, ' + move[1:],
              '{"from": "采购", "name": "mask", "num": "5\\n"}']
    feed = spark.createDataFrame([(None, v.encode(), "t", 0, i, datetime(2022, 1, 1)) for i, v in enumerate(values)],
                                 ENVELOPE)
    assert {r["offset"]: r["num"] for r in P.decode_movements(feed).collect()} == {0: 5, 4: 5}
    assert {r["offset"]: r["reason"] for r in P.movement_rejects(feed).collect()} == {
        1: "bad_json", 2: "bad_json", 3: "bad_json", 5: "missing_field"}
    assert {r["offset"] for r in C.case_rejects(feed).where("reason = 'bad_json'").collect()} == {1, 2, 3}
