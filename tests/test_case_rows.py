"""Hand-written case messages (made up for the test) with stated expectations."""

import json
from datetime import datetime, timedelta

import pytest

from casegrid.operators import cases as C
from casegrid.operators import history as H
from casegrid.operators import reports as R
from casegrid.schemas import ENVELOPE


def province(day, loc, name, confirmed, history, **extra):
    record = {"provinceName": name + "省", "provinceShortName": name, "locationId": loc,
              "currentConfirmedCount": 1, "confirmedCount": confirmed, "suspectedCount": 0,
              "curedCount": 0, "deadCount": 0, "highDangerCount": 1, "midDangerCount": 2,
              "detectOrgCount": 3, "vaccinationOrgCount": 4,
              "statisticsData": json.dumps(history), "dateTime": day}
    record.update(extra)
    return record


def city(day, parent, pname, cname, confirmed, **extra):
    record = {"cityName": cname, "locationId": parent + 1, "confirmedCount": confirmed,
              "parentLocationId": parent, "provinceName": pname + "省",
              "provinceShortName": pname, "dateTime": day}
    record.update(extra)
    return record


@pytest.fixture(scope="module")
def feed(spark):
    base = datetime(2022, 3, 1, 10)
    values = [
        # offset 0-3: first crawl of day 1
        city("2022-03-01", 100, "甲", "境外输入", 5),
        city("2022-03-01", 100, "甲", "境外输入人员", "3"),           # quoted counter
        city("2022-03-01", 100, "甲", "东区 ", 7),                    # trailing space: own city
        province("2022-03-01", 100, "甲", 20, [
            {"dateId": 20220228, "confirmedIncr": 2, "confirmedCount": 18},
            {"dateId": "20220228", "confirmedIncr": 9, "confirmedCount": 99},  # repeat: last wins
        ]),
        # offset 4-5: a second crawl of day 1 with higher counts, replacing the first
        city("2022-03-01", 100, "甲", "境外输入", 6),
        province("2022-03-01", 100, "甲", 21, [
            {"dateId": 20220228, "confirmedIncr": 3, "confirmedCount": 19}, "junk", {"x": 1}]),
        # offset 6-9: day 2; a region without cities and an empty history
        province("2022-03-02", 200, "乙", 50, []),
        city("2022-03-02", 100, "甲", None, 1),                       # no city name: rejected
        '{"dateTime": "2022-03-02", "confirmedCount": ',              # truncated
        province("2022-03-02", 100, "甲", 25, [
            {"dateId": 20220301.0, "confirmedIncr": 4, "confirmedCount": 25},  # the same day as 20220301
            {"dateId": 20220228, "confirmedIncr": 3, "confirmedCount": 19}],
            deadCount=12.5, curedCount=True),                         # not integers: read as 0
    ]
    rows = []
    for offset, v in enumerate(values):
        text = v if isinstance(v, str) else json.dumps(
            {k: val for k, val in v.items() if val is not None}, ensure_ascii=False)
        rows.append((None, text.encode(), "case-reports.test", 0, offset,
                     base + timedelta(minutes=offset)))
    rows.append(rows[0])  # a landed copy
    return spark.createDataFrame(rows, ENVELOPE)


def test_decode_and_rejects(feed):
    assert C.decode_cases(feed).count() == 8
    rejects = sorted((r["offset"], r["reason"]) for r in C.case_rejects(feed).collect())
    assert rejects == [(7, "missing_name"), (8, "bad_json")]


def test_newest_wins_snapshot(feed):
    records = C.accepted_records(C.decode_case_messages(feed))
    snap = {(r["datetime"], r["locationId"]): r for r in C.province_snapshot(records).collect()}
    assert snap[("2022-03-01", 100)]["confirmedCount"] == 21
    assert snap[("2022-03-02", 100)]["deadCount"] == 0
    assert snap[("2022-03-02", 100)]["curedCount"] == 0
    summary = {r["datetime"]: r["confirmedCount"] for r in C.national_summary(
        C.province_snapshot(records)).collect()}
    assert summary == {"2022-03-01": 21, "2022-03-02": 75}


def test_cities_and_imported(feed):
    records = C.accepted_records(C.decode_case_messages(feed))
    cities = C.latest_city_records(records)
    names = sorted(r["cityName"] for r in cities.collect())
    assert names == ["东区 ", "境外输入", "境外输入人员"]
    imported = C.imported_by_province(cities).collect()
    assert [(r["datetime"], r["confirmedCount"]) for r in imported] == [("2022-03-01", 9)]
    drill = C.city_drilldown(cities, C.default_province(records)).collect()
    assert {r["provinceShortName"] for r in drill} == {"甲"}


def test_history_versions(feed):
    records = C.accepted_records(C.decode_case_messages(feed))
    hist = {(r["locationId"], r["dateId"]): r for r in H.explode_history(records).collect()}
    assert set(hist) == {(100, "20220228"), (100, "20220301")}
    assert hist[(100, "20220228")]["confirmedCount"] == 19
    raw = {r["dateId"]: r["confirmedCount"]
           for r in H.national_trend_raw(C.decode_cases(feed)).collect()}
    assert raw == {"20220228": 18 + 99 + 19 + 19, "20220301": 25}
    revisions = {(r["locationId"], r["dateId"]): (r["versions"], r["first_value"], r["last_value"])
                 for r in H.history_revisions(records).collect()}
    assert revisions == {(100, "20220228"): (3, 18, 19)}


def test_dashboard_ties_and_defaults(feed):
    records = C.accepted_records(C.decode_case_messages(feed))
    snapshot = C.province_snapshot(records)
    day = R.newest_day(snapshot)
    top = R.top_high_risk(C.risk_areas(records), day).collect()
    assert [(r["rank"], r["name"], r["value"]) for r in top] == [(1, "乙", 1), (2, "甲", 1)]
    shares = R.topk_share(R.top_high_risk(C.risk_areas(records), day)).collect()
    assert [r["share"] for r in shares] == [50.0, 50.0]


def test_recovery_rate(feed):
    records = C.accepted_records(C.decode_case_messages(feed))
    rates = {(r["datetime"], r["locationId"]): r for r in C.recovery_rate(
        C.province_snapshot(records)).collect()}
    assert rates[("2022-03-01", 100)]["recovery_rate"] == 0.0
    assert rates[("2022-03-02", 200)]["fatality_rate"] == 0.0


def test_dashboard_labels(feed):
    records = C.accepted_records(C.decode_case_messages(feed))
    trend = R.with_dashboard_labels(H.national_trend(H.explode_history(records)))
    assert trend.columns == ["dateId", "新增确诊", "累计确诊", "疑似病例", "累计治愈", "累计死亡"]


def test_counters_are_whole_numbers(spark):
    """Made-up counters: only an integer or a quoted one counts."""
    texts = ["12", '"12"', "12.0", "1.2e1", "12.5", '"12\\n"', "true", "null"]
    values = [(json.dumps({"dateTime": "2022-03-01", "provinceShortName": "A", "cityName": "x"})[:-1]
               + f', "curedCount": 3, "deadCount": {t}}}').encode() for t in texts]
    feed = spark.createDataFrame([(None, v, "t", 0, k, None) for k, v in enumerate(values)], ENVELOPE)
    got = C.decode_cases(feed).orderBy("offset").select("curedCount", "deadCount").collect()
    assert [tuple(r) for r in got] == [(3, n) for n in [12, 12, 0, 0, 0, 0, 0, 0]]
