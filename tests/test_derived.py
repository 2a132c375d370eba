"""Derived case and supply queries against the plain-Python model."""

from datetime import date, datetime, timedelta, timezone

import pytest

from casegrid.plans import cases as plans
from casegrid.plans import supplies as supply_plans
from casegrid.schemas import FIVE_COUNTERS

from conftest import rows
import model


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def records(folder):
    return model.decode_cases(model.load(folder, "case_feed"))[0]


@pytest.fixture(scope="module")
def movements(folder):
    return model.decode_movements(model.load(folder, "supply_feed"))[0]


def yyyymmdd(text):
    try:
        d = datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None
    return d if d.strftime("%Y%m%d") == text else None


def test_regressions(spark, folder, records):
    snap = model.province_snapshot(records)
    per = {}
    for (day, loc), r in snap.items():
        per.setdefault(loc, []).append((day, r))
    want = []
    for loc, days in per.items():
        days.sort(key=lambda x: x[0].encode())
        for (pday, prev), (day, cur) in zip(days, days[1:]):
            for c in ("confirmedCount", "curedCount", "deadCount"):
                if cur[c] < prev[c]:
                    want.append((day, loc, c, pday, prev[c], cur[c]))
    assert rows(plans.cumulative_regressions(spark, folder)) == sorted(want, key=repr)


def test_increment_mismatch(spark, folder, records):
    hist = model.explode_history(records)
    per = {}
    for r in hist.values():
        if r["dateId"].isdigit():
            per.setdefault(r["locationId"], []).append(r)
    want = []
    for loc, rs in per.items():
        rs.sort(key=lambda r: int(r["dateId"]))
        for prev, cur in zip(rs, rs[1:]):
            expected = cur["confirmedCount"] - prev["confirmedCount"]
            if cur["confirmedIncr"] != expected:
                want.append((loc, cur["dateId"], prev["dateId"], cur["confirmedIncr"], expected))
    assert rows(plans.history_increment_mismatch(spark, folder)) == sorted(want, key=repr)


def test_rolling_and_growth(spark, folder, records):
    hist = model.explode_history(records)
    trend = model.sums(hist.values(), lambda r: r["dateId"], ["confirmedIncr"])
    days = {yyyymmdd(k): v[0] for k, v in trend.items() if yyyymmdd(k)}
    want = []
    for k in trend:
        d = yyyymmdd(k)
        if d:
            incr7 = sum(days.get(d - timedelta(days=i), 0) for i in range(7))
            want.append((k, incr7, incr7 / 7.0))
    assert rows(plans.rolling_new_cases(spark, folder)) == sorted(want, key=repr)
    valid = [(yyyymmdd(r["dateId"]), r) for r in hist.values() if yyyymmdd(r["dateId"])]
    end = max(d for d, _ in valid)
    window = [(d, r) for d, r in valid if end - timedelta(days=6) <= d <= end]
    per = {}
    for d, r in window:
        incr, best = per.get(r["locationId"], (0, None))
        best = (d, r["provinceShortName"]) if best is None or d > best[0] else best
        per[r["locationId"]] = (incr + r["confirmedIncr"], best)
    ranked = sorted(per.items(), key=lambda kv: (-kv[1][0], kv[1][1][1].encode(), kv[0]))[:10]
    want = [(i + 1, loc, v[1][1], v[0]) for i, (loc, v) in enumerate(ranked)]
    assert rows(plans.province_growth_ranking(spark, folder)) == sorted(want, key=repr)


def test_ratio_and_gap(spark, folder, records):
    snap = model.province_snapshot(records)
    cities = model.latest_cities(records)
    imported, covered = {}, {}
    for (day, parent, name), r in cities.items():
        covered.setdefault((day, parent), []).append(r["confirmedCount"])
        if "境外输入" in name:
            imported[(day, parent)] = imported.get((day, parent), 0) + r["confirmedCount"]
    ratio, gap = [], []
    for (day, loc), r in snap.items():
        imp = imported.get((day, loc), 0)
        ratio.append((day, loc, r["confirmedCount"], imp,
                      None if r["confirmedCount"] == 0 else imp / r["confirmedCount"]))
        cs = covered.get((day, loc), [])
        gap.append((day, loc, r["confirmedCount"], len(cs), sum(cs), r["confirmedCount"] - sum(cs)))
    assert rows(plans.imported_ratio(spark, folder)) == sorted(ratio, key=repr)
    assert rows(plans.city_sum_gap(spark, folder)) == sorted(gap, key=repr)


def test_trend_series_order(spark, folder, records):
    hist = model.explode_history(records)
    trend = model.sums(hist.values(), lambda r: r["dateId"],
                       ["confirmedIncr", "confirmedCount", "suspectedCount", "curedCount",
                        "deadCount"])
    keys = sorted(trend, key=lambda k: (int(k) if k.isdigit() else -1, k))
    got = plans.trend_series(spark, folder).collect()
    assert len(got) == 1
    assert got[0]["days"] == keys
    assert got[0]["confirmedCount"] == [trend[k][1] for k in keys]


def local_day(ts):
    return (ts.astimezone(timezone.utc) + timedelta(hours=8)).date()


def test_daily_flow_and_as_of(spark, folder, movements):
    flow = {}
    for m in movements:
        key = (local_day(m["ts"]), m["name"], m["from"])
        n, q = flow.get(key, (0, 0))
        flow[key] = (n + 1, q + m["num"])
    assert rows(supply_plans.daily_item_flow(spark, folder)) == sorted(
        [(*k, *v) for k, v in flow.items()], key=repr)
    cutoff = datetime(2022, 4, 15, tzinfo=timezone.utc)
    early = model.inventory([m for m in movements if m["ts"] <= cutoff])
    assert rows(supply_plans.inventory_as_of(spark, folder)) == sorted(
        [(k, *v) for k, v in early.items()], key=repr)
    balance = model.inventory(movements)
    negative = [(k, v[5], -v[5]) for k, v in balance.items() if v[5] < 0]
    assert rows(supply_plans.negative_stock_items(spark, folder)) == sorted(negative, key=repr)


def test_approximate_counts_within_bounds(spark, folder, records, movements):
    items = {}
    for m in movements:
        items.setdefault(local_day(m["ts"]), set()).add(m["name"])
    got = {r["day"]: r["items"] for r in supply_plans.approx_distinct_items_by_day(
        spark, folder).collect()}
    assert set(got) == set(items)
    for day, names in items.items():
        assert abs(got[day] - len(names)) <= 0.05 * len(names)
    pairs = {}
    for r in records:
        if r["kind"] == "city":
            pairs.setdefault(r["datetime"], set()).add((r["parentLocationId"], r["cityName"]))
    got = {r["datetime"]: r["cities"] for r in plans.approx_city_count_by_day(spark, folder).collect()}
    assert set(got) == set(pairs)
    for day, ps in pairs.items():
        assert abs(got[day] - len(ps)) <= 0.05 * len(ps)


def test_dashboard_lists_match_model(spark, folder, records):
    snap = model.province_snapshot(records)
    newest = max(k[0] for k in snap)
    day = [r for k, r in snap.items() if k[0] == newest]
    assert rows(plans.province_map(spark, folder)) == sorted(
        [(r["locationId"], r["provinceShortName"], r["confirmedCount"]) for r in day], key=repr)
    assert rows(plans.vaccination_sites(spark, folder)) == sorted(
        [(r["locationId"], r["provinceShortName"], r["vaccinationOrgCount"]) for r in day], key=repr)
    summary = model.sums(day, lambda r: r["datetime"], FIVE_COUNTERS)
    assert rows(plans.national_summary_on(spark, folder)) == [(newest, *summary[newest])]
    cities = model.latest_cities(records)
    imported = model.sums([r for r in cities.values() if "境外输入" in r["cityName"]],
                          lambda r: (r["datetime"], r["provinceShortName"], r["parentLocationId"]),
                          ["confirmedCount"])
    cands = [(k[1], v[0], k[2]) for k, v in imported.items() if k[0] == newest]
    top = sorted(cands, key=lambda c: (-c[1], c[0].encode(), c[2]))[:10]
    assert rows(plans.top_imported(spark, folder)) == sorted(
        [(i + 1, *c) for i, c in enumerate(top)], key=repr)
