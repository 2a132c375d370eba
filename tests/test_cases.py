import io
from contextlib import redirect_stdout
from decimal import ROUND_HALF_UP, Decimal

import pytest

from casegrid.operators import messages as M
from casegrid.plans import cases as plans
from casegrid.schemas import FIVE_COUNTERS
from casegrid.sources.tables import read_table

from conftest import rows
import model


def naive(ts):
    return ts.replace(tzinfo=None)


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def decoded_model(folder):
    return model.decode_cases(model.load(folder, "case_feed"))


def test_decode_cases_matches_model(spark, folder, decoded_model):
    records, rejects = decoded_model
    got = plans.decode_cases(spark, folder)
    want = [(r["topic"], r["partition"], r["offset"], naive(r["ts"]), r["kind"], r["datetime"],
             r["provinceName"], r["provinceShortName"], r["cityName"], r["locationId"],
             r["parentLocationId"], *[r[c] for c in FIVE_COUNTERS],
             r["highDangerCount"], r["midDangerCount"], r["detectOrgCount"],
             r["vaccinationOrgCount"], r["statisticsData"]) for r in records]
    assert rows(got) == sorted(want, key=repr)


def test_rejects_partition_the_messages(spark, folder, decoded_model):
    _, rejects = decoded_model
    assert rows(plans.case_rejects(spark, folder)) == sorted(rejects, key=repr)
    feed = read_table(spark, folder, "case_feed")
    total = M.distinct_messages(feed).count()
    assert plans.decode_cases(spark, folder).count() + len(rejects) == total


def test_snapshot_and_summary(spark, folder, decoded_model):
    records, _ = decoded_model
    snap = model.province_snapshot(records)
    want = [(k[0], k[1], r["provinceShortName"], *[r[c] for c in FIVE_COUNTERS])
            for k, r in snap.items()]
    assert rows(plans.province_snapshot(spark, folder)) == sorted(want, key=repr)
    totals = model.sums(snap.values(), lambda r: r["datetime"], FIVE_COUNTERS)
    assert rows(plans.national_summary(spark, folder)) == sorted(
        [(k, *v) for k, v in totals.items()], key=repr)


def test_latest_cities_and_imported(spark, folder, decoded_model):
    records, _ = decoded_model
    cities = model.latest_cities(records)
    want = [(*k, r["provinceShortName"], r["locationId"], *[r[c] for c in FIVE_COUNTERS])
            for k, r in cities.items()]
    assert rows(plans.latest_city_records(spark, folder)) == sorted(want, key=repr)
    marked = [r for r in cities.values() if "境外输入" in r["cityName"]]
    imported = model.sums(marked, lambda r: (r["datetime"], r["provinceShortName"],
                                             r["parentLocationId"]), ["confirmedCount"])
    assert rows(plans.imported_by_province(spark, folder)) == sorted(
        [(*k, *v) for k, v in imported.items()], key=repr)


def test_history_and_trends(spark, folder, decoded_model):
    records, _ = decoded_model
    hist = model.explode_history(records)
    want = [(r["locationId"], r["dateId"], r["provinceShortName"], *[r[c] for c in model.HIST])
            for r in hist.values()]
    assert rows(plans.explode_history(spark, folder)) == sorted(want, key=repr)
    trend_cols = ["confirmedIncr", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]
    trend = model.sums(hist.values(), lambda r: r["dateId"], trend_cols)
    assert rows(plans.national_trend(spark, folder)) == sorted(
        [(k, *v) for k, v in trend.items()], key=repr)
    raw = model.sums((row for row, _ in model.history_elements(records)),
                     lambda r: r["dateId"], trend_cols)
    assert rows(plans.national_trend_raw(spark, folder)) == sorted(
        [(k, *v) for k, v in raw.items()], key=repr)


def test_default_drilldown_province(spark, folder, decoded_model):
    records, _ = decoded_model
    provinces = [r for r in records if r["kind"] == "province"]
    chosen = min((r["locationId"], r["provinceShortName"]) for r in provinces)[1]
    got = plans.city_drilldown(spark, folder)
    assert {r["provinceShortName"] for r in got.collect()} == {chosen}
    cities = model.latest_cities(records)
    assert got.count() == sum(1 for r in cities.values() if r["provinceShortName"] == chosen)


def test_late_messages_matches_model(spark, folder):
    late = model.late_messages(model.load(folder, "case_feed"))
    got = {(r["topic"], r["partition"], r["offset"]): r["behind_ms"]
           for r in plans.late_case_messages(spark, folder).collect()}
    assert got == late


def test_blocked_scan_equals_one_block(spark, folder):
    feed = read_table(spark, folder, "case_feed")
    fine = rows(M.late_messages(feed, block_size=7))
    coarse = rows(M.late_messages(feed, block_size=10**12))
    assert fine == coarse


def test_imported_ranking_positions(spark, small_dir):
    ranked = plans.imported_ranking(spark, small_dir).orderBy("position").collect()
    assert [r["position"] for r in ranked] == list(range(1, len(ranked) + 1))
    keys = [(-r["confirmedCount"], r["provinceShortName"].encode(), r["datetime"],
             r["parentLocationId"]) for r in ranked]
    assert keys == sorted(keys)


def test_dashboard_top_k_default_day(spark, small_dir):
    snapshot = plans.province_snapshot(spark, small_dir)
    newest = max(r["datetime"] for r in snapshot.collect())
    top = plans.top_high_risk(spark, small_dir).orderBy("rank").collect()
    risk = [r for r in plans.risk_areas(spark, small_dir).collect() if r["datetime"] == newest]
    want = sorted(risk, key=lambda r: (-r["highDangerCount"], r["provinceShortName"].encode(),
                                       r["locationId"]))[:3]
    assert [(t["name"], t["value"]) for t in top] == [
        (r["provinceShortName"], r["highDangerCount"]) for r in want]
    shares = plans.high_risk_share(spark, small_dir).collect()
    total = sum(r["value"] for r in shares)
    for r in shares:
        want = None if total == 0 else float(
            Decimal(repr(100.0 * r["value"] / total)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        assert r["share"] == want


def physical_plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_case_plans_stay_in_the_jvm(spark, small_dir):
    for query in (plans.national_summary, plans.explode_history, plans.top_imported):
        plan = physical_plan(query(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = physical_plan(plans.province_snapshot(spark, small_dir))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp" in plan
    assert "key:binary" not in plan


def test_day_filter_of_missing_day_is_empty(spark, small_dir):
    assert plans.national_summary_on(spark, small_dir, day="1999-01-01").count() == 0
    assert plans.top_imported(spark, small_dir, day="1999-01-01").count() == 0


def test_map_joins_match_model(spark, folder, decoded_model):
    records, _ = decoded_model
    snap = model.province_snapshot(records)
    newest = max(k[0] for k in snap)
    regions = model.load(folder, "map_regions")
    values = [(r["provinceShortName"], r["confirmedCount"]) for k, r in snap.items() if k[0] == newest]
    want = []
    for region in regions:
        matched = [v for n, v in values if n == region["region_name"]]
        want.append((region["region_name"], sum(matched) if matched else None, len(matched)))
    assert rows(plans.region_values(spark, folder)) == sorted(want, key=repr)
    names = {r["provinceShortName"] for r in snap.values()}
    labels = {r["region_name"] for r in regions}
    unmatched = [(n, "feed_only") for n in names - labels] + [(n, "map_only") for n in labels - names]
    assert rows(plans.unmatched_regions(spark, folder)) == sorted(unmatched, key=repr)


def test_facility_comparison_matches_model(spark, folder, decoded_model):
    records, _ = decoded_model
    snap = model.province_snapshot(records)
    newest = max(k[0] for k in snap)
    day = [r for k, r in snap.items() if k[0] == newest]
    top = sorted(day, key=lambda r: (-r["detectOrgCount"], r["provinceShortName"].encode(),
                                     r["locationId"]))[:5]
    want = []
    for rank, r in enumerate(top, 1):
        same = [v for v in day if v["provinceShortName"] == r["provinceShortName"]]
        pick = next((v for v in same if v["locationId"] == r["locationId"]), same[0] if same else None)
        want.append((rank, r["provinceShortName"], r["detectOrgCount"],
                     pick["vaccinationOrgCount"] if pick else None))
    assert rows(plans.facility_comparison(spark, folder)) == sorted(want, key=repr)


def test_gaps_and_filled_series_match_model(spark, folder, decoded_model):
    from datetime import date, timedelta
    records, _ = decoded_model
    snap = model.province_snapshot(records)
    per = {}
    for (day, loc), r in snap.items():
        try:
            d = date.fromisoformat(day)
        except ValueError:
            continue
        if d.strftime("%Y-%m-%d") == day:
            per.setdefault(loc, {})[d] = r
    last = max(d for days in per.values() for d in days)
    gaps, filled = [], []
    for loc, days in per.items():
        first, final = min(days), max(days)
        d, current = first, None
        while d <= last:
            if d in days:
                current = days[d]
            elif first < d < final:
                gaps.append((loc, d.strftime("%Y-%m-%d")))
            filled.append((d.strftime("%Y-%m-%d"), loc, current["provinceShortName"],
                           *[current[c] for c in FIVE_COUNTERS], d in days))
            d += timedelta(days=1)
    assert rows(plans.reporting_gaps(spark, folder)) == sorted(gaps, key=repr)
    assert rows(plans.filled_province_series(spark, folder)) == sorted(filled, key=repr)
