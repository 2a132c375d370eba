"""A brute-force model of the queries in plain Python, for checking the Spark plans.

It reads the same Parquet tables with pyarrow and follows the written
rules row by row with the ``json`` module: slow, obvious, independent.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq

INT_TEXT = re.compile(r"-?[0-9]+")
KINDS = {"采购": ("purchase", 1), "下拨": ("allocation", 1), "捐赠": ("donation", 1),
         "消耗": ("consumption", -1), "需求": ("demand", -1)}
FIVE = ["currentConfirmedCount", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]
AREA = ["highDangerCount", "midDangerCount", "detectOrgCount", "vaccinationOrgCount"]
HIST = ["confirmedCount", "confirmedIncr", "currentConfirmedCount", "currentConfirmedIncr",
        "suspectedCount", "suspectedCountIncr", "curedCount", "curedIncr", "deadCount", "deadIncr"]


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def distinct_messages(feed):
    seen = {}
    for row in feed:
        seen.setdefault((row["topic"], row["partition"], row["offset"]), row)
    return list(seen.values())


def as_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**63 <= v < 2**63 else None
    if isinstance(v, str) and INT_TEXT.fullmatch(v):
        n = int(v)
        return n if -2**63 <= n < 2**63 else None
    return None


def count(v):
    n = as_int(v)
    return 0 if n is None else n


def parse_object(raw):
    if raw is None:
        return None
    try:
        obj = json.loads(raw.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def decode_case(row):
    """(record, reason): one is None."""
    obj = parse_object(row["value"])
    if obj is None:
        return None, "bad_json"
    if not isinstance(obj.get("dateTime"), str):
        return None, "missing_day"
    if not isinstance(obj.get("provinceShortName"), str):
        return None, "missing_name"
    province = obj.get("statisticsData") is not None
    if not province and not isinstance(obj.get("cityName"), str):
        return None, "missing_name"
    sd = obj.get("statisticsData")
    rec = {"topic": row["topic"], "partition": row["partition"], "offset": row["offset"],
           "ts": row["timestamp"], "kind": "province" if province else "city",
           "datetime": obj["dateTime"],
           "provinceName": obj.get("provinceName") if isinstance(obj.get("provinceName"), str) else None,
           "provinceShortName": obj["provinceShortName"],
           "cityName": obj.get("cityName") if isinstance(obj.get("cityName"), str) else None,
           "statisticsData": sd if isinstance(sd, str) or sd is None else json.dumps(sd)}
    for c in ["locationId", "parentLocationId"] + FIVE + AREA:
        rec[c] = count(obj.get(c))
    return rec, None


def decode_cases(feed):
    out, rejects = [], []
    for row in distinct_messages(feed):
        rec, reason = decode_case(row)
        if rec is None:
            rejects.append((row["topic"], row["partition"], row["offset"], reason))
        else:
            out.append(rec)
    return out, rejects


def arrival(rec):
    return (rec["ts"], rec["topic"], rec["partition"], rec["offset"])


def province_snapshot(records):
    best = {}
    for r in records:
        if r["kind"] != "province":
            continue
        key = (r["datetime"], r["locationId"])
        if key not in best or arrival(r) > arrival(best[key]):
            best[key] = r
    return best


def latest_cities(records):
    best = {}
    for r in records:
        if r["kind"] != "city":
            continue
        key = (r["datetime"], r["parentLocationId"], r["cityName"])
        if key not in best or arrival(r) > arrival(best[key]):
            best[key] = r
    return best


def history_elements(records):
    for r in records:
        if r["kind"] != "province":
            continue
        try:
            arr = json.loads(r["statisticsData"])
        except (TypeError, ValueError):
            continue
        if not isinstance(arr, list):
            continue
        for pos, el in enumerate(arr):
            if not isinstance(el, dict) or el.get("dateId") is None:
                continue
            d = el["dateId"]
            date_id = d if isinstance(d, str) else json.dumps(d)
            row = {"locationId": r["locationId"], "dateId": date_id,
                   "provinceShortName": r["provinceShortName"]}
            for c in HIST:
                row[c] = count(el.get(c))
            order = (r["datetime"], r["ts"], r["topic"], r["partition"], r["offset"], pos)
            yield row, order


def explode_history(records):
    best = {}
    for row, order in history_elements(records):
        key = (row["locationId"], row["dateId"])
        if key not in best or order > best[key][1]:
            best[key] = (row, order)
    return {k: v[0] for k, v in best.items()}


def sums(rows, key, cols):
    out = defaultdict(lambda: [0] * len(cols))
    for r in rows:
        acc = out[key(r)]
        for i, c in enumerate(cols):
            acc[i] += r[c]
    return {k: tuple(v) for k, v in out.items()}


def decode_movement(row):
    obj = parse_object(row["value"])
    if obj is None:
        return None, "bad_json"
    name, num = obj.get("name"), as_int(obj.get("num"))
    if not isinstance(name, str) or num is None:
        return None, "missing_field"
    kind = obj.get("from")
    if not isinstance(kind, str) or kind not in KINDS:
        return None, "unknown_kind"
    return {"topic": row["topic"], "partition": row["partition"], "offset": row["offset"],
            "ts": row["timestamp"], "name": name, "from": kind, "num": num}, None


def decode_movements(feed):
    out, rejects = [], []
    for row in distinct_messages(feed):
        rec, reason = decode_movement(row)
        if rec is None:
            rejects.append((row["topic"], row["partition"], row["offset"], reason))
        else:
            out.append(rec)
    return out, rejects


def signed(m):
    column, sign = KINDS[m["from"]]
    ledger = {c: 0 for c in ["purchase", "allocation", "donation", "consumption", "demand"]}
    ledger[column] = sign * m["num"]
    ledger["stock"] = sign * m["num"]
    return ledger


def inventory(movements):
    out = defaultdict(lambda: [0] * 6)
    cols = ["purchase", "allocation", "donation", "consumption", "demand", "stock"]
    for m in movements:
        s = signed(m)
        acc = out[m["name"]]
        for i, c in enumerate(cols):
            acc[i] += s[c]
    return {k: tuple(v) for k, v in out.items()}


def first_negative(movements):
    per = defaultdict(list)
    for m in movements:
        per[m["name"]].append(m)
    out = {}
    for name, ms in per.items():
        ms.sort(key=lambda m: (m["ts"], m["topic"], m["partition"], m["offset"]))
        run = 0
        for m in ms:
            run += signed(m)["stock"]
            if run < 0:
                out[name] = (m["ts"], m["topic"], m["partition"], m["offset"], run)
                break
    return out


def late_messages(feed):
    per = defaultdict(list)
    for row in distinct_messages(feed):
        per[(row["topic"], row["partition"])].append(row)
    out = {}
    for key, rs in per.items():
        rs.sort(key=lambda r: r["offset"])
        best = None
        for r in rs:
            if best is not None and r["timestamp"] < best:
                behind = (best - r["timestamp"]) // timedelta(milliseconds=1)
                out[(r["topic"], r["partition"], r["offset"])] = behind
            best = r["timestamp"] if best is None or r["timestamp"] > best else best
    return out


SCRIPT = re.compile(r"<script\b[^>]*?\sid\s*=\s*(?:\"getAreaStat\"|'getAreaStat'|getAreaStat(?=[\s/>]))"
                    r"[^>]*>", re.I)


def extract_payload(pages):
    out = {}
    for p in pages:
        if p["status"] != 200 or p["body"] is None:
            continue
        m = SCRIPT.search(p["body"])
        if not m:
            continue
        rest = p["body"][m.end():]
        end = rest.lower().find("</script")
        script = rest if end < 0 else rest[:end]
        payload = ""
        for line in script.split("\n"):
            if "[" in line:
                seg = line[line.index("["):]
                payload = seg[:seg.rindex("]") + 1] if "]" in seg else ""
                break
        try:
            arr = json.loads(payload)
            n = len(arr) if isinstance(arr, list) and all(isinstance(e, dict) for e in arr) else None
        except ValueError:
            n = None
        day = (p["fetched_at"] + timedelta(hours=8)).strftime("%Y-%m-%d")
        out[p["fetch_id"]] = (day, payload, n)
    return out


def _crawl_day(ts):
    return (ts + timedelta(hours=8)).strftime("%Y-%m-%d")


def crawl(pages):
    """(records, rejects) of the crawl job, following the written rules."""
    payloads = extract_payload(pages)
    docs = defaultdict(list)
    for p in pages:
        if p["url"].endswith("/board/overview") or p["status"] != 200 or p["body"] is None:
            continue
        try:
            body = json.loads(p["body"])
        except ValueError:
            continue
        if isinstance(body, dict) and isinstance(body.get("data"), list):
            docs[(p["url"], _crawl_day(p["fetched_at"]))].append(
                (p["fetched_at"], p["fetch_id"], body["data"]))
    counters = FIVE + AREA
    records, rejects = [], set()
    for p in pages:
        if not p["url"].endswith("/board/overview"):
            continue
        if p["status"] != 200:
            rejects.add((p["fetch_id"], None, "http_status"))
            continue
        found = payloads.get(p["fetch_id"])
        if found is None or found[2] is None:
            rejects.add((p["fetch_id"], None, "no_payload"))
            continue
        day = _crawl_day(p["fetched_at"])
        for prov in json.loads(found[1]):
            def s(o, k):
                return o.get(k) if isinstance(o.get(k), str) else None
            loc = as_int(prov.get("locationId"))
            url = prov.get("statisticsData")
            url = url if isinstance(url, str) or url is None else json.dumps(url)
            history = [d for d in docs.get((url, day), []) if d[0] >= p["fetched_at"]]
            base = {"fetch_id": p["fetch_id"], "datetime": day,
                    "provinceName": s(prov, "provinceName"),
                    "provinceShortName": s(prov, "provinceShortName")}
            if history:
                data = min(history, key=lambda d: (d[0], d[1]))[2]
                records.append({**base, "kind": "province", "cityName": None, "locationId": loc,
                                "parentLocationId": None,
                                **{c: count(prov.get(c)) for c in counters},
                                "history_days": len(data)})
            else:
                rejects.add((p["fetch_id"], loc, "no_history"))
            cities = prov.get("cities")
            for c in cities if isinstance(cities, list) else []:
                if not isinstance(c, dict):
                    continue
                records.append({**base, "kind": "city", "cityName": s(c, "cityName"),
                                "locationId": as_int(c.get("locationId")), "parentLocationId": loc,
                                **{k: count(c.get(k)) for k in counters}, "history_days": None})
    return records, rejects
