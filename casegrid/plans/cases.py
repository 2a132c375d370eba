"""Case-topic queries over a folder of landed tables.

All read ``case_feed`` (and ``map_regions`` for the map joins). Records are
decoded once per query; newest-wins snapshots absorb landed copies, and
queries that count messages drop copies by message id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casegrid.operators import cases as C
from casegrid.operators import history as H
from casegrid.operators import messages as M
from casegrid.operators import outbreaks as B
from casegrid.operators import reports as R
from casegrid.operators import series as S
from casegrid.operators import sketches as K
from casegrid.operators import forecast as Fc
from casegrid.sources.tables import read_table


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_feed", spread=True)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable records, landed copies included (for newest-wins steps)."""
    return C.accepted_records(C.decode_case_messages(_feed(spark, tables_dir)))


def _snapshot(spark, tables_dir):
    return C.province_snapshot(_records(spark, tables_dir))


def _cities(spark, tables_dir):
    return C.latest_city_records(_records(spark, tables_dir))


def _history(spark, tables_dir):
    return H.explode_history(_records(spark, tables_dir))


def _imported(spark, tables_dir):
    return C.imported_by_province(_cities(spark, tables_dir))


def decode_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.decode_cases(_feed(spark, tables_dir))


def case_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.case_rejects(_feed(spark, tables_dir))


def topic_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.topic_replay(_feed(spark, tables_dir))


def late_case_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.late_messages(_feed(spark, tables_dir))


def explode_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir)


def latest_city_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cities(spark, tables_dir)


def province_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _snapshot(spark, tables_dir)


def national_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.national_summary(_snapshot(spark, tables_dir))


def national_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.national_trend(_history(spark, tables_dir))


def national_trend_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.national_trend_raw(C.decode_cases(_feed(spark, tables_dir)))


def imported_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _imported(spark, tables_dir)


def imported_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.imported_ranking(_imported(spark, tables_dir))


def province_totals_from_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.province_totals_from_cities(_cities(spark, tables_dir))


def city_drilldown(spark: SparkSession, tables_dir: str, province: str | None = None) -> DataFrame:
    records = _records(spark, tables_dir)
    chosen = province if province is not None else C.default_province(records)
    return C.city_drilldown(C.latest_city_records(records), chosen)


def risk_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.risk_areas(_records(spark, tables_dir))


def facility_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.facility_counts(_records(spark, tables_dir))


def imported_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.imported_rows(_cities(spark, tables_dir))


def history_increment_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.history_increment_mismatch(_history(spark, tables_dir))


def outbreak_waves(spark: SparkSession, tables_dir: str, min_new: int = 10, max_gap: int = 7) -> DataFrame:
    return B.outbreak_waves(_history(spark, tables_dir), min_new, max_gap)


def reproduction_number(spark: SparkSession, tables_dir: str, window: int = 7) -> DataFrame:
    return B.reproduction_number(_history(spark, tables_dir), window)


def province_record_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.province_record_versions(_records(spark, tables_dir))


def city_sum_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _records(spark, tables_dir)
    return C.city_sum_gap(C.province_snapshot(records), C.latest_city_records(records))


def cumulative_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.cumulative_regressions(_snapshot(spark, tables_dir))


def history_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.history_revisions(_records(spark, tables_dir))


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.reporting_gaps(_snapshot(spark, tables_dir))


def rolling_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.rolling_new_cases(H.national_trend(_history(spark, tables_dir)))


def province_growth_ranking(spark: SparkSession, tables_dir: str, day: str | None = None,
                            k: int = 10) -> DataFrame:
    return H.province_growth_ranking(_history(spark, tables_dir), day, k)


def unmatched_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.unmatched_regions(_snapshot(spark, tables_dir),
                               read_table(spark, tables_dir, "map_regions"))


def imported_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _records(spark, tables_dir)
    return C.imported_ratio(C.imported_by_province(C.latest_city_records(records)),
                            C.province_snapshot(records))


def filled_province_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.filled_province_series(_snapshot(spark, tables_dir))


def approx_city_count_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_city_count_by_day(C.city_records(_records(spark, tables_dir)))


def case_incr_forecast(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    return Fc.case_incr_forecast(_history(spark, tables_dir), horizon)


def increment_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fc.increment_anomalies(_history(spark, tables_dir))


def recovery_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.recovery_rate(_snapshot(spark, tables_dir))


# Dashboard requests. ``day`` defaults to the newest crawl day of the snapshot.

def _day(snapshot: DataFrame, day: str | None):
    return day if day is not None else R.newest_day(snapshot)


def national_summary_on(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    snapshot = _snapshot(spark, tables_dir)
    return R.national_summary_on(C.national_summary(snapshot), _day(snapshot, day))


def province_map(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    snapshot = _snapshot(spark, tables_dir)
    return R.province_map(snapshot, _day(snapshot, day))


def trend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.trend_series(H.national_trend(_history(spark, tables_dir)))


def top_imported(spark: SparkSession, tables_dir: str, day: str | None = None,
                 k: int = 10) -> DataFrame:
    records = _records(spark, tables_dir)
    imported = C.imported_by_province(C.latest_city_records(records))
    return R.top_imported(imported, _day(C.province_snapshot(records), day), k)


def top_high_risk(spark: SparkSession, tables_dir: str, day: str | None = None,
                  k: int = 3) -> DataFrame:
    records = _records(spark, tables_dir)
    return R.top_high_risk(C.risk_areas(records), _day(C.province_snapshot(records), day), k)


def top_mid_risk(spark: SparkSession, tables_dir: str, day: str | None = None,
                 k: int = 10) -> DataFrame:
    records = _records(spark, tables_dir)
    return R.top_mid_risk(C.risk_areas(records), _day(C.province_snapshot(records), day), k)


def top_test_sites(spark: SparkSession, tables_dir: str, day: str | None = None,
                   k: int = 5) -> DataFrame:
    records = _records(spark, tables_dir)
    return R.top_test_sites(C.facility_counts(records), _day(C.province_snapshot(records), day), k)


def vaccination_sites(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    records = _records(spark, tables_dir)
    return R.vaccination_sites(C.facility_counts(records), _day(C.province_snapshot(records), day))


def facility_comparison(spark: SparkSession, tables_dir: str, day: str | None = None,
                        k: int = 5) -> DataFrame:
    records = _records(spark, tables_dir)
    facilities = C.facility_counts(records)
    chosen = _day(C.province_snapshot(records), day)
    return R.facility_comparison(R.top_test_sites(facilities, chosen, k),
                                 R.vaccination_sites(facilities, chosen))


def region_values(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    snapshot = _snapshot(spark, tables_dir)
    return R.region_values(read_table(spark, tables_dir, "map_regions"),
                           R.province_map(snapshot, _day(snapshot, day)))


def imported_share(spark: SparkSession, tables_dir: str, day: str | None = None,
                   k: int = 10) -> DataFrame:
    return R.topk_share(top_imported(spark, tables_dir, day, k))


def high_risk_share(spark: SparkSession, tables_dir: str, day: str | None = None,
                    k: int = 3) -> DataFrame:
    return R.topk_share(top_high_risk(spark, tables_dir, day, k))


def mid_risk_share(spark: SparkSession, tables_dir: str, day: str | None = None,
                   k: int = 10) -> DataFrame:
    return R.topk_share(top_mid_risk(spark, tables_dir, day, k))


# Late messages stated as SQL (DuckDB dialect); tests compare the query with it.
LATE_CASE_MESSAGES_SQL = """
WITH messages AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM case_feed),
scanned AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM messages)
SELECT topic, "partition", "offset", "timestamp" AS ts,
       (epoch_us(before) - epoch_us("timestamp")) // 1000 AS behind_ms
FROM scanned WHERE before > "timestamp"
"""
