"""Supply-topic and consumer-position queries over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casegrid.operators import cases as C
from casegrid.operators import forecast as Fc
from casegrid.operators import history as H
from casegrid.operators import lots as L
from casegrid.operators import messages as M
from casegrid.operators import offsets as O
from casegrid.operators import retries as T
from casegrid.operators import sketches as K
from casegrid.operators import supplies as P
from casegrid.sources.tables import read_table


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "supply_feed", spread=True)


def _movements(spark, tables_dir):
    return P.decode_movements(_feed(spark, tables_dir))


def _signed(spark, tables_dir):
    return P.signed_movements(_movements(spark, tables_dir))


def _stored(spark, tables_dir):
    return O.stored_offsets(read_table(spark, tables_dir, "offset_commits"))


def decode_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _movements(spark, tables_dir)


def movement_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.movement_rejects(_feed(spark, tables_dir))


def signed_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _signed(spark, tables_dir).drop("ts")


def inventory_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.inventory_balance(_signed(spark, tables_dir))


def top_stock(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    return P.top_stock(P.inventory_balance(_signed(spark, tables_dir)), k)


def negative_stock_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.negative_stock_items(P.inventory_balance(_signed(spark, tables_dir)))


def inventory_as_of(spark: SparkSession, tables_dir: str,
                    cutoff: str = "2022-04-15 00:00:00") -> DataFrame:
    return P.inventory_as_of(_feed(spark, tables_dir), cutoff)


def daily_item_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.daily_item_flow(_movements(spark, tables_dir))


def first_negative_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.first_negative_stock(_signed(spark, tables_dir))


def retried_movements(spark: SparkSession, tables_dir: str, window_seconds: float = 1.0) -> DataFrame:
    return T.retried_movements(_movements(spark, tables_dir), window_seconds)


def supply_lot_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.match_lots(_signed(spark, tables_dir))


def approx_distinct_items_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_distinct_items_by_day(_movements(spark, tables_dir))


def approx_movement_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_movement_quantiles(_movements(spark, tables_dir))


def heavy_hitter_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.heavy_hitter_items(_movements(spark, tables_dir))


def supply_demand_forecast(spark: SparkSession, tables_dir: str, horizon: int = 14) -> DataFrame:
    return Fc.supply_demand_forecast(_movements(spark, tables_dir), horizon)


def supply_days_of_cover(spark: SparkSession, tables_dir: str, days: int = 14) -> DataFrame:
    flow = P.daily_item_flow(_movements(spark, tables_dir))
    return P.days_of_cover(P.balance_from_flow(flow), flow, days)


def supply_use_after_cases(spark: SparkSession, tables_dir: str, max_lag: int = 14) -> DataFrame:
    feed = read_table(spark, tables_dir, "case_feed", spread=True)
    trend = H.national_trend(H.explode_history(C.accepted_records(C.decode_case_messages(feed))))
    return P.use_after_cases(trend, P.daily_item_flow(_movements(spark, tables_dir)), max_lag)


def offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.offset_ranges(_feed(spark, tables_dir))


def stored_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir)


def resume_from_offsets(spark: SparkSession, tables_dir: str,
                        group: str = "audit-export") -> DataFrame:
    return O.resume_from_offsets(_feed(spark, tables_dir), _stored(spark, tables_dir), group)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.consumer_lag(_stored(spark, tables_dir), O.offset_ranges(_feed(spark, tables_dir)))


def consumer_commit_gaps(spark: SparkSession, tables_dir: str, interval_seconds: int = 6 * 3600) -> DataFrame:
    return O.commit_gaps(read_table(spark, tables_dir, "offset_commits"), interval_seconds)


def feed_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    both = _feed(spark, tables_dir).unionByName(read_table(spark, tables_dir, "case_feed"))
    return M.feed_duplicates(both)


# The same answers stated as SQL (DuckDB dialect, tables registered as views under their
# names); tests compare the queries with them.

OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS next_offset,
       count(DISTINCT "offset") AS messages
FROM supply_feed GROUP BY topic, "partition"
"""

STORED_OFFSETS_SQL = """
SELECT topic, "partition", groupid, "offset", committed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", groupid
                               ORDER BY committed_at DESC, "offset" DESC) AS rn
  FROM offset_commits
  WHERE topic IS NOT NULL AND "partition" IS NOT NULL AND groupid IS NOT NULL
    AND "offset" IS NOT NULL)
WHERE rn = 1
"""

CONSUMER_LAG_SQL = f"""
WITH stored AS ({STORED_OFFSETS_SQL}), ranges AS ({OFFSET_RANGES_SQL})
SELECT s.topic, s."partition", s.groupid, s."offset" AS committed, r.next_offset,
       r.next_offset - s."offset" AS lag
FROM stored s JOIN ranges r ON s.topic = r.topic AND s."partition" = r."partition"
"""

CONSUMER_COMMIT_GAPS_SQL = """
WITH moments AS (SELECT DISTINCT topic, "partition", groupid, committed_at FROM offset_commits
                 WHERE committed_at IS NOT NULL),
pairs AS (SELECT *, lag(committed_at) OVER (PARTITION BY topic, "partition", groupid ORDER BY committed_at)
          AS gap_start FROM moments)
SELECT topic, "partition", groupid, gap_start, committed_at AS gap_end,
       (epoch_us(committed_at) - epoch_us(gap_start)) / 60000000 AS minutes
FROM pairs WHERE epoch_us(committed_at) - epoch_us(gap_start) > 21600000000
"""

FEED_DUPLICATES_SQL = """
WITH feed AS (SELECT * FROM case_feed UNION ALL SELECT * FROM supply_feed),
messages AS (SELECT topic, "partition", "offset", count(*) AS copies, any_value(value) AS value,
                    bool_or(value IS NULL) AS is_null
             FROM feed GROUP BY topic, "partition", "offset")
SELECT topic, sum(copies)::BIGINT AS rows, count(*) AS messages,
       (sum(copies) - count(*))::BIGINT AS landed_copies,
       (count(DISTINCT value) + max(CASE WHEN is_null THEN 1 ELSE 0 END))::BIGINT AS distinct_values,
       (count(*) - count(DISTINCT value) - max(CASE WHEN is_null THEN 1 ELSE 0 END))::BIGINT
         AS repeated_values
FROM messages GROUP BY topic
"""

RESUME_FROM_OFFSETS_SQL = f"""
WITH stored AS ({STORED_OFFSETS_SQL}),
positions AS (SELECT topic, "partition", "offset" AS stored FROM stored WHERE groupid = 'audit-export'),
messages AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts FROM supply_feed)
SELECT m.topic, m."partition", m."offset", m.ts
FROM messages m LEFT JOIN positions p ON m.topic = p.topic AND m."partition" = p."partition"
WHERE p.stored IS NULL OR m."offset" >= p.stored
"""
