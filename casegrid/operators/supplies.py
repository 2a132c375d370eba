"""Supply movements: decoding, quarantine, the signed ledger and inventories.

A movement is a delta, so balances are plain sums over accepted distinct
messages; sums are order-free, which lets partial aggregation absorb a hot
item before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casegrid.functions import json as J
from casegrid.functions.time import MICROS_PER_HOUR, local_date, parse_day
from casegrid.operators.messages import MESSAGE_ID, distinct_messages
from casegrid.schemas import LEDGER_COLUMNS, MOVEMENT_KINDS

KINDS = [kind for kind, _, _ in MOVEMENT_KINDS]
MOVEMENT_ORDER = ["ts", "topic", "partition", "offset"]


def decode_movement_messages(feed: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every landed row decoded, with ``reason`` null for an accepted movement, and the columns ``carry`` beside it."""
    text = F.col("value").cast("string")
    parsed = J.accept_repeated_names(feed).select(
        *MESSAGE_ID, F.col("timestamp").alias("ts"), *carry,
        F.when(F.is_valid_utf8(text), J.parse_object(text)).alias("_obj"))
    obj = F.col("_obj")
    members = parsed.select(*MESSAGE_ID, "ts", *carry, "_obj",
                            J.member(obj, "name").alias("_name"),
                            J.member(obj, "from").alias("_from"),
                            J.member(obj, "num").alias("_num"))
    name = J.as_string(F.col("_name"))
    kind = J.as_string(F.col("_from"))
    num = J.as_integer(F.col("_num"))
    reason = (F.when(obj.isNull(), F.lit("bad_json"))
              .when(name.isNull() | num.isNull(), F.lit("missing_field"))
              .when(~F.coalesce(kind.isin(KINDS), F.lit(False)), F.lit("unknown_kind")))
    return J.computed_once(members, [*[F.col(c) for c in MESSAGE_ID], F.col("ts"),
                                     name.alias("name"), kind.alias("from"),
                                     num.alias("num"), reason.alias("reason"), *[F.col(c) for c in carry]])


def decode_movements(feed: DataFrame) -> DataFrame:
    """Distinct accepted movements: item, kind and integer quantity."""
    decoded = decode_movement_messages(feed)
    return distinct_messages(
        decoded.where(F.col("reason").isNull())
        .select(*MESSAGE_ID, "ts", "name", "from", "num"))


def movement_rejects(feed: DataFrame) -> DataFrame:
    """Distinct messages that cannot be applied, each with its first failing reason."""
    return distinct_messages(
        decode_movement_messages(feed).where(F.col("reason").isNotNull())
        .select(*MESSAGE_ID, "reason"))


def signed_movements(movements: DataFrame) -> DataFrame:
    """Each movement's signed quantity in its kind's ledger column and in ``stock``."""
    num = F.col("num").cast("bigint")
    zero = F.lit(0).cast("bigint")
    ledger = [F.when(F.col("from") == kind, num * F.lit(sign)).otherwise(zero).alias(column)
              for kind, column, sign in MOVEMENT_KINDS]
    stock = F.lit(0).cast("bigint")
    for kind, _, sign in MOVEMENT_KINDS:
        stock = F.when(F.col("from") == kind, num * F.lit(sign)).otherwise(stock)
    extra = [c for c in ("ts",) if c in movements.columns]
    return movements.select(*MESSAGE_ID, *extra, "name", *ledger, stock.alias("stock"))


def inventory_balance(signed: DataFrame) -> DataFrame:
    """Per item: sums of the five ledger columns and of stock."""
    return signed.groupBy("name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in LEDGER_COLUMNS])


def inventory_as_of(feed: DataFrame, cutoff: str = "2022-04-15 00:00:00") -> DataFrame:
    """The inventory over the messages of ``feed`` stamped at or before ``cutoff`` (UTC).

    The limit applies to the raw messages, so the scan skips later ones and none is decoded.
    """
    limit = F.to_timestamp(F.lit(cutoff.replace(" ", "T") + "Z"))
    return inventory_balance(signed_movements(decode_movements(feed.where(F.col("timestamp") <= limit))))


def top_stock(balance: DataFrame, k: int = 4) -> DataFrame:
    """The k items with most stock, with all ledger columns and a 1-based rank."""
    order = [F.col("stock").desc(), F.col("name").asc()]
    top = balance.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "name", *LEDGER_COLUMNS)


def negative_stock_items(balance: DataFrame) -> DataFrame:
    """Items whose stock is below zero, with the shortfall."""
    return (balance.where(F.col("stock") < 0)
            .select("name", "stock", (-F.col("stock")).cast("bigint").alias("shortfall")))


def daily_item_flow(movements: DataFrame, utc_offset_hours: int = 8) -> DataFrame:
    """Per local day, item and kind: number of movements and unsigned quantity."""
    return (movements.groupBy(local_date(F.col("ts"), utc_offset_hours).alias("day"),
                              "name", "from")
            .agg(F.count(F.lit(1)).cast("bigint").alias("movements"),
                 F.sum("num").cast("bigint").alias("quantity")))


def first_negative_stock(signed: DataFrame) -> DataFrame:
    """Per item, the first movement after which its running stock is below zero.

    Movements are grouped in hour blocks of ``ts`` (the leading order
    column). A small per-block aggregate gives each block's carry (stock
    before it) and the sum of its negative movements. The first crossing
    can only lie in a block whose carry is not negative and whose carry
    plus negative sum is: only those blocks are sorted and scanned, each
    by its own task, so a very large item is neither sorted whole nor
    held in one task.
    """
    block = F.floor(F.unix_micros("ts") / F.lit(MICROS_PER_HOUR))
    moves = signed.select(*MOVEMENT_ORDER, "name", "stock").withColumn("_block", block)
    blocks = (moves.groupBy("name", "_block")
              .agg(F.sum("stock").alias("_sum"),
                   F.sum(F.when(F.col("stock") < 0, F.col("stock")).otherwise(0)).alias("_neg")))
    before = Window.partitionBy("name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    candidates = (blocks.withColumn("_carry", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
                  .where((F.col("_carry") >= 0) & (F.col("_carry") + F.col("_neg") < 0))
                  .select("name", "_block", "_carry"))
    inside = (Window.partitionBy("name", "_block").orderBy(*MOVEMENT_ORDER)
              .rowsBetween(Window.unboundedPreceding, 0))
    running = (moves.join(candidates, ["name", "_block"])
               .withColumn("running_stock", F.col("_carry") + F.sum("stock").over(inside)))
    order = F.struct(*[F.col(c) for c in MOVEMENT_ORDER])
    first = (running.where(F.col("running_stock") < 0)
             .groupBy("name")
             .agg(F.min_by(F.struct(*MOVEMENT_ORDER, "running_stock"), order).alias("_f")))
    return first.select("name", "_f.ts", "_f.topic", "_f.partition", "_f.offset",
                        F.col("_f.running_stock").cast("bigint").alias("running_stock"))


def balance_from_flow(flow: DataFrame) -> DataFrame:
    """``inventory_balance`` rebuilt from the daily flow (its per-kind quantities, signed)."""
    ledger = [F.sum(F.when(F.col("from") == kind, F.col("quantity") * F.lit(sign))
                    .otherwise(F.lit(0))).cast("bigint").alias(column)
              for kind, column, sign in MOVEMENT_KINDS]
    signed = F.lit(0)
    for kind, _, sign in MOVEMENT_KINDS:
        signed = F.when(F.col("from") == kind, F.col("quantity") * F.lit(sign)).otherwise(signed)
    return flow.groupBy("name").agg(*ledger, F.sum(signed).cast("bigint").alias("stock"))


def days_of_cover(balance: DataFrame, flow: DataFrame, days: int = 14) -> DataFrame:
    """How many days each item's stock lasts at its recent rate of consumption plus demand.

    The rate is the unsigned consumption (消耗) and demand (需求) quantity over
    the last ``days`` calendar days of the whole flow table, divided by
    ``days``. days_of_cover is stock / rate: null when the rate is 0, and 0
    when stock is not positive.
    """
    last = flow.agg(F.max("day")).scalar()
    recent = (flow.where((F.col("from").isin("消耗", "需求"))
                         & (F.col("day") > F.date_sub(last, days)))
              .groupBy("name").agg((F.sum("quantity") / F.lit(float(days))).alias("daily_use")))
    joined = balance.select("name", "stock").join(recent, "name", "left")
    rate = F.coalesce(F.col("daily_use"), F.lit(0.0))
    cover = (F.when(F.col("stock") <= 0, F.lit(0.0))
             .when(rate > 0, F.col("stock") / rate))
    return joined.select("name", "stock", rate.alias("daily_use"), cover.alias("days_of_cover"))


def use_after_cases(trend: DataFrame, flow: DataFrame, max_lag: int = 14) -> DataFrame:
    """Correlation of daily new cases with the supplies used or asked for some days later.

    One row per lag from 0 to ``max_lag`` days. Days that lack either value are left out; the
    correlation is null for fewer than two days or when one side never changes.
    """
    taken = [kind for kind, _, sign in MOVEMENT_KINDS if sign < 0]
    lags = flow.sparkSession.range(max_lag + 1).select(F.col("id").cast("int").alias("lag_days"))
    cases = (trend.select(parse_day(F.col("dateId"), "yyyyMMdd").alias("_day"), F.col("confirmedIncr").alias("_new"))
             .where(F.col("_day").isNotNull())
             .select("_new", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_days"), "_day")
             .withColumn("day", F.date_add("_day", F.col("lag_days"))))
    use = flow.where(F.col("from").isin(taken)).groupBy("day").agg(F.sum("quantity").alias("_use"))
    changes = (F.min("_new") < F.max("_new")) & (F.min("_use") < F.max("_use"))
    found = (cases.join(use, "day").groupBy("lag_days")
             .agg(F.count(F.lit(1)).alias("days"),
                  F.when(changes, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("_new", "_use")))).alias("correlation")))
    return (lags.join(found, "lag_days", "left")
            .select("lag_days", F.coalesce("days", F.lit(0).cast("bigint")).alias("days"), "correlation"))
