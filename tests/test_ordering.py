from pyspark.sql import functions as F

from casegrid.functions.ordering import global_rank, latest_by_key


def test_global_rank_across_partitions(spark):
    df = spark.range(2000).select(F.col("id"), (F.col("id") % 37).alias("score"))
    order = [F.col("score").desc(), F.col("id").asc()]
    ranked = global_rank(df, order, partitions=8).collect()
    got = sorted((r["rank"], r["score"], r["id"]) for r in ranked)
    want = sorted(((-(i % 37), i) for i in range(2000)))
    assert [r for r, _, _ in got] == list(range(1, 2001))
    assert [(-s, i) for _, s, i in got] == want


def test_latest_by_key_keeps_newest(spark):
    rows = [(1, "a", 1, 10), (1, "b", 3, 11), (1, "c", 2, 12), (2, "d", 5, 13), (2, "e", 5, 14)]
    df = spark.createDataFrame(rows, "k int, v string, ts int, off int")
    got = {r["k"]: r["v"] for r in latest_by_key(df, ["k"], ["ts", "off"]).collect()}
    assert got == {1: "b", 2: "e"}


def test_global_rank_with_columns_outside_the_order(spark):
    df = spark.range(60_000).select((F.col("id") * 7919 % 60_000).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
    ranked = global_rank(df, [F.col("k")], partitions=16)
    assert ranked.where("rank <> k + 1").count() == 0 and ranked.count() == 60_000
