from pyspark.sql import functions as F

from barforge.operators.ranking import positions


def test_positions_follow_sort_order_across_partitions(spark):
    df = spark.range(0, 2000, numPartitions=7).select(
        F.format_string("%06d", (F.col("id") * 7919) % 2000).alias("code"))
    ranked = positions(df, ["code"]).collect()
    by_code = sorted(ranked, key=lambda r: r["code"])
    assert [r["rank"] for r in by_code] == list(range(1, 2001))


def test_positions_of_empty_and_single_row_frames(spark):
    empty = spark.createDataFrame([], "code string")
    assert positions(empty, ["code"]).count() == 0
    one = spark.createDataFrame([("x",)], "code string")
    assert positions(one, ["code"]).first()["rank"] == 1


def test_positions_of_a_million_rows_without_shared_shuffles(spark):
    n = 1_000_003
    df = spark.range(0, n, numPartitions=9).select(
        F.format_string("%07d", (F.col("id") * 7919) % n).alias("code"), F.col("id").alias("extra"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = positions(df, ["code"])
        right = ranked.where(F.col("rank") == F.col("code").cast("int") + 1)
        assert ranked.count() == right.count() == n
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
