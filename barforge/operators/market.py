"""Daily market overview: breadth, traded value and an equal-weighted index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions import exchange_of
from barforge.operators.windows import series

ALL_EXCHANGES = "ALL"
BASE_LEVEL = 1000.0


def market_overview(bars: DataFrame) -> DataFrame:
    """One row per date and exchange of cleaned bars, and one per date over all exchanges.

    A symbol's return refers to its previous bar, whatever the gap. Symbols are first summed
    per date and exchange; only those few rows are added up to the whole market and chained
    to the index.
    """
    close, previous = F.col("close"), F.col("previous")
    moves = {"rising": close > previous, "falling": close < previous, "unchanged": close == previous}
    priced = bars.select("code", "date", "close", "volume", "amount", F.lag("close").over(series()).alias("previous"))
    daily = priced.groupBy("date", exchange_of("code").alias("exchange")).agg(
        F.count(F.lit(1)).alias("symbols"), F.count_if(F.col("volume") == 0).alias("halted"),
        *[F.count_if(moved).alias(name) for name, moved in moves.items()],
        F.sum("amount").alias("amount"), F.sum(close / previous - 1).alias("returns"))
    counts = ("symbols", "halted", *moves)
    total = (daily.withColumn("exchange", F.explode(F.array("exchange", F.lit(ALL_EXCHANGES))))
             .groupBy("date", "exchange").agg(*[F.sum(c).alias(c) for c in (*counts, "amount", "returns")]))
    moved = F.col("rising") + F.col("falling") + F.col("unchanged")
    total = total.withColumn("mean_return", F.try_divide("returns", moved))
    so_far = Window.partitionBy("exchange").orderBy("date")
    growth = F.coalesce(F.product(1 + F.col("mean_return")).over(so_far), F.lit(1.0))
    return total.withColumn("index_level", BASE_LEVEL * growth).select(
        "date", "exchange", *counts, "amount", "mean_return", "index_level")
