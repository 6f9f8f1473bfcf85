"""Daily bars rolled up to weekly and monthly bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.schema import BAR_COLUMNS

# Frequency names and the calendar unit of their periods; weeks begin on Monday.
PERIODS = {"1w": "week", "1mo": "month"}


def period_bars(bars: DataFrame) -> DataFrame:
    """One bar per code, frequency and period of cleaned daily bars, dated by the period's last bar.

    The changes refer to the close of the code's previous bar of the same frequency. All steps
    keep the bars' partitioning by code, so nothing is shuffled again.
    """
    periods = F.array(*[F.struct(F.lit(name).alias("frequency"), F.date_trunc(unit, "date").alias("period"))
                        for name, unit in PERIODS.items()])
    rolled = (bars.withColumn("_p", F.explode(periods)).groupBy("code", "_p.frequency", "_p.period").agg(
        F.max("date").alias("last"), F.min_by("open", "date").alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", "date").alias("close"),
        *[F.sum(c).alias(c) for c in ("volume", "amount", "turnover")]).withColumnRenamed("last", "date"))
    previous = F.lag("close").over(Window.partitionBy("code", "frequency").orderBy("date"))
    rolled = rolled.withColumn("previous", previous).withColumn("change", F.col("close") - F.col("previous"))
    return rolled.withColumns({
        "pct_change": F.try_divide(100 * F.col("change"), "previous"),
        "amplitude": F.try_divide(100 * (F.col("high") - F.col("low")), "previous"),
    }).select("code", "frequency", *BAR_COLUMNS[1:])
