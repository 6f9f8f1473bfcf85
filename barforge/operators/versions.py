"""Every version of every bar the vendor has sent, with the time for which it was current."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.schema import BAR_VALUES
from barforge.streaming.merge import least_per_key
from barforge.streaming.vendor_upsert import as_bars, candidates, response_rank

VERSION_SCHEMA = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("date", T.DateType()), T.StructField("fetch_id", T.LongType()),
     T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in BAR_VALUES])


def bar_versions(vendor: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """One row per version of a (code, date): the response that starts it and its numbers.

    Responses are ordered by fetch time, then ``fetch_id``, whenever they landed. One that repeats
    all numbers of the response before it starts no version, and one without a date
    leaves that date's version current. Rows without a logged request are left out.
    """
    rows = candidates(vendor.join(fetch_log.select("fetch_id", "fetched_at"), "fetch_id"))
    sent = as_bars(least_per_key(rows, ["code", "date", "fetch_id"], response_rank()))
    order = Window.partitionBy("code", "date").orderBy("fetched_at", "fetch_id")
    numbers = F.struct(*BAR_VALUES)
    starts = ~numbers.eqNullSafe(F.lag(numbers).over(order))
    return (sent.withColumn("_starts", starts).where("_starts")
            .withColumns({"valid_from": F.col("fetched_at"), "valid_to": F.lead("fetched_at").over(order)})
            .select(*VERSION_SCHEMA.names))


def as_of(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The versions that were current at a moment: the bar store as it stood then."""
    at = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
