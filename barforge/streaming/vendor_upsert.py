"""Keep a bar store current from vendor responses read as a stream.

Each (code, date) holds the bar from the latest response containing it
(latest ``fetched_at``, then larger ``fetch_id``); within one response the
first row by ascending raw text of close, volume and open (then the other
fields), nulls first.
The choice is a single minimum over the negated response order and the raw
text, so the same rule resolves rows within a batch and between batches:
arrival order and late responses don't change the result. The store keeps the
raw text, which is read as numbers only after the choice, so rows stay narrow.

Vendor rows are joined to the fetch log by ``fetch_id`` at each micro-batch;
rows whose request isn't logged yet are held in a pending table and retried
with every later batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.functions import pad_code, parse_decimal, parse_vendor_date
from barforge.schema import BAR_VALUES, VENDOR_FIELDS
from barforge.functions.times import wall_micros
from barforge.sources.sinks import table_exists
from barforge.streaming.merge import COMPACT_EVERY, compact, least_per_key, read_merged, write_changes

VENDOR_SCHEMA = T.StructType(
    [T.StructField("fetch_id", T.LongType()), T.StructField("code", T.StringType()),
     T.StructField("trade_day", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in VENDOR_FIELDS.values()])

KEYS = ["code", "date"]
STORE_COLUMNS = ["code", "date", *BAR_VALUES, "fetch_id"]


# Within one response: ascending raw text of close, volume and open, then of
# the remaining fields in vendor order so that exact ties are broken the same
# way on every run; nulls first.
TIE_BREAK = ["px_close", "vol", "px_open", "px_high", "px_low", "amt", "amp_pct", "chg_pct",
             "chg", "turn_pct"]


def response_rank() -> Column:
    """Order of the responses with the same (code, date): the latest first."""
    return F.struct(-wall_micros("fetched_at"), -F.col("fetch_id"))


def candidates(rows: DataFrame) -> DataFrame:
    """Dated vendor rows, all of the same (code, date) in one partition.

    Their raw text stands in the order of TIE_BREAK, so that it decides between rows of equal rank.
    """
    day = parse_vendor_date("trade_day")
    return rows.where(day.isNotNull()).select(
        pad_code("code").alias("code"), day.alias("date"), *TIE_BREAK, "fetch_id", "fetched_at").repartition(*KEYS)


def as_bars(chosen: DataFrame) -> DataFrame:
    """Chosen candidates with their raw text read as numbers."""
    return chosen.select(*KEYS, *[parse_decimal(F.col(v)).alias(b) for b, v in VENDOR_FIELDS.items()],
                         "fetch_id", "fetched_at")


def held_back(spark: SparkSession, pending_dir: str, batch_id: int) -> DataFrame:
    """Rows whose request was not logged yet when batch ``batch_id`` ended."""
    folder = f"{pending_dir}/batch={batch_id}"
    if not table_exists(spark, folder):
        return spark.createDataFrame([], VENDOR_SCHEMA)
    return spark.read.schema(VENDOR_SCHEMA).parquet(folder)


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, fetch_log_path: str,
                 store_dir: str, pending_dir: str) -> None:
    """Join a batch and the rows held back before it to the fetch log, and store its bars.

    Rows still without a logged request are held back for the next batch. Each
    batch writes folders of its own, so a replay finds everything it had before.
    """
    rows = batch.unionByName(held_back(spark, pending_dir, batch_id - 1))
    # Read once, so that no request can be logged between the two writes.
    log = spark.read.parquet(fetch_log_path).select("fetch_id", "fetched_at").checkpoint()
    bars = least_per_key(candidates(rows.join(log, "fetch_id")), KEYS, response_rank())
    write_changes(bars, store_dir, batch_id)
    write_changes(rows.join(log, "fetch_id", "left_anti"), pending_dir, batch_id)


def compact_store(spark: SparkSession, work_dir: str, before_batch: int | None = None) -> None:
    """Merge the parts of the bar store (see :func:`merge.compact`)."""
    compact(spark, f"{work_dir}/store", KEYS, response_rank(), before_batch, unique_batches=True)


def start(spark: SparkSession, source_path: str, fetch_log_path: str, work_dir: str,
          available_now: bool = True, compact_every: int = COMPACT_EVERY):
    """Start the upsert stream; progress lives in ``work_dir/checkpoint``."""
    store_dir = f"{work_dir}/store"
    pending_dir = f"{work_dir}/pending"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            compact_store(spark, work_dir, batch_id)
        upsert_batch(spark, batch, batch_id, fetch_log_path, store_dir, pending_dir)

    stream = spark.readStream.schema(VENDOR_SCHEMA).parquet(source_path)
    writer = (stream.writeStream
              .foreachBatch(upsert)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_store(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current bar store kept by the stream, in its published columns."""
    return read_stamped(spark, work_dir).select(*STORE_COLUMNS)


def read_stamped(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current bar store with the fetch time of each bar's response."""
    return as_bars(read_merged(spark, f"{work_dir}/store", KEYS, response_rank(), unique_batches=True))
