"""Live refresh progress from the fetch log read as a stream.

A streaming aggregation per (run_date, code) keeps attempts, the latest
fetch time, the error of the latest request and whether any request
succeeded. Spark's state store and checkpoint make every row count once
across restarts; there is no watermark, so late rows still count. Updated
groups replace their previous rows in the status table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.streaming.merge import COMPACT_EVERY, compact, read_merged, write_changes

FETCH_LOG_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("code", T.StringType()),
    T.StructField("run_date", T.DateType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("error", T.StringType())])

STATUS_COLUMNS = ["run_date", "code", "attempts", "last_fetch", "last_error", "ever_succeeded"]


def status_aggregate(log: DataFrame) -> DataFrame:
    """Per (run_date, code): attempts, last fetch, last error and any success."""
    return log.groupBy("run_date", "code").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("fetched_at").alias("last_fetch"),
        F.max_by("error", F.struct("fetched_at", "fetch_id")).alias("last_error"),
        F.max(F.col("error").isNull()).alias("ever_succeeded"))


KEYS = ["run_date", "code"]


def compact_status(spark: SparkSession, work_dir: str, before_batch: int | None = None) -> None:
    """Merge the parts of the status table (see :func:`merge.compact`)."""
    compact(spark, f"{work_dir}/status", KEYS, -F.col("_batch"), before_batch)


def start(spark: SparkSession, source_path: str, work_dir: str, available_now: bool = True,
          compact_every: int = COMPACT_EVERY):
    """Start the status stream; updated groups replace their rows in ``work_dir/status``."""
    table = f"{work_dir}/status"

    def merge(batch: DataFrame, batch_id: int) -> None:
        # A group's new aggregate always supersedes the stored one.
        if batch_id and batch_id % compact_every == 0:
            compact_status(spark, work_dir, batch_id)
        write_changes(batch.select(*STATUS_COLUMNS, F.lit(batch_id).alias("_batch")), table, batch_id)

    stream = spark.readStream.schema(FETCH_LOG_SCHEMA).parquet(source_path)
    writer = (status_aggregate(stream).writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_status(spark: SparkSession, work_dir: str) -> DataFrame:
    """The newest status of every (run_date, code)."""
    return (read_merged(spark, f"{work_dir}/status", KEYS, -F.col("_batch"))
            .select(*STATUS_COLUMNS))
