"""The security master built from quote-list pages as they land.

Every micro-batch quarantines malformed bodies and merges parseable pages
into a table holding, per (request, page), the copy fetched last (then the
larger page id). The master is derived from that table exactly as from a
complete landing, so the result doesn't depend on the order pages land in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.sources import quote_pages
from barforge.functions.times import wall_micros
from barforge.streaming.merge import COMPACT_EVERY, compact, current_parts, read_merged, write_changes

PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("request_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()), T.StructField("page_size", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("body", T.StringType())])


KEYS = ["request_id", "page_no"]


def _latest_first() -> Column:
    return F.struct(-wall_micros("fetched_at"), -F.col("page_id"))


def compact_pages(spark: SparkSession, work_dir: str, before_batch: int | None = None) -> None:
    """Merge the parts of the page table (see :func:`merge.compact`)."""
    compact(spark, f"{work_dir}/pages", KEYS, _latest_first(), before_batch)


def start(spark: SparkSession, source_path: str, work_dir: str, available_now: bool = True,
          compact_every: int = COMPACT_EVERY):
    """Start the page stream; pages in ``work_dir/pages``, quarantine beside it."""
    pages_dir = f"{work_dir}/pages"

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            compact_pages(spark, work_dir, batch_id)
        parsed = quote_pages.parse_pages(batch).select("page_id", "parsed")
        flagged = batch.join(parsed, "page_id")
        write_changes(flagged.where(~F.col("parsed")).drop("parsed"), f"{work_dir}/quarantine", batch_id)
        write_changes(flagged.where("parsed").drop("parsed"), pages_dir, batch_id)

    stream = spark.readStream.schema(PAGE_SCHEMA).parquet(source_path)
    writer = (stream.writeStream.foreachBatch(merge)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_master(spark: SparkSession, work_dir: str) -> DataFrame:
    """Master rows from the pages merged so far."""
    return quote_pages.master_rows(read_pages(spark, work_dir))


def read_pages(spark: SparkSession, work_dir: str) -> DataFrame:
    """The counted copy of every page landed so far."""
    if not current_parts(spark, f"{work_dir}/pages")[1]:
        return spark.createDataFrame([], PAGE_SCHEMA)
    return read_merged(spark, f"{work_dir}/pages", KEYS, _latest_first())
