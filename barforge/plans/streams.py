"""Streaming jobs run to completion over the landed tables.

Each query starts its stream with an ``availableNow`` trigger in a fresh run
folder below the shared checkpoint location, waits for it to drain the
landing, and returns the table the stream maintains.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.session import new_run_dir
from barforge.sources.tables import table_path
from barforge.streaming import fetch_status, quote_pages_master, vendor_upsert
from barforge.streaming.merge import table_path_glob


def vendor_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar store kept current from the vendor responses read as a stream."""
    work = new_run_dir(spark, "vendor-stream")
    query = vendor_upsert.start(spark, table_path_glob(data_dir, "vendor_bars"),
                                table_path(data_dir, "fetch_log"), work)
    query.awaitTermination()
    return vendor_upsert.read_store(spark, work)


def fetch_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest outcome and attempts per symbol and run, from the fetch log stream."""
    work = new_run_dir(spark, "fetch-status-stream")
    query = fetch_status.start(spark, table_path_glob(data_dir, "fetch_log"), work)
    query.awaitTermination()
    return fetch_status.read_status(spark, work)


def quote_pages_stream_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The security master from quote-list pages read as a stream."""
    work = new_run_dir(spark, "quote-pages-stream")
    query = quote_pages_master.start(spark, table_path_glob(data_dir, "quote_pages"), work)
    query.awaitTermination()
    return quote_pages_master.read_master(spark, work)


def stream_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and source times per code in the tables of all three streams, after they were compacted."""
    work = new_run_dir(spark, "stream-compaction")
    bars, status, pages = (f"{work}/{name}" for name in ("bars", "fetch_status", "master"))
    for query in (vendor_upsert.start(spark, table_path_glob(data_dir, "vendor_bars"),
                                      table_path(data_dir, "fetch_log"), bars, compact_every=1),
                  fetch_status.start(spark, table_path_glob(data_dir, "fetch_log"), status, compact_every=1),
                  quote_pages_master.start(spark, table_path_glob(data_dir, "quote_pages"), pages, compact_every=1)):
        query.awaitTermination()
    vendor_upsert.compact_store(spark, bars)
    fetch_status.compact_status(spark, status)
    quote_pages_master.compact_pages(spark, pages)
    return stored_ages(spark, bars, status, pages)


def stored_ages(spark: SparkSession, bars: str, status: str, pages: str) -> DataFrame:
    """Per store and code: its rows, and when the oldest and the newest of them were fetched."""
    fetched = quote_pages_master.read_pages(spark, pages).select("request_id", "page_no", "fetched_at")
    stores = {"bars": vendor_upsert.read_stamped(spark, bars),
              "fetch_status": fetch_status.read_status(spark, status).withColumnRenamed("last_fetch", "fetched_at"),
              "master": quote_pages_master.read_master(spark, pages).join(fetched, ["request_id", "page_no"])}
    stamped = reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("store"), "code", "fetched_at")
                                             for name, rows in stores.items()])
    return stamped.groupBy("store", "code").agg(F.count(F.lit(1)).alias("rows"), F.min("fetched_at").alias("oldest"),
                                                F.max("fetched_at").alias("newest"))
