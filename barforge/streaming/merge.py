"""Keyed tables kept by streams: changes are added per micro-batch and merged when read."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Batches between two compactions of a stream's table.
COMPACT_EVERY = 50


def least_per_key(rows: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Per key, the row with the least ``rank``; ties go to the least values in column order, nulls first."""
    others = [c for c in rows.columns if c not in keys]
    return (rows.groupBy(*keys).agg(F.min(F.struct(rank.alias("_rank"), *others)).alias("_row"))
            .select(*[F.col(c) if c in keys else F.col(f"_row.{c}") for c in rows.columns]))


def write_changes(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    """Store one micro-batch's rows in a folder of its own.

    No stored row is read or replaced, so a stop at any point loses nothing, and a
    replayed batch only writes its own folder again.
    """
    rows.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")


def _stored_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the Parquet files below a folder, from its listing; none is opened."""
    try:
        return spark.read.schema("_ int").parquet(folder).inputFiles()
    except AnalysisException:  # nothing stored there yet
        return []


def current_parts(spark: SparkSession, table_dir: str) -> tuple[int, list[str]]:
    """(last merged batch or -1, folders to read): the newest merged part and the batches after it."""
    commits = [(int(m[1]), m[2]) for f in _stored_files(spark, f"{table_dir}-merged/commits")
               if (m := re.search(r"/upto=(\d+)/part=([^/]+)/", f))]
    upto, part = max(commits, default=(-1, None))
    batches = {int(m[1]) for f in _stored_files(spark, table_dir) if (m := re.search(r"/batch=(\d+)/", f))}
    later = [f"{table_dir}/batch={n}" for n in sorted(batches) if n > upto]
    return upto, ([f"{table_dir}-merged/{part}"] if part else []) + later


def _merge_parts(spark: SparkSession, parts: Sequence[str], keys: Sequence[str], rank: Column,
                 unique_batches: bool) -> DataFrame:
    """One row per key over some parts. A single part that has one row per key is read as it is, without a shuffle."""
    rows = spark.read.parquet(*parts)
    if len(parts) == 1 and (unique_batches or not re.search(r"/batch=\d+$", parts[0])):
        return rows
    return least_per_key(rows.repartition(*keys), keys, rank)


def read_merged(spark: SparkSession, table_dir: str, keys: Sequence[str], rank: Column,
                unique_batches: bool = False) -> DataFrame:
    """The table's current rows: over all batches, the one with the least ``rank`` per key.

    ``unique_batches`` tells that every batch was written with one row per key.
    """
    return _merge_parts(spark, current_parts(spark, table_dir)[1], keys, rank, unique_batches)


def compact(spark: SparkSession, table_dir: str, keys: Sequence[str], rank: Column,
            before_batch: int | None = None, unique_batches: bool = False) -> None:
    """Merge the table's parts into one, so that reads don't open every batch ever written.

    The merged part takes effect with a commit of one small file; a stop before that leaves
    readers with the parts they had. While the stream runs, ``before_batch`` must be the current
    batch: that one may be replayed with more rows, so it isn't merged yet. Merged batches stay on disk
    unread, for running readers, until the storage's own retention removes them.
    """
    upto, parts = current_parts(spark, table_dir)
    done = [n for p in parts if (m := re.search(r"/batch=(\d+)$", p)) and (n := int(m[1])) < (before_batch or n + 1)]
    if not done:
        return
    merged = [p for p in parts if not p.startswith(f"{table_dir}/")] + [f"{table_dir}/batch={n}" for n in done]
    part = uuid.uuid4().hex
    _merge_parts(spark, merged, keys, rank, unique_batches).write.parquet(f"{table_dir}-merged/{part}")
    (spark.range(1).coalesce(1).write.parquet(f"{table_dir}-merged/commits/upto={max(done)}/part={part}"))


def table_path_glob(data_dir: str, name: str) -> str:
    """A stream source path for a one-file table: a glob matching just that file.

    A landing folder that files are added to can be passed directly instead.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"
