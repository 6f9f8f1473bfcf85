"""Sinks: the bar store, research datasets, masters and audit logs.

The bar store is kept as versions. Replacing some symbols writes a new one with the other
symbols' bars copied into it, which takes effect when it is listed, so a stop leaves the earlier
version in place. Writes are range-partitioned on ``(code, date)``: files stay few at any number
of symbols, and readers of one symbol skip the rest by the files' value ranges.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.schema import BAR_COLUMNS, BAR_VALUES

STORED_BAR_SCHEMA = T.StructType(
    [T.StructField("date", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in BAR_VALUES]
    + [T.StructField("code", T.StringType())])


def write_bar_store(bars: DataFrame, store_dir: str) -> None:
    """Replace the stored history of exactly the symbols present in ``bars``."""
    spark, home, version = bars.sparkSession, store_dir.rstrip("/"), f"v-{uuid.uuid4().hex}"
    rows = bars.select(*BAR_COLUMNS)
    if table_exists(spark, f"{home}/versions"):
        rows = rows.unionByName(read_bar_store(spark, home).join(rows.select("code").distinct(), "code", "left_anti"))
    (rows.repartitionByRange("code", "date").sortWithinPartitions("code", "date")
     .write.parquet(f"{home}/{version}"))
    _list_version(spark, home, version)


def read_bar_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The newest version of the bar store in the 12-column layout."""
    return spark.read.schema(STORED_BAR_SCHEMA).parquet(_newest_version(spark, store_dir.rstrip("/"))).select(*BAR_COLUMNS)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table with at least one file has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def write_dataset(dataset: DataFrame, output_dir: str, processed: DataFrame | None = None) -> None:
    """Store a research dataset partitioned by code, replacing the output of the codes it covers.

    ``processed`` (code) names all codes of the run, also those without rows; by default the
    dataset's own. The result is a new version folder, into which other codes' earlier rows are
    copied: a plain Parquet reader of that folder sees exactly the current rows.
    """
    spark, home = dataset.sparkSession, output_dir.rstrip("/")
    if table_exists(spark, f"{home}/versions"):
        covered = (dataset if processed is None else processed).select("code").distinct()
        dataset = dataset.unionByName(read_dataset(spark, home, dataset.schema).join(covered, "code", "left_anti"))
    version = f"v-{uuid.uuid4().hex}"
    (dataset.repartitionByRange("code", "date").sortWithinPartitions("code", "date")
     .write.partitionBy("code").parquet(f"{home}/{version}"))
    _list_version(spark, home, version)


def read_dataset(spark: SparkSession, output_dir: str, schema: T.StructType) -> DataFrame:
    """Read the newest version of a dataset written by :func:`write_dataset` with its declared schema."""
    ordered = [f.name for f in schema.fields]
    return spark.read.schema(schema).parquet(_newest_version(spark, output_dir.rstrip("/"))).select(*ordered)


def _list_version(spark: SparkSession, home: str, version: str) -> None:
    """Make a version that is written in full the one that readers take."""
    (spark.createDataFrame([(version, dt.datetime.now())], "version string, stored_at timestamp")
     .coalesce(1).write.mode("append").parquet(f"{home}/versions"))


def _newest_version(spark: SparkSession, home: str) -> str:
    newest = spark.read.parquet(f"{home}/versions").orderBy(F.desc("stored_at"), F.desc("version")).first()
    return f"{home}/{newest['version']}"


def write_period_bars(bars: DataFrame, output_dir: str) -> None:
    """Store weekly and monthly bars in place of the earlier ones, a subfolder for each frequency."""
    home, version = output_dir.rstrip("/"), f"v-{uuid.uuid4().hex}"
    (bars.repartitionByRange("frequency", "code", "date").sortWithinPartitions("frequency", "code", "date")
     .write.partitionBy("frequency").parquet(f"{home}/{version}"))
    _list_version(bars.sparkSession, home, version)


def read_period_bars(spark: SparkSession, output_dir: str, frequency: str) -> DataFrame:
    """The stored bars of one frequency in the layout of daily bars; no other files are read."""
    stored = spark.read.parquet(_newest_version(spark, output_dir.rstrip("/")))
    return stored.where(F.col("frequency") == frequency).select(*BAR_COLUMNS)


def append_audit(report: DataFrame, audit_dir: str, run_time: dt.datetime | None = None) -> dt.datetime:
    """Append report rows stamped with the run time to an audit log table."""
    stamp = run_time or dt.datetime.now().replace(microsecond=0)
    report.withColumn("run_time", F.lit(stamp)).write.mode("append").parquet(audit_dir)
    return stamp


def write_master(master: DataFrame, master_dir: str, provider: str) -> None:
    """Store a provider's master, rows sorted by code, as a new version.

    The version takes effect when it is listed, after all its rows are written. A stop
    at any step leaves the earlier version in place, and an empty master is stored as such.
    """
    spark, home = master.sparkSession, f"{master_dir.rstrip('/')}/{provider}"
    version = f"v-{uuid.uuid4().hex}"
    master.orderBy("code").write.parquet(f"{home}/{version}")
    _list_version(spark, home, version)


def read_master(spark: SparkSession, master_dir: str, provider: str) -> DataFrame:
    """The newest version of one provider's stored master."""
    return spark.read.parquet(_newest_version(spark, f"{master_dir.rstrip('/')}/{provider}"))
