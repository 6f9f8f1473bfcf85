"""Reading the stored and landed tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions import nan_to_null, pad_code
from barforge.schema import BAR_COLUMNS, BAR_VALUES, require_columns


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed or stored table, as Parquet; Spark prunes unused columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stored_bars(spark: SparkSession, data_dir: str, name: str = "daily_bars") -> DataFrame:
    """The stored bar history with its 12 columns, values as doubles.

    Fails naming any missing bar column. Dates stay text here; the cleaner
    parses them so unparsable rows remain countable.
    """
    df = read_table(spark, data_dir, name)
    require_columns(df, BAR_COLUMNS, "stored bars")
    return df.select(
        F.col("code").cast("string").alias("code"),
        F.col("date").cast("string").alias("date"),
        *[F.col(c).cast("double").alias(c) for c in BAR_VALUES],
    )


def bars_without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every bar value."""
    return df.select(
        *[nan_to_null(c).alias(c) if c in BAR_VALUES else F.col(c) for c in df.columns])


def master_snapshot(spark: SparkSession, data_dir: str, snapshot_date: str,
                    provider: str = "akshare") -> DataFrame:
    """The lines of one stored master snapshot, in file order columns."""
    return (read_table(spark, data_dir, "master_snapshots")
            .where((F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
                   & (F.col("provider") == provider)))


def master_universe(master_lines: DataFrame) -> DataFrame:
    """One row per padded non-null code: the line with the least ``line_no``."""
    return (master_lines.where(F.col("code").isNotNull())
            .withColumn("code", pad_code("code"))
            .groupBy("code")
            .agg(F.min_by(F.struct("line_no", "name", "exchange", "list_date"),
                          "line_no").alias("m"))
            .select("code", "m.line_no", "m.name", "m.exchange", "m.list_date"))
