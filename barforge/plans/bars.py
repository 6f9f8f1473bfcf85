"""Stored-bar quality jobs: dedup, rule violations, cleaning and a quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barforge.operators import bars as ops
from barforge.operators.frequency import period_bars
from barforge.operators.labels import add_labels
from barforge.operators.market import market_overview
from barforge.operators.windows import ratio_change
from barforge.sources.sinks import write_period_bars
from barforge.sources.tables import read_stored_bars
from barforge.schema import BAR_COLUMNS


def bar_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's bars, one row per (code, date), with the rows collapsed."""
    return ops.dedup_bars(read_stored_bars(spark, data_dir)).select(*BAR_COLUMNS, "removed")


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned bars of every symbol that passes the OHLCV rules."""
    return ops.clean_bars(read_stored_bars(spark, data_dir))


def ohlcv_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and rule: breaking bars, their count and three earliest dates."""
    return ops.rule_violations(ops.dedup_bars(read_stored_bars(spark, data_dir)))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol quality summary with the cleaner's verdict."""
    return ops.quality_report(read_stored_bars(spark, data_dir))


def cleaning_report(raw: DataFrame) -> DataFrame:
    """What the cleaner did per code: repeats removed and, if rejected, why.

    Columns: code, removed, rule (first broken rule or null), n, sample_dates.
    """
    deduped = ops.dedup_bars(raw)
    rejected = ops.rejected_codes(ops.rule_violations(deduped))
    return ops.repeats_per_code(deduped).join(rejected, "code", "left")


def bar_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored symbol: repeated rows removed and, when rejected, why."""
    return cleaning_report(read_stored_bars(spark, data_dir))


def returns_and_labels(spark: SparkSession, data_dir: str, horizon: int = 5,
                       threshold: float = 0.02) -> DataFrame:
    """Returns over 1, 5 and 10 rows and the forward up label, without rule check."""
    deduped = ops.dedup_bars(read_stored_bars(spark, data_dir))
    out = deduped.select("code", "date", "close").withColumns({
        "return_1d": ratio_change("close", 1),
        "return_5d": ratio_change("close", 5),
        "return_10d": ratio_change("close", 10),
    })
    out = add_labels(out, horizon=horizon, threshold=threshold)
    return out.select("code", "date", "return_1d", "return_5d", "return_10d",
                      "future_return", "label")


def weekly_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned bars rolled up to weeks and months, for factor jobs at lower frequencies."""
    return period_bars(ops.clean_bars(read_stored_bars(spark, data_dir)))


def run_weekly_monthly_bars(raw_bars: DataFrame, output_dir: str) -> None:
    """Clean daily bars and store their weekly and monthly bars in place of the earlier ones."""
    write_period_bars(period_bars(ops.clean_bars(raw_bars)), output_dir)


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and exchange: an equal-weighted index, rising and falling symbols, and traded value."""
    return market_overview(ops.clean_bars(read_stored_bars(spark, data_dir)))
