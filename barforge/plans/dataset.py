"""The research dataset: unscaled, complete, scaled, per symbol, and yield."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import bars as ops
from barforge.operators import dataset as ds
from barforge.operators.scaling import fit_robust_approx
from barforge.operators.windows import full_mean
from barforge.plans.bars import cleaning_report
from barforge.schema import DATASET_COLUMNS, refuse_overwrite, require_columns
from barforge.sources.sinks import append_audit, write_dataset
from barforge.sources.tables import read_stored_bars

HORIZON = 5
THRESHOLD = 0.02


def unscaled_from_bars(raw: DataFrame, extra_families: Sequence = (),
                       extra_columns: Sequence[str] = (),
                       extra_inputs: Sequence[str] = ()) -> DataFrame:
    """Raw stored bars to the unscaled 24-column dataset (warm-up rows kept)."""
    return ds.unscaled_dataset(ops.clean_bars(raw), horizon=HORIZON, threshold=THRESHOLD,
                               extra_families=extra_families, extra_columns=extra_columns,
                               extra_inputs=extra_inputs)


def dataset_from_bars(raw: DataFrame, extra_families: Sequence = (),
                      extra_columns: Sequence[str] = (),
                      extra_inputs: Sequence[str] = ()) -> DataFrame:
    """Raw stored bars to the scaled research dataset.

    Clean, 20 features (plus extra families), labels, drop incomplete rows,
    then scale each symbol by its own median and interquartile range.
    """
    return dataset_from_clean(ops.clean_bars(raw), extra_families, extra_columns, extra_inputs)


def dataset_from_clean(clean: DataFrame, extra_families: Sequence = (), extra_columns: Sequence[str] = (),
                       extra_inputs: Sequence[str] = ()) -> DataFrame:
    """Bars that are already clean to the scaled research dataset."""
    return ds.scaled_dataset(clean, horizon=HORIZON, threshold=THRESHOLD, extra_families=extra_families,
                             extra_columns=extra_columns, extra_inputs=extra_inputs)


def intraday_range_factors(df: DataFrame, key: str = "code") -> DataFrame:
    """An example user factor family: intraday range and traded-value trend.

    ``range_pct`` = (high - low) / close; ``amount_ma_ratio_5`` = amount over
    its mean of the last 5 rows (all present). Like the built-in families it
    is a native window function over the code partitioning.
    """
    require_columns(df, [key, "date", "high", "low", "close", "amount"], "intraday range factors")
    refuse_overwrite(df, INTRADAY_RANGE_COLUMNS, "intraday range factors")
    return df.withColumns({
        "range_pct": F.try_divide(F.col("high") - F.col("low"), F.col("close")),
        "amount_ma_ratio_5": F.try_divide(F.col("amount"), full_mean("amount", 5, key)),
    })


INTRADAY_RANGE_COLUMNS = ["range_pct", "amount_ma_ratio_5"]


def factor_layer_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled dataset with a user factor family carried through the chain.

    The family's columns sit after the 20 built-in features, are required
    for a complete row and are scaled per symbol like them.
    """
    raw = read_stored_bars(spark, data_dir)
    return dataset_from_bars(raw, extra_families=[intraday_range_factors],
                             extra_columns=INTRADAY_RANGE_COLUMNS, extra_inputs=["amount"])


def unscaled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24-column dataset before scaling, nulls and warm-up rows kept."""
    return unscaled_from_bars(read_stored_bars(spark, data_dir))


def complete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dataset rows whose 20 features are all present."""
    return ds.complete_rows(unscaled_dataset(spark, data_dir))


def robust_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol median and interquartile range of each feature.

    Fitted inside the per-symbol pass that computes the recurrences, so only
    the parameters are shuffled; ``operators.scaling.fit_robust`` gives the
    same parameters from any complete rows with a native aggregate.
    """
    clean = ops.clean_bars(read_stored_bars(spark, data_dir))
    return ds.scaler_parameters(clean, horizon=HORIZON, threshold=THRESHOLD)


def robust_scaler_fit_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-symbol quartiles of each feature (bounded rank error)."""
    return fit_robust_approx(complete_feature_rows(spark, data_dir))


def robust_scale_train_range(spark: SparkSession, data_dir: str,
                             train_end: str = "2024-12-31") -> DataFrame:
    """Scale every complete row with parameters fitted only up to ``train_end``."""
    cutoff = F.lit(dt.date.fromisoformat(train_end))
    clean = ops.clean_bars(read_stored_bars(spark, data_dir))
    return ds.scaled_dataset(clean, horizon=HORIZON, threshold=THRESHOLD,
                             fit_on=F.col("date") <= cutoff).select(*DATASET_COLUMNS)


def factor_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled 24-column research dataset of every symbol."""
    return dataset_from_bars(read_stored_bars(spark, data_dir)).select(*DATASET_COLUMNS)


def factor_dataset_symbol(spark: SparkSession, data_dir: str, symbol: str = "1") -> DataFrame:
    """The scaled dataset of one symbol, computed from that symbol's bars alone.

    ``'1'`` finds ``000001``. The code filter sits on the scan, so Parquet
    skips other symbols' row groups.
    """
    raw = read_stored_bars(spark, data_dir)
    return dataset_from_bars(raw.where(F.col("code") == symbol_code(symbol))).select(*DATASET_COLUMNS)


def yield_report(raw: DataFrame, dataset: DataFrame) -> DataFrame:
    """Per stored code: deduplicated bars, dataset rows and the reason for none."""
    quality = ops.quality_report(raw).select("code", "bars", "rejected")
    rows = dataset.groupBy("code").agg(F.count(F.lit(1)).alias("rows"))
    out = quality.join(rows, "code", "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    return out.select(
        "code", "bars", F.col("rows").cast("long").alias("rows"),
        F.when(F.col("rejected"), "rejected").when(F.col("rows") == 0, "too_short")
        .otherwise("ok").alias("status"))


def complete_rows_of(raw: DataFrame) -> DataFrame:
    """The dataset's rows before scaling, which neither adds nor drops any."""
    return ds.complete_rows(unscaled_from_bars(raw))


def dataset_yield_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: cleaned bars, research rows and why a symbol yields none."""
    raw = read_stored_bars(spark, data_dir)
    return yield_report(raw, complete_rows_of(raw))


def symbol_code(symbol: str) -> str:
    """A requested symbol left-padded with zeros to six characters."""
    return symbol.zfill(6) if len(symbol) < 6 else symbol



def run_factor_dataset(spark: SparkSession, raw_bars: DataFrame, output_dir: str,
                       report_dir: str | None = None) -> DataFrame:
    """Build and write the scaled dataset partitioned by code; report the yield.

    Each symbol's output is replaced, also by nothing if it no longer yields rows,
    so a rerun after a stop adds no copies. The dataset is built once, into the shared
    checkpoint folder; output and report come from there. Returns the per-symbol yield
    report (rejected and too-short symbols included) and, with
    ``report_dir``, appends it and the cleaner's rejection report there.
    """
    dataset = dataset_from_bars(raw_bars).select(*DATASET_COLUMNS).checkpoint()
    write_dataset(dataset, output_dir, raw_bars.select("code"))
    report = yield_report(raw_bars, dataset).checkpoint()
    if report_dir:
        stamp = append_audit(report, f"{report_dir}/yield")
        append_audit(cleaning_report(raw_bars), f"{report_dir}/cleaning", stamp)
    if report.where(F.col("rows") > 0).limit(1).count() == 0:
        raise ValueError("factor dataset: no symbol yields any row")
    return report


def run_factor_dataset_symbol(spark: SparkSession, raw_bars: DataFrame, symbol: str,
                              output_dir: str) -> DataFrame:
    """Build and write one symbol's dataset; fail when it yields nothing and say why."""
    code = symbol_code(symbol)
    mine = raw_bars.where(F.col("code") == code)
    # One symbol's one-row reports: safe to bring back for the error message.
    report = yield_report(mine, dataset_from_bars(mine)).collect()
    if not report:
        raise ValueError(f"symbol {code}: no bars")
    if report[0]["status"] == "rejected":
        why = cleaning_report(mine).first()
        dates = ", ".join(d.isoformat() for d in why["sample_dates"])
        raise ValueError(f"symbol {code}: rejected by rule {why['rule']} on {why['n']} bars "
                         f"(first: {dates})")
    if report[0]["status"] != "ok":
        raise ValueError(f"symbol {code}: {report[0]['status']} ({report[0]['bars']} bars)")
    dataset = dataset_from_bars(mine).select(*DATASET_COLUMNS)
    write_dataset(dataset, output_dir, mine.select("code"))
    return dataset
