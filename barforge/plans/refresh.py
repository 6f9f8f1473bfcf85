"""Daily bar refresh jobs over landed vendor responses and the stored bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.functions import pad_code
from barforge.operators import refresh as ops
from barforge.operators.bars import dedup_bars, keep_valid
from barforge.operators.dataset import add_factors
from barforge.operators.versions import VERSION_SCHEMA, bar_versions
from barforge.plans.dataset import dataset_from_clean, run_factor_dataset
from barforge.schema import DATASET_COLUMNS, FEATURE_COLUMNS
from barforge.sources.sinks import append_audit, read_bar_store, read_dataset, write_bar_store, write_dataset
from barforge.sources.tables import master_snapshot, master_universe, read_stored_bars, read_table
from barforge.sources.vendor import as_stored_bars, normalize_vendor_bars

AS_OF = "2026-06-30"
PREVIOUS = "2026-06-19"
PROVIDER = "akshare"


def windows_for(spark: SparkSession, data_dir: str, snapshot_date: str = AS_OF,
                as_of: str = AS_OF, provider: str = PROVIDER) -> DataFrame:
    """Universe of a master snapshot with each symbol's refresh window."""
    universe = master_universe(master_snapshot(spark, data_dir, snapshot_date, provider))
    return ops.refresh_windows(universe, as_of)


def statuses_for(spark: SparkSession, data_dir: str, snapshot_date: str = AS_OF,
                 as_of: str = AS_OF) -> DataFrame:
    return ops.refresh_statuses(windows_for(spark, data_dir, snapshot_date, as_of),
                                read_table(spark, data_dir, "fetch_log"),
                                read_table(spark, data_dir, "vendor_bars"), as_of)


def refreshed_store_for(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Stored bars after the refresh: saved symbols replaced, others kept."""
    statuses, bars = ops.refresh_outcome(windows_for(spark, data_dir, as_of, as_of),
                                         read_table(spark, data_dir, "fetch_log"),
                                         read_table(spark, data_dir, "vendor_bars"), as_of)
    return ops.refreshed_store(read_stored_bars(spark, data_dir), statuses, as_stored_bars(bars))


def refresh_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refresh universe with each symbol's five-year window and eligibility."""
    w = windows_for(spark, data_dir)
    return w.select("code", F.col("listed_on").alias("list_date"), "start_date", "end_date",
                    "status")


def universe_top_k(spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None,
                   top: int | None = 100) -> DataFrame:
    """The first ``top`` master symbols in code order, for a partial refresh."""
    universe = master_universe(master_snapshot(spark, data_dir, AS_OF, PROVIDER))
    return ops.top_k(universe, symbols, top)


def latest_vendor_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response each symbol's refresh uses per run, with attempts and rows."""
    return ops.latest_responses(read_table(spark, data_dir, "fetch_log"),
                                read_table(spark, data_dir, "vendor_bars"))


def vendor_bar_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed vendor row in the 12-column bar schema, with its fetch id."""
    out = normalize_vendor_bars(read_table(spark, data_dir, "vendor_bars"))
    return out.select("fetch_id", "code", "date", "open", "high", "low", "close", "volume",
                      "amount", "amplitude", "pct_change", "change", "turnover")


def vendor_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the used responses that can't be stored, with their problem."""
    return ops.quarantine_rows(windows_for(spark, data_dir), read_table(spark, data_dir, "fetch_log"),
                               read_table(spark, data_dir, "vendor_bars"), AS_OF)


def daily_bar_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved, skipped or failed per master symbol for the current run."""
    return statuses_for(spark, data_dir)


def refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the current refresh."""
    return ops.refresh_report(statuses_for(spark, data_dir))


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored history checked against its window as of the previous run."""
    return ops.store_coverage(windows_for(spark, data_dir, PREVIOUS, PREVIOUS),
                              read_table(spark, data_dir, "daily_bars"), PREVIOUS)


def _retry_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    previous = statuses_for(spark, data_dir, PREVIOUS, PREVIOUS)
    current = master_universe(master_snapshot(spark, data_dir, AS_OF, PROVIDER)).select("code")
    return (previous.where(F.col("status") == "failed")
            .join(current, "code", "left_semi")
            .select("code", F.col("reason").alias("previous_reason")))


def retry_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols the previous refresh failed that are still in the current master."""
    return _retry_codes(spark, data_dir)


def refresh_retry_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current refresh restricted to the previous run's failed symbols."""
    retry = _retry_codes(spark, data_dir).select("code")
    return statuses_for(spark, data_dir).join(retry, "code", "left_semi")


def landing_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per refresh run: requests, failures, retries and rows landed."""
    return ops.landing_summary(read_table(spark, data_dir, "fetch_log"),
                               read_table(spark, data_dir, "vendor_bars"))


def refresh_window_gaps(spark: SparkSession, data_dir: str, longest: int = ops.LONGEST_GAP) -> DataFrame:
    """Runs of more than ``longest`` trading days inside a saved history without a bar."""
    return ops.date_gaps(ops.saved_dates(windows_for(spark, data_dir), read_table(spark, data_dir, "fetch_log"),
                                         read_table(spark, data_dir, "vendor_bars"), AS_OF), longest)


def refreshed_bars_for(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The refreshed store's deduplicated rows, computed with one scan of the vendor rows."""
    return ops.refreshed_bars(read_stored_bars(spark, data_dir),
                              windows_for(spark, data_dir, as_of, as_of),
                              read_table(spark, data_dir, "fetch_log"),
                              read_table(spark, data_dir, "vendor_bars"), as_of)


def price_readjustments(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """How a refresh re-bases each saved symbol's stored, forward-adjusted prices."""
    return ops.readjustment_factors(dedup_bars(read_stored_bars(spark, data_dir)),
                                    refreshed_bars_for(spark, data_dir, as_of).where("saved"))


def run_price_readjustments(spark: SparkSession, data_dir: str, factors_dir: str, as_of: str = AS_OF) -> None:
    """Store the factors of a refresh under its run date; a rerun replaces them."""
    (price_readjustments(spark, data_dir, as_of).withColumn("run_date", F.lit(as_of).cast("date"))
     .coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(factors_dir))


def daily_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled research dataset rebuilt from the refreshed bar store."""
    return dataset_from_clean(keep_valid(refreshed_bars_for(spark, data_dir))).select(*DATASET_COLUMNS)


def incremental_features(spark: SparkSession, data_dir: str, cutoff: str = PREVIOUS) -> DataFrame:
    """Unscaled features of the bars newer than the previous refresh.

    Only symbols with a bar after the cutoff are computed: a refresh
    replaces a saved symbol's whole (re-adjusted) history, so its features
    are recomputed over that full history, while symbols without new bars
    are skipped. Recurrences (MACD, RSI, ATR) depend on the whole history,
    so only the new rows are kept after computing; they equal the same rows
    of a full recomputation.
    """
    store = refreshed_bars_for(spark, data_dir)
    day = F.lit(cutoff).cast("date")
    # The store is already partitioned by code, so this window adds no shuffle.
    latest = F.max("date").over(Window.partitionBy("code"))
    clean = keep_valid(store.withColumn("_latest", latest).where(F.col("_latest") > day))
    featured = add_factors(clean.select("code", "date", "high", "low", "close", "volume",
                                        "turnover"))
    return (featured.where(F.col("date") > F.lit(cutoff).cast("date"))
            .select("date", "code", *FEATURE_COLUMNS))


def init_bar_store(raw_bars: DataFrame, store_dir: str) -> None:
    """Load stored bars into a per-symbol bar store."""
    write_bar_store(raw_bars, store_dir)


def run_daily_refresh(spark: SparkSession, data_dir: str, store_dir: str, audit_dir: str,
                      as_of: str = AS_OF, snapshot_date: str | None = None,
                      only_codes: DataFrame | None = None,
                      symbols: Sequence[str] | None = None, top: int | None = None) -> DataFrame:
    """Refresh the bar store from the landed responses of run ``as_of``.

    Saved symbols' histories are replaced (dynamic partition overwrite);
    every other symbol keeps its stored rows. The in-window vendor bars are
    checkpointed to the shared folder once: the statuses are derived from
    them and the saved symbols' bars are written from them, so the vendor
    rows are scanned once, and the store and the audit log see the same
    decisions even if an executor is lost. A rerun after a stop gives the
    same store. ``only_codes`` restricts the run (for example to retries);
    ``symbols`` and ``top`` pick a partial universe as in ``universe_top_k``
    (requested symbols padded, first ``top`` codes in code order).
    """
    windows = windows_for(spark, data_dir, snapshot_date or as_of, as_of)
    if only_codes is not None:
        windows = windows.join(only_codes.select("code"), "code", "left_semi")
    if symbols is not None or top is not None:
        windows = windows.join(ops.top_k(windows.select("code"), symbols, top).select("code"),
                               "code", "left_semi")
    log = read_table(spark, data_dir, "fetch_log")
    vendor = read_table(spark, data_dir, "vendor_bars")
    responses = ops.run_responses(windows, log, as_of)
    bars = ops.window_bars(responses, vendor).checkpoint()
    statuses = ops.judge_coverage(responses, bars, as_of).checkpoint()
    saved = statuses.where(F.col("status") == "saved").select("code")
    if saved.limit(1).count() > 0:
        write_bar_store(as_stored_bars(bars.join(saved, "code", "left_semi")), store_dir)
    append_audit(statuses, audit_dir)
    return statuses


def run_retry_failed(spark: SparkSession, data_dir: str, store_dir: str, audit_dir: str
                     ) -> DataFrame:
    """Refresh only the symbols the previous run failed that are still listed."""
    return run_daily_refresh(spark, data_dir, store_dir, audit_dir,
                             only_codes=_retry_codes(spark, data_dir))


def run_daily_end_to_end(spark: SparkSession, data_dir: str, store_dir: str, audit_dir: str,
                         dataset_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Refresh the bar store, then rebuild and write the scaled dataset from it.

    Returns the per-symbol yield report of the rebuilt dataset.
    """
    run_daily_refresh(spark, data_dir, store_dir, f"{audit_dir}/refresh", as_of=as_of)
    return run_factor_dataset(spark, read_bar_store(spark, store_dir), dataset_dir,
                              f"{audit_dir}/dataset")


def point_in_time_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every bar the vendor has sent, with the time for which it was current."""
    return bar_versions(read_table(spark, data_dir, "vendor_bars"), read_table(spark, data_dir, "fetch_log"))


def run_bar_versions(vendor: DataFrame, fetch_log: DataFrame, store_dir: str, landed: DataFrame | None = None) -> None:
    """Bring a store of bar versions up to date from all landed responses.

    ``landed`` (fetch_id) names the responses that are new, by default all. Whole histories of
    their symbols are derived again, so a response that lands late also corrects the versions beside
    it, and a rerun stores the same versions. Other symbols keep theirs.
    """
    vendor = vendor.withColumn("code", pad_code("code"))
    new = vendor if landed is None else vendor.join(landed.select("fetch_id"), "fetch_id", "left_semi")
    codes = new.select("code").distinct().checkpoint()
    write_dataset(bar_versions(vendor.join(codes, "code", "left_semi"), fetch_log), store_dir, codes)


def read_bar_versions(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored bar versions; ``operators.versions.as_of`` picks those of one moment."""
    return read_dataset(spark, store_dir, VERSION_SCHEMA)
