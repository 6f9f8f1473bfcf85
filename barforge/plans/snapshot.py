"""Snapshots: freeze the master and all stored bars under a name with a manifest.

Each publish writes a fresh version folder ``<name>/<version>/`` holding
``master/``, ``daily_bars/`` and ``manifest/`` (one JSON row, written last).
Only then is the version appended to ``<name>/_versions``. Readers take the
newest version listed there, so publishing a name again replaces it for
readers without ever leaving a half-written snapshot in view. ``latest`` is
an append-only pointer table whose newest row names the current snapshot.
Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions import pad_code, parse_bar_date
from barforge.functions.dates import iso
from barforge.operators.bars import clean_bars
from barforge.operators.dataset import compare_bars
from barforge.plans.dataset import HORIZON, THRESHOLD
from barforge.plans.refresh import init_bar_store, refreshed_bars_for, run_daily_refresh
from barforge.schema import (BAR_COLUMNS, BAR_VALUES, DEFAULT_ADJUST, DEFAULT_FREQUENCY, DEFAULT_PROVIDER,
                             FEATURE_COLUMNS, TARGET_COLUMNS)
from barforge.session import new_run_dir
from barforge.sources.sinks import STORED_BAR_SCHEMA, read_bar_store, table_exists
from barforge.sources.tables import master_snapshot, read_stored_bars

MANIFEST_COLUMNS = ["snapshot_name", "symbol_count", "symbols", "start_date", "end_date",
                    "adjust", "frequency"]


class SnapshotError(ValueError):
    """A snapshot is incomplete or lists no symbols."""


class Snapshot(NamedTuple):
    """The tables of one published snapshot."""

    manifest: DataFrame
    master: DataFrame
    bars: DataFrame


def default_snapshot_name(now: dt.datetime | None = None) -> str:
    """The run timestamp, ``yyyy-mm-ddTHHMMSS``."""
    return (now or dt.datetime.now()).strftime("%Y-%m-%dT%H%M%S")


def manifest(bars: DataFrame, snapshot_name: str, adjust: str = DEFAULT_ADJUST,
             frequency: str = DEFAULT_FREQUENCY) -> DataFrame:
    """One manifest row: sorted distinct symbols, their count and the date coverage.

    The symbol list holds one entry per listed symbol, so it is bounded by
    the universe, not by the bar data; dates that don't parse are ignored.
    """
    per_code = bars.groupBy("code").agg(F.min(parse_bar_date("date")).alias("first"),
                                        F.max(parse_bar_date("date")).alias("last"))
    out = per_code.agg(F.sort_array(F.collect_list("code")).alias("symbols"),
                       F.min("first").alias("start_date"), F.max("last").alias("end_date"))
    return out.select(F.lit(snapshot_name).alias("snapshot_name"),
                      F.size("symbols").cast("long").alias("symbol_count"), "symbols",
                      "start_date", "end_date", F.lit(adjust).alias("adjust"),
                      F.lit(frequency).alias("frequency"))


def publish(spark: SparkSession, master: DataFrame, bars: DataFrame, snapshots_dir: str,
            snapshot_name: str | None = None, update_latest: bool = True,
            provider: str = DEFAULT_PROVIDER, source: dict[str, str] | None = None) -> DataFrame:
    """Write master and bars under the snapshot name, then the manifest, then ``latest``.

    A snapshot of the same name is replaced. Bars are written as a few files
    sorted by (code, date) rather than one folder per symbol. Returns the
    manifest as read back from storage.
    """
    name = snapshot_name or default_snapshot_name()
    if name == "latest":
        raise SnapshotError("'latest' is reserved for the pointer")
    home = f"{snapshots_dir.rstrip('/')}/{name}"
    version = f"v{dt.datetime.now().strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    base = f"{home}/{version}"
    master.write.mode("overwrite").parquet(f"{base}/master")
    (bars.select(*BAR_COLUMNS).repartitionByRange("code", "date")
     .sortWithinPartitions("code", "date").write.mode("overwrite").parquet(f"{base}/daily_bars"))
    stored = spark.read.parquet(f"{base}/daily_bars")
    provenance = {
        "generated_at": dt.datetime.now().isoformat(timespec="seconds"),
        "metadata_provider": provider, "daily_bars_provider": provider,
        "metadata_path": "master", "daily_bars_path": "daily_bars",
        **(source or {}),
    }
    row = manifest(stored, name).withColumns({k: F.lit(v) for k, v in provenance.items()})
    row.coalesce(1).write.mode("overwrite").json(f"{base}/manifest")
    (spark.createDataFrame([(version, dt.datetime.now())], "version string, published_at timestamp")
     .write.mode("append").parquet(f"{home}/_versions"))
    if update_latest:
        (spark.createDataFrame([(name, dt.datetime.now())], "snapshot_name string, published_at timestamp")
         .write.mode("append").parquet(f"{snapshots_dir.rstrip('/')}/latest"))
    return _read_manifest_at(spark, base)


def current_version_dir(spark: SparkSession, snapshot_dir: str) -> str:
    """The folder of a snapshot's newest committed version."""
    home = snapshot_dir.rstrip("/")
    versions = spark.read.parquet(f"{home}/_versions")
    row = versions.orderBy(F.col("published_at").desc(), F.col("version").desc()).first()
    if row is None:
        raise SnapshotError(f"snapshot {home} has no published version")
    return f"{home}/{row['version']}"


def read_manifest(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The manifest row of a published snapshot (its newest version)."""
    return _read_manifest_at(spark, current_version_dir(spark, snapshot_dir))


def _read_manifest_at(spark: SparkSession, version_dir: str) -> DataFrame:
    schema = ("snapshot_name string, symbol_count long, symbols array<string>, start_date date, "
              "end_date date, adjust string, frequency string, generated_at string, "
              "metadata_provider string, daily_bars_provider string, metadata_path string, "
              "daily_bars_path string")
    return spark.read.schema(schema).json(f"{version_dir}/manifest")


def latest_snapshot(spark: SparkSession, snapshots_dir: str) -> str | None:
    """Name of the snapshot the ``latest`` pointer names, if any."""
    pointer = spark.read.parquet(f"{snapshots_dir.rstrip('/')}/latest")
    row = pointer.orderBy(F.col("published_at").desc(), F.col("snapshot_name").desc()).first()
    return row["snapshot_name"] if row else None


def pinned_bars(bars: DataFrame, symbols: DataFrame, requested: Sequence[str] | None = None
                ) -> DataFrame:
    """Bars of the manifest symbols only, optionally filtered to requested symbols."""
    out = bars.join(symbols.select(F.col("symbol").alias("code")).distinct(), "code", "left_semi")
    if requested is not None:
        wanted = [s.zfill(6) if len(s) < 6 else s for s in requested]
        out = out.where(F.col("code").isin(*wanted))
    return out


def missing_symbols(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Manifest symbols that have no bar of exactly that code."""
    return (symbols.select(F.col("symbol").alias("code")).distinct()
            .join(bars.select("code").distinct(), "code", "left_anti"))


def open_snapshot(spark: SparkSession, snapshot_dir: str) -> Snapshot:
    """A published snapshot's manifest, master and bars, read where the manifest says.

    Paths are seen from the manifest's folder; without one they are ``master`` and ``daily_bars``.
    Fails when the manifest, the master or the bars are missing, when the manifest lists no symbols, and
    naming every symbol without bars. These names are bounded by the manifest's list.
    """
    base = current_version_dir(spark, snapshot_dir)
    try:
        man = _read_manifest_at(spark, base)
        row = man.first()
    except AnalysisException:
        row = None
    if row is None:
        raise SnapshotError(f"snapshot {base} has no manifest")
    if not row["symbols"]:
        raise SnapshotError(f"snapshot {base} lists no symbols")

    def place(path: str | None, name: str) -> str:
        path = path or name
        path = path if path.startswith("/") or "://" in path else f"{base}/{path}"
        if not table_exists(spark, path):
            raise SnapshotError(f"snapshot {base} has no {name}: nothing is stored at {path}")
        return path

    master = spark.read.parquet(place(row["metadata_path"], "master"))
    bars = spark.read.schema(STORED_BAR_SCHEMA).parquet(place(row["daily_bars_path"], "daily_bars"))
    symbols = man.select(F.explode("symbols").alias("symbol"))
    missing = [r["code"] for r in missing_symbols(bars, symbols).orderBy("code").collect()]
    if missing:
        raise SnapshotError(f"snapshot {base} has no bars for: {', '.join(missing)}")
    return Snapshot(man, master, pinned_bars(bars.select(*BAR_COLUMNS), symbols))


def read_snapshot(spark: SparkSession, snapshot_dir: str,
                  requested: Sequence[str] | None = None) -> DataFrame:
    """The bars of a published snapshot (see :func:`open_snapshot`), or only those of some symbols."""
    bars = open_snapshot(spark, snapshot_dir).bars
    if requested is not None:
        bars = bars.where(F.col("code").isin(*[s.zfill(6) if len(s) < 6 else s for s in requested]))
    return bars


def read_latest_snapshot(spark: SparkSession, snapshots_dir: str,
                         requested: Sequence[str] | None = None) -> DataFrame:
    """The bars of the snapshot the ``latest`` pointer names."""
    name = latest_snapshot(spark, snapshots_dir)
    if name is None:
        raise SnapshotError(f"no snapshot under {snapshots_dir} is marked latest")
    return read_snapshot(spark, f"{snapshots_dir.rstrip('/')}/{name}", requested)


# Queries over the landed tables.

AS_OF = "2026-06-30"
PREVIOUS = "2026-06-19"


def _manifest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = master_snapshot(spark, data_dir, PREVIOUS, DEFAULT_PROVIDER)
    return lines.where(F.col("code").isNotNull()).select(pad_code("code").alias("symbol")).distinct()


def snapshot_read(spark: SparkSession, data_dir: str,
                  requested: Sequence[str] | None = None) -> DataFrame:
    """Stored bars pinned to a master snapshot's symbols, all 12 columns unchanged."""
    return pinned_bars(read_stored_bars(spark, data_dir), _manifest_symbols(spark, data_dir),
                       requested)


def snapshot_missing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest symbols (previous master) that have no stored bars."""
    return missing_symbols(read_stored_bars(spark, data_dir), _manifest_symbols(spark, data_dir))


def snapshot_manifest(spark: SparkSession, data_dir: str, snapshot_name: str | None = None
                      ) -> DataFrame:
    """The manifest a snapshot of the current store would get, without writing it."""
    return manifest(read_stored_bars(spark, data_dir), snapshot_name or default_snapshot_name())




def snapshot_publish(spark: SparkSession, data_dir: str, snapshot_name: str | None = None,
                     update_latest: bool = True) -> DataFrame:
    """Publish the current master and every stored bar; return the manifest.

    The snapshot is written below a fresh run folder in the shared
    checkpoint location.
    """
    work = new_run_dir(spark, "snapshot-publish")
    master = master_snapshot(spark, data_dir, AS_OF, DEFAULT_PROVIDER)
    out = publish(spark, master, read_stored_bars(spark, data_dir), f"{work}/snapshots",
                  snapshot_name, update_latest)
    return out.select(*MANIFEST_COLUMNS)


def refresh_and_publish(spark: SparkSession, data_dir: str, snapshot_name: str | None = None
                        ) -> DataFrame:
    """Refresh a bar store from the landed responses, then publish it.

    The stored bars are loaded into a per-symbol store in a fresh run
    folder, the refresh replaces saved symbols only (failed ones keep their
    older bars and stay in the snapshot), statuses go to the audit log, and
    the snapshot with its manifest and ``latest`` pointer follows.
    """
    work = new_run_dir(spark, "refresh-and-publish")
    store = f"{work}/store"
    init_bar_store(read_stored_bars(spark, data_dir), store)
    run_daily_refresh(spark, data_dir, store, f"{work}/audit/refresh")
    master = master_snapshot(spark, data_dir, AS_OF, DEFAULT_PROVIDER)
    out = publish(spark, master, read_bar_store(spark, store), f"{work}/snapshots", snapshot_name)
    return out.select(*MANIFEST_COLUMNS)


def snapshot_dataset_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a refresh changes in each column of the research dataset.

    The stores before and after it are published as snapshots below a fresh run folder, and
    a dataset is built from each as read back through its manifest.
    """
    snapshots = f"{new_run_dir(spark, 'snapshot-diff')}/snapshots"
    refreshed = refreshed_bars_for(spark, data_dir).select("code", iso(F.col("date")).alias("date"), *BAR_VALUES)
    stores = {PREVIOUS: read_stored_bars(spark, data_dir), AS_OF: refreshed}
    for day, bars in stores.items():
        publish(spark, master_snapshot(spark, data_dir, day, DEFAULT_PROVIDER), bars, snapshots, day)
    before, after = (clean_bars(open_snapshot(spark, f"{snapshots}/{day}").bars) for day in stores)
    return compare_bars(before, after, FEATURE_COLUMNS + TARGET_COLUMNS, HORIZON, THRESHOLD)
