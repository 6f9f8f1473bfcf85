import datetime as dt
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barforge.plans.snapshot import (SnapshotError, latest_snapshot, publish,
                                     read_latest_snapshot, read_snapshot)
from barforge.schema import BAR_COLUMNS, DATASET_COLUMNS
from barforge.sources.sinks import read_dataset, write_dataset

BAR_SCHEMA = ", ".join(f"{c} {'string' if c in ('code', 'date') else 'double'}" for c in BAR_COLUMNS)


def bars(spark, code, dates):
    return spark.createDataFrame([(code, d, 1.0, 2.0, 0.5, 1.5, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)
                                  for d in dates], BAR_SCHEMA)


def test_publish_writes_manifest_last_and_moves_latest(spark, tmp_path):
    master = spark.createDataFrame([("600519", "茅台", "SH", "2001-08-27")],
                                   "code string, name string, exchange string, list_date string")
    data = bars(spark, "600519", ["2021-06-16", "2026-06-16"]).unionByName(
        bars(spark, "000001", ["2022-01-01", "2026-06-15", "bad-date"]))
    root = str(tmp_path / "snapshots")
    man = publish(spark, master, data, root, "s1").collect()[0]
    assert man["symbols"] == ["000001", "600519"] and man["symbol_count"] == 2
    assert (man["start_date"], man["end_date"]) == (dt.date(2021, 6, 16), dt.date(2026, 6, 16))
    assert (man["adjust"], man["frequency"], man["daily_bars_path"]) == ("qfq", "1d", "daily_bars")
    assert latest_snapshot(spark, root) == "s1"
    publish(spark, master, bars(spark, "600519", ["2024-01-02"]), root, "s2")
    assert latest_snapshot(spark, root) == "s2"
    assert read_latest_snapshot(spark, root).count() == 1
    publish(spark, master, data, root, "s2", update_latest=False)
    assert read_snapshot(spark, f"{root}/s2").count() == 5
    assert read_snapshot(spark, f"{root}/s2", ["1"]).count() == 3


def test_reading_a_snapshot_needs_its_master_and_manifest(spark, tmp_path):
    from barforge.plans.snapshot import current_version_dir, open_snapshot

    root = str(tmp_path / "snapshots")
    bars = spark.createDataFrame([("000001", "2024-01-02", *[1.0] * 10)], BAR_SCHEMA)
    master = spark.createDataFrame([("000001", "Test Bank")], "code string, name string")
    publish(spark, master, bars, root, "whole")
    assert [tuple(r) for r in open_snapshot(spark, f"{root}/whole").master.collect()] == [("000001", "Test Bank")]
    for name, lost in (("one", "master"), ("two", "daily_bars"), ("three", "manifest")):
        publish(spark, master, bars, root, name)
        base = current_version_dir(spark, f"{root}/{name}")
        (tmp_path / "lost").mkdir(exist_ok=True)
        Path(base, lost).rename(tmp_path / "lost" / name)
        with pytest.raises(SnapshotError, match=lost):
            read_snapshot(spark, f"{root}/{name}")
    publish(spark, master, bars, root, "elsewhere", source={"metadata_path": str(tmp_path / "lost" / "one")})
    assert open_snapshot(spark, f"{root}/elsewhere").master.count() == 1


def test_comparing_datasets(spark):
    from barforge.operators.dataset import compare_datasets

    kind = "code string, date string, x double, y double"
    a = spark.createDataFrame([("1", "a", 1.0, None), ("1", "b", 2.0, 5.0), ("2", "a", 3e6, 1.0)], kind)
    b = spark.createDataFrame([("1", "a", 1.0000001, 1.0), ("1", "b", 2.5, None), ("3", "a", 1.0, 1.0)], kind)
    got = {r["column_name"]: tuple(r)[1:] for r in compare_datasets(a, b, ["x", "y"]).collect()}
    assert got == {"x": (2, 1, 1, 1, 0.5), "y": (0, 0, 2, 2, None)}
    assert [tuple(r) for r in compare_datasets(a, a, ["x"]).collect()] == [("x", 3, 0, 0, 0, None)]


def test_compared_bars_are_not_shuffled_again_with_their_features(spark, capsys):
    from barforge.operators.dataset import compare_bars
    from barforge.schema import BAR_VALUES, FEATURE_COLUMNS

    kind = "code string, date date, " + ", ".join(f"{c} double" for c in BAR_VALUES)
    before, after = (spark.createDataFrame([], kind).repartition("code") for _ in range(2))
    changes = compare_bars(before, after, FEATURE_COLUMNS)
    changes.explain()
    # One shuffle by code for each side, and one of the counts per column.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3
    assert {tuple(r)[1:] for r in changes.collect()} == {(0, 0, 0, 0, None)} and changes.count() == 20


def test_reading_a_snapshot_fails_on_missing_or_empty_symbols(spark, tmp_path):
    from barforge.plans.snapshot import current_version_dir

    master = spark.createDataFrame([("x",)], "code string")
    root = str(tmp_path / "snapshots")
    for name in ("broken", "empty"):
        publish(spark, master, bars(spark, "600519", ["2024-01-02"]), root, name)
    # Manifests rewritten by hand to stand for a damaged snapshot.
    broken = current_version_dir(spark, f"{root}/broken")
    man = spark.read.json(f"{broken}/manifest")
    man.withColumn("symbols", F.array(F.lit("600519"), F.lit("000001"))) \
        .write.mode("overwrite").json(f"{broken}/manifest.new")
    spark.read.json(f"{broken}/manifest.new").write.mode("overwrite").json(f"{broken}/manifest")
    with pytest.raises(SnapshotError, match="000001"):
        read_snapshot(spark, f"{root}/broken")
    empty = current_version_dir(spark, f"{root}/empty")
    spark.read.json(f"{empty}/manifest").withColumn("symbols", F.array().cast("array<string>")) \
        .write.mode("overwrite").json(f"{empty}/manifest.new")
    spark.read.json(f"{empty}/manifest.new").write.mode("overwrite").json(f"{empty}/manifest")
    with pytest.raises(SnapshotError, match="no symbols"):
        read_snapshot(spark, f"{root}/empty")
    with pytest.raises(SnapshotError):
        publish(spark, master, bars(spark, "1", ["2024-01-02"]), root, "latest")


def test_republishing_a_name_keeps_the_old_version_until_the_new_one_commits(spark, tmp_path):
    from barforge.plans.snapshot import current_version_dir

    master = spark.createDataFrame([("x",)], "code string")
    root = str(tmp_path / "snapshots")
    publish(spark, master, bars(spark, "600519", ["2024-01-02"]), root, "daily")
    first = current_version_dir(spark, f"{root}/daily")
    publish(spark, master, bars(spark, "000001", ["2024-01-03", "2024-01-04"]), root, "daily")
    assert current_version_dir(spark, f"{root}/daily") != first
    assert read_snapshot(spark, f"{root}/daily").count() == 2
    assert spark.read.parquet(f"{first}/daily_bars").count() == 1


def dataset_rows(spark, code, n):
    schema = ", ".join(
        f"{c} {'date' if c == 'date' else 'string' if c == 'code' else 'bigint' if c == 'label' else 'double'}"
        for c in DATASET_COLUMNS)
    rows = [tuple(dt.date(2024, 1, i + 1) if c == "date" else code if c == "code" else
                  0 if c == "label" else float(i) for c in DATASET_COLUMNS) for i in range(n)]
    return spark.createDataFrame(rows, schema)


def test_dataset_export_replaces_a_symbol_and_keeps_schema(spark, tmp_path):
    out = str(tmp_path / "dataset")
    write_dataset(dataset_rows(spark, "600000", 2).unionByName(dataset_rows(spark, "000001", 3)), out)
    write_dataset(dataset_rows(spark, "600000", 4), out)
    back = read_dataset(spark, out, dataset_rows(spark, "x", 1).schema)
    counts = {r["code"]: r["count"] for r in back.groupBy("code").count().collect()}
    assert counts == {"600000": 4, "000001": 3}
    assert back.columns == DATASET_COLUMNS
    assert dict(back.dtypes)["code"] == "string"


def expected_manifest(bars_pdf):
    parsed = pd.to_datetime(bars_pdf["date"], format="%Y-%m-%d", errors="coerce")
    return sorted(bars_pdf["code"].unique()), parsed.min().date(), parsed.max().date()


def test_manifest_query_matches_the_stored_bars(spark, data_root):
    from barforge.plans.snapshot import snapshot_manifest

    path = f"{data_root}/odd"
    row = snapshot_manifest(spark, path).first()
    symbols, start, end = expected_manifest(pd.read_parquet(f"{path}/daily_bars.parquet"))
    assert row["symbols"] == symbols and row["symbol_count"] == len(symbols)
    assert (row["start_date"], row["end_date"]) == (start, end)


def test_refresh_then_publish_describes_the_refreshed_store(spark, data_root):
    from barforge.plans.refresh import daily_bar_refresh, refreshed_store_for
    from barforge.plans.snapshot import refresh_and_publish

    path = f"{data_root}/odd"
    row = refresh_and_publish(spark, path, snapshot_name="odd-run").first()
    store = refreshed_store_for(spark, path).toPandas()
    symbols, start, end = expected_manifest(store)
    assert row["snapshot_name"] == "odd-run"
    assert row["symbols"] == symbols and row["symbol_count"] == len(symbols)
    assert (row["start_date"], row["end_date"]) == (start, end)
    failed = {r["code"] for r in daily_bar_refresh(spark, path).collect() if r["status"] == "failed"}
    stored = set(pd.read_parquet(f"{path}/daily_bars.parquet")["code"])
    # Failed symbols keep their older bars and so stay in the snapshot.
    assert (failed & stored) <= set(row["symbols"])
