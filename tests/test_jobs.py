import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barforge.plans.dataset import run_factor_dataset, run_factor_dataset_symbol
from barforge.plans.master import (MasterValidationError, run_master_clean,
                                   run_master_drift_check, run_master_from_listings,
                                   run_master_from_quote_pages, run_master_refresh_and_clean,
                                   run_master_validate)
from barforge.schema import BAR_COLUMNS, DATASET_COLUMNS
from barforge.sources.sinks import read_dataset, read_master, write_master

BAR_SCHEMA = ", ".join(f"{c} {'string' if c in ('code', 'date') else 'double'}" for c in BAR_COLUMNS)
MASTER_SCHEMA = "line_no long, code string, name string, exchange string, list_date string"


def series(spark, code, n, bad_day=None):
    rows = []
    for i in range(n):
        c = 10 + 10 * i / (n - 1) + math.sin(i / 3)
        high = 0.0 if i == bad_day else c + 0.5
        rows.append((code, (dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat(), c - 0.1,
                     high, c - 0.5, c, 1000.0 + i, c * 1000, 1.0, 0.01, 0.1, 0.5))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_factor_dataset_job_writes_per_code_and_reruns_cleanly(spark, tmp_path):
    raw = (series(spark, "000001", 60).unionByName(series(spark, "000002", 30))
           .unionByName(series(spark, "000003", 60, bad_day=7)))
    out, audit = str(tmp_path / "dataset"), str(tmp_path / "audit")
    for _ in range(2):
        report = {r["code"]: r["status"] for r in run_factor_dataset(spark, raw, out, audit).collect()}
    assert report == {"000001": "ok", "000002": "too_short", "000003": "rejected"}
    written = read_dataset(spark, out, StructType.fromDDL(DATASET))
    assert written.count() == 60 - 38
    assert set(written.columns) == set(DATASET_COLUMNS)
    rejected = spark.read.parquet(f"{audit}/cleaning").where(F.col("code") == "000003").first()
    assert rejected["rule"] == "high_vs_open_close" and rejected["n"] == 1


def test_single_symbol_job_fails_with_the_reason(spark, tmp_path):
    raw = series(spark, "000001", 60).unionByName(series(spark, "000002", 30))
    out = str(tmp_path / "one")
    assert run_factor_dataset_symbol(spark, raw, "1", out).count() == 22
    with pytest.raises(ValueError, match="too_short"):
        run_factor_dataset_symbol(spark, raw, "2", out)
    with pytest.raises(ValueError, match="no bars"):
        run_factor_dataset_symbol(spark, raw, "3", out)
    bad = series(spark, "000004", 60, bad_day=7)
    with pytest.raises(ValueError, match="high_vs_open_close on 1 bars .first: 2024-01-08"):
        run_factor_dataset_symbol(spark, bad, "4", out)


def master(spark, rows):
    return spark.createDataFrame(rows, MASTER_SCHEMA)


GOOD = [(1, "600519", "贵州茅台", "SH", "2001-08-27"), (2, "000001", "平安银行", "SZ", "1991-04-03")]


def test_validate_job_audits_and_fails_on_errors(spark, tmp_path):
    audit = str(tmp_path / "audit")
    assert run_master_validate(spark, master(spark, GOOD), audit, min_rows=1, max_rows=10).count() == 0
    with pytest.raises(MasterValidationError, match="row_count"):
        run_master_validate(spark, master(spark, GOOD), audit)
    with pytest.raises(MasterValidationError, match="duplicate_code"):
        run_master_validate(spark, master(spark, GOOD + [(3, *GOOD[0][1:])]), audit,
                            min_rows=1, max_rows=10)
    logged = spark.read.parquet(audit)
    assert logged.select("run_time").distinct().count() >= 1
    assert logged.where(F.col("rule") == "duplicate_code").count() == 1


def test_clean_job_rewrites_only_when_needed(spark, tmp_path):
    store = str(tmp_path / "master")
    write_master(master(spark, GOOD + [(3, None, "x", "SZ", "2001-01-01")]), store, "akshare")
    dry = run_master_clean(spark, store, "akshare", dry_run=True).first()
    assert dry["removed"] == 1 and read_master(spark, store, "akshare").count() == 3
    run_master_clean(spark, store, "akshare")
    assert read_master(spark, store, "akshare").count() == 2
    again = run_master_clean(spark, store, "akshare").first()
    assert again["removed"] == 0 and read_master(spark, store, "akshare").count() == 2


def test_drift_job_fails_on_removed_codes(spark, tmp_path):
    audit = str(tmp_path / "audit")
    with pytest.raises(MasterValidationError, match="removed_codes"):
        run_master_drift_check(spark, master(spark, GOOD[:1]), master(spark, GOOD), audit)
    assert spark.read.parquet(audit).first()["rule"] == "removed_codes"


def page_rows(spark):
    diff = [{"f12": "600000", "f14": " b ", "f26": 20200101}, {"f12": "000001", "f14": "a", "f26": "-"}]
    body = "cb(" + json.dumps({"rc": 0, "data": {"total": 2, "diff": diff}}) + ");"
    t = dt.datetime(2026, 6, 30, 8)
    return spark.createDataFrame(
        [(1, 1, 1, 100, t, body), (2, 1, 1, 100, t - dt.timedelta(minutes=1), "cb({bad")],
        "page_id long, request_id long, page_no int, page_size int, fetched_at timestamp_ntz, body string")


def test_quote_page_jobs_write_sorted_master_and_quarantine(spark, tmp_path):
    store, quarantine, audit = str(tmp_path / "m"), str(tmp_path / "q"), str(tmp_path / "a")
    run_master_from_quote_pages(spark, page_rows(spark), store, quarantine)
    assert [r["code"] for r in read_master(spark, store, "eastmoney").collect()] == ["000001", "600000"]
    assert spark.read.parquet(f"{quarantine}/malformed_pages").first()["page_id"] == 2
    run_master_refresh_and_clean(spark, page_rows(spark), store, audit)
    assert read_master(spark, store, "eastmoney").count() == 2
    assert spark.read.parquet(audit).where(F.col("rule") == "row_count").count() == 1


def test_listings_job_stores_master(spark, tmp_path):
    names = spark.createDataFrame([("600000", "a"), ("000001", "b")], "code string, name string")
    sh = spark.createDataFrame([("600000", "a", "20010102")], "sec_code string, sec_short_name string, listed_on string")
    sz = spark.createDataFrame([], "board string, a_code string, a_short_name string, a_listed_on string")
    bj = spark.createDataFrame([], "sec_code string, sec_short_name string, listed_on string")
    store = str(tmp_path / "m")
    run_master_from_listings(spark, names, sh, sz, bj, store)
    got = sorted((r["code"], r["list_date"] or "") for r in read_master(spark, store, "akshare").collect())
    assert got == [("000001", ""), ("600000", "2001-01-02")]


def test_factor_dataset_job_fails_when_nothing_yields(spark, tmp_path):
    with pytest.raises(ValueError, match="no symbol yields"):
        run_factor_dataset(spark, series(spark, "000009", 20), str(tmp_path / "d"))


def test_master_whose_every_row_goes_is_stored_empty(spark, tmp_path):
    store = str(tmp_path / "master")
    write_master(master(spark, [(1, None, "x", "SZ", "2001-01-01")]), store, "akshare")
    assert run_master_clean(spark, store, "akshare").collect()[0]["removed"] == 1
    assert read_master(spark, store, "akshare").count() == 0


DATASET = ", ".join(f"{c} {({'date': 'date', 'code': 'string', 'label': 'bigint'}).get(c, 'double')}"
                    for c in DATASET_COLUMNS)


def test_symbol_that_no_longer_yields_rows_loses_its_earlier_output(spark, tmp_path):
    out = str(tmp_path / "dataset")
    other = series(spark, "000002", 60)
    run_factor_dataset(spark, series(spark, "000001", 60).unionByName(other), out)
    shorter = series(spark, "000001", 30).unionByName(other)
    for _ in range(2):
        report = {r["code"]: r["status"] for r in run_factor_dataset(spark, shorter, out).collect()}
        assert report == {"000001": "too_short", "000002": "ok"}
        left = read_dataset(spark, out, StructType.fromDDL(DATASET)).select("code").distinct().collect()
        assert [r["code"] for r in left] == ["000002"]
