import datetime as dt
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barforge.operators import refresh as ops
from barforge.plans.refresh import init_bar_store, run_daily_refresh
from barforge.schema import BAR_COLUMNS, VENDOR_FIELDS
from barforge.sources.sinks import read_bar_store, write_bar_store

AS_OF = "2026-06-16"
MASTER_SCHEMA = ("snapshot_date date, provider string, line_no long, code string, name string, "
                 "exchange string, list_date string")
LOG_SCHEMA = "fetch_id long, code string, run_date date, fetched_at timestamp_ntz, error string"
VENDOR_SCHEMA = ("fetch_id long, code string, trade_day string, px_open string, px_high string, "
                 "px_low string, px_close string, vol string, amt string, amp_pct string, "
                 "chg_pct string, chg string, turn_pct string")
BAR_SCHEMA = ", ".join(f"{c} {'string' if c in ('code', 'date') else 'double'}" for c in BAR_COLUMNS)


def weekdays(start, end):
    d, out = start, []
    while d <= end:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def vendor_rows(fetch_id, code, days, close="10.3"):
    return [(fetch_id, code, d.isoformat(), "10.1", "10.5", "10.0", close, "1000", "10300",
             "5.0", "1.2", "0.12", "0.8") for d in days]


def master(spark, rows, snapshot=AS_OF):
    return spark.createDataFrame(
        [(dt.date.fromisoformat(snapshot), "akshare", i + 1, *r) for i, r in enumerate(rows)],
        MASTER_SCHEMA)


def test_windows_and_skips(spark):
    uni = spark.createDataFrame([("600519", "2001-08-27"), ("000001", "2024-01-01"),
                                 ("300750", None), ("300751", "bad-date")],
                                "code string, list_date string")
    got = {r["code"]: r for r in ops.refresh_windows(uni, AS_OF).collect()}
    assert got["600519"]["start_date"] == dt.date(2021, 6, 16)
    assert got["000001"]["start_date"] == dt.date(2024, 1, 1)
    assert got["300750"]["status"] == "skipped"
    assert got["300750"]["skip_reason"] == "invalid list_date=None"
    assert got["300751"]["skip_reason"] == "invalid list_date='bad-date'"


def test_top_k_and_symbol_filter(spark):
    uni = spark.createDataFrame([("600519",), ("000001",), ("300750",)], "code string")
    assert [r["code"] for r in ops.top_k(uni, top=2).orderBy("rank").collect()] == ["000001", "300750"]
    assert [r["code"] for r in ops.top_k(uni, symbols=["1", "600519"]).orderBy("rank").collect()] == \
        ["000001", "600519"]
    assert ops.top_k(uni, symbols=[]).count() == 0
    with pytest.raises(ValueError):
        ops.top_k(uni, top=0)


def landing(spark):
    """Three listed symbols, one with a source error, plus coverage edge cases."""
    start, end = dt.date(2021, 6, 16), dt.date(2026, 6, 16)
    m = master(spark, [("600519", "茅台", "SH", "2001-08-27"), ("000001", "平安", "SZ", "2024-01-01"),
                       ("300750", "宁德", "SZ", "2018-06-11"), ("600000", "浦发", "SH", "2001-01-01"),
                       ("600001", "x", "SH", "2001-01-01"), ("600002", "y", "SH", "2001-01-01"),
                       ("600003", "z", "SH", "bad-date")])
    at = dt.datetime(2026, 6, 16, 16, 0)
    log = [(1, "600519", dt.date(2026, 6, 16), at, None),
           (2, "000001", dt.date(2026, 6, 16), at, None),
           (3, "300750", dt.date(2026, 6, 16), at, "HTTPError: 502 Bad Gateway"),
           (4, "600000", dt.date(2026, 6, 16), at, None),
           (5, "600001", dt.date(2026, 6, 16), at, None),
           (6, "600002", dt.date(2026, 6, 16), at, None),
           (7, "600519", dt.date(2026, 6, 16), at - dt.timedelta(hours=1), "retried later")]
    vendor = (vendor_rows(1, "600519", weekdays(start, end))
              + vendor_rows(2, "000001", weekdays(dt.date(2024, 1, 1), end))
              + vendor_rows(5, "600001", weekdays(dt.date(2021, 6, 24), end))
              + vendor_rows(6, "600002", weekdays(start, dt.date(2026, 6, 8)))
              + [(6, "600002", "bad-date", *["1"] * 10)])
    return (m, spark.createDataFrame(log, LOG_SCHEMA), spark.createDataFrame(vendor, VENDOR_SCHEMA))


def test_statuses_and_reasons(spark):
    m, log, vendor = landing(spark)
    from barforge.sources.tables import master_universe
    windows = ops.refresh_windows(master_universe(m), AS_OF)
    got = {r["code"]: (r["status"], r["reason"]) for r in
           ops.refresh_statuses(windows, log, vendor, AS_OF).collect()}
    assert got["600519"] == ("saved", None)
    assert got["000001"] == ("saved", None)
    assert got["300750"] == ("failed", "HTTPError: 502 Bad Gateway")
    assert got["600000"] == ("failed", "daily bars are empty")
    assert got["600001"] == ("failed", "daily bars start too late: first_date=2021-06-24, "
                                       "expected_on_or_before=2021-06-23")
    assert got["600002"] == ("failed", "daily bars end too early: last_date=2026-06-08, "
                                       "expected_on_or_after=2026-06-09")
    assert got["600003"] == ("skipped", "invalid list_date='bad-date'")
    report = ops.refresh_report(ops.refresh_statuses(windows, log, vendor, AS_OF)).collect()[0]
    assert (report["total"], report["saved"], report["skipped"], report["failed"]) == (7, 2, 1, 4)
    assert report["failed_codes"] == ["300750", "600000", "600001", "600002"]
    assert report["skipped_reasons"] == {"600003": "invalid list_date='bad-date'"}


def test_refresh_job_replaces_saved_symbols_only(spark, tmp_path):
    m, log, vendor = landing(spark)
    data = str(tmp_path / "landing")
    m.write.parquet(f"{data}/master_snapshots.parquet")
    log.write.parquet(f"{data}/fetch_log.parquet")
    vendor.write.parquet(f"{data}/vendor_bars.parquet")
    old = spark.createDataFrame(
        [("600519", "2020-01-02", 1.0, 2.0, 0.5, 1.5, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
         ("300750", "2020-01-02", 1.0, 2.0, 0.5, 1.5, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
         ("999999", "2020-01-02", 1.0, 2.0, 0.5, 1.5, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)], BAR_SCHEMA)
    store = str(tmp_path / "store")
    init_bar_store(old, store)
    audit = str(tmp_path / "audit")
    for _ in range(2):
        run_daily_refresh(spark, data, store, audit, as_of=AS_OF)
    bars = read_bar_store(spark, store)
    counts = {r["code"]: r["count"] for r in bars.groupBy("code").count().collect()}
    assert counts["300750"] == 1 and counts["999999"] == 1
    assert counts["600519"] == len(weekdays(dt.date(2021, 6, 16), dt.date(2026, 6, 16)))
    assert bars.where((F.col("code") == "600519") & (F.col("date") == "2020-01-02")).count() == 0
    assert spark.read.parquet(audit).where(F.col("code") == "300750").count() == 2


def test_partial_refresh_by_top_and_symbols(spark, tmp_path):
    m, log, vendor = landing(spark)
    data = str(tmp_path / "landing")
    m.write.parquet(f"{data}/master_snapshots.parquet")
    log.write.parquet(f"{data}/fetch_log.parquet")
    vendor.write.parquet(f"{data}/vendor_bars.parquet")
    store, audit = str(tmp_path / "store"), str(tmp_path / "audit")
    first_two = run_daily_refresh(spark, data, store, audit, as_of=AS_OF, top=2)
    assert sorted(r["code"] for r in first_two.collect()) == ["000001", "300750"]
    chosen = run_daily_refresh(spark, data, store, audit, as_of=AS_OF, symbols=["600519", "1"])
    assert sorted(r["code"] for r in chosen.collect()) == ["000001", "600519"]
    assert {r["code"] for r in read_bar_store(spark, store).collect()} == {"000001", "600519"}


def test_bar_store_overwrite_is_per_symbol(spark, tmp_path):
    store = str(tmp_path / "store")
    row = ("a", "2024-01-02", 1.0, 2.0, 0.5, 1.5, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)
    write_bar_store(spark.createDataFrame([row, ("000001", *row[1:])], BAR_SCHEMA), store)
    write_bar_store(spark.createDataFrame([("000001", "2024-01-03", *row[2:])], BAR_SCHEMA), store)
    assert not list(Path(store).glob("**/code=*"))  # no folder per symbol
    got = sorted((r["code"], r["date"]) for r in read_bar_store(spark, store).collect())
    assert got == [("000001", "2024-01-03"), ("a", "2024-01-02")]


def test_landing_summary_and_latest_response(spark):
    at = dt.datetime(2026, 6, 30, 9, 0)
    log = spark.createDataFrame([
        (1, "000001", dt.date(2026, 6, 30), at, "boom"),
        (2, "000001", dt.date(2026, 6, 30), at + dt.timedelta(hours=8), None),
        (3, "000002", dt.date(2026, 6, 30), at, "boom"),
        (4, "000003", dt.date(2026, 6, 19), at, None),
        (5, "000003", dt.date(2026, 6, 19), at, None)], LOG_SCHEMA)
    vendor = spark.createDataFrame(vendor_rows(2, "000001", [dt.date(2026, 6, 29)] * 3)
                                   + vendor_rows(5, "000003", [dt.date(2026, 6, 18)]), VENDOR_SCHEMA)
    runs = {r["run_date"].isoformat(): r for r in ops.landing_summary(log, vendor).collect()}
    r30 = runs["2026-06-30"]
    assert (r30["requests"], r30["failed_requests"], r30["codes"], r30["retried_codes"],
            r30["codes_without_success"], r30["rows"]) == (3, 2, 2, 1, 1, 3)
    latest = {(r["code"], r["run_date"].isoformat()): r for r in
              ops.latest_responses(log, vendor).collect()}
    assert latest[("000001", "2026-06-30")]["fetch_id"] == 2
    assert latest[("000001", "2026-06-30")]["attempts"] == 2
    assert latest[("000003", "2026-06-19")]["fetch_id"] == 5
    assert latest[("000003", "2026-06-19")]["rows"] == 1


def test_single_scan_store_equals_deduplicated_union(spark, data_root):
    from barforge.operators.bars import dedup_bars
    from barforge.plans.refresh import refreshed_bars_for, refreshed_store_for

    path = f"{data_root}/odd"
    union = dedup_bars(refreshed_store_for(spark, path)).drop("removed")
    single = refreshed_bars_for(spark, path).withColumn("date", F.to_date("date"))
    cols = union.columns
    assert sorted(map(tuple, union.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, single.select(*cols).collect()), key=repr)


def test_readjustment_factor_is_a_median_of_positive_closes(spark):
    from barforge.operators.refresh import readjustment_factors

    kind = "code string, date string, close double"
    old = spark.createDataFrame([("1", str(d), 10.0) for d in range(5)] + [("2", "0", 4.0), ("2", "1", 0.0), ("3", "0", None)], kind)
    new = spark.createDataFrame([("1", str(d), 10.0 if d else 11.0) for d in range(6)]
                                + [("2", "0", 2.0), ("2", "1", 2.0), ("3", "0", 1.0), ("4", "0", 1.0)], kind)
    got = {r["code"]: tuple(r)[1:] for r in readjustment_factors(old, new).collect()}
    assert got == {"1": (5, 1, 1.0), "2": (1, 1, 0.5)}


def test_readjustments_are_stored_once_per_run(spark, data_root, tmp_path):
    from barforge.plans.refresh import price_readjustments, run_price_readjustments

    path, out = f"{data_root}/sf0.001", str(tmp_path / "factors")
    for day in ("2026-06-19", "2026-06-30", "2026-06-30"):
        run_price_readjustments(spark, path, out, day)
    stored = spark.read.parquet(out)
    assert stored.where("run_date = '2026-06-30'").count() == price_readjustments(spark, path).count()
    assert stored.select("run_date").distinct().count() == 2


def test_vendor_rows_are_read_by_compiled_code(spark, capsys):
    day = dt.date(2026, 6, 30)
    responses = spark.createDataFrame([("000001", 1, None, day, day)],
                                      "code string, fetch_id long, error string, start_date date, end_date date")
    fields = list(VENDOR_FIELDS.values())
    # Made-up vendor rows: a plain one, a spaced one and one outside the window.
    vendor = spark.createDataFrame(
        [(1, "1", "2026-06-30", *["-1.5"] * 10), (1, "1", " 2026/6/30 ", *["\u3000.5\u0085"] * 10), (1, "1", "2026-07-01", *["1"] * 10)],
        "fetch_id long, code string, trade_day string, " + ", ".join(f"{c} string" for c in fields))
    bars = ops.window_bars(responses, vendor)
    assert sorted(tuple(r)[2:] for r in bars.collect()) == [(day, *[-1.5] * 10), (day, *[0.5] * 10)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the adaptive plan has no code before it runs
    try:
        ops.window_bars(responses, vendor).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM interprets larger methods
