import datetime as dt

import pytest
from pyspark.sql import functions as F

from barforge.sources import quote_pages
from barforge.streaming import fetch_status, quote_pages_master, vendor_upsert

LOG_SCHEMA = "fetch_id long, code string, run_date date, fetched_at timestamp_ntz, error string"
VENDOR_SCHEMA = ("fetch_id long, code string, trade_day string, px_open string, px_high string, "
                 "px_low string, px_close string, vol string, amt string, amp_pct string, "
                 "chg_pct string, chg string, turn_pct string")


def vrow(fetch_id, day, close, vol="1000"):
    return (fetch_id, "600000", day, "10.0", "11.0", "9.0", close, vol, "1", "1", "1", "1", "1")


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()


def test_vendor_upsert_prefers_latest_response_whatever_the_arrival(spark, tmp_path):
    landing = str(tmp_path / "vendor")
    log_dir = str(tmp_path / "log")
    work = str(tmp_path / "work")
    t = dt.datetime(2026, 6, 30, 9, 0)
    land(spark, [(1, "600000", dt.date(2026, 6, 30), t, None),
                 (2, "600000", dt.date(2026, 6, 30), t + dt.timedelta(hours=6), None)], LOG_SCHEMA, log_dir)
    # The later response lands first; the earlier one arrives afterwards.
    land(spark, [vrow(2, "2026-06-29", "10.5"), vrow(2, "2026-06-29", "10.4"),
                 vrow(2, "2026/6/30", "10.6")], VENDOR_SCHEMA, landing)
    run(vendor_upsert.start(spark, landing, log_dir, work))
    land(spark, [vrow(1, "2026-06-29", "9.9"), vrow(1, "2026-06-26", "9.8"),
                 vrow(3, "2026-06-25", "1.0"), vrow(2, "bad-date", "1")], VENDOR_SCHEMA, landing)
    run(vendor_upsert.start(spark, landing, log_dir, work))
    got = {r["date"].isoformat(): (r["close"], r["fetch_id"]) for r in
           vendor_upsert.read_store(spark, work).collect()}
    assert got == {"2026-06-29": (10.4, 2), "2026-06-30": (10.6, 2), "2026-06-26": (9.8, 1)}
    # The request of fetch 3 gets logged later; its held-back row is applied then.
    land(spark, [(3, "600000", dt.date(2026, 6, 30), t - dt.timedelta(hours=1), None)], LOG_SCHEMA, log_dir)
    land(spark, [vrow(2, "2026-06-29", "10.4")], VENDOR_SCHEMA, landing)
    run(vendor_upsert.start(spark, landing, log_dir, work))
    store = vendor_upsert.read_store(spark, work)
    assert store.where(F.col("date") == F.lit(dt.date(2026, 6, 25))).first()["close"] == 1.0
    assert store.count() == 4


def test_fetch_status_counts_each_row_once_across_restarts(spark, tmp_path):
    landing = str(tmp_path / "log")
    work = str(tmp_path / "work")
    t = dt.datetime(2026, 6, 30, 9, 0)
    land(spark, [(1, "000001", dt.date(2026, 6, 30), t, "boom")], LOG_SCHEMA, landing)
    run(fetch_status.start(spark, landing, work))
    land(spark, [(2, "000001", dt.date(2026, 6, 30), t + dt.timedelta(hours=1), None),
                 (3, "000002", dt.date(2026, 6, 19), t, "boom")], LOG_SCHEMA, landing)
    run(fetch_status.start(spark, landing, work))
    run(fetch_status.start(spark, landing, work))
    # A late row of the earlier run still counts.
    land(spark, [(4, "000002", dt.date(2026, 6, 19), t + dt.timedelta(days=12), None)], LOG_SCHEMA, landing)
    run(fetch_status.start(spark, landing, work))
    got = {(r["run_date"].isoformat(), r["code"]): r for r in fetch_status.read_status(spark, work).collect()}
    one = got[("2026-06-30", "000001")]
    assert (one["attempts"], one["last_error"], one["ever_succeeded"]) == (2, None, True)
    two = got[("2026-06-19", "000002")]
    assert (two["attempts"], two["last_error"], two["ever_succeeded"]) == (2, None, True)


def test_quote_page_stream_equals_batch_result(spark, tmp_path):
    import json

    def body(total, codes):
        diff = [{"f12": c, "f14": " n" + c, "f26": 20200101} for c in codes]
        return "cb(" + json.dumps({"rc": 0, "data": {"total": total, "diff": diff}}) + ");"

    t = dt.datetime(2026, 6, 30, 8, 0)
    schema = "page_id long, request_id long, page_no int, page_size int, fetched_at timestamp_ntz, body string"
    first = [(1, 1, 2, 2, t, body(3, ["000003"])), (2, 1, 1, 2, t, "cb({\"rc\":0,\"da")]
    later = [(3, 1, 1, 2, t + dt.timedelta(minutes=1), body(3, ["000001", "000002"])),
             (4, 1, 2, 2, t + dt.timedelta(minutes=2), body(3, ["000004"]))]
    landing = str(tmp_path / "pages")
    work = str(tmp_path / "work")
    land(spark, first, schema, landing)
    run(quote_pages_master.start(spark, landing, work))
    land(spark, later, schema, landing)
    run(quote_pages_master.start(spark, landing, work))
    streamed = sorted(tuple(r) for r in quote_pages_master.read_master(spark, work).collect())
    batch = sorted(tuple(r) for r in quote_pages.master_rows(
        spark.createDataFrame(first + later, schema)).collect())
    assert streamed == batch
    assert [r[3] for r in streamed] == ["000001", "000002", "000004"]
    assert spark.read.parquet(f"{work}/quarantine").count() == 1


@pytest.mark.parametrize("lost_write", ["store", "pending"])
def test_a_batch_that_fails_at_a_write_loses_nothing(spark, tmp_path, monkeypatch, lost_write):
    log_dir, work = str(tmp_path / "l"), str(tmp_path / "w")
    t = dt.datetime(2026, 6, 30, 9, 0)
    land(spark, [(1, "600000", dt.date(2026, 6, 30), t, None)], LOG_SCHEMA, log_dir)
    store, pending = f"{work}/store", f"{work}/pending"

    def upsert(rows, batch_id):
        vendor_upsert.upsert_batch(spark, spark.createDataFrame(rows, VENDOR_SCHEMA), batch_id, log_dir, store, pending)

    def stored():
        return sorted((r["date"].isoformat(), r["close"]) for r in vendor_upsert.read_store(spark, work).collect())

    # Requests 2 and 3 are not logged yet, so their rows are held back.
    upsert([vrow(2, "2026-06-25", "5.0"), vrow(3, "2026-06-24", "4.0")], 0)
    assert stored() == [] and vendor_upsert.held_back(spark, pending, 0).count() == 2
    land(spark, [(2, "600000", dt.date(2026, 6, 30), t, None)], LOG_SCHEMA, log_dir)
    second = [vrow(1, "2026-06-26", "6.0")]
    write = vendor_upsert.write_changes

    def failing_write(rows, folder, batch_id):
        if folder.endswith(lost_write):
            raise RuntimeError("executor lost")  # made up for the test
        write(rows, folder, batch_id)

    monkeypatch.setattr(vendor_upsert, "write_changes", failing_write)
    with pytest.raises(RuntimeError):
        upsert(second, 1)
    monkeypatch.setattr(vendor_upsert, "write_changes", write)
    upsert(second, 1)
    upsert(second, 1)
    assert stored() == [("2026-06-25", 5.0), ("2026-06-26", 6.0)]
    assert [r["fetch_id"] for r in vendor_upsert.held_back(spark, pending, 1).collect()] == [3]


def test_compaction_changes_no_row_and_bounds_the_parts_read(spark, tmp_path, monkeypatch):
    from barforge.streaming import merge

    table, expected = str(tmp_path / "table"), {}

    def stored():
        rows = merge.read_merged(spark, table, ["k"], -F.col("v")).collect()
        return {r["k"]: r["v"] for r in rows}

    def add(batch_id, rows):
        merge.write_changes(spark.createDataFrame(rows, "k long, v long"), table, batch_id)
        expected.update({k: max(v, expected.get(k, v)) for k, v in rows})

    for n in range(6):
        if n and n % 2 == 0:
            merge.compact(spark, table, ["k"], -F.col("v"), before_batch=n)
        add(n, [(n % 3, n), (n, 10 - n)])
        assert stored() == expected
        assert len(merge.current_parts(spark, table)[1]) <= 3
    # A replay of the last batch may bring more rows; they must count although earlier batches are merged.
    add(5, [(2, 5), (5, 5), (77, 1)])
    assert stored() == expected
    # A stop between the merged part and its commit leaves everything as it was.
    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "range", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge.compact(spark, table, ["k"], -F.col("v"))
    assert stored() == expected and len(merge.current_parts(spark, table)[1]) > 1
    for _ in range(2):
        merge.compact(spark, table, ["k"], -F.col("v"))
        assert stored() == expected and len(merge.current_parts(spark, table)[1]) == 1
    add(6, [(77, 9)])
    assert stored() == expected


def test_streams_go_on_after_compactions(spark, tmp_path):
    landing, work = str(tmp_path / "log"), str(tmp_path / "work")
    t = dt.datetime(2026, 6, 30, 9, 0)
    for n in range(4):
        land(spark, [(n, "000001", dt.date(2026, 6, 30), t + dt.timedelta(hours=n), "boom" if n < 3 else None)],
             LOG_SCHEMA, landing)
        run(fetch_status.start(spark, landing, work, compact_every=1))
        fetch_status.compact_status(spark, work)
    row = fetch_status.read_status(spark, work).collect()
    assert [(r["attempts"], r["last_error"], r["ever_succeeded"]) for r in row] == [(4, None, True)]


def test_a_single_part_is_read_and_compacted_without_a_shuffle(spark, tmp_path, capsys):
    from barforge.streaming import merge

    table, rank = str(tmp_path / "table"), -F.col("v")
    merge.write_changes(spark.createDataFrame([(1, 1), (2, 5)], "k long, v long"), table, 0)
    merge.read_merged(spark, table, ["k"], rank, unique_batches=True).explain()
    assert "Exchange" not in capsys.readouterr().out
    merge.read_merged(spark, table, ["k"], rank).explain()  # a batch may repeat a key
    assert "Exchange" in capsys.readouterr().out
    merge.compact(spark, table, ["k"], rank)
    merge.read_merged(spark, table, ["k"], rank).explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted(tuple(r) for r in merge.read_merged(spark, table, ["k"], rank).collect()) == [(1, 1), (2, 5)]


def test_vendor_rows_are_shuffled_once_with_each_text_once(spark):
    from barforge.streaming.merge import least_per_key

    rows = spark.createDataFrame([vrow(1, "2026-06-29", "10.5")], VENDOR_SCHEMA).withColumn(
        "fetched_at", F.lit("2026-06-30 09:00:00").cast("timestamp_ntz"))
    found = vendor_upsert.candidates(rows)
    assert sorted(found.columns) == sorted(["code", "date", "fetch_id", "fetched_at", *vendor_upsert.TIE_BREAK])
    assert "px_close" not in str(vendor_upsert.response_rank())
    chosen = vendor_upsert.as_bars(least_per_key(found, vendor_upsert.KEYS, vendor_upsert.response_rank()))
    assert chosen.first()["close"] == 10.5
