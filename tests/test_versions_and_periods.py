"""Bar versions with late responses, stored period bars and the market overview."""

import datetime as dt

import pytest

from barforge.operators.market import market_overview
from barforge.operators.versions import as_of
from barforge.operators.windows import ratio_change
from barforge.plans.bars import run_weekly_monthly_bars
from barforge.plans.refresh import read_bar_versions, run_bar_versions
from barforge.schema import BAR_COLUMNS, VENDOR_FIELDS
from barforge.sources.sinks import read_period_bars

VENDOR = "fetch_id long, code string, trade_day string, " + ", ".join(f"{c} string" for c in VENDOR_FIELDS.values())


def response(fetch_id, code, *closes):
    """Made-up vendor rows: one day per close, from 2026-01-05; None leaves the day out."""
    return [(fetch_id, code, f"2026-01-{5 + i:02d}", "1", "9", "1", close, *["5"] * 6)
            for i, close in enumerate(closes) if close is not None]


def test_a_late_response_corrects_the_versions_beside_it(spark, tmp_path):
    log = spark.createDataFrame([(i, dt.datetime(2026, 2, i)) for i in range(1, 6)],
                                "fetch_id long, fetched_at timestamp_ntz")
    sent = {1: response(1, "7", "2", "3"), 2: response(2, "7", "4", None), 3: response(3, "7", "2", "3"),
            4: response(4, "8", "6"), 5: response(5, "7", "2", "-"), 9: response(9, "7", "8", "8")}
    store = str(tmp_path / "versions")

    def land(*ids):
        return spark.createDataFrame([row for i in ids for row in sent[i]], VENDOR)

    def stored():
        return {(r["code"], r["date"].day, r["fetch_id"]): (r["close"], r["valid_to"] and r["valid_to"].day)
                for r in read_bar_versions(spark, store).collect()}

    run_bar_versions(land(1, 3, 4), log, store)
    assert stored() == {("000007", 5, 1): (2, None), ("000007", 6, 1): (3, None), ("000008", 5, 4): (6, None)}
    for _ in range(2):  # a rerun stores the same versions
        run_bar_versions(land(1, 3, 4, 5, 2, 9), log, store, spark.createDataFrame([(2,), (5,), (9,)], "fetch_id long"))
        assert stored() == {("000007", 5, 1): (2, 2), ("000007", 5, 2): (4, 3), ("000007", 5, 3): (2, None),
                            ("000007", 6, 1): (3, 5), ("000007", 6, 5): (None, None), ("000008", 5, 4): (6, None)}
    then = as_of(read_bar_versions(spark, store), dt.datetime(2026, 2, 2, 12))
    assert sorted((r["date"].day, r["close"]) for r in then.collect()) == [(5, 4), (6, 3)]


def bar(code, date, close, volume=1.0):
    return (code, date, close, close, close, close, volume, 10.0, 0.0, 0.0, 0.0, 1.0)


BARS = "code string, date string, " + ", ".join(f"{c} double" for c in BAR_COLUMNS[2:])


def test_one_frequency_is_read_alone_and_replaced(spark, tmp_path):
    # 2026-01-30 is a Friday.
    days = ["2026-01-29", "2026-01-30", "2026-02-02", "2026-02-03"]
    store = str(tmp_path / "bars")
    run_weekly_monthly_bars(spark.createDataFrame([bar("600000", d, 50.0) for d in days], BARS), store)
    run_weekly_monthly_bars(spark.createDataFrame([bar("600001", d, float(i + 1)) for i, d in enumerate(days)], BARS), store)
    weeks = read_period_bars(spark, store, "1w")
    assert weeks.columns == BAR_COLUMNS
    rows = weeks.withColumn("r", ratio_change("close", 1)).orderBy("date").collect()
    assert [(r["code"], str(r["date"]), r["open"], r["high"], r["close"], r["volume"], r["pct_change"], r["r"]) for r in rows] == [
        ("600001", "2026-01-30", 1, 2, 2, 2, None, None), ("600001", "2026-02-03", 3, 4, 4, 2, 100, 1)]
    assert read_period_bars(spark, store, "1mo").count() == 2


def test_the_index_stays_where_nothing_can_be_compared(spark):
    rows = [("600000", "2026-01-05", 10.0), ("600000", "2026-01-06", 11.0), ("600000", "2026-01-08", 11.0),
            ("000001", "2026-01-06", 5.0), ("000001", "2026-01-07", None), ("000001", "2026-01-08", 6.0)]
    bars = spark.createDataFrame([bar(*r, volume=0.0) for r in rows], BARS).selectExpr(
        "* except (date)", "cast(date as date) as date")
    got = {(r["date"].day, r["exchange"]): r for r in market_overview(bars).collect()}
    assert [got[d, "ALL"]["index_level"] for d in (5, 6, 7, 8)] == pytest.approx([1000, 1100, 1100, 1100])
    assert got[7, "ALL"]["mean_return"] is None and got[8, "SZ"]["rising"] == 0 and got[8, "SH"]["unchanged"] == 1
    assert (got[6, "ALL"]["symbols"], got[6, "ALL"]["halted"], got[6, "ALL"]["amount"]) == (2, 2, 20)
    assert market_overview(bars.limit(0)).count() == 0


def test_versions_take_one_shuffle_of_the_vendor_rows(spark, capsys):
    from barforge.operators.versions import bar_versions
    from barforge.streaming.vendor_upsert import VENDOR_SCHEMA

    log = spark.createDataFrame([(1, dt.datetime(2026, 2, 1))], "fetch_id long, fetched_at timestamp_ntz")
    bar_versions(spark.createDataFrame([], VENDOR_SCHEMA), log.hint("broadcast")).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
