import datetime as dt

import pytest

from barforge.operators import bars as ops
from barforge.schema import BAR_COLUMNS, MissingColumnsError
from tests.conftest import sorted_rows

SCHEMA = ("code string, date string, open double, high double, low double, close double, "
          "volume double, amount double, amplitude double, pct_change double, change double, "
          "turnover double")


def bar(code, date, close, **kw):
    base = 10.0 if close is None else close
    row = {"code": code, "date": date, "open": base - 0.1, "high": base + 0.5,
           "low": base - 0.5, "close": close, "volume": 1000.0, "amount": base * 1000,
           "amplitude": 1.0, "pct_change": 0.01, "change": 0.1, "turnover": 0.5}
    row.update(kw)
    return tuple(row[c] for c in BAR_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_reversed_rows_with_a_duplicate_come_out_ordered_and_unique(spark):
    rows = [bar("600000", "2024-01-04", 12.0), bar("600000", "2024-01-03", 11.0),
            bar("600000", "2024-01-02", 10.0), bar("600000", "2024-01-03", 11.0)]
    out = ops.dedup_bars(frame(spark, rows))
    got = sorted_rows(out, "date")
    assert [r["date"] for r in got] == [dt.date(2024, 1, 2), dt.date(2024, 1, 3),
                                        dt.date(2024, 1, 4)]
    assert [r["removed"] for r in got] == [0, 1, 0]


def test_conflicting_repeats_keep_the_least_row_nulls_first(spark):
    rows = [bar("600000", "2024-01-02", 10.0), bar("600000", "2024-01-02", 9.0),
            bar("600000", "2024-01-02", None, open=None, high=None, low=None),
            bar("600001", "2024-01-02", 5.0, volume=2.0), bar("600001", "2024-01-02", 5.0, volume=1.0)]
    got = sorted_rows(ops.dedup_bars(frame(spark, rows)), "code")
    assert got[0]["close"] is None and got[0]["removed"] == 2
    assert got[1]["volume"] == 1.0 and got[1]["removed"] == 1


def test_nan_is_null_and_unparsable_dates_drop(spark):
    rows = [bar("600000", "2024-01-02", float("nan"), volume=float("nan")),
            bar("600000", "bad-date", 10.0), bar("600000", "2024-1-3", 10.0)]
    got = sorted_rows(ops.dedup_bars(frame(spark, rows)), "date")
    assert len(got) == 2
    assert got[0]["close"] is None and got[0]["volume"] is None
    assert got[1]["date"] == dt.date(2024, 1, 3)


@pytest.mark.parametrize("row,rule", [
    (bar("1", "2024-01-02", None, open=None, high=5.0, low=10.0), "high_vs_low"),
    (bar("1", "2024-01-02", 0.0, open=None, high=None, low=None), "close_positive"),
    (bar("1", "2024-01-02", 10.0, high=9.0), "high_vs_open_close"),
    (bar("1", "2024-01-02", 10.0, low=10.5), "low_vs_open_close"),
    (bar("1", "2024-01-02", 10.0, volume=-1.0), "volume_nonnegative"),
    (bar("1", "2024-01-02", 10.0, turnover=-0.1), "turnover_nonnegative"),
])
def test_each_rule_rejects_its_symbol(spark, row, rule):
    df = frame(spark, [row, bar("2", "2024-01-02", 10.0)])
    assert [r["code"] for r in ops.clean_bars(df).collect()] == ["2"]
    violations = ops.rule_violations(ops.dedup_bars(df)).collect()
    assert rule in {v["rule"] for v in violations}


def test_null_close_passes_and_zero_volume_is_valid(spark):
    rows = [bar("1", "2024-01-02", None, open=None, high=None, low=None),
            bar("1", "2024-01-03", 11.0, volume=0.0)]
    assert ops.clean_bars(frame(spark, rows)).count() == 2


def test_violations_count_and_three_earliest_dates(spark):
    rows = [bar("1", f"2024-01-{d:02d}", 10.0, volume=-1.0) for d in (9, 2, 5, 7)]
    got = ops.rule_violations(ops.dedup_bars(frame(spark, rows))).collect()
    assert len(got) == 1
    assert got[0]["n"] == 4 and got[0]["rank"] == 5
    assert got[0]["sample_dates"] == [dt.date(2024, 1, 2), dt.date(2024, 1, 5), dt.date(2024, 1, 7)]


def test_rejected_code_reports_first_rule_in_order(spark):
    rows = [bar("1", "2024-01-02", 10.0, volume=-1.0), bar("1", "2024-01-03", 10.0, high=9.0)]
    got = ops.rejected_codes(ops.rule_violations(ops.dedup_bars(frame(spark, rows)))).collect()
    assert got[0]["rule"] == "high_vs_open_close"


def test_quality_report_counts(spark):
    rows = [bar("1", "2024-01-02", 10.0), bar("1", "2024-01-02", 10.0), bar("1", "nope", 1.0),
            bar("1", "2024-01-03", None, open=None, high=None, low=None),
            bar("1", "2024-01-04", 10.0, volume=0.0), bar("2", "2024-01-02", 10.0, high=1.0)]
    got = {r["code"]: r for r in ops.quality_report(frame(spark, rows)).collect()}
    one = got["1"]
    assert (one["rows"], one["bad_dates"], one["repeats"], one["bars"]) == (5, 1, 1, 3)
    assert (one["null_close"], one["zero_volume"], one["breaking"], one["rejected"]) == (1, 1, 0, False)
    assert got["2"]["rejected"] is True


def test_missing_column_is_named(spark):
    df = frame(spark, [bar("1", "2024-01-02", 10.0)]).drop("turnover")
    with pytest.raises(MissingColumnsError, match="turnover"):
        ops.clean_bars(df)
