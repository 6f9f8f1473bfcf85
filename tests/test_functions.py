import datetime as dt


from barforge.functions import (exchange_of, is_bad_number, pad_code, parse_decimal,
                                parse_list_date, parse_quote_list_date, parse_vendor_date)


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_pad_code_pads_short_and_keeps_long(spark):
    df = one_column(spark, ["1", "000001", "6005190", "920A00", " 60000", None])
    got = [r[0] for r in df.select(pad_code("v")).collect()]
    assert got == ["000001", "000001", "6005190", "920A00", " 60000", None]


def test_pad_code_is_idempotent(spark):
    df = one_column(spark, ["1", "12", "1234567"])
    once = df.select(pad_code("v").alias("v"))
    twice = once.select(pad_code("v").alias("v"))
    assert once.collect() == twice.collect()


def test_exchange_by_prefix(spark):
    codes = ["600519", "688001", "000001", "300750", "920001", "430001", "830001",
             "200000", "1", " 60000", None]
    got = [r[0] for r in one_column(spark, codes).select(exchange_of("v")).collect()]
    assert got == ["SH", "SH", "SZ", "SZ", "BJ", "BJ", "BJ", "UNKNOWN", "SZ", "UNKNOWN", "UNKNOWN"]


def test_list_date_normalisation(spark):
    raw = ["2024-01-02", "2024-1-2", "20240102", "2024/1/2", " 2024-01-02 ", "", "-", "0",
           "bad-date", "unknown", "2024/13/01", "2024-02-30", "2024010"]
    got = [r[0] for r in one_column(spark, raw).select(parse_list_date("v")).collect()]
    d = dt.date(2024, 1, 2)
    assert got == [d, d, d, d, d, None, None, None, None, None, None, None, None]


def test_quote_list_date(spark):
    raw = ["20171012", "2017-10-12", "-", "0", "", None, "2017-1-2", "17-10-12"]
    got = [r[0] for r in one_column(spark, raw).select(parse_quote_list_date("v")).collect()]
    assert got == [dt.date(2017, 10, 12), dt.date(2017, 10, 12), None, None, None, None,
                   dt.date(2017, 1, 2), None]


def test_vendor_dates(spark):
    raw = ["2024-01-02", "2024/01/02", "2024/1/2", " 2024-01-02\t", "bad-date", None]
    got = [r[0] for r in one_column(spark, raw).select(parse_vendor_date("v")).collect()]
    d = dt.date(2024, 1, 2)
    assert got == [d, d, d, d, None, None]


def test_decimal_parsing_rejects_markers_and_full_width(spark):
    # Full-width digits are made up for the test, as vendors sometimes send them.
    raw = ["10.3", " 1050 ", "-0.28", ".5", "4147642.3", "-", "", "--", "nan", "None",
           "Infinity", "１２", "1e3", None]
    got = [r[0] for r in one_column(spark, raw).select(parse_decimal("v")).collect()]
    assert got == [10.3, 1050.0, -0.28, 0.5, 4147642.3] + [None] * 9


def test_bad_number_flags_only_present_garbage(spark):
    raw = ["10.3", "-", "", "--", "nan", "None", "１２", None]
    got = [r[0] for r in one_column(spark, raw).select(is_bad_number("v")).collect()]
    assert got == [False, False, False, True, True, True, True, False]


def test_wall_micros_orders_wall_clock_times_in_any_session_zone(spark):
    from barforge.functions.times import wall_micros

    values = [dt.datetime(2026, 3, 8, 2, 30), dt.datetime(2026, 3, 8, 3, 30),
              dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(2026, 6, 30, 15, 59, 28, 831305)]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
        got = [r[0] for r in df.select(wall_micros("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [int((v - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1)) for v in values]
