import datetime as dt
import json

from pyspark.sql import functions as F
from barforge.sources import quote_pages
from barforge.sources.listings import listing_gaps, listing_union, master_from_listings

SCHEMA = "line_no long, code string, name string, exchange string, list_date string"
BASE = [(1, "601816", "Lake Power", "SH", "2020-01-16"),
        (2, "002714", "Bay Trust", "SZ", "2014-01-28"),
        (3, "920118", "Field Tools", "BJ", "2023-09-05")]
AS_OF = "2026-06-16"


def test_repeated_codes_of_a_stored_listing_master_keep_the_earliest_date(spark, tmp_path):
    from barforge.plans.master import run_master_clean
    from barforge.sources.sinks import read_master, write_master

    home = str(tmp_path / "masters")
    rows = [("601816", "Lake Power", "SH", day) for day in ("2020-03-01", "2020-01-16", "2020-02-01")]
    write_master(spark.createDataFrame(rows, "code string, name string, exchange string, list_date string"), home, "x")
    run_master_clean(spark, home, "x", AS_OF)
    assert [r["list_date"] for r in read_master(spark, home, "x").collect()] == ["2020-01-16"]


def test_text_after_the_json_value_is_quarantined(spark):
    bodies = ['cb({"data":{"total":1,"diff":[]}});', 'cb({"data":null} junk);', 'cb({"a":1}{"b":2});',
              'cb({"a":1},{"b":2});', "cb();", 'cb({"a":);', 'cb({"a":1}]);', 'cb({"a":1}] junk [1);', 'cb({"a":1}]});',
              'cb({"data":{"total":999999999999999,"diff":[]}});']
    pages = spark.createDataFrame([(i, 1, i, 100, b) for i, b in enumerate(bodies)],
                                  "page_id long, request_id long, page_no int, page_size int, body string")
    pages = pages.withColumn("fetched_at", F.current_timestamp())
    assert sorted(r["page_id"] for r in quote_pages.malformed_pages(pages).collect()) == [*range(1, 10)]
    assert quote_pages.missing_pages(pages).count() == 1 and quote_pages.master_rows(pages).count() == 0


def page(page_id, request, no, body, minute=0, size=100):
    return (page_id, request, no, size, dt.datetime(2026, 6, 30, 8, minute), body)


PAGE_SCHEMA = "page_id long, request_id long, page_no int, page_size int, fetched_at timestamp_ntz, body string"


def wrap(total, diff):
    data = None if total is None else {"total": total, "diff": diff}
    return "jQuery1_1782806982458(" + json.dumps({"rc": 0, "data": data}, ensure_ascii=False) + ");"


def test_quote_pages_to_master_rows(spark):
    diff = [{"f12": "603103", "f14": "横店影视", "f26": 20171012},
            {"f12": "1", "f14": " 粤 传 媒　", "f26": "-"},
            {"f12": None, "f14": None, "f26": 0},
            {"f12": "920001", "f14": " 北\t", "f26": "2017-10-12"}]
    pages = spark.createDataFrame([page(1, 7, 1, wrap(4, diff))], PAGE_SCHEMA)
    got = sorted(quote_pages.master_rows(pages).collect(), key=lambda r: r["position"])
    assert [(r["code"], r["name"], r["exchange"], r["list_date"]) for r in got] == [
        ("603103", "横店影视", "SH", "2017-10-12"), ("000001", "粤 传 媒", "SZ", None),
        ("000000", "", "SZ", None), ("920001", "北", "BJ", "2017-10-12")]


def test_page_counts_duplicates_truncation_and_missing_pages(spark):
    one = [{"f12": "000001", "f14": "a", "f26": 20200101}]
    rows = [page(1, 1, 1, wrap(250, one)), page(2, 1, 2, wrap(250, one), minute=1),
            page(3, 1, 2, wrap(250, [{"f12": "000002", "f14": "b", "f26": 0}]), minute=2),
            page(4, 1, 3, wrap(250, one)[:30], minute=3),
            page(5, 1, 4, wrap(None, None), minute=4),
            page(6, 2, 2, wrap(5531, one)),
            page(7, 3, 1, wrap(5531, one)), page(8, 3, 56, wrap(5531, one))]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    master = quote_pages.master_rows(pages).collect()
    assert sorted((r["request_id"], r["page_no"], r["code"]) for r in master) == [
        (1, 1, "000001"), (1, 2, "000002"), (3, 1, "000001"), (3, 56, "000001")]
    missing = {(r["request_id"], r["page_no"]): r["problem"]
               for r in quote_pages.missing_pages(pages).collect()}
    assert missing[(1, 3)] == "malformed"
    assert (1, 4) not in missing and missing[(2, 1)] == "missing"
    assert len([k for k in missing if k[0] == 2]) == 1
    assert len([k for k in missing if k[0] == 3]) == 54
    assert [r["page_id"] for r in quote_pages.malformed_pages(pages).collect()] == [4]


def test_listings(spark):
    sh = spark.createDataFrame([("600000", "a", "2001-01-02"), ("600001", "b", "20010103")],
                               "sec_code string, sec_short_name string, listed_on string")
    sz = spark.createDataFrame([("主板", "000001", "c", "-"), ("主板", "000001", "c", "1991-4-3")],
                               "board string, a_code string, a_short_name string, a_listed_on string")
    bj = spark.createDataFrame([("920001", "d", "0")],
                               "sec_code string, sec_short_name string, listed_on string")
    names = spark.createDataFrame([("600000", "a"), ("000001", "c"), ("000002", "e"), ("000002", "e")],
                                  "code string, name string")
    union = listing_union(sh, sz, bj)
    assert union.count() == 5 and {r["exchange"] for r in union.collect()} == {"SH", "SZ", "BJ"}
    master = sorted((r["code"], r["list_date"] or "") for r in
                    master_from_listings(names, union).collect() if r["code"] != "000002")
    assert master == [("000001", ""), ("000001", "1991-04-03"), ("600000", "2001-01-02")]
    gaps = {(r["code"], r["problem"]): r["n"] for r in listing_gaps(names, union).collect()}
    assert gaps == {("000002", "unlisted"): 0, ("000001", "listed_twice"): 2,
                    ("600001", "not_in_code_list"): 1, ("920001", "not_in_code_list"): 1}
