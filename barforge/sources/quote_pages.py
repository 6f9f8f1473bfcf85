"""Landed pages of a paged quote-list request, turned into master rows.

A page body is a callback call wrapping JSON: the JSON is the text between
the first ``(`` and the last ``)``. Bodies that don't hold valid JSON there
are malformed and quarantined. Per request the page count comes from page
1's ``total``; a page landed several times counts once (its parseable copy
fetched last).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions import exchange_of, pad_code, parse_quote_list_date
from barforge.functions.dates import iso, strip_edges

# Parsing stops after a first JSON value. So the text is put into a list before an end
# mark, which is the second element only if the text is exactly one value.
END_MARK = "end of page"
# A page whose total is beyond this is damaged: its request can't have so many shares.
MAX_TOTAL = 10_000_000
# The text between the first '(' and the last ')'.
CALLBACK_JSON = r"(?s)^[^(]*\((.*)\)[^)]*$"
DIFF_TYPE = "array<struct<f12:string,f14:string,f26:string>>"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``parsed`` (valid JSON found), ``total`` and the ``diff`` rows."""
    listed = F.try_parse_json(F.concat(F.lit("["), F.regexp_extract("body", CALLBACK_JSON, 1),
                                       F.lit(f',"{END_MARK}"]')))
    whole = F.try_variant_get("_list", "$[1]", "string") == END_MARK
    first = F.try_variant_get("_list", "$[0]", "variant")
    total = F.coalesce(F.try_variant_get(first, "$.data.total", "double"), F.lit(0.0))
    return (pages.withColumn("_list", listed).withColumn("_v", F.when(whole & (total <= MAX_TOTAL), first))
            .select("page_id", "request_id", "page_no", "page_size", "fetched_at",
                    F.col("_v").isNotNull().alias("parsed"),
                    F.try_variant_get("_v", "$.data.total", "bigint").alias("total"),
                    F.try_variant_get("_v", "$.data.diff", DIFF_TYPE).alias("diff")))


def malformed_pages(pages: DataFrame) -> DataFrame:
    """Landed rows whose body is not callback-wrapped JSON or has an impossible total (the quarantine)."""
    parsed = parse_pages(pages).select("page_id", "parsed")
    return pages.join(parsed.where(~F.col("parsed")), "page_id", "left_semi")


def counted_pages(parsed: DataFrame) -> DataFrame:
    """Per (request, page): its parseable copy fetched last, then larger page_id."""
    best = F.max_by(F.struct("page_id", "page_size", "total", "diff"),
                    F.struct("fetched_at", "page_id"))
    return (parsed.where("parsed").groupBy("request_id", "page_no").agg(best.alias("p"))
            .select("request_id", "page_no", "p.page_id", "p.page_size", "p.total", "p.diff"))


def _page_count() -> Column:
    """Pages a request should have, by its page 1: ``max(1, ceil(total / size))``."""
    n = F.greatest(F.lit(1), F.ceil(F.try_divide(F.coalesce("total", F.lit(0)), "page_size")))
    return F.coalesce(n, F.lit(1)).cast("int")


def expected_pages(counted: DataFrame) -> DataFrame:
    """Per request with a counted page 1: the number of pages expected."""
    return counted.where(F.col("page_no") == 1).select("request_id", _page_count().alias("pages"))


def master_rows(pages: DataFrame) -> DataFrame:
    """One master row per element of each counted page's list, in page order."""
    counted = counted_pages(parse_pages(pages))
    in_range = counted.join(expected_pages(counted), "request_id") \
        .where(F.col("page_no") <= F.col("pages"))
    rows = in_range.select("request_id", "page_no",
                           F.posexplode("diff").alias("position", "e"))
    code = pad_code(F.coalesce(F.col("e.f12"), F.lit("000000")))
    return rows.select(
        "request_id", "page_no", F.col("position").cast("int").alias("position"),
        code.alias("code"),
        F.coalesce(strip_edges(F.col("e.f14")), F.lit("")).alias("name"),
        exchange_of(code).alias("exchange"),
        iso(parse_quote_list_date(F.col("e.f26"))).alias("list_date"))


def missing_pages(pages: DataFrame) -> DataFrame:
    """Expected pages with no parseable copy: 'malformed' if some copy landed.

    Requests whose page 1 has no parseable copy only report page 1. Each body is parsed
    once; a request gathers no more than its page numbers.
    """
    readable = F.col("parsed")
    latest_first = F.when(readable & (F.col("page_no") == 1), F.struct("fetched_at", "page_id"))
    requests = parse_pages(pages).groupBy("request_id").agg(
        F.max_by(_page_count(), latest_first).alias("pages"),
        F.collect_set(F.when(readable, F.col("page_no").cast("int"))).alias("readable"),
        F.collect_set(F.col("page_no").cast("int")).alias("landed"))
    expected = F.sequence(F.lit(1), F.coalesce("pages", F.lit(1)))
    return (requests.withColumn("page_no", F.explode(F.array_except(expected, "readable")))
            .select("request_id", "page_no",
                    F.when(F.array_contains("landed", F.col("page_no")), "malformed")
                    .otherwise("missing").alias("problem")))
