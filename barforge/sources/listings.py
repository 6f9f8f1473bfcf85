"""Exchange listing tables and the code-name list as a security master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions import exchange_of, parse_listing_date
from barforge.functions.dates import iso


def listing_union(sh: DataFrame, sz: DataFrame, bj: DataFrame) -> DataFrame:
    """The three listing tables under common names, tagged with their exchange.

    Shanghai and Beijing use ``sec_code, sec_short_name, listed_on``;
    Shenzhen uses ``a_code, a_short_name, a_listed_on`` plus ``board``.
    Values are unchanged and repeats kept.
    """
    def common(df: DataFrame, code: str, name: str, listed: str, exchange: str,
               board: str | None) -> DataFrame:
        return df.select(F.col(code).alias("code"), F.col(name).alias("name"),
                         F.col(listed).alias("list_date"), F.lit(exchange).alias("exchange"),
                         (F.col(board) if board else F.lit(None).cast("string")).alias("board"))

    return (common(sh, "sec_code", "sec_short_name", "listed_on", "SH", None)
            .unionByName(common(sz, "a_code", "a_short_name", "a_listed_on", "SZ", "board"))
            .unionByName(common(bj, "sec_code", "sec_short_name", "listed_on", "BJ", None)))


def master_from_listings(code_names: DataFrame, listings: DataFrame) -> DataFrame:
    """Every code-name line joined to its listings for the listing date.

    A code listed k times gives k rows, an unlisted code one row with a null
    date; listed codes absent from the code list are dropped. The exchange
    comes from the code prefix, not from the listing table.
    """
    listed = listings.select("code", F.col("list_date").alias("_listed_on"))
    joined = code_names.select("code", "name").join(listed, "code", "left")
    return joined.select(
        "code", "name", exchange_of("code").alias("exchange"),
        iso(parse_listing_date("_listed_on")).alias("list_date"))


def listing_gaps(code_names: DataFrame, listings: DataFrame) -> DataFrame:
    """Unlisted codes, codes listed more than once and listings of unknown codes."""
    names = code_names.select("code").distinct().withColumn("_named", F.lit(True))
    counts = listings.groupBy("code").agg(F.count(F.lit(1)).alias("_listed"))
    both = names.join(counts, "code", "full_outer")
    listed = F.coalesce(F.col("_listed"), F.lit(0))
    problem = (F.when(F.col("_named").isNull(), "not_in_code_list")
               .when(listed == 0, "unlisted")
               .when(listed >= 2, "listed_twice"))
    return (both.select("code", problem.alias("problem"), listed.cast("long").alias("n"))
            .where(F.col("problem").isNotNull()))
