"""Bar cleaning: date parsing, duplicate collapse and the OHLCV rule check.

Duplicates are collapsed with a grouped aggregate on ``(code, date)`` rather
than a window, so Spark combines repeats map-side before the shuffle; a
symbol that is re-fetched all day never lands in one task undivided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions import nan_to_null, parse_bar_date
from barforge.schema import BAR_COLUMNS, BAR_VALUES, DUPLICATE_ORDER, require_columns

# OHLCV consistency rules in check order: (name, inputs, condition that must hold).
RULES = [
    ("high_vs_open_close", ["high", "open", "close"],
     lambda: F.col("high") >= F.greatest("open", "close")),
    ("low_vs_open_close", ["low", "open", "close"],
     lambda: F.col("low") <= F.least("open", "close")),
    ("high_vs_low", ["high", "low"], lambda: F.col("high") >= F.col("low")),
    ("close_positive", ["close"], lambda: F.col("close") > 0),
    ("volume_nonnegative", ["volume"], lambda: F.col("volume") >= 0),
    ("turnover_nonnegative", ["turnover"], lambda: F.col("turnover") >= 0),
]
RULE_NAMES = [name for name, _, _ in RULES]


def breaks(rule: str) -> Column:
    """True when a row breaks ``rule``; a rule with any null input is skipped."""
    for name, inputs, holds in RULES:
        if name == rule:
            present = None
            for c in inputs:
                present = F.col(c).isNotNull() if present is None else present & F.col(c).isNotNull()
            return present & ~holds()
    raise KeyError(rule)


def breaks_any() -> Column:
    out = None
    for name in RULE_NAMES:
        out = breaks(name) if out is None else out | breaks(name)
    return out


def parse_bars(raw: DataFrame) -> DataFrame:
    """Bars with parsed dates (null when unparsable) and NaN read as null."""
    require_columns(raw, BAR_COLUMNS, "bar cleaner")
    return raw.select(
        F.col("code"),
        parse_bar_date(F.col("date").cast("string")).alias("date"),
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in BAR_VALUES],
    )


def collapse_duplicates(parsed: DataFrame, keep_null_dates: bool = False) -> DataFrame:
    """One row per ``(code, date)`` with ``removed`` = the other rows collapsed.

    The kept row is the least by ``DUPLICATE_ORDER`` with nulls first, which
    is exactly how Spark orders structs. Rows without a date are dropped
    unless ``keep_null_dates`` asks to keep them as one group per code
    (used by reports that count them).
    """
    df = parsed if keep_null_dates else parsed.where(F.col("date").isNotNull())
    kept = F.min(F.struct(*DUPLICATE_ORDER)).alias("kept")
    out = (df.groupBy("code", "date")
           .agg(kept, (F.count(F.lit(1)) - 1).alias("removed")))
    return out.select("code", "date", *[F.col(f"kept.{c}").alias(c) for c in BAR_VALUES],
                      "removed")


def dedup_bars(raw: DataFrame) -> DataFrame:
    """Parsed, one row per ``(code, date)``, with the number of rows collapsed."""
    return collapse_duplicates(parse_bars(raw))


def rule_violations(deduped: DataFrame) -> DataFrame:
    """Per (code, rule) with breaking rows: rank, count and three earliest dates."""
    flagged = deduped.select(
        "code", "date",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("rule"), F.lit(i + 1).alias("rank"),
                     breaks(name).alias("broken"))
            for i, name in enumerate(RULE_NAMES)])).alias("r"))
    broken = flagged.where(F.col("r.broken")).select("code", "date", "r.rule", "r.rank")
    # A bounded window picks the three earliest dates, so the collect below
    # never holds more than three values per group.
    w = Window.partitionBy("code", "rule").orderBy("date")
    ranked = broken.withColumn("pos", F.row_number().over(w))
    return (ranked.groupBy("code", "rule", "rank")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.array_sort(F.collect_list(F.when(F.col("pos") <= 3, F.col("date"))))
                 .alias("sample_dates"))
            .select("code", "rule", F.col("rank").cast("int").alias("rank"), "n",
                    "sample_dates"))


def rejected_codes(violations: DataFrame) -> DataFrame:
    """Each rejected code with its first broken rule, its count and samples."""
    return (violations.groupBy("code")
            .agg(F.min_by(F.struct("rule", "n", "sample_dates"), "rank").alias("first"))
            .select("code", F.col("first.rule").alias("rule"), F.col("first.n").alias("n"),
                    F.col("first.sample_dates").alias("sample_dates")))


def flag_rejected(deduped: DataFrame) -> DataFrame:
    """Add ``rejected``: true on every row of a code with a row that breaks an OHLCV rule.

    A window over the code partition, which the dedup shuffle already produced.
    """
    # Ordered like the factor windows, so one sort of each code partition
    # serves this check and every later window.
    whole = Window.partitionBy("code").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return deduped.withColumn("rejected", F.max(breaks_any().cast("int")).over(whole) != 0)


def keep_valid(deduped: DataFrame) -> DataFrame:
    """The 12 bar columns of deduplicated bars whose code breaks no OHLCV rule."""
    return flag_rejected(deduped).where("not rejected").select(*BAR_COLUMNS)


def clean_bars(raw: DataFrame) -> DataFrame:
    """Parsed, deduplicated bars of the codes that break no OHLCV rule.

    Output keeps the 12 bar columns with ``date`` as a DATE; nothing is
    filled. A code with a breaking row is dropped whole.
    """
    return keep_valid(dedup_bars(raw))


def repeats_per_code(deduped: DataFrame) -> DataFrame:
    """Number of repeated rows removed per code."""
    return deduped.groupBy("code").agg(F.sum("removed").alias("removed"))


def quality_report(raw: DataFrame) -> DataFrame:
    """Per code: size, unparsable dates, repeats, span, rule breaks, null closes, halts."""
    grouped = collapse_duplicates(parse_bars(raw), keep_null_dates=True)
    dated = F.col("date").isNotNull()
    rows_in = F.col("removed") + 1
    report = grouped.groupBy("code").agg(
        F.sum(rows_in).alias("rows"),
        F.sum(F.when(~dated, rows_in).otherwise(0)).alias("bad_dates"),
        F.sum(F.when(dated, F.col("removed")).otherwise(0)).alias("repeats"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("date").alias("bars"),
        F.count_if(dated & breaks_any()).alias("breaking"),
        F.count_if(dated & F.col("close").isNull()).alias("null_close"),
        F.count_if(dated & (F.col("volume") == 0)).alias("zero_volume"),
    )
    return report.select(
        "code", F.col("rows").cast("long").alias("rows"),
        F.col("bad_dates").cast("long").alias("bad_dates"),
        F.col("repeats").cast("long").alias("repeats"), "first_date", "last_date",
        "bars", "breaking", "null_close", "zero_volume",
        (F.col("breaking") > 0).alias("rejected"))
