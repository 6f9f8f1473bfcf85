"""Daily bar refresh: universe, windows, chosen responses, coverage gate, statuses.

The refresh joins landed vendor rows to the universe instead of fetching per
symbol; every symbol is judged in the same job, and one symbol's failure
never stops the others. Vendor rows are the big side: they are filtered to
the chosen responses by an equi-join on ``fetch_id`` and reduced to
per-symbol coverage by a partial aggregate, so a symbol that was re-fetched
all day is combined map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions import pad_code, parse_bar_date, parse_decimal, parse_vendor_date
from barforge.functions.dates import iso
from barforge.operators.ranking import positions
from barforge.operators.bars import parse_bars
from barforge.schema import BAR_VALUES, DUPLICATE_ORDER, VENDOR_FIELDS
from barforge.sources.vendor import row_problem

HISTORY_YEARS = 5
TOLERANCE_DAYS = 7
LONGEST_GAP = 5
SAME_PRICE = 0.000001
EMPTY_REASON = "daily bars are empty"


def _day(value: str | dt.date) -> Column:
    return F.lit(dt.date.fromisoformat(value) if isinstance(value, str) else value)


def refresh_windows(universe: DataFrame, as_of: str | dt.date,
                    years: int = HISTORY_YEARS) -> DataFrame:
    """Each symbol's refresh window: the later of listing and ``as_of - years``, to ``as_of``.

    A listing date that doesn't parse (``yyyy-M-d``) gives no start and the
    status ``skipped`` with its reason; others are ``eligible``.
    """
    end = _day(as_of)
    listed = parse_bar_date("list_date")
    start = F.when(listed.isNotNull(), F.greatest(listed, F.add_months(end, -12 * years)))
    reason = F.concat(F.lit("invalid list_date="),
                      F.when(F.col("list_date").isNull(), F.lit("None"))
                      .otherwise(F.concat(F.lit("'"), F.col("list_date"), F.lit("'"))))
    out = universe.select("code", "list_date", listed.alias("listed_on"),
                          start.alias("start_date"), end.alias("end_date"))
    return out.withColumns({
        "status": F.when(F.col("start_date").isNull(), "skipped").otherwise("eligible"),
        "skip_reason": F.when(F.col("start_date").isNull(), reason),
    })


def top_k(universe: DataFrame, symbols: Sequence[str] | None = None,
          top: int | None = None) -> DataFrame:
    """The first ``top`` universe codes in code order, optionally within ``symbols``.

    ``symbols=None`` means all and ``[]`` means none; requested symbols are
    padded. ``top=None`` means all; ``top <= 0`` is an error.
    """
    if top is not None and top <= 0:
        raise ValueError(f"top must be positive, got {top}")
    codes = universe.select("code")
    if symbols is not None:
        wanted = [s.zfill(6) if len(s) < 6 else s for s in symbols]
        codes = codes.where(F.col("code").isin(*wanted)) if wanted else codes.limit(0)
    ranked = positions(codes, ["code"])
    return ranked.where(F.col("rank") <= top) if top is not None else ranked


def chosen_responses(fetch_log: DataFrame) -> DataFrame:
    """Per (code, run_date): the latest request (then larger id) and the attempt count."""
    pick = F.max_by(F.struct("fetch_id", "fetched_at", "error"), F.struct("fetched_at", "fetch_id"))
    return (fetch_log.groupBy("code", "run_date")
            .agg(pick.alias("c"), F.count(F.lit(1)).alias("attempts"))
            .select("code", "run_date", "c.fetch_id", "c.fetched_at", "c.error", "attempts"))


def landed_rows(vendor: DataFrame) -> DataFrame:
    """Vendor rows per fetch, repeats counted (partial aggregation absorbs hot fetches)."""
    return vendor.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("rows"))


def latest_responses(fetch_log: DataFrame, vendor: DataFrame) -> DataFrame:
    """The chosen request per (code, run) with its error, attempts and landed rows."""
    chosen = chosen_responses(fetch_log)
    out = chosen.join(landed_rows(vendor), "fetch_id", "left")
    return out.select("code", "run_date", "fetch_id", "fetched_at", "error", "attempts",
                      F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def run_responses(windows: DataFrame, fetch_log: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Windows of eligible symbols joined to their chosen response in run ``as_of``."""
    log = fetch_log.where(F.col("run_date") == _day(as_of)).withColumn("code", pad_code("code"))
    chosen = chosen_responses(log).select("code", "fetch_id", "error")
    return windows.join(chosen, "code", "left")


def window_bars(responses: DataFrame, vendor: DataFrame) -> DataFrame:
    """Normalised vendor bars of each symbol's chosen response inside its window.

    Raw rows are first joined to the chosen responses (one per symbol), so
    retries, repeated fetches and earlier runs are never aggregated. The
    response table has one row per symbol; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    eligible = responses.where(F.col("start_date").isNotNull() & F.col("error").isNull()
                               & F.col("fetch_id").isNotNull()) \
        .select("code", "fetch_id", "start_date", "end_date")
    joined = vendor.drop("code").join(eligible, "fetch_id")
    # One comparison with both bounds: a separate upper bound would be pushed below the
    # join, where the dates of every landed row would have to be parsed. It measures the distance
    # from the window's middle, so that the date is parsed once for it. A window has at least one day.
    days = F.greatest(F.datediff("end_date", "start_date"), F.lit(0))
    dated = joined.withColumn("date", parse_vendor_date("trade_day")) \
        .where(F.abs(2 * F.datediff("date", "start_date") - days) <= days)
    return dated.select("fetch_id", "code", "date", *[
        parse_decimal(F.col(v)).alias(b) for b, v in VENDOR_FIELDS.items()])


def judge_coverage(responses: DataFrame, bars: DataFrame, as_of: str | dt.date,
                   tolerance_days: int = TOLERANCE_DAYS) -> DataFrame:
    """Status and reason per symbol from its response and its in-window bars."""
    coverage = (bars.groupBy("code")
                .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    judged = responses.join(coverage, "code", "left")
    late_limit = F.date_add("start_date", tolerance_days)
    early_limit = F.date_sub(_day(as_of), tolerance_days)
    status = (F.when(F.col("start_date").isNull(), "skipped")
              .when(F.col("error").isNotNull(), "failed")
              .when(F.col("first_date").isNull(), "failed")
              .when(F.col("first_date") > late_limit, "failed")
              .when(F.col("last_date") < early_limit, "failed")
              .otherwise("saved"))
    reason = (F.when(F.col("start_date").isNull(), F.col("skip_reason"))
              .when(F.col("error").isNotNull(), F.col("error"))
              .when(F.col("first_date").isNull(), F.lit(EMPTY_REASON))
              .when(F.col("first_date") > late_limit,
                    F.concat(F.lit("daily bars start too late: first_date="), iso(F.col("first_date")),
                             F.lit(", expected_on_or_before="), iso(late_limit)))
              .when(F.col("last_date") < early_limit,
                    F.concat(F.lit("daily bars end too early: last_date="), iso(F.col("last_date")),
                             F.lit(", expected_on_or_after="), iso(early_limit))))
    return judged.select("code", status.alias("status"), reason.alias("reason"))


def refresh_outcome(windows: DataFrame, fetch_log: DataFrame, vendor: DataFrame,
                    as_of: str | dt.date, tolerance_days: int = TOLERANCE_DAYS
                    ) -> tuple[DataFrame, DataFrame]:
    """Statuses and the in-window bars of every symbol, from one shared plan."""
    responses = run_responses(windows, fetch_log, as_of)
    bars = window_bars(responses, vendor)
    return judge_coverage(responses, bars, as_of, tolerance_days), bars


def refresh_statuses(windows: DataFrame, fetch_log: DataFrame, vendor: DataFrame,
                     as_of: str | dt.date, tolerance_days: int = TOLERANCE_DAYS) -> DataFrame:
    """Saved, skipped or failed per universe symbol, with the reason.

    Skipped: no usable listing date. Failed: the chosen request errored, no
    bar fell in the window, the first bar is later than start plus the
    tolerance, or the last is earlier than ``as_of`` minus it. Otherwise saved.
    """
    return refresh_outcome(windows, fetch_log, vendor, as_of, tolerance_days)[0]


def refreshed_store(stored: DataFrame, statuses: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Stored bars of symbols not saved, plus the new bars of saved symbols.

    Both sources are tagged, unioned and joined once to the status table
    (one row per symbol, broadcast when small), so the statuses are
    evaluated once.
    """
    saved = statuses.select("code", (F.col("status") == "saved").alias("_saved"))
    both = (stored.select(*stored.columns, F.lit(False).alias("_fresh"))
            .unionByName(new_bars.select(*stored.columns, F.lit(True).alias("_fresh"))))
    joined = both.join(saved, "code", "left")
    keep = F.coalesce(F.col("_saved"), F.lit(False)) == F.col("_fresh")
    return joined.where(keep).select(*stored.columns)


def refreshed_bars(stored: DataFrame, windows: DataFrame, fetch_log: DataFrame,
                   vendor: DataFrame, as_of: str | dt.date,
                   tolerance_days: int = TOLERANCE_DAYS) -> DataFrame:
    """The refreshed store's parsed, deduplicated rows, from a single scan of the vendor rows.

    Stored and new rows are first collapsed per (code, date, source) with a
    map-side-combining aggregate (the same least-row rule as the cleaner;
    within one (code, date) only one source survives, so this equals the
    cleaner's dedup). Whether a symbol is saved is then decided by a window
    over its code partition (first and last new date against its window),
    instead of a separate aggregate that would scan the vendor rows again.
    Later per-code steps reuse that partitioning. Stored rows whose date does
    not parse are dropped, as the cleaner would. ``saved`` tells whether the run saved the
    row's code; ``start_date`` is the start of its refresh window.
    """
    responses = run_responses(windows, fetch_log, as_of)
    fresh = window_bars(responses, vendor).select("code", "date", *BAR_VALUES)
    both = (parse_bars(stored).where(F.col("date").isNotNull()).withColumn("_fresh", F.lit(False))
            .unionByName(fresh.withColumn("_fresh", F.lit(True))))
    kept = (both.groupBy("code", "date", "_fresh")
            .agg(F.min(F.struct(*DUPLICATE_ORDER)).alias("_row"))
            .select("code", "date", "_fresh", *[F.col(f"_row.{c}").alias(c) for c in BAR_VALUES]))
    info = responses.select("code", "start_date", F.col("error").alias("_error"),
                            F.col("fetch_id").alias("_fetch"))
    joined = kept.join(info, "code", "left")
    # Ordered like the later windows, so one sort of each code partition serves them all.
    whole = Window.partitionBy("code").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    spans = joined.withColumns({
        "_first": F.min(F.when(F.col("_fresh"), F.col("date"))).over(whole),
        "_last": F.max(F.when(F.col("_fresh"), F.col("date"))).over(whole),
    })
    saved = (F.col("start_date").isNotNull() & F.col("_error").isNull()
             & F.col("_first").isNotNull()
             & (F.col("_first") <= F.date_add("start_date", tolerance_days))
             & (F.col("_last") >= F.date_sub(_day(as_of), tolerance_days)))
    out = spans.where(F.coalesce(saved, F.lit(False)) == F.col("_fresh"))
    return out.select("code", "date", *BAR_VALUES, F.col("_fresh").alias("saved"), "start_date")


def saved_dates(windows: DataFrame, fetch_log: DataFrame, vendor: DataFrame,
                as_of: str | dt.date) -> DataFrame:
    """The distinct (code, date) of the bars that a refresh saves.

    Repeated rows collapse before the shuffle, so a symbol fetched all day never is one task.
    """
    responses = run_responses(windows, fetch_log, as_of)
    dates = window_bars(responses, vendor).select("code", "date").distinct()
    saved = judge_coverage(responses, dates, as_of).where("status = 'saved'").select("code")
    return dates.join(saved, "code", "left_semi")


def date_gaps(dates: DataFrame, longest: int = LONGEST_GAP) -> DataFrame:
    """Successive dates of a code with more than ``longest`` trading days between them.

    A trading day is a date of any code. Days are numbered in one small table, one row a
    day, so a gap is the difference of two numbers.
    """
    days = dates.select("date").distinct().withColumn("_day", F.row_number().over(Window.orderBy("date")))
    history = Window.partitionBy("code").orderBy("date")
    numbered = dates.join(days, "date").select(
        "code", F.lag("date").over(history).alias("last_date"), F.col("date").alias("next_date"),
        (F.col("_day") - F.lag("_day").over(history) - 1).cast("long").alias("missing_days"))
    return numbered.where(F.col("missing_days") > longest)


def readjustment_factors(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per code, the factor that carries its old prices to those of a refresh.

    Both sides have one row per (code, date); days count where both closes are above 0. The
    factor is the median of new over old closes, so single corrected bars don't move it.
    """
    pairs = (before.where("close > 0").select("code", "date", F.col("close").alias("_old"))
             .join(after.where("close > 0").select("code", "date", "close"), ["code", "date"]))
    return pairs.groupBy("code").agg(
        F.count(F.lit(1)).alias("matched_days"),
        F.count_if(F.abs(F.col("close") - F.col("_old")) > SAME_PRICE).alias("changed_days"),
        F.median(F.col("close") / F.col("_old")).alias("factor"))


def refresh_report(statuses: DataFrame) -> DataFrame:
    """One row: counts per status, sorted skipped and failed codes and their reasons.

    The lists hold one entry per universe symbol, so their size is bounded by
    the master, not by the bar data.
    """
    st = F.col("status")

    def entries(kind: str) -> Column:
        return F.array_sort(F.collect_list(F.when(st == kind, F.struct("code", "reason"))))

    agg = statuses.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(st == "saved").alias("saved"),
        F.count_if(st == "skipped").alias("skipped"),
        F.count_if(st == "failed").alias("failed"),
        entries("skipped").alias("_skipped"),
        entries("failed").alias("_failed"))
    return agg.select(
        "total", "saved", "skipped", "failed",
        F.col("_skipped.code").alias("skipped_codes"), F.col("_failed.code").alias("failed_codes"),
        F.map_from_entries("_skipped").alias("skipped_reasons"),
        F.map_from_entries("_failed").alias("failed_reasons"))


def store_coverage(windows: DataFrame, stored: DataFrame, as_of: str | dt.date,
                   tolerance_days: int = TOLERANCE_DAYS) -> DataFrame:
    """First coverage problem of each stored history against its window."""
    eligible = windows.where(F.col("start_date").isNotNull()).select("code", "start_date")
    per_code = stored.groupBy("code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(parse_bar_date("date")).alias("first_date"),
        F.max(parse_bar_date("date")).alias("last_date"))
    joined = eligible.join(per_code, "code", "left")
    rows = F.coalesce("rows", F.lit(0)).cast("long")
    problem = (F.when(rows == 0, "empty")
               .when(F.col("first_date").isNull(), "no_valid_date")
               .when(F.col("first_date") > F.date_add("start_date", tolerance_days), "starts_late")
               .when(F.col("last_date") < F.date_sub(_day(as_of), tolerance_days), "ends_early"))
    return joined.select("code", "start_date", "first_date", "last_date", rows.alias("rows"),
                         problem.alias("problem"))


def quarantine_rows(windows: DataFrame, fetch_log: DataFrame, vendor: DataFrame,
                    as_of: str | dt.date) -> DataFrame:
    """Rows of the chosen responses that can't be stored, with their first problem."""
    responses = run_responses(windows.where(F.col("start_date").isNotNull()), fetch_log, as_of)
    chosen = responses.where(F.col("fetch_id").isNotNull()) \
        .select("code", "fetch_id", "start_date", "end_date")
    joined = vendor.drop("code").join(chosen, "fetch_id")
    flagged = joined.withColumn("problem", row_problem())
    return flagged.where(F.col("problem").isNotNull()) \
        .select("code", "fetch_id", F.col("trade_day").alias("raw_date"), "problem")


def landing_summary(fetch_log: DataFrame, vendor: DataFrame) -> DataFrame:
    """Per refresh run: requests, failures, retries, never-successful codes, rows landed."""
    per_code = fetch_log.groupBy("run_date", "code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
        F.count_if(F.col("error").isNull()).alias("succeeded"),
        F.max("fetched_at").alias("last_fetch"))
    per_run = per_code.groupBy("run_date").agg(
        F.sum("requests").cast("long").alias("requests"),
        F.sum("failed").cast("long").alias("failed_requests"),
        F.count(F.lit(1)).alias("codes"),
        F.count_if(F.col("requests") > 1).alias("retried_codes"),
        F.count_if(F.col("succeeded") == 0).alias("codes_without_success"),
        F.max("last_fetch").alias("last_fetch"))
    rows = (landed_rows(vendor).join(fetch_log.select("fetch_id", "run_date"), "fetch_id")
            .groupBy("run_date").agg(F.sum("rows").cast("long").alias("rows")))
    out = per_run.join(rows, "run_date", "left")
    return out.select("run_date", "requests", "failed_requests", "codes", "retried_codes",
                      "codes_without_success", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                      "last_fetch")
