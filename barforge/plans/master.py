"""Security-master jobs: validate, clean, diff, drift, symbols and builders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions import exchange_of, pad_code, parse_list_date
from barforge.operators import master as rules
from barforge.operators.ranking import positions
from barforge.sources import listings, quote_pages
from barforge.sources.sinks import append_audit, read_master, write_master
from barforge.sources.tables import master_snapshot, read_table

AS_OF = "2026-06-30"
PREVIOUS = "2026-06-19"
PROVIDER = "akshare"
SNAPSHOT_COLUMNS = ["snapshot_date", "provider", "line_no", "code", "name", "exchange", "list_date"]
QUOTE_ORDER = ["request_id", "page_no", "position"]


def _snapshot(spark, data_dir, date=AS_OF, provider=PROVIDER) -> DataFrame:
    return master_snapshot(spark, data_dir, date, provider)


def master_validate(spark: SparkSession, data_dir: str, snapshot_date: str = AS_OF,
                    provider: str = PROVIDER, as_of: str = AS_OF, strict: bool = False) -> DataFrame:
    """Each master rule that fires on one stored snapshot, with level and count."""
    return rules.validation_issues(_snapshot(spark, data_dir, snapshot_date, provider), as_of,
                                   strict=strict)


def master_validate_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rule that fires per stored snapshot, judged as of its own date."""
    lines = read_table(spark, data_dir, "master_snapshots")
    return rules.validation_issues(lines, F.col("snapshot_date"),
                                   group_cols=["snapshot_date", "provider"])


def validation_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail of the current snapshot, in normal and strict mode."""
    snap = _snapshot(spark, data_dir)
    parts = []
    for strict in (False, True):
        issues = rules.validation_issues(snap, AS_OF, strict=strict)
        parts.append(rules.verdict(issues).select(F.lit(strict).alias("strict"), "errors",
                                                  "warnings", "passed"))
    return parts[0].unionByName(parts[1])


def master_clean(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The valid rows of the current snapshot, unchanged."""
    return rules.clean_master(_snapshot(spark, data_dir), AS_OF, strict=strict) \
        .select(*SNAPSHOT_COLUMNS)


def cleanup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cleanup removes from the current snapshot, in normal and strict mode."""
    snap = _snapshot(spark, data_dir)
    parts = [rules.cleanup_report(snap, AS_OF, strict=s).select(F.lit(s).alias("strict"), "*")
             for s in (False, True)]
    return parts[0].unionByName(parts[1])


def _cleaned(spark, data_dir, date, provider) -> DataFrame:
    return rules.clean_master(_snapshot(spark, data_dir, date, provider), AS_OF)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes added, removed, renamed or re-dated between the two akshare snapshots."""
    return rules.snapshot_diff(_cleaned(spark, data_dir, AS_OF, PROVIDER),
                               _cleaned(spark, data_dir, PREVIOUS, PROVIDER))


def provider_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disagreements between the two providers' masters of the same day."""
    return rules.snapshot_diff(_cleaned(spark, data_dir, AS_OF, "eastmoney"),
                               _cleaned(spark, data_dir, AS_OF, PROVIDER))


def master_drift_check(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Drift gate of the current master against the previous snapshot."""
    return rules.drift_issues(_cleaned(spark, data_dir, AS_OF, PROVIDER),
                              _cleaned(spark, data_dir, PREVIOUS, PROVIDER), strict=strict)


def master_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot's distinct codes as stored, in code order, with a preview flag."""
    codes = _snapshot(spark, data_dir).where(F.col("code").isNotNull()).select("code").distinct()
    ranked = positions(codes, ["code"])
    return ranked.select("code", "rank", (F.col("rank") <= 5).alias("preview"))


def code_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw code of all snapshots, padded, with its exchange."""
    raw = (read_table(spark, data_dir, "master_snapshots").where(F.col("code").isNotNull())
           .select(F.col("code").alias("raw_code")).distinct())
    return raw.select("raw_code", pad_code("raw_code").alias("code"),
                      exchange_of("raw_code").alias("exchange"))


def list_date_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw listing date of all snapshots as a DATE, or null."""
    raw = (read_table(spark, data_dir, "master_snapshots").where(F.col("list_date").isNotNull())
           .select(F.col("list_date").alias("raw")).distinct())
    return raw.select("raw", parse_list_date("raw").alias("list_date"))


def _listings(spark, data_dir) -> DataFrame:
    return listings.listing_union(read_table(spark, data_dir, "listing_sh"),
                                  read_table(spark, data_dir, "listing_sz"),
                                  read_table(spark, data_dir, "listing_bj"))


def listing_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three exchange listing tables under common names."""
    return _listings(spark, data_dir)


def listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between the code list and the exchange listings."""
    return listings.listing_gaps(read_table(spark, data_dir, "code_names"),
                                 _listings(spark, data_dir))


def master_from_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A master built from the code list and the exchange listings."""
    return listings.master_from_listings(read_table(spark, data_dir, "code_names"),
                                         _listings(spark, data_dir))


def master_from_quote_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A master built from landed quote-list pages, rows in page order."""
    return quote_pages.master_rows(read_table(spark, data_dir, "quote_pages"))


def quote_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quote-list pages that are missing or only landed malformed."""
    return quote_pages.missing_pages(read_table(spark, data_dir, "quote_pages"))


def master_refresh_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-page master rows that survive the cleanup rules, in page order."""
    rows = master_from_quote_pages(spark, data_dir)
    return rules.clean_master(rows, AS_OF, order_cols=QUOTE_ORDER)


def candidate_issues(candidates: dict[str, DataFrame], previous: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """The master rules and drift rules that fire for each new master: one row per candidate and rule.

    Candidates are judged as they are, ``previous`` should be clean.
    """
    parts = [issues.select(F.lit(name).alias("candidate"), "rule", "level", "n")
             for name, rows in candidates.items()
             for issues in (rules.validation_issues(rows, as_of), rules.drift_issues(rows, previous))]
    return reduce(DataFrame.unionByName, parts)


def master_candidate_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """What speaks against each newly built master before it may replace the stored one."""
    candidates = {"code_list": read_table(spark, data_dir, "code_names"),
                  "listings": master_from_listings(spark, data_dir),
                  "quote_pages": master_from_quote_pages(spark, data_dir)}
    return candidate_issues(candidates, _cleaned(spark, data_dir, PREVIOUS, PROVIDER))


def file_order(master: DataFrame) -> list[str]:
    """Columns that order a master's rows: their place in the file or page, then their content."""
    return [c for c in ("line_no", "request_id", "page_no", "position", "list_date", "name", "exchange", "code")
            if c in master.columns]


class MasterValidationError(RuntimeError):
    """The master has error-level issues."""

def run_master_validate(spark: SparkSession, master: DataFrame, audit_dir: str,
                        as_of: str = AS_OF, strict: bool = False,
                        min_rows: int = rules.MIN_ROWS, max_rows: int = rules.MAX_ROWS) -> DataFrame:
    """Validate, append the report to the audit log, and fail on errors."""
    issues = rules.validation_issues(master, as_of, min_rows=min_rows, max_rows=max_rows,
                                     strict=strict)
    # The issue list has one row per rule, so it is safe to bring back.
    rows = issues.collect()
    append_audit(spark.createDataFrame(rows, issues.schema), audit_dir)
    errors = [r for r in rows if r["level"] == "error"]
    if errors:
        raise MasterValidationError(
            "master validation failed: " + ", ".join(f"{r['rule']}={r['n']}" for r in errors))
    return spark.createDataFrame(rows, issues.schema)


def run_master_clean(spark: SparkSession, master_dir: str, provider: str, as_of: str = AS_OF,
                     strict: bool = False, dry_run: bool = False) -> DataFrame:
    """Clean a stored master; rewrite it only when rows go and it is not a dry run.

    The cleaned rows become a new version, so a failure leaves the old master
    whole. Of rows with the same code the first in file or page order stays, or
    that with the earliest listing date where the master has no such order.
    """
    stored = read_master(spark, master_dir, provider)
    order = file_order(stored)
    summary = rules.cleanup_report(stored, as_of, strict=strict, order_cols=order)
    report = summary.collect()[0]
    if report["removed"] > 0 and not dry_run:
        cleaned = rules.clean_master(stored, as_of, strict=strict, order_cols=order)
        write_master(cleaned, master_dir, provider)
    return spark.createDataFrame([report], summary.schema)


def run_master_from_quote_pages(spark: SparkSession, pages: DataFrame, master_dir: str,
                                quarantine_dir: str, provider: str = "eastmoney") -> DataFrame:
    """Rebuild a provider's master from landed pages, unvalidated.

    Malformed bodies are appended to the quarantine with the run time, and
    so are the pages missing from each request.
    """
    stamp = append_audit(quote_pages.malformed_pages(pages), f"{quarantine_dir}/malformed_pages")
    append_audit(quote_pages.missing_pages(pages), f"{quarantine_dir}/missing_pages", stamp)
    rows = quote_pages.master_rows(pages)
    write_master(rows, master_dir, provider)
    return rows


def run_master_refresh_and_clean(spark: SparkSession, pages: DataFrame, master_dir: str,
                                 audit_dir: str, as_of: str = AS_OF,
                                 provider: str = "eastmoney") -> DataFrame:
    """Pages to master, validation issues to the audit log, cleaned master stored."""
    rows = quote_pages.master_rows(pages).checkpoint()
    append_audit(rules.validation_issues(rows, as_of), audit_dir)
    cleaned = rules.clean_master(rows, as_of, order_cols=QUOTE_ORDER)
    write_master(cleaned, master_dir, provider)
    return cleaned


def run_master_from_listings(spark: SparkSession, code_names: DataFrame, sh: DataFrame,
                             sz: DataFrame, bj: DataFrame, master_dir: str,
                             provider: str = PROVIDER) -> DataFrame:
    """Build the master from the code list and listings and store it, unvalidated."""
    rows = listings.master_from_listings(code_names, listings.listing_union(sh, sz, bj))
    write_master(rows, master_dir, provider)
    return rows


def run_candidate_gate(spark: SparkSession, candidates: dict[str, DataFrame], previous: DataFrame,
                       master_dir: str, audit_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Judge new masters by provider, and store those without an error, cleaned.

    The report goes to the audit log first. A provider whose candidate has an error keeps its stored master.
    """
    rows = {name: master.checkpoint() for name, master in candidates.items()}
    issues = candidate_issues(rows, previous, as_of).checkpoint()
    append_audit(issues, audit_dir)
    refused = {r["candidate"] for r in issues.where("level = 'error'").select("candidate").distinct().collect()}
    for name, master in rows.items():
        if name not in refused:
            write_master(rules.clean_master(master, as_of, order_cols=file_order(master)), master_dir, name)
    return issues


def run_master_drift_check(spark: SparkSession, current: DataFrame, previous: DataFrame,
                           audit_dir: str, as_of: str = AS_OF, strict: bool = False) -> DataFrame:
    """Gate a master on drift: audit the rules that fire and fail on an error.

    Both masters are cleaned first, so codes are unique and non-null.
    """
    issues = rules.drift_issues(rules.clean_master(current, as_of),
                                rules.clean_master(previous, as_of), strict=strict)
    # One row per drift rule at most, so the list is safe to bring back.
    rows = issues.collect()
    append_audit(spark.createDataFrame(rows, issues.schema), audit_dir)
    errors = [r for r in rows if r["level"] == "error"]
    if errors:
        raise MasterValidationError(
            "master drift gate failed: " + ", ".join(f"{r['rule']}={r['n']}" for r in errors))
    return spark.createDataFrame(rows, issues.schema)
