"""Reference SQL (DuckDB dialect) stating what the refresh and snapshot jobs return."""

from barforge.plans.bars_sql import (ALL_FEATURES_SELECT, DEDUPED_BARS, FEATURE_NAMES, UNSCALED_DATASET, features_over,
                                     scaled_sql)

_PAD = "CASE WHEN length({c}) < 6 THEN lpad({c}, 6, '0') ELSE {c} END"
_ISO = ("CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
        "THEN try_strptime({c}, '%Y-%m-%d')::DATE END")
_T = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
# Vendor trade days: yyyy-M-d or yyyy/M/d, surrounding space ignored.
_VDATE = ("CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
          "THEN try_strptime({t}, '%Y-%m-%d')::DATE "
          "WHEN regexp_matches({t}, '^[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}$') "
          "THEN try_strptime({t}, '%Y/%m/%d')::DATE END")
_DECIMAL = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'"
_NUM = "CASE WHEN regexp_matches({t}, " + _DECIMAL + ") THEN CAST({t} AS DOUBLE) END"
VENDOR = {"open": "px_open", "high": "px_high", "low": "px_low", "close": "px_close",
          "volume": "vol", "amount": "amt", "amplitude": "amp_pct", "pct_change": "chg_pct",
          "change": "chg", "turnover": "turn_pct"}


def _vdate(c: str) -> str:
    return _VDATE.format(t=_T.format(c=c))


def _num(c: str) -> str:
    return _NUM.format(t=_T.format(c=c))


def _windows(snapshot: str, as_of: str) -> str:
    pad = _PAD.format(c="code")
    return f"""
SELECT code, list_date, listed_on,
       CASE WHEN listed_on IS NOT NULL
            THEN greatest(listed_on, (DATE '{as_of}' - INTERVAL 5 YEAR)::DATE) END AS start_date,
       DATE '{as_of}' AS end_date
FROM (SELECT code, list_date, {_ISO.format(c="list_date")} AS listed_on FROM (
        SELECT {pad} AS code, list_date,
               row_number() OVER (PARTITION BY {pad} ORDER BY line_no) AS rn
        FROM master_snapshots
        WHERE snapshot_date = DATE '{snapshot}' AND provider = 'akshare' AND code IS NOT NULL) u
      WHERE rn = 1) l"""


def _chosen(as_of: str) -> str:
    pad = _PAD.format(c="code")
    return f"""
SELECT code, fetch_id, error FROM (
  SELECT {pad} AS code, fetch_id, error,
         row_number() OVER (PARTITION BY {pad} ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM fetch_log WHERE run_date = DATE '{as_of}') c WHERE rn = 1"""


def statuses(snapshot: str, as_of: str) -> str:
    """Refresh status and reason per universe symbol."""
    return f"""
WITH w AS ({_windows(snapshot, as_of)}),
     c AS ({_chosen(as_of)}),
     vb AS (SELECT fetch_id, {_vdate("trade_day")} AS d FROM vendor_bars),
     cov AS (SELECT w.code, min(vb.d) AS first_date, max(vb.d) AS last_date
             FROM w JOIN c ON w.code = c.code JOIN vb ON vb.fetch_id = c.fetch_id
             WHERE w.start_date IS NOT NULL AND c.error IS NULL
               AND vb.d BETWEEN w.start_date AND DATE '{as_of}'
             GROUP BY w.code),
     j AS (SELECT w.code, w.list_date, w.start_date, c.error, cov.first_date, cov.last_date
           FROM w LEFT JOIN c ON w.code = c.code LEFT JOIN cov ON w.code = cov.code)
SELECT code,
  CASE WHEN start_date IS NULL THEN 'skipped'
       WHEN error IS NOT NULL OR first_date IS NULL OR first_date > start_date + 7
            OR last_date < DATE '{as_of}' - 7 THEN 'failed'
       ELSE 'saved' END AS status,
  CASE WHEN start_date IS NULL THEN 'invalid list_date=' ||
            CASE WHEN list_date IS NULL THEN 'None' ELSE '''' || list_date || '''' END
       WHEN error IS NOT NULL THEN error
       WHEN first_date IS NULL THEN 'daily bars are empty'
       WHEN first_date > start_date + 7 THEN 'daily bars start too late: first_date=' ||
            strftime(first_date, '%Y-%m-%d') || ', expected_on_or_before=' ||
            strftime(start_date + 7, '%Y-%m-%d')
       WHEN last_date < DATE '{as_of}' - 7 THEN 'daily bars end too early: last_date=' ||
            strftime(last_date, '%Y-%m-%d') || ', expected_on_or_after=' ||
            strftime(DATE '{as_of}' - 7, '%Y-%m-%d')
  END AS reason
FROM j"""


REFRESH_STATUSES = statuses("2026-06-30", "2026-06-30")

REFRESH_WINDOWS = f"""
SELECT code, listed_on AS list_date, start_date, end_date,
       CASE WHEN start_date IS NULL THEN 'skipped' ELSE 'eligible' END AS status
FROM ({_windows("2026-06-30", "2026-06-30")}) w"""

FIRST_HUNDRED_CODES = f"""
SELECT code, CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS rank
FROM ({_windows("2026-06-30", "2026-06-30")}) w
QUALIFY row_number() OVER (ORDER BY code) <= 100"""

REFRESH_SUMMARY = f"""
WITH s AS ({REFRESH_STATUSES})
SELECT count(*) AS total, count(*) FILTER (WHERE status = 'saved') AS saved,
       count(*) FILTER (WHERE status = 'skipped') AS skipped,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       coalesce(list_sort(list(code) FILTER (WHERE status = 'skipped')), []) AS skipped_codes,
       coalesce(list_sort(list(code) FILTER (WHERE status = 'failed')), []) AS failed_codes,
       map_from_entries(coalesce(list({{'k': code, 'v': reason}}) FILTER (WHERE status = 'skipped'), []))
         AS skipped_reasons,
       map_from_entries(coalesce(list({{'k': code, 'v': reason}}) FILTER (WHERE status = 'failed'), []))
         AS failed_reasons
FROM s"""

STORED_COVERAGE = f"""
WITH w AS ({_windows("2026-06-19", "2026-06-19")}),
     p AS (SELECT code, count(*) AS rows, min({_ISO.format(c="date")}) AS first_date,
                  max({_ISO.format(c="date")}) AS last_date
           FROM daily_bars GROUP BY code)
SELECT w.code, w.start_date, p.first_date, p.last_date, coalesce(p.rows, 0) AS rows,
  CASE WHEN coalesce(p.rows, 0) = 0 THEN 'empty'
       WHEN p.first_date IS NULL THEN 'no_valid_date'
       WHEN p.first_date > w.start_date + 7 THEN 'starts_late'
       WHEN p.last_date < DATE '2026-06-19' - 7 THEN 'ends_early' END AS problem
FROM w LEFT JOIN p ON w.code = p.code WHERE w.start_date IS NOT NULL"""

_RETRY = f"""
SELECT p.code, p.reason AS previous_reason
FROM ({statuses("2026-06-19", "2026-06-19")}) p
WHERE p.status = 'failed' AND p.code IN (SELECT code FROM ({_windows("2026-06-30", "2026-06-30")}) w)"""

RETRY_CODES = _RETRY

RETRIED_STATUSES = f"""
SELECT s.code, s.status, s.reason FROM ({REFRESH_STATUSES}) s
WHERE s.code IN (SELECT code FROM ({_RETRY}) r)"""

LATEST_RESPONSES = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY code, run_date ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
         count(*) OVER (PARTITION BY code, run_date) AS attempts
  FROM fetch_log),
rows AS (SELECT fetch_id, count(*) AS n FROM vendor_bars GROUP BY fetch_id)
SELECT r.code, r.run_date, r.fetch_id, r.fetched_at, r.error, r.attempts,
       coalesce(rows.n, 0) AS rows
FROM ranked r LEFT JOIN rows ON r.fetch_id = rows.fetch_id WHERE rn = 1"""

LANDING_BY_RUN = """
WITH per_code AS (
  SELECT run_date, code, count(*) AS requests,
         count(*) FILTER (WHERE error IS NULL) AS ok
  FROM fetch_log GROUP BY run_date, code),
runs AS (
  SELECT run_date, count(*) AS requests, count(*) FILTER (WHERE error IS NOT NULL) AS failed_requests,
         count(DISTINCT code) AS codes, max(fetched_at) AS last_fetch
  FROM fetch_log GROUP BY run_date),
codes AS (
  SELECT run_date, count(*) FILTER (WHERE requests > 1) AS retried_codes,
         count(*) FILTER (WHERE ok = 0) AS codes_without_success
  FROM per_code GROUP BY run_date),
landed AS (
  SELECT l.run_date, count(*) AS rows FROM vendor_bars v JOIN fetch_log l ON v.fetch_id = l.fetch_id
  GROUP BY l.run_date)
SELECT runs.run_date, runs.requests, runs.failed_requests, runs.codes, codes.retried_codes,
       codes.codes_without_success, coalesce(landed.rows, 0) AS rows, runs.last_fetch
FROM runs JOIN codes USING (run_date) LEFT JOIN landed USING (run_date)"""

NORMALIZED_VENDOR_BARS = ("SELECT fetch_id, " + _PAD.format(c="code") + " AS code, "
                          + _vdate("trade_day") + " AS date, "
                          + ", ".join(f"{_num(v)} AS {b}" for b, v in VENDOR.items())
                          + " FROM vendor_bars")

_BAD_NUMBER = " OR ".join(
    f"(coalesce(NOT ({_T.format(c=v)} IN ('', '-')) AND NOT regexp_matches({_T.format(c=v)}, {_DECIMAL}), false))"
    for v in VENDOR.values())

QUARANTINED_ROWS = f"""
WITH w AS (SELECT * FROM ({_windows("2026-06-30", "2026-06-30")}) x WHERE start_date IS NOT NULL),
     c AS ({_chosen("2026-06-30")}),
     r AS (SELECT w.code, v.fetch_id, v.trade_day AS raw_date,
                  {_vdate("v.trade_day")} AS d, w.start_date, w.end_date,
                  ({_BAD_NUMBER}) AS bad_number
           FROM w JOIN c ON w.code = c.code JOIN vendor_bars v ON v.fetch_id = c.fetch_id)
SELECT code, fetch_id, raw_date,
  CASE WHEN d IS NULL THEN 'bad_date'
       WHEN d < start_date OR d > end_date THEN 'outside_window'
       WHEN bad_number THEN 'bad_number' END AS problem
FROM r
WHERE d IS NULL OR d < start_date OR d > end_date OR bad_number"""

_MANIFEST_SYMBOLS = ("SELECT DISTINCT " + _PAD.format(c="code") + " AS symbol FROM master_snapshots "
                     "WHERE snapshot_date = DATE '2026-06-19' AND provider = 'akshare' "
                     "AND code IS NOT NULL")

PINNED_BARS = f"SELECT * FROM daily_bars WHERE code IN ({_MANIFEST_SYMBOLS})"

SYMBOLS_WITHOUT_BARS = (f"SELECT symbol AS code FROM ({_MANIFEST_SYMBOLS}) m "
                        "WHERE symbol NOT IN (SELECT code FROM daily_bars)")

WINDOW_GAPS = f"""
WITH d AS (SELECT DISTINCT w.code, {_vdate("v.trade_day")} AS date
           FROM ({_windows("2026-06-30", "2026-06-30")}) w JOIN ({_chosen("2026-06-30")}) c ON w.code = c.code
           JOIN vendor_bars v ON v.fetch_id = c.fetch_id
           WHERE w.code IN (SELECT code FROM ({REFRESH_STATUSES}) s WHERE status = 'saved')
             AND {_vdate("v.trade_day")} BETWEEN w.start_date AND w.end_date),
p AS (SELECT code, lag(date) OVER (PARTITION BY code ORDER BY date) AS last_date, date AS next_date FROM d)
SELECT code, last_date, next_date, (SELECT count(DISTINCT date) FROM d
                                    WHERE date > last_date AND date < next_date) AS missing_days
FROM p WHERE missing_days > 5"""

READJUSTMENTS = f"""
WITH {DEDUPED_BARS.replace("deduped AS", "old AS")},
fresh AS (SELECT code, date, arg_min(close, (close, volume)) AS close FROM (
            SELECT w.code, {_vdate("v.trade_day")} AS date, {_num("v.px_close")} AS close, {_num("v.vol")} AS volume
            FROM ({_windows("2026-06-30", "2026-06-30")}) w JOIN ({_chosen("2026-06-30")}) c ON w.code = c.code
            JOIN vendor_bars v ON v.fetch_id = c.fetch_id
            WHERE w.code IN (SELECT code FROM ({REFRESH_STATUSES}) s WHERE status = 'saved')
              AND {_vdate("v.trade_day")} BETWEEN w.start_date AND w.end_date) r
          GROUP BY code, date HAVING count(close) = count(*))
SELECT o.code, count(*) AS matched_days, count(*) FILTER (WHERE abs(f.close - o.close) > 0.000001) AS changed_days,
       median(f.close / o.close) AS factor
FROM old o JOIN fresh f ON o.code = f.code AND o.date = f.date
WHERE o.close > 0 AND f.close > 0 GROUP BY o.code"""

FETCH_STATUS = """
SELECT run_date, code, count(*) AS attempts, max(fetched_at) AS last_fetch,
       arg_max_null(error, (fetched_at, fetch_id)) AS last_error,
       bool_or(error IS NULL) AS ever_succeeded
FROM fetch_log GROUP BY run_date, code"""


def refreshed_store(as_of: str = "2026-06-30") -> str:
    """Stored bars of symbols not saved, plus saved symbols' chosen in-window vendor rows."""
    saved = f"SELECT code FROM ({statuses(as_of, as_of)}) s WHERE status = 'saved'"
    day = _vdate("v.trade_day")
    numbers = ", ".join(f"{_num('v.' + src)} AS {col}" for col, src in VENDOR.items())
    return f"""
SELECT code, date, open, high, low, close, volume, amount, amplitude, pct_change, change, turnover
FROM daily_bars WHERE code NOT IN ({saved})
UNION ALL
SELECT w.code, strftime({day}, '%Y-%m-%d') AS date, {numbers}
FROM ({_windows(as_of, as_of)}) w JOIN ({_chosen(as_of)}) c ON w.code = c.code
JOIN vendor_bars v ON v.fetch_id = c.fetch_id
WHERE w.code IN ({saved}) AND c.error IS NULL AND {day} BETWEEN w.start_date AND DATE '{as_of}'"""


REFRESHED_DATASET = scaled_sql(prefix=f"store AS ({refreshed_store()}),", source="store")

NEW_BAR_FEATURES = ("WITH RECURSIVE store AS (" + refreshed_store() + "), " + features_over("store")
                    + "\nSELECT * FROM (" + ALL_FEATURES_SELECT + ") f WHERE date > DATE '2026-06-19'")

DATASET_CHANGES = f"""
WITH a AS ({UNSCALED_DATASET}),
     b AS (WITH RECURSIVE store AS ({refreshed_store()}), {features_over("store")} SELECT * FROM unscaled),
     pairs AS (""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(a.{c} AS DOUBLE) AS x, CAST(b.{c} AS DOUBLE) AS y "
    "FROM a FULL JOIN b ON a.code = b.code AND a.date = b.date"
    for c in [*FEATURE_NAMES, "future_return", "label"]) + """),
     flagged AS (SELECT *, abs(x - y) > 0.000001 * greatest(1, abs(x), abs(y)) AS c FROM pairs)
SELECT column_name, count(x - y) AS compared, count(*) FILTER (WHERE c) AS changed,
       count(*) FILTER (WHERE x IS NOT NULL AND y IS NULL) AS lost,
       count(*) FILTER (WHERE x IS NULL AND y IS NOT NULL) AS gained, max(abs(x - y)) FILTER (WHERE c) AS max_change
FROM flagged GROUP BY column_name"""

UPSERTED_BARS = f"""
WITH j AS (SELECT v.*, l.fetched_at, {_vdate("v.trade_day")} AS d, {_PAD.format(c="v.code")} AS c
           FROM vendor_bars v JOIN fetch_log l ON v.fetch_id = l.fetch_id),
r AS (SELECT *, row_number() OVER (PARTITION BY c, d ORDER BY fetched_at DESC, fetch_id DESC,
                                   px_close ASC NULLS FIRST, vol ASC NULLS FIRST,
                                   px_open ASC NULLS FIRST, px_high ASC NULLS FIRST,
                                   px_low ASC NULLS FIRST, amt ASC NULLS FIRST,
                                   amp_pct ASC NULLS FIRST, chg_pct ASC NULLS FIRST,
                                   chg ASC NULLS FIRST, turn_pct ASC NULLS FIRST) AS rn
      FROM j WHERE d IS NOT NULL)
SELECT c AS code, d AS date, {", ".join(f"{_num(src)} AS {col}" for col, src in VENDOR.items())}, fetch_id
FROM r WHERE rn = 1"""

_NUMBERS = ", ".join(f"{_num(src)} AS {col}" for col, src in VENDOR.items())
BAR_VERSIONS = f"""
WITH j AS (SELECT v.*, l.fetched_at, {_vdate("v.trade_day")} AS d, {_PAD.format(c="v.code")} AS c
           FROM vendor_bars v JOIN fetch_log l ON v.fetch_id = l.fetch_id),
r AS (SELECT c, d, fetch_id, fetched_at, {_NUMBERS},
             row_number() OVER (PARTITION BY c, d, fetch_id ORDER BY
               {", ".join(f"j.{x} ASC NULLS FIRST" for x in (
                   "px_close", "vol", "px_open", "px_high", "px_low", "amt", "amp_pct", "chg_pct", "chg", "turn_pct"))}
             ) AS rn
      FROM j WHERE d IS NOT NULL),
s AS (SELECT *, lag(fetch_id) OVER w IS NULL OR {" OR ".join(
          f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in VENDOR)} AS starts
      FROM r WHERE rn = 1 WINDOW w AS (PARTITION BY c, d ORDER BY fetched_at, fetch_id))
SELECT c AS code, d AS date, fetch_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY c, d ORDER BY fetched_at, fetch_id) AS valid_to, {", ".join(VENDOR)}
FROM s WHERE starts"""
