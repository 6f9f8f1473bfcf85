"""Reference SQL (DuckDB dialect) stating what the security-master jobs return."""

# yyyy-M-d listing dates, null when the text isn't one.
_ISO = ("CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
        "THEN try_strptime({c}, '%Y-%m-%d')::DATE END")
# Code padded to six, longer codes unchanged.
_PAD = "CASE WHEN length({c}) < 6 THEN lpad({c}, 6, '0') ELSE {c} END"
# Exchange by prefix of the padded code.
_EXCHANGE = ("CASE WHEN {p} LIKE '60%' OR {p} LIKE '68%' THEN 'SH' "
             "WHEN {p} LIKE '00%' OR {p} LIKE '30%' THEN 'SZ' "
             "WHEN {p} LIKE '4%' OR {p} LIKE '8%' OR {p} LIKE '92%' THEN 'BJ' ELSE 'UNKNOWN' END")


def _exchange(c: str) -> str:
    return "coalesce(" + _EXCHANGE.format(p=_PAD.format(c=c)) + ", 'UNKNOWN')"


def _snapshot(date: str, provider: str) -> str:
    return (f"SELECT * FROM master_snapshots WHERE snapshot_date = DATE '{date}' "
            f"AND provider = '{provider}'")


def _issues(source: str, as_of: str, group: str, strict: bool) -> str:
    g = f"{group}, " if group else ""
    by = f"GROUP BY {group}" if group else ""
    listed = _ISO.format(c="list_date")
    stats = f"""
stats AS (
  SELECT {g}count(*) AS rows,
    count(*) - count(DISTINCT code) - (CASE WHEN count(*) FILTER (WHERE code IS NULL) > 0 THEN 1 ELSE 0 END)
      AS duplicate_code,
    count(*) FILTER (WHERE code IS NULL) AS null_code,
    count(*) FILTER (WHERE name IS NULL) AS null_name,
    count(*) FILTER (WHERE code IS NULL OR NOT regexp_matches(code, '^[0-9]{{6}}$')) AS bad_code,
    count(*) FILTER (WHERE exchange IS NULL OR exchange NOT IN ('SH', 'SZ', 'BJ', 'UNKNOWN'))
      AS bad_exchange,
    count(*) FILTER (WHERE exchange = 'UNKNOWN') AS unknown_exchange,
    count(*) FILTER (WHERE exchange IS DISTINCT FROM {_exchange('code')}) AS exchange_mismatch,
    count(*) FILTER (WHERE {listed} > {as_of}) AS future_list_date,
    count(*) FILTER (WHERE {listed} IS NULL) AS missing_list_date
  FROM ({source}) s {by})"""
    rules = [("row_count", "error", "rows", "NOT (rows > 4000 AND rows < 6500)")]
    for r, lvl in [("duplicate_code", "error"), ("null_code", "error"), ("null_name", "error"),
                   ("bad_code", "error"), ("bad_exchange", "error"),
                   ("unknown_exchange", "warning"), ("exchange_mismatch", "error"),
                   ("future_list_date", "error"), ("missing_list_date", "warning")]:
        rules.append((r, lvl, r, f"{r} > 0"))
    parts = [f"SELECT {g}'{r}' AS rule, '{lvl}' AS level, CAST({n} AS BIGINT) AS n FROM stats WHERE {cond}"
             for r, lvl, n, cond in rules]
    if strict:
        parts += [f"SELECT {g}'strict_{r}' AS rule, 'error' AS level, CAST({n} AS BIGINT) AS n "
                  f"FROM stats WHERE {cond}" for r, lvl, n, cond in rules if lvl == "warning"]
    return "WITH " + stats + "\n" + "\nUNION ALL ".join(parts)


MASTER_ISSUES = _issues(_snapshot("2026-06-30", "akshare"), "DATE '2026-06-30'", "", False)

MASTER_ISSUES_PER_SNAPSHOT = _issues("SELECT * FROM master_snapshots", "snapshot_date",
                                     "snapshot_date, provider", False)

def _verdict(strict: bool) -> str:
    issues = _issues(_snapshot("2026-06-30", "akshare"), "DATE '2026-06-30'", "", strict)
    return (f"SELECT {str(strict).lower()} AS strict, "
            "count(*) FILTER (WHERE level = 'error') AS errors, "
            "count(*) FILTER (WHERE level = 'warning') AS warnings, "
            f"count(*) FILTER (WHERE level = 'error') = 0 AS passed FROM ({issues}) i")


VALIDATION_VERDICT = _verdict(False) + "\nUNION ALL\n" + _verdict(True)


def _flags(source: str, strict: bool, order: str = "line_no") -> str:
    listed = _ISO.format(c="list_date")
    strict_part = f" OR {listed} IS NULL" if strict else ""
    return f"""
SELECT *, (code IS NULL OR name IS NULL OR NOT coalesce(regexp_matches(code, '^[0-9]{{6}}$'), false)
           OR exchange IS NULL OR exchange NOT IN ('SH', 'SZ', 'BJ', 'UNKNOWN')
           OR exchange IS DISTINCT FROM {_exchange('code')}
           OR coalesce({listed} > DATE '2026-06-30', false)
           OR row_number() OVER (PARTITION BY code ORDER BY {order}) > 1{strict_part}) AS remove
FROM ({source}) s"""


def _cleaned(date: str, provider: str) -> str:
    return f"SELECT * EXCLUDE (remove) FROM ({_flags(_snapshot(date, provider), False)}) f WHERE NOT remove"


CLEANED_MASTER = ("SELECT snapshot_date, provider, line_no, code, name, exchange, list_date FROM ("
                  + _cleaned("2026-06-30", "akshare") + ") c")


def _cleanup(strict: bool) -> str:
    return (f"SELECT {str(strict).lower()} AS strict, count(*) AS rows_before, "
            "count(*) FILTER (WHERE NOT remove) AS rows_after, "
            "count(*) FILTER (WHERE remove) AS removed, "
            "coalesce(list_sort(list(code) FILTER (WHERE remove AND code IS NOT NULL)), []) AS removed_codes "
            f"FROM ({_flags(_snapshot('2026-06-30', 'akshare'), strict)}) f")


CLEANUP_REPORT = _cleanup(False) + "\nUNION ALL\n" + _cleanup(True)


def _diff(current: str, previous: str) -> str:
    listed = _ISO.format(c="list_date")
    return f"""
WITH cur AS (SELECT code, name, {listed} AS d FROM ({current}) c),
     prev AS (SELECT code, name, {listed} AS d FROM ({previous}) p)
SELECT code, 'added' AS change_type FROM cur WHERE code NOT IN (SELECT code FROM prev)
UNION ALL SELECT code, 'removed' FROM prev WHERE code NOT IN (SELECT code FROM cur)
UNION ALL SELECT cur.code, 'name_changed' FROM cur JOIN prev USING (code)
  WHERE cur.name IS DISTINCT FROM prev.name
UNION ALL SELECT cur.code, 'list_date_changed' FROM cur JOIN prev USING (code)
  WHERE cur.d IS DISTINCT FROM prev.d"""


SNAPSHOT_CHANGES = _diff(_cleaned("2026-06-30", "akshare"), _cleaned("2026-06-19", "akshare"))
PROVIDER_CHANGES = _diff(_cleaned("2026-06-30", "eastmoney"), _cleaned("2026-06-30", "akshare"))



def _drift(current: str, previous: str) -> str:
    """Drift rules between two masters; unmatched codes end the check with one warning."""
    return f"""
WITH changes AS ({_diff(current, previous)}),
     cur AS (SELECT code FROM ({current}) c), prev AS (SELECT code FROM ({previous}) p),
     sizes AS (SELECT (SELECT count(*) FROM cur) AS cur_rows, (SELECT count(*) FROM prev) AS prev_rows,
                      (SELECT count(*) - count(code) FROM cur) + (SELECT count(*) - count(code) FROM prev) AS nulls,
                      (SELECT count(code) - count(DISTINCT code) FROM cur)
                      + (SELECT count(code) - count(DISTINCT code) FROM prev) AS repeats),
     counts AS (SELECT count(*) FILTER (WHERE change_type = 'added') AS added,
                       count(*) FILTER (WHERE change_type = 'removed') AS removed,
                       count(*) FILTER (WHERE change_type = 'name_changed') AS renamed,
                       count(*) FILTER (WHERE change_type = 'list_date_changed') AS redated
                FROM changes),
     compared AS (SELECT * FROM sizes, counts WHERE prev_rows > 0),
     s AS (SELECT * FROM compared WHERE nulls = 0 AND repeats = 0)
SELECT 'removed_codes' AS rule, 'error' AS level, removed AS n FROM s WHERE removed / prev_rows > 0.01
UNION ALL SELECT 'added_codes', 'warning', added FROM s WHERE cur_rows > 0 AND added / cur_rows > 0.01
UNION ALL SELECT 'renamed_codes', 'warning', renamed FROM s WHERE renamed > 100
UNION ALL SELECT 'redated_codes', 'warning', redated FROM s WHERE redated > 0
UNION ALL SELECT 'diff_null_code', 'warning', nulls FROM compared WHERE nulls > 0
UNION ALL SELECT 'diff_repeated_code', 'warning', repeats FROM compared WHERE nulls = 0 AND repeats > 0"""


DRIFT_ISSUES = _drift(_cleaned("2026-06-30", "akshare"), _cleaned("2026-06-19", "akshare"))

SYMBOL_LIST = f"""
SELECT code, CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY code) <= 5 AS preview
FROM (SELECT DISTINCT code FROM ({_snapshot("2026-06-30", "akshare")}) s WHERE code IS NOT NULL) d"""

CODE_EXCHANGES = f"""
SELECT raw_code, {_PAD.format(c="raw_code")} AS code, {_exchange("raw_code")} AS exchange
FROM (SELECT DISTINCT code AS raw_code FROM master_snapshots WHERE code IS NOT NULL) d"""

_TRIMMED = "regexp_replace(raw, '^\\s+|\\s+$', '', 'g')"
LISTING_DATES = f"""
SELECT raw, CASE
  WHEN {_TRIMMED} IN ('', '-', '0') THEN NULL
  WHEN regexp_matches({_TRIMMED}, '^[0-9]{{8}}$') THEN try_strptime({_TRIMMED}, '%Y%m%d')::DATE
  WHEN regexp_matches({_TRIMMED}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
    THEN try_strptime({_TRIMMED}, '%Y-%m-%d')::DATE
  WHEN regexp_matches({_TRIMMED}, '^[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}$')
    THEN try_strptime({_TRIMMED}, '%Y/%m/%d')::DATE
  END AS list_date
FROM (SELECT DISTINCT list_date AS raw FROM master_snapshots WHERE list_date IS NOT NULL) d"""

UNIONED_LISTINGS = """
SELECT sec_code AS code, sec_short_name AS name, listed_on AS list_date, 'SH' AS exchange,
       CAST(NULL AS VARCHAR) AS board FROM listing_sh
UNION ALL SELECT a_code, a_short_name, a_listed_on, 'SZ', board FROM listing_sz
UNION ALL SELECT sec_code, sec_short_name, listed_on, 'BJ', NULL FROM listing_bj"""

LISTING_GAPS = f"""
WITH l AS ({UNIONED_LISTINGS}),
     counts AS (SELECT code, count(*) AS n FROM l GROUP BY code),
     names AS (SELECT DISTINCT code FROM code_names)
SELECT names.code, 'unlisted' AS problem, CAST(0 AS BIGINT) AS n FROM names
  WHERE code NOT IN (SELECT code FROM counts)
UNION ALL SELECT counts.code, 'listed_twice', n FROM counts JOIN names USING (code) WHERE n >= 2
UNION ALL SELECT code, 'not_in_code_list', n FROM counts WHERE code NOT IN (SELECT code FROM names)"""

MASTER_FROM_LISTINGS = f"""
WITH l AS ({UNIONED_LISTINGS})
SELECT n.code, n.name, {_exchange("n.code")} AS exchange,
  strftime(CASE WHEN regexp_matches(l.list_date, '^[0-9]{{8}}$') THEN try_strptime(l.list_date, '%Y%m%d')::DATE
                WHEN regexp_matches(l.list_date, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
                  THEN try_strptime(l.list_date, '%Y-%m-%d')::DATE END, '%Y-%m-%d') AS list_date
FROM code_names n LEFT JOIN l ON n.code = l.code"""

# Unicode white space (the characters Java's (?U)\s matches), for name edges.
_WS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Landed quote-list pages: the counted copy per page and the expected pages.
_PAGES = r"""
pages AS (SELECT *, nullif(regexp_extract(body, '(?s)^[^(]*\((.*)\)[^)]*$', 1), '') AS js
          FROM quote_pages),
parsed AS (SELECT *, coalesce(json_valid(js), false) AS ok FROM pages),
counted AS (
  SELECT request_id, page_no, page_id, page_size, js FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, page_no
                                 ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM parsed WHERE ok) x WHERE rn = 1),
expected AS (
  SELECT request_id,
         coalesce(greatest(1, CAST(ceil(coalesce(CAST(json_extract(js, '$.data.total') AS BIGINT), 0)
                                        / nullif(page_size, 0)) AS BIGINT)), 1) AS pages
  FROM counted WHERE page_no = 1)"""

_QUOTE_ROWS = _PAGES + r""",
in_range AS (SELECT c.* FROM counted c JOIN expected x ON c.request_id = x.request_id
             WHERE c.page_no <= x.pages),
elements AS (
  SELECT request_id, page_no, i,
         json_extract(js, '$.data.diff[' || i || ']') AS e
  FROM (SELECT request_id, page_no, js,
               unnest(range(CAST(coalesce(json_array_length(json_extract(js, '$.data.diff')), 0) AS BIGINT))) AS i
        FROM in_range) u),
fields AS (
  SELECT request_id, page_no, CAST(i AS INTEGER) AS position,
         coalesce(json_extract_string(e, '$.f12'), '000000') AS raw_code,
         json_extract_string(e, '$.f14') AS raw_name,
         json_extract_string(e, '$.f26') AS f26
  FROM elements),
quote_rows AS (
  SELECT request_id, page_no, position,
         """ + _PAD.format(c="raw_code") + r""" AS code,
         coalesce(regexp_replace(raw_name, '^""" + _WS + r"""+|""" + _WS + r"""+$', '', 'g'), '') AS name,
         """ + _exchange("raw_code") + r""" AS exchange,
         strftime(CASE WHEN f26 IS NULL OR f26 IN ('', '-', '0') THEN NULL
                       WHEN regexp_matches(f26, '^[0-9]{8}$') THEN try_strptime(f26, '%Y%m%d')::DATE
                       WHEN regexp_matches(f26, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                         THEN try_strptime(f26, '%Y-%m-%d')::DATE END, '%Y-%m-%d') AS list_date
  FROM fields)"""

MASTER_FROM_PAGES = "WITH " + _QUOTE_ROWS + "\nSELECT * FROM quote_rows"

MISSING_PAGES = "WITH " + _PAGES + """,
landed AS (SELECT DISTINCT request_id, page_no FROM parsed),
no_first AS (SELECT DISTINCT request_id FROM parsed
             WHERE request_id NOT IN (SELECT request_id FROM counted WHERE page_no = 1)),
wanted AS (SELECT request_id, unnest(range(1, pages + 1)) AS page_no FROM expected
           UNION ALL SELECT request_id, 1 FROM no_first),
gaps AS (SELECT w.request_id, w.page_no FROM wanted w
         WHERE NOT EXISTS (SELECT 1 FROM counted c
                           WHERE c.request_id = w.request_id AND c.page_no = w.page_no))
SELECT g.request_id, CAST(g.page_no AS INTEGER) AS page_no,
       CASE WHEN EXISTS (SELECT 1 FROM landed l WHERE l.request_id = g.request_id
                                                AND l.page_no = g.page_no)
            THEN 'malformed' ELSE 'missing' END AS problem
FROM gaps g"""

CLEANED_PAGE_MASTER = (
    "WITH " + _QUOTE_ROWS + "\nSELECT request_id, page_no, position, code, name, exchange, list_date FROM ("
    + _flags("SELECT * FROM quote_rows", False, "request_id, page_no, position") + ") f WHERE NOT remove")


def _candidate(name: str, rows: str) -> str:
    issues = _issues(rows, "DATE '2026-06-30'", "", False)
    return (f"SELECT '{name}' AS candidate, rule, level, n FROM ({issues}) i UNION ALL "
            f"SELECT '{name}', rule, level, n FROM ({_drift(rows, _cleaned('2026-06-19', 'akshare'))}) d")


# The code list has no exchange and no listing date.
CANDIDATE_ISSUES = f"""
SELECT 'code_list' AS candidate, 'missing_columns' AS rule, 'error' AS level, 2 AS n
UNION ALL SELECT 'code_list', 'diff_missing_columns', 'warning', 1
  WHERE EXISTS (SELECT * FROM ({_cleaned("2026-06-19", "akshare")}) p)
UNION ALL {_candidate("listings", MASTER_FROM_LISTINGS)}
UNION ALL {_candidate("quote_pages", MASTER_FROM_PAGES)}"""
