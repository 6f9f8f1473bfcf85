"""Reference SQL (DuckDB dialect) stating what the bar and factor jobs return.

Each constant reads the landed tables as views named after them and
restates one job as plain SQL, for tests that compare the Spark job with it.
"""

# Stored bars with dates parsed as yyyy-M-d (null otherwise) and NaN as null.
# NaN is recognised through its text form: Parquet statistics leave NaN out,
# so a numeric isnan() test can be folded away by the engine.
def parsed_bars(source: str = "daily_bars") -> str:
    """The parsed-bars CTE over ``source`` (a table or view with the bar columns)."""
    return PARSED_BARS.replace("FROM daily_bars)", f"FROM {source})")


PARSED_BARS = """
parsed AS (
  SELECT code,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
              THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date,
         CASE WHEN lower(CAST(open AS VARCHAR)) = 'nan' THEN NULL ELSE open END AS open,
         CASE WHEN lower(CAST(high AS VARCHAR)) = 'nan' THEN NULL ELSE high END AS high,
         CASE WHEN lower(CAST(low AS VARCHAR)) = 'nan' THEN NULL ELSE low END AS low,
         CASE WHEN lower(CAST(close AS VARCHAR)) = 'nan' THEN NULL ELSE close END AS close,
         CASE WHEN lower(CAST(volume AS VARCHAR)) = 'nan' THEN NULL ELSE volume END AS volume,
         CASE WHEN lower(CAST(amount AS VARCHAR)) = 'nan' THEN NULL ELSE amount END AS amount,
         CASE WHEN lower(CAST(amplitude AS VARCHAR)) = 'nan' THEN NULL ELSE amplitude END AS amplitude,
         CASE WHEN lower(CAST(pct_change AS VARCHAR)) = 'nan' THEN NULL ELSE pct_change END AS pct_change,
         CASE WHEN lower(CAST(change AS VARCHAR)) = 'nan' THEN NULL ELSE change END AS change,
         CASE WHEN lower(CAST(turnover AS VARCHAR)) = 'nan' THEN NULL ELSE turnover END AS turnover
  FROM daily_bars)"""

# One row per (code, date): the least by the duplicate order, nulls first.
DEDUPED_BARS = PARSED_BARS + """,
numbered AS (
  SELECT *, row_number() OVER (
              PARTITION BY code, date
              ORDER BY close ASC NULLS FIRST, volume ASC NULLS FIRST, open ASC NULLS FIRST,
                       high ASC NULLS FIRST, low ASC NULLS FIRST, amount ASC NULLS FIRST,
                       amplitude ASC NULLS FIRST, pct_change ASC NULLS FIRST,
                       change ASC NULLS FIRST, turnover ASC NULLS FIRST) AS rn,
            count(*) OVER (PARTITION BY code, date) - 1 AS removed
  FROM parsed WHERE date IS NOT NULL),
deduped AS (SELECT * EXCLUDE (rn) FROM numbered WHERE rn = 1)"""

# Rule flags: a rule is skipped when any of its inputs is null.
FLAGGED_BARS = DEDUPED_BARS + """,
flagged AS (
  SELECT *,
    coalesce(high IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL
             AND high < greatest(open, close), false) AS r1,
    coalesce(low IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL
             AND low > least(open, close), false) AS r2,
    coalesce(high IS NOT NULL AND low IS NOT NULL AND high < low, false) AS r3,
    coalesce(close IS NOT NULL AND close <= 0, false) AS r4,
    coalesce(volume IS NOT NULL AND volume < 0, false) AS r5,
    coalesce(turnover IS NOT NULL AND turnover < 0, false) AS r6
  FROM deduped)"""

CLEAN_BARS_CTE = FLAGGED_BARS + """,
clean AS (
  SELECT code, date, open, high, low, close, volume, amount, amplitude, pct_change, change,
         turnover
  FROM flagged
  WHERE code NOT IN (SELECT code FROM flagged WHERE r1 OR r2 OR r3 OR r4 OR r5 OR r6))"""

DEDUPLICATED_BARS = "WITH " + DEDUPED_BARS + """
SELECT code, date, open, high, low, close, volume, amount, amplitude, pct_change, change,
       turnover, removed
FROM deduped"""

CLEANED_BARS = "WITH " + CLEAN_BARS_CTE + "\nSELECT * FROM clean"

RULE_VIOLATIONS = "WITH " + FLAGGED_BARS + """,
broken AS (
  SELECT code, date, 'high_vs_open_close' AS rule, 1 AS rank FROM flagged WHERE r1
  UNION ALL SELECT code, date, 'low_vs_open_close', 2 FROM flagged WHERE r2
  UNION ALL SELECT code, date, 'high_vs_low', 3 FROM flagged WHERE r3
  UNION ALL SELECT code, date, 'close_positive', 4 FROM flagged WHERE r4
  UNION ALL SELECT code, date, 'volume_nonnegative', 5 FROM flagged WHERE r5
  UNION ALL SELECT code, date, 'turnover_nonnegative', 6 FROM flagged WHERE r6)
SELECT code, rule, CAST(rank AS INTEGER) AS rank, count(*) AS n,
       list_slice(list_sort(list(date)), 1, 3) AS sample_dates
FROM broken GROUP BY code, rule, rank"""

BAR_QUALITY = "WITH " + FLAGGED_BARS + """,
raw AS (
  SELECT code, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS bad_dates,
         min(date) AS first_date, max(date) AS last_date
  FROM parsed GROUP BY code),
d AS (
  SELECT code, sum(removed) AS repeats, count(*) AS bars,
         count(*) FILTER (WHERE r1 OR r2 OR r3 OR r4 OR r5 OR r6) AS breaking,
         count(*) FILTER (WHERE close IS NULL) AS null_close,
         count(*) FILTER (WHERE volume = 0) AS zero_volume
  FROM flagged GROUP BY code)
SELECT raw.code, raw.rows, raw.bad_dates, coalesce(d.repeats, 0)::BIGINT AS repeats,
       raw.first_date, raw.last_date, coalesce(d.bars, 0) AS bars,
       coalesce(d.breaking, 0) AS breaking, coalesce(d.null_close, 0) AS null_close,
       coalesce(d.zero_volume, 0) AS zero_volume, coalesce(d.breaking, 0) > 0 AS rejected
FROM raw LEFT JOIN d ON raw.code = d.code"""

RETURNS_AND_LABELS = "WITH " + DEDUPED_BARS + """,
w AS (
  SELECT code, date,
    close / nullif(lag(close, 1) OVER s, 0) - 1 AS return_1d,
    close / nullif(lag(close, 5) OVER s, 0) - 1 AS return_5d,
    close / nullif(lag(close, 10) OVER s, 0) - 1 AS return_10d,
    lead(close, 5) OVER s / nullif(close, 0) - 1 AS future_return,
    lead(1, 5) OVER s AS has_tail
  FROM deduped WINDOW s AS (PARTITION BY code ORDER BY date))
SELECT code, date, return_1d, return_5d, return_10d, future_return,
       CASE WHEN future_return >= 0.02 THEN 1 ELSE 0 END::BIGINT AS label
FROM w WHERE has_tail IS NOT NULL"""

PRICE_FACTORS = "WITH " + CLEAN_BARS_CTE + """
SELECT code, date,
  close / nullif(lag(close, 1) OVER s, 0) - 1 AS return_1d,
  close / nullif(lag(close, 5) OVER s, 0) - 1 AS return_5d,
  close / nullif(lag(close, 10) OVER s, 0) - 1 AS return_10d,
  close - lag(close, 5) OVER s AS momentum_5d,
  close - lag(close, 10) OVER s AS momentum_10d
FROM clean WINDOW s AS (PARTITION BY code ORDER BY date)"""

VOLUME_FACTORS = "WITH " + CLEAN_BARS_CTE + """,
w AS (
  SELECT code, date, volume, turnover,
    volume / nullif(lag(volume, 1) OVER s, 0) - 1 AS volume_change_1d,
    volume / nullif(lag(volume, 5) OVER s, 0) - 1 AS volume_change_5d,
    CASE WHEN count(volume) OVER w5 = 5 THEN avg(volume) OVER w5 END AS volume_ma_5,
    CASE WHEN count(volume) OVER w10 = 10 THEN avg(volume) OVER w10 END AS volume_ma_10,
    CASE WHEN count(turnover) OVER w5 = 5 THEN avg(turnover) OVER w5 END AS turnover_ma_5,
    turnover / nullif(lag(turnover, 1) OVER s, 0) - 1 AS turnover_change_1d
  FROM clean
  WINDOW s AS (PARTITION BY code ORDER BY date),
         w5 AS (PARTITION BY code ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY code ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT code, date, volume_change_1d, volume_change_5d, volume_ma_5, volume_ma_10,
       volume / nullif(volume_ma_5, 0) AS volume_ratio_5, turnover_ma_5, turnover_change_1d
FROM w"""

LABELS = "WITH " + CLEAN_BARS_CTE + """,
w AS (
  SELECT code, date, lead(close, 5) OVER s / nullif(close, 0) - 1 AS future_return,
         lead(1, 5) OVER s AS has_tail
  FROM clean WINDOW s AS (PARTITION BY code ORDER BY date))
SELECT code, date, future_return,
       CASE WHEN future_return >= 0.02 THEN 1 ELSE 0 END::BIGINT AS label
FROM w WHERE has_tail IS NOT NULL"""

# Rolling volatility restated with frames of simple returns (ATR omitted:
# it is a recurrence, checked against its closed forms in the tests).
ROLLING_VOLATILITY = "WITH " + CLEAN_BARS_CTE + """,
r AS (SELECT code, date, close / nullif(lag(close, 1) OVER s, 0) - 1 AS r
      FROM clean WINDOW s AS (PARTITION BY code ORDER BY date))
SELECT code, date,
  CASE WHEN count(r) OVER w5 = 5 THEN stddev_samp(r) OVER w5 END AS rolling_std_5,
  CASE WHEN count(r) OVER w10 = 10 THEN stddev_samp(r) OVER w10 END AS rolling_std_10,
  CASE WHEN count(r) OVER w20 = 20 THEN stddev_samp(r) OVER w20 * sqrt(252) END
    AS historical_volatility_20
FROM r
WINDOW w5 AS (PARTITION BY code ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w10 AS (PARTITION BY code ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY code ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

# Recurrences restated as recursive CTEs. ``seq`` numbers each symbol's clean
# rows; ``j`` counts from the first usable row and stops at an interior null.
RECURRENCES = CLEAN_BARS_CTE + """,
seq AS (SELECT code, date, high, low, close,
               row_number() OVER (PARTITION BY code ORDER BY date) - 1 AS i FROM clean),
cstart AS (SELECT code, min(i) AS s FROM seq WHERE close IS NOT NULL GROUP BY code),
cx AS (SELECT seq.code, seq.i - cstart.s AS j, seq.close
       FROM seq JOIN cstart ON seq.code = cstart.code WHERE seq.i >= cstart.s),
ccut AS (SELECT code, min(j) AS c FROM cx WHERE close IS NULL GROUP BY code),
cv AS (SELECT cx.code, cx.j, cx.close FROM cx LEFT JOIN ccut ON cx.code = ccut.code
       WHERE ccut.c IS NULL OR cx.j < ccut.c),
mseed AS (SELECT code, avg(close) FILTER (WHERE j <= 25) AS slow,
                 avg(close) FILTER (WHERE j BETWEEN 14 AND 25) AS fast,
                 count(*) FILTER (WHERE j <= 25) AS n FROM cv GROUP BY code),
ema AS (SELECT code, 25 AS j, slow, fast FROM mseed WHERE n = 26
        UNION ALL
        SELECT e.code, e.j + 1, e.slow + (2.0::DOUBLE / 27) * (cv.close - e.slow),
               e.fast + (2.0::DOUBLE / 13) * (cv.close - e.fast)
        FROM ema e JOIN cv ON cv.code = e.code AND cv.j = e.j + 1),
line AS (SELECT code, j, fast - slow AS macd FROM ema),
sseed AS (SELECT code, avg(macd) FILTER (WHERE j BETWEEN 25 AND 33) AS s,
                 count(*) FILTER (WHERE j BETWEEN 25 AND 33) AS n FROM line GROUP BY code),
sig AS (SELECT code, 33 AS j, s FROM sseed WHERE n = 9
        UNION ALL
        SELECT g.code, g.j + 1, g.s + (2.0::DOUBLE / 10) * (l.macd - g.s)
        FROM sig g JOIN line l ON l.code = g.code AND l.j = g.j + 1),
macd_out AS (SELECT l.code, l.j, l.macd, g.s AS macd_signal, l.macd - g.s AS macd_hist
             FROM line l JOIN sig g ON l.code = g.code AND l.j = g.j),
rd AS (SELECT code, j, close - lag(close) OVER (PARTITION BY code ORDER BY j) AS d FROM cv),
rg AS (SELECT code, j, CASE WHEN d > 0 THEN d ELSE 0.0::DOUBLE END AS g,
              CASE WHEN d < 0 THEN -d ELSE 0.0::DOUBLE END AS l FROM rd WHERE j >= 1),
rseed AS (SELECT code, avg(g) FILTER (WHERE j <= 14) AS g, avg(l) FILTER (WHERE j <= 14) AS l,
                 count(*) FILTER (WHERE j <= 14) AS n FROM rg GROUP BY code),
wil AS (SELECT code, 14 AS j, g, l FROM rseed WHERE n = 14
        UNION ALL
        SELECT w.code, w.j + 1, (w.g * 13 + rg.g) / 14, (w.l * 13 + rg.l) / 14
        FROM wil w JOIN rg ON rg.code = w.code AND rg.j = w.j + 1),
rsi_out AS (SELECT code, j, CASE WHEN g + l = 0 THEN 0.0::DOUBLE ELSE 100.0 * (g / (g + l)) END AS rsi
            FROM wil),
astart AS (SELECT code, min(i) AS s FROM seq WHERE high IS NOT NULL AND low IS NOT NULL
           GROUP BY code),
ax AS (SELECT seq.code, seq.i - astart.s AS j, seq.high, seq.low, seq.close
       FROM seq JOIN astart ON seq.code = astart.code WHERE seq.i >= astart.s),
acut AS (SELECT code, min(j) AS c FROM ax WHERE high IS NULL OR low IS NULL GROUP BY code),
av AS (SELECT ax.code, ax.j, ax.high, ax.low, ax.close FROM ax LEFT JOIN acut ON ax.code = acut.code
       WHERE acut.c IS NULL OR ax.j < acut.c),
atr_tr AS (SELECT code, j, CASE WHEN pc IS NULL THEN high - low
                                ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr
           FROM (SELECT code, j, high, low, lag(close) OVER (PARTITION BY code ORDER BY j) AS pc
                 FROM av) t WHERE j >= 1),
aseed AS (SELECT code, avg(tr) FILTER (WHERE j <= 14) AS s, count(*) FILTER (WHERE j <= 14) AS n
          FROM atr_tr GROUP BY code),
atrr AS (SELECT code, 14 AS j, s FROM aseed WHERE n = 14
         UNION ALL
         SELECT a.code, a.j + 1, (a.s * 13 + t.tr) / 14
         FROM atrr a JOIN atr_tr t ON t.code = a.code AND t.j = a.j + 1),
technical AS (
  SELECT seq.code, seq.date, m.macd, m.macd_signal, m.macd_hist, r.rsi, a.s AS atr_14
  FROM seq
  LEFT JOIN cstart ON seq.code = cstart.code
  LEFT JOIN macd_out m ON m.code = seq.code AND m.j = seq.i - cstart.s
  LEFT JOIN rsi_out r ON r.code = seq.code AND r.j = seq.i - cstart.s
  LEFT JOIN astart ON seq.code = astart.code
  LEFT JOIN atrr a ON a.code = seq.code AND a.j = seq.i - astart.s)"""

MACD_VALUES = "WITH RECURSIVE " + RECURRENCES + """
SELECT code, date, macd, macd_signal, macd_hist FROM technical"""

RSI_VALUES = "WITH RECURSIVE " + RECURRENCES + "\nSELECT code, date, rsi FROM technical"

ATR_VALUES = "WITH RECURSIVE " + RECURRENCES + "\nSELECT code, date, atr_14 FROM technical"

TECHNICAL_FACTORS = "WITH RECURSIVE " + RECURRENCES + """
SELECT code, date, macd, macd_signal, macd_hist, rsi FROM technical"""

# Every feature and target of the dataset, one row per clean bar.
_FEATURES = RECURRENCES + """,
windowed AS (
  SELECT code, date, close, volume, turnover,
    close / nullif(lag(close, 1) OVER s, 0) - 1 AS return_1d,
    close / nullif(lag(close, 5) OVER s, 0) - 1 AS return_5d,
    close / nullif(lag(close, 10) OVER s, 0) - 1 AS return_10d,
    close - lag(close, 5) OVER s AS momentum_5d,
    close - lag(close, 10) OVER s AS momentum_10d,
    volume / nullif(lag(volume, 1) OVER s, 0) - 1 AS volume_change_1d,
    volume / nullif(lag(volume, 5) OVER s, 0) - 1 AS volume_change_5d,
    CASE WHEN count(volume) OVER w5 = 5 THEN avg(volume) OVER w5 END AS volume_ma_5,
    CASE WHEN count(volume) OVER w10 = 10 THEN avg(volume) OVER w10 END AS volume_ma_10,
    CASE WHEN count(turnover) OVER w5 = 5 THEN avg(turnover) OVER w5 END AS turnover_ma_5,
    turnover / nullif(lag(turnover, 1) OVER s, 0) - 1 AS turnover_change_1d,
    lead(close, 5) OVER s / nullif(close, 0) - 1 AS future_return,
    lead(1, 5) OVER s AS has_tail
  FROM clean
  WINDOW s AS (PARTITION BY code ORDER BY date),
         w5 AS (PARTITION BY code ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY code ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)),
vol AS (
  SELECT code, date,
    CASE WHEN count(r) OVER w5 = 5 THEN stddev_samp(r) OVER w5 END AS rolling_std_5,
    CASE WHEN count(r) OVER w10 = 10 THEN stddev_samp(r) OVER w10 END AS rolling_std_10,
    CASE WHEN count(r) OVER w20 = 20 THEN stddev_samp(r) OVER w20 * sqrt(252) END
      AS historical_volatility_20
  FROM (SELECT code, date, close / nullif(lag(close, 1) OVER (PARTITION BY code ORDER BY date), 0) - 1 AS r
        FROM clean) x
  WINDOW w5 AS (PARTITION BY code ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY code ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY code ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
unscaled AS (
  SELECT w.date, w.code, t.macd, t.macd_signal, t.macd_hist, t.rsi, w.return_1d, w.return_5d,
         w.return_10d, w.momentum_5d, w.momentum_10d, w.volume_change_1d, w.volume_change_5d,
         w.volume_ma_5, w.volume_ma_10, w.volume / nullif(w.volume_ma_5, 0) AS volume_ratio_5,
         w.turnover_ma_5, w.turnover_change_1d, v.rolling_std_5, v.rolling_std_10,
         v.historical_volatility_20, t.atr_14, w.future_return,
         (CASE WHEN w.future_return >= 0.02 THEN 1 ELSE 0 END)::BIGINT AS label
  FROM windowed w JOIN technical t ON w.code = t.code AND w.date = t.date
  JOIN vol v ON w.code = v.code AND w.date = v.date
  WHERE w.has_tail IS NOT NULL),
complete AS (
  SELECT * FROM unscaled
  WHERE macd IS NOT NULL AND macd_signal IS NOT NULL AND macd_hist IS NOT NULL AND rsi IS NOT NULL
    AND return_1d IS NOT NULL AND return_5d IS NOT NULL AND return_10d IS NOT NULL
    AND momentum_5d IS NOT NULL AND momentum_10d IS NOT NULL AND volume_change_1d IS NOT NULL
    AND volume_change_5d IS NOT NULL AND volume_ma_5 IS NOT NULL AND volume_ma_10 IS NOT NULL
    AND volume_ratio_5 IS NOT NULL AND turnover_ma_5 IS NOT NULL
    AND turnover_change_1d IS NOT NULL AND rolling_std_5 IS NOT NULL
    AND rolling_std_10 IS NOT NULL AND historical_volatility_20 IS NOT NULL AND atr_14 IS NOT NULL)"""

FEATURE_NAMES = ["macd", "macd_signal", "macd_hist", "rsi", "return_1d", "return_5d",
                 "return_10d", "momentum_5d", "momentum_10d", "volume_change_1d",
                 "volume_change_5d", "volume_ma_5", "volume_ma_10", "volume_ratio_5",
                 "turnover_ma_5", "turnover_change_1d", "rolling_std_5", "rolling_std_10",
                 "historical_volatility_20", "atr_14"]

VOLATILITY_FACTORS = "WITH RECURSIVE " + _FEATURES + """
SELECT v.code, v.date, v.rolling_std_5, v.rolling_std_10, v.historical_volatility_20, t.atr_14
FROM vol v JOIN technical t ON v.code = t.code AND v.date = t.date"""

UNSCALED_DATASET = "WITH RECURSIVE " + _FEATURES + "\nSELECT * FROM unscaled"

COMPLETE_FEATURE_ROWS = "WITH RECURSIVE " + _FEATURES + "\nSELECT * FROM complete"

SCALER_PARAMETERS = "WITH RECURSIVE " + _FEATURES + ",\nq AS (SELECT code, count(*) AS n, " + \
    ", ".join(f"quantile_cont({f}, [0.25, 0.5, 0.75]) AS {f}" for f in FEATURE_NAMES) + \
    " FROM complete GROUP BY code)\n" + "\nUNION ALL ".join(
        f"SELECT code, '{f}' AS feature, {f}[2] AS center, "
        f"CASE WHEN {f}[3] - {f}[1] = 0 THEN 1.0::DOUBLE ELSE {f}[3] - {f}[1] END AS scale, n FROM q"
        for f in FEATURE_NAMES)


def features_over(source: str) -> str:
    """The feature CTE chain reading bars from ``source`` instead of daily_bars."""
    return _FEATURES.replace(PARSED_BARS, parsed_bars(source), 1)


# All 20 features of every clean bar (no tail trim, no targets).
ALL_FEATURES_SELECT = """
SELECT w.date, w.code, t.macd, t.macd_signal, t.macd_hist, t.rsi, w.return_1d, w.return_5d,
       w.return_10d, w.momentum_5d, w.momentum_10d, w.volume_change_1d, w.volume_change_5d,
       w.volume_ma_5, w.volume_ma_10, w.volume / nullif(w.volume_ma_5, 0) AS volume_ratio_5,
       w.turnover_ma_5, w.turnover_change_1d, v.rolling_std_5, v.rolling_std_10,
       v.historical_volatility_20, t.atr_14
FROM windowed w JOIN technical t ON w.code = t.code AND w.date = t.date
JOIN vol v ON w.code = v.code AND w.date = v.date"""


def scaled_sql(fit: str = "true", prefix: str = "", source: str = "daily_bars") -> str:
    """The scaled dataset; ``prefix`` adds CTEs (ending with a comma) before the chain."""
    return _scaled(fit, prefix, source)


def _scaled(fit: str, prefix: str = "", source: str = "daily_bars") -> str:
    params = ", ".join(
        f"quantile_cont({f}, [0.25, 0.5, 0.75]) FILTER (WHERE {fit}) AS q_{f}" for f in FEATURE_NAMES)
    cols = ", ".join(
        f"(c.{f} - q.q_{f}[2]) / CASE WHEN q.q_{f}[3] - q.q_{f}[1] = 0 THEN 1.0::DOUBLE "
        f"ELSE q.q_{f}[3] - q.q_{f}[1] END AS {f}" for f in FEATURE_NAMES)
    return ("WITH RECURSIVE " + prefix + features_over(source) + f""",
q AS (SELECT code, count(*) FILTER (WHERE {fit}) AS n, {params} FROM complete GROUP BY code)
SELECT c.date, c.code, {cols}, c.future_return, c.label
FROM complete c JOIN q ON c.code = q.code WHERE q.n > 0""")


SCALED_DATASET = _scaled("true")
SCALED_ON_TRAINING_RANGE = _scaled("date <= DATE '2024-12-31'")

SCALED_DATASET_ONE_SYMBOL = "SELECT * FROM (" + SCALED_DATASET + ") d WHERE code = '000001'"

DATASET_YIELD = "WITH RECURSIVE " + _FEATURES + """,
scaled_rows AS (SELECT code, count(*) AS n FROM complete GROUP BY code),
all_codes AS (SELECT DISTINCT code FROM daily_bars),
bar_counts AS (SELECT code, count(*) AS bars FROM deduped GROUP BY code),
rejected AS (SELECT DISTINCT code FROM flagged WHERE r1 OR r2 OR r3 OR r4 OR r5 OR r6)
SELECT a.code, coalesce(b.bars, 0) AS bars, coalesce(s.n, 0) AS rows,
  CASE WHEN a.code IN (SELECT code FROM rejected) THEN 'rejected'
       WHEN coalesce(s.n, 0) = 0 THEN 'too_short' ELSE 'ok' END AS status
FROM all_codes a LEFT JOIN bar_counts b ON a.code = b.code LEFT JOIN scaled_rows s ON a.code = s.code"""

CLEANING_REPORT = "WITH " + FLAGGED_BARS + """,
repeats AS (SELECT code, sum(removed) AS removed FROM deduped GROUP BY code),
broken AS (
  SELECT code, date, 'high_vs_open_close' AS rule, 1 AS rank FROM flagged WHERE r1
  UNION ALL SELECT code, date, 'low_vs_open_close', 2 FROM flagged WHERE r2
  UNION ALL SELECT code, date, 'high_vs_low', 3 FROM flagged WHERE r3
  UNION ALL SELECT code, date, 'close_positive', 4 FROM flagged WHERE r4
  UNION ALL SELECT code, date, 'volume_nonnegative', 5 FROM flagged WHERE r5
  UNION ALL SELECT code, date, 'turnover_nonnegative', 6 FROM flagged WHERE r6),
per_rule AS (SELECT code, rule, rank, count(*) AS n,
                    list_slice(list_sort(list(date)), 1, 3) AS sample_dates
             FROM broken GROUP BY code, rule, rank),
firsts AS (SELECT code, arg_min(rule, rank) AS rule, arg_min(n, rank) AS n,
                  arg_min(sample_dates, rank) AS sample_dates FROM per_rule GROUP BY code)
SELECT r.code, r.removed, f.rule, f.n, f.sample_dates
FROM repeats r LEFT JOIN firsts f ON r.code = f.code"""

# The scaled dataset with the intraday-range family carried through: two more
# features after the twenty, required and scaled like them.
_EXTENSION = ["range_pct", "amount_ma_ratio_5"]


def _extended() -> str:
    feats = FEATURE_NAMES + _EXTENSION
    params = ", ".join(f"quantile_cont({f}, [0.25, 0.5, 0.75]) AS q_{f}" for f in feats)
    cols = ", ".join(
        f"(c.{f} - q.q_{f}[2]) / CASE WHEN q.q_{f}[3] - q.q_{f}[1] = 0 THEN 1.0::DOUBLE "
        f"ELSE q.q_{f}[3] - q.q_{f}[1] END AS {f}" for f in feats)
    return ("WITH RECURSIVE " + _FEATURES + f""",
ext AS (SELECT code, date, (high - low) / nullif(close, 0) AS range_pct,
               amount / nullif(CASE WHEN count(amount) OVER w5 = 5 THEN avg(amount) OVER w5 END, 0)
                 AS amount_ma_ratio_5
        FROM clean
        WINDOW w5 AS (PARTITION BY code ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)),
c AS (SELECT complete.*, ext.range_pct, ext.amount_ma_ratio_5 FROM complete
      JOIN ext ON complete.code = ext.code AND complete.date = ext.date
      WHERE ext.range_pct IS NOT NULL AND ext.amount_ma_ratio_5 IS NOT NULL),
q AS (SELECT code, {params} FROM c GROUP BY code)
SELECT c.date, c.code, {cols}, c.future_return, c.label
FROM c JOIN q ON c.code = q.code""")


EXTENDED_DATASET = _extended()

PERIOD_BARS = "WITH " + CLEAN_BARS_CTE + """,
p AS (SELECT *, '1w' AS frequency, date_trunc('week', date) AS period FROM clean
      UNION ALL SELECT *, '1mo', date_trunc('month', date) FROM clean),
r AS (SELECT code, frequency, max(date) AS date, arg_min_null(open, date) AS open, max(high) AS high,
             min(low) AS low, arg_max_null(close, date) AS close, sum(volume) AS volume, sum(amount) AS amount,
             sum(turnover) AS turnover
      FROM p GROUP BY code, frequency, period),
q AS (SELECT *, lag(close) OVER (PARTITION BY code, frequency ORDER BY date) AS previous FROM r)
SELECT code, frequency, date, open, high, low, close, volume, amount,
       100 * (high - low) / previous AS amplitude, 100 * (close - previous) / previous AS pct_change,
       close - previous AS change, turnover
FROM q"""

MARKET_OVERVIEW = "WITH " + CLEAN_BARS_CTE + """,
p AS (SELECT *, lag(close) OVER (PARTITION BY code ORDER BY date) AS previous,
             CASE WHEN regexp_matches(padded, '^(60|68)') THEN 'SH' WHEN regexp_matches(padded, '^(00|30)') THEN 'SZ'
                  WHEN regexp_matches(padded, '^(4|8|92)') THEN 'BJ' ELSE 'UNKNOWN' END AS exchange
      FROM (SELECT *, CASE WHEN length(code) < 6 THEN lpad(code, 6, '0') ELSE code END AS padded FROM clean)),
e AS (SELECT * FROM p UNION ALL SELECT * REPLACE ('ALL' AS exchange) FROM p),
d AS (SELECT date, exchange, count(*) AS symbols, count(*) FILTER (volume = 0) AS halted,
             count(*) FILTER (close > previous) AS rising, count(*) FILTER (close < previous) AS falling,
             count(*) FILTER (close = previous) AS unchanged, sum(amount) AS amount,
             avg(close / previous - 1) AS mean_return
      FROM e GROUP BY date, exchange)
SELECT *, 1000 * exp(sum(coalesce(ln(1 + mean_return), 0)) OVER (PARTITION BY exchange ORDER BY date)) AS index_level
FROM d"""
