"""Reference SQL (DuckDB dialect) for the research views of the feature rows."""

from barforge.plans.bars_sql import _FEATURES, FEATURE_NAMES, PRICE_FACTORS


def _rank(column: str) -> str:
    """Mean rank within a day of values rounded to nine decimals."""
    value = f"round({column}, 9) + 0.0"
    return (f"(rank() OVER (PARTITION BY date ORDER BY {value}) - 1 "
            f"+ (count(*) OVER (PARTITION BY date, {value}) + 1) / 2.0)")


RANKS_WITHIN_DAYS = "WITH RECURSIVE " + _FEATURES + "\nSELECT date, code, " + ", ".join(
    f"{_rank(f)} / count(*) OVER (PARTITION BY date) AS {f}" for f in FEATURE_NAMES) + ", future_return, label FROM complete"

PREDICTIVE_POWER = "WITH RECURSIVE " + _FEATURES + ",\nranked AS (SELECT date, " + ", ".join(
    f"{_rank(f)} AS {f}" for f in [*FEATURE_NAMES, "future_return"]) + """
  FROM complete WHERE future_return IS NOT NULL),
daily AS (""" + "\nUNION ALL ".join(
    f"SELECT '{f}' AS feature, date, CASE WHEN min({f}) < max({f}) AND min(future_return) < max(future_return) "
    f"THEN corr({f}, future_return) END AS ic FROM ranked GROUP BY date" for f in FEATURE_NAMES) + """),
names AS (SELECT unnest([""" + ", ".join(f"'{f}'" for f in FEATURE_NAMES) + """]) AS feature)
SELECT n.feature, count(ic) AS days, avg(ic) AS mean_ic, stddev_samp(ic) AS std_ic,
       avg(ic) / nullif(stddev_samp(ic), 0) AS ic_ratio
FROM names n LEFT JOIN daily d ON n.feature = d.feature GROUP BY n.feature"""

WALK_FORWARD_FOLDS = "WITH RECURSIVE " + _FEATURES + """,
ahead AS (SELECT code, date, lead(date, 5) OVER (PARTITION BY code ORDER BY date) AS label_date FROM clean),
days AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS i, count(*) OVER () AS n
             FROM (SELECT DISTINCT date FROM complete)),
spans AS (SELECT k AS fold, min(date) AS first, max(date) AS last FROM days, range(1, 6) r(k)
          WHERE i >= n - (6 - k) * (n // 6) AND i < n - (5 - k) * (n // 6) GROUP BY k),
rows AS (SELECT s.fold, CASE WHEN a.label_date < s.first THEN 'train' ELSE 'test' END AS role, c.*
         FROM complete c JOIN ahead a ON a.code = c.code AND a.date = c.date
         JOIN spans s ON a.label_date < s.first OR c.date BETWEEN s.first AND s.last),
q AS (SELECT fold, code, """ + ", ".join(
    f"quantile_cont({f}, [0.25, 0.5, 0.75]) AS q_{f}" for f in FEATURE_NAMES) + """
      FROM rows WHERE role = 'train' GROUP BY fold, code)
SELECT r.fold, r.role, r.date, r.code, """ + ", ".join(
    f"(r.{f} - q_{f}[2]) / CASE WHEN q_{f}[3] - q_{f}[1] = 0 THEN 1.0::DOUBLE ELSE q_{f}[3] - q_{f}[1] END AS {f}"
    for f in FEATURE_NAMES) + """, r.future_return, r.label
FROM rows r JOIN q ON q.fold = r.fold AND q.code = r.code"""

CLOSEST_PEERS = f"""
WITH r AS (SELECT code, date, return_1d AS x FROM ({PRICE_FACTORS}) WHERE return_1d IS NOT NULL),
p AS (SELECT a.code, b.code AS peer, count(*) AS days, corr(a.x, b.x) AS correlation
      FROM r a JOIN r b ON a.date = b.date AND a.code <> b.code
      GROUP BY a.code, b.code
      HAVING count(*) >= 60 AND min(round(a.x, 9)) < max(round(a.x, 9)) AND min(round(b.x, 9)) < max(round(b.x, 9)))
SELECT code, peer, row_number() OVER (PARTITION BY code ORDER BY round(correlation, 9) DESC, peer) AS rank,
       days, correlation
FROM p QUALIFY rank <= 10"""
