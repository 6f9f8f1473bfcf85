"""Reference SQL (DuckDB dialect) for what the streams' tables hold."""

from barforge.plans.master_sql import _PAGES, MASTER_FROM_PAGES
from barforge.plans.refresh_sql import FETCH_STATUS, UPSERTED_BARS

# The counted copy of a page is its parseable one fetched last.
STORED_AGES = f"""
WITH stamped AS (
  SELECT 'bars' AS store, b.code, l.fetched_at FROM ({UPSERTED_BARS}) b JOIN fetch_log l USING (fetch_id)
  UNION ALL SELECT 'fetch_status', code, last_fetch FROM ({FETCH_STATUS}) s
  UNION ALL SELECT 'master', m.code, c.fetched_at FROM ({MASTER_FROM_PAGES}) m
  JOIN (WITH {_PAGES} SELECT request_id, page_no, max(fetched_at) AS fetched_at FROM parsed
        WHERE ok GROUP BY ALL) c USING (request_id, page_no))
SELECT store, code, count(*) AS rows, min(fetched_at) AS oldest, max(fetched_at) AS newest
FROM stamped GROUP BY store, code"""
