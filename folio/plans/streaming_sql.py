"""Reference SQL (DuckDB dialect) for the streaming jobs: their final results over the whole stream."""

from folio.plans.search_sql import MATCH_TERMS_SQL

STREAMING_PAGE_TERM_HITS_SQL = MATCH_TERMS_SQL

STREAMING_ROTATION_STATE_SQL = """
WITH ev AS (SELECT DISTINCT ON (fix_id) * FROM rotation_log)
SELECT path, count(*)::BIGINT AS n_corrections, sum(degrees)::BIGINT AS delta,
       ((sum(degrees) % 360 + 360) % 360)::INTEGER AS net, max(reviewed_at) AS last_reviewed_at
FROM ev WHERE degrees IS NOT NULL AND ((degrees % 90) + 90) % 90 = 0
GROUP BY path"""
