"""Reference SQL (DuckDB dialect) for the rotation-fix job, used as an independent test."""

APPLY_ROTATION_LOG_SQL = """
WITH ev AS (SELECT DISTINCT ON (fix_id) fix_id, path, degrees FROM rotation_log),
valid AS (SELECT path, sum(degrees)::BIGINT AS delta FROM ev
          WHERE degrees IS NOT NULL AND ((degrees % 90) + 90) % 90 = 0 GROUP BY path),
first AS (SELECT DISTINCT ON (path) path, rotation FROM doc_pages WHERE page_no = 1)
SELECT f.path, coalesce(f.rotation, 0)::INTEGER AS rotation_before, v.delta,
       (((coalesce(f.rotation, 0) + v.delta) % 360 + 360) % 360)::INTEGER AS rotation
FROM first f JOIN valid v USING (path)"""
