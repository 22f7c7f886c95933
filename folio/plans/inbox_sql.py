"""Reference SQL (DuckDB dialect) for the inbox jobs, used as independent tests."""

from folio.plans.search_sql import TERMS_CTE, _hits_cte, _with

_NAME = "regexp_extract(path, '[^/]*$')"
_DIR = "regexp_extract(path, '^(.*)/[^/]*$', 1)"
_EXT = f"regexp_extract({_NAME}, '^.+(\\.[^.]+)$', 1)"
_STEM = f"{_NAME}[1:length({_NAME}) - length({_EXT})]"

DECODED_CTE = """
decoded AS (
  SELECT path, CASE WHEN octet_length(content) = 0 THEN 'empty'
                    WHEN try(decode(content)) IS NULL THEN 'error' ELSE 'ok' END AS status,
         try(decode(content)) AS body
  FROM inbox_files WHERE lower(path) LIKE '%.pdf'
),
pages AS (
  SELECT path, generate_subscripts(string_split(body, chr(12)), 1)::INTEGER AS page_no,
         unnest(string_split(body, chr(12))) AS text
  FROM decoded WHERE status = 'ok'
)"""

INBOX_PAGE_INGEST_SQL = (
    "WITH "
    + DECODED_CTE.strip()
    + """
SELECT path, page_no, text, 'ok' AS status FROM pages
UNION ALL
SELECT path, NULL::INTEGER, NULL::VARCHAR, status FROM decoded WHERE status <> 'ok'"""
)

SPLIT_SUMMARY_SQL = (
    "WITH "
    + DECODED_CTE.strip()
    + """,
per_file AS (
  SELECT d.path, d.status, count(p.page_no)::BIGINT AS n_pages
  FROM decoded d LEFT JOIN pages p USING (path) GROUP BY d.path, d.status
)
SELECT path, status, n_pages, (SELECT sum(n_pages) FROM per_file)::BIGINT AS total_pages FROM per_file"""
)

INBOX_SPLIT_BY_PAGE_SQL = (
    "WITH "
    + DECODED_CTE.strip()
    + f"""
SELECT path, page_no, printf('%s/%s - p%03d.pdf', {_DIR}, {_STEM}, page_no) AS out_path, text FROM pages"""
)

INBOX_MERGE_BY_FEATURE_SQL = (
    "WITH "
    + DECODED_CTE.strip()
    + f""",
flat AS (
  SELECT path, status, {_DIR} AS dir, regexp_replace({_STEM}, '\\P{{Nd}}', '', 'g') AS base
  FROM decoded WHERE regexp_matches({_DIR}, '^/srv/inbox/[^/]+$')
),
grouped AS (SELECT path, status, dir, base[1:4] AS feature FROM flat WHERE length(base) >= 4),
failed AS (SELECT DISTINCT dir, feature FROM grouped WHERE status <> 'ok')
SELECT g.dir || '/' || g.feature || '.pdf' AS out_path,
       row_number() OVER (PARTITION BY g.dir, g.feature ORDER BY p.path, p.page_no)::BIGINT AS out_page_no,
       p.path, p.page_no
FROM grouped g JOIN pages p USING (path)
WHERE (g.dir, g.feature) NOT IN (SELECT (dir, feature) FROM failed)"""
)

INBOX_TERM_SEARCH_SQL = (
    _with(TERMS_CTE, DECODED_CTE.strip(), _hits_cte("digits"))
    + """,
hp AS (SELECT DISTINCT path, page_no FROM hits),
ranked AS (SELECT path, page_no,
                  ((row_number() OVER (PARTITION BY path ORDER BY page_no) - 1) // 20 + 1)::BIGINT AS batch_no
           FROM hp)
SELECT (row_number() OVER (ORDER BY path, batch_no))::BIGINT AS batch_id, path, batch_no,
       count(*)::BIGINT AS n_pages, string_agg(page_no::VARCHAR, ', ' ORDER BY page_no) AS pages
FROM ranked GROUP BY path, batch_no"""
)

MERGE_SUMMARY_FAILED_GROUPS_SQL = f"""
WITH files AS (
  SELECT {_DIR} AS dir, regexp_replace({_STEM}, '\\P{{Nd}}', '', 'g') AS base,
         octet_length(content) = 0 OR try(decode(content)) IS NULL AS bad
  FROM case_files WHERE lower(path) LIKE '%.pdf'
)
SELECT dir, base[1:4] AS feature, count(*)::BIGINT AS n_documents, count_if(bad)::BIGINT AS n_failed,
       CASE WHEN bool_or(bad) THEN 'failed' ELSE 'ok' END AS status
FROM files WHERE length(base) >= 4 GROUP BY ALL"""
