"""Reference SQL (DuckDB dialect) for the split, merge and name-feature jobs, used as independent tests."""

from folio.plans.search_sql import MATCH_TERMS_SQL

_NAME = "regexp_extract(path, '[^/]*$')"
_DIR = "regexp_extract(path, '^(.*)/[^/]*$', 1)"
_EXT = f"regexp_extract({_NAME}, '^.+(\\.[^.]+)$', 1)"
_STEM = f"{_NAME}[1:length({_NAME}) - length({_EXT})]"

DOCS_CTE = f"""docs AS (SELECT DISTINCT path, {_DIR} AS dir, {_STEM} AS stem FROM doc_pages)"""

GROUPS_CTE = (
    DOCS_CTE
    + """,
based AS (SELECT *, regexp_replace(stem, '\\P{Nd}', '', 'g') AS base FROM docs),
groups AS (
  SELECT path, dir, CASE WHEN length(base) >= 4 THEN base[1:4] END AS feature FROM based
),
named AS (
  SELECT *, dir || '/' || coalesce(nullif(regexp_replace(feature, '[^\\p{L}\\p{N}_-]', '_', 'g'), ''), 'feature') || '.pdf' AS out_path
  FROM groups WHERE feature IS NOT NULL
),
collide AS (
  SELECT dir, feature, out_path, count(*) OVER (PARTITION BY out_path) > 1 AS collision
  FROM (SELECT DISTINCT dir, feature, out_path FROM named)
)"""
)

FILTER_CHARS_SQL = (
    "WITH "
    + DOCS_CTE
    + """
SELECT path, stem, regexp_replace(stem, '\\P{Nd}', '', 'g') AS digits, regexp_replace(stem, '\\P{L}', '', 'g') AS letters,
       regexp_replace(stem, '[^\\p{L}\\p{N}]', '', 'g') AS alnum
FROM docs"""
)

EXTRACT_FEATURE_SQL = (
    "WITH "
    + DOCS_CTE
    + """,
sliced AS (SELECT path, stem, CASE WHEN length(stem) >= 4 THEN stem[1:4] END AS slice FROM docs)
SELECT path, stem, slice,
       CASE WHEN slice IS NULL THEN NULL
            WHEN regexp_replace(slice, '\\P{L}', '', 'g') <> '' THEN regexp_replace(slice, '\\P{L}', '', 'g')
            ELSE slice END AS feature
FROM sliced"""
)

SANITIZE_NAME_SQL = (
    "WITH "
    + DOCS_CTE
    + """
SELECT path, stem, coalesce(nullif(regexp_replace(stem, '[^\\p{L}\\p{N}_-]', '_', 'g'), ''), 'feature') AS safe_name
FROM docs"""
)

PLAN_MERGE_GROUPS_SQL = (
    "WITH "
    + GROUPS_CTE
    + """,
sizes AS (SELECT path, count(*) AS n FROM (SELECT DISTINCT path, page_no FROM doc_pages) GROUP BY path)
SELECT n.dir, n.feature, n.out_path, count(*)::BIGINT AS n_members, sum(s.n)::BIGINT AS n_pages, c.collision
FROM named n JOIN sizes s USING (path) JOIN collide c USING (dir, feature)
GROUP BY n.dir, n.feature, n.out_path, c.collision"""
)

MERGE_SUMMARY_SQL = (
    "WITH "
    + GROUPS_CTE
    + """
SELECT n.dir, n.feature, count(*)::BIGINT AS n_documents, CASE WHEN c.collision THEN 'collision' ELSE 'ok' END AS status
FROM named n JOIN collide c USING (dir, feature) GROUP BY n.dir, n.feature, c.collision
UNION ALL
SELECT dir, NULL, count(*)::BIGINT, 'skipped' FROM groups WHERE feature IS NULL GROUP BY dir"""
)

MERGE_DOCUMENTS_BY_FEATURE_SQL = (
    "WITH "
    + GROUPS_CTE
    + """
SELECT n.out_path, row_number() OVER (PARTITION BY n.dir, n.feature ORDER BY p.path, p.page_no)::BIGINT AS out_page_no,
       p.path, p.page_no
FROM (SELECT DISTINCT path, page_no FROM doc_pages) p JOIN named n USING (path) JOIN collide c USING (dir, feature)
WHERE NOT c.collision"""
)

SPLIT_DOCUMENTS_BY_PAGE_SQL = f"""
SELECT printf('%s/%s - p%03d.pdf', {_DIR}, {_STEM}, page_no) AS out_path, path, page_no, text
FROM (SELECT DISTINCT path, page_no, text FROM doc_pages)"""

MERGE_BY_NAME_SLICE_SQL = (
    "WITH "
    + DOCS_CTE
    + """,
named AS (
  SELECT path, stem, dir, stem[5:7] AS feature,
         dir || '/' || regexp_replace(stem[5:7], '[^\\p{L}\\p{N}_-]', '_', 'g') || '.pdf' AS out_path,
         try_cast(nullif(regexp_extract(stem, '([0-9]+)[^0-9]*$', 1), '') AS HUGEINT) AS number
  FROM docs WHERE length(stem) >= 7
),
refused AS (SELECT out_path FROM named GROUP BY out_path HAVING count(DISTINCT feature) > 1)
SELECT out_path, row_number() OVER (PARTITION BY out_path ORDER BY number NULLS FIRST, path, page_no)::BIGINT AS out_page_no,
       path, page_no
FROM (SELECT DISTINCT path, page_no FROM doc_pages) JOIN named USING (path)
WHERE out_path NOT IN (SELECT out_path FROM refused)"""
)

SCORE_NAME_SLICES_SQL = (
    "WITH "
    + DOCS_CTE
    + """,
slices AS (
  SELECT dir, p1, p2, stem[p1:p2] AS text, regexp_replace(stem[p1:p2], '[^\\p{L}\\p{N}_-]', '_', 'g') AS name
  FROM docs, range(1, 200) AS a(p1), range(1, 200) AS b(p2) WHERE p1 <= p2 AND p2 <= length(stem)
),
groups AS (SELECT dir, p1, p2, text, name, count(*) AS n FROM slices GROUP BY ALL),
named AS (SELECT *, count(*) OVER (PARTITION BY dir, p1, p2, name) AS alike FROM groups)
SELECT p1::INTEGER AS p1, p2::INTEGER AS p2, ((SELECT count(*) FROM docs) - sum(n))::BIGINT AS n_skipped, count(*) AS n_groups,
       coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS n_merged, max(n) AS largest, count(*) FILTER (alike > 1) AS n_colliding
FROM named GROUP BY p1, p2 HAVING max(n) > 1"""
)

MERGED_DOCUMENT_TERM_INDEX_SQL = f"""
WITH hits AS ({MATCH_TERMS_SQL}),
{GROUPS_CTE},
numbered AS (
  SELECT out_path, path, page_no, row_number() OVER (PARTITION BY out_path ORDER BY path, page_no) AS out_page_no
  FROM (SELECT DISTINCT path, page_no FROM doc_pages) JOIN named USING (path)
)
SELECT out_path, term, count(*) AS n_pages, string_agg(out_page_no::VARCHAR, ', ' ORDER BY out_page_no) AS pages
FROM hits JOIN numbered USING (path, page_no) GROUP BY out_path, term"""
