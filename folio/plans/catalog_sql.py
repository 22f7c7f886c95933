"""Reference SQL (DuckDB dialect) for the catalogue and relabelling jobs, used as independent tests."""

_NAME = "regexp_extract(path, '[^/]*$')"
_DIR = "regexp_extract(path, '^(.*)/[^/]*$', 1)"
_EXT = f"regexp_extract({_NAME}, '^.+(\\.[^.]+)$', 1)"

SCAN_FILES_RECURSIVE_SQL = f"""
SELECT path, {_DIR} AS dir, length FROM inbox_files
WHERE starts_with(path, '/srv/inbox/') AND lower(path) LIKE '%.pdf'"""

SCAN_FILES_FLAT_SQL = f"""
SELECT {_DIR} AS folder, path FROM inbox_files
WHERE regexp_matches({_DIR}, '^/srv/inbox/[^/]+$') AND lower(path) LIKE '%.pdf'"""

PATH_PARTS_SQL = f"""
SELECT path, {_DIR} AS dir, {_NAME} AS name,
       {_NAME}[1:length({_NAME}) - length({_EXT})] AS stem, {_EXT} AS ext,
       CASE WHEN starts_with(path, '/data/districts/') THEN path[length('/data/districts/') + 1:] ELSE path END AS rel_path
FROM file_listing"""

ORDER_CATALOG_SQL = """
SELECT path, row_number() OVER (ORDER BY lower(path), path)::BIGINT AS position, count(*) OVER ()::BIGINT AS total
FROM inbox_files WHERE lower(path) LIKE '%.pdf'"""

# Unicode decimal digits, as RE2 understands them.
_CANDIDATES = f"""
cand AS (
  SELECT path, {_DIR} AS folder, {_NAME} AS name, {_NAME}[1:length({_NAME}) - 4] AS stem
  FROM file_listing
  WHERE NOT is_dir AND lower({_NAME}) LIKE '%.pdf'
    AND regexp_matches({_NAME}[1:length({_NAME}) - 4], '^\\p{{Nd}}+$')
),
looked AS (
  SELECT c.*, CASE WHEN l.label <> '' THEN l.label END AS label,
         CASE WHEN l.label <> '' THEN c.folder || '/' || l.label || '.pdf' END AS target
  FROM cand c LEFT JOIN name_lookup l ON l.code = c.stem
),
considered AS (
  SELECT *, target IN (SELECT path FROM file_listing) AS ex
  FROM looked WHERE target IS NOT NULL AND name <> label || '.pdf'
),
reasons AS (
  SELECT path, CASE WHEN ex THEN 'exists'
                    WHEN path <> min(path) FILTER (WHERE NOT ex) OVER (PARTITION BY target) THEN 'taken' END AS reason
  FROM considered
),
plan AS (
  SELECT l.path, l.target, r.reason,
         CASE WHEN l.target IS NULL THEN 'unmapped'
              WHEN l.name = l.label || '.pdf' THEN 'already_correct'
              WHEN r.reason IS NOT NULL THEN 'conflict' ELSE 'renamed' END AS status
  FROM looked l LEFT JOIN reasons r USING (path)
)"""

FILTER_NUMERIC_STEMS_SQL = "WITH " + _CANDIDATES.strip() + "\nSELECT path, folder, stem FROM cand"

LOOKUP_NAMES_SQL = "WITH " + _CANDIDATES.strip() + "\nSELECT path, stem, label, target FROM looked"

DETECT_NAME_CONFLICTS_SQL = "WITH " + _CANDIDATES.strip() + "\nSELECT path, target, reason FROM considered JOIN reasons USING (path)"

RENAME_CATALOG_BY_LOOKUP_SQL = "WITH " + _CANDIDATES.strip() + "\nSELECT path, target, status FROM plan"

APPLY_RENAMES_SQL = (
    "WITH "
    + _CANDIDATES.strip()
    + """
SELECT f.path AS old_path, coalesce(p.target, f.path) AS path, f.size_bytes, f.is_dir, p.target IS NOT NULL AS renamed
FROM file_listing f LEFT JOIN (SELECT path, target FROM plan WHERE status = 'renamed') p USING (path)"""
)

RENAME_SUMMARY_SQL = (
    "WITH "
    + _CANDIDATES.strip()
    + """
SELECT count(*)::BIGINT AS candidates,
       count(*) FILTER (WHERE status = 'renamed')::BIGINT AS renamed,
       count(*) FILTER (WHERE status = 'already_correct')::BIGINT AS already_correct,
       count(*) FILTER (WHERE status = 'unmapped')::BIGINT AS unmapped,
       count(*) FILTER (WHERE status = 'conflict')::BIGINT AS conflicts,
       count(*) > 0 AND count(*) FILTER (WHERE status IN ('unmapped', 'conflict')) = count(*) AS all_failed
FROM plan"""
)
