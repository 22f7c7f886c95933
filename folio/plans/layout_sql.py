"""Reference SQL (DuckDB dialect) for the folder-layout jobs, used as independent tests."""

from folio.plans.search_sql import WS_RE2


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{WS_RE2}+|{WS_RE2}+$', '', 'g')"


def _bad(c: str) -> str:
    t = _trim(c)
    return f"({c} IS NULL OR {t} = '' OR {t} IN ('.', '..') OR contains({t}, '/') OR contains({t}, '\\'))"


VALIDATE_HIERARCHY_SQL = f"""
SELECT row_pos, workbook, level1, level2 FROM folder_plan WHERE {_bad('level1')} OR {_bad('level2')}"""

FOLDER_PLAN_LAYOUT_SQL = f"""
WITH rejected AS (SELECT DISTINCT workbook FROM folder_plan WHERE {_bad('level1')} OR {_bad('level2')})
SELECT workbook, {_trim('level1')} AS level1, {_trim('level2')} AS level2,
       {_trim('level1')} || '/' || {_trim('level2')} AS path, count(*)::BIGINT AS n_rows
FROM folder_plan WHERE workbook NOT IN (SELECT workbook FROM rejected)
GROUP BY ALL"""

FOLDER_LAYOUT_SUMMARY_SQL = f"""
WITH per_workbook AS (
  SELECT workbook, count(*) AS rows, count(*) FILTER (WHERE {_bad('level1')} OR {_bad('level2')}) AS invalid
  FROM folder_plan GROUP BY workbook
),
paths AS (
  SELECT DISTINCT {_trim('level1')} AS level1, {_trim('level2')} AS level2
  FROM folder_plan WHERE workbook IN (SELECT workbook FROM per_workbook WHERE invalid = 0)
)
SELECT (SELECT count(*) FROM per_workbook)::BIGINT AS workbooks,
       (SELECT count(*) FROM per_workbook WHERE invalid > 0)::BIGINT AS rejected_workbooks,
       (SELECT coalesce(sum(rows), 0) FROM per_workbook)::BIGINT AS rows,
       (SELECT coalesce(sum(invalid), 0) FROM per_workbook)::BIGINT AS invalid_rows,
       (SELECT coalesce(sum(rows), 0) FROM per_workbook WHERE invalid = 0)::BIGINT AS laid_out_rows,
       (SELECT count(*) FROM paths)::BIGINT AS paths"""
