"""Reference SQL (DuckDB dialect) for the reconciliation jobs, used as independent tests.

Each constant states what the job of the same name in :mod:`folio.plans.reconcile` returns over
``sheet_a`` and ``sheet_b`` registered under their own names.
"""

from folio.plans.search_sql import WS_RE2

# The columns both establishment sheets share, in sheet_a's order, besides id_estab and row_pos.
COMPARED_COLUMNS = ["name", "municipality", "category", "employees", "opened_on", "status"]


def _norm(expr: str) -> str:
    stripped = f"regexp_replace({expr}, '^{WS_RE2}+|{WS_RE2}+$', '', 'g')"
    return f"regexp_replace({stripped}, '\\.0$', '')"


def _first(side: str, prefix: str) -> str:
    cells = ", ".join(
        f"coalesce(CAST({c} AS VARCHAR), '') AS {prefix}{i}" for i, c in enumerate(COMPARED_COLUMNS)
    )
    return f"""{side}_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {_norm('id_estab')} AS k, row_pos, {cells},
           row_number() OVER (PARTITION BY {_norm('id_estab')} ORDER BY row_pos) AS rn
    FROM {side} WHERE id_estab IS NOT NULL AND {_norm('id_estab')} <> '')
  WHERE rn = 1)"""


def _diffs() -> str:
    parts = [
        f"SELECT a.k AS id_estab, '{c}' AS column_name, a.a{i} AS value_a, b.b{i} AS value_b, "
        f"{i + 1} AS col_pos, a.row_pos AS row_pos_a FROM sheet_a_first a JOIN sheet_b_first b USING (k) "
        f"WHERE a.a{i} <> b.b{i}"
        for i, c in enumerate(COMPARED_COLUMNS)
    ]
    return "diffs AS (" + "\nUNION ALL\n".join(parts) + ")"


BASE = "WITH " + ",\n".join([_first("sheet_a", "a"), _first("sheet_b", "b"), _diffs()])

NORMALIZE_KEY_SQL = f"SELECT row_pos, {_norm('id_estab')} AS id_key FROM sheet_a"

CLEAN_KEYS_SQL = (
    f"SELECT row_pos, id_key FROM (SELECT row_pos, {_norm('id_estab')} AS id_key FROM sheet_a) "
    "WHERE id_key IS NOT NULL AND id_key <> ''"
)

DEDUP_KEEP_FIRST_SQL = f"""
SELECT id_key, row_pos, name FROM (
  SELECT id_key, row_pos, name, row_number() OVER (PARTITION BY id_key ORDER BY row_pos) AS rn
  FROM (SELECT row_pos, name, {_norm('id_estab')} AS id_key FROM sheet_a)
  WHERE id_key IS NOT NULL AND id_key <> '')
WHERE rn = 1"""


def _surplus(side: str) -> str:
    return f"""SELECT '{side}' AS side, coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows,
       count(*) FILTER (WHERE n > 1)::BIGINT AS distinct_repeated_keys
FROM (SELECT k, count(*) AS n FROM (SELECT {_norm('id_estab')} AS k FROM {side})
      WHERE k IS NOT NULL AND k <> '' GROUP BY k)"""


COUNT_DUPLICATE_KEYS_SQL = _surplus("sheet_a") + "\nUNION ALL\n" + _surplus("sheet_b")

KEYS_ONLY_IN_A_SQL = (
    BASE
    + """
SELECT k AS id_estab, 'sheet_a' AS present_in, 'sheet_b' AS missing_from,
       row_number() OVER (ORDER BY k)::BIGINT AS rank
FROM (SELECT k FROM sheet_a_first EXCEPT SELECT k FROM sheet_b_first)"""
)

KEYS_ONLY_IN_B_SQL = (
    BASE
    + """
SELECT k AS id_estab, 'sheet_b' AS present_in, 'sheet_a' AS missing_from,
       row_number() OVER (ORDER BY k)::BIGINT AS rank
FROM (SELECT k FROM sheet_b_first EXCEPT SELECT k FROM sheet_a_first)"""
)

KEYS_IN_BOTH_SQL = BASE + "\nSELECT k AS id_estab FROM sheet_a_first INTERSECT SELECT k FROM sheet_b_first"

ALIGN_COLUMNS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{c}', {i + 1})" for i, c in enumerate(COMPARED_COLUMNS)
) + ") AS t(column_name, col_pos)"

DIFF_CELLS_SQL = BASE + "\nSELECT id_estab, column_name, value_a, value_b, col_pos::INTEGER AS col_pos, row_pos_a FROM diffs"

SHEET_RECONCILIATION_SQL = BASE + "\nSELECT id_estab, column_name, value_a, value_b FROM diffs"

DIFF_COUNTS_BY_COLUMN_SQL = (
    BASE
    + ",\nboth_keys AS (SELECT count(*) AS n FROM sheet_a_first JOIN sheet_b_first USING (k))\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, (SELECT n FROM both_keys)::BIGINT AS keys_compared, "
        f"(SELECT count(*) FROM diffs WHERE column_name = '{c}')::BIGINT AS differing"
        for c in COMPARED_COLUMNS
    )
)

DIFF_SUMMARY_SQL = (
    BASE
    + """
SELECT (SELECT count(*) FROM (SELECT k FROM sheet_a_first EXCEPT SELECT k FROM sheet_b_first))::BIGINT AS only_in_a,
       (SELECT count(*) FROM (SELECT k FROM sheet_b_first EXCEPT SELECT k FROM sheet_a_first))::BIGINT AS only_in_b,
       (SELECT count(*) FROM (SELECT k FROM sheet_a_first INTERSECT SELECT k FROM sheet_b_first))::BIGINT AS in_both,
       (SELECT count(*) FROM diffs)::BIGINT AS differing_cells"""
)

DIFF_SAMPLES_SQL = (
    BASE
    + """,
oa AS (SELECT k FROM sheet_a_first EXCEPT SELECT k FROM sheet_b_first),
ob AS (SELECT k FROM sheet_b_first EXCEPT SELECT k FROM sheet_a_first)
SELECT * FROM (
  SELECT 'only_a' AS report, row_number() OVER (ORDER BY k)::INTEGER AS rank, k AS id_estab,
         NULL::VARCHAR AS column_name, NULL::VARCHAR AS value_a, NULL::VARCHAR AS value_b FROM oa)
WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'only_b' AS report, row_number() OVER (ORDER BY k)::INTEGER AS rank, k AS id_estab,
         NULL::VARCHAR AS column_name, NULL::VARCHAR AS value_a, NULL::VARCHAR AS value_b FROM ob)
WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'diffs' AS report, row_number() OVER (ORDER BY col_pos, row_pos_a)::INTEGER AS rank,
         id_estab, column_name, value_a, value_b
  FROM diffs)
WHERE rank <= 5"""
)

WRITE_DIFF_REPORTS_SQL = (
    BASE
    + """
SELECT 'only_in_a' AS report, (SELECT count(*) FROM (SELECT k FROM sheet_a_first EXCEPT SELECT k FROM sheet_b_first))::BIGINT AS n_rows
UNION ALL
SELECT 'only_in_b', (SELECT count(*) FROM (SELECT k FROM sheet_b_first EXCEPT SELECT k FROM sheet_a_first))::BIGINT
UNION ALL
SELECT 'differences', (SELECT count(*) FROM diffs)::BIGINT"""
)
