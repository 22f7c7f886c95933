"""Reference SQL (DuckDB dialect) for the term-search jobs, used as independent tests.

Each constant states, over tables registered under their own names, what the job of the same
name in :mod:`folio.plans.search` returns. Matching is written as a plain nested-loop join on
``contains``, the simplest correct form.
"""

# Python's 29 whitespace characters as an RE2 class.
WS_RE2 = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_RE2}+|{WS_RE2}+$', '', 'g')"


def _digits(expr: str) -> str:
    return f"regexp_replace({expr}, '[.\\-]|{WS_RE2}', '', 'g')"


TERMS_CTE = f"""
raw_pieces AS (
  SELECT term_pos, unnest(string_split(line, ',')) AS piece,
         generate_subscripts(string_split(line, ','), 1) AS k
  FROM search_terms WHERE line IS NOT NULL
),
stripped AS (SELECT term_pos, k, {_strip('piece')} AS term FROM raw_pieces),
terms AS (
  SELECT term_pos, (row_number() OVER (PARTITION BY term_pos ORDER BY k))::INTEGER AS piece_no, term
  FROM stripped WHERE term <> ''
)"""

PAGES_CTE = """
pages AS (SELECT DISTINCT path, page_no, text FROM doc_pages)"""


def _hits_cte(mode: str, collisions: str = "all") -> str:
    if mode == "digits":
        tnorm, pnorm = _digits("term"), _digits("text")
    else:
        tnorm, pnorm = "lower(term)", "lower(text)"
    if collisions == "all":
        dict_sql = f"SELECT DISTINCT term, {tnorm} AS needle FROM terms"
        dict_where = "WHERE needle <> ''"
        dictionary = f"dict AS (SELECT * FROM ({dict_sql}) {dict_where})"
    else:
        dictionary = f"""dict AS (
  SELECT needle, arg_max(term, term_pos * 100000 + piece_no) AS term
  FROM (SELECT term, term_pos, piece_no, {tnorm} AS needle FROM terms) WHERE needle <> ''
  GROUP BY needle)"""
    return f"""{dictionary},
spages AS (SELECT path, page_no, {pnorm} AS stext FROM pages WHERE text IS NOT NULL),
hits AS (SELECT DISTINCT dict.term, spages.path, spages.page_no
         FROM spages JOIN dict ON contains(spages.stext, dict.needle))"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


DIGIT_HITS = _with(TERMS_CTE, PAGES_CTE, _hits_cte("digits"))

LOAD_TERMS_SQL = _with(TERMS_CTE) + "\nSELECT term_pos, piece_no, term FROM terms"

NORMALIZE_SEARCH_TEXT_SQL = (
    _with(PAGES_CTE)
    + f"\nSELECT path, page_no, lower(text) AS text_lower, {_digits('text')} AS text_digits FROM pages"
)

MATCH_TERMS_SQL = DIGIT_HITS + "\nSELECT term, path, page_no FROM hits"

MATCH_TERMS_CASE_INSENSITIVE_SQL = (
    _with(TERMS_CTE, PAGES_CTE, _hits_cte("lower")) + "\nSELECT term, path, page_no FROM hits"
)

TERM_COLLISION_LAST_SQL = (
    _with(TERMS_CTE, PAGES_CTE, _hits_cte("digits", "last")) + "\nSELECT term, path, page_no FROM hits"
)

UNION_HIT_PAGES_SQL = DIGIT_HITS + "\nSELECT DISTINCT path, page_no FROM hits"

TERM_POSTINGS_SQL = (
    DIGIT_HITS
    + """
SELECT term, path, list_sort(list(DISTINCT page_no)) AS pages, count(DISTINCT page_no)::BIGINT AS n_pages
FROM hits GROUP BY term, path"""
)

TERMS_IN_MANY_DOCUMENTS_SQL = (
    DIGIT_HITS
    + """,
spread AS (SELECT term, count(DISTINCT path)::BIGINT AS n_documents FROM hits GROUP BY term HAVING count(DISTINCT path) > 1)
SELECT h.term, h.path, s.n_documents, string_agg(h.page_no::VARCHAR, ', ' ORDER BY h.page_no) AS pages
FROM hits h JOIN spread s USING (term) GROUP BY h.term, h.path, s.n_documents"""
)

SEARCH_SUMMARY_SQL = (
    DIGIT_HITS
    + """
SELECT (SELECT count(*) FROM terms)::BIGINT AS terms_loaded,
       (SELECT count(DISTINCT path) FROM doc_pages)::BIGINT AS documents_scanned,
       (SELECT count(*) FROM (SELECT DISTINCT path, page_no FROM hits))::BIGINT AS hit_pages,
       (SELECT count(*) FROM hits) > 0 AS any_match,
       EXISTS (SELECT term FROM hits GROUP BY term HAVING count(DISTINCT path) > 1) AS any_multi_document_term"""
)

_RANKED = """,
hp AS (SELECT DISTINCT path, page_no FROM hits),
ranked AS (SELECT path, page_no,
                  ((row_number() OVER (PARTITION BY path ORDER BY page_no) - 1) // 20 + 1)::BIGINT AS batch_no
           FROM hp)"""

BATCH_PAGES_SQL = (
    DIGIT_HITS
    + _RANKED
    + """
SELECT path, batch_no, min(page_no) AS first_page, max(page_no) AS last_page, count(*)::BIGINT AS n_pages
FROM ranked GROUP BY path, batch_no"""
)

TERM_SEARCH_PRINT_BATCHES_SQL = (
    DIGIT_HITS
    + _RANKED
    + """
SELECT (row_number() OVER (ORDER BY path, batch_no))::BIGINT AS batch_id, path, batch_no,
       count(*)::BIGINT AS n_pages, string_agg(page_no::VARCHAR, ', ' ORDER BY page_no) AS pages
FROM ranked GROUP BY path, batch_no"""
)

TERM_HIT_COUNTS_SQL = (
    DIGIT_HITS
    + """
SELECT l.term, l.n_loaded, coalesce(h.n_documents, 0)::BIGINT AS n_documents, coalesce(h.n_pages, 0)::BIGINT AS n_pages
FROM (SELECT term, count(*)::BIGINT AS n_loaded FROM terms GROUP BY term) l
LEFT JOIN (SELECT term, count(DISTINCT path) AS n_documents, count(*) AS n_pages FROM hits GROUP BY term) h USING (term)"""
)

REGISTRATION_CROSS_REFERENCES_SQL = (
    _with(PAGES_CTE)
    + f""",
found AS (
  SELECT DISTINCT replace(m, '.', '') AS reg_number
  FROM (SELECT unnest(regexp_extract_all(text, '(^|[^0-9])([0-9]{{2}}\\.[0-9]{{3}}\\.[0-9]{{3}})([^0-9]|$)', 2)) AS m
        FROM pages WHERE text IS NOT NULL)
),
hits AS (
  SELECT DISTINCT f.reg_number, p.path, p.page_no
  FROM (SELECT path, page_no, {_digits('text')} AS stext FROM pages WHERE text IS NOT NULL) p
  JOIN found f ON contains(p.stext, f.reg_number)
)
SELECT reg_number, count(DISTINCT path)::BIGINT AS n_documents, count(*)::BIGINT AS n_pages
FROM hits GROUP BY reg_number HAVING count(DISTINCT path) >= 2"""
)

PRINT_HIT_DOCUMENTS_SQL = (
    DIGIT_HITS
    + """,
hp AS (SELECT DISTINCT path, page_no FROM hits),
placed AS (SELECT path, page_no, row_number() OVER (PARTITION BY path ORDER BY page_no) - 1 AS place FROM hp)
SELECT (dense_rank() OVER (ORDER BY path, place // 20))::BIGINT AS batch_id, (place % 20 + 1)::INTEGER AS out_page_no,
       path, page_no, text
FROM placed JOIN pages USING (path, page_no)"""
)
