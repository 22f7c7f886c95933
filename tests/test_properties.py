"""Properties over generated inputs, each checked against a brute-force statement in plain Python."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from folio.operators import catalog as C
from folio.operators import reconcile as R
from folio.operators import search as S
from folio.operators.matching import term_hits
from folio.sources.terms import terms_from_list

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Page text and terms from a small alphabet, so that matches, separators inside numbers and
# Unicode whitespace (tab, no-break space) all occur often.
ALPHABET = "0123456789.- \tab "
texts = st.text(alphabet=ALPHABET, max_size=30)
pieces = st.text(alphabet=ALPHABET, min_size=1, max_size=5)


def digit_form(s: str) -> str:
    return "".join(ch for ch in s if ch not in ".-" and not ch.isspace())


@SLOW
@given(pages=st.lists(texts, min_size=1, max_size=8), terms=st.lists(pieces, min_size=1, max_size=25))
def test_both_matching_forms_equal_brute_force(spark, pages, terms):
    rows = [(f"d{i % 3}.pdf", i + 1, t) for i, t in enumerate(pages)]
    page_df = spark.createDataFrame(rows, "path string, page_no int, text string")
    # Commas would split a line into several terms; each generated piece is one line here.
    term_df = terms_from_list(spark, [t.replace(",", "") for t in terms])
    loaded = [r.term for r in term_df.collect()]
    want = {
        (term, path, no)
        for term in loaded
        if digit_form(term)
        for path, no, text in rows
        if digit_form(term) in digit_form(text)
    }
    d = S.dictionary(term_df, "digits")
    for method in ("join", "automaton"):
        got = {(r.term, r.path, r.page_no) for r in term_hits(page_df, d, "digits", method).collect()}
        assert got == want


keys = st.text(alphabet="01 .\t", max_size=4)


@SLOW
@given(a=st.lists(st.one_of(st.none(), keys), max_size=12), b=st.lists(st.one_of(st.none(), keys), max_size=12))
def test_presence_reports_partition_the_keys(spark, a, b):
    def side(values):
        return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "row_pos long, id string")

    ca, cb = R.clean_keys(side(a), "id"), R.clean_keys(side(b), "id")
    only_a = {r.id_estab for r in R.keys_only_in(ca, cb, "A", "B", ranked=False).collect()}
    only_b = {r.id_estab for r in R.keys_only_in(cb, ca, "B", "A", ranked=False).collect()}
    both = {r.id_estab for r in R.keys_in_both(ca, cb).collect()}
    ka = {r.id_key for r in ca.collect()}
    kb = {r.id_key for r in cb.collect()}
    assert only_a == ka - kb and only_b == kb - ka and both == ka & kb
    assert not (only_a & only_b) and not (only_a & both) and not (only_b & both)


names = st.sampled_from(["1.pdf", "01.pdf", "2.PDF", "3.pdf", "7 - SEVEN.pdf", "1 - ONE.pdf", "x.pdf", "2 - TWO.pdf"])


@SLOW
@given(files=st.sets(st.tuples(st.sampled_from(["/r/a", "/r/b"]), names), min_size=1, max_size=10))
def test_renaming_never_duplicates_a_path(spark, files):
    listing = spark.createDataFrame(
        [(f"{d}/{n}", 1, False) for d, n in sorted(files)], "path string, size_bytes long, is_dir boolean"
    ).withColumn("modified_at", F.current_timestamp())
    name_map = spark.createDataFrame([("1", "1 - ONE"), ("2", "2 - TWO"), ("7", "7 - SEVEN")], "code string, label string")
    plan = C.classify_renames(C.lookup_names(C.numeric_candidates(listing), name_map), listing)
    after = [r.path for r in C.apply_renames(listing, plan).collect()]
    assert len(after) == len(files)
    assert len(set(after)) == len(after)
