"""Edge cases of each operator on small tables built here, with expected values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from folio.functions import paths as P
from folio.functions import text as T
from folio.operators import assemble as A
from folio.operators import assets as X
from folio.operators import catalog as C
from folio.operators import layout as L
from folio.operators import reconcile as R
from folio.operators import rotation as RO
from folio.operators import search as S
from folio.plans.reconcile import run_reconciliation
from folio.sinks.reports import read_csv_report, write_csv_report
from folio.sources import inbox as I
from folio.sources.terms import require_terms, terms_from_list, terms_from_lines


def _order(row):
    return tuple((1, "") if v is None else (0, v) for v in row)


def rows(df, *cols):
    """The chosen columns of every row, sorted with nulls last."""
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order)


# ---------------------------------------------------------------- reconciliation

SIDE_SCHEMA = "row_pos long, id string, name string, qty string"


@pytest.fixture()
def sides(spark):
    a = spark.createDataFrame(
        [
            (1, " 1.0 ", "Ana", "5"),
            (2, "1", "late", "9"),
            (3, "2", "Bo ", None),
            (4, "10", "Cy", "1"),
            (5, "007", "Di", "2"),
            (6, " ", "x", "0"),
            (7, None, "y", "0"),
        ],
        SIDE_SCHEMA,
    )
    b = spark.createDataFrame([(1, "1", "Ana", "5.0"), (2, "2", "Bo", ""), (3, "7", "Di", "2")], SIDE_SCHEMA)
    return a, b


def test_normalize_key(spark):
    df = spark.createDataFrame(
        [(" 1.0 ",), ("1.0.0",), ("v2.0",), ("10.00",), ("007",), ("\t x ",), (" ",), (None,), ("1.0\n",)], "k string"
    )
    got = [r[0] for r in df.select(T.normalize_key("k")).collect()]
    assert got == ["1", "1.0", "v2", "10.00", "007", "x", "", None, "1"]


def test_key_text_of_doubles(spark):
    df = spark.createDataFrame([(12345678.0,), (12.5,), (None,)], "k double")
    got = [r[0] for r in df.select(T.normalize_key(T.key_text(F.col("k"), "double"))).collect()]
    assert got == ["12345678", "12.5", None]


def test_reconciliation_reports(spark, sides):
    a, b = sides
    cmp = R.compare(a, b, "id")
    only_a = R.keys_only_in(cmp.first_a, cmp.first_b, "A", "B")
    only_b = R.keys_only_in(cmp.first_b, cmp.first_a, "B", "A")
    assert rows(only_a, "id_estab", "rank") == [("007", 1), ("10", 2)]
    assert rows(only_b, "id_estab", "present_in", "missing_from") == [("7", "B", "A")]
    assert rows(R.keys_in_both(cmp.first_a, cmp.first_b), "id_estab") == [("1",), ("2",)]
    diffs = R.diff_cells(cmp)
    assert rows(diffs, "col_pos", "id_estab", "column_name", "value_a", "value_b") == [
        (1, "2", "name", "Bo ", "Bo"),
        (2, "1", "qty", "5", "5.0"),
    ]
    surplus = R.count_duplicate_keys(R.clean_keys(a, "id")).first()
    assert (surplus.surplus_rows, surplus.distinct_repeated_keys) == (1, 1)
    summary = R.diff_summary(cmp, diffs).first().asDict()
    assert summary == {"only_in_a": 2, "only_in_b": 1, "in_both": 2, "differing_cells": 2}


def test_missing_key_column_fails_before_any_job(spark, sides):
    a, b = sides
    with pytest.raises(ValueError):
        R.compare(a.drop("id"), b, "id")


def test_table_diffed_with_itself_is_empty(spark, sides):
    a, _ = sides
    cmp = R.compare(a, a, "id")
    assert R.diff_cells(cmp).count() == 0
    assert R.keys_only_in(cmp.first_a, cmp.first_b, "A", "B").count() == 0


def test_no_shared_columns_gives_no_differences(spark):
    a = spark.createDataFrame([(1, "1", "x")], "row_pos long, id string, p string")
    b = spark.createDataFrame([(1, "1", "y")], "row_pos long, id string, q string")
    cmp = R.compare(a, b, "id")
    assert cmp.columns == []
    assert R.diff_cells(cmp).count() == 0


def test_headers_that_differ_only_in_case_are_different_columns(spark):
    a = spark.createDataFrame([(1, "1", "x", "y")], "row_pos long, id string, name string, Name string")
    b = spark.createDataFrame([(1, "1", "z", "x")], "row_pos long, id string, Name string, name string")
    cmp = R.compare(a, b, "id")
    assert rows(R.diff_cells(cmp), "column_name", "value_a", "value_b") == [("Name", "y", "z")]


def test_csv_reports_tell_empty_from_missing(spark, scratch_dir):
    values = [("1", "", None), ("2", None, " "), ("3", '""', ",")]
    write_csv_report(spark.createDataFrame(values, "id string, a string, b string"), scratch_dir)
    assert rows(read_csv_report(spark, scratch_dir, ["id", "a", "b"]), "id", "a", "b") == values


def test_csv_reports_keep_whitespace_and_quotes(spark, scratch_dir):
    # Made-up establishment rows for the test.
    a = spark.createDataFrame([(1, "1", ' say "hi" ', "a,b")], "row_pos long, id_estab string, name string, note string")
    b = spark.createDataFrame([(1, "1", "x", "a,b"), (2, "2", "", "")], "row_pos long, id_estab string, name string, note string")
    run = run_reconciliation(a, b, scratch_dir)
    back = read_csv_report(spark, run.report_dirs["differences"], ["id_estab", "column_name", "value_a", "value_b"])
    assert rows(back, "column_name", "value_a", "value_b") == [("name", ' say "hi" ', "x")]
    counts = dict(rows(run.report_counts, "report", "n_rows"))
    assert counts == {"only_in_a": 0, "only_in_b": 1, "differences": 1}
    empty = spark.read.text(run.report_dirs["only_in_a"]).collect()
    assert [r.value for r in empty] == ["id_estab,present_in,missing_from"]


# ---------------------------------------------------------------- search

PAGE_SCHEMA = "path string, page_no int, text string"


@pytest.fixture()
def small_pages(spark):
    return spark.createDataFrame(
        [("a.pdf", 1, "ID 12.345.678"), ("a.pdf", 2, "Alpha"), ("b.pdf", 1, "12 345\n678 alpha"), ("b.pdf", 2, ""),
         ("b.pdf", 3, None), ("b.pdf", 1, "12 345\n678 alpha")],
        PAGE_SCHEMA,
    )


def test_load_terms_splits_trims_and_keeps_repeats(spark):
    lines = spark.createDataFrame(
        [(1, "12345678, alpha,,-.-"), (2, None), (3, "  "), (4, "x,x")], "term_pos long, line string"
    )
    got = rows(terms_from_lines(lines), "term_pos", "piece_no", "term")
    assert got == [(1, 1, "12345678"), (1, 2, "alpha"), (1, 3, "-.-"), (4, 1, "x"), (4, 2, "x")]


def test_empty_term_list_is_an_error(spark):
    lines = spark.createDataFrame([(1, " , ")], "term_pos long, line string")
    with pytest.raises(ValueError):
        require_terms(terms_from_lines(lines))


@pytest.mark.parametrize(
    "mode,expected",
    [
        ("exact", [("alpha", "b.pdf", 1)]),
        ("lower", [("alpha", "a.pdf", 2), ("alpha", "b.pdf", 1)]),
        ("digits", [("12345678", "a.pdf", 1), ("12345678", "b.pdf", 1), ("alpha", "b.pdf", 1)]),
    ],
)
@pytest.mark.parametrize("method", ["join", "automaton"])
def test_match_modes(spark, small_pages, mode, expected, method):
    terms = terms_from_list(spark, ["12345678, alpha,,-.-"])
    hits = S.match_terms(small_pages, terms, mode, method=method)
    assert rows(hits, "term", "path", "page_no") == expected


def test_collisions_last_credits_only_the_last_spelling(spark, small_pages):
    terms = terms_from_list(spark, ["12345678", "12-345-678"])
    every = rows(S.match_terms(small_pages, terms, "digits"), "term", "path", "page_no")
    last = rows(S.match_terms(small_pages, terms, "digits", collisions="last"), "term", "path", "page_no")
    assert {t for t, _, _ in every} == {"12345678", "12-345-678"}
    assert {t for t, _, _ in last} == {"12-345-678"}
    assert {(p, n) for _, p, n in every} == {(p, n) for _, p, n in last}


def test_dictionary_over_the_limit_is_sharded_never_broadcast_whole(spark, small_pages):
    from folio.operators.matching import term_hits

    d = S.dictionary(terms_from_list(spark, ["12345678, alpha, 345"]), "digits")
    joined = term_hits(small_pages, d, "digits", "join", max_dictionary_bytes=4).distinct()
    assert rows(joined, "term", "path", "page_no") == rows(term_hits(small_pages, d, "digits").distinct(), "term", "path", "page_no")
    auto = rows(term_hits(small_pages, d, "digits", max_dictionary_bytes=4).distinct(), "term", "path", "page_no")
    assert auto == rows(term_hits(small_pages, d, "digits").distinct(), "term", "path", "page_no")
    assert auto == [("12345678", "a.pdf", 1), ("12345678", "b.pdf", 1), ("345", "a.pdf", 1), ("345", "b.pdf", 1),
                    ("alpha", "b.pdf", 1)]


def test_whole_search_reports_batches_warnings_and_summary(spark, small_pages):
    from folio.plans.search import run_term_search

    terms = terms_from_list(spark, ["12345678, alpha,,-.-", "zz"])
    run = run_term_search(small_pages, terms)
    assert rows(run.batches, "batch_id", "path", "batch_no", "n_pages", "pages") == [
        (1, "a.pdf", 1, 1, "1"), (2, "b.pdf", 1, 1, "1"),
    ]
    assert rows(run.multi_document_terms, "term", "path", "n_documents", "pages") == [
        ("12345678", "a.pdf", 2, "1"), ("12345678", "b.pdf", 2, "1"),
    ]
    assert run.summary.collect()[0].asDict() == {
        "terms_loaded": 4, "documents_scanned": 2, "hit_pages": 2, "any_match": True, "any_multi_document_term": True,
    }
    with pytest.raises(ValueError):
        run_term_search(small_pages, terms_from_list(spark, [" , "]))


def test_sharded_dictionary_matches_single_automaton(spark, small_pages):
    from folio.operators.matching import term_hits

    terms = terms_from_list(spark, ["12345678, 12.345.678, alpha, 345, ID, 678alpha, zz"])
    d = S.dictionary(terms, "digits")
    one = rows(term_hits(small_pages, d, "digits", "automaton").distinct(), "term", "path", "page_no")
    sharded = rows(term_hits(small_pages, d, "digits", "automaton", max_dictionary_bytes=4).distinct(), "term", "path", "page_no")
    joined = rows(term_hits(small_pages, d, "digits", "join").distinct(), "term", "path", "page_no")
    assert one == sharded == joined
    assert ("678alpha", "b.pdf", 1) in one
    assert ("12.345.678", "a.pdf", 1) in one and ("12345678", "a.pdf", 1) in one


def test_batches_of_twenty_numbered_across_documents(spark):
    hit_pages = spark.createDataFrame(
        [("a.pdf", p) for p in range(1, 42)] + [("b.pdf", p * 3) for p in range(1, 21)], "path string, page_no int"
    )
    batches = rows(S.print_batches(hit_pages), "batch_id", "path", "batch_no", "n_pages")
    assert batches == [(1, "a.pdf", 1, 20), (2, "a.pdf", 2, 20), (3, "a.pdf", 3, 1), (4, "b.pdf", 1, 20)]
    first = S.print_batches(hit_pages).where("batch_id = 3").first()
    assert first.pages == "41"
    ranges = rows(S.batch_ranges(hit_pages), "path", "batch_no", "first_page", "last_page")
    assert ranges[-1] == ("b.pdf", 1, 3, 60)


def test_batches_cover_each_hit_page_once_whatever_the_partitioning(spark):
    data = [("hot.pdf", p) for p in range(1, 700)] + [(f"d{i}.pdf", p) for i in range(30) for p in range(1, 5)]
    for n in (1, 3, 8):
        hp = spark.createDataFrame(data, "path string, page_no int").repartition(n)
        got = S.batch_pages(hp).collect()
        assert sorted((r.path, r.page_no) for r in got) == sorted(data)
        per_batch = {}
        for r in got:
            per_batch.setdefault((r.path, r.batch_no), []).append(r.page_no)
        assert max(len(v) for v in per_batch.values()) == 20
        assert sorted(per_batch[("hot.pdf", 35)]) == list(range(681, 700))


def test_registration_numbers_need_two_documents(spark):
    pages = spark.createDataFrame(
        [("a.pdf", 1, "ref 12.345.678 and 112.345.678"), ("b.pdf", 1, "12 345 678"), ("c.pdf", 1, "98.765.4321")],
        PAGE_SCHEMA,
    )
    got = rows(S.registration_cross_references(pages), "reg_number", "n_documents", "n_pages")
    assert got == [("12345678", 2, 2)]
    # Beyond the broadcast bound the same result comes from a shuffle join.
    assert rows(S.registration_cross_references(pages, broadcast_max=0), "reg_number", "n_documents", "n_pages") == got
    # A page copy and a long digit run (windows overlapping the number) count once.
    more = pages.unionByName(spark.createDataFrame([("b.pdf", 1, "12 345 678"), ("d.pdf", 2, "9912345678991234567")], PAGE_SCHEMA))
    assert rows(S.registration_cross_references(more), "reg_number", "n_documents", "n_pages") == [("12345678", 3, 3)]


# ---------------------------------------------------------------- names, features, merging, splitting


def test_path_parts_law(spark):
    df = spark.createDataFrame([("/r/d/7.pdf.bak",), ("/r/d/7.2.pdf",), ("/r/.hidden",), ("/r/d/x.",), ("/r/n",)], "path string")
    got = C.path_parts(df, "/r").collect()
    by = {r.path: r for r in got}
    assert (by["/r/d/7.pdf.bak"].stem, by["/r/d/7.pdf.bak"].ext) == ("7.pdf", ".bak")
    assert (by["/r/d/7.2.pdf"].stem, by["/r/d/7.2.pdf"].ext) == ("7.2", ".pdf")
    assert (by["/r/.hidden"].stem, by["/r/.hidden"].ext) == (".hidden", "")
    assert (by["/r/d/x."].stem, by["/r/d/x."].ext) == ("x.", "")
    for r in got:
        assert f"{r.dir}/{r.stem}{r.ext}" == r.path
    assert by["/r/d/7.2.pdf"].rel_path == "d/7.2.pdf"


@pytest.mark.parametrize(
    "stem,p1,p2,emit,feature",
    [
        ("sheet_012_a", 7, 9, "all", "012"),
        ("abc12", 1, 3, "digits", "abc"),
        ("año1", 1, 4, "letters", "año"),
        ("ab", 1, 3, "all", None),
        ("00123-4", 1, 4, "letters", "0012"),
        ("Año07x9", 1, 4, "letters", "Año"),
    ],
)
def test_feature_slices(spark, stem, p1, p2, emit, feature):
    df = spark.createDataFrame([(stem,)], "stem string")
    _, feat = A.feature_slice("stem", p1, p2, emit)
    assert df.select(feat).first()[0] == feature


def test_feature_on_filtered_stem(spark):
    df = spark.createDataFrame([("a1-b2-c3",)], "stem string")
    assert df.select(P.extract_feature("stem", 2, 3, "filtered", "digits", "all")).first()[0] == "23"


def test_sanitize_keeps_length_and_letters(spark):
    df = spark.createDataFrame([("a.b c/Ö-ñ_1",), ("",)], "s string")
    assert [r[0] for r in df.select(T.sanitize_name("s")).collect()] == ["a_b_c_Ö-ñ_1", "feature"]


def test_merge_keeps_member_and_page_order(spark):
    pages = spark.createDataFrame(
        [("d/1234x2.pdf", 1, "c"), ("d/1234x10.pdf", 2, "b"), ("d/1234x10.pdf", 1, "a"), ("d/1234x10.pdf", 1, "a"),
         ("d/12.pdf", 1, "skipped")],
        PAGE_SCHEMA,
    )
    merged = A.merge_pages(pages)
    assert rows(merged, "out_path", "out_page_no", "path", "page_no", "text") == [
        ("d/1234.pdf", 1, "d/1234x10.pdf", 1, "a"),
        ("d/1234.pdf", 2, "d/1234x10.pdf", 2, "b"),
        ("d/1234.pdf", 3, "d/1234x2.pdf", 1, "c"),
    ]
    summary = rows(A.merge_summary(A.merge_groups(A.documents(pages))), "dir", "feature", "n_documents", "status")
    assert summary == [("d", "1234", 2, "ok"), ("d", None, 1, "skipped")]


def test_merge_preserves_page_count_and_split_names(spark):
    pages = spark.createDataFrame([("x/r.v2.PDF", 1, "p1"), ("x/r.v2.PDF", 1000, "p1000")], PAGE_SCHEMA)
    split = rows(A.split_documents(pages), "out_path")
    assert split == [("x/r.v2 - p001.pdf",), ("x/r.v2 - p1000.pdf",)]


# ---------------------------------------------------------------- relabelling


def test_rename_statuses(spark):
    listing = spark.createDataFrame(
        [(p, False) for p in ["d/7.PDF", "d/7.pdf", "d/8.pdf", "d/9.pdf", "d/07.pdf", "d/8 - SOUTH.pdf", "d/7.txt"]],
        "path string, is_dir boolean",
    ).withColumn("size_bytes", F.lit(1).cast("long"))
    name_map = spark.createDataFrame([("7", "7 - NORTH"), ("8", "8 - SOUTH"), ("9", "9")], "code string, label string")
    plan = C.classify_renames(C.lookup_names(C.numeric_candidates(listing), name_map), listing)
    assert rows(plan, "path", "status", "reason") == [
        ("d/07.pdf", "unmapped", None),
        ("d/7.PDF", "renamed", None),
        ("d/7.pdf", "conflict", "taken"),
        ("d/8.pdf", "conflict", "exists"),
        ("d/9.pdf", "already_correct", None),
    ]
    s = C.rename_summary(plan).first().asDict()
    assert s == {"candidates": 5, "renamed": 1, "already_correct": 1, "unmapped": 1, "conflicts": 2, "all_failed": False}
    after = C.apply_renames(listing, plan)
    paths = [r.path for r in after.collect()]
    assert len(paths) == 7 and len(set(paths)) == 7 and "d/7 - NORTH.pdf" in paths


def test_repeated_codes_are_rejected(spark):
    name_map = spark.createDataFrame([("7", "a"), ("7", "b")], "code string, label string")
    with pytest.raises(ValueError):
        C.require_unique_codes(name_map)


def test_arabic_indic_digits_are_candidates(spark):
    listing = spark.createDataFrame(
        [("d/٧.pdf", False), ("d/7a.pdf", False), ("d/7.2.pdf", False), ("d/7.pdf.bak", False), ("d/5.pdf", True)],
        "path string, is_dir boolean",
    )
    assert rows(C.numeric_candidates(listing), "path") == [("d/٧.pdf",)]


def test_scans_recursive_and_flat(spark):
    files = spark.createDataFrame(
        [(p, 1) for p in ["/in/b/a.pdf", "/in/b/B.PDF", "/in/b/n.txt", "/in/b/sub/c.pdf", "/other/x.pdf"]],
        "path string, length long",
    )
    assert len(C.scan_recursive(files, "/in").collect()) == 3
    assert rows(C.scan_flat(files, "/in"), "path") == [("/in/b/B.PDF",), ("/in/b/a.pdf",)]


# ---------------------------------------------------------------- rotation, layout, decoding


def test_rotation_corrections(spark):
    pages = spark.createDataFrame(
        [("n.pdf", 1, None), ("n.pdf", 2, 0), ("a.pdf", 1, 270), ("z.pdf", 1, 0), ("m.pdf", 1, 0), ("q.pdf", 1, 0)],
        "path string, page_no int, rotation int",
    )
    log = spark.createDataFrame(
        [(1, "n.pdf", 90), (2, "a.pdf", 180), (3, "z.pdf", 90), (4, "z.pdf", 270), (5, "m.pdf", -90),
         (6, "q.pdf", 45), (7, "gone.pdf", 90), (2, "a.pdf", 180)],
        "fix_id long, path string, degrees int",
    ).withColumn("reviewed_at", F.current_timestamp())
    got = rows(RO.corrected_first_pages(pages, log), "path", "rotation")
    assert got == [("a.pdf", 90), ("m.pdf", 270), ("n.pdf", 90), ("z.pdf", 0)]
    assert rows(RO.invalid_events(log), "fix_id") == [(6,)]
    assert rows(RO.unknown_documents(pages, log), "path") == [("gone.pdf",)]
    after = rows(RO.apply_to_pages(pages, RO.corrected_first_pages(pages, log)), "path", "page_no", "rotation")
    assert ("n.pdf", 2, 0) in after and ("n.pdf", 1, 90) in after


def test_four_quarter_turns_restore_the_angle(spark):
    df = spark.createDataFrame([(a,) for a in (None, 0, 90, -90, 360, 270)], "r int")
    out = df.select(RO.rotate(RO.rotate(F.col("r"), F.lit(180)), F.lit(180)).alias("x"), F.pmod(F.coalesce("r", F.lit(0)), F.lit(360)).alias("y"))
    assert all(r.x == r.y for r in out.collect())


def test_layout_rejects_whole_workbook(spark, scratch_dir):
    plan = spark.createDataFrame(
        [(1, "w1", " N ", "01"), (2, "w1", "N", "01"), (3, "w1", "S", "02"), (4, "w2", "N", " "), (5, "w2", "X", "y"),
         (6, "w3", "..", "x"), (7, "w4", None, "x"), (8, "w5", "a/b", "x")],
        "row_pos long, workbook string, level1 string, level2 string",
    )
    assert rows(L.invalid_rows(plan), "row_pos") == [(4,), (6,), (7,), (8,)]
    paths = L.layout_paths(plan)
    assert rows(paths, "workbook", "path", "n_rows") == [("w1", "N/01", 2), ("w1", "S/02", 1)]
    assert rows(L.rejected_workbooks(plan), "workbook", "n_invalid") == [("w2", 1), ("w3", 1), ("w4", 1), ("w5", 1)]
    summary = L.layout_summary(plan).collect()[0].asDict()
    assert summary == {
        "workbooks": 5, "rejected_workbooks": 4, "rows": 8, "invalid_rows": 4, "laid_out_rows": 3, "paths": 2,
    }
    L.write_layout(paths, scratch_dir)
    L.write_layout(paths, scratch_dir)
    assert spark.read.parquet(scratch_dir).count() == 2
    # Another batch of workbooks replaces only the folders it writes.
    later = spark.createDataFrame([(9, "w6", "E", "03")], "row_pos long, workbook string, level1 string, level2 string")
    L.write_layout(L.layout_paths(later), scratch_dir)
    assert rows(spark.read.parquet(scratch_dir), "workbook", "path") == [("w1", "N/01"), ("w1", "S/02"), ("w6", "E/03")]
    # A workbook that shares a folder with another leaves that one's rows alone.
    shared = spark.createDataFrame([(1, "w7", "N", "01")], "row_pos long, workbook string, level1 string, level2 string")
    for _ in range(2):
        L.write_layout(L.layout_paths(shared), scratch_dir)
    assert rows(spark.read.parquet(scratch_dir).where("path = 'N/01'"), "workbook") == [("w1",), ("w7",)]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"


def test_layout_creates_new_folders_in_its_tasks(spark, scratch_dir):
    import os

    # Made-up names with every ASCII character that a folder name may have, a missing and an empty workbook.
    signs = "".join(chr(c) for c in range(1, 127) if chr(c) not in "/\\")
    plan = [(f"N{signs}é", "01", "w1", "p", 2), ("N", "02", "w=1", "q", 1), ("N", "02", None, "r", 1), ("N", "02", "", "s", 3)]
    paths = spark.createDataFrame(plan, "level1 string, level2 string, workbook string, path string, n_rows long")

    def folders(root):
        return {os.path.relpath(base, root): os.stat(f"{base}/{f}").st_mtime_ns for base, _, files in os.walk(root) for f in files if f.endswith(".parquet")}

    def stored(root):
        return rows(spark.read.parquet(root), "level1", "level2", "workbook", "path", "n_rows")

    moved, created = f"{scratch_dir}/moved", f"{scratch_dir}/created"
    L.write_layout(paths, moved)
    L.write_layout(paths, f"file:{created}")
    before = folders(created)
    assert before.keys() == folders(moved).keys() and len(before) == 3
    assert stored(created) == stored(moved)
    # Every folder was made by a task; none was left for Spark to move into place.
    assert {f for _, _, files in os.walk(created) for f in files if f.endswith(".parquet")} == {"part-0.parquet"}
    L.write_layout(paths, f"file://{created}")
    assert folders(created) == before
    # Only a folder whose rows differ is replaced, whoever wrote it.
    changed = paths.where("path = 'q'").withColumn("n_rows", F.lit(7).cast("long"))
    for root in (moved, created):
        L.write_layout(changed, f"file:{root}")
        assert [r[-1] for r in stored(root) if r[-2] == "q"] == [7]
        assert len(stored(root)) == 4
    assert len(set(folders(created).items()) - set(before.items())) == 1


def test_decode_pages_statuses(spark):
    # Made-up file contents, including bytes that are not UTF-8.
    files = spark.createDataFrame(
        [("/i/a.pdf", b"one\x0ctwo\x0cthree"), ("/i/b.pdf", b"\xff\xfe"), ("/i/c.PDF", b""), ("/i/d.txt", b"x")],
        "path string, content binary",
    )
    got = rows(I.decode_pages(I.pdf_files(files)), "path", "page_no", "text", "status")
    assert got == [
        ("/i/a.pdf", 1, "one", "ok"), ("/i/a.pdf", 2, "two", "ok"), ("/i/a.pdf", 3, "three", "ok"),
        ("/i/b.pdf", None, None, "error"), ("/i/c.PDF", None, None, "empty"),
    ]


def test_quarantine_lists_the_files_the_decoder_fails(spark):
    # Made-up file contents, including bytes that are not UTF-8.
    files = spark.createDataFrame(
        [("/i/a.pdf", b"one\x0ctwo"), ("/i/b.pdf", b"\xff\xfe"), ("/i/c.PDF", b""), ("/i/d.pdf", b"\x0c")],
        "path string, content binary",
    )
    failed = rows(I.decode_pages(files).where("status <> 'ok'"), "path", "status")
    assert rows(I.quarantine(files), "path", "status") == failed == [("/i/b.pdf", "error"), ("/i/c.PDF", "empty")]


def test_python_decoder_agrees_with_jvm_decoder(spark):
    files = spark.createDataFrame([("/i/a.pdf", b"one\x0ctwo"), ("/i/b.pdf", b"\xff"), ("/i/c.pdf", b"")], "path string, content binary")
    jvm = rows(I.decode_pages(files), "path", "page_no", "text", "status")
    py = rows(I.decode_with(files, lambda b: b.decode("utf-8").split("\f")), "path", "page_no", "text", "status")
    assert jvm == py


def test_ingest_resumes_without_repeating(spark, scratch_dir):
    files = spark.createDataFrame(
        [("/i/a.pdf", b"x\x0cy"), ("/i/b.pdf", b"")], "path string, content binary"
    ).withColumn("modification_time", F.lit("2024-01-01 00:00:00").cast("timestamp"))
    I.ingest(files.where("path = '/i/a.pdf'"), scratch_dir)
    table = I.ingest(files, scratch_dir)
    assert rows(table, "path", "page_no", "status") == [("/i/a.pdf", 1, "ok"), ("/i/a.pdf", 2, "ok"), ("/i/b.pdf", None, "empty")]


# ---------------------------------------------------------------- assets


def test_compaction_levels(spark):
    img = b"\x89" * 10
    assets = spark.createDataFrame(
        [(1, "d/1234.pdf", "image", True, img), (2, "d/1234.pdf", "image", True, img), (3, "d/1234.pdf", "image", False, img),
         (4, "d/1234.pdf", "link", True, None), (5, "d/1234.pdf", "form", True, None), (6, "d/1234.pdf", "form", True, None),
         (7, "d/ab.pdf", "image", True, img)],
        "asset_id long, path string, kind string, referenced boolean, payload binary",
    )

    def canon(level):
        return {r.canonical_id for r in X.compact(assets, level).where("kind = 'image'").collect()}

    assert len(canon("none")) == 3 and len(canon("light")) == 2 and canon("full") == {1}
    forms = rows(X.compact(assets, "light").where("kind = 'form'"), "asset_id", "canonical_id")
    assert forms == [(5, 5), (6, 5)]


def test_recompress_gate_and_keep_if_smaller(spark):
    assets = spark.createDataFrame(
        [(1, "d/1234.pdf", "image", b"a" * 65535), (2, "d/1234.pdf", "image", b"a" * 65536), (3, "d/1234.pdf", "font", b"a" * 70000)],
        "asset_id long, path string, kind string, payload binary",
    )
    tried = rows(X.recompress(assets), "asset_id", "status")
    assert tried == [(1, "skipped"), (2, "replaced"), (3, "skipped")]

    def same(b):
        return b

    def fails(b):
        raise RuntimeError("codec failed")

    assert rows(X.recompress(assets, same), "asset_id", "status")[1] == (2, "kept")
    out = X.recompress(assets, fails).where("asset_id = 2").first()
    assert out.status == "error" and out.new_length == 65536 and bytes(out.payload) == b"a" * 65536


def test_compaction_keeps_referenced_objects_of_every_kind_at_light_level(spark):
    # Made-up objects; the last two are not referenced.
    kinds = ["image", "image", "form", "form", "link", "link", "annotation", "widget", "metadata"]
    assets = [(i, "/d/0001 a.pdf", kind, True, b"same") for i, kind in enumerate(kinds)]
    assets += [(20, "/d/0001 b.pdf", "form", None, b"same"), (21, "/d/0001 b.pdf", "form", False, b"same")]
    table = spark.createDataFrame(assets, "asset_id long, path string, kind string, referenced boolean, payload binary")
    assert rows(X.compact(table, "light"), "asset_id", "canonical_id") == [
        (0, 0), (1, 1), (2, 2), (3, 2), (4, 4), (5, 4), (6, 6), (7, 7), (8, 8),
    ]
    assert rows(X.compact(table, "full"), "asset_id", "canonical_id") == [(0, 0), (1, 0), (2, 2), (3, 2)]


def test_merge_by_a_slice_refuses_groups_that_share_a_name(spark, scratch_dir):
    from folio.operators import assemble as A
    from folio.plans.assemble import run_merge
    from folio.sinks.reports import read_run_report

    paths = ["/d/a.b p1000.pdf", "/d/a.b p101.pdf", "/d/a b p5.pdf", "/d/xyz 7.pdf", "/d/xyz p.pdf", "/d/x.pdf"]
    pages = spark.createDataFrame([(p, n, "t") for p in paths for n in (2, 1)], "path string, page_no int, text string")
    run_merge(pages, scratch_dir, part=A.NameSlice(1, 3), order_by=A.last_number())
    merged = rows(spark.read.parquet(scratch_dir), "out_path", "out_page_no", "path", "page_no")
    assert merged == [
        ("/d/xyz.pdf", 1, "/d/xyz p.pdf", 1), ("/d/xyz.pdf", 2, "/d/xyz p.pdf", 2),
        ("/d/xyz.pdf", 3, "/d/xyz 7.pdf", 1), ("/d/xyz.pdf", 4, "/d/xyz 7.pdf", 2),
    ]
    report = read_run_report(spark, scratch_dir, "groups").collect()
    assert sorted((r.feature or "", r.n_documents, r.status) for r in report) == [
        ("", 1, "skipped"), ("a b", 1, "collision"), ("a.b", 2, "collision"), ("xyz", 2, "ok"),
    ]


def test_jobs_store_their_reports(spark, scratch_dir):
    from conftest import table_dir

    from folio.plans import assemble, assets, catalog, layout, reconcile, search
    from folio.sinks.reports import read_run_report

    root = table_dir("sf0.001")
    jobs = [
        (search.term_search_print_batches, "summary", search.search_summary),
        (catalog.rename_catalog_by_lookup, "summary", catalog.rename_summary),
        (assemble.merge_documents_by_feature, "groups", assemble.merge_summary),
        (layout.folder_plan_layout, "summary", layout.folder_layout_summary),
        (reconcile.sheet_reconciliation, "surplus", reconcile.count_duplicate_keys),
    ]
    for i, (job, name, same) in enumerate(jobs):
        job(spark, root, out_dir=f"{scratch_dir}/{i}")
        found = read_run_report(spark, f"{scratch_dir}/{i}", name)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, same(spark, root).select(*found.columns).collect()))
    split = assemble.split_documents_by_page(spark, root, f"{scratch_dir}/split")
    pages = read_run_report(spark, f"{scratch_dir}/split", "pages").collect()
    assert {r.total_pages for r in pages} == {sum(r.n_pages for r in pages)} == {split.count()}
    assets.merge_asset_shrink(spark, root, f"{scratch_dir}/shrink")
    tried = spark.read.parquet(f"{scratch_dir}/shrink/recompressed")
    assert sum(r.n_tried for r in read_run_report(spark, f"{scratch_dir}/shrink", "replacements").collect()) == tried.count()


def test_an_inbox_without_documents_gives_an_empty_table(spark, scratch_dir):
    files = spark.createDataFrame(
        [("/i/a.txt", b"x", None)], "path string, content binary, modification_time timestamp"
    )
    assert I.ingest(files, f"{scratch_dir}/pages").count() == 0
    assert I.ingest(files, f"{scratch_dir}/pages").count() == 0
