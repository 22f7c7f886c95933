"""Jobs on small made-up tables, with results worked out by hand."""

from __future__ import annotations

from folio.operators import assemble as A
from folio.operators import assets as X
from folio.operators import catalog as C
from folio.operators import reconcile as R
from folio.operators import search as S
from folio.plans import inbox
from folio.sources.terms import terms_from_list


def found(df, *cols):
    """The chosen columns of every row, sorted."""
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_review_order_ignores_case_and_breaks_ties_by_path(spark):
    files = spark.createDataFrame([(f"/in/{n}",) for n in ("b.pdf", "a.PDF", "c.txt", "B.pdf", "A.pdf")], "path string")
    assert found(C.order_catalog(files), "position", "path", "total") == [
        (1, "/in/A.pdf", 4), (2, "/in/a.PDF", 4), (3, "/in/B.pdf", 4), (4, "/in/b.pdf", 4),
    ]


def test_differences_by_column_and_their_samples(spark):
    schema = "row_pos long, id string, name string, qty string, note string"
    only_a = [(10 + i, key, "x", "1", "") for i, key in enumerate(["9", "10", "4", "30", "2", "11", "100"])]
    a = spark.createDataFrame([(1, "k2", "Ana", "5", "n"), (2, "k1", "Bo", "6", "n"), (3, "k3", "Cy", None, "n"), *only_a], schema)
    b = spark.createDataFrame(
        [(1, "k1", "Bob", "7", "n"), (2, "k2", "Anna", "5", "n"), (3, "k3", "Cy", "", "n"), (4, "z", "x", "1", "")], schema
    )
    cmp = R.compare(a, b, "id")
    assert found(R.diff_counts_by_column(cmp), "column_name", "keys_compared", "differing") == [
        ("name", 3, 2), ("note", 3, 0), ("qty", 3, 1),
    ]
    samples = R.diff_samples(
        R.keys_only_in(cmp.first_a, cmp.first_b, "A", "B", ranked=False),
        R.keys_only_in(cmp.first_b, cmp.first_a, "B", "A", ranked=False),
        R.diff_cells(cmp),
    )
    assert found(samples, "report", "rank", "id_estab") == [
        # By column, then by the row in the first sheet.
        ("diffs", 1, "k2"), ("diffs", 2, "k1"), ("diffs", 3, "k1"),
        # The first five of seven keys, in text order.
        ("only_a", 1, "10"), ("only_a", 2, "100"), ("only_a", 3, "11"), ("only_a", 4, "2"), ("only_a", 5, "30"),
        ("only_b", 1, "z"),
    ]


def test_hit_pages_become_documents_of_a_bounded_size(spark):
    pages = [("a.pdf", 1, "one"), ("a.pdf", 2, "two"), ("a.pdf", 4, "four"), ("a.pdf", 9, "no hit"), ("b.pdf", 1, None)]
    table = spark.createDataFrame([*pages, pages[0]], "path string, page_no int, text string")
    hits = spark.createDataFrame([("a.pdf", 4), ("a.pdf", 1), ("b.pdf", 1), ("a.pdf", 2)], "path string, page_no int")
    for broadcast_max in (0, 1000):
        documents = S.hit_documents(table, hits, size=2, broadcast_max=broadcast_max)
        assert found(documents, "batch_id", "out_page_no", "path", "page_no", "text") == [
            (1, 1, "a.pdf", 1, "one"), (1, 2, "a.pdf", 2, "two"), (2, 1, "a.pdf", 4, "four"), (3, 1, "b.pdf", 1, None),
        ]


def test_hit_counts_show_terms_without_hits_and_repeated_terms(spark):
    terms = terms_from_list(spark, ["alpha, zz", "alpha"])
    hits = spark.createDataFrame(
        [("alpha", "a.pdf", 1), ("alpha", "a.pdf", 2), ("alpha", "b.pdf", 1)], "term string, path string, page_no int"
    )
    assert found(S.term_hit_counts(terms, hits), "term", "n_loaded", "n_documents", "n_pages") == [
        ("alpha", 2, 2, 3), ("zz", 1, 0, 0),
    ]


def test_merge_plan_counts_pages_once_and_flags_shared_names(spark):
    pages = [("/d/a.b 1.pdf", 1), ("/d/a.b 1.pdf", 1), ("/d/a.b 1.pdf", 2), ("/d/a.b 2.pdf", 1), ("/d/a b 3.pdf", 1), ("/e/a.b.pdf", 1)]
    table = spark.createDataFrame([(*p, "t") for p in pages], "path string, page_no int, text string")
    plan = A.plan_merge(table, A.NameSlice(1, 3))
    assert found(plan, "dir", "feature", "out_path", "n_members", "n_pages", "collision") == [
        ("/d", "a b", "/d/a_b.pdf", 1, 1, True), ("/d", "a.b", "/d/a_b.pdf", 2, 3, True), ("/e", "a.b", "/e/a_b.pdf", 1, 1, False),
    ]


def test_kinds_of_objects_that_a_scrub_keeps(spark):
    kinds = ["image", "link", "Link", "metadata", "widget"]
    assets = spark.createDataFrame(list(enumerate(kinds)), "asset_id long, kind string")
    assert found(X.scrub_flags(assets), "asset_id", "kept_light", "kept_full") == [
        (0, True, True), (1, False, False), (2, True, True), (3, True, False), (4, False, False),
    ]


def _store(spark, folder, table, files):
    """Store made-up files as the table that a job reads."""
    rows = [(path, content, len(content)) for path, content in files]
    df = spark.createDataFrame(rows, "path string, content binary, length long")
    df.selectExpr("*", "timestamp'2024-01-01' AS modification_time").write.parquet(f"{folder}/{table}.parquet")


def test_an_unreadable_member_fails_its_group_alone(spark, scratch_dir):
    files = [("/c/1234 a.pdf", b"x"), ("/c/1234 b.pdf", b""), ("/c/5678 a.pdf", b"x"), ("/c/5678 b.txt", b""), ("/c/12.pdf", b"")]
    _store(spark, scratch_dir, "case_files", files)
    summary = inbox.merge_summary_failed_groups(spark, scratch_dir)
    assert found(summary, "dir", "feature", "n_documents", "n_failed", "status") == [
        ("/c", "1234", 2, 1, "failed"), ("/c", "5678", 1, 0, "ok"),
    ]


def test_split_summary_counts_unreadable_files_as_no_pages(spark, scratch_dir):
    _store(spark, scratch_dir, "inbox_files", [("/i/a.pdf", b"x\x0cy"), ("/i/b.pdf", b""), ("/i/c.pdf", b"\xff"), ("/i/d.txt", b"x")])
    assert found(inbox.split_summary(spark, scratch_dir), "path", "status", "n_pages", "total_pages") == [
        ("/i/a.pdf", "ok", 2, 2), ("/i/b.pdf", "empty", 0, 2), ("/i/c.pdf", "error", 0, 2),
    ]


def test_inbox_merge_leaves_out_failed_groups_and_deeper_folders(spark, scratch_dir):
    files = [
        ("/in/b/1234 b.pdf", b"z"), ("/in/b/1234 a.pdf", b"x\x0cy"), ("/in/b/sub/1234 c.pdf", b"deeper"),
        ("/in/b/5678 a.pdf", b"q"), ("/in/b/5678 b.pdf", b""),
    ]
    _store(spark, scratch_dir, "inbox_files", files)
    merged = inbox.inbox_merge_by_feature(spark, scratch_dir, inbox_root="/in")
    assert found(merged, "out_path", "out_page_no", "path", "page_no") == [
        ("/in/b/1234.pdf", 1, "/in/b/1234 a.pdf", 1), ("/in/b/1234.pdf", 2, "/in/b/1234 a.pdf", 2),
        ("/in/b/1234.pdf", 3, "/in/b/1234 b.pdf", 1),
    ]
