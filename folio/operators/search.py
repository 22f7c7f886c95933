"""Term search over a page table: hits, postings, warnings, summaries and print batches.

Pages are ``(path, page_no, text)``; a page stored twice counts once. Terms are
``(term_pos, piece_no, term)`` as produced by :mod:`folio.sources.terms`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.text import normalize_search_text
from folio.operators.matching import term_hits
from folio.operators.numbering import number_by_int_within_groups, number_rows, number_within_groups
from folio.operators.pages import distinct_pages

BATCH_SIZE = 20


def dictionary(terms: DataFrame, mode: str = "digits", collisions: str = "all") -> DataFrame:
    """``(needle, term)``: each loaded spelling with its search form; empty forms are dropped.

    ``collisions='all'`` credits every spelling whose form matches. ``'last'`` keeps, for each
    form, only the spelling loaded last (by ``term_pos`` then ``piece_no``), so earlier spellings
    of the same form get no hits.
    """
    d = terms.select("term_pos", "piece_no", "term", normalize_search_text("term", mode).alias("needle")).where(
        F.col("needle") != ""
    )
    if collisions == "all":
        return d.select("needle", "term").distinct()
    if collisions == "last":
        return d.groupBy("needle").agg(F.max_by("term", F.struct("term_pos", "piece_no")).alias("term"))
    raise ValueError(f"unknown collision rule {collisions!r}")


def match_terms(
    pages: DataFrame,
    terms: DataFrame,
    mode: str = "digits",
    method: str = "auto",
    collisions: str = "all",
) -> DataFrame:
    """``(term, path, page_no)``: one row per distinct hit of a loaded spelling.

    A term hits a page when its non-empty search form occurs in the page's search form;
    overlaps count and matches never cross pages.
    """
    return term_hits(pages, dictionary(terms, mode, collisions), mode, method).distinct()


def union_hit_pages(hits: DataFrame) -> DataFrame:
    """``(path, page_no)`` hit by at least one term."""
    return hits.select("path", "page_no").distinct()


def term_postings(hits: DataFrame) -> DataFrame:
    """``(term, path, pages, n_pages)``: sorted distinct hit pages per term and document."""
    return hits.groupBy("term", "path").agg(
        F.sort_array(F.collect_set("page_no")).alias("pages"), F.count_distinct("page_no").alias("n_pages")
    )


def terms_in_many_documents(hits: DataFrame) -> DataFrame:
    """``(term, path, n_documents, pages)`` for terms hitting at least two documents."""
    postings = term_postings(hits)
    spread_terms = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n_documents")).where("n_documents > 1")
    return postings.join(spread_terms, "term").select(
        "term", "path", "n_documents", F.array_join(F.col("pages").cast("array<string>"), ", ").alias("pages")
    )


def batch_pages(hit_pages: DataFrame, size: int = BATCH_SIZE, document: Sequence[str] = ("path",)) -> DataFrame:
    """``(*document, batch_no, page_no)``: each document's hit pages cut into runs of ``size``.

    Positions inside a document come from :func:`number_by_int_within_groups` over the distinct
    page numbers, so a document holding most of the hits is still numbered by many tasks.
    """
    distinct = hit_pages.select(*document, "page_no").distinct()
    ranked = number_by_int_within_groups(distinct, document, "page_no", "pos")
    return ranked.select(*document, (F.floor((F.col("pos") - 1) / size) + 1).cast("long").alias("batch_no"), "page_no")


def batch_ranges(hit_pages: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """``(path, batch_no, first_page, last_page, n_pages)`` per print batch."""
    return (
        batch_pages(hit_pages, size)
        .groupBy("path", "batch_no")
        .agg(
            F.min("page_no").alias("first_page"),
            F.max("page_no").alias("last_page"),
            F.count(F.lit(1)).alias("n_pages"),
        )
    )


def print_batches(hit_pages: DataFrame, size: int = BATCH_SIZE, request: Sequence[str] = ()) -> DataFrame:
    """``(*request, batch_id, path, batch_no, n_pages, pages)``: numbered print batches.

    ``batch_id`` runs 1..N over all documents in path order (binary), then ``batch_no``;
    ``pages`` lists the batch's pages ascending, joined by ``', '``. A batch holds at most
    ``size`` pages, so collecting them is bounded. With columns ``request`` the hits belong to
    several searches, each batched and numbered for itself.
    """
    batches = (
        batch_pages(hit_pages, size, [*request, "path"])
        .groupBy(*request, "path", "batch_no")
        .agg(F.count(F.lit(1)).alias("n_pages"), F.sort_array(F.collect_list("page_no")).alias("page_list"))
    )
    order = ["path", "batch_no"]
    numbered = number_within_groups(batches, request, order, "batch_id") if request else number_rows(batches, order, "batch_id")
    return numbered.select(
        *request,
        "batch_id",
        "path",
        "batch_no",
        "n_pages",
        F.array_join(F.col("page_list").cast("array<string>"), ", ").alias("pages"),
    )


# Up to this many hit pages are broadcast to the page scan (a path and a number each).
BROADCAST_MAX_HIT_PAGES = 200_000


def hit_documents(
    pages: DataFrame, hit_pages: DataFrame, size: int = BATCH_SIZE, broadcast_max: int = BROADCAST_MAX_HIT_PAGES
) -> DataFrame:
    """``(batch_id, out_page_no, path, page_no, text)``: each print batch as a document of its hit pages, in order.

    Batches are numbered as in :func:`print_batches`. Only the narrow keys are numbered; the text
    joins them once, on the page. ``hit_pages`` are counted first: up to ``broadcast_max`` they are
    broadcast, so that only the text of hit pages is shuffled.
    """
    batched = batch_pages(hit_pages, size)
    ids = number_rows(batched.select("path", "batch_no").distinct(), ["path", "batch_no"], "batch_id")
    inside = Window.partitionBy("path", "batch_no").orderBy("page_no")  # at most `size` rows
    placed = batched.withColumn("out_page_no", F.row_number().over(inside)).join(ids, ["path", "batch_no"])
    texts = pages.select("path", "page_no", "text")
    if hit_pages.count() <= broadcast_max:
        texts = texts.join(F.broadcast(hit_pages.select("path", "page_no")), ["path", "page_no"], "left_semi")
    return distinct_pages(texts).join(placed, ["path", "page_no"]).select("batch_id", "out_page_no", "path", "page_no", "text")


def search_summary(terms: DataFrame, pages: DataFrame, hits: DataFrame) -> DataFrame:
    """One row: terms loaded, documents scanned, hit pages and the two run flags.

    The counts come from one tagged union and one aggregate, so zeros appear.
    """
    parts = [
        terms.select(F.lit("terms").alias("k"), F.lit(None).cast("string").alias("v")),
        pages.select("path").distinct().select(F.lit("docs").alias("k"), F.col("path").alias("v")),
        union_hit_pages(hits).select(F.lit("hit_pages").alias("k"), F.lit(None).cast("string").alias("v")),
        hits.groupBy("term")
        .agg(F.count_distinct("path").alias("n"))
        .where("n > 1")
        .select(F.lit("multi").alias("k"), F.col("term").alias("v")),
    ]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    counts = tagged.agg(
        F.count_if(F.col("k") == "terms").alias("terms_loaded"),
        F.count_if(F.col("k") == "docs").alias("documents_scanned"),
        F.count_if(F.col("k") == "hit_pages").alias("hit_pages"),
        F.count_if(F.col("k") == "multi").alias("multi_terms"),
    )
    return counts.select(
        "terms_loaded",
        "documents_scanned",
        "hit_pages",
        (F.col("hit_pages") > 0).alias("any_match"),
        (F.col("multi_terms") > 0).alias("any_multi_document_term"),
    )


def term_hit_counts(terms: DataFrame, hits: DataFrame) -> DataFrame:
    """``(term, n_loaded, n_documents, n_pages)`` for every distinct loaded term, zeros included."""
    loaded = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_loaded"))
    hit = hits.groupBy("term").agg(
        F.count_distinct("path").alias("n_documents"), F.count_distinct("path", "page_no").alias("n_pages")
    )
    return loaded.join(hit, "term", "left").select(
        "term",
        "n_loaded",
        F.coalesce("n_documents", F.lit(0)).alias("n_documents"),
        F.coalesce("n_pages", F.lit(0)).alias("n_pages"),
    )


# A registration number written with dots: 2, 3 and 3 ASCII digits, no ASCII digit around it.
DOTTED_NUMBER = r"(?<![0-9])[0-9]{2}\.[0-9]{3}\.[0-9]{3}(?![0-9])"
# Up to this many distinct dotted numbers are broadcast to the page scan (8-byte strings, so at
# most a few tens of MB); beyond it the numbers and page windows meet in a shuffle join.
BROADCAST_MAX_NUMBERS = 2_000_000


def page_number_windows(pages: DataFrame) -> DataFrame:
    """``(path, page_no, reg_number)``: the distinct 8-digit windows of each page's digit form.

    A term of eight ASCII digits occurs in a page's digit form only inside a run of eight or
    more ASCII digits, so the windows of those runs are every 8-digit string the page holds.
    They are deduplicated inside the page row (``array_distinct``), never by a shuffle.
    """
    runs = F.regexp_extract_all(normalize_search_text("text", "digits"), F.lit("[0-9]{8,}"), 0)
    windows = F.array_distinct(
        F.flatten(
            F.transform(
                runs, lambda run: F.transform(F.sequence(F.lit(1), F.char_length(run) - 7), lambda i: F.substring(run, i, 8))
            )
        )
    )
    return pages.where(F.col("text").isNotNull()).select("path", "page_no", F.explode(windows).alias("reg_number"))


def registration_cross_references(pages: DataFrame, broadcast_max: int = BROADCAST_MAX_NUMBERS) -> DataFrame:
    """``(reg_number, n_documents, n_pages)`` for dotted numbers mentioned in several documents.

    Every dotted number found anywhere becomes an 8-digit term, matched in digit mode as an
    equi-join of the numbers with the 8-digit windows of every page (see
    :func:`page_number_windows`). The distinct numbers are counted first: up to ``broadcast_max``
    they are broadcast, so the windows stay where the pages are and only matches are shuffled;
    beyond it the join is a shuffle join. Copies of a page count once (distinct counts).
    """
    numbers = (
        pages.where(F.col("text").isNotNull())
        .select(F.explode(F.regexp_extract_all("text", F.lit(DOTTED_NUMBER), 0)).alias("m"))
        .select(F.regexp_replace("m", r"\.", "").alias("reg_number"))
        .distinct()
    )
    windows = page_number_windows(pages)
    if numbers.count() <= broadcast_max:
        hits = windows.join(F.broadcast(numbers), "reg_number")
    else:
        hits = windows.join(numbers, "reg_number")
    return (
        hits.groupBy("reg_number")
        .agg(F.count_distinct("path").alias("n_documents"), F.count_distinct("path", "page_no").alias("n_pages"))
        .where("n_documents >= 2")
    )
