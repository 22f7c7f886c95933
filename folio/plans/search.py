"""Term-search jobs over a data folder holding ``doc_pages`` and ``search_terms``.

Each public function takes ``(spark, root)`` - a session and the folder of Parquet tables - and
returns a DataFrame. :func:`run_term_search` is the complete job: it loads the term list, fails
before scanning when no term remains, matches every page in digit mode and returns the numbered
print batches together with the multi-document warnings and the run summary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from folio.functions.text import normalize_search_text as search_form
from folio.operators import search as S
from folio.operators.assemble import write_documents
from folio.operators.misreads import misread_hits
from folio.operators.pages import distinct_pages
from folio.session import checkpoint_dir, scratch_dir
from folio.sinks.reports import write_run_reports
from folio.sources.tables import read_table
from folio.sources.terms import require_terms, terms_from_lines


def load_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "doc_pages").select("path", "page_no", "text")


def load_terms(spark: SparkSession, root: str) -> DataFrame:
    """Term table from the raw term lines; an empty result is an error."""
    return require_terms(terms_from_lines(read_table(spark, root, "search_terms")))


def normalize_search_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct page with its lower-cased and digit search forms."""
    pages = load_pages(spark, root)
    return (
        distinct_pages(pages)
        .select(
            "path",
            "page_no",
            search_form("text", "lower").alias("text_lower"),
            search_form("text", "digits").alias("text_digits"),
        )
    )


def digit_hits(spark: SparkSession, root: str, collisions: str = "all") -> DataFrame:
    return S.match_terms(load_pages(spark, root), load_terms(spark, root), "digits", collisions=collisions)


def match_terms(spark: SparkSession, root: str) -> DataFrame:
    """Every (term, page) hit in digit mode, every spelling credited."""
    return digit_hits(spark, root)


def match_terms_case_insensitive(spark: SparkSession, root: str) -> DataFrame:
    """Every (term, page) hit with letter case ignored."""
    return S.match_terms(load_pages(spark, root), load_terms(spark, root), "lower")


def term_collision_last(spark: SparkSession, root: str) -> DataFrame:
    """Digit-mode hits where only the last loaded spelling of each search form is credited."""
    return digit_hits(spark, root, collisions="last")


def union_hit_pages(spark: SparkSession, root: str) -> DataFrame:
    return S.union_hit_pages(digit_hits(spark, root))


def term_postings(spark: SparkSession, root: str) -> DataFrame:
    return S.term_postings(digit_hits(spark, root))


def _hits_once(hits: DataFrame) -> DataFrame:
    """Checkpoint narrow hit rows that feed two branches of one plan.

    After optimisation the branches end in different exchanges, so Spark cannot reuse the
    matching subtree and would scan every page twice; the checkpoint scans them once.
    """
    checkpoint_dir(hits.sparkSession)
    return hits.checkpoint(eager=True)


def terms_in_many_documents(spark: SparkSession, root: str) -> DataFrame:
    return S.terms_in_many_documents(_hits_once(digit_hits(spark, root)))


def search_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.search_summary(load_terms(spark, root), load_pages(spark, root), _hits_once(digit_hits(spark, root)))


def batch_pages(spark: SparkSession, root: str) -> DataFrame:
    return S.batch_ranges(_hits_once(S.union_hit_pages(digit_hits(spark, root))))


def term_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    return S.term_hit_counts(load_terms(spark, root), digit_hits(spark, root))


def registration_cross_references(spark: SparkSession, root: str) -> DataFrame:
    return S.registration_cross_references(load_pages(spark, root))


@dataclass
class TermSearchReport:
    """Results of one search run; all are lazy DataFrames except where noted."""

    batches: DataFrame
    multi_document_terms: DataFrame
    summary: DataFrame


def run_term_search(
    pages: DataFrame,
    terms: DataFrame,
    mode: str = "digits",
    collisions: str = "all",
    batch_size: int = S.BATCH_SIZE,
    out_dir: str | None = None,
) -> TermSearchReport:
    """The whole search: fail on an empty term list, match, batch, warn and summarise.

    Hits (narrow ``term, path, page_no`` rows) are checkpointed once to the shared checkpoint
    folder, so batches, warnings and summary all read the same matched rows instead of scanning
    the pages three times. With ``out_dir`` the warnings and the summary are written there as
    the reports ``multi_document_terms`` and ``summary``.
    """
    require_terms(terms)
    hits = _hits_once(S.match_terms(pages, terms, mode, collisions=collisions))
    report = TermSearchReport(
        batches=S.print_batches(S.union_hit_pages(hits), batch_size),
        multi_document_terms=S.terms_in_many_documents(hits),
        summary=S.search_summary(terms, pages, hits),
    )
    if out_dir:
        write_run_reports({"multi_document_terms": report.multi_document_terms, "summary": report.summary}, out_dir)
    return report


def print_hit_documents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """``(batch_id, out_page_no, path, page_no, text)``: the documents to print, one for each batch of 20 hit pages.

    They are written to ``out_dir``, pages in order, replacing earlier output.
    """
    out = out_dir or scratch_dir(spark, "hit-documents")
    hit_pages = _hits_once(S.union_hit_pages(digit_hits(spark, root)))
    write_documents(S.hit_documents(load_pages(spark, root), hit_pages), out, "batch_id", "out_page_no")
    return spark.read.parquet(out).select("batch_id", "out_page_no", "path", "page_no", "text")


def term_search_print_batches(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Numbered print batches of 20 hit pages, digit mode, over the whole page table.

    Terms found in several documents and the run's summary are reported under ``out_dir``.
    The term list is checked for emptiness once, inside :func:`run_term_search`.
    """
    terms = terms_from_lines(read_table(spark, root, "search_terms"))
    out = out_dir or scratch_dir(spark, "term-search")
    return run_term_search(load_pages(spark, root), terms, out_dir=out).batches


def misread_term_hits(spark: SparkSession, root: str) -> DataFrame:
    """``(term, path, page_no, found)``: pages that a search misses because one character of the term was misread."""
    return misread_hits(load_pages(spark, root), S.dictionary(load_terms(spark, root)))
