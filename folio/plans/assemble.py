"""Split, merge and name-feature jobs over a data folder holding ``doc_pages``.

Each public function takes ``(spark, root)`` and returns a DataFrame. :func:`run_merge` and
:func:`run_split` are the complete jobs: they plan, write the output documents (replacing
earlier output) and report per group or per document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.text import filter_chars as reduce_chars
from folio.functions.text import sanitize_name as safe_name
from folio.operators import assemble as A
from folio.operators import search as S
from folio.operators.name_slices import score_slices
from folio.session import scratch_dir
from folio.sinks.reports import write_run_reports
from folio.sources.tables import read_table
from folio.sources.terms import require_terms, terms_from_lines

FEATURE_WIDTH = 4


def load_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "doc_pages").select("path", "page_no", "text")


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return A.documents(load_pages(spark, root))


def filter_chars(spark: SparkSession, root: str) -> DataFrame:
    """Each document stem reduced to its digits, its letters, and its letters and numbers."""
    d = _documents(spark, root)
    return d.select(
        "path",
        "stem",
        reduce_chars("stem", "digits").alias("digits"),
        reduce_chars("stem", "letters").alias("letters"),
        reduce_chars("stem", "alnum").alias("alnum"),
    )


def extract_feature(spark: SparkSession, root: str, p1: int = 1, p2: int = 4, emit: str = "letters") -> DataFrame:
    """Slice ``p1..p2`` of each stem, reduced to ``emit`` with the raw slice as fallback."""
    d = _documents(spark, root)
    slice_, feature = A.feature_slice("stem", p1, p2, emit)
    return d.select("path", "stem", slice_.alias("slice"), feature.alias("feature"))


def sanitize_name(spark: SparkSession, root: str) -> DataFrame:
    """Each stem as a safe output file name."""
    d = _documents(spark, root)
    return d.select("path", "stem", safe_name("stem").alias("safe_name"))


def _groups(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    pages = load_pages(spark, root)
    return pages, A.merge_groups(A.documents(pages), FEATURE_WIDTH)


def plan_merge_groups(spark: SparkSession, root: str) -> DataFrame:
    """Merge groups per folder with output name, sizes and collision flag."""
    return A.plan_merge(load_pages(spark, root), FEATURE_WIDTH)


def merge_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per folder: skipped documents, and each planned group's size and status."""
    _, groups = _groups(spark, root)
    return A.merge_summary(groups)


@dataclass
class MergeRun:
    groups: DataFrame
    summary: DataFrame
    pages: DataFrame
    out_dir: str | None


def run_merge(
    pages: DataFrame,
    out_dir: str | None,
    failed_paths: DataFrame | None = None,
    part: int | A.NameSlice = FEATURE_WIDTH,
    order_by: Column | None = None,
) -> MergeRun:
    """The whole merge of a page table by ``part`` of the documents' names, members ordered by ``order_by``.

    Documents without a feature are skipped; groups whose output name is shared by another
    feature are refused; groups with a member in ``failed_paths`` fail alone. The pages of the
    remaining groups are renumbered and, when ``out_dir`` is given, written there in order, with
    the report ``groups``: skipped documents, and the size and status of each planned group.
    """
    docs = pages.select("path")
    if failed_paths is not None:
        docs = docs.unionByName(failed_paths.select("path"))
    groups = A.merge_groups(docs.distinct(), part)
    summary = A.merge_summary(groups, failed_paths)
    refused = summary.where(F.col("status").isin("collision", "failed")).select("dir", "feature")
    merged = A.merge_pages(pages, refused, part, order_by)
    if out_dir:
        A.write_documents(merged, out_dir)
        write_run_reports({"groups": summary}, out_dir)
    return MergeRun(groups=groups, summary=summary, pages=merged, out_dir=out_dir)


def merge_documents_by_feature(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """``(out_path, out_page_no, path, page_no)`` of every merged page; documents are written to ``out_dir``."""
    out = out_dir or scratch_dir(spark, "merged-documents")
    run_merge(load_pages(spark, root), out)
    return spark.read.parquet(out).select("out_path", "out_page_no", "path", "page_no")


def merge_by_name_slice(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """``(out_path, out_page_no, path, page_no)``: each folder's documents merged by characters 5 to 7 of their names.

    Members follow each other by the last number in their names, so page 101 precedes page 1000.
    """
    out = out_dir or scratch_dir(spark, "merged-by-slice")
    run_merge(load_pages(spark, root), out, part=A.NameSlice(5, 7), order_by=A.last_number())
    return spark.read.parquet(out).select("out_path", "out_page_no", "path", "page_no")


@dataclass
class SplitRun:
    pages: DataFrame
    per_document: DataFrame
    out_dir: str | None


def run_split(pages: DataFrame, out_dir: str | None) -> SplitRun:
    """Every page as its own document, written to a separate output (never beside its input)."""
    split = A.split_documents(pages)
    if out_dir:
        A.write_documents(split, out_dir, "out_path", "page_no", one_page_documents=True)
        split = pages.sparkSession.read.schema(split.schema).parquet(out_dir)
    per_document = A.with_total(A.split_counts(split), "n_pages", "total_pages")
    if out_dir:
        write_run_reports({"pages": per_document}, out_dir)
    return SplitRun(pages=split, per_document=per_document, out_dir=out_dir)


def split_documents_by_page(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """``(out_path, path, page_no, text)`` of every one-page document; they are written to ``out_dir``."""
    out = out_dir or scratch_dir(spark, "split-documents")
    run_split(load_pages(spark, root), out)
    return spark.read.parquet(out).select("out_path", "path", "page_no", "text")


def score_name_slices(spark: SparkSession, root: str) -> DataFrame:
    """How well each slice of the file names groups the documents."""
    return score_slices(read_table(spark, root, "doc_pages"))


def merged_document_term_index(spark: SparkSession, root: str) -> DataFrame:
    """``(out_path, term, n_pages, pages)``: the search terms that each merged document holds, by its own page numbers.

    Terms are matched before the merge, on the pages as they are stored; only the narrow hits meet
    the new page numbers.
    """
    pages = read_table(spark, root, "doc_pages").select("path", "page_no", "text")
    hits = S.match_terms(pages, require_terms(terms_from_lines(read_table(spark, root, "search_terms"))))
    placed = hits.join(A.merge_pages(pages.select("path", "page_no")), ["path", "page_no"])
    numbers = F.sort_array(F.collect_list("out_page_no"))
    found = placed.groupBy("out_path", "term").agg(F.count(F.lit(1)).alias("n_pages"), numbers.alias("pages"))
    return found.withColumn("pages", F.array_join(F.col("pages").cast("array<string>"), ", "))
