"""Jobs that start from raw inbox files (``inbox_files``): ingest, split, merge and search.

Files are decoded into pages by :mod:`folio.sources.inbox`; a file that is empty or cannot be
decoded is quarantined with its status and never stops the other files. Each public function
takes ``(spark, root)`` and returns a DataFrame; outputs are written under a fresh folder of the
shared checkpoint folder unless ``out_dir`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import assemble as A
from folio.operators import catalog as C
from folio.plans.assemble import run_merge, run_split
from folio.plans.search import run_term_search
from folio.session import checkpoint_dir, scratch_dir
from folio.sources import inbox as I
from folio.sources.tables import read_table
from folio.sources.terms import terms_from_lines

INBOX_ROOT = "/srv/inbox"


def load_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "inbox_files")


def inbox_page_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """``(path, page_no, text, status)``: the page table after ingesting every PDF of the inbox.

    Running it again over the same folder adds nothing: files already ingested (same path and
    modification time) are skipped.
    """
    out = out_dir or scratch_dir(spark, "inbox-pages")
    table = I.ingest(load_files(spark, root), out)
    return table.select("path", "page_no", "text", "status")


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return I.decode_pages(I.pdf_files(load_files(spark, root)))


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """``(path, status, n_pages, total_pages)``: pages a split would export; unreadable files count 0."""
    per_file = (
        _decoded(spark, root)
        .groupBy("path", "status")
        .agg(F.count("page_no").cast("long").alias("n_pages"))
    )
    return A.with_total(per_file, "n_pages", "total_pages").select("path", "status", "n_pages", "total_pages")


def inbox_split_by_page(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """``(path, page_no, out_path, text)``: every decoded page as a one-page document, written out."""
    out = out_dir or scratch_dir(spark, "inbox-split")
    pages = I.decoded_ok(_decoded(spark, root)).select("path", "page_no", "text")
    run_split(pages, out)
    return spark.read.parquet(out).select("path", "page_no", "out_path", "text")


def inbox_merge_by_feature(
    spark: SparkSession, root: str, out_dir: str | None = None, inbox_root: str = INBOX_ROOT
) -> DataFrame:
    """``(out_path, out_page_no, path, page_no)``: batch folders' PDFs merged by name feature.

    A group with an empty or undecodable member fails alone and gives no rows.
    """
    out = out_dir or scratch_dir(spark, "inbox-merge")
    files = load_files(spark, root).where(C.in_batch_folder(F.col("path"), inbox_root))
    checkpoint_dir(spark)
    failed = I.quarantine(files).select("path").checkpoint(eager=True)  # read by several steps, found in one pass
    run_merge(I.decoded_ok(I.decode_pages(files)).select("path", "page_no", "text"), out, failed)
    return spark.read.parquet(out).select("out_path", "out_page_no", "path", "page_no")


def merge_summary_failed_groups(spark: SparkSession, root: str) -> DataFrame:
    """``(dir, feature, n_documents, n_failed, status)`` of each merge group of the case files.

    An empty or undecodable member fails its whole group, and only that group.
    """
    files = I.pdf_files(read_table(spark, root, "case_files"))
    members = A.with_merge_group(files.select("path", I.decode_status(F.col("content")).alias("_read")))
    groups = members.where("feature is not null").groupBy("dir", "feature")
    counted = groups.agg(F.count(F.lit(1)).alias("n_documents"), F.count_if(F.col("_read") != "ok").alias("n_failed"))
    return counted.withColumn("status", F.when(F.col("n_failed") > 0, "failed").otherwise("ok"))


def inbox_term_search(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Numbered print batches of digit-mode hits over freshly decoded inbox files.

    Undecodable and empty files are written to ``out_dir/quarantine`` and not searched.
    """
    out = out_dir or scratch_dir(spark, "inbox-search")
    files = I.pdf_files(load_files(spark, root))
    I.quarantine(files).write.mode("overwrite").parquet(f"{out}/quarantine")
    terms = terms_from_lines(read_table(spark, root, "search_terms"))
    pages = I.decoded_ok(I.decode_pages(files)).select("path", "page_no", "text")
    return run_term_search(pages, terms, out_dir=out).batches
