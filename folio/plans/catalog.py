"""Catalogue and relabelling jobs over a data folder holding ``inbox_files``, ``file_listing`` and
``name_lookup``.

Each public function takes ``(spark, root)`` and returns a DataFrame. The storage roots the
listings were taken under are keyword arguments. :func:`rename_catalog_by_lookup` is the complete
relabelling job: it rejects a code table with repeated codes, classifies every candidate, writes
the relabelled listing and returns one status row per candidate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import catalog as C
from folio.session import checkpoint_dir, scratch_dir
from folio.sinks.reports import write_run_reports
from folio.sources.tables import read_table

INBOX_ROOT = "/srv/inbox"
LISTING_ROOT = "/data/districts"


def scan_files_recursive(spark: SparkSession, root: str, inbox_root: str = INBOX_ROOT) -> DataFrame:
    """Every PDF under the inbox root at any depth."""
    return C.scan_recursive(read_table(spark, root, "inbox_files"), inbox_root)


def scan_files_flat(spark: SparkSession, root: str, inbox_root: str = INBOX_ROOT) -> DataFrame:
    """PDFs held directly in each batch folder one level below the inbox root."""
    return C.scan_flat(read_table(spark, root, "inbox_files"), inbox_root)


def path_parts(spark: SparkSession, root: str, listing_root: str = LISTING_ROOT) -> DataFrame:
    """Directory, name, stem, extension and relative path of every listed path."""
    return C.path_parts(read_table(spark, root, "file_listing"), listing_root)


def order_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The inbox PDFs in review order with position and total."""
    return C.order_catalog(read_table(spark, root, "inbox_files"))


def filter_numeric_stems(spark: SparkSession, root: str) -> DataFrame:
    """Files named ``<digits>.pdf``: the relabelling candidates."""
    return C.numeric_candidates(read_table(spark, root, "file_listing")).select("path", "folder", "stem")


def _looked_up(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    listing = read_table(spark, root, "file_listing")
    name_map = C.require_unique_codes(read_table(spark, root, "name_lookup"))
    return listing, C.lookup_names(C.numeric_candidates(listing), name_map)


def lookup_names(spark: SparkSession, root: str) -> DataFrame:
    """Each candidate with its label and target (null when unmapped)."""
    _, looked = _looked_up(spark, root)
    return looked.select("path", "stem", "label", "target")


def _plan(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    listing, looked = _looked_up(spark, root)
    return listing, C.classify_renames(looked, listing)


def detect_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Mapped candidates that need a rename, with ``reason`` exists, taken or null."""
    _, plan = _plan(spark, root)
    return plan.where(F.col("status").isin("conflict", "renamed")).select("path", "target", "reason")


def apply_renames(spark: SparkSession, root: str) -> DataFrame:
    """The whole listing after relabelling."""
    listing, plan = _plan(spark, root)
    return C.apply_renames(listing, plan)


def rename_summary(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counters and whether the run failed."""
    _, plan = _plan(spark, root)
    return C.rename_summary(plan)


@dataclass
class RenameRun:
    plan: DataFrame
    listing_dir: str
    summary: DataFrame


def run_renames(listing: DataFrame, name_map: DataFrame, out_dir: str) -> RenameRun:
    """The whole relabelling: validate the code table, classify, write the new listing, count.

    The relabelled listing is written as Parquet to ``out_dir``, replacing earlier output, with the counters as the report ``summary``; the
    input listing is never modified.
    """
    C.require_unique_codes(name_map)
    plan = C.classify_renames(C.lookup_names(C.numeric_candidates(listing), name_map), listing)
    checkpoint_dir(listing.sparkSession)
    plan = plan.checkpoint(eager=True)  # the listing, the counters and the caller all read it
    C.apply_renames(listing, plan).write.mode("overwrite").parquet(out_dir)
    summary = C.rename_summary(plan)
    write_run_reports({"summary": summary}, out_dir)
    return RenameRun(plan=plan, listing_dir=out_dir, summary=summary)


def rename_catalog_by_lookup(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """``(path, target, status)`` per candidate; the relabelled listing goes to ``out_dir``."""
    listing = read_table(spark, root, "file_listing")
    name_map = read_table(spark, root, "name_lookup")
    run = run_renames(listing, name_map, out_dir or scratch_dir(spark, "relabelled-listing"))
    return run.plan.select("path", "target", "status")
