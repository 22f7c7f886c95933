"""Rotation-fix job over a data folder holding ``doc_pages`` and ``rotation_log``.

:func:`run_rotation_fix` is the complete job: it quarantines invalid corrections with their
``fix_id``, reports corrections for documents the page table does not hold, writes the corrected
documents (replacing earlier output) and returns one row per corrected document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.operators import rotation as R
from folio.operators.consensus import consensus
from folio.session import scratch_dir
from folio.sinks.reports import write_run_reports
from folio.sources.tables import read_table


def run_rotation_fix(pages: DataFrame, log: DataFrame, out_dir: str | None) -> R.RotationRun:
    """Apply the review log to the first pages and, when ``out_dir`` is given, store the results.

    Under ``out_dir``: ``documents`` (all pages of the corrected documents), ``quarantine`` (invalid
    corrections) and ``unknown`` (valid corrections of documents without a page 1), each replaced
    on every run.
    """
    corrected = R.corrected_first_pages(pages, log)
    quarantined = R.invalid_events(log)
    unknown = R.unknown_documents(pages, log)
    if out_dir:
        of_corrected = pages.join(corrected.select("path"), "path", "left_semi").select(*pages.columns)
        R.apply_to_pages(of_corrected, corrected).write.mode("overwrite").parquet(f"{out_dir}/documents")
        quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
        unknown.write.mode("overwrite").parquet(f"{out_dir}/unknown")
    return R.RotationRun(corrected=corrected, quarantined=quarantined, unknown=unknown, out_dir=out_dir)


def apply_rotation_log(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """``(path, rotation_before, delta, rotation)`` per corrected document; outputs go to ``out_dir``."""
    pages = read_table(spark, root, "doc_pages")
    log = read_table(spark, root, "rotation_log")
    run = run_rotation_fix(pages, log, out_dir or scratch_dir(spark, "rotation-fix"))
    return run.corrected


def rotation_consensus(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """``(path, n_reviews, angle, probability)``: the turn each reviewed document most probably needs.

    The run report ``reviewers`` under ``out_dir`` says how reliable each reviewer is.
    """
    found, reviewers = consensus(read_table(spark, root, "rotation_log"))
    write_run_reports({"reviewers": reviewers}, out_dir or scratch_dir(spark, "rotation-consensus"))
    return found
