"""Folder-layout jobs over a data folder holding ``folder_plan``.

:func:`run_layout` is the complete job: it reports invalid rows per rejected workbook, writes
nothing for a rejected workbook, lays out the distinct folder paths of the valid ones
partitioned by parent and child (safe to repeat), and accounts for rows read against folders
laid out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from folio.operators import layout as L
from folio.session import scratch_dir
from folio.sinks.reports import write_run_reports
from folio.sources.tables import read_table


def validate_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Planning rows with an unusable parent or child folder name."""
    return L.invalid_rows(read_table(spark, root, "folder_plan"))


def folder_layout_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: workbooks read and rejected, rows read, invalid and laid out, distinct folder paths."""
    return L.layout_summary(read_table(spark, root, "folder_plan"))


@dataclass
class LayoutRun:
    invalid: DataFrame
    rejected: DataFrame
    paths: DataFrame
    summary: DataFrame
    out_dir: str | None


def run_layout(plan: DataFrame, out_dir: str | None, base: str = "") -> LayoutRun:
    """Validate every workbook and lay out the paths of the valid ones, below ``base``, under ``out_dir``."""
    paths = L.layout_paths(plan, base)
    rejected, summary = L.rejected_workbooks(plan), L.layout_summary(plan)
    if out_dir:
        L.write_layout(paths, out_dir)
        write_run_reports({"rejected_workbooks": rejected, "summary": summary}, out_dir)
    return LayoutRun(invalid=L.invalid_rows(plan), rejected=rejected, paths=paths, summary=summary, out_dir=out_dir)


def folder_plan_layout(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """``(workbook, level1, level2, path, n_rows)`` of valid workbooks; the layout goes to ``out_dir``."""
    plan = read_table(spark, root, "folder_plan")
    return run_layout(plan, out_dir or scratch_dir(spark, "folder-layout")).paths
