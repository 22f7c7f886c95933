"""Rotation corrections from page review, applied to the first page of each document.

A review log holds events ``(fix_id, path, degrees, ...)``; an event delivered twice counts once.
A correction is valid when its degrees are a multiple of 90 (negatives allowed); others are
quarantined. Valid corrections of a document add up, and the sum turns its first page only;
stored rotations that are missing read as 0 and the result is taken modulo 360 into 0..359.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid_turn(degrees: Column) -> Column:
    """True for a non-null multiple of 90 degrees."""
    return degrees.isNotNull() & (F.pmod(degrees, F.lit(90)) == 0)


def unique_events(log: DataFrame) -> DataFrame:
    """One row per ``fix_id``; rows sharing a ``fix_id`` are copies of one event.

    As re-sent events are whole-row copies, a hash ``distinct`` removes them, combining copies
    inside each task before the shuffle; no sort and no aggregation buffer holding the strings.
    """
    return log.distinct()


def valid_events(log: DataFrame) -> DataFrame:
    return unique_events(log).where(is_valid_turn(F.col("degrees")))


def invalid_events(log: DataFrame) -> DataFrame:
    """Quarantined corrections: null degrees or not a multiple of 90."""
    return unique_events(log).where(~is_valid_turn(F.col("degrees")))


def net_turns(log: DataFrame) -> DataFrame:
    """``(path, n_corrections, delta, last_reviewed_at)``: valid corrections per document.

    A partial aggregate, so a document with a large share of all events is pre-summed per task.
    """
    narrow = log.select("fix_id", "path", "degrees", "reviewed_at")
    return valid_events(narrow).groupBy("path").agg(
        F.count(F.lit(1)).alias("n_corrections"),
        F.sum("degrees").cast("long").alias("delta"),
        F.max("reviewed_at").alias("last_reviewed_at"),
    )


def first_pages(pages: DataFrame) -> DataFrame:
    """``(path, rotation)`` of each document's page 1 (a copy of the page counts once)."""
    return pages.where(F.col("page_no") == 1).select("path", "rotation").dropDuplicates(["path"])


def rotate(before: Column, delta: Column) -> Column:
    """``(before + delta) mod 360`` in 0..359, reading a missing rotation as 0."""
    return F.pmod(F.coalesce(before, F.lit(0)).cast("long") + delta, F.lit(360)).cast("int")


def corrected_first_pages(pages: DataFrame, log: DataFrame) -> DataFrame:
    """``(path, rotation_before, delta, rotation)`` per document with page 1 and a valid correction."""
    turns = net_turns(log)
    return first_pages(pages).join(turns, "path").select(
        "path",
        F.coalesce("rotation", F.lit(0)).cast("int").alias("rotation_before"),
        "delta",
        rotate(F.col("rotation"), F.col("delta")).alias("rotation"),
    )


def unknown_documents(pages: DataFrame, log: DataFrame) -> DataFrame:
    """Valid corrections whose document has no page 1 in the page table."""
    return valid_events(log).join(first_pages(pages).select("path"), "path", "left_anti")


def apply_to_pages(pages: DataFrame, corrected: DataFrame) -> DataFrame:
    """The page table with corrected first pages; every other page is passed through untouched.

    Only page-1 rows meet the join (one per document), so a document with a huge number of pages
    adds no weight to it.
    """
    first = pages.where(F.col("page_no") == 1)
    rest = pages.where((F.col("page_no") != 1) | F.col("page_no").isNull())
    fixed = first.join(corrected.select("path", F.col("rotation").alias("_new")), "path", "left")
    fixed = fixed.withColumn("rotation", F.coalesce("_new", "rotation")).drop("_new")
    return rest.unionByName(fixed.select(*pages.columns))


@dataclass
class RotationRun:
    corrected: DataFrame
    quarantined: DataFrame
    unknown: DataFrame
    out_dir: str | None
