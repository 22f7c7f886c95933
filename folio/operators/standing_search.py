"""A term search that is kept current while pages arrive and terms come and go.

Each update writes a version: the terms, the hits and, for each hit, whether it was added, kept or
withdrawn since the version before. New terms are looked up in the index of the pages known before;
only new pages are scanned, for all terms. Hits of terms that went are withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.text import normalize_search_text
from folio.operators.matching import term_hits
from folio.operators.page_index import add_to_index, find_in_index, read_pages
from folio.operators.pages import distinct_pages
from folio.operators.search import dictionary
from folio.sources.tables import read_written

_CHANGES = "term string, path string, page_no int, change string, version int"


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_written(spark, f"{folder}/changes", _CHANGES)


def latest_version(spark: SparkSession, folder: str) -> int:
    """The number of the last complete update in ``folder``, counted from 0; -1 before the first."""
    last = read_written(spark, f"{folder}/versions", "version int").agg(F.max("version")).first()[0]
    return -1 if last is None else last


def search_changes(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """``(term, path, page_no, change)`` of one update: every hit before or after it, ``added``, ``kept`` or ``withdrawn``."""
    return _changes(spark, folder).where(F.col("version") == version).drop("version")


def update_search(pages: DataFrame, terms: DataFrame, folder: str, mode: str = "digits") -> DataFrame:
    """Bring the search in ``folder`` up to date with ``pages`` and ``terms``, and return its changes.

    ``pages`` (``path, page_no, text``) may hold only new pages or known ones as well: a page is
    known by its path and number, and pages are never withdrawn. ``terms`` is the whole list as from
    :func:`folio.sources.terms.terms_from_lines`; a term held by several lines stays until the last
    of them goes. The ``mode`` of a folder must not change. An update that failed is done again by
    calling this once more.
    """
    spark = pages.sparkSession
    version = latest_version(spark, folder) + 1
    texts = pages.where("text is not null").select("path", F.col("page_no").cast("int"), normalize_search_text("text", mode).alias("stext"))
    fresh = distinct_pages(texts, ("stext",))
    if version:
        known = read_pages(spark, folder).where(F.col("batch") < version)
        fresh = fresh.join(known.select("path", "page_no"), ["path", "page_no"], "left_anti")
    add_to_index(fresh, folder, version)

    now = dictionary(terms, mode)
    now.write.mode("overwrite").parquet(f"{folder}/next_terms")
    now = spark.read.parquet(f"{folder}/next_terms")
    added_pages = read_pages(spark, folder).where(F.col("batch") == version).withColumnRenamed("stext", "text")
    added = term_hits(added_pages, now, "exact").distinct()
    changes = added.withColumn("change", F.lit("added"))
    if version:
        before = spark.read.parquet(f"{folder}/terms/version={version - 1}")
        new = now.join(before, ["needle", "term"], "left_anti")
        found = find_in_index(new, folder, version - 1).join(new, "needle").select("term", "path", "page_no")
        hits = search_changes(spark, folder, version - 1).where("change <> 'withdrawn'").drop("change")
        still = now.select("term", F.lit("kept").alias("change"))
        changes = changes.unionByName(found.withColumn("change", F.lit("added"))).unionByName(
            hits.join(still, "term", "left").withColumn("change", F.coalesce("change", F.lit("withdrawn")))
        )
    changes.write.mode("overwrite").parquet(f"{folder}/changes/version={version}")
    now.write.mode("overwrite").parquet(f"{folder}/terms/version={version}")
    # Written last: only then does the version count.
    spark.createDataFrame([(version,)], "version int").write.mode("append").parquet(f"{folder}/versions")
    return search_changes(spark, folder, version)
