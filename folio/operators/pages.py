"""Page tables: one row per ``(path, page_no)``.

A page table may hold the same page more than once (a page extracted twice); such rows are
copies of each other, whole-row duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_pages(pages: DataFrame, cols: tuple[str, ...] = ("text",)) -> DataFrame:
    """One row per ``(path, page_no)`` with the ``cols`` content; repeated pages are copies.

    Rows are hashed on ``(path, page_no)`` and the copies removed by a hash aggregate over the
    whole row inside each partition: one exchange, no sort of the page text and no aggregation
    buffer holding it, and later joins or groupings on ``(path, page_no)`` reuse the
    partitioning. Because ``page_no`` takes part in the hash, a document holding a large share of
    all pages is spread over every task.
    """
    return pages.select("path", "page_no", *cols).repartition("path", "page_no").distinct()
