"""Streaming jobs over a data folder: its ``doc_pages`` and ``rotation_log`` files are read as streams.

Each function runs its query until everything available is processed (``availableNow``), then
returns the result table it wrote. Outputs and checkpoints go under ``out_dir`` (a fresh folder of
the shared checkpoint folder when not given); calling again with the same ``out_dir`` resumes from
the checkpoint and adds only what arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.plans.search import load_terms
from folio.session import scratch_dir
from folio.sources.tables import read_written, table_files
from folio.streaming import rotation_state as RS
from folio.streaming import term_hits as TH


def streaming_page_term_hits(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """``(term, path, page_no)``: digit-mode hits of the page stream, each once."""
    out = out_dir or scratch_dir(spark, "stream-term-hits")
    pages = TH.page_stream(spark, table_files(root, "doc_pages"))
    q = TH.start_hits_query(pages, load_terms(spark, root), f"{out}/hits", f"{out}/checkpoint", once=True)
    q.awaitTermination()
    return read_written(spark, f"{out}/hits", "term string, path string, page_no int")


def streaming_rotation_state(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """``(path, n_corrections, delta, net, last_reviewed_at)`` from the review-log stream."""
    out = out_dir or scratch_dir(spark, "stream-rotation")
    events = RS.log_stream(spark, table_files(root, "rotation_log"))
    RS.start_rotation_state(events, f"{out}/tables", f"{out}/checkpoint", once=True).wait()
    return RS.read_state(spark, f"{out}/tables")
