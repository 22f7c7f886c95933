"""Continuous term search: pages arriving as a stream are matched against a static term list.

Matching is stateless per page (the same Arrow automaton or broadcast join as the batch job); the
only state is the set of hits already emitted, so a page delivered twice yields no second hit and
the result does not depend on arrival order or batch boundaries. Hits are appended to a Parquet
table by a file sink whose checkpoint records committed batches, so a stopped query resumes
without losing or repeating a hit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from folio.operators.matching import term_hits
from folio.operators.search import dictionary

PAGES_SCHEMA = "path string, page_no int, text string, rotation int"


def page_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet", schema: str = PAGES_SCHEMA) -> DataFrame:
    """Parquet page files arriving in ``source_dir`` (those matching ``glob``) as a stream."""
    return spark.readStream.schema(schema).option("pathGlobFilter", glob).parquet(source_dir)


def stream_hits(pages: DataFrame, terms: DataFrame, mode: str = "digits") -> DataFrame:
    """``(term, path, page_no)`` hits of a page stream, each emitted once.

    The term list is static: its search forms are computed once when the query is built.
    """
    hits = term_hits(pages.select("path", "page_no", "text"), dictionary(terms, mode, "all"), mode)
    return hits.dropDuplicates(["term", "path", "page_no"])


def start_hits_query(
    pages: DataFrame, terms: DataFrame, out_dir: str, checkpoint: str, mode: str = "digits", once: bool = False
) -> StreamingQuery:
    """Start appending hits to the Parquet table ``out_dir``; ``once`` processes what is available and stops."""
    writer = (
        stream_hits(pages, terms, mode)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start(out_dir)
