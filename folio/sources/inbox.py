"""Raw document files into a page table.

Input is a file table as storage lists it (``path``, ``modification_time``, ``length``,
``content``), for example ``spark.read.format("binaryFile")`` or a stored listing. The default
decoder reads a document as UTF-8 text whose pages are separated by form feed (U+000C); it runs
entirely in the JVM (``is_valid_utf8``, ``split``, ``inline``), one file per row, so a corpus
decodes with no Python worker and no shuffle. A caller with another format (PDF, for one)
passes a Python decoder instead, which runs per Arrow batch in :func:`decode_with`.

Every file yields either its pages with status ``ok`` or one row with null ``page_no`` and
``text`` and status ``empty`` (zero-length content) or ``error`` (content that cannot be decoded).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from folio.functions.paths import has_pdf_extension
from folio.session import ship_package

PAGES_SCHEMA = "path string, page_no int, text string, status string"
FORM_FEED = "\f"


def read_binary_files(spark: SparkSession, root: str, glob: str = "*.[pP][dD][fF]") -> DataFrame:
    """Files under ``root`` at any depth whose name matches ``glob``, as a file table.

    Uses Spark's ``binaryFile`` source; ``path`` keeps its scheme prefix (``file:``). Note that
    this source skips empty files and names starting with ``_`` or ``.``; pass a storage listing
    to :func:`decode_pages` when those must be seen too.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def pdf_files(files: DataFrame) -> DataFrame:
    """Rows whose file name's last extension is ``.pdf`` in any case, at any depth."""
    return files.where(has_pdf_extension("path"))


def decode_status(content: Column) -> Column:
    """``empty`` for zero-length content, ``error`` for content that is not valid UTF-8, else ``ok``."""
    return (
        F.when(F.octet_length(content) == 0, F.lit("empty"))
        .when(~F.is_valid_utf8(content.cast("string")), F.lit("error"))
        .otherwise(F.lit("ok"))
    )


def decode_pages(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(path, page_no, text, status, *keep)``: form-feed pages of each file, or one status row.

    Page ``k`` is the ``k``-th piece of the text split on form feed, numbered from 1, text
    unchanged (a trailing form feed gives a last, empty page). Files with identical content are
    decoded separately.
    """
    status = decode_status(F.col("content"))
    text = F.col("content").cast("string")
    pages = F.transform(
        F.split(text, FORM_FEED, -1),
        lambda piece, i: F.struct((i + 1).cast("int").alias("page_no"), piece.alias("text")),
    )
    failed = F.array(F.struct(F.lit(None).cast("int").alias("page_no"), F.lit(None).cast("string").alias("text")))
    rows = files.select(
        "path", *keep, status.alias("status"), F.when(status == "ok", pages).otherwise(failed).alias("_pages")
    )
    return rows.select("path", "_pages", "status", *keep).select(
        "path", F.inline("_pages"), "status", *keep
    )


def decode_with(files: DataFrame, decoder: Callable[[bytes], list[str]]) -> DataFrame:
    """Like :func:`decode_pages` with a caller's Python decoder (bytes to list of page texts).

    The decoder runs in Python workers, one Arrow batch at a time; an exception marks the file
    ``error`` and an empty input ``empty``. Only ``path`` and ``content`` cross to Python.
    """
    ship_package(files.sparkSession)

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            paths, contents = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            out_path, out_no, out_text, out_status = [], [], [], []
            for path, content in zip(paths, contents):
                if not content:
                    out_path.append(path), out_no.append(None), out_text.append(None), out_status.append("empty")
                    continue
                try:
                    texts = decoder(content)
                except Exception:
                    out_path.append(path), out_no.append(None), out_text.append(None), out_status.append("error")
                    continue
                for i, t in enumerate(texts):
                    out_path.append(path), out_no.append(i + 1), out_text.append(t), out_status.append("ok")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(out_path, pa.string()),
                    pa.array(out_no, pa.int32()),
                    pa.array(out_text, pa.string()),
                    pa.array(out_status, pa.string()),
                ],
                names=["path", "page_no", "text", "status"],
            )

    return files.select("path", "content").mapInArrow(run, PAGES_SCHEMA)


def quarantine(files: DataFrame) -> DataFrame:
    """``(path, status)`` of files that are empty or cannot be decoded.

    Only the validity of each file is tested; no file is split into pages, so listing the
    failures of a corpus costs one pass over the bytes and no exploded rows.
    """
    status = decode_status(F.col("content"))
    return files.select("path", status.alias("status")).where(F.col("status") != "ok")


def decoded_ok(pages: DataFrame) -> DataFrame:
    """The page rows of successfully decoded files."""
    return pages.where(F.col("status") == "ok")


def _ingested(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The page table written so far, or None before the first run has committed anything."""
    try:
        return spark.read.parquet(out_dir)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def ingest(files: DataFrame, out_dir: str) -> DataFrame:
    """Append newly seen files to the page table at ``out_dir``; returns the whole table.

    The table is Parquet partitioned by ``status``: ``status=ok`` holds pages, the other
    partitions quarantine empty and undecodable files. A file is identified by ``path`` and
    ``modification_time``; files already in the table are skipped, so a run that stopped part
    way is simply run again. Each run is one write job, committed whole or not at all.
    """
    spark = files.sparkSession
    todo = pdf_files(files)
    done = _ingested(spark, out_dir)
    if done is not None:
        todo = todo.join(done.select("path", "modification_time").distinct(), ["path", "modification_time"], "left_anti")
    added = decode_pages(todo, keep=("modification_time",))
    added.write.mode("append").partitionBy("status").parquet(out_dir)
    # Named columns, so that an inbox without a document gives an empty table.
    return spark.read.schema(added.schema).parquet(out_dir)
