"""Term lists: from raw comma-separated lines, a literal list or any table column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.text import split_pieces

TERMS_SCHEMA = "term_pos long, piece_no int, term string"


def terms_from_lines(lines: DataFrame, pos_col: str = "term_pos", line_col: str = "line") -> DataFrame:
    """One row per kept piece of each line: ``term_pos``, ``piece_no`` (1-based) and ``term``.

    Lines split on every comma; pieces lose surrounding whitespace; empty pieces and null lines
    give no row. Repeats, within a line or across lines, all stay.
    """
    pieces = lines.where(F.col(line_col).isNotNull()).select(
        F.col(pos_col).cast("long").alias("term_pos"),
        F.posexplode(split_pieces(line_col)).alias("pos", "term"),
    )
    return pieces.select("term_pos", (F.col("pos") + 1).cast("int").alias("piece_no"), "term")


def terms_from_list(spark: SparkSession, terms: Sequence[str]) -> DataFrame:
    """Term table from a literal list; each entry is a line, so it may hold several terms."""
    lines = spark.createDataFrame([(i + 1, t) for i, t in enumerate(terms)], "term_pos long, line string")
    return terms_from_lines(lines)


def terms_from_text_file(spark: SparkSession, path: str) -> DataFrame:
    """Term table from a UTF-8 text file, one line of comma-separated terms per row."""
    lines = spark.read.text(path).select(
        (F.monotonically_increasing_id() + 1).alias("term_pos"), F.col("value").alias("line")
    )
    return terms_from_lines(lines)


def terms_from_column(df: DataFrame, column: str, pos_col: str | None = None) -> DataFrame:
    """Term table from a column of any table (for example a sheet's registration column)."""
    if column not in df.columns:
        raise ValueError(f"term column {column!r} not found; columns are {df.columns}")
    pos = F.col(pos_col) if pos_col else F.monotonically_increasing_id() + 1
    return terms_from_lines(df.select(pos.alias("term_pos"), F.col(column).cast("string").alias("line")))


def require_terms(terms: DataFrame) -> DataFrame:
    """Fail before any page is scanned when no term remains; return the terms otherwise."""
    if terms.isEmpty():
        raise ValueError("the term list is empty: no term remains after splitting and trimming")
    return terms
