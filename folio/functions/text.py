"""Text Column expressions, all JVM-side (regular expressions run inside whole-stage codegen).

Whitespace means the 29 characters Python's ``str.isspace`` accepts: tab to carriage return,
the four information separators, next line and every Unicode space separator (Zs, Zl, Zp).
Java's ``\\s`` and Spark's ``trim`` miss most of them, so the class is spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's whitespace set as a Java regex class: U+0009-U+000D, U+001C-U+001F, U+0085, \p{Z}.
WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"

# Search modes: 'exact' leaves text as is, 'lower' lower-cases it, 'digits' drops '.', '-' and whitespace.
SEARCH_MODES = ("exact", "lower", "digits")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (the full Unicode set, like Python's ``str.strip``)."""
    return F.regexp_replace(_col(c), rf"^{WS}+|{WS}+\z", "")


def blank_to_null(c: Column | str) -> Column:
    """Null for an empty string, the value otherwise."""
    c = _col(c)
    return F.when(c != "", c)


def normalize_key(c: Column | str) -> Column:
    """Comparable key text: strip whitespace, then remove exactly one trailing ``.0``.

    ``' 1.0 '`` gives ``'1'``, ``'1.0.0'`` gives ``'1.0'``; ``'10.00'`` and ``'007'`` keep their text.
    Null stays null and a whitespace-only key becomes ``''``.
    """
    return F.regexp_replace(strip_ws(c), r"\.0\z", "")


def key_text(c: Column, data_type: str) -> Column:
    """Render a key column of any type as text before normalising it.

    Whole floating-point values go through a decimal, so a key read as ``12345678.0`` compares
    equal to the text ``'12345678'`` after :func:`normalize_key` rather than ``'1.2345678E7'``.
    """
    if data_type in ("double", "float"):
        whole = F.when(
            (c == F.floor(c)) & (F.abs(c) < F.lit(1e18)),
            F.concat(c.cast("decimal(38,0)").cast("string"), F.lit(".0")),
        )
        return F.coalesce(whole, c.cast("string"))
    return c.cast("string")


def cell_text(c: Column) -> Column:
    """Cell text for comparison: Spark's plain string cast, null rendered as ``''``."""
    return F.coalesce(c.cast("string"), F.lit(""))


def normalize_search_text(c: Column | str, mode: str = "digits") -> Column:
    """Search form of a term or page text.

    ``digits`` removes every ``.``, ``-`` and whitespace character so separators inside
    registration numbers are ignored and case is kept; ``lower`` lower-cases; ``exact`` keeps
    the text. The same form must be applied to terms and pages.
    """
    c = _col(c)
    if mode == "digits":
        return F.regexp_replace(c, rf"[.\-]|{WS}", "")
    if mode == "lower":
        return F.lower(c)
    if mode == "exact":
        return c
    raise ValueError(f"unknown search mode {mode!r}; expected one of {SEARCH_MODES}")


def split_pieces(c: Column | str) -> Column:
    """Array of comma-separated pieces, each stripped of whitespace, empty pieces dropped.

    There is no quoting: every comma splits. A null line gives null.
    """
    parts = F.split(_col(c), ",", -1)
    stripped = F.transform(parts, lambda p: strip_ws(p))
    return F.filter(stripped, lambda p: p != "")


def keep_digits(c: Column | str) -> Column:
    """Only Unicode decimal digits (``\\p{Nd}``), in order."""
    return F.regexp_replace(_col(c), r"\P{Nd}", "")


def keep_letters(c: Column | str) -> Column:
    """Only Unicode letters (``\\p{L}``), in order."""
    return F.regexp_replace(_col(c), r"\P{L}", "")


def keep_alnum(c: Column | str) -> Column:
    """Only Unicode letters and numbers, in order."""
    return F.regexp_replace(_col(c), r"[^\p{L}\p{N}]", "")


def filter_chars(c: Column | str, mode: str) -> Column:
    """Reduce text to ``digits``, ``letters``, ``alnum`` or keep ``all`` of it."""
    if mode == "digits":
        return keep_digits(c)
    if mode == "letters":
        return keep_letters(c)
    if mode == "alnum":
        return keep_alnum(c)
    if mode == "all":
        return _col(c)
    raise ValueError(f"unknown character filter {mode!r}")


def sanitize_name(c: Column | str) -> Column:
    """Safe file name: every character other than a letter, number, ``-`` or ``_`` becomes ``_``.

    The replacement is one for one, so the length in characters is kept; an empty result
    becomes ``'feature'``.
    """
    safe = F.regexp_replace(_col(c), r"[^\p{L}\p{N}_\-]", "_")
    return F.coalesce(blank_to_null(safe), F.lit("feature"))


def page_suffix(page_no: Column | str) -> Column:
    """``' - p'`` plus the page number zero-padded to at least three digits (``p001``, ``p1000``)."""
    return F.format_string(" - p%03d", _col(page_no))
