"""Path Column expressions: directory, file name, stem, extension and features drawn from names.

All paths use ``/``. Text before the last ``/`` is the directory (``''`` when there is none).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from folio.functions.text import filter_chars, keep_digits, sanitize_name


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def parent_dir(path: Column | str) -> Column:
    """Text before the last ``/``; ``''`` for a bare name."""
    return F.regexp_extract(_col(path), r"(?s)^(.*)/[^/]*\z", 1)


def extension(path: Column | str) -> Column:
    """Last extension of the file name: its last ``.`` and what follows.

    Empty when the name has no ``.`` or when that ``.`` is its first or last character, so
    ``'7.pdf.bak'`` gives ``'.bak'`` and ``'.hidden'`` gives ``''``.
    """
    return F.regexp_extract(file_name(path), r"(?s)^.+(\.[^.]+)\z", 1)


def stem(path: Column | str) -> Column:
    """File name without its last extension (``'7.2.pdf'`` gives ``'7.2'``)."""
    name = file_name(path)
    return F.substring(name, F.lit(1), F.char_length(name) - F.char_length(extension(path)))


def has_pdf_extension(path: Column | str) -> Column:
    """True when the name ends in ``.pdf`` in any letter case (the inbox rule for documents)."""
    return F.lower(file_name(path)).endswith(".pdf")


def relative_to(path: Column | str, root: str) -> Column:
    """Path relative to ``root`` (``root`` + ``/`` removed from the front); others unchanged."""
    prefix = root.rstrip("/") + "/"
    p = _col(path)
    return F.when(p.startswith(prefix), F.substring(p, len(prefix) + 1, 1 << 30)).otherwise(p)


def name_slice(base: Column, p1: int, p2: int) -> Column:
    """Characters ``p1..p2`` (1-based, inclusive) of ``base``; null when ``base`` is too short.

    A base shorter than ``p2`` is skipped rather than truncated.
    """
    if not 1 <= p1 <= p2:
        raise ValueError("positions must satisfy 1 <= p1 <= p2")
    return F.when(F.char_length(base) >= p2, F.substring(base, p1, p2 - p1 + 1))


def extract_feature(
    stem_col: Column | str,
    p1: int,
    p2: int,
    index_on: str = "original",
    index_filter: str = "digits",
    emit: str = "all",
) -> Column:
    """Grouping feature of a name: a fixed slice, optionally of a filtered stem, then filtered.

    ``index_on='filtered'`` counts positions on the stem reduced by ``index_filter``;
    ``'original'`` counts them on the stem itself. The slice is reduced by ``emit``; when that
    leaves nothing the raw slice is used. Names too short for the slice give null.
    """
    s = _col(stem_col)
    if index_on == "filtered":
        base = filter_chars(s, index_filter)
    elif index_on == "original":
        base = s
    else:
        raise ValueError(f"unknown index base {index_on!r}")
    raw = name_slice(base, p1, p2)
    emitted = filter_chars(raw, emit)
    return F.when(raw.isNotNull(), F.coalesce(F.when(emitted != "", emitted), raw))


def merge_feature(stem_col: Column | str, width: int = 4) -> Column:
    """Merge feature: the first ``width`` decimal digits of the stem, null when it has fewer."""
    return name_slice(keep_digits(stem_col), 1, width)


def merge_out_path(dir_col: Column | str, feature: Column | str) -> Column:
    """Output document of a merge group: ``dir/<sanitised feature>.pdf``."""
    return F.concat(_col(dir_col), F.lit("/"), sanitize_name(feature), F.lit(".pdf"))
