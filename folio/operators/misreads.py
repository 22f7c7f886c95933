"""Pages that hold a search term with one character misread, lost or added.

A term with one such error still has its first or its second half intact. All halves go into one
automaton that reads each page once, and what stands beside a half is compared with the other one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators.matching import dictionary_parts, search_pages, spread
from folio.session import ship_package

#: Shorter terms would be found nearly everywhere.
LEAST_CHARACTERS = 8
HITS_SCHEMA = "term string, path string, page_no int, found string"

_MACHINES: dict = {}


def length_with_one_error(text: str, want: str) -> int | None:
    """How much of the start of ``text`` becomes ``want`` by one change; -1 if it starts with ``want`` itself."""
    same = 0
    while same < len(want) and same < len(text) and text[same] == want[same]:
        same += 1
    if same == len(want):
        return -1
    rest = want[same + 1 :]
    if same < len(text) and text.startswith(rest, same + 1):
        return len(want)  # another character
    if text.startswith(rest, same):
        return len(want) - 1  # a character is missing
    if text.startswith(want[same:], same + 1):
        return len(want) + 1  # a character too many
    return None


def misread(text: str, machine) -> dict[int, str]:
    """The needles, by number, that ``text`` holds with one error and nowhere without, and what stands there."""
    exact, found = set(), {}
    for end, halves in machine.iter(text):
        for number, first, second, is_first in halves:
            if number in exact:
                continue
            if is_first:
                length = length_with_one_error(text[end + 1 : end + 2 + len(second)], second)
                place = None if length is None else slice(end + 1 - len(first), end + 1 + length)
            else:
                start = end + 1 - len(second)
                length = length_with_one_error(text[max(0, start - len(first) - 1) : start][::-1], first[::-1])
                place = None if length is None else slice(start - length, end + 1)
            if length == -1:
                exact.add(number)
                found.pop(number, None)
            elif place is not None and number not in found:
                found[number] = text[place]
    return found


def _machine(entries_bc):
    """The automaton over the halves of all needles, built once for each Python worker and broadcast."""
    key, entries = entries_bc.value
    if key not in _MACHINES:
        import ahocorasick

        halves: dict[str, list] = {}
        for number, (needle, _) in enumerate(entries):
            first, second = needle[: len(needle) // 2], needle[len(needle) // 2 :]
            halves.setdefault(first, []).append((number, first, second, True))
            halves.setdefault(second, []).append((number, first, second, False))
        machine = ahocorasick.Automaton()
        for half, owners in halves.items():
            machine.add_word(half, owners)
        machine.make_automaton()
        _MACHINES.clear()
        _MACHINES[key] = machine
    return _MACHINES[key]


def _scan(entries_bc):
    """Arrow function: ``(path, page_no, stext)`` to ``(term, path, page_no, found)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, entries = _machine(entries_bc), entries_bc.value[1]
        for batch in batches:
            rows, terms, texts = [], [], []
            for row, text in enumerate(batch.column(2).to_pylist()):
                for number, found in misread(text, machine).items():
                    for term in entries[number][1]:
                        rows.append(row)
                        terms.append(term)
                        texts.append(found)
            take = pa.array(rows, pa.int32())
            columns = [pa.array(terms, pa.string()), batch.column(0).take(take), batch.column(1).take(take), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["term", "path", "page_no", "found"])

    return run


def misread_hits(pages: DataFrame, dictionary: DataFrame, mode: str = "digits") -> DataFrame:
    """``(term, path, page_no, found)``: pages that hold a term with one error, but not the term itself.

    ``dictionary`` is that of :func:`folio.operators.search.dictionary`. Needles of fewer than
    ``LEAST_CHARACTERS`` take no part. ``found`` is the first such text on the page. Copies of a
    page count once. A large dictionary is looked for in parts, each in a pass of its own.
    """
    spark = pages.sparkSession
    ship_package(spark)
    texts, out = spread(search_pages(pages, mode)), None
    for entries in dictionary_parts(dictionary.where(F.char_length("needle") >= LEAST_CHARACTERS)):
        hits = texts.mapInArrow(_scan(spark.sparkContext.broadcast((uuid.uuid4().hex, entries))), HITS_SCHEMA)
        out = hits if out is None else out.unionByName(hits)
    return spark.createDataFrame([], HITS_SCHEMA) if out is None else out.distinct()
