"""Secrets in documents: known patterns, and strings in the format of known credentials.

Three patterns find assignments, access keys and long hexadecimal strings. What they find in the
corpus are labelled credentials: an automaton learned from a bounded sample of them knows their
formats, a second one the ordinary long strings beside them, and every string of credential
characters is a secret too where the first explains it far better than the second.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from heapq import nsmallest
from itertools import accumulate
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.automata import Automaton
from folio.llm.chunks import in_small_batches
from folio.llm.tables import stored
from folio.session import ship_package

#: Strings of each sort that the automata learn from.
EXAMPLES = 2000
#: How much more likely, as a natural logarithm, a string must be as a credential than as anything else.
MARGIN = 12.0
#: Shorter strings are no candidates, as no assigned value is shorter; of longer examples only so many characters are learned.
CANDIDATE_CHARACTERS, EXAMPLE_CHARACTERS = 6, 128
#: Ordinary strings that each document offers as examples.
ORDINARY_OFFERED = 4

KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
#: Every character that an assigned value may have; a full stop at the end is taken for the sentence's.
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_.=-]{{{CANDIDATE_CHARACTERS - 1},}}[A-Za-z0-9+/_=-]")
_REMEMBERED = 300_000
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("order", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))


def known_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, order of the kind, end, credential)`` of every match of the known patterns, sorted."""
    found = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found)


class Formats:
    """What credentials look like beside ordinary strings, learned from examples of both."""

    def __init__(self, credentials: list[str], ordinary: list[str]):
        self._credential, self._ordinary = Automaton(credentials), Automaton(ordinary)
        self._known: dict[str, bool] = {}

    def margin(self, text: str) -> float:
        """How much likelier ``text`` is as a credential, as a natural logarithm."""
        return self._credential.log_likelihood(text) - self._ordinary.log_likelihood(text)


    def match(self, text: str) -> bool:
        """Whether ``text`` is a secret by its format. Most strings come again, so verdicts are remembered."""
        if text not in self._known:
            if len(self._known) >= _REMEMBERED:
                self._known.clear()
            self._known[text] = self.margin(text) >= MARGIN
        return self._known[text]


def secrets_in(text: str, formats: Formats | None) -> list[tuple[int, int, int, str]]:
    """All secrets of ``text``, sorted: the known ones and, given ``formats``, those recognised by format.

    Every string of credential characters is judged. One that only repeats a part of a known secret
    is left out; one that goes beyond it is not.
    """
    known = known_secrets(text)
    if formats is None:
        return known
    recognised = {value for value in set(_CANDIDATE.findall(text)) if formats.match(value)}
    if not recognised:
        return known
    # Known secrets of one kind don't overlap, so for each place the furthest end before it tells whether one spans it.
    starts, ends = [s[0] for s in known], list(accumulate((s[2] for s in known), max))
    found = []
    for m in _CANDIDATE.finditer(text):
        if m[0] in recognised:
            before = bisect_right(starts, m.start())
            if not before or ends[before - 1] < m.end():
                found.append((m.start(), 3, m.end(), m[0]))
    return sorted(known + found)


def _texts(docs: DataFrame) -> DataFrame:
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def _decoded(column: pa.Array) -> Iterator[str]:
    return ((text.as_py() or b"").decode("utf-8", "replace") for text in column)


def learn_formats(docs: DataFrame) -> Formats | None:
    """Formats learned from the known secrets of all ``docs``; None where there are none.

    The automata are fitted to at most :data:`EXAMPLES` distinct credentials and as many ordinary
    strings, of which each document offers a few; which ones is decided by their hashes.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_batches(batches):
            found = set()
            for text in _decoded(batch.column(1)):
                credentials = {secret[3] for secret in known_secrets(text)}
                ordinary = {word for word in _CANDIDATE.findall(text) if not any(c in word or word in c for c in credentials)}
                found |= {(True, value[:EXAMPLE_CHARACTERS]) for value in credentials}
                offered = nsmallest(ORDINARY_OFFERED, ordinary, key=lambda word: crc32(word.encode()))
                found |= {(False, value[:EXAMPLE_CHARACTERS]) for value in offered}
            short = sorted(found)
            columns = [pa.array([x[0] for x in short], pa.bool_()), pa.array([x[1] for x in short], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["credential", "value"])

    seen = stored(_texts(docs).mapInArrow(examples, "credential boolean, value string").distinct(), "examples")

    def some(rows: DataFrame) -> list[str]:
        return [row["value"] for row in rows.orderBy(F.xxhash64("value"), "value").limit(EXAMPLES).collect()]

    credentials = some(seen.where("credential"))
    return Formats(credentials, some(seen.where("not credential"))) if credentials else None


def find_secrets(docs: DataFrame, formats: Formats | None = None) -> DataFrame:
    """``(doc_id, spans)`` of every row of ``docs``, which needs ``doc_id`` and ``text``.

    ``spans`` is a sorted array of ``(start, order, end, value)``: code points from 0, the end
    exclusive; the index of the kind in :data:`KINDS`; and the credential itself. ``formats`` are
    learned from ``docs`` unless given. Null and empty texts have no secrets. Rows repeating a
    ``doc_id`` or without one are searched like all others.
    """
    formats = formats or learn_formats(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_batches(batches):
            spans = [secrets_in(text, formats) for text in _decoded(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)], ["doc_id", "spans"])

    return _texts(docs).mapInArrow(run, "doc_id long, spans array<struct<start:int,order:int,end:int,value:string>>")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kind = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind[s["order"]], s["start"], s["end"])), ",")


def redacted(text: str, spans: list[tuple[int, int, int, str]], sign: str = "<secret>") -> str:
    """``text`` with ``sign`` in place of each of the sorted ``spans``; overlapping ones are replaced as one."""
    parts, at = [], 0
    for start, _, end, _ in spans:
        if start >= at:
            parts += [text[at:start], sign]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, formats: Formats | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``<secret>``; all rows and columns stay.

    Null texts stay null.
    """
    formats = formats or learn_formats(docs)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_batches(batches):
            texts = batch.column(place).to_pylist()
            clean = [None if text is None else redacted(text, secrets_in(text, formats)) for text in texts]
            column = pa.array(clean, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays([*batch.columns[:place], column, *batch.columns[place + 1 :]], schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)
