"""Licenses that documents carry or quote, found by the wording they share with license texts.

All license texts go into one generalised suffix automaton. A document is read through it once,
which gives for every word the longest run ending there that some license text holds. Long runs
that follow each other in the document and in the same license text are chained, so a text that
was reformatted, filled in or shortened still comes out as one span, with the share of the license
text that it covers. Phrases that name a license are texts of the same automaton.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.license_texts import PHRASES, TEMPLATES
from folio.llm.suffix_automaton import SuffixAutomaton
from folio.llm.words import lower_words
from folio.session import ship_package

#: Shortest run that is chained, most words skipped between two runs, and share of a text that makes a license.
LEAST_RUN, MOST_SKIPPED, LEAST_SHARE = 3, 12, 0.6

SCHEMA = (
    "doc_id long, n_words long, phrases array<struct<label:string,start:long>>, "
    "spans array<struct<label:string,start:long,end:long,share:double>>"
)
_PHRASES = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
_SPANS = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())]))


class LicenseFinder:
    """Finds phrases and chained runs of ``templates`` in the words of a document."""

    def __init__(self, templates: Sequence[tuple[str, str]], phrases: Sequence[tuple[str, str]]):
        texts = [lower_words(text.encode()) for _, text in [*templates, *phrases]]
        self._labels = [label for label, _ in [*templates, *phrases]]
        self._sizes, self._n_templates = [len(text) for text in texts], len(templates)
        self._ids: dict[bytes, int] = {}
        numbered = [[self._ids.setdefault(word, len(self._ids)) for word in text] for text in texts]
        self._automaton = SuffixAutomaton(numbered)
        # Two words that follow each other in no text end every run; the last row and column stand for unknown words.
        self._follow = np.zeros((len(self._ids) + 1,) * 2, bool)
        for text in numbered:
            self._follow[text[:-1], text[1:]] = True
        self._phrases_at = self._phrases_of_states()

    def _phrases_of_states(self) -> list[list[tuple[int, int]]]:
        """For each state the number and size of the phrases that its runs end with."""
        machine = self._automaton
        found: list[list[tuple[int, int]]] = [[] for _ in machine.ends]
        for state in sorted(range(1, len(machine.ends)), key=machine.length.__getitem__):
            shorter = machine.link[state]
            whole = [(n, end) for n, end in machine.ends[state] if n >= self._n_templates and end == self._sizes[n]]
            found[state] = found[shorter] + [p for p in whole if machine.length[shorter] < p[1] <= machine.length[state]]
        return found

    def __call__(self, words: list[bytes]) -> tuple[list[tuple[str, int]], list[tuple[str, int, int, float]]]:
        """``(label, start)`` of each phrase and ``(label, start, end, share)`` of each license; positions count words."""
        ids = np.fromiter(map(self._ids.get, words, repeat(len(self._ids))), np.int32, len(words))
        joined = np.concatenate(([False], self._follow[ids[:-1], ids[1:]], [False]))
        borders = np.flatnonzero(joined[1:] != joined[:-1])
        phrases, runs = [], defaultdict(list)
        for first, last in borders.reshape(-1, 2).tolist():
            before = (0, 0)
            for at, match in enumerate(self._automaton.matches(ids[first : last + 1].tolist()), start=first):
                length, state = match
                phrases += [(self._labels[n], at + 1 - size) for n, size in self._phrases_at[state] if size <= length]
                if length <= before[0]:  # the run before this word could not go on
                    self._add_run(runs, at, *before)
                before = match
            self._add_run(runs, last + 1, *before)
        spans = [span for template, found in runs.items() for span in self._chains(template, found)]
        return sorted(phrases, key=lambda p: p[1]), sorted(spans, key=lambda s: (s[1], s[2], s[0]))

    def _add_run(self, runs: dict[int, list], end: int, length: int, state: int) -> None:
        if length >= LEAST_RUN:
            for template, template_end in self._automaton.ends[state]:
                if template < self._n_templates:
                    runs[template].append((end, template_end, length))

    def _chains(self, template: int, runs: list[tuple[int, int, int]]) -> Iterator[tuple[str, int, int, float]]:
        """The spans of a document that cover enough of one license text; of overlapping ones the fullest.

        A run joins the earlier one that gives the most words in all; both must move on in the
        document and in the license text, skipping a few words at most. Runs further back than a
        license text and the skipped words can't be joined, so few are looked at.
        """
        size, recent, chains = self._sizes[template], deque(), []
        for end, template_end, length in sorted(runs):
            while recent and recent[0][0] < end - size - MOST_SKIPPED:
                recent.popleft()
            covered, start = length, end - length
            for other_end, other_template_end, other_covered, other_start in recent:
                on, template_on = end - other_end, template_end - other_template_end
                if on > 0 < template_on and max(on, template_on) - length <= MOST_SKIPPED:
                    covered, start = max((covered, start), (other_covered + min(length, on, template_on), other_start))
            recent.append((end, template_end, covered, start))
            if covered >= LEAST_SHARE * size:
                chains.append((start, end, covered))
        kept: list[tuple[int, int, int]] = []
        for start, end, covered in sorted(chains):
            if kept and start < kept[-1][1]:
                kept[-1] = max(kept[-1], (start, end, covered), key=lambda chain: chain[2])
            else:
                kept.append((start, end, covered))
        for start, end, covered in kept:
            yield self._labels[template], start, end, covered / size


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
) -> DataFrame:
    """``(doc_id, n_words, phrases, spans)`` of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``phrases`` holds the label and first word of every place where a phrase stands; ``spans`` the
    stretches of words that cover at least ``LEAST_SHARE`` of a license text, with that share.
    Words count from 0 and ends are exclusive. A null or empty text has no words and nothing in
    it; repeated rows and rows without an id are returned as often as they occur.
    """
    ship_package(docs.sparkSession)
    finder = LicenseFinder(templates, phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = lower_words(text.as_py() or b"")
                rows.append((len(words), *finder(words)))
            counts, found, spans = zip(*rows) if rows else ((), (), ())
            columns = [
                batch.column(0),
                pa.array(counts, pa.int64()),
                pa.array([[{"label": p[0], "start": p[1]} for p in f] for f in found], _PHRASES),
                pa.array([[dict(zip(("label", "start", "end", "share"), s)) for s in f] for f in spans], _SPANS),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "phrases", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary")).mapInArrow(run, SCHEMA)
