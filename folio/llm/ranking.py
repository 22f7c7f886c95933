"""Ranked lexical search: the best documents for each of many queries.

Documents are cut into blocks, each with an inverted index of the terms that some query asks for.
A block answers a query in two ways at once. Its short lists are added up term by term into
accumulators; these then act as one more list with a bound, beside the long lists, in a search that
goes document by document. Lists whose bounds together can't reach the best scores so far are
skipped: they are only looked up for documents that another list brings up.

Scores are whole numbers made from a term's weight and a document's length, so they don't depend
on the order in which they are added. Nothing is left out: blocks, lists and documents are only
skipped when they can't be among the best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.tables import stored
from folio.llm.words import lower_words
from folio.session import ship_package

#: Postings of a block, and bytes of query text searched for at a time.
BLOCK_POSTINGS, QUERY_BYTES = 250_000, 16 << 20
#: A list is long if it holds this share of a block's documents.
LONG_SHARE = 0.05
_FIRST_DOCUMENTS = 512

_INDEX = (
    "doc_ids array<long>, n_terms array<int>, n_filled long, all_terms long, "
    "terms array<int>, counts array<int>, documents array<int>, times array<int>"
)
_FOUND = "item_id long, doc_id long, score long"


def _index_blocks(terms: Mapping[bytes, int]):
    """Arrow function: documents to blocks with the postings of ``terms``, sorted by term and document."""

    def block(ids: list[int], lengths: list[int], found: list[Counter]) -> pa.RecordBatch:
        sizes = [len(f) for f in found]
        term = np.fromiter((t for f in found for t in f), np.int32, sum(sizes))
        times = np.fromiter((n for f in found for n in f.values()), np.int32, sum(sizes))
        documents = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        order = np.argsort(term, kind="stable")
        distinct, counts = np.unique(term, return_counts=True)
        filled = sum(n > 0 for n in lengths)
        row = [ids, lengths, filled, sum(lengths), distinct, counts.astype(np.int32), documents[order], times[order]]
        names = ["doc_ids", "n_terms", "n_filled", "all_terms", "terms", "counts", "documents", "times"]
        types = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.int64(), *[pa.list_(pa.int32())] * 4]
        return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, found, postings = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = lower_words(text.as_py() or b"")
                asked = Counter(map(terms.get, words))
                del asked[None]
                ids.append(doc_id)
                lengths.append(len(words))
                found.append(asked)
                postings += len(asked) + 1
                if postings >= BLOCK_POSTINGS:
                    yield block(ids, lengths, found)
                    ids, lengths, found, postings = [], [], [], 0
        if ids:
            yield block(ids, lengths, found)

    return run


class Best:
    """The ``k`` best documents of a query so far: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The lowest score that can still get in; equal ones may, by their id."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]


def search_block(lists: Sequence[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: Best) -> None:
    """Add to ``best`` what a block has for one query.

    ``lists`` holds each term's documents, ascending positions in ``ids``, and what the term adds
    to their scores.
    """
    long = [(d, s) for d, s in lists if len(d) > LONG_SHARE * len(ids)]
    short = [(d, s) for d, s in lists if len(d) <= LONG_SHARE * len(ids)]
    if short:  # term at a time
        documents, at = np.unique(np.concatenate([d for d, _ in short]), return_inverse=True)
        sums = np.zeros(len(documents), np.int64)
        np.add.at(sums, at, np.concatenate([s for _, s in short]))
        long.append((documents, sums))
    bounds = np.array([s.max() for _, s in long], np.int64)
    order = np.argsort(bounds, kind="stable")
    lists, reach = [long[i] for i in order], np.cumsum(bounds[order])
    first, size = 0, _FIRST_DOCUMENTS
    while first < len(ids):  # document at a time, some documents in a row
        skipped = int(np.searchsorted(reach, best.least))  # lists that can't bring up a document by themselves
        if skipped == len(lists):
            return
        last = min(first + size, len(ids))
        sums = np.zeros(last - first, np.int64)
        for documents, scores in lists[skipped:]:
            low, high = np.searchsorted(documents, (first, last))
            sums[documents[low:high] - first] += scores[low:high]
        rest = int(reach[skipped - 1]) if skipped else 0
        left = np.flatnonzero((sums > 0) & (sums + rest >= best.least))
        sums, left = sums[left], left + first
        for n in range(skipped - 1, -1, -1):
            if not left.size:
                break
            documents, scores = lists[n]
            at = np.minimum(np.searchsorted(documents, left), len(documents) - 1)
            sums = sums + np.where(documents[at] == left, scores[at], 0)
            near = sums + (int(reach[n - 1]) if n else 0) >= best.least
            sums, left = sums[near], left[near]
        if left.size:
            best.add(ids[left], sums)
        first, size = last, size * 4


def _search_blocks(items: list[tuple[int, list[int]]], weights: np.ndarray, filled: int, all_terms: int, k: int):
    """Arrow function: index blocks to the best documents of each item among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in items]
        for batch in batches:
            for row in range(batch.num_rows):
                ids, lengths, terms, counts, documents, times = (
                    batch.column(name)[row].values.to_numpy(zero_copy_only=False)
                    for name in ("doc_ids", "n_terms", "terms", "counts", "documents", "times")
                )
                length = 100 - 90 + (90 * lengths.astype(np.int64) * filled) // all_terms
                times = times.astype(np.int64)
                scores = np.repeat(weights[terms], counts) * ((1_000_000_000 * times) // (1000 * times + 8 * length[documents]))
                ends = np.cumsum(counts)
                place = dict(zip(terms.tolist(), zip((ends - counts).tolist(), ends.tolist())))
                for (_, asked), found in zip(items, best):
                    lists = [place[t] for t in asked if t in place]
                    if lists:
                        search_block([(documents[a:b], scores[a:b]) for a, b in lists], ids, found)
        for (item_id, _), found in zip(items, best):
            columns = [np.full(len(found.ids), item_id), found.ids, found.scores]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return run


def _some_items(items: DataFrame) -> Iterator[list[tuple[int, set[bytes]]]]:
    """The terms of each item, in lists of bounded size; an item with several texts has the terms of all."""
    held, size = [], 0
    texts = items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id"))
    for row in texts.agg(F.collect_set("text").alias("texts")).toLocalIterator():
        held.append((row["item_id"], {word for text in row["texts"] for word in lower_words(text.encode())}))
        size += sum(map(len, row["texts"]))
        if size >= QUERY_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents of ``docs`` that match each item best.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``; other columns are
    ignored. Only documents with a score above 0 are returned; equal scores go by ascending id.
    Rows without an id take no part; a null or empty text has no terms. Documents that repeat an id
    count as often as they occur; items that do are one item with all their terms.

    Items are searched for in lists of bounded size, each in one pass over the documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary"))
    results = [spark.createDataFrame([], _FOUND)]
    for some in _some_items(items):
        terms: dict[bytes, int] = {}
        asked = [(item_id, sorted({terms.setdefault(word, len(terms)) for word in words})) for item_id, words in some]
        index = stored(rows.mapInArrow(_index_blocks(terms), _INDEX), "ranking-index")
        filled, all_terms = index.agg(F.sum("n_filled"), F.sum("all_terms")).first()
        if not all_terms:
            continue
        weights = np.zeros(len(terms), np.int64)
        lists = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("list"))
        for term, found in lists.groupBy("list.terms").agg(F.sum("list.counts")).collect():  # a row for each term asked for
            weights[term] = math.floor(1000 * math.log((2 * filled + 2) / (2 * found + 1)))
        results.append(index.mapInArrow(_search_blocks(asked, weights, filled, all_terms, k), _FOUND))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
