"""Hard negatives: rows of another label that are nearly as close to an anchor as its own positives.

Both searches are threshold joins over an inverted index. For a threshold, each row leaves out of
the index as many leading dimensions as its norm over them allows without reaching the threshold;
what is indexed is added up a few dimensions at a time, and rows whose sum and remaining norm
together stay below the threshold are dropped. The rows left get their exact score. The threshold
starts high and is lowered until the windows of the anchor are full or nothing is left below it.

Anchors are sent to the rows in lists of bounded size, and every task keeps the best rows of its
part for each anchor. So rows are never moved, whatever their labels and however many are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.tables import stored
from folio.session import ship_package

#: Thresholds as shares of the product of the anchor's norm and the largest norm among the rows.
THRESHOLDS = (0.5, 0.35, 0.25, 0.15, 0.05)
#: Bytes of anchor vectors searched for at a time.
ANCHOR_BYTES = 8 << 20
#: Rows are dropped when all but a quarter, and again when all but an eighth of the dimensions are added up.
_STOPS = (4, 8)
_ROWS_AT_ONCE, _ANCHORS_AT_ONCE = 8192, 64
_FOUND = "anchor_id long, positive_id long, found_id long, score long"


class ThresholdIndex:
    """Dimension lists over ``vectors`` for inner products of at least ``share`` times the norms.

    Rows are sorted by the first dimension that they are indexed from, so the list of a dimension is a
    leading part of the sorted rows.
    """

    def __init__(self, vectors: np.ndarray, share: float):
        prefix = np.sqrt(np.cumsum(vectors**2, axis=1))
        self.least = share * prefix[:, -1].max(initial=0)
        left_out = (prefix < self.least * (1 - 1e-9)).sum(axis=1)
        order = np.argsort(left_out, kind="stable")
        self._rows = order[: np.searchsorted(left_out[order], vectors.shape[1])]  # others can't reach the threshold
        from_ = left_out[self._rows]
        norms = np.concatenate([np.zeros((len(vectors), 1)), prefix], axis=1)[self._rows]
        self._lists = np.where(np.arange(vectors.shape[1])[:, None] >= from_, vectors[self._rows].T, 0)
        # After each group of dimensions, from the last to the first: what a row's sum still misses, and its norm there.
        self._stops = [vectors.shape[1] // part for part in _STOPS]
        self._missing = [np.maximum(from_, stop) for stop in self._stops]
        self._norms = [norms[np.arange(len(norms)), missing] for missing in self._missing]

    def candidates(self, anchors: np.ndarray) -> Iterator[np.ndarray]:
        """For each anchor the positions of all rows whose inner product with it reaches the threshold, and of some others."""
        norms = np.concatenate([np.zeros((len(anchors), 1)), np.sqrt(np.cumsum(anchors**2, axis=1))], axis=1)
        first, *later = self._stops
        for anchor, norm, sums in zip(anchors, norms, anchors[:, first:] @ self._lists[first:]):
            least, before = self.least * norm[-1] * (1 - 1e-9), first
            near = np.flatnonzero(sums + norm[self._missing[0]] * self._norms[0] >= least)
            alive, sums = near, sums[near]
            for n, stop in enumerate(later, start=1):
                sums = sums + anchor[stop:before] @ self._lists[stop:before, alive]
                near = np.flatnonzero(sums + norm[self._missing[n][alive]] * self._norms[n][alive] >= least)
                alive, sums, before = alive[near], sums[near], stop
            yield self._rows[alive]


class BestWithin:
    """The ``k`` best rows with a score of ``low`` to ``high`` hundredths: highest score first, then smallest id."""

    def __init__(self, k: int, low: float = -np.inf, high: float = np.inf):
        self.k, self.low, self.high = k, low, high
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0)

    @property
    def last(self) -> float:
        """The lowest score that can still get in."""
        return self.scores[-1] if len(self.scores) == self.k else self.low / 100

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        inside = (self.low <= 100 * scores) & (100 * scores <= self.high) & (scores >= self.last)
        if inside.any():
            ids, scores = np.concatenate([self.ids, ids[inside]]), np.concatenate([self.scores, scores[inside]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[order], scores[order]


def _fill(windows: list[list[BestWithin]], labels: list[int], ids: list[int], anchors: np.ndarray, indexes: _Indexes, alike: bool) -> None:
    """Fill the windows of some anchors from one part of the rows, lowering the threshold as far as each needs.

    With ``alike`` only other rows of an anchor's label can get in, and otherwise only rows of another label.
    """
    norms = np.sqrt((anchors**2).sum(axis=1))
    above = np.full(len(anchors), np.inf)
    for share in (*THRESHOLDS, None):
        asked = []
        for n, own in enumerate(windows):
            needed = min(window.last for window in own)
            full = all(len(window.ids) == window.k for window in own)
            # A full window needs all rows down to its last; a lower threshold finds them in one go.
            too_high = full and share not in (THRESHOLDS[-1], None) and share * indexes.largest * norms[n] > needed
            # Every row is as near to a vector of zeros, so only comparing all will do.
            if above[n] > needed and not too_high and (norms[n] > 0 or share is None):
                asked.append(n)
        if not asked:
            continue
        everything = np.arange(len(indexes.ids))
        found = indexes[share].candidates(anchors[asked]) if share else (everything for _ in asked)
        for n, near in zip(asked, found):
            near = near[(indexes.labels[near] == labels[n]) == alike]
            scores = indexes.vectors[near] @ anchors[n]
            least = share * indexes.largest * norms[n] if share else -np.inf
            new = (scores >= least) & (scores < above[n]) & (indexes.ids[near] != ids[n])
            for window in windows[n]:
                window.add(indexes.ids[near[new]], scores[new])
            above[n] = least


class _Indexes(dict):
    """The threshold indexes over some rows, each made when first asked for."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.largest = np.sqrt((vectors**2).sum(axis=1)).max()

    def __missing__(self, share: float) -> ThresholdIndex:
        self[share] = ThresholdIndex(self.vectors, share)
        return self[share]


def _search(anchors: list[tuple[int, int, np.ndarray]], positives: dict[int, list[tuple[int, int]]] | None, k: int, low: int, high: int):
    """Arrow function: rows to the best ones in each anchor's windows, one for all positives or one for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if positives is None:
            windows = [{anchor_id: BestWithin(k)} for anchor_id, _, _ in anchors]
        else:
            windows = [{p: BestWithin(k, low * s, high * s) for p, s in positives.get(a, [])} for a, _, _ in anchors]
        open_ = [(own, anchor) for own, anchor in zip(windows, anchors) if own]
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS_AT_ONCE):
                batch = whole.slice(at, _ROWS_AT_ONCE)
                vectors = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                indexes = _Indexes(batch.column(0).to_numpy(), batch.column(1).to_numpy(), vectors)
                for first in range(0, len(open_), _ANCHORS_AT_ONCE):
                    own, some = zip(*open_[first : first + _ANCHORS_AT_ONCE])
                    ids, own_labels, matrix = zip(*some)
                    _fill([list(w.values()) for w in own], own_labels, ids, np.stack(matrix), indexes, positives is None)
        rows = [(a, p, window) for (a, _, _), own in zip(anchors, windows) for p, window in own.items() if len(window.ids)]
        sizes = [len(window.ids) for _, _, window in rows]
        columns = [np.repeat(np.array([r[i] for r in rows], np.int64), sizes) for i in (0, 1)]
        columns += [np.concatenate([getattr(w, name) for _, _, w in rows] or [[]]).astype(np.int64) for name in ("ids", "scores")]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "positive_id", "found_id", "score"])

    return run


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, vector)`` with each component x as floor(256 x), without rows that lack a value anywhere."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))


def _some_anchors(anchors: DataFrame) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """``(id, label, vector)`` of the anchors, in lists of bounded size."""
    held, size = [], 0
    for row in anchors.toLocalIterator():
        held.append((row["vec_id"], row["label"], np.array(row["vector"])))
        size += held[-1][2].nbytes
        if size >= ANCHOR_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _best(found: DataFrame, by: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, n_positives: int = 5, k: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for each row of ``anchors``.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``, ``anchors`` the ``vec_id`` of some of
    its rows; other columns are ignored. A score is the inner product of two rows, whose components
    x count as floor(256 x); it is exact below 2^53. An anchor's positives are the ``n_positives``
    best other rows of its label. For each of them the ``k`` best rows of other labels are returned
    whose score is ``low`` to ``high`` hundredths of the positive's. Ties go to the smaller id.

    Rows with a null id or label, with a vector that is null, empty or holds a null or non-finite
    number, or of another length than most, take no part. Repeated rows count once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = stored(usable(vectors).distinct(), "labelled-vectors")
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if lengths is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("vector") == lengths["n"])
    parts = [spark.createDataFrame([], result)]
    for some in _some_anchors(rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")):
        nearest = _best(rows.mapInArrow(_search(some, None, n_positives, low, high), _FOUND), ["anchor_id"], n_positives)
        positives: dict[int, list[tuple[int, int]]] = {}
        for row in nearest.collect():  # a few rows for each anchor of the list
            positives.setdefault(row["anchor_id"], []).append((row["found_id"], row["score"]))
        scores = spark.createDataFrame(
            [(a, p, s) for a, own in positives.items() for p, s in own], "anchor_id long, positive_id long, positive_score long"
        )
        found = _best(rows.mapInArrow(_search(some, positives, k, low, high), _FOUND), ["anchor_id", "positive_id"], k)
        parts.append(
            found.join(scores, ["anchor_id", "positive_id"]).select(
                "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
