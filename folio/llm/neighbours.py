"""Approximate nearest neighbours with an inverted multi-index.

Each half of the vectors is quantised on its own, so a few centroids for each half name many cells:
the pairs of a first and a second centroid. A search goes through the pairs in the order of their
summed distance to the query's halves and stops once the cells passed hold a given share of all
entries; those entries are ranked again by their exact inner product.

Entries and queries are cut into blocks, and one task handles one block of either, so a cell or a
set of queries of any size is spread over many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.tables import stored
from folio.session import ship_package

#: Centroids for each half, and the number of vectors they are fitted to.
CENTROIDS, FIT_ROWS = 16, 5000
#: Share of all entries whose cells a search visits.
SHARE = 0.7
BLOCK_ENTRIES, BLOCK_QUERIES = 4096, 512


def fit_centroids(vectors: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """``k`` centroids by Lloyd's method, started from vectors spread over the given order."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(rounds):
        nearest = _distances(vectors, centroids).argmin(axis=1)
        for i in np.unique(nearest):
            centroids[i] = vectors[nearest == i].mean(axis=0)
    return centroids


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances less each vector's own square, which does not change their order."""
    return (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T


def cells_to_visit(first: np.ndarray, second: np.ndarray, entries: np.ndarray, enough: float) -> np.ndarray:
    """Which pairs of centroids a query visits, given its distances to either half's centroids.

    ``entries`` counts the entries of each pair. A heap holds the next pair of each first centroid.
    """
    visited, passed = np.zeros(entries.shape, bool), 0
    a, b = first.argsort(kind="stable"), second.argsort(kind="stable")
    heap = [(first[a[0]] + second[b[0]], 0, 0)]
    while heap and passed < enough:
        _, i, j = heapq.heappop(heap)
        visited[a[i], b[j]] = True
        passed += entries[a[i], b[j]]
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return visited


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` without rows that have no id or a vector that is null, zero or not all finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.where(F.col("vec_id").isNotNull() & finite & some)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = SHARE, centroids: int = CENTROIDS
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows of ``vectors`` found for each query.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored. ``score`` is the
    inner product of the original vectors in double precision; ranks start at 1 and ties go to
    the smaller id. A query never finds a row with its own id. Rows without an id, with a vector that
    is null or zero or holds a null or non-finite number, or of another length than most, take no
    part on either side. Repeated rows count once. With fewer than ``k`` candidates all are returned.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    valid = usable(vectors)
    lengths = valid.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimension = lengths["n"]
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    valid = valid.where(F.size("embedding") == dimension).distinct()
    valid = valid.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1).drop("place")

    sample = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).collect()
    half = dimension // 2
    fitted = np.array([row["embedding"] for row in sample])
    first, second = fit_centroids(fitted[:, :half], centroids), fit_centroids(fitted[:, half:], centroids)

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), dimension)
            near = [_distances(vectors[:, :half], first).argmin(axis=1), _distances(vectors[:, half:], second).argmin(axis=1)]
            columns = [*batch.columns, *(pa.array(n.astype(np.int32)) for n in near)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "embedding", "first", "second"])

    index = stored(valid.mapInArrow(quantise, "vec_id long, embedding array<double>, first int, second int"), "multi-index")
    entries = np.zeros((len(first), len(second)), np.int64)
    for a, b, n in index.groupBy("first", "second").count().collect():  # a row for each cell at most
        entries[a, b] = n
    enough = max(share * entries.sum(), k + 1)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), dimension)
            to_first, to_second = _distances(vectors[:, :half], first), _distances(vectors[:, half:], second)
            visits = np.stack([cells_to_visit(a, b, entries, enough) for a, b in zip(to_first, to_second)])
            query, cell = np.nonzero(visits.any(axis=2))
            taken = pa.array(query)
            seconds = pa.array([np.flatnonzero(v).astype(np.int32) for v in visits[query, cell]], pa.list_(pa.int32()))
            columns = [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(cell.astype(np.int32)), seconds]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "embedding", "first", "seconds"])

    asked = usable(queries).where(F.size("embedding") == dimension).distinct()
    routes = asked.mapInArrow(route, "query_id long, embedding array<double>, first int, seconds array<int>")
    n_queries = asked.count()

    def block(column: str, sizes: list[int], most: int):
        blocks = F.array(*[F.lit(max(1, -(-int(n) // most))) for n in sizes])
        return F.pmod(F.xxhash64(column), blocks[F.col("first")]).alias("block")

    entry_blocks = index.groupBy("first", block("vec_id", entries.sum(axis=1), BLOCK_ENTRIES)).agg(
        F.collect_list(F.struct("vec_id", "embedding", "second")).alias("entries")
    )
    query_blocks = routes.groupBy("first", block("query_id", [n_queries] * len(first), BLOCK_QUERIES)).agg(
        F.collect_list(F.struct("query_id", "embedding", "seconds")).alias("queries")
    )
    pairs = query_blocks.drop("block").join(entry_blocks.drop("block"), "first").select("queries", "entries")

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, entries in zip(batch.column(0), batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    list(map(pa.array, _nearest_in_block(queries.values, entries.values, dimension, k))),
                    ["query_id", "vec_id", "score"],
                )

    found = pairs.mapInArrow(rerank, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _nearest_in_block(queries: pa.StructArray, entries: pa.StructArray, dimension: int, k: int) -> list[np.ndarray]:
    """Ids and scores of each query's ``k`` nearest entries among the cells that it visits."""
    query_ids, asked = queries.field("query_id").to_numpy(), _matrix(queries.field("embedding"), dimension)
    ids, vectors = entries.field("vec_id").to_numpy(), _matrix(entries.field("embedding"), dimension)
    second = entries.field("second").to_numpy()
    seconds = queries.field("seconds")
    visits = np.zeros((len(query_ids), int(max(second.max(), *seconds.flatten().to_numpy())) + 1), bool)
    visits[np.repeat(np.arange(len(query_ids)), np.diff(seconds.offsets.to_numpy())), seconds.flatten().to_numpy()] = True
    allowed = visits[:, second] & (query_ids[:, None] != ids[None, :])
    rough = np.where(allowed, asked @ vectors.T, -np.inf)
    last = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(rough), -np.inf)
    # The product of matrices may round equal scores differently; all that could be equal are summed alike.
    query, entry = np.nonzero(allowed & (rough >= (last - 1e-9 * np.maximum(1, np.abs(last)))[:, None]))
    score = (asked[query] * vectors[entry]).sum(axis=1)
    order = np.lexsort((ids[entry], -score, query))
    query, entry, score = query[order], entry[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    kept = place < k
    return [query_ids[query[kept]], ids[entry[kept]], score[kept]]
