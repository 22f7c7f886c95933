"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's 64-bit fingerprint sets each bit that is set in over half of its shingles' hashes.
Two documents are linked when their fingerprints differ in a few bits at most, and a group is
everything reachable over such links.

Comparing all fingerprints would grow with the square of the corpus. Fingerprints within
``distance`` bits agree wholly in at least two of ``distance + 2`` blocks of bits, so every pair
worth comparing meets in a bucket named by two of its blocks. Inside a bucket a BK-tree (children
keyed by their Hamming distance to the parent) is searched along the edges within the radius only.
A bucket of any size is cut into shards whose pairs are spread over tasks, so no task holds more
than two shards at a time. No bucket, candidate or link is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from folio.llm.components import connected_components
from folio.llm.tables import stored
from folio.session import ship_package

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_ROWS = 2048
_BATCH_ROWS = 1 << 15
_QUERY_ROWS = 512
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of UTF-8 ``text``, A-Z lower-cased; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxh64_intdigest(b" ".join(words), 42)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), "<u8", n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, _HASHES_AT_ONCE):
        octets = hashes[at : at + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, doc_id: Column | str = "doc_id") -> DataFrame:
    """``(doc_id, code)``: the fingerprint of each document, as a signed long. Null text has no words."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter(
                (fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    rows = docs.select(key.cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, code long")


def plant_trees(codes: np.ndarray, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BK-trees over ``codes``, one for each distinct value of ``root`` (the index of each tree's root).

    Returns the sorted edge keys ``parent * 65 + distance`` and the child on each. All trees grow
    together, a level at a time: of the codes that reach a node at the same distance, the first
    becomes the child on that edge and the others go on to it.
    """
    at = root.copy()
    left = np.flatnonzero(root != np.arange(len(codes)))
    keys, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while left.size:
        key = at[left] * 65 + np.bitwise_count(codes[left] ^ codes[at[left]])
        key, first, which = np.unique(key, return_index=True, return_inverse=True)
        keys.append(key)
        children.append(left[first])
        at[left] = left[first][which]
        left = np.delete(left, first)
    key, child = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(key)
    return key[order], child[order]


def near_codes(
    codes: np.ndarray, root: np.ndarray, edges: np.ndarray, children: np.ndarray, queries: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(query, found)`` of indices whose codes differ in ``radius`` bits at most."""
    query, node, found = queries, root[queries], []
    while query.size:
        away = np.bitwise_count(codes[query] ^ codes[node]).astype(np.int64)
        hit = away <= radius
        found.append((query[hit], node[hit]))
        # By the triangle inequality only children at a distance within the radius of `away` can match.
        low = np.searchsorted(edges, node * 65 + np.maximum(away - radius, 0))
        n = np.searchsorted(edges, node * 65 + np.minimum(away + radius, 64), "right") - low
        start = np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])), n)
        query, node = np.repeat(query, n), children[start + np.arange(len(start))]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _unite(top: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Record in ``top`` (each index's smallest known companion) that ``a`` and ``b`` belong together."""
    while (apart := top[a] != top[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(top, np.maximum(top[a], top[b]), np.minimum(top[a], top[b]))
        while (top[top] != top).any():
            top[:] = top[top]


def links_in_buckets(bucket: np.ndarray, codes: np.ndarray, ids: np.ndarray, radius: int) -> np.ndarray:
    """Rows ``(id, smallest linked id of the bucket)`` for ids linked inside a bucket.

    ``bucket`` is sorted, and ``ids`` ascend within each bucket.
    """
    _, first, which = np.unique(bucket, return_index=True, return_inverse=True)
    root, top = first[which], np.arange(len(codes))
    edges, children = plant_trees(codes, root)
    for at in range(0, len(codes), _QUERY_ROWS):
        queries = np.arange(at, min(at + _QUERY_ROWS, len(codes)))
        _unite(top, *near_codes(codes, root, edges, children, queries, radius))
    moved = np.flatnonzero(top != np.arange(len(codes)))
    return np.stack([ids[moved], ids[top[moved]]])


def _linker(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: np.ndarray) -> pa.RecordBatch:
            found = links_in_buckets(rows[0], rows[1].view(np.uint64), rows[2], radius)
            return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])

        held = np.empty((3, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([batch.column(i).to_numpy() for i in range(3)])], axis=1)
            if held.shape[1] >= _BATCH_ROWS:  # the last bucket may go on in the next batch
                cut = np.searchsorted(held[0], held[0][-1])
                if cut:
                    yield links(held[:, :cut])
                    held = held[:, cut:]
        if held.shape[1]:
            yield links(held)

    return run


def code_links(codes: DataFrame, distance: int = MAX_DISTANCE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(a, b)`` links between the ids of distinct ``(id, code)`` rows that connect all codes within ``distance``."""
    cuts = [64 * i // (distance + 2) for i in range(distance + 3)]
    blocks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(cuts, cuts[1:])]
    masks = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(blocks, 2)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("code").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    keyed = codes.select("id", "code", F.explode(keys).alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shards = F.ceil(F.col("n") / F.lit(shard_rows)).cast("long")
    own = F.pmod(F.xxhash64("code", F.lit(1)), F.col("shards"))
    # Each shard of a bucket meets each other shard in one place; an ordinary bucket is one shard.
    meeting = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))
    placed = (
        keyed.join(shared, "bucket")
        .withColumn("shards", shards)
        .withColumn("own", own)
        .withColumn("other", meeting)
        .select(
            F.when(F.col("shards") == 1, F.col("bucket"))
            .otherwise(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
            .alias("bucket"),
            "code",
            "id",
        )
    )
    gathered = placed.repartition("bucket").sortWithinPartitions("bucket", "id")
    return gathered.mapInArrow(_linker(distance), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``fingerprint`` is 16
    lower-case hex digits; ``component_id`` is the smallest ``doc_id`` reachable over links of at
    most ``distance`` differing bits, the document itself included. Shingles are ``shingle_words``
    words (a shorter text is one shingle). Texts that are null or hold no word have fingerprint
    zero and link like any other. Rows repeating a ``doc_id`` are returned as often as they occur.
    Rows without a ``doc_id`` get the group of their fingerprint, or null where no row of the
    fingerprint has an id. An empty table gives an empty result.
    """
    codes = stored(fingerprints(docs, shingle_words), "fingerprints")
    texts = codes.groupBy("code").agg(F.min("doc_id").alias("id"))
    groups = connected_components(code_links(texts.where("id is not null"), distance))
    labelled = texts.join(groups, texts["id"] == groups["node"], "left").select(
        "code", F.coalesce("component", "id").alias("component_id")
    )
    return codes.join(labelled, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``docs`` without near duplicates: one document of each group stays, that with the smallest id.

    Documents without a ``doc_id`` are compared like all others and stay only where a group has
    nothing else. Different texts under one ``doc_id`` are different documents; of rows alike in id
    and text one stays.
    """
    row = F.xxhash64("doc_id", "text")
    codes = stored(fingerprints(docs, shingle_words, row).withColumnRenamed("doc_id", "row"), "row-fingerprints")
    texts = codes.select("code").distinct()
    groups = connected_components(code_links(texts.select(F.col("code").alias("id"), "code"), distance))
    labelled = texts.join(groups, texts["code"] == groups["node"], "left").select("code", F.coalesce("component", "code").alias("component"))
    ids = docs.select(row.alias("row"), F.col("doc_id").cast("long").alias("doc_id")).distinct()
    rows = codes.distinct().join(labelled, "code").join(ids, "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    kept = stored(rows.groupBy("component").agg(first).select("first.row"), "kept-rows")
    # Most rows stay and stand once, so the text is joined with the few others, which can be broadcast.
    counts = codes.groupBy("row").agg(F.count(F.lit(1)).alias("n"))
    others = counts.join(kept.select("row", F.lit(True).alias("stays")), "row", "left").where("stays is null or n > 1")
    others = stored(others, "other-rows")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), row.alias("row")).join(others, "row", "left")
    once = packed.where("n is null").select("document.*")
    if others.where("stays").isEmpty():
        return once
    # Only rows that repeat another one are shuffled to drop the copies.
    return once.unionByName(packed.where("stays").dropDuplicates(["row"]).select("document.*"))
