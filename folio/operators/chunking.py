"""Embedded objects stored as chunks that are cut where their content says so.

A chunk ends where a rolling hash of the last 48 bytes is small, so a byte that is put in or taken
out moves the borders next to it only. Nearly equal payloads thus share most of their chunks, and
each distinct chunk is stored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.session import ship_package

#: Multiplier of the rolling hash, the value that it must stay below at a border, and the limits of a chunk.
MULTIPLIER, BORDER_BELOW, LEAST_BYTES, MOST_BYTES = 263, 1 << 22, 256, 16384


def rolling_hashes(data: bytes) -> np.ndarray:
    """For each byte the sum of the last 48 bytes b(i-k) * MULTIPLIER^k, modulo 2^32.

    Sums over 1, 2, 4, ... bytes are put together from those over half as many.
    """
    def joined(near: np.ndarray, far: np.ndarray, distance: int) -> np.ndarray:
        out = near.copy()
        out[distance:] += far[: max(0, len(far) - distance)] * np.uint32(pow(MULTIPLIER, distance, 1 << 32))
        return out

    sums = {1: np.frombuffer(data, np.uint8).astype(np.uint32)}
    for size in (1, 2, 4, 8, 16):
        sums[2 * size] = joined(sums[size], sums[size], size)
    return joined(sums[32], sums[16], 32)


def chunk_ends(data: bytes) -> list[int]:
    """Where each chunk of ``data`` ends, exclusive."""
    borders, ends, start = np.flatnonzero(rolling_hashes(data) < BORDER_BELOW) + 1, [], 0
    while start < len(data):
        at = np.searchsorted(borders, start + LEAST_BYTES)
        start = min(start + MOST_BYTES, len(data), *borders[at : at + 1].tolist())
        ends.append(start)
    return ends


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: ``(asset_id, payload)`` to ``(asset_id, chunk_no, start, length, digest)``."""
    for batch in batches:
        rows = []
        for asset_id, payload in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = payload.as_py()
            ends = chunk_ends(data)
            for n, (start, end) in enumerate(zip([0, *ends], ends), start=1):
                rows.append((asset_id, n, start, end - start, sha256(data[start:end]).hexdigest()))
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.string()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)]
        yield pa.RecordBatch.from_arrays(columns, ["asset_id", "chunk_no", "start", "length", "digest"])


def write_chunks(assets: DataFrame, folder: str) -> None:
    """Store the payloads of ``assets`` in ``folder`` as chunks, each distinct one once.

    ``assets`` has a unique ``asset_id``, ``referenced`` and ``payload``; objects that nothing refers to
    and those without bytes are left out.
    """
    spark = assets.sparkSession
    ship_package(spark)
    kept = assets.where(F.col("referenced") & (F.octet_length("payload") > 0)).select(F.col("asset_id").cast("long"), "payload")
    cuts = kept.mapInArrow(_cut, "asset_id long, chunk_no int, start int, length int, digest string")
    cuts.write.parquet(f"{folder}/cuts")  # narrow: payloads are only moved to write their new chunks

    placed = spark.read.parquet(f"{folder}/cuts")
    first = placed.groupBy("digest").agg(F.min(F.struct("asset_id", "chunk_no")).alias("first"))
    stored = F.struct("asset_id", "chunk_no") == F.col("first")
    placed.join(first, "digest").select("asset_id", "chunk_no", "start", "length", "digest", stored.alias("stored")).write.parquet(f"{folder}/recipes")

    data = F.substring("payload", F.col("start") + 1, F.col("length"))
    needed = read_recipes(spark, folder, "start").where("stored").groupBy("asset_id")
    needed = needed.agg(F.collect_list(F.struct("digest", "start", "length")).alias("cuts"))
    kept.join(needed, "asset_id").select("payload", F.inline("cuts")).select("digest", data.alias("data")).write.parquet(f"{folder}/chunks")


def read_recipes(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    """``(asset_id, chunk_no, length, digest, stored)``: which chunks make up each payload, and where each was first seen."""
    return spark.read.parquet(f"{folder}/recipes").select("asset_id", "chunk_no", "length", "digest", "stored", *more)


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """``(asset_id, payload)`` of all stored objects, put together from their chunks."""
    chunks = read_recipes(spark, folder).join(spark.read.parquet(f"{folder}/chunks"), "digest")
    parts = F.array_sort(F.collect_list(F.struct("chunk_no", "data")))
    # Joining hexadecimal text is linear in the payload; joining bytes one by one would not be.
    whole = F.unhex(F.array_join(F.transform(parts, lambda p: F.hex(p["data"])), ""))
    return chunks.groupBy("asset_id").agg(whole.alias("payload"))
