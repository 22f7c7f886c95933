"""Embedded objects of merged documents: scrubbing, sharing identical objects, recompression.

An asset table holds one row per object: ``asset_id``, owning ``path``, ``kind``, ``referenced``
and ``payload`` bytes. An asset belongs to the merge group of its document (see
:func:`folio.operators.assemble.with_merge_group`); assets of documents without a group are not
part of any merge.

Sharing identical objects is content addressing: objects of one group and kind with equal bytes
(null payloads equal each other) collapse onto the smallest ``asset_id``. The grouping key is the
SHA-256 digest with the byte length, so only 40 bytes per object are shuffled, never payloads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from folio.operators.assemble import with_merge_group
from folio.session import checkpoint_dir, ship_package

# Kinds that a scrub drops at both levels and compaction at the full one: interactive objects that point into the source document.
ALWAYS_DROPPED = ("link", "annotation", "widget")
# Kinds the full level also drops: document-level extras.
FULL_ALSO_DROPPED = ("metadata", "thumbnail", "embedded_file")
# Binary streams the light level never merges.
BINARY_KINDS = ("image", "font")

MIN_RECOMPRESS_BYTES = 64 * 1024


def scrub_flags(assets: DataFrame) -> DataFrame:
    """``(asset_id, kind, kept_light, kept_full)``; kinds compare exactly. ``kept_full`` implies ``kept_light``."""
    light = ~F.col("kind").isin(*ALWAYS_DROPPED)
    full = light & ~F.col("kind").isin(*FULL_ALSO_DROPPED)
    return assets.select("asset_id", "kind", light.alias("kept_light"), full.alias("kept_full"))


def grouped_assets(assets: DataFrame, width: int = 4) -> DataFrame:
    """Assets with their merge group (``dir``, ``feature``, ``out_path``); assets without one are dropped."""
    return with_merge_group(assets, width).where(F.col("feature").isNotNull())


def content_key(payload: Column) -> Column:
    """Digest and length of the bytes; ``'null'`` for a null payload, so null payloads share one key."""
    digest = F.concat(F.sha2(payload, 256), F.lit(":"), F.octet_length(payload).cast("string"))
    return F.coalesce(digest, F.lit("null"))


def compact(assets: DataFrame, level: str = "light", width: int = 4) -> DataFrame:
    """``(asset_id, out_path, kind, canonical_id)`` of the objects a merge keeps at ``level``.

    ``none`` keeps every grouped object as its own canonical copy. ``light`` drops unreferenced
    objects and shares identical objects except images and fonts. ``full`` also drops links,
    annotations, widgets and the document-level kinds, and shares every remaining kind.
    """
    g = grouped_assets(assets, width)
    if level == "none":
        return g.select("asset_id", "out_path", "kind", F.col("asset_id").alias("canonical_id"))
    if level not in ("light", "full"):
        raise ValueError(f"unknown compaction level {level!r}")
    kept = g.where(F.coalesce(F.col("referenced"), F.lit(False)))
    if level == "full":
        kept = kept.where(~F.col("kind").isin(*ALWAYS_DROPPED, *FULL_ALSO_DROPPED))
    # Both sides of the join below read these narrow rows, so payloads are read and hashed once.
    keyed = kept.select("asset_id", "dir", "feature", "out_path", "kind", content_key(F.col("payload")).alias("_ck"))
    checkpoint_dir(assets.sparkSession)
    keyed = keyed.checkpoint(eager=True)
    shareable = ~F.col("kind").isin(*BINARY_KINDS) if level == "light" else F.lit(True)
    canon = keyed.where(shareable).groupBy("dir", "feature", "kind", "_ck").agg(F.min("asset_id").alias("_canonical"))
    # An equi-join on the content key; a key repeated by very many objects is split by adaptive
    # skew-join handling, since the other side holds one row per key.
    out = keyed.join(canon, ["dir", "feature", "kind", "_ck"], "left")
    return out.select(
        "asset_id", "out_path", "kind", F.coalesce("_canonical", "asset_id").alias("canonical_id"), "dir", "feature"
    )


def recompress_candidates(assets: DataFrame, min_bytes: int = MIN_RECOMPRESS_BYTES) -> DataFrame:
    """Images whose payload has at least ``min_bytes`` bytes (65,535 is not tried at the 64 KB gate)."""
    if min_bytes < 0:
        min_bytes = 0
    return assets.where(
        (F.col("kind") == "image") & F.col("payload").isNotNull() & (F.octet_length("payload") >= min_bytes)
    )


def zlib_codec(level: int = 9) -> Callable[[bytes], bytes]:
    """The default codec: DEFLATE (RFC 1950) at ``level``; results record ``encoding='zlib'``."""

    def encode(data: bytes) -> bytes:
        import zlib

        return zlib.compress(data, level)

    return encode


def recompress(
    assets: DataFrame,
    codec: Callable[[bytes], bytes] | None = None,
    encoding: str = "zlib",
    min_bytes: int = MIN_RECOMPRESS_BYTES,
) -> DataFrame:
    """Re-encode large images with ``codec``; keep a result only when strictly smaller.

    Returns every input asset with ``old_length``, ``new_length``, ``encoding`` (null when the
    bytes are unchanged) and ``status``: ``replaced``, ``kept`` (tried, not smaller), ``error``
    (the codec raised; bytes unchanged) or ``skipped`` (below the gate). The cheap gate runs in the
    JVM first; only candidate rows cross to Python, one Arrow batch at a time, and the others
    pass through, so no payload is shuffled.
    """
    codec = codec or zlib_codec()
    ship_package(assets.sparkSession)
    gate = (F.col("kind") == "image") & F.col("payload").isNotNull() & (F.octet_length("payload") >= max(min_bytes, 0))
    columns = [c for c in assets.columns if c != "payload"]
    base = assets.select(*columns, "payload", F.octet_length("payload").cast("long").alias("old_length"))
    schema = StructType(
        [f for f in base.schema.fields]
        + [StructField("new_length", LongType()), StructField("encoding", StringType()), StructField("status", StringType())]
    )
    payload_at = len(columns)

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            payloads = batch.column(payload_at).to_pylist()
            new, new_len, enc, status = [], [], [], []
            for data in payloads:
                try:
                    out = codec(data)
                except Exception:
                    out, st = None, "error"
                else:
                    st = "replaced" if out is not None and len(out) < len(data) else "kept"
                if st == "replaced":
                    new.append(out), new_len.append(len(out)), enc.append(encoding), status.append(st)
                else:
                    new.append(data), new_len.append(len(data)), enc.append(None), status.append(st)
            arrays = list(batch.columns)
            arrays[payload_at] = pa.array(new, pa.binary())
            arrays += [pa.array(new_len, pa.int64()), pa.array(enc, pa.string()), pa.array(status, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in schema.fields])

    tried = base.where(gate).mapInArrow(run, schema)
    skipped = base.where(~gate | gate.isNull()).select(
        *base.columns,
        F.col("old_length").alias("new_length"),
        F.lit(None).cast("string").alias("encoding"),
        F.lit("skipped").alias("status"),
    )
    return tried.unionByName(skipped)


def replacements_per_group(recompressed: DataFrame) -> DataFrame:
    """``(out_path, n_tried, n_replaced, bytes_saved)`` per merge group."""
    return recompressed.groupBy("out_path").agg(
        F.count_if(F.col("status") != "skipped").alias("n_tried"),
        F.count_if(F.col("status") == "replaced").alias("n_replaced"),
        F.coalesce(F.sum(F.col("old_length") - F.col("new_length")), F.lit(0)).cast("long").alias("bytes_saved"),
    )
