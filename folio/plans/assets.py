"""Asset jobs over a data folder holding ``doc_assets`` (objects embedded in the documents of ``doc_pages``).

:func:`run_asset_shrink` is the complete job for a merge at full level: scrub and share identical
objects per merge group, recompress the canonical large images with the caller's codec keeping
only strictly smaller results, write the compacted asset table and report replacements per group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import assets as X
from folio.operators.assemble import with_merge_group
from folio.operators.chunking import read_recipes, write_chunks
from folio.session import checkpoint_dir, scratch_dir
from folio.sinks.reports import write_run_reports
from folio.sources.tables import read_table


def load_assets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "doc_assets")


def scrub_assets(spark: SparkSession, root: str) -> DataFrame:
    """Which objects survive the scrub at light and at full level."""
    return X.scrub_flags(load_assets(spark, root))


def compact_assets(spark: SparkSession, root: str) -> DataFrame:
    """Objects kept by a light-level merge, each with its canonical copy."""
    return X.compact(load_assets(spark, root), "light").select("asset_id", "out_path", "kind", "canonical_id")


def recompress_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Images at or above the 64 KB gate."""
    return X.recompress_candidates(load_assets(spark, root)).select(
        "asset_id", "path", F.octet_length("payload").cast("long").alias("old_length")
    )


def recompress_assets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every object with its recompression outcome under the default DEFLATE codec.

    The objects are written to ``out_dir``, with the replacements of each merge group as the
    report ``replacements``; objects of documents without a group are counted together.
    """
    out = out_dir or scratch_dir(spark, "recompressed-assets")
    X.recompress(with_merge_group(load_assets(spark, root))).write.mode("overwrite").parquet(out)
    done = spark.read.parquet(out)
    write_run_reports({"replacements": X.replacements_per_group(done)}, out)
    return done.select("asset_id", "path", "kind", "old_length", "new_length", "encoding", "status")


@dataclass
class ShrinkRun:
    kept: DataFrame
    recompressed: DataFrame
    per_group: DataFrame
    out_dir: str | None


def run_asset_shrink(
    assets: DataFrame,
    out_dir: str | None,
    codec: Callable[[bytes], bytes] | None = None,
    encoding: str = "zlib",
    min_bytes: int = X.MIN_RECOMPRESS_BYTES,
) -> ShrinkRun:
    """Full-level compaction, then recompression of canonical images of at least ``min_bytes``.

    Written to ``out_dir``, replacing earlier output: ``kept``, one row per kept object, and
    ``recompressed``, the canonical images that were tried, with the smaller bytes where there
    are any. Replacements per group are the report ``replacements``. Only images at or above the
    gate are joined with their payloads.
    """
    checkpoint_dir(assets.sparkSession)
    kept = X.compact(assets, "full").checkpoint(eager=True)
    canonical = (
        kept.where(F.col("asset_id") == F.col("canonical_id"))
        .select("asset_id", "out_path")
        .join(X.recompress_candidates(assets, min_bytes).select("asset_id", "kind", "payload"), "asset_id")
    )
    recompressed = X.recompress(canonical, codec, encoding, min_bytes)
    if out_dir:
        recompressed.write.mode("overwrite").parquet(f"{out_dir}/recompressed")
        recompressed = assets.sparkSession.read.schema(recompressed.schema).parquet(f"{out_dir}/recompressed")
        kept.write.mode("overwrite").parquet(f"{out_dir}/kept")
    per_group = X.replacements_per_group(recompressed)
    if out_dir:
        write_run_reports({"replacements": per_group}, out_dir)
    return ShrinkRun(kept=kept, recompressed=recompressed, per_group=per_group, out_dir=out_dir)


def merge_asset_shrink(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """``(out_path, asset_id, kind, canonical_id)`` of the objects a full-level merge keeps."""
    run = run_asset_shrink(load_assets(spark, root), out_dir or scratch_dir(spark, "asset-shrink"))
    return run.kept.select("out_path", "asset_id", "kind", "canonical_id")


def share_asset_chunks(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """``(asset_id, chunk_no, length, digest, stored)``: the chunks that embedded objects are stored as in ``out_dir``."""
    out = out_dir or scratch_dir(spark, "asset-chunks")
    write_chunks(read_table(spark, root, "doc_assets"), out)
    return read_recipes(spark, out)
