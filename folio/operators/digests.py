"""Comparing deliveries of a table by stored digests instead of by their rows.

A delivery is stored as a tree of digests over its keys in text order: one for each range of keys,
one for each smaller range inside it, and one for each key. Two deliveries are compared from the top,
and only ranges whose digests differ are read further down. Ranges are prefixes of the keys, whose
lengths follow from the first delivery and are taken over by later ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.text import cell_text
from folio.operators.reconcile import KEY

#: Most ranges that a delivery is stored in, and about how many keys share a digest below them.
MAX_RANGES, KEYS_PER_LEAF = 64, 16
_LONGEST_PREFIX = 24
_KEYS = "id_key string, leaf string, digest string, range string"
_LEAVES = "leaf string, check struct<a:bigint,b:bigint,n:bigint>, range string"


def _prefix_lengths(keys: DataFrame) -> tuple[int, int]:
    """Prefix lengths that make at most ``MAX_RANGES`` ranges, and leaves of about ``KEYS_PER_LEAF`` keys."""
    lengths = range(1, _LONGEST_PREFIX + 1)
    counts = keys.agg(F.count(F.lit(1)), *[F.approx_count_distinct(F.substring(KEY, 1, n)) for n in lengths]).first()
    ranges = max([0, *[n for n in lengths if counts[n] <= MAX_RANGES * 0.8]])  # the counts are estimates
    leaves = min([_LONGEST_PREFIX, *[n for n in lengths if counts[n] * KEYS_PER_LEAF >= counts[0]]])
    return min(ranges, leaves), leaves


def _combined(digests: DataFrame, *by: str) -> DataFrame:
    """One order-independent digest over the keys of each group: two 64-bit checks and the number of keys."""
    check = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), KEY, "digest"))
    return digests.groupBy(*by).agg(F.struct(check(1).alias("a"), check(2).alias("b"), F.count(F.lit(1)).alias("n")).alias("check"))


def store_digests(rows: DataFrame, columns: Sequence[str], folder: str, like: str | None = None) -> None:
    """Store the digests of a delivery in ``folder``, with the ranges of the earlier delivery in ``like``.

    ``rows`` has a unique ``id_key`` and the ``columns`` to compare, as text with null as ``''``.
    """
    spark = rows.sparkSession
    lengths = spark.read.parquet(f"{like}/lengths").first() if like else _prefix_lengths(rows.select(KEY))
    spark.createDataFrame([tuple(lengths)], "ranges int, leaves int").write.parquet(f"{folder}/lengths")
    texts = [cell_text(F.col(f"`{c}`")) for c in columns]
    # With its length before each text, different cells never give the same text as a whole.
    whole = F.concat(F.lit(f"{len(columns)};"), *[part for t in texts for part in (F.char_length(t).cast("string"), F.lit(":"), t)])
    keys = rows.select(
        KEY,
        F.substring(KEY, 1, lengths[1]).alias("leaf"),
        F.sha2(whole, 256).alias("digest"),
        F.concat(F.lit("k"), F.substring(KEY, 1, lengths[0])).alias("range"),
    )
    dealt = keys.hint("rebalance", "range").sortWithinPartitions("range", KEY)
    dealt.write.partitionBy("range").parquet(f"{folder}/keys")
    stored = _read_keys(spark, folder)
    _combined(stored, "range", "leaf").sortWithinPartitions("range").write.parquet(f"{folder}/leaves")
    _combined(stored, "range").write.parquet(f"{folder}/ranges")


def _read_keys(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_KEYS).parquet(f"{folder}/keys")


def _differing(earlier: DataFrame, later: DataFrame, by: str) -> DataFrame:
    """``by`` of the ranges that are on one side only or have different digests."""
    both = earlier.withColumnRenamed("check", "earlier").join(later.withColumnRenamed("check", "later"), by, "full")
    return both.where(~F.col("earlier").eqNullSafe(F.col("later"))).select(by)


def compare_deliveries(spark: SparkSession, earlier: str, later: str) -> DataFrame:
    """``(id_key, change)`` of each key that differs between two stored deliveries.

    ``change`` is ``added`` (only in the later one), ``removed`` (only in the earlier one) or
    ``changed``. Both must have been stored with the same ranges.
    """
    if spark.read.parquet(f"{earlier}/lengths").first() != spark.read.parquet(f"{later}/lengths").first():
        raise ValueError("the deliveries are stored in different ranges; store the later one like the earlier one")
    ranges = "range string, check struct<a:bigint,b:bigint,n:bigint>"
    sides = [spark.read.schema(ranges).parquet(f"{folder}/ranges") for folder in (earlier, later)]
    # Each range has a folder of its own, so those that are equal are never opened. Their number is bounded.
    differing = F.col("range").isin([row[0] for row in _differing(*sides, "range").collect()])
    leaves = _differing(*[spark.read.schema(_LEAVES).parquet(f"{f}/leaves").where(differing).drop("range") for f in (earlier, later)], "leaf")
    old, new = (_read_keys(spark, f).where(differing).join(leaves, "leaf", "left_semi").select(KEY, "digest") for f in (earlier, later))
    both = old.withColumnRenamed("digest", "old").join(new.withColumnRenamed("digest", "new"), KEY, "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(KEY, change.alias("change"))
