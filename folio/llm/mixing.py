"""Mixing the sources of a corpus to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the mixed corpus over its share of the
corpus as it is. A document is repeated as often as a Poisson variable with that mean says. The
variable comes from inverting its distribution at a number hashed from the seed and the document,
so a run can be repeated exactly, and no task needs to know of another. The copies are then put in
a random order over all files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.tables import stored
from folio.session import shuffle_partitions

#: Exponent put on each source's size where no weights are given: 1 keeps the corpus as it is, 0
#: makes all sources equal, and between them small sources gain.
TEMPERATURE = 0.7
SEED = 17
#: A larger mean is drawn as the sum of equal parts of at most this, which has the same distribution.
_LARGEST_MEAN = 16


def _uniform(seed: Column, *parts: Column) -> Column:
    """A number in [0, 1) hashed from ``seed`` and ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(seed, *parts), 11) / F.lit(float(1 << 53))


def _poisson(mean: Column, uniform: Column) -> Column:
    """The least count whose cumulative Poisson probability exceeds ``uniform``, for small means."""

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        further = F.struct(p.alias("p"), (state["below"] + p).alias("below"), (state["n"] + 1).alias("n"))
        return F.when(state["below"] > uniform, state).otherwise(further)

    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("below"), F.lit(0).alias("n"))
    # Past 100 less probability is left than a number of 53 bits can tell from none.
    return F.aggregate(F.sequence(F.lit(1), F.lit(100)), start, step, lambda state: state["n"])


def repetitions(rate: Column, seed: int, *document: Column) -> Column:
    """How often a document is repeated: a Poisson variable with mean ``rate``, fixed by seed and document."""
    parts = F.ceil(rate / _LARGEST_MEAN).cast("int")
    draws = F.transform(
        F.sequence(F.lit(1), F.greatest(parts, F.lit(1))),
        lambda k: _poisson(rate / F.greatest(parts, F.lit(1)), _uniform(F.lit(seed), k, *document)),
    )
    return F.aggregate(draws, F.lit(0), lambda total, n: total + n)


def source_rates(
    docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = TEMPERATURE, epochs: float = 1.0
) -> DataFrame:
    """``(source, rate)``: the mean number of repetitions that gives each source its target weight.

    Sizes are code points of text over all documents, and the mixed corpus has ``epochs`` times
    the size of ``docs`` on average. ``weights`` need not sum to 1; a source without one is left
    out. Without ``weights`` a source weighs its size to the power of ``temperature``.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit(""))).cast("double")).alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "name string, weight double")
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    total = sizes.agg(F.sum("size").alias("all_sizes")).crossJoin(weighted.agg(F.sum("weight").alias("all_weights")))
    share = F.col("weight") / F.col("all_weights")
    rate = F.when(F.col("size") > 0, F.lit(epochs) * share * F.col("all_sizes") / F.col("size")).otherwise(0.0)
    return weighted.crossJoin(total).select("source", rate.alias("rate"))  # total is a single row


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """``docs`` with each document repeated or left out so that sources reach their target weights.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; all columns are returned, with ``copy``
    (from 1) added or replaced. Rows come in a random order that depends on ``seed`` alone, spread
    evenly over all partitions. A null source is a source of its own, which ``weights`` may name
    as None. Documents without text have no size and are left out with a source that has nothing
    else. Rows alike in id and text are repeated equally often. See :func:`source_rates` for the
    other parameters.
    """
    sized = docs.select("doc_id", "source", "text")
    rates = stored(source_rates(sized, weights, temperature, epochs), "source-rates").withColumnRenamed("source", "_of")
    # Packed, so that no column of the documents can clash with those made here.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "copy"]).alias("document")
    doc_id, text, source = (F.col(f"document.{c}") for c in ("doc_id", "text", "source"))
    times = repetitions(F.col("rate"), seed, doc_id, text)
    drawn = docs.select(row).join(rates, source.eqNullSafe(F.col("_of"))).withColumn("_times", times)
    copies = drawn.where("_times > 0").select("document", F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("copy"))
    placed = copies.withColumn("_place", F.xxhash64(F.lit(seed + 1), doc_id, text, "copy"))
    shuffled = placed.repartition(shuffle_partitions(docs.sparkSession), "_place").sortWithinPartitions("_place")
    return shuffled.select("document.*", "copy")
