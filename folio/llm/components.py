"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.tables import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest id around that node."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (
        both.where("b > a")
        .join(least, "a")
        .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its neighbours below it to the smallest of them; every link has a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).unionByName(moved).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node, ``component`` being its smallest reachable id.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and self-links do not
    matter, and links with a null end are ignored. Alternating star contractions turn every
    component into a star around its smallest id in a number of rounds that grows with the
    logarithm of the graph's size. A node with very many links is only ever reduced by a partial
    ``min`` or joined, which adaptive execution can split; no node's links are gathered.
    """
    stars = checkpointed(
        links.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    state = None
    while True:
        seen = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state or seen[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = seen
        stars = checkpointed(_small_star(_large_star(stars)))
