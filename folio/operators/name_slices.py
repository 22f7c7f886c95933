"""All slices of file names compared as a way to group documents, before one is chosen for a merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.text import sanitize_name
from folio.operators.assemble import documents


def score_slices(pages: DataFrame) -> DataFrame:
    """``(p1, p2, n_skipped, n_groups, n_merged, largest, n_colliding)`` of each slice that puts documents together.

    A slice is the characters ``p1`` to ``p2`` of the name without its extension; shorter names are
    skipped. Documents of a folder with the same slice form a group. ``n_merged`` counts those in
    groups of two or more, ``largest`` those of the largest group, and ``n_colliding`` the groups
    whose output name is that of another one in the folder.
    """
    names = documents(pages).groupBy("dir", "stem").agg(F.count(F.lit(1)).alias("n"))
    names = names.withColumn("size", F.char_length("stem")).where("size > 0")
    starts = names.select("*", F.explode(F.sequence(F.lit(1), "size")).alias("p1"))
    slices = starts.select("dir", "n", "stem", "p1", F.explode(F.sequence("p1", "size")).alias("p2"))
    text = F.substring("stem", F.col("p1"), F.col("p2") - F.col("p1") + 1)
    # Each step counts before it shuffles, so a folder with most of the documents is spread over many tasks.
    groups = slices.groupBy("p1", "p2", "dir", text.alias("text")).agg(F.sum("n").alias("n"))
    outputs = groups.groupBy("p1", "p2", "dir", sanitize_name("text").alias("name")).agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("n").alias("documents"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("merged"),
        F.max("n").alias("largest"),
    )
    scores = outputs.groupBy("p1", "p2").agg(
        F.sum("documents").alias("n_sliced"),
        F.sum("groups").alias("n_groups"),
        F.sum("merged").alias("n_merged"),
        F.max("largest").alias("largest"),
        F.sum(F.when(F.col("groups") > 1, F.col("groups")).otherwise(0)).alias("n_colliding"),
    )
    total = pages.select(F.count_distinct("path").alias("n_documents"))  # one row
    return scores.where("largest > 1").join(F.broadcast(total)).select(
        "p1", "p2", (F.col("n_documents") - F.col("n_sliced")).alias("n_skipped"), "n_groups", "n_merged", "largest", "n_colliding"
    )
