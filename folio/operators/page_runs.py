"""Passages of pages that stand in two documents, as when a document was scanned twice.

Three successive pages with text, and the blank pages between them, are a seed. Equal seeds of two
documents on the same diagonal (the same distance between the pages' places) follow each other
inside a passage, so a passage is found by its first and its last seed. Blank pages that both
documents have at its ends belong to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.text import WS
from folio.operators.numbering import number_by_int_within_groups
from folio.operators.pages import distinct_pages
from folio.session import checkpoint_dir

#: Pages with text that a passage has at least.
SEED_PAGES = 3
_BLOCK = 4096


def _with_neighbours(pages: DataFrame) -> DataFrame:
    """Add what stands ``n`` pages with text further on as ``c{n}`` (content) and ``p{n}`` (place), from -1 to 3.

    ``pages`` has ``path``, ``at`` (1, 2, ... within the path), ``content`` and ``place``. Long
    documents are cut into blocks that each hold some pages of their neighbours, so no task gets a
    whole one.
    """
    own = F.floor(F.col("at") / _BLOCK)
    blocks = F.array_distinct(F.array(own, F.floor((F.col("at") - SEED_PAGES) / _BLOCK), F.floor((F.col("at") + 1) / _BLOCK)))
    order = Window.partitionBy("path", "block").orderBy("at")
    spread = pages.withColumn("own", own).withColumn("block", F.explode(blocks))
    near = [f for n in (-1, *range(1, SEED_PAGES + 1)) for f in (F.lead("content", n).over(order).alias(f"c{n}"), F.lead("place", n).over(order).alias(f"p{n}"))]
    return spread.select("*", *near).where("own = block").drop("own", "block")


def repeated_runs(pages: DataFrame) -> DataFrame:
    """``(path_a, first_a, path_b, first_b, n_pages)``: each passage that two documents share.

    ``pages`` has ``path``, ``page_no`` and ``text``; copies of a page count once. Pages follow each
    other in the order of their numbers, whatever the gaps, and are equal if their texts are
    without white space. A passage can't be made longer at either end and has at least three pages
    that aren't blank; a null text is blank. ``path_a`` is the smaller path, ``first_a`` and
    ``first_b`` the numbers of the first pages.
    """
    stripped = F.regexp_replace(F.coalesce("text", F.lit("")), WS, "")
    contents = distinct_pages(pages).select("path", "page_no", F.when(stripped != "", F.md5(stripped)).alias("content"))
    placed = number_by_int_within_groups(contents, ["path"], "page_no", "place")
    checkpoint_dir(pages.sparkSession)
    placed = placed.checkpoint(eager=True)
    sizes = placed.groupBy("path").agg(F.max("place").alias("size"))
    texts = number_by_int_within_groups(placed.where("content is not null").drop("page_no"), ["path"], "place", "at")

    gaps = [F.col(f"p{n}") - F.col("place") for n in range(1, SEED_PAGES)]
    seed = F.md5(F.concat_ws(",", "content", *[f"c{n}" for n in range(1, SEED_PAGES)], *[g.cast("string") for g in gaps]))
    last = F.col(f"p{SEED_PAGES - 1}")
    before, after = (F.struct(F.col(f"c{n}").alias("content"), gap.alias("gap")) for n, gap in ((-1, F.col("place") - F.col("p-1")), (SEED_PAGES, F.col(f"p{SEED_PAGES}") - last)))
    seeds = _with_neighbours(texts).where(last.isNotNull()).join(sizes, "path").select(
        seed.alias("seed"),
        "path",
        "place",
        last.alias("last"),
        before.alias("before"),
        after.alias("after"),
        (F.col("place") - F.coalesce("p-1", F.lit(0)) - 1).alias("blank_before"),
        (F.coalesce(f"p{SEED_PAGES}", F.col("size") + 1) - last - 1).alias("blank_after"),
    )
    a, b = (seeds.select("seed", *[F.col(c).alias(f"{c}_{side}") for c in seeds.columns[1:]]) for side in "ab")
    goes_on = lambda side: F.coalesce((F.col(f"{side}_a") == F.col(f"{side}_b")) & F.col(f"{side}_a.content").isNotNull(), F.lit(False))
    starts, ends = ~goes_on("before"), ~goes_on("after")
    borders = a.join(b, "seed").where((F.col("path_a") < F.col("path_b")) & (starts | ends)).select(
        "path_a",
        "path_b",
        (F.col("place_a") - F.col("place_b")).alias("diagonal"),
        "place_a",
        starts.alias("starts"),
        (F.col("place_a") - F.least("blank_before_a", "blank_before_b")).alias("first"),
        F.when(ends, F.col("last_a") + F.least("blank_after_a", "blank_after_b")).alias("end"),
    )
    # First and last seeds take turns on a diagonal; one seed may be both.
    following = F.lead("end").over(Window.partitionBy("path_a", "path_b", "diagonal").orderBy("place_a"))
    runs = borders.withColumn("end", F.coalesce("end", following)).where("starts")
    runs = runs.select("path_a", "path_b", F.col("first").alias("at_a"), (F.col("first") - F.col("diagonal")).alias("at_b"), (F.col("end") - F.col("first") + 1).alias("n_pages"))
    for side in "ab":
        numbers = placed.select(F.col("path").alias(f"path_{side}"), F.col("place").alias(f"at_{side}"), F.col("page_no").alias(f"first_{side}"))
        runs = runs.join(numbers, [f"path_{side}", f"at_{side}"])
    return runs.select("path_a", "first_a", "path_b", "first_b", "n_pages")
