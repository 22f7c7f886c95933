"""Linking rows of two tables that describe the same thing but share no key.

Rows are compared by the columns that both tables have. How much an agreement says follows from how
often it happens by chance, which the values' frequencies give, and from how often linked rows
agree, which expectation-maximisation estimates (Fellegi and Sunter's model). No pairs of known links
are needed.

Only rows that agree on some telling set of columns are compared. A set of values that too many rows
share is left to larger sets, so common values cost nothing. Rows with equal cells are one content, so
however often a content is repeated it is compared once.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.text import blank_to_null, key_text, normalize_key
from folio.operators.numbering import number_within_groups
from folio.operators.reconcile import KEY, ROW_POS, clean_keys, compared_columns, keep_first, normalized_keys
from folio.session import checkpoint_dir

#: Columns that rows are brought together by, and most pairs that one set of values may bring.
BLOCKING_COLUMNS, BLOCK_PAIRS = 6, 100
#: Chance partners per row up to which a set of columns is telling enough.
CHANCE_PARTNERS = 20
ROUNDS = 25


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def unmatched_rows(side: DataFrame, other: DataFrame, key_col: str) -> DataFrame:
    """``(row_pos, id_key)`` of the rows of ``side`` that a reconciliation by key can't pair with ``other``.

    These are all rows without a key, with a null ``id_key``, and the first row of each key that
    ``other`` lacks.
    """
    without = normalized_keys(side, key_col).withColumn(KEY, blank_to_null(KEY)).where(F.col(KEY).isNull())
    lacking = keep_first(clean_keys(side, key_col)).join(clean_keys(other, key_col).select(KEY).distinct(), KEY, "left_anti")
    return without.unionByName(lacking)


def comparable_cell(c: Column, data_type: str) -> Column:
    """A cell's text without case, outer space and a trailing ``.0``; null for an empty one."""
    return blank_to_null(F.lower(normalize_key(key_text(c, data_type))))


def _contents(rows: DataFrame, n_columns: int) -> tuple[DataFrame, DataFrame]:
    """The distinct cells of ``rows`` with an ``id``, and ``(id, copy, row_pos)`` of the rows that hold them."""
    cells = [f"c{i}" for i in range(n_columns)]
    numbered = number_within_groups(rows.withColumn("cells", F.struct(*cells)), ["cells"], [ROW_POS], "copy")
    numbered = _checkpointed(numbered.select(ROW_POS, "copy", "cells"))
    contents = numbered.where("copy = 1").select(F.col(ROW_POS).alias("id"), "cells.*")
    return contents, numbered.join(numbered.where("copy = 1").select(F.col(ROW_POS).alias("id"), "cells"), "cells").select("id", "copy", ROW_POS)


def chance_agreement(a: DataFrame, b: DataFrame, n_columns: int) -> list[float]:
    """For each column how likely a random row of ``a`` and one of ``b`` agree on it, both having a value."""
    def counts(side: DataFrame, name: str) -> DataFrame:
        cells = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(f"c{i}").alias("value")) for i in range(n_columns)]))
        values = side.select(cells.alias("cell")).select("cell.*").where("value is not null")
        return values.groupBy("column", "value").agg(F.count(F.lit(1)).alias(name))

    both = counts(a, "a").join(counts(b, "b"), ["column", "value"], "full").fillna(0, ["a", "b"])
    shared = F.sum(F.col("a").cast("double") * F.col("b")) / (F.sum("a").cast("double") * F.sum("b"))
    found = dict(both.groupBy("column").agg(shared).collect())  # a row for each column
    return [min(max(found.get(i) or 0.0, 1e-9), 1 - 1e-9) for i in range(n_columns)]


def _candidate_pairs(a: DataFrame, b: DataFrame, chance: list[float], n_rows: int) -> DataFrame:
    """``(a, b)``: ids of contents that agree on a telling set of columns which few others agree on."""
    telling = sorted(range(len(chance)), key=chance.__getitem__)[:BLOCKING_COLUMNS]
    sets = [s for n in range(1, len(telling) + 1) for s in combinations(telling, n)]
    sets = [s for s in sets if n_rows * math.prod(chance[i] for i in s) <= CHANCE_PARTNERS] or sets[-1:]

    def keyed(side: DataFrame, name: str) -> DataFrame:
        complete = lambda s: F.greatest(*[F.col(f"c{i}").isNull() for i in s]) if len(s) > 1 else F.col(f"c{s[0]}").isNull()
        keys = [F.when(~complete(s), F.xxhash64(F.lit(n), *[F.col(f"c{i}") for i in s])) for n, s in enumerate(sets)]
        return side.select(F.col("id").alias(name), F.explode(F.array(*keys)).alias("key")).where("key is not null")

    on_a, on_b = keyed(a, "a"), keyed(b, "b")
    tagged = on_a.select("key", F.lit(1).alias("n_a"), F.lit(0).alias("n_b")).unionByName(
        on_b.select("key", F.lit(0).alias("n_a"), F.lit(1).alias("n_b"))
    )
    sizes = tagged.groupBy("key").agg(F.sum("n_a").alias("n_a"), F.sum("n_b").alias("n_b"))
    few = sizes.where((F.col("n_a") * F.col("n_b")).between(1, BLOCK_PAIRS)).select("key")
    return on_a.join(few, "key").join(on_b, "key").select("a", "b").distinct()


def agreement_weights(patterns: dict[str, int], chance: list[float], n_pairs: float) -> dict[str, float]:
    """The probability that a pair is a link for each pattern of agreement.

    A pattern has a letter for each column: ``=``, ``!`` or ``?`` where a value is missing.
    ``patterns`` counts the pairs that were compared; all others of ``n_pairs`` are no links.
    """
    agree, links = [0.9] * len(chance), min(0.5 * n_pairs, float(sum(patterns.values())) / 2)
    for _ in range(ROUNDS):
        odds = {}
        for pattern in patterns:
            weight = links / max(n_pairs - links, 1.0)
            for letter, m, u in zip(pattern, agree, chance):
                weight *= {"=": m / u, "!": (1 - m) / (1 - u), "?": 1.0}[letter]
            odds[pattern] = weight / (1 + weight)
        links = max(sum(odds[p] * n for p, n in patterns.items()), 1e-6)
        for i in range(len(chance)):
            known = {p: odds[p] * n for p, n in patterns.items() if p[i] != "?"}
            same = sum(n for p, n in known.items() if p[i] == "=")
            agree[i] = (same + 0.9) / (sum(known.values()) + 1)
    return odds


def _one_to_one(pairs: DataFrame) -> DataFrame:
    """``(a, b, probability)`` pairs in which no row comes twice, the most probable first.

    In each round the pairs that are the best of both their rows are taken and their rows go. The
    best pair of all is always among them, so some are taken while any are left.
    """
    left, taken = _checkpointed(pairs), None
    while not left.isEmpty():
        order = [F.desc("probability"), "a", "b"]
        best = left.withColumn("of_a", F.row_number().over(Window.partitionBy("a").orderBy(*order)))
        best = best.withColumn("of_b", F.row_number().over(Window.partitionBy("b").orderBy(*order)))
        best = _checkpointed(best.where("of_a = 1 and of_b = 1").drop("of_a", "of_b"))
        taken = best if taken is None else taken.unionByName(best)
        left = _checkpointed(left.join(best.select("a"), "a", "left_anti").join(best.select("b"), "b", "left_anti"))
    return left if taken is None else taken


def link_rows(a: DataFrame, b: DataFrame, n_columns: int, least: float = 0.5) -> DataFrame:
    """``(row_pos_a, row_pos_b, probability)``: rows of ``a`` and ``b`` that describe the same thing.

    Both have a unique ``row_pos`` and the cells to compare as ``c0``, ``c1`` and so on, null where
    missing. Each row has at most one partner; ``probability`` is that of the link, ``least`` or
    more. Rows with equal cells are linked in their order.
    """
    spark = a.sparkSession
    (contents_a, rows_a), (contents_b, rows_b) = _contents(a, n_columns), _contents(b, n_columns)
    n_a, n_b = contents_a.count(), contents_b.count()
    if not (n_a and n_b and n_columns):
        return spark.createDataFrame([], "row_pos_a long, row_pos_b long, probability double")
    chance = chance_agreement(contents_a, contents_b, n_columns)
    cells = lambda side, name: side.select(F.col("id").alias(name), *[F.col(f"c{i}").alias(f"{name}{i}") for i in range(n_columns)])
    letters = [
        F.when(F.col(f"a{i}").isNull() | F.col(f"b{i}").isNull(), "?").when(F.col(f"a{i}") == F.col(f"b{i}"), "=").otherwise("!")
        for i in range(n_columns)
    ]
    pairs = _candidate_pairs(contents_a, contents_b, chance, max(n_a, n_b))
    compared = pairs.join(cells(contents_a, "a"), "a").join(cells(contents_b, "b"), "b").select("a", "b", F.concat(*letters).alias("pattern"))
    compared = _checkpointed(compared)
    patterns = dict(compared.groupBy("pattern").count().collect())  # at most 3 to the power of n_columns rows
    odds = [(p, o) for p, o in agreement_weights(patterns, chance, float(n_a) * n_b).items() if o >= least] if patterns else []
    likely = compared.join(F.broadcast(spark.createDataFrame(odds, "pattern string, probability double")), "pattern")
    rows = likely.join(rows_a.select(F.col("id").alias("a"), "copy", F.col(ROW_POS).alias("row_pos_a")), "a")
    rows = rows.join(rows_b.select(F.col("id").alias("b"), "copy", F.col(ROW_POS).alias("row_pos_b")), ["b", "copy"])
    links = _one_to_one(rows.select(F.col("row_pos_a").alias("a"), F.col("row_pos_b").alias("b"), "probability"))
    return links.select(F.col("a").alias("row_pos_a"), F.col("b").alias("row_pos_b"), "probability")


def link_unmatched(a: DataFrame, b: DataFrame, key_col: str = "id_estab") -> DataFrame:
    """``(row_pos_a, row_pos_b, id_a, id_b, probability)``: links between the rows that share no key.

    The rows of :func:`unmatched_rows` are compared by all columns that both sides share; the key
    plays no part. Case, outer spaces and a changed or missing value don't prevent a link.
    """
    columns = compared_columns(a, b, [key_col, ROW_POS])

    def cells(side: DataFrame, keys: DataFrame) -> DataFrame:
        placed = side.toDF(*[f"_{i}" for i in range(len(side.columns))])
        at = {name: (F.col(f"_{i}"), kind) for i, (name, kind) in enumerate(side.dtypes)}
        texts = [comparable_cell(*at[name]).alias(f"c{i}") for i, name in enumerate(columns)]
        return placed.select(at[ROW_POS][0].cast("long").alias(ROW_POS), *texts).join(keys.select(ROW_POS), ROW_POS, "left_semi")

    keys_a, keys_b = _checkpointed(unmatched_rows(a, b, key_col)), _checkpointed(unmatched_rows(b, a, key_col))
    links = link_rows(cells(a, keys_a), cells(b, keys_b), len(columns))
    named = lambda keys, side: keys.select(F.col(ROW_POS).alias(f"row_pos_{side}"), F.col(KEY).alias(f"id_{side}"))
    return links.join(named(keys_a, "a"), "row_pos_a").join(named(keys_b, "b"), "row_pos_b").select(
        "row_pos_a", "row_pos_b", "id_a", "id_b", "probability"
    )
