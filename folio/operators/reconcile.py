"""Keyed reconciliation of two tables: which keys are on one side only, and which cells changed.

Both sides are ordinary DataFrames with a key column and a ``row_pos`` column giving reading
order (a sheet's row number). Keys are normalised text (see :func:`folio.functions.text.normalize_key`);
rows without a usable key are dropped, and of several rows with the same key only the first in
reading order takes part in the comparison.

Every step is a hash aggregate or an equi-join on the key, so both sides are shuffled by key once
and the later joins reuse that partitioning. Picking each key's first row is an aggregate
(``min`` of a struct led by ``row_pos``) rather than a window, so a key repeated on a third of all
rows is pre-aggregated map-side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.text import cell_text, key_text, normalize_key
from folio.operators.numbering import number_rows
from folio.session import shuffle_partitions
from folio.sources.tables import require_columns

KEY = "id_key"
ROW_POS = "row_pos"


def normalized_keys(df: DataFrame, key_col: str, row_pos: str = ROW_POS) -> DataFrame:
    """``(row_pos, id_key)`` for every row; null keys stay null, blank keys become ``''``."""
    require_columns(df, [key_col, row_pos])
    dtype = dict(df.dtypes)[key_col]
    return df.select(
        F.col(row_pos).cast("long").alias("row_pos"), normalize_key(key_text(F.col(key_col), dtype)).alias(KEY)
    )


def clean_keys(df: DataFrame, key_col: str, row_pos: str = ROW_POS, keep: Sequence[str] = ()) -> DataFrame:
    """Rows with a usable key: ``row_pos``, ``id_key`` and the ``keep`` columns.

    Fails before any job runs when the key column is missing (exact, case-sensitive name).
    Null and empty normalised keys are dropped; repeated keys stay.
    """
    require_columns(df, [key_col, row_pos, *keep])
    dtype = dict(df.dtypes)[key_col]
    out = df.select(
        F.col(row_pos).cast("long").alias("row_pos"),
        normalize_key(key_text(F.col(key_col), dtype)).alias(KEY),
        *[F.col(c) for c in keep],
    )
    return out.where(F.col(KEY).isNotNull() & (F.col(KEY) != ""))


def keep_first(cleaned: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the smallest ``row_pos`` and its ``keep`` columns.

    Expressed as ``min(struct(row_pos, ...))`` per key, which Spark aggregates partially before
    the shuffle, so the result does not depend on file order or partitioning and a hot key costs
    one row per map task.
    """
    first = F.min(F.struct(F.col("row_pos"), *[F.col(c) for c in keep])).alias("_first")
    return cleaned.groupBy(KEY).agg(first).select(KEY, "_first.row_pos", *[f"_first.`{c}`" for c in keep])


def count_duplicate_keys(cleaned: DataFrame) -> DataFrame:
    """``(surplus_rows, distinct_repeated_keys)``: rows beyond each key's first, and keys on several rows."""
    per_key = cleaned.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
        F.count_if(F.col("n") > 1).alias("distinct_repeated_keys"),
    )


def compared_columns(a: DataFrame, b: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Columns present in both sides by exact name, in ``a``'s order, minus ``exclude``."""
    b_cols = set(b.columns)
    return [c for c in a.columns if c in b_cols and c not in set(exclude)]


def _presence(a_keys: DataFrame, b_keys: DataFrame) -> DataFrame:
    """``(id_key, side_mask)``: 1 for A only, 2 for B only, 3 for both.

    Keys are dealt to a fixed number of tasks. Millions of short keys take so few bytes that adaptive
    execution would otherwise give them all to one task, whose memory grows with the sheets.
    """
    tagged = a_keys.select(KEY, F.lit(1).alias("m")).unionByName(b_keys.select(KEY, F.lit(2).alias("m")))
    return tagged.repartition(shuffle_partitions(a_keys.sparkSession), KEY).groupBy(KEY).agg(F.bit_or("m").alias("side_mask"))


def keys_only_in(side: DataFrame, other: DataFrame, present_in: str, missing_from: str, ranked: bool = True) -> DataFrame:
    """Keys of ``side`` absent from ``other``, labelled, with ``rank`` 1..N in binary text order.

    The rank is an exact global numbering
    (:func:`folio.operators.numbering.number_rows`), which range-partitions the keys instead of
    sending them all to one task.
    """
    keys = _presence(side, other).where("side_mask = 1")
    out = keys.select(
        F.col(KEY).alias("id_estab"), F.lit(present_in).alias("present_in"), F.lit(missing_from).alias("missing_from")
    )
    if not ranked:
        return out
    return number_rows(out, ["id_estab"], "rank").select("id_estab", "present_in", "missing_from", "rank")


def keys_in_both(a_keys: DataFrame, b_keys: DataFrame) -> DataFrame:
    """Distinct keys present on both sides."""
    return a_keys.select(KEY).distinct().join(b_keys.select(KEY).distinct(), KEY, "left_semi").select(
        F.col(KEY).alias("id_estab")
    )


@dataclass
class Comparison:
    """The two sides after key cleaning and first-row selection, joined on the key, and their keys with repeats."""

    columns: list[str]
    first_a: DataFrame
    first_b: DataFrame
    joined: DataFrame
    keys_a: DataFrame
    keys_b: DataFrame


def compare(a: DataFrame, b: DataFrame, key_col: str = "id_estab", row_pos: str = ROW_POS) -> Comparison:
    """Clean keys, keep each key's first row per side and join the sides on the key.

    Compared columns are those named alike on both sides, except the key and ``row_pos``; their
    cells become text by a plain string cast with null as ``''``. ``joined`` holds
    ``id_key, row_pos_a`` and, per compared column at position ``i``, ``a{i}`` and ``b{i}``.
    """
    require_columns(a, [key_col, row_pos], "side A")
    require_columns(b, [key_col, row_pos], "side B")
    cols = compared_columns(a, b, [key_col, row_pos])

    def cells(side: DataFrame, prefix: str) -> DataFrame:
        # Columns go by position, so names with dots or that differ only in case are never resolved.
        placed = side.toDF(*[f"_{i}" for i in range(len(side.columns))])
        at = {name: F.col(f"_{i}") for i, name in enumerate(side.columns)}
        texts = [cell_text(at[c]).alias(f"{prefix}{i}") for i, c in enumerate(cols)]
        return placed.select(at[row_pos].alias(row_pos), at[key_col].alias(key_col), *texts)

    a_cells, b_cells = cells(a, "a"), cells(b, "b")
    a_names = [f"a{i}" for i in range(len(cols))]
    b_names = [f"b{i}" for i in range(len(cols))]
    first_a = keep_first(clean_keys(a_cells, key_col, row_pos, a_names), a_names)
    first_b = keep_first(clean_keys(b_cells, key_col, row_pos, b_names), b_names)
    joined = first_a.withColumnRenamed("row_pos", "row_pos_a").join(
        first_b.withColumnRenamed("row_pos", "row_pos_b"), KEY, "inner"
    )
    keys_a, keys_b = (clean_keys(side, key_col, row_pos).select(KEY) for side in (a, b))
    return Comparison(cols, first_a, first_b, joined, keys_a, keys_b)


def diff_cells(cmp: Comparison) -> DataFrame:
    """``(id_estab, column_name, value_a, value_b, col_pos, row_pos_a)`` per differing cell.

    The joined row is unpivoted with ``inline`` over an array of one struct per compared column,
    so every column is compared in the same pass. No compared column gives an empty result.
    """
    schema = "id_estab string, column_name string, value_a string, value_b string, col_pos int, row_pos_a long"
    if not cmp.columns:
        return cmp.joined.sparkSession.createDataFrame([], schema)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"a{i}").alias("value_a"),
                F.col(f"b{i}").alias("value_b"),
                F.lit(i + 1).alias("col_pos"),
            )
            for i, c in enumerate(cmp.columns)
        ]
    )
    long = cmp.joined.select(F.col(KEY).alias("id_estab"), "row_pos_a", F.inline(cells))
    return long.where(F.col("value_a") != F.col("value_b")).select(
        "id_estab", "column_name", "value_a", "value_b", "col_pos", "row_pos_a"
    )


def diff_counts_by_column(cmp: Comparison) -> DataFrame:
    """``(column_name, keys_compared, differing)`` per compared column, zeros shown.

    One global aggregate over the joined rows (a count and one ``count_if`` per column), then
    unpivoted; nothing but the single result row is shuffled.
    """
    spark = cmp.joined.sparkSession
    if not cmp.columns:
        return spark.createDataFrame([], "column_name string, keys_compared long, differing long")
    agg = cmp.joined.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(f"a{i}") != F.col(f"b{i}")).alias(f"d{i}") for i in range(len(cmp.columns))],
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col("n").alias("keys_compared"), F.col(f"d{i}").alias("differing"))
            for i, c in enumerate(cmp.columns)
        ]
    )
    return agg.select(F.inline(rows))


def diff_summary(cmp: Comparison, diffs: DataFrame) -> DataFrame:
    """One row: keys only in A, only in B, in both, and differing cells; zeros shown."""
    presence = _presence(cmp.keys_a, cmp.keys_b).select("side_mask", F.lit(0).alias("d"))
    tagged = presence.unionByName(diffs.select(F.lit(0).alias("side_mask"), F.lit(1).alias("d")))
    return tagged.agg(
        F.count_if(F.col("side_mask") == 1).alias("only_in_a"),
        F.count_if(F.col("side_mask") == 2).alias("only_in_b"),
        F.count_if(F.col("side_mask") == 3).alias("in_both"),
        F.count_if(F.col("d") == 1).alias("differing_cells"),
    )


SAMPLES_SCHEMA = (
    "report string, rank int, id_estab string, column_name string, value_a string, value_b string"
)


def diff_samples(only_a: DataFrame, only_b: DataFrame, diffs: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each report: keys in text order, differences by column then A's row.

    Each ``orderBy(...).limit(n)`` plans as a top-k (``TakeOrderedAndProject``), so only ``n``
    rows per task reach the final merge; the ranks are numbered over those few rows.
    """
    null = F.lit(None).cast("string")
    a = only_a.select("id_estab").orderBy("id_estab").limit(n).select(
        F.lit("only_a").alias("report"), F.col("id_estab").alias("o1"), F.lit(0).alias("o2"),
        "id_estab", null.alias("column_name"), null.alias("value_a"), null.alias("value_b"),
    )
    b = only_b.select("id_estab").orderBy("id_estab").limit(n).select(
        F.lit("only_b").alias("report"), F.col("id_estab").alias("o1"), F.lit(0).alias("o2"),
        "id_estab", null.alias("column_name"), null.alias("value_a"), null.alias("value_b"),
    )
    d = diffs.orderBy("col_pos", "row_pos_a").limit(n).select(
        F.lit("diffs").alias("report"), F.format_string("%012d", "col_pos").alias("o1"),
        F.col("row_pos_a").alias("o2"), "id_estab", "column_name", "value_a", "value_b",
    )
    w = Window.partitionBy("report").orderBy("o1", "o2")
    return (
        a.unionByName(b)
        .unionByName(d)
        .select(F.row_number().over(w).cast("int").alias("rank"), "*")
        .select("report", "rank", "id_estab", "column_name", "value_a", "value_b")
    )


def surplus_by_side(a: DataFrame, b: DataFrame, key_col: str = "id_estab", labels: Sequence[str] = ("sheet_a", "sheet_b")) -> DataFrame:
    """``(side, surplus_rows, distinct_repeated_keys)``, one row per side."""
    parts = [
        count_duplicate_keys(clean_keys(df, key_col)).select(F.lit(label).alias("side"), "*")
        for df, label in zip((a, b), labels)
    ]
    return parts[0].unionByName(parts[1])
