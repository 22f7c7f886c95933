"""Exact row numbering over data of any size and skew, without a single-partition window.

A window with no ``partitionBy`` (or one partitioned by a hot key) sends every row to one task.
Three exact alternatives are provided:

* :func:`number_rows` numbers rows in one total order. Rows are range-partitioned on the ordering
  keys, sorted inside each partition and numbered locally; per-partition counts (one row per
  partition, so their size is bounded by the partition count) give each partition its offset.
  The range-partitioned, locally numbered rows are checkpointed first, so the sampled range
  bounds, and with them the local numbers, stay fixed for every later use.
* :func:`number_within_groups` numbers rows inside groups in any order the same way, then carries
  counts across the partitions a large group spans, joining on (partition, group).
* :func:`number_by_int_within_groups` numbers rows inside groups by a distinct integer (a page
  number) with no checkpoint: blocks of the integer range bound every window partition.

In all three, a key holding a third of all rows is split across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.session import checkpoint_dir, shuffle_partitions

_PART = "_nb_part"
_LOCAL = "_nb_local"


def _sorted_and_numbered_locally(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = shuffle_partitions(spark)
    ordered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.col(_PART).cast("long") * F.lit(1 << 33))
    )
    return ordered.checkpoint(eager=True)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "row_no", total_name: str | None = None
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order ``order_by``.

    Ties get distinct, arbitrary consecutive numbers; pass a unique ordering for a deterministic
    result. Nulls sort first, as in ``orderBy``. ``total_name`` also adds the row count to every
    row, taken from the same per-partition counts.
    """
    local = _sorted_and_numbered_locally(df, list(order_by))
    counts = local.groupBy(_PART).agg(F.count(F.lit(1)).alias("_nb_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    # The window runs over one row per partition, so a single task is enough for it.
    offsets = counts.select(
        _PART,
        F.coalesce(F.sum("_nb_n").over(before), F.lit(0)).alias("_nb_offset"),
        F.sum("_nb_n").over(everything).alias("_nb_total"),
    )
    # One row per partition: the size bound that makes this broadcast safe.
    numbered = local.join(F.broadcast(offsets), _PART)
    numbered = numbered.withColumn(name, F.col("_nb_offset") + F.col(_LOCAL) + F.lit(1))
    if total_name:
        numbered = numbered.withColumn(total_name, F.col("_nb_total"))
    return numbered.drop(_PART, _LOCAL, "_nb_offset", "_nb_total")


def number_within_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str = "pos",
) -> DataFrame:
    """Add ``name``: the 1-based position of each row inside its group, ordered by ``order_by``.

    Equivalent to ``row_number() over (partition by group_by order by order_by)`` but safe for a
    group holding a large share of all rows. Rows are range-partitioned on ``group_by + order_by``
    and numbered locally; each (partition, group) segment then learns how many rows of its group
    lie in earlier partitions. A group spans at most every partition, so the segment table has at
    most partitions + groups rows, and the final join is keyed by (partition, group): no key holds
    more rows than one range partition. Pass narrow rows; join wide columns back afterwards.
    """
    groups = list(group_by)
    local = _sorted_and_numbered_locally(df, [*groups, *order_by])
    segments = local.groupBy(_PART, *groups).agg(
        F.min(_LOCAL).alias("_nb_first"), F.count(F.lit(1)).alias("_nb_n")
    )
    earlier = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    renamed = [f"_nb_g{i}" for i in range(len(groups))]
    segments = segments.select(
        F.col(_PART).alias("_nb_seg_part"),
        *[F.col(g).alias(r) for g, r in zip(groups, renamed)],
        "_nb_first",
        F.coalesce(F.sum("_nb_n").over(earlier), F.lit(0)).alias("_nb_carry"),
    )
    cond = [local[_PART] == segments["_nb_seg_part"]] + [
        local[g].eqNullSafe(segments[r]) for g, r in zip(groups, renamed)
    ]
    out = local.join(segments, cond).select(
        *[local[c] for c in local.columns],
        (F.col("_nb_carry") + local[_LOCAL] - F.col("_nb_first") + F.lit(1)).alias(name),
    )
    return out.drop(_PART, _LOCAL)


def number_by_int_within_groups(
    df: DataFrame, group_by: Sequence[str], int_col: str, name: str = "pos", block: int = 1024
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group, ordered by an integer column
    whose values are distinct within a group (a page number, for one).

    The integer range of each group is cut into blocks of ``block`` values. A row's position is
    the number of rows of its group in earlier blocks plus its rank inside its block. The rank is
    a window over one (group, block), which holds at most ``block`` rows because the values are
    distinct; the per-block counts are one row per non-empty block, so the running sum over a
    group's blocks sees at most ``(max - min) / block + 1`` narrow rows whatever the group's size
    (under 2.1 million for 32-bit page numbers at the default block, however sparse they are).
    So a group holding a third of all rows is spread over many tasks, and nothing is checkpointed
    or sampled.
    """
    groups = list(group_by)
    keyed = df.withColumn("_nb_blk", F.floor(F.col(int_col) / F.lit(block)))
    counts = keyed.groupBy(*groups, "_nb_blk").agg(F.count(F.lit(1)).alias("_nb_n"))
    earlier = Window.partitionBy(*groups).orderBy("_nb_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_nb_blk", F.coalesce(F.sum("_nb_n").over(earlier), F.lit(0)).alias("_nb_off"))
    inside = Window.partitionBy(*groups, "_nb_blk").orderBy(int_col)
    ranked = keyed.withColumn("_nb_rank", F.row_number().over(inside))
    out = ranked.join(offsets, [*groups, "_nb_blk"])
    return out.withColumn(name, F.col("_nb_off") + F.col("_nb_rank")).drop("_nb_blk", "_nb_off", "_nb_rank")


def run_totals_within_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], same: str, value: str, name: str = "total"
) -> DataFrame:
    """The last row of each run of equal ``same`` values in a group, with ``name``: the sum of ``value`` up to there.

    Null is a value of ``same`` like any other. As in :func:`number_within_groups`, rows are
    range-partitioned, and each (partition, group) segment learns what lies before and after it in
    its group, so a group of any size is spread over many tasks.
    """
    groups = list(group_by)
    local = _sorted_and_numbered_locally(df.withColumn("_nb_same", F.struct(same)), [*groups, *order_by])
    inside = Window.partitionBy(_PART, *groups).orderBy(_LOCAL)
    rows = local.withColumn("_nb_sum", F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("_nb_next", F.lead("_nb_same").over(inside))
    segments = local.groupBy(_PART, *groups).agg(F.min_by("_nb_same", _LOCAL).alias("_nb_first"), F.sum(value).alias("_nb_all"))
    segments = segments.select(
        F.col(_PART).alias("_nb_seg_part"),
        *[F.col(g).alias(f"_nb_g{i}") for i, g in enumerate(groups)],
        F.coalesce(F.sum("_nb_all").over(_parts_of(groups).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_nb_carry"),
        F.lead("_nb_first").over(_parts_of(groups)).alias("_nb_after"),
    )
    cond = [rows[_PART] == segments["_nb_seg_part"]] + [rows[g].eqNullSafe(segments[f"_nb_g{i}"]) for i, g in enumerate(groups)]
    following = F.coalesce("_nb_next", "_nb_after")
    ends = rows.join(segments, cond).where(~following.eqNullSafe(F.col("_nb_same")))
    return ends.select(*df.columns, (F.col("_nb_carry") + F.col("_nb_sum")).alias(name))


def _parts_of(groups: Sequence[str]) -> Window:
    """The segments of a group in the order of their partitions: one row for each partition at most."""
    return Window.partitionBy(*groups).orderBy(_PART)
