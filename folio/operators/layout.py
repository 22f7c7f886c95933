"""Two-level folder layouts planned in workbooks: validation and the distinct paths to lay out.

A plan row names a parent (``level1``) and a child (``level2``) folder. Values lose surrounding
whitespace first. A row is invalid when either level is null or empty, is ``.`` or ``..``, or
holds a path separator; one invalid row rejects its whole workbook before anything is written.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.text import strip_ws
from folio.session import shuffle_partitions, ship_package

#: The columns whose values name the nested folders of a layout.
FOLDER_COLUMNS = ("level1", "level2", "workbook")
#: Characters that stand as ``%`` and their code in the name of a partition folder.
_ESCAPED = str.maketrans({c: f"%{ord(c):02X}" for c in (*map(chr, range(1, 32)), *"\"#%'*/:=?\\{[]^\x7f")})


def is_unusable(level: Column) -> Column:
    """True for a folder name that is null, empty, ``.``, ``..`` or holds ``/`` or ``\\``."""
    v = strip_ws(level)
    return v.isNull() | (v == "") | v.isin(".", "..") | v.contains("/") | v.contains("\\")


def invalid_rows(plan: DataFrame) -> DataFrame:
    """The unusable rows as stored: ``(row_pos, workbook, level1, level2)``; repeats each appear."""
    bad = is_unusable(F.col("level1")) | is_unusable(F.col("level2"))
    return plan.where(bad).select("row_pos", "workbook", "level1", "level2")


def rejected_workbooks(plan: DataFrame) -> DataFrame:
    """``(workbook, n_invalid)`` for workbooks with at least one unusable row."""
    return invalid_rows(plan).groupBy("workbook").agg(F.count(F.lit(1)).alias("n_invalid"))


def plan_pairs(plan: DataFrame) -> DataFrame:
    """``(workbook, level1, level2, n_rows, n_invalid)``: one row per workbook and trimmed pair.

    A partial aggregate, so a workbook holding many rows is combined before the shuffle; every
    later step works on this much smaller table.
    """
    bad = is_unusable(F.col("level1")) | is_unusable(F.col("level2"))
    return plan.groupBy("workbook", strip_ws("level1").alias("level1"), strip_ws("level2").alias("level2")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(bad).alias("n_invalid")
    )


def _valid_pairs(pairs: DataFrame) -> DataFrame:
    rejected = pairs.where(F.col("n_invalid") > 0).select("workbook").distinct()
    return pairs.join(rejected, "workbook", "left_anti")


def layout_paths(plan: DataFrame, base: str = "") -> DataFrame:
    """``(workbook, level1, level2, path, n_rows)`` of valid workbooks, after trimming.

    Paths lie under the folder ``base`` where one is given. Pairs compare case-sensitively; ``n_rows`` counts input rows, repeats included. Rejected
    workbooks are removed from the per-pair table of :func:`plan_pairs`.
    """
    folder = [F.lit(base.rstrip("/"))] if base else []
    return _valid_pairs(plan_pairs(plan)).select(
        "workbook", "level1", "level2", F.concat_ws("/", *folder, "level1", "level2").alias("path"), "n_rows"
    )


def layout_summary(plan: DataFrame) -> DataFrame:
    """One row accounting for a layout run, zeros shown.

    ``workbooks`` and ``rejected_workbooks``; ``rows`` read, ``invalid_rows`` among them and
    ``laid_out_rows`` of valid workbooks (repeated rows counted each time); ``paths``, the
    distinct folders laid out, which is fewer than the rows when rows repeat or workbooks share
    folders. Per-workbook totals and distinct paths meet in one tagged union and one aggregate.
    """
    pairs = plan_pairs(plan)
    per_workbook = pairs.groupBy("workbook").agg(
        F.sum("n_rows").alias("rows"), F.sum("n_invalid").alias("invalid")
    )
    paths = _valid_pairs(pairs).select("level1", "level2").distinct()
    tagged = per_workbook.select(F.lit("workbook").alias("k"), "rows", "invalid").unionByName(
        paths.select(F.lit("path").alias("k"), F.lit(0).cast("long").alias("rows"), F.lit(0).cast("long").alias("invalid"))
    )
    is_wb = F.col("k") == "workbook"
    return tagged.agg(
        F.count_if(is_wb).alias("workbooks"),
        F.count_if(is_wb & (F.col("invalid") > 0)).alias("rejected_workbooks"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("invalid"), F.lit(0)).cast("long").alias("invalid_rows"),
        F.coalesce(F.sum(F.when(F.col("invalid") == 0, F.col("rows"))), F.lit(0)).cast("long").alias("laid_out_rows"),
        F.count_if(F.col("k") == "path").alias("paths"),
    )


def _partition_folder(values: dict[str, str]) -> str:
    """The nested folders ``column=value`` that Spark reads back as these values."""
    return "/".join(f"{c}={v.translate(_ESCAPED) if v else '__HIVE_DEFAULT_PARTITION__'}" for c, v in values.items())


def _is_laid_out(rows: pa.Table, folder: str) -> bool:
    """Write ``rows`` to ``folder`` if it has no data yet; False if it holds other rows than these."""
    os.makedirs(folder, exist_ok=True)
    held = [name for name in os.listdir(folder) if name[0] not in "._"]
    if held:
        return len(held) == 1 and pq.ParquetFile(f"{folder}/{held[0]}").read().to_pylist() == rows.to_pylist()
    # Readers pass over hidden files, so a task that is lost halfway leaves no broken table.
    unfinished = f"{folder}/.{uuid4().hex}"
    pq.write_table(rows, unfinished)
    os.replace(unfinished, f"{folder}/part-0.parquet")
    return True


def _changed_folders(placed: DataFrame, root: str) -> DataFrame:
    """Lay out the folders below ``root`` that are not there yet; the rows of those that hold something else."""
    ship_package(placed.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folders = map(_partition_folder, batch.select(FOLDER_COLUMNS).to_pylist())
            tables = (pa.Table.from_struct_array(rows.values) for rows in batch.column("rows"))
            done = [_is_laid_out(rows, f"{root}/{folder}") for folder, rows in zip(folders, tables)]
            yield batch.filter(pa.array([not x for x in done], pa.bool_()))

    row = F.struct(*[F.col(f"`{c}`") for c in placed.columns if c not in FOLDER_COLUMNS])
    folders = placed.select(*FOLDER_COLUMNS, row.alias("row")).groupBy(*FOLDER_COLUMNS).agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return folders.mapInArrow(run, folders.schema).select(*FOLDER_COLUMNS, F.inline("rows"))


def write_layout(paths: DataFrame, out_dir: str) -> None:
    """Lay the paths out under ``out_dir`` partitioned by ``level1``, ``level2`` and ``workbook``.

    Running the job again changes nothing, and another workbook that shares a folder keeps its
    rows there.

    The cost of this write is one file per folder, whatever the rows weigh, so the folders are
    hashed over a fixed number of tasks (each folder in exactly one task, hence one file). A
    column-only ``repartition`` would let adaptive execution coalesce the few, narrow rows into
    a single task that then creates every folder in turn.

    Dynamic partition overwrite replaces only what is being written, but the Spark driver moves
    its folders into place one after another. Under a ``file:`` address the tasks therefore create
    new folders themselves and leave only those whose rows have changed to be overwritten.
    """
    # A missing name and an empty one give the same folder.
    named = paths.withColumns({c: F.coalesce(c, F.lit("")) for c in FOLDER_COLUMNS})
    placed = named.repartition(shuffle_partitions(paths.sparkSession), *FOLDER_COLUMNS)
    if out_dir.startswith("file:"):
        placed = _changed_folders(placed, "/" + out_dir.removeprefix("file:").strip("/"))
    (
        placed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*FOLDER_COLUMNS)
        .parquet(out_dir)
    )
