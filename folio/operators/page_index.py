"""A stored index of short character runs, which answers new search terms without reading pages again.

Every place of a page's search text where a run of four UTF-16 units starts is kept under that run.
A term occurs exactly where the runs that cover it start at the right distances from each other, so
its hits come from the index alone and equal those of a scan. A term of fewer units is looked up as
the start of a run; texts are padded with a unit that no text holds, so their last ones count too.

The index is a folder of Parquet tables, one part for each batch of pages added, and adding a batch
touches no earlier part. Runs are dealt to a fixed number of folders, so a few terms read a few of
them. Places count on from page to page and are kept as the distances between them, in as few bytes
as each needs, so the index takes about two bytes for each unit of text. They are kept per block of
pages, which bounds every list whatever a run's frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.session import ship_package

#: UTF-16 units of a run, bits of a place within its block, and folders that runs are dealt to.
RUN, BLOCK_BITS, BUCKETS = 4, 21, 32
#: Bits of a place within the pages that one task numbers, and within the stretches in which a place's page is looked up.
_TASK_BITS, _STRETCH_BITS = 40, 12
#: Half of a surrogate pair, which never stands alone in a text.
_PADDING = 0xDFFF
_UNITS_AT_ONCE = 1 << 21
_PAGES = "path string, page_no int, stext string, page_id long, n_units long"


def runs_of(text: str) -> np.ndarray:
    """The run that starts at each UTF-16 unit of ``text``, as a long with the first unit in its highest bits."""
    units = np.frombuffer(text.encode("utf-16-le"), "<u2").astype(np.uint64)
    padded = np.concatenate([units, np.full(RUN - 1, _PADDING, np.uint64)])
    runs = np.zeros(len(units), np.uint64)
    for i in range(RUN):
        runs = (runs << np.uint64(16)) | padded[i : i + len(units)]
    return runs.view(np.int64)


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative ``numbers`` as bytes of seven bits, lowest first, and how many bytes each takes.

    The highest bit of a byte says that its number goes on.
    """
    sizes = np.ones(len(numbers), np.int64)
    for bits in range(7, int(numbers.max(initial=0)).bit_length(), 7):
        sizes += numbers >> bits > 0
    starts = np.cumsum(sizes) - sizes
    packed = np.empty(sizes.sum(), np.uint8)
    for i in range(sizes.max(initial=0)):
        long = sizes > i
        packed[starts[long] + i] = (numbers[long] >> 7 * i & 127) | (sizes[long] > i + 1) * 128
    return packed, sizes


def unpack(packed: bytes) -> np.ndarray:
    """The numbers that :func:`pack` made ``packed`` from."""
    data = np.frombuffer(packed, np.uint8).astype(np.int64)
    starts = np.flatnonzero(np.concatenate(([True], data[:-1] < 128)))
    within = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    return np.add.reduceat((data & 127) << 7 * within, starts)


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: ``(path, page_no, stext, task)`` to the same pages with the place where each begins and its units."""
    at = 0
    for batch in batches:
        sizes = np.array([len(text.as_py().encode("utf-16-le")) // 2 for text in batch.column(2)], np.int64)
        # A free place after each page keeps a term from running on into the next one.
        starts = at + np.cumsum(sizes + 1) - sizes - 1
        at += int(sizes.sum()) + len(sizes)
        ids = (batch.column(3).to_numpy().astype(np.int64) << _TASK_BITS) + starts
        columns = [*batch.columns[:3], pa.array(ids), pa.array(sizes)]
        yield pa.RecordBatch.from_arrays(columns, ["path", "page_no", "stext", "page_id", "n_units"])


def _places_of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: ``(page_id, stext)`` to ``(run, block, places)``; places are packed distances from the block's start on."""

    def flush(texts: list[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        sizes = [len(runs) for _, runs in texts]
        ids = np.repeat([page_id for page_id, _ in texts], sizes)
        runs, blocks = np.concatenate([r for _, r in texts]), ids >> BLOCK_BITS  # a page lies whole in the block it begins in
        places = ids - (blocks << BLOCK_BITS) + np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        order = np.lexsort((places, runs, blocks))
        runs, blocks, places = runs[order], blocks[order], places[order]
        first = np.flatnonzero(np.concatenate(([True], (runs[1:] != runs[:-1]) | (blocks[1:] != blocks[:-1]))))
        steps = np.diff(places, prepend=0)
        steps[first] = places[first]
        packed, sizes = pack(steps)
        ends = np.append(0, np.cumsum(np.add.reduceat(sizes, first))).astype(np.int32)
        lists = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(packed)])
        yield pa.RecordBatch.from_arrays([pa.array(runs[first]), pa.array(blocks[first]), lists], ["run", "block", "places"])

    held, units = [], 0
    for batch in batches:
        for page_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            runs = runs_of(text.as_py())
            if len(runs):
                held.append((page_id, runs))
                units += len(runs)
            if units >= _UNITS_AT_ONCE:
                yield from flush(held)
                held, units = [], 0
    if held:
        yield from flush(held)


def _bucket(run: Column | str) -> Column:
    return F.pmod(F.xxhash64(run), F.lit(BUCKETS)).cast("int")


def add_to_index(pages: DataFrame, folder: str, batch: int) -> None:
    """Index ``(path, page_no, stext)`` rows, each a new page, as part ``batch`` of the index in ``folder``.

    ``stext`` is the page's search text and never null. Repeating a batch replaces it.
    """
    spark = pages.sparkSession
    ship_package(spark)
    placed = pages.select("path", "page_no", "stext", F.spark_partition_id()).mapInArrow(_placed, _PAGES)
    placed.write.mode("overwrite").option("compression", "zstd").parquet(f"{folder}/pages/batch={batch}")
    numbered = read_pages(spark, folder).where(F.col("batch") == batch)
    places = numbered.select("page_id", "stext").mapInArrow(_places_of_runs, "run long, block long, places binary")
    # Each task writes its own part of every folder, as the places are many times the pages and a shuffle would write them twice.
    dealt = places.withColumn("bucket", _bucket("run")).sortWithinPartitions("bucket", "run")
    dealt.write.mode("overwrite").option("compression", "zstd").partitionBy("bucket").parquet(f"{folder}/runs/batch={batch}")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, page_no, stext, page_id, n_units, batch)`` of all indexed pages; ``page_id`` is the place where a page begins."""
    return spark.read.schema(f"{_PAGES}, batch int").parquet(f"{folder}/pages")


def _runs_of_needles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: ``(needle)`` to the runs that cover it, at the units ``at`` from its start."""
    for batch in batches:
        rows = []
        for needle in batch.column(0).to_pylist():
            runs = runs_of(needle)
            size = min(len(runs), RUN)
            covering = sorted({*range(0, len(runs) - size, RUN), len(runs) - size})
            rows += [(needle, size, len(covering), at, int(runs[at]) >> (16 * (RUN - size))) for at in covering]
        columns = zip(*rows) if rows else [()] * 5
        types = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["needle", "size", "n_runs", "at", "run"])


def _common_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: ``(needle, batch, block, lists)`` to ``(needle, batch, place)``, each place where a needle begins.

    ``lists`` are the places of the needle's runs in the block. A run has several lists where a
    block was indexed in parts.
    """
    for batch in batches:
        found = []
        for block, lists in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            starts: dict[int, list[np.ndarray]] = {}
            for one in lists:
                starts.setdefault(one["at"], []).append(np.cumsum(unpack(one["places"])) - one["at"])
            found.append(reduce(np.intersect1d, map(np.concatenate, starts.values())) + (block << BLOCK_BITS))
        rows = pa.array(np.repeat(np.arange(len(found)), [len(places) for places in found]))
        columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(np.concatenate([np.empty(0, np.int64), *found]))]
        yield pa.RecordBatch.from_arrays(columns, ["needle", "batch", "place"])


def find_in_index(needles: DataFrame, folder: str, last_batch: int) -> DataFrame:
    """``(needle, path, page_no)``: the pages indexed up to ``last_batch`` whose search text holds a needle.

    ``needles`` has a column ``needle``, already in the form that pages are searched in; null and
    empty ones match nothing.
    """
    spark = needles.sparkSession
    ship_package(spark)
    asked = needles.select("needle").where("needle <> ''").distinct()
    asked = asked.mapInArrow(_runs_of_needles, "needle string, size int, n_runs int, at int, run long")
    indexed = spark.read.schema("run long, block long, places binary, batch int, bucket int").parquet(f"{folder}/runs")
    indexed = indexed.where(F.col("batch") <= last_batch)
    buckets = asked.groupBy("size").agg(F.collect_set(_bucket("run")).alias("buckets")).collect()  # a few numbers for each size
    placed = None
    for size, wanted in buckets:
        part = indexed.withColumn("run", F.shiftright("run", 16 * (RUN - size)))
        if size == RUN:
            part = part.where(F.col("bucket").isin(wanted))
        found = part.join(asked.where(F.col("size") == size), "run").select("needle", "n_runs", "batch", "block", "at", "places")
        placed = found if placed is None else placed.unionByName(found)
    if placed is None:
        return spark.createDataFrame([], "needle string, path string, page_no int")

    lists = placed.groupBy("needle", "batch", "block").agg(
        F.first("n_runs").alias("n_runs"), F.collect_list(F.struct("at", "places")).alias("lists")
    )
    # All of a needle's runs must be there before their places are compared.
    whole = lists.where(F.size(F.array_distinct("lists.at")) == F.col("n_runs")).select("needle", "batch", "block", "lists")
    places = whole.mapInArrow(_common_places, "needle string, batch int, place long")
    stretch = lambda place: F.shiftright(place, _STRETCH_BITS)
    ends = F.col("page_id") + F.col("n_units")
    pages = read_pages(spark, folder).where("n_units > 0").select(
        "batch", "path", "page_no", "page_id", ends.alias("end"), F.explode(F.sequence(stretch("page_id"), stretch(ends - 1))).alias("stretch")
    )
    hits = places.withColumn("stretch", stretch("place")).join(pages, ["batch", "stretch"])
    return hits.where("place >= page_id and place < end").select("needle", "path", "page_no").distinct()
