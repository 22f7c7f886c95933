"""Reorganising documents held as page tables: split into one-page documents, merge by a name
feature, and account for both.

A page table has one row per page: ``path``, ``page_no`` and the page's content (``text``, or a
payload). Splitting is a projection. Merging renumbers pages inside each output document;
positions come from :func:`folio.operators.numbering.number_within_groups`, which numbers rows of
a group across many tasks, so one document or group holding a large share of all pages never
lands whole in one task. Page payloads are never collected into a list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.paths import extract_feature, merge_feature, merge_out_path, name_slice, parent_dir, stem
from folio.functions.text import page_suffix
from folio.operators.numbering import number_within_groups
from folio.operators.pages import distinct_pages


def documents(pages: DataFrame) -> DataFrame:
    """``(path, dir, stem)`` of the distinct documents of a page table."""
    return pages.select("path").distinct().select("path", parent_dir("path").alias("dir"), stem("path").alias("stem"))


def split_name(path: F.Column | str, page_no: F.Column | str) -> F.Column:
    """``dir/stem - pNNN.pdf``: the name of a one-page document (at least three digits, ``p1000`` kept)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.concat(parent_dir(p), F.lit("/"), stem(p), page_suffix(page_no), F.lit(".pdf"))


def split_documents(pages: DataFrame) -> DataFrame:
    """``(out_path, path, page_no, text)``: every distinct page as its own document."""
    return distinct_pages(pages).select(split_name("path", "page_no").alias("out_path"), "path", "page_no", "text")


def split_counts(split: DataFrame) -> DataFrame:
    """``(path, n_pages)``: one-page documents exported per source document."""
    return split.groupBy("path").agg(F.count(F.lit(1)).alias("n_pages"))


def with_total(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows, the same on every row.

    The sum is a global aggregate of one row, attached by a broadcast equi-join on a constant;
    the broadcast side is a single row whatever the input size.
    """
    total = df.agg(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name)).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")


@dataclass(frozen=True)
class NameSlice:
    """The part of a file's stem that groups documents: characters ``first..last``, counted from 1.

    They are counted on the stem as it is or, with ``count_on`` ``digits``, ``letters`` or
    ``alnum``, on what is left of it after that filter. ``emit`` filters the slice itself.
    """

    first: int
    last: int
    count_on: str | None = None
    emit: str = "all"

    def of(self, stem_col: str) -> Column:
        index_on = "filtered" if self.count_on else "original"
        return extract_feature(stem_col, self.first, self.last, index_on, self.count_on or "digits", self.emit)


def with_merge_group(df: DataFrame, width: int | NameSlice = 4) -> DataFrame:
    """Add ``dir``, ``stem``, ``feature`` and ``out_path`` to rows that have a ``path``.

    The feature is the first ``width`` decimal digits of the stem or the slice given instead (null
    when the stem is too short), the group is ``(dir, feature)`` and the group writes ``dir/<sanitised feature>.pdf``. All four
    are functions of the path alone, so page rows get them without a join to a document table.
    """
    out = df.withColumn("dir", parent_dir("path")).withColumn("stem", stem("path"))
    out = out.withColumn("feature", width.of("stem") if isinstance(width, NameSlice) else merge_feature("stem", width))
    return out.withColumn("out_path", F.when(F.col("feature").isNotNull(), merge_out_path("dir", "feature")))


def merge_groups(docs: DataFrame, width: int | NameSlice = 4) -> DataFrame:
    """``(path, dir, stem, feature, out_path)`` per document; ``feature`` null when it has none."""
    return with_merge_group(docs.select("path"), width)


def flag_collisions(groups: DataFrame) -> DataFrame:
    """``(dir, feature, out_path, collision)``: true when another feature of the dir has the same out_path."""
    g = groups.where(F.col("feature").isNotNull()).select("dir", "feature", "out_path").distinct()
    shared = g.groupBy("out_path").agg(F.count(F.lit(1)).alias("_n"))
    return g.join(shared, "out_path").select("dir", "feature", "out_path", (F.col("_n") > 1).alias("collision"))


def plan_merge(pages: DataFrame, width: int | NameSlice = 4) -> DataFrame:
    """``(dir, feature, out_path, n_members, n_pages, collision)`` per merge group."""
    groups = merge_groups(documents(pages), width)
    sizes = (
        distinct_pages(pages, ())
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("_pages"))
        .join(groups.where(F.col("feature").isNotNull()), "path")
        .groupBy("dir", "feature")
        .agg(F.count(F.lit(1)).alias("n_members"), F.sum("_pages").cast("long").alias("n_pages"))
    )
    return sizes.join(flag_collisions(groups), ["dir", "feature"]).select(
        "dir", "feature", "out_path", "n_members", "n_pages", "collision"
    )


def merge_summary(groups: DataFrame, failed_paths: DataFrame | None = None) -> DataFrame:
    """``(dir, feature, n_documents, status)`` per group plus one ``skipped`` row per dir.

    Status is ``collision`` when the group's output name is shared, ``failed`` when a member is in
    ``failed_paths`` (a one-column table of bad documents), else ``ok``. Skipped documents (no
    feature) are counted per dir under a null feature.
    """
    grouped = groups.where(F.col("feature").isNotNull())
    if failed_paths is not None:
        bad = failed_paths.select("path").distinct().withColumn("_bad", F.lit(1))
        grouped = grouped.join(bad, "path", "left")
    else:
        grouped = grouped.withColumn("_bad", F.lit(None).cast("int"))
    per_group = grouped.groupBy("dir", "feature").agg(
        F.count(F.lit(1)).alias("n_documents"), F.count("_bad").alias("_n_bad")
    )
    collisions = flag_collisions(groups).select("dir", "feature", "collision")
    status = (
        F.when(F.col("collision"), F.lit("collision")).when(F.col("_n_bad") > 0, F.lit("failed")).otherwise(F.lit("ok"))
    )
    planned = per_group.join(collisions, ["dir", "feature"]).select("dir", "feature", "n_documents", status.alias("status"))
    skipped = (
        groups.where(F.col("feature").isNull())
        .groupBy("dir")
        .agg(F.count(F.lit(1)).alias("n_documents"))
        .select("dir", F.lit(None).cast("string").alias("feature"), "n_documents", F.lit("skipped").alias("status"))
    )
    return planned.unionByName(skipped)


def last_number(path: str = "path") -> Column:
    """Orders documents by the last run of digits 0-9 in their stem as a number of any size; null without one."""
    digits = F.regexp_extract(stem(path), "([0-9]+)[^0-9]*$", 1)
    value = F.regexp_replace(digits, "^0+", "")
    return F.when(digits != "", F.struct(F.length(value).alias("length"), value.alias("digits")))


def merge_pages(
    pages: DataFrame,
    refused: DataFrame | None = None,
    width: int | NameSlice = 4,
    order_by: Column | None = None,
) -> DataFrame:
    """``(out_path, out_page_no, path, page_no, *content)``: pages renumbered inside each output document.

    Members follow each other by ``order_by``, an expression on ``path`` (nulls first), and then in
    path order (binary), and keep their page order, so a page's
    output number is its position in its group ordered by ``(path, page_no)``: the pages of
    earlier members plus its position in its own member. Groups listed in ``refused`` (``dir,
    feature``) give no rows. Only the narrow keys are numbered; page content joins back on
    ``(path, page_no)``, a unique key, so no task receives more than its share of pages.
    """
    content = [c for c in pages.columns if c not in ("path", "page_no")]
    unique = distinct_pages(pages, tuple(content))
    # The keys are deduplicated on their own, so numbering never moves page content.
    keys = with_merge_group(distinct_pages(pages, ()), width).where(F.col("feature").isNotNull())
    if refused is not None:
        keys = keys.join(refused.select("dir", "feature"), ["dir", "feature"], "left_anti")
    # A group is numbered by its output name: after refusals each name belongs to one (dir,
    # feature), and without them pages sharing a name still form one consistently numbered
    # document. Fewer key columns also means less to range-partition and checkpoint.
    keys = keys.select("out_path", "path", "page_no", *([order_by.alias("_order")] if order_by is not None else []))
    order = [c for c in keys.columns if c == "_order"]
    numbered = number_within_groups(keys, ["out_path"], [*order, "path", "page_no"], "out_page_no")
    out = numbered.join(unique, ["path", "page_no"]) if content else numbered
    return out.select("out_path", F.col("out_page_no").cast("long"), "path", "page_no", *content)


def feature_slice(stem_col: F.Column | str, p1: int, p2: int, emit: str) -> tuple[F.Column, F.Column]:
    """``(slice, feature)`` of a stem: characters ``p1..p2`` (null when the stem is too short), then
    reduced to ``emit`` (``digits``, ``letters``, ``alnum`` or ``all``), falling back to the raw slice
    when reducing leaves nothing."""
    s = F.col(stem_col) if isinstance(stem_col, str) else stem_col
    return name_slice(s, p1, p2), extract_feature(s, p1, p2, "original", "digits", emit)


def write_documents(
    pages: DataFrame,
    out_dir: str,
    name_col: str = "out_path",
    page_col: str = "out_page_no",
    one_page_documents: bool = False,
) -> None:
    """Store a page table of output documents at ``out_dir``, pages in order, replacing earlier output.

    Rows are range-partitioned on ``(name, page)`` and sorted within partitions, so each file
    holds whole runs of consecutive pages and a large document spreads over several files in
    order instead of one task writing it all. With ``one_page_documents`` every row is a whole
    document, so there is no order to keep across rows: the rows are only sorted inside each
    task, which clusters names within each file without a shuffle of the pages.
    """
    if one_page_documents:
        pages.sortWithinPartitions(name_col, page_col).write.mode("overwrite").parquet(out_dir)
        return
    n = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (
        pages.repartitionByRange(n, name_col, page_col)
        .sortWithinPartitions(name_col, page_col)
        .write.mode("overwrite")
        .parquet(out_dir)
    )
