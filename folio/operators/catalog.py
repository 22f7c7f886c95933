"""File catalogues and relabelling by a code table.

A catalogue is a table of paths (a storage listing, or ``binaryFile`` rows). Relabelling gives
files whose name is a bare number the label the code table holds for that number, in the same
folder, unless the new name is already taken. Every step is a join or an aggregate on the
catalogue, so it runs the same on a listing of a thousand files or a billion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.paths import extension, file_name, has_pdf_extension, parent_dir, relative_to, stem
from folio.operators.numbering import number_rows

NUMERIC_STEM = r"^\p{Nd}+\z"


def path_parts(listing: DataFrame, root: str, path_col: str = "path") -> DataFrame:
    """``(path, dir, name, stem, ext, rel_path)`` for every row; ``dir + '/' + stem + ext == path``."""
    p = F.col(path_col)
    return listing.select(
        p.alias("path"),
        parent_dir(p).alias("dir"),
        file_name(p).alias("name"),
        stem(p).alias("stem"),
        extension(p).alias("ext"),
        relative_to(p, root).alias("rel_path"),
    )


def under_root(path: F.Column, root: str) -> F.Column:
    """True for paths inside ``root`` (at any depth)."""
    return path.startswith(root.rstrip("/") + "/")


def scan_recursive(files: DataFrame, root: str) -> DataFrame:
    """``(path, dir, length)`` of every PDF under ``root`` at any depth, extension in any case.

    Hidden names (leading ``_`` or ``.``) and empty files are kept. No files gives an empty
    result, not an error.
    """
    p = F.col("path")
    return files.where(under_root(p, root) & has_pdf_extension(p)).select(
        "path", parent_dir(p).alias("dir"), F.col("length").cast("long").alias("length")
    )


def in_batch_folder(path: F.Column, root: str) -> F.Column:
    """True for a PDF held directly in a folder one level below ``root`` (not in its subfolders)."""
    prefix = root.rstrip("/") + "/"
    folder = parent_dir(path)
    batch_folder = folder.startswith(prefix) & ~F.substring(folder, len(prefix) + 1, 1 << 30).contains("/") & (
        F.char_length(folder) > len(prefix)
    )
    return batch_folder & has_pdf_extension(path)


def scan_flat(files: DataFrame, root: str) -> DataFrame:
    """``(folder, path)`` of PDFs held directly in a folder one level below ``root``."""
    p = F.col("path")
    return files.where(in_batch_folder(p, root)).select(parent_dir(p).alias("folder"), "path")


def order_catalog(files: DataFrame) -> DataFrame:
    """``(path, position, total)``: PDFs in review order, case-insensitively by path.

    Ties of the lower-cased path are broken by the path itself (binary order), so the order is
    total and the positions are exact and gap-free.
    """
    pdfs = files.where(has_pdf_extension("path")).select("path", F.lower("path").alias("_lower"))
    return number_rows(pdfs, ["_lower", "path"], "position", total_name="total").select("path", "position", "total")


def numeric_candidates(listing: DataFrame) -> DataFrame:
    """``(path, folder, name, stem)`` of files named ``<decimal digits>.pdf`` (extension in any case).

    Unicode decimal digits count (Arabic-Indic, for one); ``7a``, ``7.2`` and ``7.pdf.bak`` do not.
    Directories never qualify.
    """
    name = file_name("path")
    bare = F.substring(name, F.lit(1), F.char_length(name) - 4)
    return (
        listing.where(~F.col("is_dir") & has_pdf_extension("path"))
        .select("path", parent_dir("path").alias("folder"), name.alias("name"), bare.alias("stem"))
        .where(F.col("stem").rlike(NUMERIC_STEM))
    )


def require_unique_codes(name_map: DataFrame) -> DataFrame:
    """Fail when a code appears twice in the lookup; return the lookup otherwise.

    The test is a distributed aggregate; only a repeated code (if any) reaches the driver.
    """
    repeated = name_map.groupBy("code").count().where("count > 1").limit(1).collect()
    if repeated:
        raise ValueError(f"the code table repeats code {repeated[0]['code']!r}")
    return name_map


def lookup_names(candidates: DataFrame, name_map: DataFrame) -> DataFrame:
    """``(path, folder, name, stem, label, target)``: each candidate with its labelled target.

    The lookup is by exact text (``07`` misses ``7``); an empty label counts as no match. The
    target is ``folder/label.pdf`` with a lower-case extension. The code table is joined
    normally; Spark broadcasts it when its measured size is below the broadcast threshold.
    """
    lookup = name_map.select(F.col("code"), F.when(F.col("label") != "", F.col("label")).alias("label"))
    joined = candidates.join(lookup, candidates["stem"] == lookup["code"], "left").drop("code")
    return joined.withColumn(
        "target", F.when(F.col("label").isNotNull(), F.concat("folder", F.lit("/"), "label", F.lit(".pdf")))
    )


def classify_renames(looked_up: DataFrame, listing: DataFrame) -> DataFrame:
    """Add ``reason`` and ``status`` to every looked-up candidate.

    Status, tested in order: ``unmapped`` (no label), ``already_correct`` (the name already is
    ``label.pdf``), ``conflict`` (the target is a listed path, reason ``exists``; or a candidate
    with the same target has a smaller path, reason ``taken``), else ``renamed``. Conflicts are
    judged against the listing snapshot, so the outcome does not depend on processing order.
    """
    mapped = F.col("target").isNotNull()
    correct = F.col("name") == F.concat("label", F.lit(".pdf"))
    considered = looked_up.where(mapped & ~correct)
    wanted = considered.groupBy("target").agg(F.min("path").alias("_first"))
    listed = listing.select(F.col("path").alias("target")).distinct().withColumn("_exists", F.lit(True))
    reasons = considered.join(wanted.join(listed, "target", "left"), "target").select(
        "path",
        F.when(F.col("_exists"), F.lit("exists"))
        .when(F.col("path") != F.col("_first"), F.lit("taken"))
        .alias("reason"),
    )
    out = looked_up.join(reasons, "path", "left")
    status = (
        F.when(~mapped, F.lit("unmapped"))
        .when(correct, F.lit("already_correct"))
        .when(F.col("reason").isNotNull(), F.lit("conflict"))
        .otherwise(F.lit("renamed"))
    )
    return out.withColumn("status", status)


def apply_renames(listing: DataFrame, plan: DataFrame) -> DataFrame:
    """The listing after relabelling: ``(old_path, path, size_bytes, is_dir, renamed)``.

    Accepted candidates take their target; every other row keeps its path. Row count is kept and
    paths stay unique, because accepted targets are neither listed nor shared.
    """
    accepted = plan.where(F.col("status") == "renamed").select(F.col("path").alias("old_path"), "target")
    out = listing.withColumnRenamed("path", "old_path").join(accepted, "old_path", "left")
    return out.select(
        "old_path",
        F.coalesce("target", "old_path").alias("path"),
        "size_bytes",
        "is_dir",
        F.col("target").isNotNull().alias("renamed"),
    )


def rename_summary(plan: DataFrame) -> DataFrame:
    """One row of outcome counters and ``all_failed``.

    The run failed when there were candidates and every one was unmapped or in conflict.
    """
    s = F.col("status")
    counts = plan.agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(s == "renamed").alias("renamed"),
        F.count_if(s == "already_correct").alias("already_correct"),
        F.count_if(s == "unmapped").alias("unmapped"),
        F.count_if(s == "conflict").alias("conflicts"),
    )
    return counts.withColumn(
        "all_failed",
        (F.col("candidates") > 0) & (F.col("unmapped") + F.col("conflicts") == F.col("candidates")),
    )
