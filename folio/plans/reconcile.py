"""Reconciliation jobs over a data folder holding the two establishment sheets ``sheet_a`` and ``sheet_b``.

Each public function takes ``(spark, root)`` and returns a DataFrame. :func:`run_reconciliation`
is the complete job: it checks both sides for the key column, reports surplus rows, writes the
three CSV reports (keys only in A, keys only in B, cell differences) and returns their counts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import reconcile as R
from folio.operators.linking import link_unmatched
from folio.session import checkpoint_dir, scratch_dir
from folio.sinks.reports import read_csv_report, write_reports, write_run_reports
from folio.sources.tables import read_table

KEY_COL = "id_estab"
SIDE_A, SIDE_B = "sheet_a", "sheet_b"


def load_sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, SIDE_A), read_table(spark, root, SIDE_B)


def _comparison(spark: SparkSession, root: str) -> R.Comparison:
    a, b = load_sides(spark, root)
    return R.compare(a, b, KEY_COL)


def normalize_key(spark: SparkSession, root: str) -> DataFrame:
    """Every row of sheet A with its normalised key (null stays null, blank becomes '')."""
    a, _ = load_sides(spark, root)
    return R.normalized_keys(a, KEY_COL)


def clean_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows of sheet A with a usable key; fails when the key column is missing."""
    a, _ = load_sides(spark, root)
    return R.clean_keys(a, KEY_COL).select("row_pos", "id_key")


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """The first row of each key of sheet A in reading order, with its name."""
    a, _ = load_sides(spark, root)
    return R.keep_first(R.clean_keys(a, KEY_COL, keep=["name"]), ["name"]).select("id_key", "row_pos", "name")


def count_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Surplus rows and repeated keys per sheet."""
    a, b = load_sides(spark, root)
    return R.surplus_by_side(a, b, KEY_COL, (SIDE_A, SIDE_B))


def keys_only_in_a(spark: SparkSession, root: str) -> DataFrame:
    a, b = load_sides(spark, root)
    return R.keys_only_in(R.clean_keys(a, KEY_COL), R.clean_keys(b, KEY_COL), SIDE_A, SIDE_B)


def keys_only_in_b(spark: SparkSession, root: str) -> DataFrame:
    a, b = load_sides(spark, root)
    return R.keys_only_in(R.clean_keys(b, KEY_COL), R.clean_keys(a, KEY_COL), SIDE_B, SIDE_A)


def keys_in_both(spark: SparkSession, root: str) -> DataFrame:
    a, b = load_sides(spark, root)
    return R.keys_in_both(R.clean_keys(a, KEY_COL), R.clean_keys(b, KEY_COL))


def align_columns(spark: SparkSession, root: str) -> DataFrame:
    """The compared columns, in sheet A's order, with their 1-based positions."""
    a, b = load_sides(spark, root)
    cols = R.compared_columns(a, b, [KEY_COL, "row_pos"])
    return spark.createDataFrame([(c, i + 1) for i, c in enumerate(cols)], "column_name string, col_pos int")


def diff_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every differing cell of keys on both sides, with column position and A's row."""
    return R.diff_cells(_comparison(spark, root))


def diff_counts_by_column(spark: SparkSession, root: str) -> DataFrame:
    return R.diff_counts_by_column(_comparison(spark, root))


def diff_summary(spark: SparkSession, root: str) -> DataFrame:
    cmp = _comparison(spark, root)
    return R.diff_summary(cmp, R.diff_cells(cmp))


def diff_samples(spark: SparkSession, root: str) -> DataFrame:
    cmp = _comparison(spark, root)
    only_a = R.keys_only_in(cmp.keys_a, cmp.keys_b, SIDE_A, SIDE_B, ranked=False)
    only_b = R.keys_only_in(cmp.keys_b, cmp.keys_a, SIDE_B, SIDE_A, ranked=False)
    return R.diff_samples(only_a, only_b, R.diff_cells(cmp))


@dataclass
class Reconciliation:
    """Results of one reconciliation run."""

    surplus: DataFrame
    only_a: DataFrame
    only_b: DataFrame
    differences: DataFrame
    summary: DataFrame
    report_dirs: dict[str, str]
    report_counts: DataFrame


REPORT_COLUMNS = {
    "only_in_a": ["id_estab", "present_in", "missing_from"],
    "only_in_b": ["id_estab", "present_in", "missing_from"],
    "differences": ["id_estab", "column_name", "value_a", "value_b"],
}


def run_reconciliation(
    a: DataFrame,
    b: DataFrame,
    out_dir: str,
    key_col: str = KEY_COL,
    labels: tuple[str, str] = (SIDE_A, SIDE_B),
) -> Reconciliation:
    """The whole reconciliation of ``a`` against ``b`` by ``key_col``.

    Fails before any job when a side lacks the key column. Writes the three reports as CSV with
    headers (also when empty) under ``out_dir``, replacing earlier output, and returns them with
    the surplus rows per side, the one-row summary and the row counts read back from the files.
    """
    cmp = R.compare(a, b, key_col)
    # The joined sides (one row per key on both sides, its cells as text) feed the differences
    # report, the summary and the returned differences; they are computed once and checkpointed
    # to the shared folder rather than recomputed from both sheets for each of them.
    checkpoint_dir(a.sparkSession)
    cmp = replace(cmp, joined=cmp.joined.checkpoint(eager=True))
    la, lb = labels
    only_a = R.keys_only_in(cmp.keys_a, cmp.keys_b, la, lb, ranked=False)
    only_b = R.keys_only_in(cmp.keys_b, cmp.keys_a, lb, la, ranked=False)
    diffs = R.diff_cells(cmp)
    reports = {
        "only_in_a": only_a.select(*REPORT_COLUMNS["only_in_a"]),
        "only_in_b": only_b.select(*REPORT_COLUMNS["only_in_b"]),
        "differences": diffs.select(*REPORT_COLUMNS["differences"]),
    }
    dirs = write_reports(reports, out_dir)
    spark = a.sparkSession
    counts = None
    for name, path in dirs.items():
        c = read_csv_report(spark, path, REPORT_COLUMNS[name]).agg(F.count(F.lit(1)).alias("n_rows"))
        c = c.select(F.lit(name).alias("report"), "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    surplus = R.surplus_by_side(a, b, key_col, labels)
    write_run_reports({"surplus": surplus, "counts": counts}, out_dir)
    return Reconciliation(
        surplus=surplus,
        only_a=only_a,
        only_b=only_b,
        differences=diffs,
        summary=R.diff_summary(cmp, diffs),
        report_dirs=dirs,
        report_counts=counts,
    )


def write_diff_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the three reports as CSV and return ``(report, n_rows)`` as read back."""
    a, b = load_sides(spark, root)
    out = out_dir or scratch_dir(spark, "diff-reports")
    return run_reconciliation(a, b, out).report_counts


def sheet_reconciliation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole reconciliation; returns the cell differences ``(id_estab, column_name, value_a, value_b)``.

    The reports are written under ``out_dir`` (a fresh folder under the checkpoint folder when
    not given).
    """
    a, b = load_sides(spark, root)
    out = out_dir or scratch_dir(spark, "reconciliation")
    run = run_reconciliation(a, b, out)
    return run.differences.select("id_estab", "column_name", "value_a", "value_b")


def link_unmatched_establishments(spark: SparkSession, root: str) -> DataFrame:
    """Links between establishments whose key is missing or written differently in the two sheets."""
    return link_unmatched(*load_sides(spark, root), KEY_COL)
