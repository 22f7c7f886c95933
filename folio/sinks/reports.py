"""CSV report writer that keeps cell text intact.

Spark's CSV writer trims values and escapes quotes with a backslash by default; reports here keep
leading and trailing spaces and double their quotes, so what is read back equals what was written.
A report with no rows still gets its header line.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
}


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header under ``path``, replacing earlier output.

    Every column is written as text; nulls are written as empty fields and empty strings as
    ``""``. The report is written by as many tasks as it has partitions; no row passes through
    the Spark driver.
    """
    out = df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_report(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a report written by :func:`write_csv_report`, every column as text.

    An empty field is null and ``""`` an empty string, as they were written: what Spark takes for
    null is otherwise the empty string, quoted or not.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.options(**CSV_OPTIONS, nullValue="\0").schema(schema).csv(path)


def write_reports(reports: Mapping[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each named report to ``out_dir/<name>``; returns the name → folder map."""
    written = {}
    for name, df in reports.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_csv_report(df, path)
        written[name] = path
    return written


def write_run_reports(reports: Mapping[str, DataFrame], out_dir: str) -> None:
    """Store what a job has to report beside its output, one Parquet table each, replacing earlier ones.

    They lie under ``out_dir/_reports``, which Spark leaves out when it reads ``out_dir`` itself.
    Write them after the output, since replacing that replaces the whole folder.
    """
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/_reports/{name}")


def read_run_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A report of :func:`write_run_reports`."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/_reports/{name}")
