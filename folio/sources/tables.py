"""Loading the named Parquet tables of a data folder, with required-column checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_files(root: str, name: str) -> str:
    """Table ``name`` as a path pattern for a stream, which takes a single file only through a pattern.

    It matches the table whether it is one Parquet file or a folder of part files.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def require_columns(df: DataFrame, columns: Iterable[str], label: str = "input") -> None:
    """Raise ``ValueError`` before any job runs when a required column is missing.

    Names compare exactly (case-sensitive), as the column headers of the sheets do.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{label} lacks required column(s) {missing}; it has {df.columns}")
