"""Reading the bronze tables and guarding against empty input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourwise.session import table_path


class EmptyInputError(ValueError):
    """Raised when a job's input has no rows; the message names the input."""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Bronze table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def require_non_empty(df: DataFrame, path: str) -> DataFrame:
    """Fail, naming ``path``, when ``df`` has no rows.

    ``isEmpty`` stops at the first row found, so on a large table this reads
    one split, not the table.
    """
    if df.isEmpty():
        raise EmptyInputError(f"input has no rows: {path}")
    return df


def require_columns(df: DataFrame, names, what: str = "input") -> None:
    """Fail when any of ``names`` is missing from ``df`` (exact, case-sensitive)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
