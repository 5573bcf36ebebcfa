"""Small table helpers: size-checked broadcast and column guards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table broadcast to every task (rows).
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; above the bound the
    DataFrame is returned unhinted and the join shuffles instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def struct_flatten(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select nested fields by path under new names, e.g. ``{"main.temp": "temperature"}``.

    Only the listed paths survive, so the scan reads only those leaves.
    """
    return df.select(*[F.col(path).alias(name) for path, name in mapping.items()])


def drop_if_present(df: DataFrame, names) -> DataFrame:
    """Drop the listed columns that exist, matching names exactly."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present)


def rename_if_present(df: DataFrame, old: str, new: str) -> DataFrame:
    return df.withColumnRenamed(old, new) if old in df.columns else df
