"""The difference between two versions of a table, and its application."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE = "copies_change"


def table_changes(old: DataFrame, new: DataFrame, change: str = CHANGE) -> DataFrame:
    """Each distinct row that one version holds more often than the other.

    ``change`` is its number of copies in ``new`` minus that in ``old``.  Rows
    are equal when all columns are, null to null.  Both versions are counted
    in one aggregation, combined before the shuffle, so a row repeated any
    number of times reaches its task as a few counts.
    """
    if sorted(old.columns) != sorted(new.columns):
        raise ValueError(f"the versions have different columns: {sorted(set(old.columns) ^ set(new.columns))}")
    signed = new.withColumn(change, F.lit(1).cast("bigint")).unionByName(old.withColumn(change, F.lit(-1).cast("bigint")))
    columns = [F.col(f"`{c}`") for c in new.columns]
    return signed.groupBy(*columns).agg(F.sum(change).alias(change)).where(F.col(change) != 0)


def apply_changes(old: DataFrame, changes: DataFrame, change: str = CHANGE) -> DataFrame:
    """The new version: ``old`` with the copies in ``changes`` added and removed."""
    columns = [F.col(f"`{c}`") for c in old.columns]
    counted = old.withColumn(change, F.lit(1).cast("bigint")).unionByName(changes)
    copies = counted.groupBy(*columns).agg(F.sum(change).alias(change)).where(F.col(change) > 0)
    return copies.select(*columns, F.explode(F.array_repeat(F.lit(0), F.col(change).cast("int"))).alias(change)).drop(change)
