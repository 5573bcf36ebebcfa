"""Every version of each crime report, with the time it was valid.

Reports come again when their case moves on.  Bronze holds all copies; the
history keeps one row for each change, so that the reports can be seen as they
stood at any instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourwise.operators.skew import thin_busy_keys
from hourwise.schemas import CRIME_REPORTS_DDL, column_names
from hourwise.session import ensure_utc
from hourwise.sources.tables import read_table

# Rows of one key from which on its copies are removed before they are gathered.
BUSY_KEY_ROWS = 10_000
_VALIDITY = ("valid_from", "valid_to", "is_current", "changed_columns")


def version_history(rows: DataFrame, key: str, version: str) -> DataFrame:
    """One row per state of each ``key``, in the order of ``version``.

    A row opens a new state if a column other than ``version`` differs from
    the row before (null equals null).  The state is valid from that row's
    version until the next state's; ``changed_columns`` names what differs, in
    column order, and is empty for the first.  Rows of one key and version are
    taken to be copies.

    A copy differs in nothing from the row before it, so it opens no state.
    Where a key has very many rows, copies are removed before its rows meet in
    one task.
    """
    compared = [c for c in rows.columns if c not in (key, version)]
    order = Window.partitionBy(key).orderBy(version)
    before = F.col("__before")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"`{c}`").eqNullSafe(before.getField(c)), F.lit(c)) for c in compared
    ]))
    # Rows meet before each gets the one before it, so that their columns are moved once.
    beside = thin_busy_keys(rows, key, BUSY_KEY_ROWS).repartition(key).withColumn(
        "__before", F.lag(F.struct(*[f"`{c}`" for c in compared])).over(order)
    )
    states = beside.withColumn(
        "changed_columns", F.when(before.isNull(), F.array().cast("array<string>")).otherwise(changed)
    ).where(before.isNull() | (F.size("changed_columns") > 0))
    until = F.lead(version).over(order)
    return states.select(
        *[f"`{c}`" for c in rows.columns if c != version], F.col(version).alias("valid_from"), until.alias("valid_to"),
        until.isNull().alias("is_current"), "changed_columns",
    )


def as_of(history: DataFrame, instant: Column | str) -> DataFrame:
    """The state of every key at ``instant``; keys that came later are absent."""
    at = F.lit(instant).cast("timestamp") if isinstance(instant, str) else instant
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(valid).drop(*_VALIDITY)


def crime_report_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return version_history(read_table(spark, tables_dir, "crime_reports"), "dr_no", "ingested_at")


_STATE = [c for c in column_names(CRIME_REPORTS_DDL) if c not in ("dr_no", "ingested_at")]
_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _STATE)

# Reference SQL (DuckDB): one row for each change of a report.
CRIME_REPORT_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM crime_reports),
c AS (SELECT *, CASE WHEN row_number() OVER w = 1 THEN [] ELSE list_filter([{_CHANGED}], lambda x: x IS NOT NULL) END AS changed_columns,
             row_number() OVER w = 1 AS first FROM r WINDOW w AS (PARTITION BY dr_no ORDER BY ingested_at))
SELECT dr_no, {", ".join(_STATE)}, ingested_at AS valid_from, lead(ingested_at) OVER v AS valid_to,
       lead(ingested_at) OVER v IS NULL AS is_current, changed_columns
FROM c WHERE first OR len(changed_columns) > 0 WINDOW v AS (PARTITION BY dr_no ORDER BY ingested_at)"""
