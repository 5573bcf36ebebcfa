"""Crime silver: categorise incident reports and give each an hourly key.

The whole transform is one projection of native expressions, so it runs as a
single scan-and-project stage with no shuffle and nothing collected; bad
dates or clocks only null the key, and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.labels import crime_category
from hourwise.functions.temporal import floor_epoch_to_hour, occurrence_epoch
from hourwise.operators.latest import latest_per_key
from hourwise.schemas import CRIME_SILVER_DDL, column_names
from hourwise.session import ensure_utc, table_path
from hourwise.sources.files import parquet_scan
from hourwise.sources.sinks import StagedLayer, replace_layer
from hourwise.sources.tables import read_table, require_columns, require_non_empty

REQUIRED_COLUMNS = ("crm_cd_desc", "date_occ", "time_occ")
RAW_DATE_COLUMNS = ("date_rptd", "date_occ", "time_occ")
CRIME_SILVER_COLUMNS = column_names(CRIME_SILVER_DDL)


def occurrence_key(date_col: str = "date_occ", time_col: str = "time_occ", zone: Column | str | None = None) -> Column:
    """Epoch seconds of the occurrence hour, or null.

    The clock is read as UTC, or in ``zone`` (a zone's name or a column of
    names; a null name gives null).  There a repeated clock time means the
    earlier instant, and a skipped one moves forward by the gap.
    """
    epoch = occurrence_epoch(date_col, time_col)
    if zone is not None:
        epoch = F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(epoch), zone))
    return floor_epoch_to_hour(epoch)


def crime_silver(reports: DataFrame, zone: Column | str | None = None) -> DataFrame:
    """Every input column but the raw dates, then Crime_Category, timestamp, timestamp_unix.

    ``zone`` names the time zone of the reports' clocks, by default UTC.
    """
    require_columns(reports, REQUIRED_COLUMNS, "crime bronze")
    key = occurrence_key(zone=zone)
    keep = [F.col(f"`{c}`") for c in reports.columns if c not in RAW_DATE_COLUMNS]
    return reports.select(
        *keep,
        crime_category("crm_cd_desc").alias("Crime_Category"),
        F.timestamp_seconds(key).alias("timestamp"),
        key.alias("timestamp_unix"),
    )


def crime_report_dedupe(reports: DataFrame) -> DataFrame:
    """One row per report number: its newest version by ``ingested_at``."""
    return latest_per_key(reports, ["dr_no"], "ingested_at")


def dedupe_reports(reports: DataFrame, columns) -> DataFrame:
    """Newest version of each report, carrying only ``columns``.

    Versions equal in (dr_no, ingested_at) are identical, so projecting
    first picks the same version while the aggregation moves only the
    columns the caller needs.
    """
    keep = ["dr_no", "ingested_at"] + [c for c in columns if c not in ("dr_no", "ingested_at")]
    return crime_report_dedupe(reports.select(*keep))


def run_crime_silver(spark: SparkSession, bronze_path: str, out_path: str) -> StagedLayer:
    """Build crime silver from Parquet bronze and replace ``out_path`` with it.

    The returned metrics include ``null_keys``, the rows whose hour could not
    be built, counted during the write itself.
    """
    ensure_utc(spark)
    reports = parquet_scan(spark, bronze_path, require_rows=True)
    return replace_layer(
        crime_silver(reports),
        out_path,
        extra_metrics={"null_keys": F.count_if(F.col("timestamp_unix").isNull())},
    )


def observe_null_keys(silver: DataFrame, name: str = "crime_silver_null_keys") -> tuple[DataFrame, Observation]:
    """Attach an observation counting rows without an hourly key."""
    obs = Observation(name)
    return silver.observe(obs, F.count_if(F.col("timestamp_unix").isNull()).alias("null_keys")), obs


def crime_silver_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    path = table_path(tables_dir, "crime_reports")
    return crime_silver(require_non_empty(read_table(spark, tables_dir, "crime_reports"), path))


def crime_silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crime silver over the bronze table, for queries built on it (no emptiness check)."""
    ensure_utc(spark)
    return crime_silver(read_table(spark, tables_dir, "crime_reports"))


def crime_report_dedupe_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return crime_report_dedupe(read_table(spark, tables_dir, "crime_reports"))


# DuckDB expression for the occurrence instant (epoch seconds) of a
# crime_reports row; the regular expression enforces the strict date layout.
OCCURRENCE_EPOCH_SQL = r"""(
  CAST(epoch(CASE WHEN regexp_full_match(date_occ, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]')
                  THEN try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') END) AS BIGINT)
  + CAST(substr(CASE WHEN time_occ < 0 THEN '-' || printf('%03d', -time_occ) ELSE printf('%04d', time_occ) END, 1, 2) AS BIGINT) * 3600
  + CAST(substr(CASE WHEN time_occ < 0 THEN '-' || printf('%03d', -time_occ) ELSE printf('%04d', time_occ) END, 3) AS BIGINT) * 60
)"""

# Reference SQL (DuckDB) for crime silver over a ``crime_reports`` view.
CRIME_SILVER_SQL = f"""
SELECT * EXCLUDE (date_rptd, date_occ, time_occ, occ),
       CASE WHEN upper(crm_cd_desc) LIKE '%BURGLARY%' THEN 'Burglary'
            WHEN upper(crm_cd_desc) LIKE '%PICKPOCKET%' OR upper(crm_cd_desc) LIKE '%PURSE SNATCHING%' THEN 'Pickpocket'
            ELSE crm_cd_desc END AS Crime_Category,
       make_timestamp((occ - ((occ % 3600) + 3600) % 3600) * 1000000) AS "timestamp",
       occ - ((occ % 3600) + 3600) % 3600 AS timestamp_unix
FROM (SELECT *, {OCCURRENCE_EPOCH_SQL} AS occ FROM crime_reports)
"""

# Reference SQL (DuckDB): newest version of every report.
CRIME_REPORT_DEDUPE_SQL = """
SELECT * FROM crime_reports
QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY ingested_at DESC) = 1
"""
