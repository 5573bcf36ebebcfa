"""Data-quality views of the bronze tables and of what the gold join drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.temporal import DAY, parse_incident_date
from hourwise.functions.text import normalise_spaces_upper
from hourwise.operators.tables import broadcast_if_small
from hourwise.plans.crime import (
    CRIME_SILVER_SQL, OCCURRENCE_EPOCH_SQL, crime_silver, crime_silver_rows,
)
from hourwise.plans.weather import WEATHER_SILVER_SQL, weather_silver_rows
from hourwise.session import ensure_utc
from hourwise.sources.sinks import StagedLayer, replace_layers
from hourwise.sources.tables import read_table, require_columns, require_non_empty

# Seconds after which a report counts as late.
LATE_AFTER = 30 * DAY

# Value rules of crime bronze, in report order.
VALIDATION_RULES = (
    "dr_no_null", "duplicate_row", "date_occ_unparsable", "date_rptd_unparsable", "time_occ_out_of_range",
    "rptd_before_occ", "crm_cd_unknown", "latlon_withheld", "vict_age_invalid", "desc_null",
)


def quarantine_reason():
    """Why a report's occurrence hour cannot be built; null when it can."""
    date = F.col("date_occ")
    blank = date.isNull() | date.rlike(r"^\s*$")
    return (
        F.when(blank, "date_missing")
        .when(parse_incident_date(date).isNull(), "date_unparsable")
        .when(F.col("time_occ").isNull(), "time_missing")
    )


def crime_timestamp_quarantine(reports: DataFrame) -> DataFrame:
    """Reports without an occurrence hour, with the reason."""
    return reports.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull()).select(
        "dr_no", "ingested_at", "date_occ", "time_occ", "reason"
    )


def crime_timestamp_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return crime_timestamp_quarantine(read_table(spark, tables_dir, "crime_reports"))


def run_crime_silver_with_quarantine(
    spark: SparkSession, bronze_path: str, silver_out: str, quarantine_out: str
) -> tuple[StagedLayer, StagedLayer]:
    """Write crime silver (rows with an hour) and the quarantine beside it.

    The quarantined row count is returned in the second layer's ``rows``.
    """
    ensure_utc(spark)
    reports = require_non_empty(spark.read.parquet(bronze_path), bronze_path)
    silver = crime_silver(reports).where(F.col("timestamp_unix").isNotNull())
    quarantine = crime_timestamp_quarantine(reports)
    staged = replace_layers([(silver, silver_out, "parquet"), (quarantine, quarantine_out, "parquet")], allow_empty=True)
    return staged[0], staged[1]


def crime_bronze_validation(reports: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows breaking each value rule of crime bronze; every rule reported."""
    require_columns(
        reports,
        ["dr_no", "date_occ", "date_rptd", "time_occ", "crm_cd", "lat", "lon", "vict_age", "crm_cd_desc"],
        "crime bronze",
    )
    occ = parse_incident_date("date_occ")
    rptd = parse_incident_date("date_rptd")
    t = F.col("time_occ")
    known = broadcast_if_small(codes.select("crm_cd").distinct().withColumn("__known", F.lit(True)))
    flagged = reports.join(known, "crm_cd", "left")
    row_rules = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("dr_no").isNull()).alias("dr_no_null"),
        F.count_if(occ.isNull()).alias("date_occ_unparsable"),
        F.count_if(rptd.isNull()).alias("date_rptd_unparsable"),
        F.count_if(t.isNull() | (t < 0) | (t > 2359) | (F.pmod(t, F.lit(100)) > 59)).alias("time_occ_out_of_range"),
        F.count_if(occ.isNotNull() & rptd.isNotNull() & (rptd < occ)).alias("rptd_before_occ"),
        F.count_if(F.col("__known").isNull()).alias("crm_cd_unknown"),
        F.count_if((F.col("lat") == 0) & (F.col("lon") == 0)).alias("latlon_withheld"),
        F.count_if((F.col("vict_age") < 0) | (F.col("vict_age") > 120)).alias("vict_age_invalid"),
        F.count_if(F.col("crm_cd_desc").isNull()).alias("desc_null"),
    )
    # Repeats: rows beyond the first of each group of identical rows.  Rows
    # are grouped on (dr_no, ingested_at, 64-bit hash of the whole row), so
    # the shuffle carries three columns instead of every column; two rows
    # that agree on all three but differ elsewhere would need a hash
    # collision (odds about 2^-64).
    # Null flags take part, since the hash itself skips nulls.
    row_hash = F.xxhash64(*[x for c in reports.columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())])
    dup = (
        reports.groupBy(F.col("dr_no"), F.col("ingested_at"), row_hash.alias("__row"))
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)))
        .scalar()
    )
    wide = row_rules.withColumn("duplicate_row", dup)
    stacked = ", ".join(f"'{r}', CAST({r} AS BIGINT)" for r in VALIDATION_RULES)
    return wide.selectExpr(f"stack({len(VALIDATION_RULES)}, {stacked}) AS (rule, violations)", "rows")


def crime_bronze_validation_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return crime_bronze_validation(
        read_table(spark, tables_dir, "crime_reports"), read_table(spark, tables_dir, "crime_codes")
    )


def crimes_without_weather_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crime silver rows that find no weather silver row of their place and hour."""
    crime = crime_silver_rows(spark, tables_dir)
    hours = weather_silver_rows(spark, tables_dir).select("location_id", "timestamp_unix").distinct()
    missing = crime.join(hours, ["location_id", "timestamp_unix"], "left_anti")
    return missing.select(
        "dr_no", "ingested_at", "location_id", "timestamp_unix",
        F.when(F.col("timestamp_unix").isNull(), "no_hour").otherwise("no_observation").alias("reason"),
    )


def weather_hours_without_crime_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed (place, hour) keys of weather silver with no crime."""
    hours = weather_silver_rows(spark, tables_dir).where(F.col("timestamp_unix").isNotNull()).select(
        "location_id", "timestamp_unix"
    ).distinct()
    crime = crime_silver_rows(spark, tables_dir).select("location_id", "timestamp_unix")
    return hours.join(crime, ["location_id", "timestamp_unix"], "left_anti")


def description_variants_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw descriptions equal to their code's canonical text only up to case and spacing."""
    ensure_utc(spark)
    reports = read_table(spark, tables_dir, "crime_reports").where(F.col("crm_cd_desc").isNotNull())
    per_text = reports.groupBy("crm_cd", "crm_cd_desc").agg(F.count(F.lit(1)).alias("rows"))
    codes = broadcast_if_small(
        read_table(spark, tables_dir, "crime_codes").select("crm_cd", F.col("crm_cd_desc").alias("canonical"))
    )
    j = per_text.join(codes, "crm_cd")
    same = (normalise_spaces_upper("crm_cd_desc") == normalise_spaces_upper("canonical")) & (
        F.col("crm_cd_desc") != F.col("canonical")
    )
    return j.where(same).select("crm_cd", F.col("crm_cd_desc").alias("variant"), "canonical", "rows")


def late_reports(silver: DataFrame, late_after: int = LATE_AFTER) -> DataFrame:
    """Crime silver rows that reached bronze more than ``late_after`` seconds after the crime."""
    lag = F.unix_micros(F.col("ingested_at")) / 1_000_000 - F.col("timestamp_unix")
    return silver.where(F.col("timestamp").isNotNull() & (lag > late_after)).select(
        "dr_no", "ingested_at", "timestamp", F.floor(lag / DAY).cast("bigint").alias("lateness_days")
    )


def late_report_detection_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return late_reports(crime_silver(read_table(spark, tables_dir, "crime_reports")))


def crime_key_local_tz(silver: DataFrame, locations: DataFrame) -> DataFrame:
    """Hour key reading the crime's wall clock in its place's time zone.

    ``to_utc_timestamp`` resolves a repeated wall-clock hour to the earlier
    instant and moves a skipped one forward by the gap.
    """
    places = broadcast_if_small(locations.select("location_id", "tz_name"))
    j = silver.join(places, "location_id", "left")
    local = F.unix_seconds(F.to_utc_timestamp(F.col("timestamp"), F.col("tz_name")))
    return j.select(
        "dr_no", "ingested_at", "location_id",
        F.col("timestamp").cast("timestamp_ntz").alias("wall_hour"),
        F.when(F.col("tz_name").isNotNull(), local).alias("timestamp_unix"),
        F.col("timestamp_unix").alias("utc_key"),
    )


def crime_key_local_tz_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return crime_key_local_tz(
        crime_silver(read_table(spark, tables_dir, "crime_reports")), read_table(spark, tables_dir, "locations")
    )


_DATE_OK = r"regexp_full_match({c}, '\d{{1,2}}/\d{{1,2}}/\d{{4}} \d{{1,2}}:\d{{1,2}}:\d{{1,2}} [AaPp][Mm]')"
_PARSE = "CASE WHEN " + _DATE_OK + " THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') END"

CRIME_TIMESTAMP_QUARANTINE_SQL = f"""
SELECT dr_no, ingested_at, date_occ, time_occ,
       CASE WHEN date_occ IS NULL OR regexp_full_match(date_occ, '\\s*') THEN 'date_missing'
            WHEN ({_PARSE.format(c="date_occ")}) IS NULL THEN 'date_unparsable'
            ELSE 'time_missing' END AS reason
FROM crime_reports WHERE {OCCURRENCE_EPOCH_SQL} IS NULL"""

CRIME_BRONZE_VALIDATION_SQL = f"""
WITH r AS (SELECT *, {_PARSE.format(c="date_occ")} AS o, {_PARSE.format(c="date_rptd")} AS p FROM crime_reports),
a AS (SELECT count(*) AS rows,
        count(*) FILTER (WHERE dr_no IS NULL) AS dr_no_null,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crime_reports)) AS duplicate_row,
        count(*) FILTER (WHERE o IS NULL) AS date_occ_unparsable,
        count(*) FILTER (WHERE p IS NULL) AS date_rptd_unparsable,
        count(*) FILTER (WHERE time_occ IS NULL OR time_occ < 0 OR time_occ > 2359 OR time_occ % 100 > 59) AS time_occ_out_of_range,
        count(*) FILTER (WHERE o IS NOT NULL AND p IS NOT NULL AND p < o) AS rptd_before_occ,
        count(*) FILTER (WHERE crm_cd IS NULL OR crm_cd NOT IN (SELECT crm_cd FROM crime_codes)) AS crm_cd_unknown,
        count(*) FILTER (WHERE lat = 0 AND lon = 0) AS latlon_withheld,
        count(*) FILTER (WHERE vict_age < 0 OR vict_age > 120) AS vict_age_invalid,
        count(*) FILTER (WHERE crm_cd_desc IS NULL) AS desc_null FROM r)
SELECT rule, violations, rows FROM a UNPIVOT (violations FOR rule IN
  (dr_no_null, duplicate_row, date_occ_unparsable, date_rptd_unparsable, time_occ_out_of_range,
   rptd_before_occ, crm_cd_unknown, latlon_withheld, vict_age_invalid, desc_null))"""

CRIMES_WITHOUT_WEATHER_SQL = f"""WITH ws AS ({WEATHER_SILVER_SQL}), cs AS ({CRIME_SILVER_SQL})
SELECT dr_no, ingested_at, location_id, timestamp_unix,
       CASE WHEN timestamp_unix IS NULL THEN 'no_hour' ELSE 'no_observation' END AS reason
FROM cs WHERE NOT EXISTS (SELECT 1 FROM ws WHERE ws.location_id = cs.location_id AND ws.timestamp_unix = cs.timestamp_unix)"""

WEATHER_HOURS_WITHOUT_CRIME_SQL = f"""WITH ws AS ({WEATHER_SILVER_SQL}), cs AS ({CRIME_SILVER_SQL})
SELECT DISTINCT location_id, timestamp_unix FROM ws
WHERE timestamp_unix IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cs WHERE cs.location_id = ws.location_id AND cs.timestamp_unix = ws.timestamp_unix)"""

DESCRIPTION_VARIANTS_SQL = r"""
SELECT r.crm_cd, r.crm_cd_desc AS variant, c.crm_cd_desc AS canonical, count(*) AS rows
FROM crime_reports r JOIN crime_codes c USING (crm_cd)
WHERE r.crm_cd_desc IS NOT NULL AND r.crm_cd_desc <> c.crm_cd_desc
  AND trim(regexp_replace(upper(r.crm_cd_desc), '\s+', ' ', 'g')) = trim(regexp_replace(upper(c.crm_cd_desc), '\s+', ' ', 'g'))
GROUP BY ALL"""

LATE_REPORT_DETECTION_SQL = f"""WITH cs AS ({CRIME_SILVER_SQL})
SELECT dr_no, ingested_at, "timestamp", CAST(floor((epoch(ingested_at) - timestamp_unix) / 86400) AS BIGINT) AS lateness_days
FROM cs WHERE "timestamp" IS NOT NULL AND epoch(ingested_at) - timestamp_unix > 2592000"""

# The earlier instant is taken for repeated wall-clock hours.
CRIME_KEY_LOCAL_TZ_SQL = f"""WITH cs AS ({CRIME_SILVER_SQL}),
j AS (SELECT cs.dr_no, cs.ingested_at, cs.location_id, cs."timestamp" AS wall_hour, cs.timestamp_unix AS utc_key, l.tz_name,
             timezone(l.tz_name, cs."timestamp") AS inst FROM cs LEFT JOIN locations l USING (location_id))
SELECT dr_no, ingested_at, location_id, wall_hour,
       CAST(epoch(CASE WHEN timezone(tz_name, inst - INTERVAL 1 HOUR) = wall_hour THEN inst - INTERVAL 1 HOUR ELSE inst END) AS BIGINT) AS timestamp_unix,
       utc_key FROM j"""
