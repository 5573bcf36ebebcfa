"""Weather near each crime: the latest reading before it, and readings around its hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions import labels as L
from hourwise.functions.temporal import HOUR, occurrence_epoch
from hourwise.operators.ranges import asof_latest, band_candidates
from hourwise.plans.crime import CRIME_SILVER_SQL, OCCURRENCE_EPOCH_SQL, crime_silver
from hourwise.plans.weather import WEATHER_OBS_DEDUPE_SQL, first_condition, slim_weather, weather_obs_dedupe
from hourwise.session import ensure_utc
from hourwise.sources.tables import read_table

ASOF_TOLERANCE = 5400


def _weather_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = weather_obs_dedupe(slim_weather(read_table(spark, tables_dir, "weather_obs")))
    desc = first_condition().getField("description")
    return d.select(
        "location_id", "dt",
        L.kelvin_to_celsius(F.col("main.temp")).alias("temperature_celsius"),
        desc.alias("weather_description"),
        L.weather_type(desc).alias("weather_type"),
    )


def crime_asof_weather_from_tables(spark: SparkSession, tables_dir: str, tolerance: int = ASOF_TOLERANCE) -> DataFrame:
    """Each crime with the latest reading of its place at or before it, within ``tolerance`` seconds."""
    ensure_utc(spark)
    reports = read_table(spark, tables_dir, "crime_reports")
    crimes = crime_silver(reports.withColumn("__occ", occurrence_epoch("date_occ", "time_occ"))).where(
        F.col("timestamp").isNotNull()
    ).select("dr_no", "ingested_at", "location_id", F.col("__occ").alias("occ_unix"))
    keys = crimes.select("location_id", "occ_unix").where(F.col("location_id").isNotNull()).distinct()
    best = asof_latest(keys, "occ_unix", _weather_points(spark, tables_dir), tolerance,
                       ["temperature_celsius", "weather_description"])
    out = crimes.join(best, ["location_id", "occ_unix"], "left")
    return out.select(
        "dr_no", "ingested_at", "occ_unix", F.col("dt").alias("obs_dt"), "temperature_celsius",
        "weather_description", (F.col("occ_unix") - F.col("dt")).alias("lag_s"),
    )


def crime_window_weather_from_tables(spark: SparkSession, tables_dir: str, half_width: int = HOUR) -> DataFrame:
    """Readings of the crime's place within ``half_width`` seconds either side of its hour."""
    ensure_utc(spark)
    crimes = crime_silver(read_table(spark, tables_dir, "crime_reports")).where(
        F.col("timestamp_unix").isNotNull()
    ).select("dr_no", "ingested_at", "location_id", "timestamp_unix")
    keys = crimes.select("location_id", "timestamp_unix").where(F.col("location_id").isNotNull()).distinct()
    cand = band_candidates(keys, "timestamp_unix", _weather_points(spark, tables_dir), -half_width, half_width)
    summary = cand.groupBy("location_id", "timestamp_unix").agg(
        F.count(F.lit(1)).alias("obs"),
        F.avg("temperature_celsius").alias("avg_temp_c"),
        F.max(F.col("weather_type") == "bad").alias("any_bad"),
    )
    out = crimes.join(summary, ["location_id", "timestamp_unix"], "left")
    return out.select(
        "dr_no", "ingested_at", "timestamp_unix",
        F.coalesce(F.col("obs"), F.lit(0)).cast("bigint").alias("obs"),
        "avg_temp_c",
        F.coalesce(F.col("any_bad"), F.lit(False)).alias("any_bad"),
    )


CRIME_ASOF_WEATHER_SQL = f"""WITH d AS ({WEATHER_OBS_DEDUPE_SQL}),
c AS (SELECT dr_no, ingested_at, location_id, {OCCURRENCE_EPOCH_SQL} AS occ_unix FROM crime_reports),
c2 AS (SELECT * FROM c WHERE occ_unix IS NOT NULL),
m AS (SELECT c2.dr_no, c2.ingested_at, c2.location_id, c2.occ_unix,
             (SELECT max(d.dt) FROM d WHERE d.location_id = c2.location_id AND d.dt BETWEEN c2.occ_unix - 5400 AND c2.occ_unix) AS obs_dt
      FROM c2)
SELECT m.dr_no, m.ingested_at, m.occ_unix, m.obs_dt, d.main.temp - CAST(273.15 AS DOUBLE) AS temperature_celsius,
       d.weather[1].description AS weather_description, m.occ_unix - m.obs_dt AS lag_s
FROM m LEFT JOIN d ON d.location_id = m.location_id AND d.dt = m.obs_dt"""

CRIME_WINDOW_WEATHER_SQL = f"""WITH d AS ({WEATHER_OBS_DEDUPE_SQL}), cs AS ({CRIME_SILVER_SQL})
SELECT cs.dr_no, cs.ingested_at, cs.timestamp_unix, count(d.dt) AS obs,
       avg(d.main.temp - CAST(273.15 AS DOUBLE)) AS avg_temp_c,
       coalesce(bool_or(d.dt IS NOT NULL AND coalesce(d.weather[1].description NOT IN ('clear sky', 'few clouds'), true)), false) AS any_bad
FROM (SELECT *, row_number() OVER () AS rid FROM cs WHERE timestamp_unix IS NOT NULL) cs
LEFT JOIN d ON d.location_id = cs.location_id AND d.dt BETWEEN cs.timestamp_unix - 3600 AND cs.timestamp_unix + 3600
GROUP BY cs.rid, cs.dr_no, cs.ingested_at, cs.timestamp_unix"""
