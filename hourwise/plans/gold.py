"""Gold: every crime joined to the weather observed at its place in its hour.

An inner equi-join on (location_id, timestamp_unix).  Nothing is broadcast by
hand: weather silver grows with the number of places, so the join strategy is
left to Catalyst and adaptive execution, which broadcasts only when the
runtime size of a side is under the threshold and otherwise sort-merges,
splitting skewed hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.operators.skew import salted_join
from hourwise.operators.tables import broadcast_if_small
from hourwise.plans.crime import CRIME_SILVER_SQL, crime_report_dedupe, crime_silver, crime_silver_rows
from hourwise.plans.weather import (
    WEATHER_SILVER_SQL, slim_weather, weather_obs_dedupe, weather_silver, weather_silver_rows,
)
from hourwise.session import ensure_utc
from hourwise.sources.files import parquet_scan
from hourwise.sources.sinks import StagedLayer, replace_layer
from hourwise.sources.tables import read_table

JOIN_KEYS = ["location_id", "timestamp_unix"]
# Crime silver columns left out of gold: the join keys, the crime timestamp
# (gold keeps the weather side's) and the five offence-code columns.
GOLD_DROPPED_CRIME_COLUMNS = (
    "location_id", "timestamp_unix", "timestamp", "crm_cd", "crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4",
)


# Crime rows per (place, hour) above which the layer jobs salt that hour.
HOT_HOUR_ROWS = 2_000_000


def hourly_join(
    weather: DataFrame, crime: DataFrame, hot_key_rows: int | None = None, counted: DataFrame | None = None
) -> DataFrame:
    """Gold rows: weather silver columns first, then the remaining crime columns.

    With ``hot_key_rows`` set, hours holding more crimes than that are
    salted across tasks (``operators.skew.salted_join``, which counts them in
    ``counted`` if given); otherwise skewed hours are left to adaptive
    execution's skew-join splitting.
    """
    crime_cols = [c for c in crime.columns if c not in GOLD_DROPPED_CRIME_COLUMNS]
    right = crime.select(*JOIN_KEYS, *[f"`{c}`" for c in crime_cols])
    if hot_key_rows is None:
        joined = weather.join(right, JOIN_KEYS, "inner")
    else:
        joined = salted_join(weather, right, JOIN_KEYS, hot_key_rows, counted=counted)
    return joined.select(*[f"`{c}`" for c in weather.columns], *[f"`{c}`" for c in crime_cols])


def crimes_by_hour(crime: DataFrame) -> DataFrame:
    """What gold keeps of crime silver, with the crimes of a place and hour in one partition.

    Joins on the hour leave these rows where they are, and a query that uses
    the result several times moves them once.
    """
    kept = crime.select(*JOIN_KEYS, *[f"`{c}`" for c in crime.columns if c not in GOLD_DROPPED_CRIME_COLUMNS])
    return kept.where("location_id is not null and timestamp_unix is not null").repartition(*JOIN_KEYS)


def gold_from_tables(spark: SparkSession, tables_dir: str, crime: DataFrame | None = None) -> DataFrame:
    """Gold over the bronze tables; ``crime`` is their crime silver, if it is at hand."""
    ensure_utc(spark)
    if crime is None:
        crime = crime_silver_rows(spark, tables_dir)
    return hourly_join(weather_silver_rows(spark, tables_dir), crime)


def gold_on_local_time(weather: DataFrame, reports: DataFrame, locations: DataFrame) -> DataFrame:
    """Gold from bronze: each report once, at the instant its place's own clock showed.

    Reports give wall-clock times while weather is keyed by instant, so the
    clock is read in the time zone of the report's place.  Repeated fetches of
    an hour and older versions of a report are left out, so no crime doubles.
    Reports from places without a zone match nothing.
    """
    places = locations.groupBy("location_id").agg(F.min("tz_name").alias("__zone"))
    located = crime_report_dedupe(reports).join(broadcast_if_small(places), "location_id")
    crime = crime_silver(located, F.col("__zone")).drop("__zone")
    return hourly_join(weather_silver(weather_obs_dedupe(slim_weather(weather))), crime)


def gold_on_local_time_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return gold_on_local_time(*[read_table(spark, tables_dir, t) for t in ("weather_obs", "crime_reports", "locations")])


def run_gold(spark: SparkSession, weather_silver_path: str, crime_silver_path: str, out_path: str) -> StagedLayer:
    """Join the two silver layers (Parquet) and replace ``out_path`` with gold."""
    ensure_utc(spark)
    gold = hourly_join(parquet_scan(spark, weather_silver_path), parquet_scan(spark, crime_silver_path), HOT_HOUR_ROWS)
    return replace_layer(gold, out_path)


# Reference SQL (DuckDB) for gold over ``weather_obs`` and ``crime_reports`` views.
GOLD_SQL = f"""
WITH ws AS ({WEATHER_SILVER_SQL}), cs AS ({CRIME_SILVER_SQL})
SELECT ws.*, cs.* EXCLUDE (location_id, timestamp_unix, "timestamp", crm_cd, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4)
FROM ws JOIN cs ON ws.location_id = cs.location_id AND ws.timestamp_unix = cs.timestamp_unix
"""
