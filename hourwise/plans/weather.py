"""Weather silver: flatten bronze observations and label them.

One output row per bronze row, so the job is a single scan-and-project stage
with no shuffle; Catalyst prunes the nested scan to the five leaves it uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions import labels as L
from hourwise.functions.temporal import HOUR, calendar_parts, epoch_to_timestamp
from hourwise.operators.latest import latest_per_key
from hourwise.schemas import WEATHER_SILVER_DDL, column_names
from hourwise.session import ensure_utc, table_path
from hourwise.sources.files import parquet_scan
from hourwise.sources.sinks import StagedLayer, replace_layer
from hourwise.sources.tables import read_table, require_non_empty

WEATHER_SILVER_COLUMNS = column_names(WEATHER_SILVER_DDL)


def first_condition(weather: str = "weather"):
    """First element of the conditions array; null when the array is null or empty."""
    return F.get(F.col(weather), 0)


def weather_silver(obs: DataFrame, keep: Sequence[str] = (), calendar_tz: str | None = None) -> DataFrame:
    """Label every bronze record with calendar parts, Celsius and the four labels.

    ``keep`` names input columns carried through after the silver columns.
    Calendar parts, and the labels built on them, are in UTC unless
    ``calendar_tz`` names a zone (for example the place's) to read them in.
    """
    first = first_condition()
    ts = epoch_to_timestamp("dt")
    parts = calendar_parts(ts if calendar_tz is None else F.from_utc_timestamp(ts, calendar_tz))
    celsius = L.kelvin_to_celsius(F.col("main.temp"))
    location = F.col("location_id") if "location_id" in obs.columns else F.lit(None).cast("bigint")
    return obs.select(
        location.alias("location_id"),
        F.col("dt").alias("timestamp_unix"),
        F.col("main.temp").alias("temperature"),
        F.col("clouds.all").alias("cloudiness"),
        first.getField("main").alias("weather_main"),
        first.getField("description").alias("weather_description"),
        ts.alias("timestamp"),
        *[c.alias(n) for n, c in parts.items()],
        celsius.alias("temperature_celsius"),
        L.time_of_day(parts["hour"]).alias("time_of_day"),
        L.temp_type(celsius).alias("temp_type"),
        L.weather_type(first.getField("description")).alias("weather_type"),
        L.season(parts["month"]).alias("season"),
        *keep,
    )


def fetch_tiebreak() -> list:
    """Among records fetched at the same time, prefer the more complete one:
    greatest temperature, then description, condition, rain, cloudiness,
    visibility and wind, nulls lowest."""
    first = first_condition()
    return [
        F.col("main.temp"), first.getField("description"), first.getField("main"),
        F.col("rain.`1h`"), F.col("clouds.all"), F.col("visibility"),
        F.col("wind.speed"), F.col("wind.deg"), F.col("wind.gust"),
    ]


def weather_obs_dedupe(obs: DataFrame) -> DataFrame:
    """One record per (place, dt): the one fetched last; null dt dropped."""
    return latest_per_key(obs.where(F.col("dt").isNotNull()), ["location_id", "dt"], "fetched_at", fetch_tiebreak())


def slim_weather(obs: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """The bronze columns that labels and the fetch tie-break read, in their original shape.

    ``main`` keeps only ``temp`` and ``weather`` only its first element, so
    deduplicating this projection moves far less data while choosing a row
    with the same values in every column kept.  ``extra`` maps further output
    names to bronze fields (such as ``main.humidity``) that a caller needs.
    """
    return obs.select(
        "location_id", "dt", "fetched_at",
        F.when(F.col("main").isNotNull(), F.struct(F.col("main.temp").alias("temp"))).alias("main"),
        "clouds", "rain", "visibility", "wind",
        F.when(F.col("weather").isNotNull(), F.slice(F.col("weather"), 1, 1)).alias("weather"),
        *[F.col(path).alias(name) for name, path in (extra or {}).items()],
    )


def observed_hours(obs: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """Deduplicated on-the-hour records, labelled as weather silver labels them.

    Carries the 16 silver columns plus ``dt`` (equal to ``timestamp_unix``),
    ``rain_mm``, the hourly rain amount as reported (null when none), and the
    ``extra`` bronze fields of the kept record under their given names.
    """
    dedup = weather_obs_dedupe(slim_weather(obs, extra)).where(F.pmod(F.col("dt"), F.lit(HOUR)) == 0)
    keep = ["rain_mm", *(extra or {})]
    return weather_silver(dedup.withColumn("rain_mm", F.col("rain.`1h`")), keep=keep).withColumn(
        "dt", F.col("timestamp_unix")
    )


def run_weather_silver(spark: SparkSession, bronze_path: str, out_path: str) -> StagedLayer:
    """Build weather silver from a Parquet bronze folder and replace ``out_path`` with it."""
    ensure_utc(spark)
    obs = parquet_scan(spark, bronze_path, require_rows=True)
    return replace_layer(weather_silver(obs), out_path)


def weather_silver_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    obs = require_non_empty(read_table(spark, tables_dir, "weather_obs"), table_path(tables_dir, "weather_obs"))
    return weather_silver(obs)


def weather_silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather silver over the bronze table, for queries built on it (no emptiness check)."""
    ensure_utc(spark)
    return weather_silver(read_table(spark, tables_dir, "weather_obs"))


def weather_obs_dedupe_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return weather_obs_dedupe(read_table(spark, tables_dir, "weather_obs"))


# Reference SQL (DuckDB) for weather silver over a ``weather_obs`` view.
WEATHER_SILVER_SQL = """
SELECT location_id, dt AS timestamp_unix, main.temp AS temperature, clouds."all" AS cloudiness,
       weather[1].main AS weather_main, weather[1].description AS weather_description,
       make_timestamp(dt * 1000000) AS "timestamp",
       CAST(year(make_timestamp(dt * 1000000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(dt * 1000000)) AS INTEGER) AS month,
       CAST(day(make_timestamp(dt * 1000000)) AS INTEGER) AS day,
       CAST(hour(make_timestamp(dt * 1000000)) AS INTEGER) AS hour,
       main.temp - CAST(273.15 AS DOUBLE) AS temperature_celsius,
       CASE WHEN hour(make_timestamp(dt * 1000000)) >= 6 AND hour(make_timestamp(dt * 1000000)) < 12 THEN 'morning'
            WHEN hour(make_timestamp(dt * 1000000)) >= 12 AND hour(make_timestamp(dt * 1000000)) < 18 THEN 'afternoon'
            WHEN hour(make_timestamp(dt * 1000000)) >= 18 AND hour(make_timestamp(dt * 1000000)) < 24 THEN 'evening'
            ELSE 'night' END AS time_of_day,
       CASE WHEN main.temp - CAST(273.15 AS DOUBLE) < 10.01 THEN 'cold'
            WHEN main.temp - CAST(273.15 AS DOUBLE) <= 20.0 THEN 'mild' ELSE 'hot' END AS temp_type,
       CASE WHEN weather[1].description IN ('clear sky', 'few clouds') THEN 'good' ELSE 'bad' END AS weather_type,
       CASE WHEN month(make_timestamp(dt * 1000000)) IN (12, 1, 2) THEN 'winter'
            WHEN month(make_timestamp(dt * 1000000)) IN (3, 4, 5) THEN 'spring'
            WHEN month(make_timestamp(dt * 1000000)) IN (6, 7, 8) THEN 'summer' ELSE 'fall' END AS season
FROM weather_obs
"""

# Reference SQL (DuckDB): latest fetch per (place, dt).
WEATHER_OBS_DEDUPE_SQL = """
SELECT * FROM weather_obs WHERE dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, dt ORDER BY fetched_at DESC, main.temp DESC NULLS LAST,
    weather[1].description DESC NULLS LAST, weather[1].main DESC NULLS LAST, rain."1h" DESC NULLS LAST,
    clouds."all" DESC NULLS LAST, visibility DESC NULLS LAST, wind.speed DESC NULLS LAST, wind.deg DESC NULLS LAST,
    wind.gust DESC NULLS LAST) = 1
"""
