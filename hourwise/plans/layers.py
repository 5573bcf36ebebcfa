"""Layer maintenance: full refresh, partitioned gold, incremental and keyed updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.operators.merge import merge_into, read_merged
from hourwise.plans.crime import CRIME_SILVER_COLUMNS, CRIME_SILVER_SQL, crime_silver
from hourwise.plans.gold import HOT_HOUR_ROWS, hourly_join
from hourwise.plans.weather import WEATHER_SILVER_COLUMNS, WEATHER_SILVER_SQL, weather_silver
from hourwise.session import ensure_utc, run_dir, table_path
from hourwise.sources.sinks import discard_staging, publish, publish_together, restore_interrupted, stage_layer
from hourwise.sources.tables import read_table, require_non_empty

GOLD_PARTITIONS = ["year", "month"]


def layers_full_refresh(
    spark: SparkSession,
    weather_bronze: DataFrame,
    crime_bronze: DataFrame,
    weather_out: str,
    crime_out: str,
    gold_out: str,
    *,
    weather_name: str = "weather bronze",
    crime_name: str = "crime bronze",
) -> DataFrame:
    """Rebuild weather silver, crime silver and gold, publishing all three or none.

    Both inputs are checked for rows before anything is written.  The two
    silver layers are staged first and gold is computed from the staged
    silver files (not recomputed from bronze); only when all three are
    staged are they renamed into place.  Returns gold as written.
    """
    ensure_utc(spark)
    for out in (weather_out, crime_out, gold_out):
        restore_interrupted(spark, out)
    require_non_empty(weather_bronze, weather_name)
    require_non_empty(crime_bronze, crime_name)
    staged = []
    try:
        staged.append(stage_layer(weather_silver(weather_bronze), weather_out))
        staged.append(stage_layer(crime_silver(crime_bronze), crime_out))
        gold = hourly_join(
            spark.read.parquet(staged[0].staging), spark.read.parquet(staged[1].staging), HOT_HOUR_ROWS
        )
        staged.append(stage_layer(gold, gold_out, allow_empty=True))
    except Exception:
        for s in staged:
            discard_staging(spark, s.staging)
        raise
    publish_together(spark, staged)
    return spark.read.parquet(gold_out)


def layers_full_refresh_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "layers")
    return layers_full_refresh(
        spark,
        read_table(spark, tables_dir, "weather_obs"),
        read_table(spark, tables_dir, "crime_reports"),
        f"{root}/weather_silver", f"{root}/crime_silver", f"{root}/gold",
        weather_name=table_path(tables_dir, "weather_obs"),
        crime_name=table_path(tables_dir, "crime_reports"),
    )


def write_gold_partitioned(gold: DataFrame, out: str) -> DataFrame:
    """Replace ``out`` with gold in year=/month= folders; returns gold read back.

    Rows are range-partitioned on (year, month, place, hour) before the
    write, so each task writes one contiguous slice into one or two month
    folders: files stay large and few, and a busy month is spread over many
    tasks instead of one.
    """
    spark = gold.sparkSession
    ordered = gold.repartitionByRange("year", "month", "location_id", "timestamp_unix")
    publish(spark, stage_layer(ordered, out, partition_by=GOLD_PARTITIONS, allow_empty=True))
    return spark.read.schema(gold.schema).parquet(out).select(*[f"`{c}`" for c in gold.columns])


def gold_partitioned_write_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    gold = hourly_join(
        weather_silver(read_table(spark, tables_dir, "weather_obs")),
        crime_silver(read_table(spark, tables_dir, "crime_reports")),
    )
    return write_gold_partitioned(gold, f"{run_dir(spark, 'gold-partitioned')}/gold")


def crime_silver_incremental_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental crime silver over the arriving crime bronze files, run to completion."""
    from hourwise.streaming.jobs import crime_silver_incremental

    root = run_dir(spark, "crime-incremental")
    crime_silver_incremental(spark, tables_dir, f"{root}/silver", f"{root}/checkpoint", file_glob="crime_reports.parquet")
    return spark.read.parquet(f"{root}/silver")


# ----------------------------------------------------------------------------
# Keyed updates
# ----------------------------------------------------------------------------

CRIME_KEYS = ["dr_no"]
WEATHER_KEYS = ["location_id", "timestamp_unix"]
WEATHER_UPSERT_COLUMNS = WEATHER_SILVER_COLUMNS + ["fetched_at"]


def crime_upsert_rows(reports: DataFrame) -> DataFrame:
    return crime_silver(reports).select(*[f"`{c}`" for c in CRIME_SILVER_COLUMNS])


def weather_upsert_rows(obs: DataFrame) -> DataFrame:
    return weather_silver(obs.where(F.col("dt").isNotNull()), keep=["fetched_at"])


def merge_crime_silver(spark: SparkSession, target: str, reports: DataFrame) -> int:
    """Merge a batch of crime bronze into the silver table keyed by ``dr_no``."""
    ensure_utc(spark)
    return merge_into(spark, target, crime_upsert_rows(reports), CRIME_KEYS, "ingested_at")


def merge_weather_silver(spark: SparkSession, target: str, obs: DataFrame) -> int:
    """Merge a batch of weather bronze into the silver table keyed by (place, hour)."""
    ensure_utc(spark)
    tiebreak = [F.col(c) for c in ("temperature", "weather_description", "weather_main", "cloudiness")]
    return merge_into(spark, target, weather_upsert_rows(obs), WEATHER_KEYS, "fetched_at", tiebreak=tiebreak)


def _halves(df: DataFrame):
    h = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(2))
    return df.where(h == 1), df.where(h == 0)


def crime_silver_upsert_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge crime bronze into a keyed silver table in two batches; returns the table."""
    target = f"{run_dir(spark, 'crime-upsert')}/silver"
    for batch in _halves(read_table(spark, tables_dir, "crime_reports")):
        merge_crime_silver(spark, target, batch)
    return read_merged(spark, target, CRIME_SILVER_COLUMNS)


def weather_silver_upsert_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge weather bronze into a keyed silver table in two batches; returns the table."""
    target = f"{run_dir(spark, 'weather-upsert')}/silver"
    for batch in _halves(read_table(spark, tables_dir, "weather_obs")):
        merge_weather_silver(spark, target, batch)
    return read_merged(spark, target, WEATHER_UPSERT_COLUMNS)


CRIME_SILVER_UPSERT_SQL = f"""WITH cs AS ({CRIME_SILVER_SQL})
SELECT * FROM cs QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY ingested_at DESC) = 1"""

WEATHER_SILVER_UPSERT_SQL = f"""WITH ws AS ({WEATHER_SILVER_SQL.replace("FROM weather_obs", ", fetched_at FROM weather_obs WHERE dt IS NOT NULL")})
SELECT * FROM ws QUALIFY row_number() OVER (PARTITION BY location_id, timestamp_unix ORDER BY fetched_at DESC,
    temperature DESC NULLS LAST, weather_description DESC NULLS LAST, weather_main DESC NULLS LAST,
    cloudiness DESC NULLS LAST) = 1"""
