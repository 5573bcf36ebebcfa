"""From the delivered files to gold: weather as JSON, crime reports as CSV, layers as headed CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.plans.crime import crime_silver
from hourwise.plans.gold import HOT_HOUR_ROWS, hourly_join
from hourwise.plans.weather import weather_silver
from hourwise.session import ensure_utc
from hourwise.sources.bronze import crimes_from_csv, weather_from_json
from hourwise.sources.files import csv_scan
from hourwise.sources.sinks import replace_layers


def _in_one_place(df: DataFrame) -> DataFrame:
    return df.withColumn("location_id", F.lit(0).cast("bigint"))


def files_to_gold(
    spark: SparkSession, weather_file: str, crime_file: str, weather_out: str, crime_out: str, gold_out: str,
    *, weather_array: bool = False,
) -> DataFrame:
    """Build both silver layers and gold from two files and replace all three layers, or none.

    ``weather_file`` holds JSON records, one per line or, with
    ``weather_array``, one array per file; ``crime_file`` is headed CSV.
    Values may hold line breaks.  Files that name no place (``location_id``)
    are taken to be of the same one: they join on the hour alone, and gold's
    place is null.  If only one of them names places, or a file has no rows,
    the run fails before anything is written.  Returns gold as read back.
    """
    ensure_utc(spark)
    weather = weather_from_json(spark, weather_file, multi_line=weather_array)
    crimes = crimes_from_csv(spark, crime_file, multi_line=True)
    nowhere = [df.where("location_id is not null").isEmpty() for df in (weather, crimes)]
    if nowhere[0] != nowhere[1]:
        without, named = (weather_file, crime_file) if nowhere[0] else (crime_file, weather_file)
        raise ValueError(f"{without} names no place (location_id), but {named} does")
    silver = [weather_silver(weather), crime_silver(crimes)]
    if all(nowhere):
        gold = hourly_join(*map(_in_one_place, silver), HOT_HOUR_ROWS).withColumn("location_id", F.lit(None).cast("bigint"))
    else:
        gold = hourly_join(*silver, HOT_HOUR_ROWS)
    replace_layers([(df, out, "csv") for df, out in zip([*silver, gold], (weather_out, crime_out, gold_out))], allow_empty=True)
    return csv_scan(spark, gold_out, gold.schema, require_rows=False)
