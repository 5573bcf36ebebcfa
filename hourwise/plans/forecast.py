"""Expected crimes of each police area in every hour, for patrol planning.

An area's forecast is its past rate times what its place's past says about
the hour: time of day, day of the week, month and weather.  Areas share these
factors, since an area alone has too few crimes to tell them from chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.operators.hourly import crime_groups
from hourwise.operators.rates import combined_factor, rate_factors
from hourwise.operators.tables import broadcast_if_small
from hourwise.plans.crime import crime_silver_rows
from hourwise.plans.weather import observed_hours
from hourwise.session import ensure_utc
from hourwise.sources.tables import read_table

# 2025-11-01 00:00 UTC
DEFAULT_CUTOFF = 1761955200
LABELS = ("hour", "weekday", "month", "temp_type", "weather_type")


def area_crime_forecast(obs: DataFrame, crime: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Expected and actual crimes per area and observed hour from ``cutoff`` on.

    ``crime`` is crime silver.  There is a row for each area with a crime in an
    observed hour before the cutoff.  Crimes from the cutoff on only fill the
    column of actual crimes; the weather and calendar of an hour may be known.
    """
    hours = observed_hours(obs).select(
        "location_id", "timestamp_unix", "hour", F.weekday("timestamp").alias("weekday"), "month", "temp_type", "weather_type"
    )
    counts = crime_groups(crime, ["area"])
    past = F.col("timestamp_unix") < cutoff
    before = hours.where(past)
    # A row for each area and hour with crimes, not for each crime.
    observed = counts.where(past).join(before, ["location_id", "timestamp_unix"])

    known = before.groupBy("location_id", *LABELS).agg(F.count(F.lit(1)).alias("hours"))
    events = observed.groupBy("location_id", *LABELS).agg(F.sum("crimes").alias("events"))
    same = [F.col(f"k.{c}").eqNullSafe(F.col(f"e.{c}")) for c in ("location_id", *LABELS)]
    cells = known.alias("k").join(events.alias("e"), same, "left").select(
        "k.*", F.coalesce("e.events", F.lit(0)).alias("events")
    )
    factors = rate_factors(cells, "location_id", LABELS)
    spans = before.groupBy("location_id").agg(F.count(F.lit(1)).alias("hours"))
    areas = observed.groupBy("location_id", "area").agg(F.sum("crimes").alias("crimes")).join(spans, "location_id").select(
        "location_id", "area", (F.col("crimes") / F.col("hours")).alias("rate")
    )

    # The hour's factor is worked out once for all areas of its place.
    coming = hours.where(~past).join(broadcast_if_small(factors), "location_id").select(
        "location_id", "timestamp_unix", combined_factor("factors", LABELS).alias("factor")
    )
    actual = counts.where(~past)
    return coming.join(broadcast_if_small(areas), "location_id").join(actual, ["location_id", "area", "timestamp_unix"], "left").select(
        "location_id", "area", "timestamp_unix", (F.col("rate") * F.col("factor")).alias("expected_crimes"),
        F.coalesce("crimes", F.lit(0).cast("bigint")).alias("crimes"),
    )


def area_crime_forecast_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return area_crime_forecast(read_table(spark, tables_dir, "weather_obs"), crime_silver_rows(spark, tables_dir))
