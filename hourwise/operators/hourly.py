"""Crime counts per place and hour, joined to hourly weather.

Aggregating crimes to (place, hour, ...) before the join means the shuffle
moves one row per group instead of one per crime, and a hot hour holding many
crimes is already collapsed map-side when it reaches the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ["location_id", "timestamp_unix"]


def crime_groups(
    crime: DataFrame, by: Sequence[str] = (), aggs: dict[str, Column] | None = None
) -> DataFrame:
    """Crime silver rows with a key, counted per (place, hour, *by).

    ``crimes`` is always present; ``aggs`` adds further per-group aggregates
    that must be additive (sums or counts) for later re-aggregation.
    """
    aggs = {"crimes": F.count(F.lit(1)), **(aggs or {})}
    return (
        crime.where(F.col("timestamp_unix").isNotNull() & F.col("location_id").isNotNull())
        .groupBy(*KEYS, *by)
        .agg(*[c.alias(n) for n, c in aggs.items()])
    )


def weighted_gold(
    weather: DataFrame,
    crime: DataFrame,
    weather_cols: Sequence[str],
    crime_by: Sequence[str] = (),
    crime_aggs: dict[str, Column] | None = None,
) -> DataFrame:
    """Gold in compressed form: one row per (weather row, crime group).

    Summing ``crimes`` (and the additive ``crime_aggs``) over any grouping of
    these rows equals counting gold rows over the same grouping, because every
    weather row of an hour pairs with every crime of that hour.
    """
    groups = crime_groups(crime, crime_by, crime_aggs)
    w = weather.select(*KEYS, *[c for c in weather_cols if c not in KEYS])
    return w.join(groups, KEYS, "inner")


def hourly_counts(observed: DataFrame, crime: DataFrame) -> DataFrame:
    """Observed hours with ``crimes`` = crime silver rows of that place and hour (0 when none)."""
    counts = crime_groups(crime).withColumnRenamed("timestamp_unix", "dt")
    return observed.join(counts, ["location_id", "dt"], "left").withColumn(
        "crimes", F.coalesce(F.col("crimes"), F.lit(0)).cast("bigint")
    )
