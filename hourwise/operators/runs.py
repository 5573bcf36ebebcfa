"""Runs of consecutive hours and the gaps between them.

Both work per place on hourly series whose length is bounded by the time
span (one row per place and hour after deduplication), so windows
partitioned by place hold at most one span's hours however many crimes or
places there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourwise.functions.temporal import HOUR


def hour_runs(hours: DataFrame, flag: Column, min_hours: int, aggs: dict[str, Column] | None = None) -> DataFrame:
    """Maximal runs of consecutive flagged hours per place, at least ``min_hours`` long.

    ``hours`` has one row per (location_id, dt) with dt on the hour.  Among
    the flagged hours, ``dt / 3600 - row_number`` is constant exactly along a
    run of consecutive hours, so a run is one group of an aggregation.
    """
    flagged = hours.where(flag)
    order = Window.partitionBy("location_id").orderBy("dt")
    island = (F.col("dt") / F.lit(HOUR)).cast("bigint") - F.row_number().over(order)
    runs = flagged.withColumn("__island", island).groupBy("location_id", "__island").agg(
        F.min("dt").alias("start_dt"),
        F.max("dt").alias("end_dt"),
        F.count(F.lit(1)).alias("hours"),
        *[c.alias(n) for n, c in (aggs or {}).items()],
    )
    return runs.where(F.col("hours") >= min_hours).drop("__island")


def run_hours(runs: DataFrame) -> DataFrame:
    """One row per hour of every run: (location_id, start_dt, hour)."""
    return runs.select(
        "location_id", "start_dt",
        F.explode(F.sequence(F.col("start_dt"), F.col("end_dt"), F.lit(HOUR))).alias("hour"),
    )


def missing_hour_runs(present: DataFrame, places: DataFrame, span_start: int, span_end: int) -> DataFrame:
    """Runs of missing hours per place within [span_start, span_end].

    ``present`` holds (location_id, dt) of hours that exist; ``places`` the
    places expected.  Two sentinel hours just outside the span are added per
    place, so leading, trailing and whole-span gaps are found by the same
    comparison of each present hour with the next.
    """
    inside = present.where(F.col("dt").between(span_start, span_end)).select("location_id", "dt")
    inside = inside.join(places.select("location_id"), "location_id", "left_semi").distinct()
    sentinels = places.select(
        "location_id", F.explode(F.array(F.lit(span_start - HOUR), F.lit(span_end + HOUR))).alias("dt")
    )
    allh = inside.unionByName(sentinels)
    nxt = F.lead("dt").over(Window.partitionBy("location_id").orderBy("dt"))
    gaps = allh.withColumn("__next", nxt).where(F.col("__next") - F.col("dt") > HOUR)
    return gaps.select(
        "location_id",
        (F.col("dt") + HOUR).alias("gap_start"),
        (F.col("__next") - HOUR).alias("gap_end"),
        ((F.col("__next") - F.col("dt")) / HOUR - 1).cast("bigint").alias("missing_hours"),
    )
