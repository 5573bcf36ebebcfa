"""Do like crimes follow each other nearby?  Pairs of reports by distance and delay.

Reports are first counted per spot and day, so an address with many reports
is one row.  Spots are placed in cubes of the Earth's sphere and in spans of
days; each spot looks into the few cubes and spans that its reach touches, so
only near neighbours are compared, at any latitude and across the date line.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourwise.operators.skew import salted_join
from hourwise.plans.crime import CRIME_REPORT_DEDUPE_SQL, CRIME_SILVER_SQL, crime_silver, dedupe_reports
from hourwise.session import ensure_utc, staged
from hourwise.sources.tables import read_table

EARTH_RADIUS = 6_371_000
REACH_METRES, STEP_METRES = 400, 100
REACH_DAYS, STEP_DAYS = 28, 7
# Edges of the cubes and spans: wide enough that most spots look into few of them.
CUBE_METRES, SPAN_DAYS = 1_600, 56
# Spots in one cube and span from which on they are spread over several tasks.
HOT_CUBE_SPOTS = 20_000
GROUP = ["location_id", "crm_cd"]


def _distance(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Metres along the great circle between points given in radians."""
    h = F.sin((lat_b - lat_a) / 2) ** 2 + F.cos(lat_a) * F.cos(lat_b) * F.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _step(value: Column, width: int) -> Column:
    """The least positive multiple of ``width`` that is not below ``value``."""
    return F.greatest(F.lit(width), F.ceil(value / width) * width).cast("int")


def _spots(reports: DataFrame) -> DataFrame:
    """Reports per place, offence, coordinates and day, with the position on the sphere in metres."""
    need = ["location_id", "crm_cd", "crm_cd_desc", "date_occ", "time_occ", "lat", "lon"]
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    known = crime_silver(dedupe_reports(reports, need)).where(
        F.col("timestamp").isNotNull() & finite("lat") & finite("lon") & ((F.col("lat") != 0) | (F.col("lon") != 0))
    ).dropna(subset=GROUP)
    counted = known.groupBy(*GROUP, "lat", "lon", F.unix_date(F.to_date("timestamp")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    lat, lon = F.radians("lat"), F.radians("lon")
    # Both sides of the comparison read the spots, so they are worked out once.
    return staged(counted, "crime-spots").select(
        "*", (EARTH_RADIUS * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_RADIUS * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_RADIUS * F.sin(lat)).alias("z"),
    )


def near_repeats(reports: DataFrame) -> DataFrame:
    """Pairs of reports of one place and offence within reach of each other, by distance and delay.

    ``distance_m`` is 0 for equal coordinates, else the distance rounded up to
    100 m; ``delay_days`` the days between the two rounded up to weeks, at
    least one.  ``ratio`` compares the pairs with what the place's pairs of
    this offence would give if delay did not depend on distance.
    """
    spots = _spots(reports)
    cell = lambda value, width: F.floor(value / width).cast("long")
    there = spots.select(
        *GROUP, *[cell(F.col(c), CUBE_METRES).alias(f"cube_{c}") for c in "xyz"], cell(F.col("day"), SPAN_DAYS).alias("span"),
        *[F.col(c).alias(f"{c}_b") for c in ("lat", "lon", "day", "n")],
    )
    here = spots
    # A metre more than the reach, so that rounding loses no cube.
    for c in "xyz":
        touched = F.sequence(cell(F.col(c) - REACH_METRES - 1, CUBE_METRES), cell(F.col(c) + REACH_METRES + 1, CUBE_METRES))
        here = here.withColumn(f"cube_{c}", F.explode(touched))
    here = here.withColumn("span", F.explode(F.sequence(cell(F.col("day"), SPAN_DAYS), cell(F.col("day") + REACH_DAYS, SPAN_DAYS))))
    near = salted_join(here.drop("x", "y", "z"), there, [*GROUP, "cube_x", "cube_y", "cube_z", "span"], HOT_CUBE_SPOTS)
    # Each pair of spots is met from the earlier one, or on one day from the lesser coordinates.
    later = (F.col("day_b") > F.col("day")) | (
        (F.col("day_b") == F.col("day")) & (F.struct("lat_b", "lon_b") > F.struct("lat", "lon"))
    )
    metres = _distance(*[F.radians(c) for c in ("lat", "lon", "lat_b", "lon_b")])
    # Two points are at least as far apart as their latitudes, which are compared at less cost.
    level = F.abs(F.col("lat_b") - F.col("lat")) <= math.degrees((REACH_METRES + 1) / EARTH_RADIUS)
    same = (F.col("lat") == F.col("lat_b")) & (F.col("lon") == F.col("lon_b"))
    apart = near.where(later & (F.col("day_b") - F.col("day") <= REACH_DAYS) & level).withColumn("metres", metres).where(
        same | (F.col("metres") <= REACH_METRES)
    ).select(
        *GROUP, F.when(same, 0).otherwise(_step(F.col("metres"), STEP_METRES)).alias("distance_m"),
        _step(F.col("day_b") - F.col("day"), STEP_DAYS).alias("delay_days"), (F.col("n") * F.col("n_b")).alias("pairs"),
    )
    together = spots.where("n > 1").select(
        *GROUP, F.lit(0).alias("distance_m"), F.lit(STEP_DAYS).alias("delay_days"), (F.col("n") * (F.col("n") - 1) / 2).cast("long").alias("pairs")
    )
    counts = apart.union(together).groupBy(*GROUP, "distance_m", "delay_days").agg(F.sum("pairs").alias("pairs"))
    # At most 20 rows for each place and offence.
    total = lambda *by: F.sum("pairs").over(Window.partitionBy(*GROUP, *by))
    return counts.withColumn("ratio", F.col("pairs") * total() / (total("distance_m").cast("double") * total("delay_days")))


def crime_near_repeats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return near_repeats(read_table(spark, tables_dir, "crime_reports"))


# Reference SQL (DuckDB): every pair of like reports compared.
CRIME_NEAR_REPEATS_SQL = f"""
WITH r AS ({CRIME_REPORT_DEDUPE_SQL}),
s AS (SELECT location_id, crm_cd, dr_no, lat, lon, CAST("timestamp" AS DATE) AS day FROM ({CRIME_SILVER_SQL.replace("FROM crime_reports", "FROM r")})
      WHERE "timestamp" IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND NOT (lat = 0 AND lon = 0)),
p AS (SELECT a.location_id, a.crm_cd, abs(a.day - b.day) AS delay, a.lat = b.lat AND a.lon = b.lon AS same,
             2 * {EARTH_RADIUS} * asin(least(1.0, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS metres
      FROM s a JOIN s b ON a.location_id = b.location_id AND a.crm_cd = b.crm_cd AND a.dr_no < b.dr_no AND abs(a.day - b.day) <= {REACH_DAYS}),
c AS (SELECT location_id, crm_cd, CASE WHEN same THEN 0 ELSE greatest({STEP_METRES}, CAST(ceil(metres / {STEP_METRES}) AS INTEGER) * {STEP_METRES}) END AS distance_m,
             greatest({STEP_DAYS}, CAST(ceil(delay / {STEP_DAYS}) AS INTEGER) * {STEP_DAYS}) AS delay_days, count(*) AS pairs
      FROM p WHERE same OR metres <= {REACH_METRES} GROUP BY ALL)
SELECT location_id, crm_cd, distance_m, delay_days, pairs,
       pairs * sum(pairs) OVER (PARTITION BY location_id, crm_cd)
       / (CAST(sum(pairs) OVER (PARTITION BY location_id, crm_cd, distance_m) AS DOUBLE) * sum(pairs) OVER (PARTITION BY location_id, crm_cd, delay_days)) AS ratio
FROM c"""
