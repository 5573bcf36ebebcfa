"""Weeks in which the number of crimes in a police area moved to a lasting new level."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.operators.levels import level_starts
from hourwise.plans.crime import crime_silver, dedupe_reports
from hourwise.session import ensure_utc
from hourwise.sources.tables import read_table

FIRST_MONDAY, WEEKS = "2023-12-04", 104


def level_shifts(reports: DataFrame, first_monday: str = FIRST_MONDAY, weeks: int = WEEKS) -> DataFrame:
    """One row for each level of weekly crimes per place and area, over ``weeks`` weeks.

    Each report counts once, by the week it occurred in, and weeks without a
    report count as 0.  An area without a shift has one level; one without a
    report in these weeks has none.  Reports are counted per week before
    series are put together, so a series is one row of ``weeks`` numbers.
    """
    known = crime_silver(dedupe_reports(reports, ["location_id", "area", "crm_cd_desc", "date_occ", "time_occ"]))
    start = F.lit(first_monday).cast("date")
    week = F.floor(F.datediff(F.to_date("timestamp"), start) / 7).cast("int")
    counts = known.groupBy("location_id", "area", week.alias("week")).agg(F.count(F.lit(1)).alias("n")).where(
        F.col("week").between(0, weeks - 1)
    )
    held = F.map_from_entries(F.collect_list(F.struct("week", "n")))
    series = counts.groupBy("location_id", "area").agg(held.alias("held")).select(
        "location_id", "area",
        F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda w: F.coalesce(F.try_element_at("held", w), F.lit(0).cast("long"))).alias("counts"),
    )
    cut = series.withColumn("starts", level_starts("counts", 3 * math.log(weeks)))
    each = cut.select("*", F.posexplode("starts").alias("place", "first"))
    end = F.coalesce(F.get("starts", F.col("place") + 1), F.lit(weeks))
    crimes = F.aggregate(F.slice("counts", F.col("first") + 1, end - F.col("first")), F.lit(0).cast("long"), lambda a, n: a + n)
    return each.select(
        "location_id", "area", (F.col("place") + 1).alias("level"), F.date_add(start, F.col("first") * 7).alias("first_week"),
        F.date_add(start, (end - 1) * 7).alias("last_week"), crimes.alias("crimes"), (crimes / (end - F.col("first"))).alias("weekly_mean"),
    )


def crime_level_shifts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return level_shifts(read_table(spark, tables_dir, "crime_reports"))
