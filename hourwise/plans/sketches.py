"""Distinct counts from small daily summaries of the reports.

A day's summary of a police area holds two HyperLogLog sketches of bounded
size, one of report numbers and one of addresses.  Sketches merge, so weeks,
areas and places are answered from the stored summaries, a report seen on
several days counting once, and new reports only add summaries of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.text import normalise_spaces_upper
from hourwise.plans.crime import crime_silver
from hourwise.session import ensure_utc, run_dir
from hourwise.sources.tables import read_table

# Logarithm of a sketch's slots: 2^12 slots keep estimates within about 1.6 % and a sketch below 2.5 kB.
SKETCH_SLOTS = 12
LEVELS = {
    "area_week": ("location_id", "area", "week"), "area": ("location_id", "area"),
    "place_week": ("location_id", "week"), "place": ("location_id",),
}


def daily_summaries(reports: DataFrame) -> DataFrame:
    """location_id, area, day and the sketches of the reports that occurred then.

    Reports without an hour are left out, and so are empty addresses.
    """
    known = crime_silver(reports).where("timestamp is not null")
    address = F.nullif(normalise_spaces_upper("location"), F.lit(""))
    return known.groupBy("location_id", "area", F.to_date("timestamp").alias("day")).agg(
        F.hll_sketch_agg("dr_no", SKETCH_SLOTS).alias("reports"), F.hll_sketch_agg(address, SKETCH_SLOTS).alias("addresses")
    )


def add_reports(reports: DataFrame, summaries_path: str) -> None:
    """Append the summaries of arriving reports; a day may have several, which merge when read.

    Reports that were added before change no estimate beyond its rounding, so
    a run that failed can be repeated.
    """
    daily_summaries(reports).write.mode("append").parquet(summaries_path)


def distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimated distinct reports and addresses at each of ``LEVELS``, from summaries alone."""
    merge = [F.hll_union_agg(c).alias(c) for c in ("reports", "addresses")]
    # The week's summaries of an area serve all levels, so each stored summary is read and merged once.
    weekly = summaries.withColumn("week", F.to_date(F.date_trunc("week", "day"))).groupBy(*LEVELS["area_week"]).agg(*merge)
    out = None
    for level, keys in LEVELS.items():
        estimates = weekly.groupBy(*keys).agg(*merge).select(
            F.lit(level).alias("level"), "location_id",
            *[F.col(c) if c in keys else F.lit(None).cast(kind).alias(c) for c, kind in (("area", "int"), ("week", "date"))],
            F.hll_sketch_estimate("reports").alias("approx_reports"), F.hll_sketch_estimate("addresses").alias("approx_addresses"),
        )
        out = estimates if out is None else out.union(estimates)
    return out


def report_sketch_rollup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store daily summaries of all reports, then count from what was stored."""
    ensure_utc(spark)
    path = f"{run_dir(spark, 'report-summaries')}/daily"
    add_reports(read_table(spark, tables_dir, "crime_reports"), path)
    return distinct_counts(spark.read.parquet(path))


# Reference SQL (DuckDB): the exact counts that the estimates approach.
EXACT_DISTINCT_COUNTS_SQL = """
WITH r AS (SELECT location_id, area, CAST(date_trunc('week', "timestamp") AS DATE) AS week, dr_no,
                  nullif(trim(regexp_replace(upper(location), '\\s+', ' ', 'g')), '') AS address
           FROM ({silver}) WHERE "timestamp" IS NOT NULL)
SELECT CASE grouping(area, week) WHEN 0 THEN 'area_week' WHEN 1 THEN 'area' WHEN 2 THEN 'place_week' ELSE 'place' END AS level,
       location_id, area, week, count(DISTINCT dr_no) AS reports, count(DISTINCT address) AS addresses
FROM r GROUP BY GROUPING SETS ((location_id, area, week), (location_id, area), (location_id, week), (location_id))"""
