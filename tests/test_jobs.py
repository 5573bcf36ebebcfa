"""The silver jobs' guards and side outputs."""

import os

import pytest
from pyspark.sql import functions as F

from hourwise.plans import crime, quality, weather
from hourwise.sources.tables import EmptyInputError, read_table


def test_silver_jobs_fail_naming_an_empty_input(spark, scratch, sf0001):
    empty = os.path.join(scratch, "empty_weather")
    read_table(spark, sf0001, "weather_obs").limit(0).write.parquet(empty)
    with pytest.raises(EmptyInputError, match="empty_weather"):
        weather.run_weather_silver(spark, empty, os.path.join(scratch, "out"))
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_crime_silver_requires_its_columns(spark, sf0001):
    reports = read_table(spark, sf0001, "crime_reports")
    for missing in ("crm_cd_desc", "date_occ", "time_occ"):
        with pytest.raises(ValueError, match=missing):
            crime.crime_silver(reports.drop(missing))


def test_crime_silver_job_counts_null_keys(spark, scratch, sf0001):
    src = os.path.join(sf0001, "crime_reports.parquet")
    layer = crime.run_crime_silver(spark, src, os.path.join(scratch, "cs"))
    silver = spark.read.parquet(os.path.join(scratch, "cs"))
    assert layer.rows == silver.count() == read_table(spark, sf0001, "crime_reports").count()
    assert layer.metrics["null_keys"] == silver.where("timestamp_unix IS NULL").count() > 0


def test_quarantine_beside_silver_adds_up(spark, scratch, sf0001):
    src = os.path.join(sf0001, "crime_reports.parquet")
    silver, quarantine = quality.run_crime_silver_with_quarantine(
        spark, src, os.path.join(scratch, "cs"), os.path.join(scratch, "quarantine")
    )
    assert silver.rows + quarantine.rows == read_table(spark, sf0001, "crime_reports").count()
    q = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {"date_missing", "date_unparsable", "time_missing"}
    assert spark.read.parquet(os.path.join(scratch, "cs")).where("timestamp_unix IS NULL").count() == 0


def test_weather_calendar_in_a_local_zone(spark):
    # made-up record at 2024-03-01 03:00 UTC, which is 2024-02-29 19:00 in Los Angeles
    obs = spark.createDataFrame([(1, 1709262000)], "location_id bigint, dt bigint").withColumn(
        "main", F.struct(F.lit(280.0).alias("temp"))).withColumn("clouds", F.struct(F.lit(1).alias("all"))).withColumn(
        "weather", F.array(F.struct(F.lit("Clear").alias("main"), F.lit("clear sky").alias("description"))))
    utc = weather.weather_silver(obs).first()
    local = weather.weather_silver(obs, calendar_tz="America/Los_Angeles").first()
    assert (utc.day, utc.hour, utc.time_of_day, utc.season) == (1, 3, "night", "spring")
    assert (local.day, local.hour, local.time_of_day, local.season) == (29, 19, "evening", "winter")
    assert local.timestamp_unix == utc.timestamp_unix
