"""Declared schemas of the bronze, silver and gold tables.

Declaring them avoids a schema-inference pass over every text file and binds
text formats by name rather than by guesswork.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

WEATHER_OBS_DDL = (
    "location_id bigint, dt bigint, "
    "main struct<temp:double,feels_like:double,pressure:bigint,humidity:bigint,temp_min:double,temp_max:double>, "
    "wind struct<speed:double,deg:bigint,gust:double>, clouds struct<all:bigint>, rain struct<`1h`:double>, "
    "weather array<struct<id:bigint,main:string,description:string,icon:string>>, "
    "visibility bigint, fetched_at timestamp"
)

# Fields of one API record that the bronze layer flattens; anything else the
# API sends is kept verbatim in the record's JSON text.
WEATHER_RECORD_DDL = (
    "dt bigint, main struct<temp:double>, clouds struct<all:bigint>, "
    "weather array<struct<main:string,description:string>>"
)

WEATHER_BRONZE_DDL = (
    "location_id bigint, request_id bigint, dt bigint, temp double, cloudiness bigint, "
    "weather_main string, weather_description string, record string"
)

WEATHER_RESPONSES_DDL = (
    "request_id bigint, location_id bigint, slice_start bigint, slice_end bigint, attempt int, "
    "fetched_at timestamp, http_status int, error string, body string"
)

WEATHER_SILVER_DDL = (
    "location_id bigint, timestamp_unix bigint, temperature double, cloudiness bigint, "
    "weather_main string, weather_description string, timestamp timestamp, year int, month int, "
    "day int, hour int, temperature_celsius double, time_of_day string, temp_type string, "
    "weather_type string, season string"
)

CRIME_REPORTS_DDL = (
    "dr_no bigint, location_id bigint, date_rptd string, date_occ string, time_occ int, area int, "
    "area_name string, rpt_dist_no int, part_1_2 int, crm_cd int, crm_cd_desc string, mocodes string, "
    "vict_age int, vict_sex string, vict_descent string, premis_cd int, premis_desc string, "
    "weapon_used_cd int, weapon_desc string, status string, status_desc string, crm_cd_1 int, "
    "crm_cd_2 int, crm_cd_3 int, crm_cd_4 int, location string, cross_street string, lat double, "
    "lon double, ingested_at timestamp"
)

CRIME_SILVER_DDL = (
    "dr_no bigint, location_id bigint, area int, area_name string, rpt_dist_no int, part_1_2 int, "
    "crm_cd int, crm_cd_desc string, mocodes string, vict_age int, vict_sex string, "
    "vict_descent string, premis_cd int, premis_desc string, weapon_used_cd int, weapon_desc string, "
    "status string, status_desc string, crm_cd_1 int, crm_cd_2 int, crm_cd_3 int, crm_cd_4 int, "
    "location string, cross_street string, lat double, lon double, ingested_at timestamp, "
    "Crime_Category string, timestamp timestamp, timestamp_unix bigint"
)


def struct_type(spark: SparkSession, ddl: str) -> T.StructType:
    """Resolve a DDL column list to a ``StructType``."""
    return spark.createDataFrame([], ddl).schema


def column_names(ddl: str) -> list[str]:
    """Top-level column names of a DDL column list."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split(" ", 1)[0].strip("`"))
            start = i + 1
    return names
