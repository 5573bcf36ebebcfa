"""Repeats over time: crimes that follow an earlier one at the same address,
weather hours that were fetched again with revised values, and how long after
its hour each record was fetched.

Both are aggregations that combine map-side; neither orders raw rows of a
key in one task, so an address or an hour holding a large share of the rows
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.labels import crime_category
from hourwise.functions.temporal import occurrence_epoch
from hourwise.functions.text import normalise_spaces_upper
from hourwise.operators.repeats import repeat_counts
from hourwise.plans.crime import CRIME_REPORT_DEDUPE_SQL, CRIME_SILVER_SQL, OCCURRENCE_EPOCH_SQL, dedupe_reports
from hourwise.session import ensure_utc
from hourwise.sources.tables import read_table

REPEAT_WITHIN = 7 * 24 * 3600

# Numeric fields of a weather record compared across fetches of one hour:
# output name and the bronze field it reads.
DRIFT_FIELDS = [
    ("temperature", "main.temp"),
    ("feels_like", "main.feels_like"),
    ("pressure", "main.pressure"),
    ("humidity", "main.humidity"),
    ("cloudiness", "clouds.all"),
    ("visibility", "visibility"),
    ("wind_speed", "wind.speed"),
    ("wind_deg", "wind.deg"),
    ("rain_1h", "rain.`1h`"),
]


def crime_repeat_victimisation_from_tables(
    spark: SparkSession, tables_dir: str, within: int = REPEAT_WITHIN
) -> DataFrame:
    """Per place and category: crimes at a known address and instant, the share
    that follow an earlier crime of the same category at the same address
    within ``within`` seconds (seven days), and how many addresses had one.

    Reads the newest version of each report; addresses are compared after
    upper-casing and collapsing white space, and crimes without an address
    or a parsable occurrence time are left out.
    """
    ensure_utc(spark)
    d = dedupe_reports(
        read_table(spark, tables_dir, "crime_reports"), ["location_id", "crm_cd_desc", "date_occ", "time_occ", "location"]
    )
    events = d.select(
        "location_id",
        normalise_spaces_upper("location").alias("address"),
        crime_category("crm_cd_desc").alias("Crime_Category"),
        occurrence_epoch("date_occ", "time_occ").alias("occ"),
    ).where(F.col("address").isNotNull() & (F.col("address") != ""))
    per_address = repeat_counts(events, ["location_id", "address", "Crime_Category"], "occ", within)
    return (
        per_address.groupBy("location_id", "Crime_Category")
        .agg(
            F.sum("events").alias("crimes"),
            F.sum("repeats").alias("repeat_crimes"),
            F.count(F.lit(1)).alias("addresses"),
            F.count_if(F.col("repeats") > 0).alias("repeat_addresses"),
        )
        .withColumn("repeat_share", F.col("repeat_crimes") / F.col("crimes"))
    )


def weather_fetch_lag_from_tables(spark: SparkSession, tables_dir: str, late_after: int = REPEAT_WITHIN) -> DataFrame:
    """Per place: how long after the observed hour its records were fetched.

    The lag is ``fetched_at`` minus ``dt`` in hours over every bronze record
    with both; ``late_records`` counts those fetched more than ``late_after``
    seconds (seven days) after their hour, the re-fetches that revise values.
    """
    ensure_utc(spark)
    obs = read_table(spark, tables_dir, "weather_obs").where(F.col("dt").isNotNull() & F.col("fetched_at").isNotNull())
    lag = F.unix_micros(F.col("fetched_at")) / F.lit(1e6) - F.col("dt")
    return obs.select("location_id", lag.alias("lag")).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("records"),
        (F.min("lag") / 3600).alias("min_lag_h"),
        (F.avg("lag") / 3600).alias("avg_lag_h"),
        (F.max("lag") / 3600).alias("max_lag_h"),
        F.count_if(F.col("lag") > late_after).alias("late_records"),
    )


def weather_refetch_drift_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place and field: how much records of hours fetched at two or more
    times differ from one another.

    For every (place, dt) whose records carry at least two distinct fetch
    times, the spread of a field is its greatest minus its least value over
    those records (nulls ignored).  Reported per field: the hours fetched
    again, how many of them had a value, how many changed, and the mean and
    greatest spread.
    """
    ensure_utc(spark)
    obs = read_table(spark, tables_dir, "weather_obs").where(F.col("dt").isNotNull())
    aggs = [F.min("fetched_at").alias("__first_fetch"), F.max("fetched_at").alias("__last_fetch")]
    for name, path in DRIFT_FIELDS:
        value = F.col(path).cast("double")
        aggs += [F.min(value).alias(f"{name}__lo"), F.max(value).alias(f"{name}__hi")]
    per_hour = obs.groupBy("location_id", "dt").agg(*aggs).where(F.col("__first_fetch") < F.col("__last_fetch"))
    spreads = F.explode(
        F.array(*[
            F.struct(F.lit(name).alias("field"), (F.col(f"{name}__hi") - F.col(f"{name}__lo")).alias("spread"))
            for name, _ in DRIFT_FIELDS
        ])
    )
    long = per_hour.select("location_id", spreads.alias("s")).select("location_id", "s.field", "s.spread")
    return long.groupBy("location_id", "field").agg(
        F.count(F.lit(1)).alias("refetched_hours"),
        F.count("spread").alias("hours_with_value"),
        F.count_if(F.col("spread") > 0).alias("changed_hours"),
        F.avg("spread").alias("mean_spread"),
        F.max("spread").alias("max_spread"),
    )


# Reference SQL (DuckDB): the earlier crime is found with a range frame over
# each (place, address, category) ordered by the exact occurrence instant.
CRIME_REPEAT_VICTIMISATION_SQL = f"""WITH d AS ({CRIME_REPORT_DEDUPE_SQL}),
dx AS (SELECT *, {OCCURRENCE_EPOCH_SQL} AS occ_exact FROM d),
s AS ({CRIME_SILVER_SQL.replace("FROM crime_reports", "FROM dx")}),
e AS (SELECT location_id, trim(regexp_replace(upper(location), '\\s+', ' ', 'g')) AS address, Crime_Category,
             occ_exact AS occ FROM s),
f AS (SELECT *, count(*) OVER (PARTITION BY location_id, address, Crime_Category ORDER BY occ
                               RANGE BETWEEN {REPEAT_WITHIN} PRECEDING AND 1 PRECEDING) > 0 AS rep
      FROM e WHERE address IS NOT NULL AND address <> '' AND occ IS NOT NULL),
a AS (SELECT location_id, address, Crime_Category, count(*) AS events, count(*) FILTER (WHERE rep) AS repeats
      FROM f GROUP BY ALL)
SELECT location_id, Crime_Category, sum(events) AS crimes, sum(repeats) AS repeat_crimes, count(*) AS addresses,
       count(*) FILTER (WHERE repeats > 0) AS repeat_addresses, sum(repeats) / sum(events) AS repeat_share
FROM a GROUP BY ALL"""

_DRIFT_VALUES = ",\n       ".join(
    f"max(CAST({path.replace('`', chr(34))} AS DOUBLE)) - min(CAST({path.replace('`', chr(34))} AS DOUBLE)) AS {name}"
    for name, path in DRIFT_FIELDS
)
_DRIFT_UNPIVOT = "\nUNION ALL ".join(f"SELECT location_id, '{name}' AS field, {name} AS spread FROM h" for name, _ in DRIFT_FIELDS)

# Reference SQL (DuckDB) for the drift of re-fetched hours.
WEATHER_REFETCH_DRIFT_SQL = f"""WITH h AS (
SELECT location_id, dt,
       {_DRIFT_VALUES}
FROM weather_obs WHERE dt IS NOT NULL GROUP BY location_id, dt HAVING count(DISTINCT fetched_at) >= 2),
l AS ({_DRIFT_UNPIVOT})
SELECT location_id, field, count(*) AS refetched_hours, count(spread) AS hours_with_value,
       count(*) FILTER (WHERE spread > 0) AS changed_hours, avg(spread) AS mean_spread, max(spread) AS max_spread
FROM l GROUP BY ALL"""

# Reference SQL (DuckDB) for fetch lags per place.
WEATHER_FETCH_LAG_SQL = f"""SELECT location_id, count(*) AS records, min(lag) / 3600 AS min_lag_h, avg(lag) / 3600 AS avg_lag_h,
       max(lag) / 3600 AS max_lag_h, count(*) FILTER (WHERE lag > {REPEAT_WITHIN}) AS late_records
FROM (SELECT location_id, epoch_us(fetched_at) / 1e6 - dt AS lag FROM weather_obs
      WHERE dt IS NOT NULL AND fetched_at IS NOT NULL)
GROUP BY location_id"""
