"""Further breakdowns for the dashboards: daily rollups, label lift, rain
aftermath and offence severity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourwise.operators.hourly import crime_groups, hourly_counts, weighted_gold
from hourwise.functions.temporal import HOUR
from hourwise.plans.crime import CRIME_SILVER_SQL, crime_silver_rows
from hourwise.plans.dashboards import GOLD_CTE
from hourwise.plans.hours import OBSERVED_HOURS_SQL, hourly_crime_frame
from hourwise.plans.weather import observed_hours, weather_silver_rows
from hourwise.sources.tables import read_table
from hourwise.plans.weather_series import DAILY_WEATHER_SUMMARY_SQL, daily_weather_summary_from_tables
from hourwise.session import ensure_utc

LABELS = ["temp_type", "weather_type", "time_of_day", "season"]

# Two-sided 95% normal quantile for the rate intervals.
Z95 = 1.959963984540054

# Hours over which a temperature change is measured.
CHANGE_HOURS = 3

# Width, in percentage points, of the relative-humidity bands.
HUMIDITY_BAND_WIDTH = 10

# Beaufort scale: the least wind speed (m/s) of forces 1 to 12; lower speeds are force 0.
BEAUFORT_LOWER_MS = [0.5, 1.6, 3.4, 5.5, 8.0, 10.8, 13.9, 17.2, 20.8, 24.5, 28.5, 32.7]

# Dry hours this many hours or fewer after a wet observed hour count as
# the rain's aftermath.
AFTER_RAIN_HOURS = 3


def daily_crime_weather_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crimes per place, UTC day and category, beside that day's weather summary.

    Counts come from crime silver (every crime with an hour, whether or not
    its hour was observed); the weather columns are null on days without
    observations.
    """
    ensure_utc(spark)
    crime = crime_silver_rows(spark, tables_dir).where(F.col("timestamp").isNotNull())
    daily = crime.groupBy("location_id", F.to_date("timestamp").alias("date"), "Crime_Category").agg(
        F.count(F.lit(1)).alias("crimes")
    )
    weather = daily_weather_summary_from_tables(spark, tables_dir).select(
        "location_id", "date", "min_temp_c", "max_temp_c", "avg_temp_c", "rain_mm", "dominant_condition"
    )
    return daily.join(weather, ["location_id", "date"], "left")


def _label_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed hours and crimes per (place, label, value), with the place's overall hourly rate."""
    hours = hourly_crime_frame(spark, tables_dir)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).alias("value")) for c in LABELS]))
    per = hours.select("location_id", "crimes", pairs.alias("p")).groupBy("location_id", "p.label", "p.value").agg(
        F.count(F.lit(1)).alias("hours"), F.sum("crimes").alias("crimes")
    )
    overall = hours.groupBy("location_id").agg(
        (F.sum("crimes") / F.count(F.lit(1))).alias("place_rate")
    )
    return per.join(overall, "location_id")


def _lift_columns() -> list:
    rate = F.col("crimes") / F.col("hours")
    return [
        "location_id", "label", "value", "hours", "crimes", rate.alias("crimes_per_hour"),
        F.when(F.col("place_rate") > 0, rate / F.col("place_rate")).alias("lift"),
    ]


def weather_label_lift_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crimes per observed hour for each label value, relative to the place's overall rate."""
    return _label_rates(spark, tables_dir).select(*_lift_columns())


def poisson_interval(count, z: float = Z95):
    """Byar's approximate two-sided interval for the mean of a Poisson count.

    ``lo = k (1 - 1/(9k) - z/(3 sqrt k))^3`` (0 when k = 0) and
    ``hi = (k+1) (1 - 1/(9(k+1)) + z/(3 sqrt(k+1)))^3``: the Wilson-Hilferty
    cube-root form of the exact chi-square bounds, written as column
    arithmetic so it stays in generated code.  The upper bound is within 2%
    of the exact one from k = 0 on, the lower bound from k = 5 on; below
    that the lower bound errs low, so the interval only grows wider.
    """
    k = F.col(count).cast("double") if isinstance(count, str) else count.cast("double")
    k1 = k + 1
    lo = F.when(k > 0, k * F.pow(1 - 1 / (9 * k) - F.lit(z) / (3 * F.sqrt(k)), 3)).otherwise(F.lit(0.0))
    hi = k1 * F.pow(1 - 1 / (9 * k1) + F.lit(z) / (3 * F.sqrt(k1)), 3)
    return lo, hi


def weather_label_lift_interval_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label lift with approximate 95% intervals for the rate and the lift.

    The crimes in a label value's observed hours are taken as a Poisson count
    over those hours; the interval of its rate is the count's interval over
    the hours, and the lift's interval divides it by the place's overall rate
    (taken as fixed, since it pools every hour of the place).
    """
    lo, hi = poisson_interval("crimes")
    rate_lo, rate_hi = lo / F.col("hours"), hi / F.col("hours")
    known = F.col("place_rate") > 0
    return _label_rates(spark, tables_dir).select(
        *_lift_columns(), rate_lo.alias("rate_lo"), rate_hi.alias("rate_hi"),
        F.when(known, rate_lo / F.col("place_rate")).alias("lift_lo"),
        F.when(known, rate_hi / F.col("place_rate")).alias("lift_hi"),
    )


def crime_rate_after_rain_from_tables(spark: SparkSession, tables_dir: str, after: int = AFTER_RAIN_HOURS) -> DataFrame:
    """Crimes per observed hour in wet hours, in the dry hours up to ``after``
    hours after a wet one, and in other dry hours, per place, time of day and
    season, with each rate relative to the dry hours of the same cell.

    An hour is wet when it reported rain above 0 mm.  The look-back is a
    range frame over each place's hourly series, which holds at most one row
    per place and hour of the span; the breakdown is over aggregated rows.
    """
    hours = hourly_crime_frame(spark, tables_dir)
    wet = F.coalesce(F.col("rain_mm"), F.lit(0.0)) > 0
    back = Window.partitionBy("location_id").orderBy("dt").rangeBetween(-after * HOUR, -1)
    recent_wet = F.max(F.when(wet, F.col("dt"))).over(back)
    condition = F.when(wet, "wet").when(recent_wet.isNotNull(), "after_rain").otherwise("dry")
    cells = (
        hours.select("location_id", "time_of_day", "season", "crimes", condition.alias("condition"))
        .groupBy("location_id", "time_of_day", "season", "condition")
        .agg(F.count(F.lit(1)).alias("hours"), F.sum("crimes").alias("crimes"))
        .withColumn("crimes_per_hour", F.col("crimes") / F.col("hours"))
    )
    dry_rate = F.max(F.when(F.col("condition") == "dry", F.col("crimes_per_hour"))).over(
        Window.partitionBy("location_id", "time_of_day", "season")
    )
    return cells.withColumn("rate_vs_dry", F.when(dry_rate > 0, F.col("crimes_per_hour") / dry_rate))


def hour_of_week(epoch: Column) -> Column:
    """Hour of the week in UTC, 0 for Sunday 00:00 to 167 for Saturday 23:00."""
    ts = F.timestamp_seconds(epoch)
    return ((F.dayofweek(ts) - 1) * 24 + F.hour(ts)).cast("int")


def crime_hour_of_week_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crimes per place, category and hour of the week in observed hours,
    against the number of observed hours at that hour of the week.

    Crimes are counted per (place, hour, category) before they meet the
    observed hours, so the join carries counts and a busy hour is already
    one row per category.
    """
    ensure_utc(spark)
    observed = observed_hours(read_table(spark, tables_dir, "weather_obs")).select(
        "location_id", F.col("dt").alias("timestamp_unix")
    ).withColumn("hour_of_week", hour_of_week(F.col("timestamp_unix")))
    per_hour = crime_groups(crime_silver_rows(spark, tables_dir), ["Crime_Category"])
    crimes = per_hour.join(observed, ["location_id", "timestamp_unix"]).groupBy(
        "location_id", "Crime_Category", "hour_of_week"
    ).agg(F.sum("crimes").alias("crimes"))
    slots = observed.groupBy("location_id", "hour_of_week").agg(F.count(F.lit(1)).alias("observed_hours"))
    return crimes.join(slots, ["location_id", "hour_of_week"]).withColumn(
        "crimes_per_observed_hour", F.col("crimes") / F.col("observed_hours")
    )


def area_weather_sensitivity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place and police area: crimes per observed good- and bad-weather
    hour, and the ratio of the bad rate to the good rate with an approximate
    95% interval.

    The interval is the usual normal one on the log of a ratio of two
    Poisson rates, ``exp(+-z sqrt(1/a + 1/b))`` around the ratio, given only
    when both counts are positive.  Crimes are counted per (place, hour,
    area) before they meet the observed hours.
    """
    ensure_utc(spark)
    observed = observed_hours(read_table(spark, tables_dir, "weather_obs")).select(
        "location_id", F.col("dt").alias("timestamp_unix"), "weather_type"
    )
    good = F.col("weather_type") == "good"
    per_hour = crime_groups(crime_silver_rows(spark, tables_dir), ["area"])
    crimes = per_hour.join(observed, ["location_id", "timestamp_unix"]).groupBy("location_id", "area").agg(
        F.sum(F.when(good, F.col("crimes")).otherwise(0)).alias("good_crimes"),
        F.sum(F.when(~good, F.col("crimes")).otherwise(0)).alias("bad_crimes"),
    )
    hours = observed.groupBy("location_id").agg(
        F.count_if(good).alias("good_hours"), F.count_if(~good).alias("bad_hours")
    )
    good_rate = F.when(F.col("good_hours") > 0, F.col("good_crimes") / F.col("good_hours"))
    bad_rate = F.when(F.col("bad_hours") > 0, F.col("bad_crimes") / F.col("bad_hours"))
    both = (F.col("good_crimes") > 0) & (F.col("bad_crimes") > 0)
    spread = F.lit(Z95) * F.sqrt(1 / F.col("good_crimes") + 1 / F.col("bad_crimes"))
    return (
        crimes.join(hours, "location_id")
        .select("*", good_rate.alias("good_rate"), bad_rate.alias("bad_rate"))
        .withColumn("bad_to_good", F.when(F.col("good_rate") > 0, F.col("bad_rate") / F.col("good_rate")))
        .withColumn("ratio_lo", F.when(both, F.col("bad_to_good") * F.exp(-spread)))
        .withColumn("ratio_hi", F.when(both, F.col("bad_to_good") * F.exp(spread)))
    )


def crime_rate_by_temperature_change_from_tables(
    spark: SparkSession, tables_dir: str, span: int = CHANGE_HOURS
) -> DataFrame:
    """Crimes per observed hour by how much the temperature moved over the
    ``span`` hours before it, in whole degrees Celsius (the floor of the
    change), per place and time of day.

    The earlier reading is the observed hour exactly ``span`` hours before,
    found by an equi-join on (place, hour) between tables with one row per
    key; hours without it, or without a temperature at either end, are left
    out.
    """
    hours = hourly_crime_frame(spark, tables_dir).where(F.col("temperature_celsius").isNotNull())
    before = hours.select(
        "location_id", (F.col("dt") + span * HOUR).alias("dt"), F.col("temperature_celsius").alias("__before")
    )
    change = F.floor(F.col("temperature_celsius") - F.col("__before")).cast("int")
    return (
        hours.join(before, ["location_id", "dt"])
        .groupBy("location_id", "time_of_day", change.alias("change_c"))
        .agg(F.count(F.lit(1)).alias("hours"), F.sum("crimes").alias("crimes"))
        .withColumn("crimes_per_hour", F.col("crimes") / F.col("hours"))
    )


def crime_rate_by_humidity_band_from_tables(
    spark: SparkSession, tables_dir: str, width: int = HUMIDITY_BAND_WIDTH
) -> DataFrame:
    """Crimes per observed hour by relative-humidity band and temperature label, per place.

    ``humidity_band`` is the lower bound of a ``width``-point band of the
    kept record's humidity (100% is its own band); hours without a humidity
    are left out.  Humidity is read from the record that deduplication
    keeps, so each observed hour counts once.
    """
    ensure_utc(spark)
    observed = observed_hours(read_table(spark, tables_dir, "weather_obs"), {"humidity": "main.humidity"})
    hours = hourly_counts(observed, crime_silver_rows(spark, tables_dir)).where(F.col("humidity").isNotNull())
    band = (F.floor(F.col("humidity") / width) * width).cast("int")
    return (
        hours.groupBy("location_id", band.alias("humidity_band"), "temp_type")
        .agg(F.count(F.lit(1)).alias("hours"), F.sum("crimes").alias("crimes"))
        .withColumn("crimes_per_hour", F.col("crimes") / F.col("hours"))
    )


def beaufort_force(speed: Column) -> Column:
    """Beaufort force (0 to 12) of a wind speed in m/s; null stays null."""
    force = F.lit(0)
    for n, low in enumerate(BEAUFORT_LOWER_MS, start=1):
        force = F.when(speed >= low, F.lit(n)).otherwise(force)
    return F.when(speed.isNotNull(), force)


def crime_rate_by_wind_band_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crimes per observed hour by Beaufort force of the kept record's wind
    speed and by time of day, per place; hours without a wind speed are left out."""
    ensure_utc(spark)
    observed = observed_hours(read_table(spark, tables_dir, "weather_obs"), {"wind_speed": "wind.speed"})
    hours = hourly_counts(observed, crime_silver_rows(spark, tables_dir)).where(F.col("wind_speed").isNotNull())
    return (
        hours.groupBy("location_id", beaufort_force(F.col("wind_speed")).alias("beaufort"), "time_of_day")
        .agg(F.count(F.lit(1)).alias("hours"), F.sum("crimes").alias("crimes"))
        .withColumn("crimes_per_hour", F.col("crimes") / F.col("hours"))
    )


def serious_crime_share_by_weather_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of part-1 offences among gold crimes per temperature band and weather type."""
    ensure_utc(spark)
    weather, crime = weather_silver_rows(spark, tables_dir), crime_silver_rows(spark, tables_dir)
    cells = weighted_gold(
        weather, crime, ["temp_type", "weather_type"], crime_aggs={"part1": F.count_if(F.col("part_1_2") == 1)}
    ).groupBy("temp_type", "weather_type").agg(F.sum("crimes").alias("crimes"), F.sum("part1").alias("part1"))
    return cells.withColumn("part1_share", F.col("part1") / F.col("crimes"))


DAILY_CRIME_WEATHER_SQL = f"""WITH cs AS ({CRIME_SILVER_SQL}), dw AS ({DAILY_WEATHER_SUMMARY_SQL}),
daily AS (SELECT location_id, CAST("timestamp" AS DATE) AS date, Crime_Category, count(*) AS crimes
          FROM cs WHERE "timestamp" IS NOT NULL GROUP BY ALL)
SELECT daily.location_id, daily.date, daily.Crime_Category, daily.crimes,
       dw.min_temp_c, dw.max_temp_c, dw.avg_temp_c, dw.rain_mm, dw.dominant_condition
FROM daily LEFT JOIN dw ON dw.location_id = daily.location_id AND dw.date = daily.date"""

_LIFT_CTE_SQL = OBSERVED_HOURS_SQL + """,
pairs AS (SELECT location_id, crimes, 'temp_type' AS label, temp_type AS value FROM hours
          UNION ALL SELECT location_id, crimes, 'weather_type', weather_type FROM hours
          UNION ALL SELECT location_id, crimes, 'time_of_day', time_of_day FROM hours
          UNION ALL SELECT location_id, crimes, 'season', season FROM hours),
overall AS (SELECT location_id, sum(crimes) / count(*) AS place_rate FROM hours GROUP BY location_id),
per AS (SELECT location_id, label, value, count(*) AS hours, sum(crimes) AS crimes FROM pairs GROUP BY ALL)"""
_LIFT_COLUMNS_SQL = """per.location_id, label, value, hours, crimes, crimes / hours AS crimes_per_hour,
       CASE WHEN place_rate > 0 THEN (crimes / hours) / place_rate END AS lift"""

WEATHER_LABEL_LIFT_SQL = f"""{_LIFT_CTE_SQL}
SELECT {_LIFT_COLUMNS_SQL}
FROM per JOIN overall USING (location_id)"""

# Reference SQL (DuckDB): Byar's bounds on each label value's crime count.
WEATHER_LABEL_LIFT_INTERVAL_SQL = f"""{_LIFT_CTE_SQL},
b AS (SELECT per.*, place_rate,
             CASE WHEN crimes > 0 THEN crimes * pow(1 - 1 / (9 * crimes) - {Z95} / (3 * sqrt(crimes)), 3)
                  ELSE 0.0 END AS lo,
             (crimes + 1) * pow(1 - 1 / (9 * (crimes + 1)) + {Z95} / (3 * sqrt(crimes + 1)), 3) AS hi
      FROM per JOIN overall USING (location_id))
SELECT {_LIFT_COLUMNS_SQL.replace("per.location_id", "location_id")}, lo / hours AS rate_lo, hi / hours AS rate_hi,
       CASE WHEN place_rate > 0 THEN lo / hours / place_rate END AS lift_lo,
       CASE WHEN place_rate > 0 THEN hi / hours / place_rate END AS lift_hi
FROM b"""

SERIOUS_CRIME_SHARE_BY_WEATHER_SQL = f"""{GOLD_CTE}
SELECT temp_type, weather_type, count(*) AS crimes, count(*) FILTER (WHERE part_1_2 = 1) AS part1,
       count(*) FILTER (WHERE part_1_2 = 1) / count(*) AS part1_share
FROM gold GROUP BY ALL"""

# Reference SQL (DuckDB) for rates in and after rain.
CRIME_RATE_AFTER_RAIN_SQL = OBSERVED_HOURS_SQL + f""",
h AS (SELECT *, CASE WHEN coalesce(rain_mm, 0) > 0 THEN 'wet'
                     WHEN max(CASE WHEN coalesce(rain_mm, 0) > 0 THEN timestamp_unix END) OVER (
                          PARTITION BY location_id ORDER BY timestamp_unix
                          RANGE BETWEEN {AFTER_RAIN_HOURS * HOUR} PRECEDING AND 1 PRECEDING) IS NOT NULL THEN 'after_rain'
                     ELSE 'dry' END AS condition
      FROM hours),
c AS (SELECT location_id, time_of_day, season, condition, count(*) AS hours, sum(crimes) AS crimes,
             sum(crimes) / count(*) AS crimes_per_hour FROM h GROUP BY ALL),
dry AS (SELECT location_id, time_of_day, season, crimes_per_hour AS dry_rate FROM c WHERE condition = 'dry')
SELECT c.*, CASE WHEN dry_rate > 0 THEN crimes_per_hour / dry_rate END AS rate_vs_dry
FROM c LEFT JOIN dry USING (location_id, time_of_day, season)"""

# Reference SQL (DuckDB) for the hour-of-week profile.
CRIME_HOUR_OF_WEEK_PROFILE_SQL = OBSERVED_HOURS_SQL + """,
o AS (SELECT location_id, timestamp_unix,
             CAST(dayofweek(to_timestamp(timestamp_unix)) * 24 + hour(to_timestamp(timestamp_unix)) AS INTEGER)
               AS hour_of_week FROM obs),
c AS (SELECT cs.location_id, Crime_Category, hour_of_week, count(*) AS crimes
      FROM cs JOIN o ON cs.location_id = o.location_id AND cs.timestamp_unix = o.timestamp_unix GROUP BY ALL),
s AS (SELECT location_id, hour_of_week, count(*) AS observed_hours FROM o GROUP BY ALL)
SELECT c.location_id, c.hour_of_week, Crime_Category, crimes, observed_hours, crimes / observed_hours AS crimes_per_observed_hour
FROM c JOIN s USING (location_id, hour_of_week)"""

# Reference SQL (DuckDB) for each area's bad- to good-weather crime rate ratio.
AREA_WEATHER_SENSITIVITY_SQL = OBSERVED_HOURS_SQL + f""",
c AS (SELECT cs.location_id, area,
             sum(CASE WHEN o.weather_type = 'good' THEN 1 ELSE 0 END) AS good_crimes,
             sum(CASE WHEN o.weather_type = 'good' THEN 0 ELSE 1 END) AS bad_crimes
      FROM cs JOIN obs o ON cs.location_id = o.location_id AND cs.timestamp_unix = o.timestamp_unix GROUP BY ALL),
h AS (SELECT location_id, count(*) FILTER (WHERE weather_type = 'good') AS good_hours,
             count(*) FILTER (WHERE weather_type <> 'good') AS bad_hours FROM obs GROUP BY ALL),
r AS (SELECT c.*, good_hours, bad_hours,
             CASE WHEN good_hours > 0 THEN good_crimes / good_hours END AS good_rate,
             CASE WHEN bad_hours > 0 THEN bad_crimes / bad_hours END AS bad_rate
      FROM c JOIN h USING (location_id)),
q AS (SELECT *, CASE WHEN good_rate > 0 THEN bad_rate / good_rate END AS bad_to_good FROM r)
SELECT *, CASE WHEN good_crimes > 0 AND bad_crimes > 0
               THEN bad_to_good * exp(-{Z95} * sqrt(1 / good_crimes + 1 / bad_crimes)) END AS ratio_lo,
          CASE WHEN good_crimes > 0 AND bad_crimes > 0
               THEN bad_to_good * exp({Z95} * sqrt(1 / good_crimes + 1 / bad_crimes)) END AS ratio_hi
FROM q"""

# Reference SQL (DuckDB) for rates by temperature change.
CRIME_RATE_BY_TEMPERATURE_CHANGE_SQL = OBSERVED_HOURS_SQL + f""",
t AS (SELECT * FROM hours WHERE temperature_celsius IS NOT NULL)
SELECT a.location_id, a.time_of_day, CAST(floor(a.temperature_celsius - b.temperature_celsius) AS INTEGER) AS change_c,
       count(*) AS hours, sum(a.crimes) AS crimes, sum(a.crimes) / count(*) AS crimes_per_hour
FROM t a JOIN t b ON a.location_id = b.location_id AND a.timestamp_unix = b.timestamp_unix + {CHANGE_HOURS * HOUR}
GROUP BY ALL"""

# Reference SQL (DuckDB) for rates by humidity band.
CRIME_RATE_BY_HUMIDITY_BAND_SQL = OBSERVED_HOURS_SQL.replace(
    'd.rain."1h" AS rain_mm', 'd.rain."1h" AS rain_mm, d.main.humidity AS humidity'
) + f"""
SELECT location_id, CAST(floor(humidity / {HUMIDITY_BAND_WIDTH}) * {HUMIDITY_BAND_WIDTH} AS INTEGER) AS humidity_band, temp_type,
       count(*) AS hours, sum(crimes) AS crimes, sum(crimes) / count(*) AS crimes_per_hour
FROM hours WHERE humidity IS NOT NULL GROUP BY ALL"""

# Reference SQL (DuckDB) for rates by Beaufort force.
_BEAUFORT_SQL = "CASE " + " ".join(
    f"WHEN wind_speed >= {low} THEN {n}" for n, low in reversed(list(enumerate(BEAUFORT_LOWER_MS, start=1)))
) + " ELSE 0 END"
CRIME_RATE_BY_WIND_BAND_SQL = OBSERVED_HOURS_SQL.replace(
    'd.rain."1h" AS rain_mm', 'd.rain."1h" AS rain_mm, d.wind.speed AS wind_speed'
) + f"""
SELECT location_id, {_BEAUFORT_SQL} AS beaufort, time_of_day,
       count(*) AS hours, sum(crimes) AS crimes, sum(crimes) / count(*) AS crimes_per_hour
FROM hours WHERE wind_speed IS NOT NULL GROUP BY ALL"""
