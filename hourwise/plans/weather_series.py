"""Analyses of each place's hourly weather series.

All of them start from deduplicated weather.  Windows are partitioned by
place and ordered by time; a place contributes at most one row per hour of
the observed span, so window partitions stay bounded as data grows by
adding places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourwise.functions import labels as L
from hourwise.functions.temporal import DAY, HOUR, utc_day
from hourwise.operators.hourly import crime_groups
from hourwise.operators.markov import stationary_distribution
from hourwise.operators.runs import hour_runs, missing_hour_runs, run_hours
from hourwise.plans.crime import CRIME_SILVER_SQL, crime_silver_rows
from hourwise.plans.weather import (
    WEATHER_OBS_DEDUPE_SQL, WEATHER_SILVER_SQL, first_condition, observed_hours, slim_weather, weather_obs_dedupe,
    weather_silver_rows,
)
from hourwise.session import ensure_utc
from hourwise.sources.tables import read_table

# The observed span of the hourly series: 2023-12-01 00:00 to 2025-11-30 23:00 UTC.
SPAN_START = 1701388800
SPAN_END = 1764543600


def _dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated weather in the slim shape the series analyses read."""
    ensure_utc(spark)
    return weather_obs_dedupe(slim_weather(read_table(spark, tables_dir, "weather_obs")))


def _observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return observed_hours(read_table(spark, tables_dir, "weather_obs"))


def daily_weather_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place and UTC day: count, Celsius min/max/mean, rain total, dominant condition."""
    d = _dedup(spark, tables_dir)
    celsius = L.kelvin_to_celsius(F.col("main.temp"))
    return d.groupBy("location_id", utc_day("dt").alias("date")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.min(celsius).alias("min_temp_c"),
        F.max(celsius).alias("max_temp_c"),
        F.avg(celsius).alias("avg_temp_c"),
        F.sum(F.coalesce(F.col("rain.`1h`"), F.lit(0.0))).alias("rain_mm"),
        F.mode(first_condition().getField("main"), deterministic=True).alias("dominant_condition"),
    )


def rolling_24h_temperature_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean Celsius of the place over (dt - 24 h, dt], per record with a temperature."""
    d = _dedup(spark, tables_dir).where(F.col("main.temp").isNotNull())
    w = Window.partitionBy("location_id").orderBy("dt").rangeBetween(-(DAY - 1), 0)
    t = d.select("location_id", "dt", L.kelvin_to_celsius(F.col("main.temp")).alias("temp_c"))
    return t.select(
        "location_id", "dt", "temp_c",
        F.avg("temp_c").over(w).alias("avg_24h_c"),
        F.count(F.lit(1)).over(w).alias("n_24h"),
    )


def weather_condition_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed hours whose weather_type differs from the place's previous observed hour."""
    o = _observed(spark, tables_dir)
    w = Window.partitionBy("location_id").orderBy("dt")
    prev = o.select(
        "location_id", "dt", "weather_type",
        F.lag("weather_type").over(w).alias("from_type"),
        F.lag("dt").over(w).alias("prev_dt"),
    )
    return prev.where(F.col("prev_dt").isNotNull() & (F.col("from_type") != F.col("weather_type"))).select(
        "location_id", "dt", "from_type", F.col("weather_type").alias("to_type"),
        ((F.col("dt") - F.col("prev_dt")) / HOUR).cast("bigint").alias("hours_since_prev"),
    )


def heat_wave_episodes(observed: DataFrame, min_hours: int = 3) -> DataFrame:
    hot = F.col("temperature").isNotNull() & (F.col("temp_type") == "hot")
    runs = hour_runs(observed, hot, min_hours, {"max_temp_c": F.max("temperature_celsius")})
    return runs.select("location_id", "start_dt", "end_dt", "hours", "max_temp_c")


def heat_wave_episodes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heat_wave_episodes(_observed(spark, tables_dir))


def crimes_during_heat_waves_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place and category: crimes, those inside heat-wave hours, and the share."""
    waves = run_hours(heat_wave_episodes(_observed(spark, tables_dir)))
    wave_hours = waves.select("location_id", F.col("hour").alias("timestamp_unix"), F.lit(True).alias("in_wave"))
    groups = crime_groups(crime_silver_rows(spark, tables_dir), ["Crime_Category"])
    flagged = groups.join(wave_hours, ["location_id", "timestamp_unix"], "left")
    agg = flagged.groupBy("location_id", "Crime_Category").agg(
        F.sum("crimes").alias("crimes_total"),
        F.sum(F.when(F.col("in_wave"), F.col("crimes")).otherwise(0)).alias("crimes_in_waves"),
    )
    return agg.withColumn("share", F.col("crimes_in_waves") / F.col("crimes_total"))


def bad_weather_spells_from_tables(spark: SparkSession, tables_dir: str, min_hours: int = 6) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive bad hours, with the crimes in them."""
    spells = hour_runs(_observed(spark, tables_dir), F.col("weather_type") == "bad", min_hours)
    hours = run_hours(spells).withColumnRenamed("hour", "timestamp_unix")
    counts = crime_groups(crime_silver_rows(spark, tables_dir))
    per_spell = hours.join(counts, ["location_id", "timestamp_unix"], "inner").groupBy(
        "location_id", "start_dt"
    ).agg(F.sum("crimes").alias("crimes"))
    return spells.join(per_spell, ["location_id", "start_dt"], "left").select(
        "location_id", "start_dt", "end_dt", "hours", F.coalesce(F.col("crimes"), F.lit(0)).cast("bigint").alias("crimes")
    )


def weather_hour_gaps_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing hours per place over the observed span."""
    ensure_utc(spark)
    obs = read_table(spark, tables_dir, "weather_obs")
    present = obs.where(F.col("dt").isNotNull() & (F.pmod(F.col("dt"), F.lit(HOUR)) == 0))
    places = read_table(spark, tables_dir, "locations")
    return missing_hour_runs(present, places, SPAN_START, SPAN_END)


def weather_duplicate_hours_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(place, dt) arriving more than once: copies, distinct versions and temperatures."""
    ensure_utc(spark)
    obs = read_table(spark, tables_dir, "weather_obs").where(F.col("dt").isNotNull())
    whole_row = F.struct(*[F.col(c) for c in obs.columns])
    agg = obs.groupBy("location_id", "dt").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(whole_row).alias("versions"),
        F.countDistinct("main.temp").alias("distinct_temps"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return agg.where(F.col("copies") > 1)


def weather_gap_interpolation_from_tables(spark: SparkSession, tables_dir: str, max_gap: int = 6) -> DataFrame:
    """Linear interpolation of Kelvin temperature over gaps of at most ``max_gap`` hours."""
    o = _observed(spark, tables_dir).where(F.col("temperature").isNotNull())
    places = read_table(spark, tables_dir, "locations").select("location_id")
    known = o.join(places, "location_id", "left_semi").select("location_id", "dt", "temperature")
    w = Window.partitionBy("location_id").orderBy("dt")
    pairs = known.select(
        "location_id", F.col("dt").alias("a"), F.col("temperature").alias("ta"),
        F.lead("dt").over(w).alias("b"), F.lead("temperature").over(w).alias("tb"),
    )
    gap = ((F.col("b") - F.col("a")) / HOUR - 1).cast("bigint")
    short = pairs.where(F.col("b").isNotNull()).withColumn("gap_hours", gap).where(
        (F.col("gap_hours") >= 1) & (F.col("gap_hours") <= max_gap)
    )
    filled = short.select(
        "location_id", "a", "b", "ta", "tb", "gap_hours",
        F.explode(F.sequence(F.col("a") + HOUR, F.col("b") - HOUR, F.lit(HOUR))).alias("dt"),
    )
    return filled.where(F.col("dt").between(SPAN_START, SPAN_END)).select(
        "location_id", "dt",
        (F.col("ta") + (F.col("tb") - F.col("ta")) * (F.col("dt") - F.col("a")) / (F.col("b") - F.col("a"))).alias("temp_k"),
        "gap_hours",
    )


def temperature_anomaly_hours_from_tables(spark: SparkSession, tables_dir: str, z_limit: float = 3.0) -> DataFrame:
    """Observed hours more than ``z_limit`` population SDs from their (place, month, hour) mean."""
    o = _observed(spark, tables_dir).where(F.col("temperature").isNotNull())
    base = Window.partitionBy("location_id", "month", "hour")
    t = o.select(
        "location_id", "dt", F.col("temperature_celsius").alias("temp_c"),
        F.avg("temperature_celsius").over(base).alias("baseline_mean"),
        F.stddev_pop("temperature_celsius").over(base).alias("baseline_sd"),
    )
    dev = F.col("temp_c") - F.col("baseline_mean")
    return t.where((F.col("baseline_sd") > 0) & (F.abs(dev) > z_limit * F.col("baseline_sd"))).withColumn(
        "z", dev / F.col("baseline_sd")
    )


def weather_stationary_distribution_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-run share of each weather condition per place from hourly transitions."""
    o = _observed(spark, tables_dir).where(F.col("weather_main").isNotNull())
    cur = o.select("location_id", "dt", F.col("weather_main").alias("from_state"))
    nxt = o.select("location_id", (F.col("dt") - HOUR).alias("dt"), F.col("weather_main").alias("to_state"))
    transitions = cur.join(nxt, ["location_id", "dt"]).groupBy("location_id", "from_state", "to_state").agg(
        F.count(F.lit(1)).alias("transitions")
    )
    return stationary_distribution(transitions)


def approx_temperature_quantiles_from_tables(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th Celsius percentiles per place and season, from mergeable sketches."""
    d = _dedup(spark, tables_dir).where(F.col("main.temp").isNotNull())
    t = d.select(
        "location_id",
        L.season(F.month(F.timestamp_seconds("dt"))).alias("season"),
        L.kelvin_to_celsius(F.col("main.temp")).alias("temp_c"),
    )
    q = t.groupBy("location_id", "season").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("temp_c", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("location_id", "season", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])])


def weather_description_frequency_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (place, season, description) of weather silver and their share within (place, season)."""
    s = weather_silver_rows(spark, tables_dir)
    counts = s.groupBy("location_id", "season", "weather_description").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("location_id", "season"))
    return counts.withColumn("share", F.col("rows") / total)


DEDUP_CTE = f"WITH d AS ({WEATHER_OBS_DEDUPE_SQL})"
OBSERVED_CTE = f"""WITH d AS ({WEATHER_OBS_DEDUPE_SQL}),
o AS (SELECT ws.*, ws.timestamp_unix AS dt FROM ({WEATHER_SILVER_SQL.replace("FROM weather_obs", "FROM d")}) ws
      WHERE ws.timestamp_unix % 3600 = 0)"""

DAILY_WEATHER_SUMMARY_SQL = DEDUP_CTE + """
SELECT location_id, CAST(make_timestamp(dt * 1000000) AS DATE) AS date, count(*) AS observations,
       min(main.temp - CAST(273.15 AS DOUBLE)) AS min_temp_c, max(main.temp - CAST(273.15 AS DOUBLE)) AS max_temp_c,
       avg(main.temp - CAST(273.15 AS DOUBLE)) AS avg_temp_c, sum(coalesce(rain."1h", 0.0)) AS rain_mm,
       arg_min(cond, (-n, cond)) FILTER (WHERE cond IS NOT NULL) AS dominant_condition
FROM (SELECT *, weather[1].main AS cond,
             count(*) OVER (PARTITION BY location_id, CAST(make_timestamp(dt * 1000000) AS DATE), weather[1].main) AS n FROM d)
GROUP BY 1, 2"""

ROLLING_24H_TEMPERATURE_SQL = DEDUP_CTE + """
SELECT location_id, dt, main.temp - CAST(273.15 AS DOUBLE) AS temp_c,
       avg(main.temp - CAST(273.15 AS DOUBLE)) OVER w AS avg_24h_c, count(*) OVER w AS n_24h
FROM d WHERE main.temp IS NOT NULL
WINDOW w AS (PARTITION BY location_id ORDER BY dt RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)"""

WEATHER_CONDITION_CHANGES_SQL = OBSERVED_CTE + """
SELECT location_id, dt, from_type, weather_type AS to_type, CAST((dt - prev_dt) / 3600 AS BIGINT) AS hours_since_prev
FROM (SELECT location_id, dt, weather_type, lag(weather_type) OVER w AS from_type, lag(dt) OVER w AS prev_dt
      FROM o WINDOW w AS (PARTITION BY location_id ORDER BY dt))
WHERE prev_dt IS NOT NULL AND from_type <> weather_type"""

HEAT_WAVE_EPISODES_SQL = OBSERVED_CTE + """
SELECT location_id, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS hours, max(temperature_celsius) AS max_temp_c
FROM (SELECT *, dt // 3600 - row_number() OVER (PARTITION BY location_id ORDER BY dt) AS g
      FROM o WHERE temperature IS NOT NULL AND temp_type = 'hot')
GROUP BY location_id, g HAVING count(*) >= 3"""

CRIMES_DURING_HEAT_WAVES_SQL = f"""WITH waves AS ({HEAT_WAVE_EPISODES_SQL}), cs AS ({CRIME_SILVER_SQL})
SELECT location_id, Crime_Category, count(*) AS crimes_total,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM waves w WHERE w.location_id = cs.location_id
                                      AND cs.timestamp_unix BETWEEN w.start_dt AND w.end_dt)) AS crimes_in_waves,
       crimes_in_waves / crimes_total AS share
FROM cs WHERE timestamp_unix IS NOT NULL GROUP BY location_id, Crime_Category"""

BAD_WEATHER_SPELLS_SQL = f"""WITH spells AS (
{OBSERVED_CTE}
SELECT location_id, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS hours
FROM (SELECT *, dt // 3600 - row_number() OVER (PARTITION BY location_id ORDER BY dt) AS g FROM o WHERE weather_type = 'bad')
GROUP BY location_id, g HAVING count(*) >= 6), cs AS ({CRIME_SILVER_SQL})
SELECT s.location_id, s.start_dt, s.end_dt, s.hours,
       (SELECT count(*) FROM cs WHERE cs.location_id = s.location_id AND cs.timestamp_unix BETWEEN s.start_dt AND s.end_dt) AS crimes
FROM spells s"""

WEATHER_HOUR_GAPS_SQL = """
WITH p AS (SELECT DISTINCT w.location_id, w.dt FROM weather_obs w JOIN locations l USING (location_id)
           WHERE w.dt % 3600 = 0 AND w.dt BETWEEN 1701388800 AND 1764543600
           UNION ALL SELECT location_id, 1701388800 - 3600 FROM locations
           UNION ALL SELECT location_id, 1764543600 + 3600 FROM locations),
n AS (SELECT location_id, dt, lead(dt) OVER (PARTITION BY location_id ORDER BY dt) AS nx FROM p)
SELECT location_id, dt + 3600 AS gap_start, nx - 3600 AS gap_end, CAST((nx - dt) / 3600 - 1 AS BIGINT) AS missing_hours
FROM n WHERE nx - dt > 3600"""

WEATHER_DUPLICATE_HOURS_SQL = """
SELECT location_id, dt, count(*) AS copies,
       count(DISTINCT (location_id, dt, main, wind, clouds, rain, weather, visibility, fetched_at)) AS versions,
       count(DISTINCT main.temp) AS distinct_temps, max(fetched_at) AS last_fetched_at
FROM weather_obs WHERE dt IS NOT NULL GROUP BY location_id, dt HAVING count(*) > 1"""

WEATHER_GAP_INTERPOLATION_SQL = OBSERVED_CTE + """,
k AS (SELECT location_id, dt AS a, temperature AS ta, lead(dt) OVER w AS b, lead(temperature) OVER w AS tb
      FROM o WHERE temperature IS NOT NULL AND location_id IN (SELECT location_id FROM locations)
      WINDOW w AS (PARTITION BY location_id ORDER BY dt))
SELECT location_id, h AS dt, ta + (tb - ta) * (h - a) / (b - a) AS temp_k, CAST((b - a) / 3600 - 1 AS BIGINT) AS gap_hours
FROM k, LATERAL (SELECT unnest(range(a + 3600, b, 3600)) AS h)
WHERE b IS NOT NULL AND (b - a) / 3600 - 1 BETWEEN 1 AND 6 AND h BETWEEN 1701388800 AND 1764543600"""

TEMPERATURE_ANOMALY_HOURS_SQL = OBSERVED_CTE + """
SELECT location_id, dt, temp_c, baseline_mean, baseline_sd, (temp_c - baseline_mean) / baseline_sd AS z FROM (
  SELECT location_id, dt, temperature_celsius AS temp_c,
         avg(temperature_celsius) OVER w AS baseline_mean, stddev_pop(temperature_celsius) OVER w AS baseline_sd
  FROM o WHERE temperature IS NOT NULL WINDOW w AS (PARTITION BY location_id, month, hour))
WHERE baseline_sd > 0 AND abs(temp_c - baseline_mean) > 3 * baseline_sd"""

WEATHER_DESCRIPTION_FREQUENCY_SQL = f"""WITH ws AS ({WEATHER_SILVER_SQL})
SELECT location_id, season, weather_description, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY location_id, season) AS share
FROM ws GROUP BY location_id, season, weather_description"""
