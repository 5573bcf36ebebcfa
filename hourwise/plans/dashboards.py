"""Breakdowns of gold crimes by weather and time labels, for dashboards.

Count-only breakdowns run on ``weighted_gold``: crimes are pre-counted per
(place, hour, group) before meeting the weather, so the join and the final
aggregation move counts, not crime rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourwise.functions.labels import age_band
from hourwise.operators.hourly import weighted_gold
from hourwise.plans.crime import crime_silver_rows
from hourwise.plans.gold import GOLD_SQL, gold_from_tables
from hourwise.plans.weather import weather_silver_rows
from hourwise.session import ensure_utc

GOLD_CTE = f"WITH gold AS ({GOLD_SQL})"
LABELS = ["season", "time_of_day", "temp_type", "weather_type"]
TEMP_BANDS = ["cold", "mild", "hot"]


def _silvers(spark: SparkSession, tables_dir: str):
    ensure_utc(spark)
    return weather_silver_rows(spark, tables_dir), crime_silver_rows(spark, tables_dir)


def crimes_by_category_weather_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows and distinct reports per (Crime_Category, temp_type, weather_type)."""
    gold = gold_from_tables(spark, tables_dir)
    return gold.groupBy("Crime_Category", "temp_type", "weather_type").agg(
        F.count(F.lit(1)).alias("crimes"), F.countDistinct("dr_no").alias("reports")
    )


CRIMES_BY_CATEGORY_WEATHER_SQL = f"""{GOLD_CTE}
SELECT Crime_Category, temp_type, weather_type, count(*) AS crimes, count(DISTINCT dr_no) AS reports
FROM gold GROUP BY ALL"""


def crimes_by_season_time_of_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold crimes per (season, time_of_day) and their share of all gold crimes."""
    weather, crime = _silvers(spark, tables_dir)
    cells = (
        weighted_gold(weather, crime, ["season", "time_of_day"])
        .groupBy("season", "time_of_day")
        .agg(F.sum("crimes").alias("crimes"))
    )
    total = cells.agg(F.sum("crimes")).scalar()
    return cells.select("season", "time_of_day", "crimes", (F.col("crimes") / total).alias("share"))


CRIMES_BY_SEASON_TIME_OF_DAY_SQL = f"""{GOLD_CTE}
SELECT season, time_of_day, count(*) AS crimes, count(*) / sum(count(*)) OVER () AS share
FROM gold GROUP BY ALL"""


def weather_label_cube_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold crime counts over all 16 grouping sets of the four labels."""
    weather, crime = _silvers(spark, tables_dir)
    rows = weighted_gold(weather, crime, LABELS)
    cube = rows.cube(*LABELS).agg(F.sum("crimes").alias("crimes"), F.grouping_id().alias("gid"))
    return cube.select(
        *LABELS, "crimes", F.bit_count(F.col("gid")).cast("int").alias("rolled_up")
    )


WEATHER_LABEL_CUBE_SQL = f"""{GOLD_CTE}
SELECT season, time_of_day, temp_type, weather_type, count(*) AS crimes,
       CAST(grouping(season) + grouping(time_of_day) + grouping(temp_type) + grouping(weather_type) AS INTEGER) AS rolled_up
FROM gold GROUP BY CUBE (season, time_of_day, temp_type, weather_type)"""


def top_descriptions_per_temp_type_from_tables(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` most frequent raw descriptions in each temperature band."""
    weather, crime = _silvers(spark, tables_dir)
    counts = (
        weighted_gold(weather, crime.where(F.col("crm_cd_desc").isNotNull()), ["temp_type"], ["crm_cd_desc"])
        .groupBy("temp_type", "crm_cd_desc")
        .agg(F.sum("crimes").alias("crimes"))
    )
    w = Window.partitionBy("temp_type").orderBy(F.col("crimes").desc(), F.col("crm_cd_desc").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("temp_type", F.col("rank").cast("int"), "crm_cd_desc", "crimes")
    )


TOP_DESCRIPTIONS_PER_TEMP_TYPE_SQL = f"""{GOLD_CTE}
SELECT temp_type, CAST(rank AS INTEGER) AS rank, crm_cd_desc, crimes FROM (
  SELECT temp_type, crm_cd_desc, count(*) AS crimes,
         row_number() OVER (PARTITION BY temp_type ORDER BY count(*) DESC, crm_cd_desc ASC) AS rank
  FROM gold WHERE crm_cd_desc IS NOT NULL GROUP BY temp_type, crm_cd_desc) WHERE rank <= 5"""


def victim_age_profile_by_weather_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known victim ages over age bands, per weather type, with shares."""
    weather, crime = _silvers(spark, tables_dir)
    known = crime.where(F.col("vict_age").between(1, 120)).withColumn("age_band", age_band("vict_age"))
    cells = (
        weighted_gold(weather, known, ["weather_type"], ["age_band"])
        .groupBy("weather_type", "age_band")
        .agg(F.sum("crimes").alias("crimes"))
    )
    per_type = F.sum("crimes").over(Window.partitionBy("weather_type"))
    return cells.select("weather_type", "age_band", "crimes", (F.col("crimes") / per_type).alias("share"))


VICTIM_AGE_PROFILE_BY_WEATHER_SQL = f"""{GOLD_CTE}
SELECT weather_type, age_band, count(*) AS crimes,
       count(*) / sum(count(*)) OVER (PARTITION BY weather_type) AS share
FROM (SELECT weather_type, CASE WHEN vict_age <= 17 THEN '1-17' WHEN vict_age <= 29 THEN '18-29'
             WHEN vict_age <= 44 THEN '30-44' WHEN vict_age <= 64 THEN '45-64' ELSE '65+' END AS age_band
      FROM gold WHERE vict_age BETWEEN 1 AND 120)
GROUP BY weather_type, age_band"""


def weapon_use_by_weather_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of gold crimes with a weapon per (temp_type, weather_type)."""
    weather, crime = _silvers(spark, tables_dir)
    cells = (
        weighted_gold(
            weather, crime, ["temp_type", "weather_type"],
            crime_aggs={"armed": F.count("weapon_used_cd")},
        )
        .groupBy("temp_type", "weather_type")
        .agg(F.sum("crimes").alias("crimes"), F.sum("armed").alias("armed"))
    )
    return cells.withColumn("armed_share", F.col("armed") / F.col("crimes"))


WEAPON_USE_BY_WEATHER_SQL = f"""{GOLD_CTE}
SELECT temp_type, weather_type, count(*) AS crimes, count(weapon_used_cd) AS armed,
       count(weapon_used_cd) / count(*) AS armed_share
FROM gold GROUP BY ALL"""


def area_weather_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (place, police area): gold crimes, bad-weather and night shares, mean Celsius."""
    weather, crime = _silvers(spark, tables_dir)
    rows = weighted_gold(
        weather, crime, ["weather_type", "time_of_day", "temperature_celsius"], ["area"]
    )
    known_temp = F.col("temperature_celsius").isNotNull()
    agg = rows.groupBy("location_id", "area").agg(
        F.sum("crimes").alias("crimes"),
        F.sum(F.when(F.col("weather_type") == "bad", F.col("crimes")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("time_of_day") == "night", F.col("crimes")).otherwise(0)).alias("night"),
        F.sum(F.when(known_temp, F.col("temperature_celsius") * F.col("crimes"))).alias("temp_sum"),
        F.sum(F.when(known_temp, F.col("crimes"))).alias("temp_n"),
    )
    return agg.select(
        "location_id", "area", "crimes",
        (F.col("bad") / F.col("crimes")).alias("bad_share"),
        (F.col("night") / F.col("crimes")).alias("night_share"),
        (F.col("temp_sum") / F.col("temp_n")).alias("avg_temp_c"),
    )


AREA_WEATHER_PROFILE_SQL = f"""{GOLD_CTE}
SELECT location_id, area, count(*) AS crimes,
       avg(CASE WHEN weather_type = 'bad' THEN 1.0 ELSE 0.0 END) AS bad_share,
       avg(CASE WHEN time_of_day = 'night' THEN 1.0 ELSE 0.0 END) AS night_share,
       avg(temperature_celsius) AS avg_temp_c
FROM gold GROUP BY ALL"""


def category_by_temp_band_pivot_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per Crime_Category, one count column per temperature band."""
    weather, crime = _silvers(spark, tables_dir)
    rows = weighted_gold(weather, crime, ["temp_type"], ["Crime_Category"])
    pivot = rows.groupBy("Crime_Category").pivot("temp_type", TEMP_BANDS).agg(F.sum("crimes"))
    bands = [F.coalesce(F.col(b), F.lit(0)).cast("bigint").alias(b) for b in TEMP_BANDS]
    out = pivot.select("Crime_Category", *bands)
    return out.withColumn("total", F.col("cold") + F.col("mild") + F.col("hot"))


CATEGORY_BY_TEMP_BAND_PIVOT_SQL = f"""{GOLD_CTE}
SELECT Crime_Category, count(*) FILTER (WHERE temp_type = 'cold') AS cold,
       count(*) FILTER (WHERE temp_type = 'mild') AS mild,
       count(*) FILTER (WHERE temp_type = 'hot') AS hot, count(*) AS total
FROM gold GROUP BY ALL"""


# Copies of one row that are drawn together; bounds the arrays a task holds.
_COPIES_AT_ONCE = 1_024


def stratified_gold_sample(gold: DataFrame, fraction: float = 0.05, seed: int = 17) -> DataFrame:
    """Keep every gold row independently with probability ``fraction``.

    Identical rows are first counted with an aggregation combined map-side,
    so a group of copies holding a large share of gold never lands whole in
    one task.  For each distinct row with ``n`` copies the number kept is the
    number of copies ``j < n`` whose hash draw from (row, j, seed) falls
    below ``fraction``.  Draws depend only on the data and the seed, so
    the sample is the same on every run and task retry, and because every
    copy is drawn independently each category, null included, is sampled at
    the same fraction.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be between 0 and 1")
    cols = [F.col(f"`{c}`") for c in gold.columns]
    groups = gold.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).withColumn(
        "__h", F.xxhash64(*cols, F.lit(seed))
    )
    scale = float(1 << 30)

    def draw(j):
        return F.pmod(F.xxhash64(F.col("__h"), j), F.lit(1 << 30)) / F.lit(scale) < F.lit(fraction)

    chunks = groups.withColumn(
        "__from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("__n") - 1, F.lit(_COPIES_AT_ONCE).cast("bigint")))
    )
    copies = F.sequence(F.col("__from"), F.least(F.col("__from") + _COPIES_AT_ONCE, F.col("__n")) - 1)
    kept = chunks.withColumn("__k", F.size(F.filter(copies, draw))).where(F.col("__k") > 0)
    return kept.select(
        F.explode(F.array_repeat(F.struct(*cols), F.col("__k"))).alias("__row")
    ).select(*[F.col("__row").getField(c).alias(c) for c in gold.columns])


def stratified_gold_sample_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_gold_sample(gold_from_tables(spark, tables_dir))
