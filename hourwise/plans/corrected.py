"""Corrected gold: every crime at most once, beside the weather of its true hour.

Plain gold reads the reports' clocks as UTC and keeps repeats on both sides.
Here the clock of a report is read in its place's time zone, repeated weather
records and older versions of a report are left out, and the calendar parts
and the labels that follow from them are those of the local clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.operators.changes import table_changes
from hourwise.operators.tables import broadcast_if_small
from hourwise.plans.crime import CRIME_REPORT_DEDUPE_SQL, CRIME_SILVER_SQL, crime_report_dedupe, crime_silver
from hourwise.plans.gold import GOLD_SQL, HOT_HOUR_ROWS, JOIN_KEYS, crimes_by_hour, gold_from_tables, hourly_join
from hourwise.plans.quality import CRIME_KEY_LOCAL_TZ_SQL
from hourwise.plans.weather import WEATHER_OBS_DEDUPE_SQL, WEATHER_SILVER_SQL, slim_weather, weather_obs_dedupe, weather_silver
from hourwise.session import ensure_utc, run_dir
from hourwise.sources.sinks import publish, stage_layer
from hourwise.sources.tables import read_table

_ZONE = "__zone"
_CLOCK = "__clock"
_NEWEST = "__newest"
_VERSION = "__version"


def _instant(clock: Column | str) -> Column:
    """Epoch seconds at which the timestamp ``clock`` was read off the place's own clock."""
    return F.unix_seconds(F.to_utc_timestamp(clock, F.col(_ZONE)))


def corrected_gold(
    weather: DataFrame, reports: DataFrame, locations: DataFrame, hot_key_rows: int | None = None,
    by_clock: DataFrame | None = None,
) -> DataFrame:
    """Gold with one row per report that has a weather record in its hour.

    ``timestamp`` stays the instant; ``year`` to ``hour``, ``time_of_day`` and
    ``season`` are local.  A clock hour that comes twice means the earlier
    instant, one that is skipped moves forward by the gap.  Places without a
    zone have no rows.  Repeated input rows change nothing.

    With ``by_clock``, the ``crimes_by_hour`` of the same reports, whole crimes
    stay in its partitions, and ``timestamp_unix`` is the hour the clock showed.
    """
    zones = broadcast_if_small(
        locations.where("tz_name is not null").groupBy("location_id").agg(F.min("tz_name").alias(_ZONE))
    )
    records = weather_silver(weather_obs_dedupe(slim_weather(weather)).join(zones, "location_id"), calendar_tz=F.col(_ZONE))
    if by_clock is not None:
        return _gold_by_clock(records, reports, zones, by_clock)
    # Busy hours are looked for among all versions of the reports, so that these need not be compared twice.
    every, crime = (
        crime_silver(rows).join(zones, "location_id").withColumn("timestamp_unix", _instant("timestamp")).drop(_ZONE)
        for rows in (reports, crime_report_dedupe(reports))
    )
    return hourly_join(records, crime, hot_key_rows, every)


def _gold_by_clock(records: DataFrame, reports: DataFrame, zones: DataFrame, crime: DataFrame) -> DataFrame:
    """Corrected gold in the partitions of ``crime``: the weather and a few columns of each report are sent there."""
    # Versions equal in report number and arrival are copies, so these columns tell in which hour the newest one is.
    newest = crime_report_dedupe(crime_silver(reports).select("dr_no", "ingested_at", *JOIN_KEYS))
    newest = newest.where("location_id is not null and timestamp_unix is not null")
    hours = newest.select(*JOIN_KEYS).distinct().join(zones, "location_id").select(
        "location_id", F.col("timestamp_unix").alias(_CLOCK),
        _instant(F.timestamp_seconds("timestamp_unix")).alias("timestamp_unix"),
    )
    shown = records.join(hours, JOIN_KEYS).withColumn("timestamp_unix", F.col(_CLOCK)).drop(_CLOCK)
    # A mark goes to the hour of each newest version. Marks and crimes meet in one aggregation, which leaves the crimes
    # where they are; a join on the report number would move them.
    marks = newest.select(*JOIN_KEYS, "dr_no", F.lit(True).alias(_NEWEST)).repartition(*JOIN_KEYS)
    keys = [*JOIN_KEYS, "dr_no"]
    version = F.struct("ingested_at", *[F.col(f"`{c}`") for c in crime.columns if c not in (*keys, "ingested_at")])
    reported = (
        crime.unionByName(marks, allowMissingColumns=True)
        .groupBy(*keys).agg(F.max(F.when(F.col(_NEWEST).isNull(), version)).alias(_VERSION), F.max(_NEWEST).alias(_NEWEST))
        .where(_NEWEST).select(*[F.col(c) if c in keys else F.col(_VERSION).getField(c).alias(c) for c in crime.columns])
    )
    return hourly_join(shown, reported)


def run_corrected_gold(spark: SparkSession, weather: DataFrame, reports: DataFrame, locations: DataFrame, out: str) -> DataFrame:
    """Replace the layer at ``out`` with corrected gold, whole; returns it as written."""
    ensure_utc(spark)
    publish(spark, stage_layer(corrected_gold(weather, reports, locations, HOT_HOUR_ROWS), out, allow_empty=True))
    return spark.read.parquet(out)


def _inputs(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, t) for t in ("weather_obs", "crime_reports", "locations")]


def gold_local_deduplicated_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_corrected_gold(spark, *_inputs(spark, tables_dir), f"{run_dir(spark, 'corrected-gold')}/gold")


def layer_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changes for readers of gold when they move from the plain to the corrected layer.

    Equal rows come from copies of one report, whose clocks show the same hour.
    So both versions are built and compared where the crimes of that hour are.
    """
    ensure_utc(spark)
    weather, reports, locations = _inputs(spark, tables_dir)
    crime = crimes_by_hour(crime_silver(reports))
    changes = table_changes(
        gold_from_tables(spark, tables_dir, crime), corrected_gold(weather, reports, locations, by_clock=crime)
    )
    return changes.withColumn("timestamp_unix", F.unix_seconds("timestamp"))


_WALL = "make_timestamp(dt * 1000000)"

# Reference SQL (DuckDB): gold on local clocks without repeats.
GOLD_LOCAL_DEDUPLICATED_SQL = f"""
WITH w AS (SELECT d.*, timezone(l.tz_name, timezone('UTC', {_WALL})) AS wall FROM ({WEATHER_OBS_DEDUPE_SQL}) d JOIN locations l USING (location_id)),
ws AS ({WEATHER_SILVER_SQL.replace(_WALL, "wall").replace('wall AS "timestamp"', f'{_WALL} AS "timestamp"').replace("FROM weather_obs", "FROM w")}),
r AS ({CRIME_REPORT_DEDUPE_SQL}),
s AS ({CRIME_SILVER_SQL.replace("FROM crime_reports", "FROM r")}),
k AS ({CRIME_KEY_LOCAL_TZ_SQL.replace("FROM crime_reports", "FROM r")})
SELECT ws.*, s.* EXCLUDE (location_id, timestamp_unix, "timestamp", crm_cd, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4)
FROM s JOIN k ON s.dr_no = k.dr_no JOIN ws ON ws.location_id = s.location_id AND ws.timestamp_unix = k.timestamp_unix"""

# Reference SQL (DuckDB): signed counts of the rows in which plain and corrected gold differ.
LAYER_CHANGES_SQL = f"""
SELECT * EXCLUDE (change), CAST(sum(change) AS BIGINT) AS copies_change
FROM (SELECT *, 1 AS change FROM ({GOLD_LOCAL_DEDUPLICATED_SQL}) UNION ALL SELECT *, -1 FROM ({GOLD_SQL}))
GROUP BY ALL HAVING sum(change) <> 0"""
