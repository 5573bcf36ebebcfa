"""Fill holes in bronze and gold once failed weather fetches have been repeated.

Only the hours that bronze lacked are joined to the crimes, and the rows they
add are appended to gold; what is there already stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.operators.latest import latest_per_key
from hourwise.operators.tables import broadcast_if_small
from hourwise.plans.crime import CRIME_SILVER_SQL, crime_silver
from hourwise.plans.gold import hourly_join
from hourwise.plans.ingest import REPLY_OK_SQL, reply_list, reply_ok
from hourwise.plans.weather import WEATHER_SILVER_SQL, weather_silver
from hourwise.schemas import WEATHER_OBS_DDL
from hourwise.session import ensure_utc, run_dir
from hourwise.sources.sinks import append_together, finish_appends, parquet_sink
from hourwise.sources.tables import read_table


def recovered_records(replies: DataFrame, bronze: DataFrame) -> DataFrame:
    """Records of counted replies for hours that bronze lacks, one for each place and time, shaped like bronze.

    The attempt fetched last wins, then the greater request number, then the
    later element of its list.  Records without a time are left out.
    """
    elements = replies.where(reply_ok()).select(
        "location_id", "fetched_at", "request_id", F.posexplode(reply_list()).alias("place", "record")
    )
    parsed = elements.withColumn("r", F.from_json("record", WEATHER_OBS_DDL))
    known = ("location_id", "fetched_at")
    records = parsed.select(
        "request_id", "place", *[F.col(c) if c in known else F.col(f"r.{c}").alias(c) for c in bronze.columns]
    ).where("dt is not null")
    newest = latest_per_key(records, ["location_id", "dt"], "fetched_at", [F.col("request_id"), F.col("place")])
    return newest.join(bronze.select("location_id", "dt"), ["location_id", "dt"], "left_anti").select(bronze.columns)


def backfill_gold(spark: SparkSession, replies: DataFrame, reports: DataFrame, bronze_path: str, gold_path: str, log: str) -> DataFrame:
    """Append the recovered records to bronze and the rows they gain to gold; returns those rows.

    Both appends happen once or not at all: ``log`` is a folder of this job's
    own, where a run that ended midway is completed by the next.  Run again
    with the same replies, it finds nothing left to recover.
    """
    ensure_utc(spark)
    layers = {"bronze": bronze_path, "gold": gold_path}
    finish_appends(spark, log, layers)
    bronze, gold = spark.read.parquet(bronze_path), spark.read.parquet(gold_path)
    recovered = recovered_records(replies, bronze).checkpoint()
    if recovered.isEmpty():
        return gold.limit(0)
    # A few recovered hours go to the crimes, which then stay where they are.
    gained = hourly_join(broadcast_if_small(weather_silver(recovered)), crime_silver(reports)).select(gold.columns)
    moved = append_together(spark, log, {"bronze": (recovered, bronze_path), "gold": (gained, gold_path)})
    return spark.read.schema(gold.schema).parquet(*moved["gold"])


def gold_backfill_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store bronze and gold as they are without the repeated fetches, then fill them from the stored replies."""
    ensure_utc(spark)
    obs, reports, replies = (read_table(spark, tables_dir, t) for t in ("weather_obs", "crime_reports", "weather_responses"))
    root = run_dir(spark, "gold-backfill")
    parquet_sink(obs, f"{root}/bronze")
    parquet_sink(hourly_join(weather_silver(obs), crime_silver(reports)), f"{root}/gold")
    return backfill_gold(spark, replies, reports, f"{root}/bronze", f"{root}/gold", f"{root}/log")


# Reference SQL (DuckDB): recovered records joined to the crimes of their hour.
GOLD_BACKFILL_SQL = f"""
WITH ok AS (SELECT location_id, request_id, fetched_at, json_extract(CAST(body AS JSON), '$.list[*]') AS list
            FROM weather_responses WHERE {REPLY_OK_SQL}),
e AS (SELECT location_id, request_id, fetched_at, unnest(list) AS rec, unnest(range(len(list))) AS place FROM ok),
n AS (SELECT *, CAST(json_extract(rec, '$.dt') AS BIGINT) AS dt FROM e WHERE json_extract(rec, '$.dt') IS NOT NULL
      AND json_type(rec, '$.dt') <> 'NULL'
      QUALIFY row_number() OVER (PARTITION BY location_id, dt ORDER BY fetched_at DESC, request_id DESC, place DESC) = 1),
w AS (SELECT location_id, dt, struct_pack(temp := CAST(json_extract(rec, '$.main.temp') AS DOUBLE)) AS main,
             struct_pack("all" := CAST(json_extract(rec, '$.clouds.all') AS BIGINT)) AS clouds,
             [struct_pack(main := json_extract_string(rec, '$.weather[0].main'),
                          description := json_extract_string(rec, '$.weather[0].description'))] AS weather
      FROM n WHERE NOT EXISTS (SELECT 1 FROM weather_obs o WHERE o.location_id = n.location_id AND o.dt = n.dt)),
ws AS ({WEATHER_SILVER_SQL.replace("FROM weather_obs", "FROM w")}), cs AS ({CRIME_SILVER_SQL})
SELECT ws.*, cs.* EXCLUDE (location_id, timestamp_unix, "timestamp", crm_cd, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4)
FROM ws JOIN cs ON ws.location_id = cs.location_id AND ws.timestamp_unix = cs.timestamp_unix"""
