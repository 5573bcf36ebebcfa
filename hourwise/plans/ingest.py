"""Weather ingestion: fetch slices, staged replies, bronze records and fetch reports.

The fetch range is cut into fixed-width slices per place, one history-API
request per slice.  Replies are staged as a table (one row per attempt);
everything downstream reads the staged copy, so no action repeats a request.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.temporal import DAY, HOUR
from hourwise.functions.text import redact_api_key
from hourwise.schemas import WEATHER_RECORD_DDL
from hourwise.session import ensure_utc, table_path
from hourwise.sources.sinks import StagedLayer, _fs, discard_staging, publish, stage_layer
from hourwise.sources.tables import read_table, require_non_empty

# The first hour ever fetched: 2023-12-01 00:00 UTC.
DEFAULT_START = 1701388800
DEFAULT_WIDTH_DAYS = 5
# End of the test span: 2025-12-01 00:00 UTC.
SPAN_END_EXCLUSIVE = 1764547200

SLICE_KEYS = ["location_id", "slice_start", "slice_end"]


def time_range_slices(locations: DataFrame, start: int = DEFAULT_START, end: int | None = None,
                      width_days: int = DEFAULT_WIDTH_DAYS) -> DataFrame:
    """Consecutive slices [start + k*w, min(start + (k+1)*w, end)] for every place.

    ``end`` defaults to the current time, fixed once here on the driver so
    every task of the run sees the same range.
    """
    if width_days <= 0:
        raise ValueError("slice width must be positive")
    end = int(time.time()) if end is None else int(end)
    width = int(width_days) * DAY
    places = locations.select("location_id")
    if start >= end:
        return places.where(F.lit(False)).select("location_id", F.lit(0).cast("bigint").alias("slice_start"),
                                                 F.lit(0).cast("bigint").alias("slice_end"))
    n = -(-(end - start) // width)
    k = F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("k")
    s = places.select("location_id", k).select(
        "location_id", (F.lit(start) + F.col("k").cast("bigint") * width).alias("slice_start")
    )
    return s.withColumn("slice_end", F.least(F.col("slice_start") + width, F.lit(end)).cast("bigint"))


def time_range_slices_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_range_slices(read_table(spark, tables_dir, "locations"), DEFAULT_START, SPAN_END_EXCLUSIVE)


def fetch_request_table(slices: DataFrame, locations: DataFrame) -> DataFrame:
    """One request per place and slice; the API key is never a column."""
    return slices.join(locations.select("location_id", "lat", "lon"), "location_id").select(
        "location_id", "lat", "lon", F.lit("hour").alias("type"),
        F.col("slice_start").alias("start"), F.col("slice_end").alias("end"),
    )


def fetch_request_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    locations = read_table(spark, tables_dir, "locations")
    return fetch_request_table(time_range_slices(locations, DEFAULT_START, SPAN_END_EXCLUSIVE), locations)


def reply_list() -> Column:
    """The ``list`` array of a reply body as raw JSON texts; null unless the body is one object holding an array ``list``.

    The body is read as the only element of an array, so text after the
    object makes it unreadable or a second element.
    """
    bodies = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), "array<struct<list:array<string>>>")
    return F.when(F.size(bodies) == 1, F.get(bodies, 0).getField("list"))


def reply_ok() -> Column:
    """A reply counts when the status is 200 and the body holds an array named ``list``."""
    return (F.col("http_status") == 200) & reply_list().isNotNull()


def bronze_records(replies: DataFrame) -> DataFrame:
    """One bronze row per element of each counted reply's list, repeats and extra fields kept."""
    elements = replies.where(reply_ok()).select(
        "location_id", "request_id", F.explode(reply_list()).alias("record")
    )
    parsed = F.from_json(F.col("record"), WEATHER_RECORD_DDL)
    first = F.get(parsed.getField("weather"), 0)
    return elements.select(
        "location_id", "request_id",
        parsed.getField("dt").alias("dt"),
        parsed.getField("main").getField("temp").alias("temp"),
        parsed.getField("clouds").getField("all").alias("cloudiness"),
        first.getField("main").alias("weather_main"),
        first.getField("description").alias("weather_description"),
        "record",
    )


def failed_attempts(replies: DataFrame) -> DataFrame:
    """Attempts that did not count, with the API key removed from the error."""
    return replies.where(~F.coalesce(reply_ok(), F.lit(False))).select(
        "request_id", *SLICE_KEYS, "attempt", "fetched_at", "http_status", redact_api_key("error").alias("error")
    )


def weather_bronze_ingest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze records of all counted replies; fails when no reply counts."""
    ensure_utc(spark)
    replies = read_table(spark, tables_dir, "weather_responses")
    require_non_empty(replies.where(reply_ok()), f"counted replies of {table_path(tables_dir, 'weather_responses')}")
    return bronze_records(replies)


def run_weather_bronze(replies: DataFrame, out_path: str) -> tuple[StagedLayer, DataFrame]:
    """Write bronze from staged replies, replacing ``out_path`` whole.

    Fails, leaving the previous bronze untouched, when no record was
    fetched.  Returns the written layer and the failed attempts.
    """
    staged = stage_layer(bronze_records(replies), out_path, "parquet")
    publish(replies.sparkSession, staged)
    return staged, failed_attempts(replies)


class FetchIncompleteError(RuntimeError):
    """Raised in strict mode when some slices got no counted reply."""


def weather_bronze_job(
    spark: SparkSession,
    locations: DataFrame,
    url: str,
    api_key: str,
    replies_out: str,
    bronze_out: str,
    *,
    start: int = DEFAULT_START,
    end: int | None = None,
    width_days: int = DEFAULT_WIDTH_DAYS,
    concurrency: int = 8,
    timeout: float = 30.0,
    transport=None,
    strict: bool = False,
) -> tuple[StagedLayer, DataFrame]:
    """Fetch every slice of every place, stage the replies, and write bronze.

    Replies are written once to ``replies_out`` and everything after reads
    that staged copy, so no action repeats a request.  Failed slices are
    returned (redacted) for retry; with ``strict`` any failed slice aborts
    the run before bronze is touched.  Bronze is replaced only when at least
    one record was fetched.
    """
    from hourwise.sources.http import fetch_replies, urllib_transport

    ensure_utc(spark)
    requests = fetch_request_table(time_range_slices(locations, start, end, width_days), locations)
    replies = fetch_replies(requests, url, api_key, transport=transport or urllib_transport,
                            concurrency=concurrency, timeout=timeout)
    staged_replies = replies.withColumn(
        "request_id", F.xxhash64("location_id", "slice_start", "slice_end", "attempt", "fetched_at")
    )
    publish(spark, stage_layer(staged_replies, replies_out, allow_empty=True))
    stored = spark.read.parquet(replies_out)
    failed = failed_slice_report(stored)
    if strict and not failed.isEmpty():
        raise FetchIncompleteError(f"some slices got no usable reply; see {replies_out}")
    layer, _ = run_weather_bronze(stored, bronze_out)
    return layer, failed


def failed_slice_report(replies: DataFrame) -> DataFrame:
    """Slices without any counted attempt: attempts, last status and redacted last error."""
    ok = F.coalesce(reply_ok(), F.lit(False))
    last = F.max_by(F.struct(F.col("http_status"), F.col("error")), F.struct(F.col("fetched_at"), F.col("request_id")))
    agg = replies.groupBy(*SLICE_KEYS).agg(
        F.count(F.lit(1)).alias("attempts"), F.max(ok.cast("int")).alias("__ok"), last.alias("__last")
    )
    return agg.where(F.col("__ok") == 0).select(
        *SLICE_KEYS, "attempts", F.col("__last.http_status").alias("last_status"),
        redact_api_key(F.col("__last.error")).alias("last_error"),
    )


def failed_slice_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failed_slice_report(read_table(spark, tables_dir, "weather_responses"))


def fetch_error_redaction_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = read_table(spark, tables_dir, "weather_responses").where(F.col("error").isNotNull())
    return r.select("request_id", "http_status", redact_api_key("error").alias("error_redacted"))


def weather_slice_coverage(replies: DataFrame) -> DataFrame:
    """Per place: slices requested and served, records, distinct, repeated and off-hour dts."""
    slices = replies.groupBy("location_id").agg(
        F.count_distinct(F.col("slice_start"), F.col("slice_end")).alias("slices"),
        F.count_distinct(F.when(reply_ok(), F.struct("slice_start", "slice_end"))).alias("ok_slices"),
    )
    elements = replies.where(reply_ok()).select(
        "location_id", F.explode(reply_list()).alias("record")
    ).select("location_id", F.from_json("record", "dt bigint").getField("dt").alias("dt"))
    records = elements.groupBy("location_id").agg(F.count(F.lit(1)).alias("records"))
    per_dt = elements.where(F.col("dt").isNotNull()).groupBy("location_id", "dt").agg(F.count(F.lit(1)).alias("n"))
    dts = per_dt.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("distinct_dt"),
        F.count_if(F.col("n") > 1).alias("repeated_dt"),
        F.count_if(F.pmod(F.col("dt"), F.lit(HOUR)) != 0).alias("off_hour_dt"),
    )
    out = slices.join(records, "location_id", "left").join(dts, "location_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "location_id", "slices", "ok_slices",
        F.coalesce("records", zero).alias("records"), F.coalesce("distinct_dt", zero).alias("distinct_dt"),
        F.coalesce("repeated_dt", zero).alias("repeated_dt"), F.coalesce("off_hour_dt", zero).alias("off_hour_dt"),
    )


def weather_slice_coverage_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_slice_coverage(read_table(spark, tables_dir, "weather_responses"))


def slice_gaps(replies: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per requested slice: its on-the-hour instants (half-open span) that bronze lacks.

    Each slice expands to the hours of its span (bounded by the slice
    width); an anti-join on (place, hour) against bronze keys leaves the
    missing ones, which are counted per slice.  The join key has one value
    per hour, so a place holding much of the data does not skew it.  Slices
    whose every attempt failed are flagged, so they can be re-requested.
    """
    keyed = replies.where(
        F.col("location_id").isNotNull() & F.col("slice_start").isNotNull() & F.col("slice_end").isNotNull()
    )
    first = F.col("slice_start") + F.pmod(-F.col("slice_start"), F.lit(HOUR))
    slices = keyed.groupBy(*SLICE_KEYS).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(F.coalesce(reply_ok(), F.lit(False))).alias("fetched_ok"),
    ).withColumn("first_hour", first)
    spans = F.col("first_hour") < F.col("slice_end")
    hours = slices.where(spans).select(
        *SLICE_KEYS, F.explode(F.sequence("first_hour", F.col("slice_end") - 1, F.lit(HOUR).cast("bigint"))).alias("dt")
    )
    have = bronze.where(F.col("dt").isNotNull()).select("location_id", "dt")
    missing = hours.join(have, ["location_id", "dt"], "left_anti").groupBy(*SLICE_KEYS).agg(
        F.count(F.lit(1)).alias("missing_hours"), F.min("dt").alias("first_missing"), F.max("dt").alias("last_missing")
    )
    expected = F.when(spans, F.floor((F.col("slice_end") - F.col("first_hour") + HOUR - 1) / HOUR)).otherwise(0)
    return slices.join(missing, SLICE_KEYS, "left").select(
        *SLICE_KEYS, "attempts", "fetched_ok", expected.cast("bigint").alias("hours"),
        F.coalesce("missing_hours", F.lit(0).cast("bigint")).alias("missing_hours"), "first_missing", "last_missing",
    )


def weather_fetch_gaps_by_slice_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slice_gaps(read_table(spark, tables_dir, "weather_responses"), read_table(spark, tables_dir, "weather_obs"))


def slice_refetch_plan(replies: DataFrame, bronze: DataFrame, locations: DataFrame) -> DataFrame:
    """Requests worth sending again: slices without a counted reply or with hours missing from bronze."""
    gaps = slice_gaps(replies, bronze).where(~F.col("fetched_ok") | (F.col("missing_hours") > 0))
    return fetch_request_table(gaps.select(*SLICE_KEYS), locations.select("location_id", "lat", "lon").distinct())


def slice_refetch_plan_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slice_refetch_plan(*[read_table(spark, tables_dir, t) for t in ("weather_responses", "weather_obs", "locations")])


# ----------------------------------------------------------------------------
# Resumable ingestion
# ----------------------------------------------------------------------------

def _committed(spark: SparkSession, root: str, part: str, ddl: str) -> DataFrame:
    fs, p = _fs(spark, root)
    if not fs.exists(p) or not fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{root}/batch-*/{part}")):
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(f"{root}/batch-*/{part}")


def resumable_bronze(spark: SparkSession, root: str) -> DataFrame:
    """All bronze records committed so far under ``root``."""
    from hourwise.schemas import WEATHER_BRONZE_DDL

    return _committed(spark, root, "records", WEATHER_BRONZE_DDL)


def done_slices(spark: SparkSession, root: str) -> DataFrame:
    return _committed(spark, root, "slices", "location_id bigint, slice_start bigint, slice_end bigint")


def run_resumable_ingest(
    spark: SparkSession,
    slices: DataFrame,
    fetch,
    root: str,
    *,
    batches: int = 8,
    stop_after: int | None = None,
) -> int:
    """Ingest pending slices in ``batches`` hash groups, committing each group atomically.

    ``fetch(pending_slices) -> replies`` returns reply rows (as staged
    replies: request_id, slice keys, http_status, body, ...); it is run once
    per group and its result written before use.  A group's records and the
    keys of its slices that got a counted reply are written together into
    one staging folder and renamed to ``root/batch-<id>`` in a single step, so a slice is either done with all its records or pending
    with none.  Done slices are skipped on the next start; slices without a
    counted reply stay pending and are fetched again.  ``stop_after`` ends
    the run after that many groups (an interruption).  Returns the number of
    groups committed.
    """
    ensure_utc(spark)
    committed = 0
    for group in range(batches):
        if stop_after is not None and committed >= stop_after:
            break
        pending = slices.select(*SLICE_KEYS).join(done_slices(spark, root), SLICE_KEYS, "left_anti").where(
            F.pmod(F.xxhash64(*SLICE_KEYS), F.lit(batches)) == group
        )
        staging = f"{root}/_staging-{uuid.uuid4().hex[:12]}"
        # The replies are written once and both outputs are read from that
        # copy, so each request is sent once and records and done slices
        # always agree.
        fetched = stage_layer(fetch(pending).join(pending, SLICE_KEYS, "left_semi"), f"{staging}/replies", allow_empty=True)
        if fetched.rows == 0:
            discard_staging(spark, staging)
            continue
        fs, _ = _fs(spark, staging)
        jpath = spark._jvm.org.apache.hadoop.fs.Path
        fs.rename(jpath(fetched.staging), jpath(fetched.target))
        replies = spark.read.parquet(fetched.target)
        recs = stage_layer(bronze_records(replies), f"{staging}/records", allow_empty=True)
        ok = replies.where(reply_ok()).select(*SLICE_KEYS).distinct()
        done = stage_layer(ok, f"{staging}/slices", allow_empty=True)
        fs.rename(jpath(recs.staging), jpath(recs.target))
        fs.rename(jpath(done.staging), jpath(done.target))
        if done.rows == 0:
            discard_staging(spark, staging)
            continue
        if not fs.rename(jpath(staging), jpath(f"{root}/batch-{uuid.uuid4().hex[:12]}")):
            raise OSError(f"could not commit ingest batch under {root}")
        committed += 1
    return committed


def staged_reply_fetcher(replies: DataFrame):
    """A fetch function that serves already-staged replies for the requested slices."""
    return lambda pending: replies.join(pending.select(*SLICE_KEYS), SLICE_KEYS, "left_semi")


def weather_ingest_resume_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resumable ingestion over the staged replies, run to completion in a fresh folder."""
    from hourwise.session import run_dir

    replies = read_table(spark, tables_dir, "weather_responses")
    slices = replies.select(*SLICE_KEYS).distinct()
    root = run_dir(spark, "weather-ingest")
    run_resumable_ingest(spark, slices, staged_reply_fetcher(replies), root)
    return resumable_bronze(spark, root)


REPLY_OK_SQL = """(http_status = 200 AND json_type(try(CAST(body AS JSON))) = 'OBJECT'
   AND json_type(try(CAST(body AS JSON)), '$.list') = 'ARRAY')"""

WEATHER_BRONZE_INGEST_SQL = f"""
WITH ok AS (SELECT location_id, request_id, CAST(body AS JSON) AS j FROM weather_responses WHERE {REPLY_OK_SQL}),
e AS (SELECT location_id, request_id, unnest(json_extract(j, '$.list[*]')) AS rec FROM ok)
SELECT location_id, request_id, CAST(json_extract(rec, '$.dt') AS BIGINT) AS dt,
       CAST(json_extract(rec, '$.main.temp') AS DOUBLE) AS temp,
       CAST(json_extract(rec, '$.clouds.all') AS BIGINT) AS cloudiness,
       json_extract_string(rec, '$.weather[0].main') AS weather_main,
       json_extract_string(rec, '$.weather[0].description') AS weather_description,
       CAST(rec AS VARCHAR) AS record
FROM e"""

TIME_RANGE_SLICES_SQL = """
SELECT location_id, 1701388800 + k * 432000 AS slice_start, least(1701388800 + (k + 1) * 432000, 1764547200) AS slice_end
FROM locations, range(0, CAST(ceil((1764547200 - 1701388800) / 432000.0) AS BIGINT)) t(k)"""

FETCH_REQUEST_TABLE_SQL = f"""
SELECT s.location_id, l.lat, l.lon, 'hour' AS type, s.slice_start AS start, s.slice_end AS "end"
FROM ({TIME_RANGE_SLICES_SQL}) s JOIN locations l USING (location_id)"""

_REDACT_SQL = """regexp_replace({c}, '(appid=)[^&\\s)''"]*', '\\1***', 'g')"""

FAILED_SLICE_REPORT_SQL = f"""
SELECT location_id, slice_start, slice_end, count(*) AS attempts,
       arg_max(http_status, (fetched_at, request_id)) AS last_status,
       {_REDACT_SQL.format(c="arg_max(error, (fetched_at, request_id))")} AS last_error
FROM weather_responses GROUP BY location_id, slice_start, slice_end
HAVING NOT bool_or(coalesce({REPLY_OK_SQL}, false))"""

FETCH_ERROR_REDACTION_SQL = f"""
SELECT request_id, http_status, {_REDACT_SQL.format(c="error")} AS error_redacted
FROM weather_responses WHERE error IS NOT NULL"""

WEATHER_SLICE_COVERAGE_SQL = f"""
WITH r AS (SELECT *, coalesce({REPLY_OK_SQL}, false) AS ok FROM weather_responses),
e AS (SELECT location_id, CAST(json_extract(unnest(json_extract(CAST(body AS JSON), '$.list[*]')), '$.dt') AS BIGINT) AS dt
      FROM r WHERE ok),
s AS (SELECT location_id, count(DISTINCT (slice_start, slice_end)) AS slices,
             count(DISTINCT (slice_start, slice_end)) FILTER (WHERE ok) AS ok_slices FROM r GROUP BY location_id),
rc AS (SELECT location_id, count(*) AS records FROM e GROUP BY location_id),
d AS (SELECT location_id, count(*) AS distinct_dt, count(*) FILTER (WHERE n > 1) AS repeated_dt,
             count(*) FILTER (WHERE dt % 3600 <> 0) AS off_hour_dt
      FROM (SELECT location_id, dt, count(*) AS n FROM e WHERE dt IS NOT NULL GROUP BY ALL) GROUP BY location_id)
SELECT s.location_id, s.slices, s.ok_slices, coalesce(rc.records, 0) AS records, coalesce(d.distinct_dt, 0) AS distinct_dt,
       coalesce(d.repeated_dt, 0) AS repeated_dt, coalesce(d.off_hour_dt, 0) AS off_hour_dt
FROM s LEFT JOIN rc USING (location_id) LEFT JOIN d USING (location_id)"""

# Reference SQL (DuckDB) for the hours of each requested slice missing from bronze.
WEATHER_FETCH_GAPS_BY_SLICE_SQL = f"""
WITH r AS (SELECT *, coalesce({REPLY_OK_SQL}, false) AS ok FROM weather_responses
           WHERE location_id IS NOT NULL AND slice_start IS NOT NULL AND slice_end IS NOT NULL),
s AS (SELECT location_id, slice_start, slice_end, count(*) AS attempts, bool_or(ok) AS fetched_ok,
             slice_start + (((-slice_start) % {HOUR}) + {HOUR}) % {HOUR} AS first_hour
      FROM r GROUP BY location_id, slice_start, slice_end),
h AS (SELECT location_id, slice_start, slice_end, unnest(range(first_hour, slice_end, {HOUR})) AS dt
      FROM s WHERE first_hour < slice_end),
m AS (SELECT location_id, slice_start, slice_end, count(*) AS missing_hours, min(dt) AS first_missing, max(dt) AS last_missing
      FROM h WHERE NOT EXISTS (SELECT 1 FROM weather_obs w WHERE w.location_id = h.location_id AND w.dt = h.dt)
      GROUP BY ALL)
SELECT s.location_id, s.slice_start, s.slice_end, s.attempts, s.fetched_ok,
       CASE WHEN first_hour < slice_end THEN (slice_end - first_hour + {HOUR - 1}) // {HOUR} ELSE 0 END AS hours,
       coalesce(m.missing_hours, 0) AS missing_hours, m.first_missing, m.last_missing
FROM s LEFT JOIN m USING (location_id, slice_start, slice_end)"""

SLICE_REFETCH_PLAN_SQL = f"""
SELECT g.location_id, l.lat, l.lon, 'hour' AS type, g.slice_start AS start, g.slice_end AS "end"
FROM ({WEATHER_FETCH_GAPS_BY_SLICE_SQL}) g
JOIN (SELECT DISTINCT location_id, lat, lon FROM locations) l USING (location_id)
WHERE NOT g.fetched_ok OR g.missing_hours > 0"""
