"""Slicing, fetching, bronze parsing and resumable ingestion on made-up replies."""

import json
import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from hourwise.plans import ingest
from hourwise.schemas import WEATHER_RESPONSES_DDL
from hourwise.sources.http import fetch_replies
from hourwise.sources.sinks import EmptyWriteError, parquet_sink
from hourwise.sources.tables import read_table

KEY = "made-up-key-0000"  # a made-up API key


def places(spark):
    return spark.createDataFrame([(1, 10.0, 20.0), (2, -5.5, 3.25)], "location_id bigint, lat double, lon double")


def test_slices_tile_the_range(spark, sf0001):
    s = ingest.time_range_slices_from_tables(spark, sf0001).orderBy("slice_start").collect()
    assert len(s) == 147
    assert s[0].slice_start == 1701388800 and s[-1].slice_end == 1764547200
    assert all(a.slice_end == b.slice_start for a, b in zip(s, s[1:]))
    assert s[-1].slice_end - s[-1].slice_start == 86400


def test_slices_small_cases(spark):
    got = ingest.time_range_slices(places(spark), 1701388800, 1702425600, 5).where("location_id = 1")
    assert [r.slice_end for r in got.orderBy("slice_start").collect()] == [1701820800, 1702252800, 1702425600]
    assert ingest.time_range_slices(places(spark), 100, 100, 5).count() == 0
    assert ingest.time_range_slices(places(spark), 200, 100, 5).count() == 0
    with pytest.raises(ValueError):
        ingest.time_range_slices(places(spark), 0, 100, 0)


def test_request_table_never_holds_the_key(spark):
    req = ingest.fetch_request_table(ingest.time_range_slices(places(spark), 0, 864000, 5), places(spark))
    assert req.columns == ["location_id", "lat", "lon", "type", "start", "end"]
    assert KEY not in str(req.collect())


def record(dt, temp=280.0, **extra):
    return {"dt": dt, "main": {"temp": temp}, "clouds": {"all": 5},
            "weather": [{"main": "Clear", "description": "clear sky"}], **extra}


def made_up_transport(url, params, timeout):
    """Invented API: slices starting on an odd multiple of the width fail with the key in the URL."""
    start, end = int(params["start"]), int(params["end"])
    if (start // 432000) % 2:
        return 500, '{"cod":500}', f"HTTPError: 500 for url: {url}?start={start}&appid={params['appid']}"
    recs = [record(dt) for dt in range(start, end + 1, 3600)]
    return 200, json.dumps({"cod": "200", "cnt": len(recs), "list": recs}), None


def test_fetch_stages_replies_and_redacts(spark):
    req = ingest.fetch_request_table(ingest.time_range_slices(places(spark), 0, 4 * 432000, 5), places(spark))
    replies = fetch_replies(req, "https://weather.invalid/history", KEY, transport=made_up_transport, concurrency=3)
    rows = replies.collect()
    assert len(rows) == 8
    assert all(KEY not in (r.error or "") and KEY not in (r.body or "") for r in rows)
    assert sum(r.http_status == 500 for r in rows) == 4
    assert all("appid=***" in r.error for r in rows if r.http_status == 500)


def test_a_reply_that_echoes_the_key_is_stored_without_it(spark):
    # an invented API that repeats its request in the reply
    def echo(url, params, timeout):
        return 200, json.dumps({"request": f"appid={params['appid']}", "key": params["appid"], "list": []}), None

    req = ingest.fetch_request_table(ingest.time_range_slices(places(spark), 0, 432000, 5), places(spark))
    bodies = [r.body for r in fetch_replies(req, "https://weather.invalid/history", KEY, transport=echo).collect()]
    assert len(bodies) == 2 and KEY not in str(bodies) and all(json.loads(b)["list"] == [] for b in bodies)


# Made-up staged replies: good, duplicate-hour, empty list, and several bad shapes.
REPLIES = [
    (1, 1, 0, 7200, 1, 200, None, json.dumps({"cnt": 3, "list": [record(0), record(3600, visibility=9000), record(7200)]})),
    (2, 1, 7200, 10800, 1, 200, None, json.dumps({"list": [record(7200), record(10800, temp=None)]})),
    (3, 1, 10800, 14400, 1, 200, None, json.dumps({"list": []})),
    (4, 1, 14400, 18000, 1, 200, None, "{}"),
    (5, 1, 18000, 21600, 1, 404, "HTTPError: 404 for url: /h?appid=secret", json.dumps({"cod": "404"})),
    (6, 1, 21600, 25200, 1, None, "ReadTimeout (url: /h?appid=secret)", None),
    (7, 1, 21600, 25200, 2, 200, None, json.dumps({"list": [{"dt": 21600, "weather": []}]})),
    (8, 2, 0, 7200, 1, 200, None, "not json"),
    (9, 2, 0, 7200, 2, 500, None, json.dumps({"list": [record(0)]})),
    (10, 2, 0, 7200, 3, 200, None, json.dumps({"list": [record(0)]}) + " and more"),
    (11, 2, 0, 7200, 4, 200, None, json.dumps({"list": [record(0)]}) + ',{"list": []}'),
]


def replies_df(spark):
    rows = [(rid, loc, s, e, a, None, st, err, body) for rid, loc, s, e, a, st, err, body in REPLIES]
    df = spark.createDataFrame(rows, WEATHER_RESPONSES_DDL)
    return df.withColumn("fetched_at", F.timestamp_seconds(F.col("request_id") * 60))


def test_bronze_records_from_replies(spark):
    got = ingest.bronze_records(replies_df(spark)).collect()
    by_req = {}
    for r in got:
        by_req.setdefault(r.request_id, []).append(r)
    assert sorted(by_req) == [1, 2, 7]
    assert len(by_req[1]) == 3 and len(by_req[2]) == 2
    assert [r.dt for r in got].count(7200) == 2  # the shared slice endpoint comes twice
    assert "visibility" in json.loads(by_req[1][1].record)
    assert by_req[2][1].temp is None
    assert by_req[7][0].weather_main is None and by_req[7][0].dt == 21600


def test_bronze_not_written_without_records(spark, scratch):
    out = os.path.join(scratch, "bronze")
    parquet_sink(spark.range(4).toDF("previous"), out)
    failing = replies_df(spark).where(F.col("request_id").isin(3, 4, 5, 6, 8, 9, 10, 11))
    with pytest.raises(EmptyWriteError):
        ingest.run_weather_bronze(failing, out)
    assert spark.read.parquet(out).columns == ["previous"]
    staged, failed = ingest.run_weather_bronze(replies_df(spark), out)
    assert staged.rows == 6
    assert "secret" not in str(failed.collect())


def test_failed_slices_and_coverage(spark):
    r = replies_df(spark)
    failed = {(x.location_id, x.slice_start): x for x in ingest.failed_slice_report(r).collect()}
    assert set(failed) == {(1, 14400), (1, 18000), (2, 0)}
    assert failed[(2, 0)].attempts == 4 and failed[(2, 0)].last_status == 200
    assert failed[(1, 18000)].last_error == "HTTPError: 404 for url: /h?appid=***"
    cov = {x.location_id: x for x in ingest.weather_slice_coverage(r).collect()}
    assert (cov[1].slices, cov[1].ok_slices, cov[1].records) == (6, 4, 6)
    assert (cov[1].distinct_dt, cov[1].repeated_dt, cov[1].off_hour_dt) == (5, 1, 0)


def test_resumable_ingest_equals_one_run(spark, scratch):
    replies = replies_df(spark)
    slices = replies.select(*ingest.SLICE_KEYS).distinct()
    root = os.path.join(scratch, "resume")
    fetch = ingest.staged_reply_fetcher(replies)
    first = ingest.run_resumable_ingest(spark, slices, fetch, root, batches=4, stop_after=1)
    assert first == 1
    ingest.run_resumable_ingest(spark, slices, fetch, root, batches=4)
    ingest.run_resumable_ingest(spark, slices, fetch, root, batches=4)  # nothing left but failures
    assert spark_rows(ingest.resumable_bronze(spark, root)) == spark_rows(ingest.bronze_records(replies))


def test_resumable_ingest_retries_pending_slices(spark, scratch):
    replies = replies_df(spark)
    slices = replies.select(*ingest.SLICE_KEYS).distinct()
    root = os.path.join(scratch, "retry")
    # first start: the API answers only attempt-1 replies; the later retry succeeds
    ingest.run_resumable_ingest(spark, slices, ingest.staged_reply_fetcher(replies.where("attempt = 1")), root, batches=2)
    done = {(r.location_id, r.slice_start) for r in ingest.done_slices(spark, root).collect()}
    assert (1, 21600) not in done
    ingest.run_resumable_ingest(spark, slices, ingest.staged_reply_fetcher(replies), root, batches=2)
    done = {(r.location_id, r.slice_start) for r in ingest.done_slices(spark, root).collect()}
    assert (1, 21600) in done
    assert ingest.resumable_bronze(spark, root).where("dt = 21600").count() == 1


def test_staged_table_ingest_matches_direct(spark, sf0001):
    direct = ingest.weather_bronze_ingest_from_tables(spark, sf0001)
    resumed = ingest.weather_ingest_resume_from_tables(spark, sf0001)
    assert spark_rows(direct) == spark_rows(resumed)
    assert direct.count() > 0 and read_table(spark, sf0001, "weather_responses").count() > 0


def test_bronze_job_end_to_end_and_strict_mode(spark, scratch):
    replies_out, bronze_out = os.path.join(scratch, "replies"), os.path.join(scratch, "bronze")
    layer, failed = ingest.weather_bronze_job(
        spark, places(spark), "https://weather.invalid/history", KEY, replies_out, bronze_out,
        start=0, end=4 * 432000, transport=made_up_transport, concurrency=2,
    )
    assert layer.rows == spark.read.parquet(bronze_out).count() > 0
    assert failed.count() == 4 and KEY not in str(failed.collect())
    with pytest.raises(ingest.FetchIncompleteError):
        ingest.weather_bronze_job(
            spark, places(spark), "https://weather.invalid/history", KEY, os.path.join(scratch, "r2"),
            os.path.join(scratch, "b2"), start=0, end=4 * 432000, transport=made_up_transport, strict=True,
        )
    assert not os.path.exists(os.path.join(scratch, "b2"))


def test_refetch_plan_lists_failed_and_incomplete_slices(spark):
    bronze = spark.createDataFrame([(1, t) for t in (0, 3600, 7200, 7200)], "location_id long, dt long")
    plan = ingest.slice_refetch_plan(replies_df(spark), bronze, places(spark))
    assert plan.columns == ["location_id", "lat", "lon", "type", "start", "end"]
    # the first two slices of place 1 are complete
    assert sorted((r.location_id, r.start) for r in plan.collect()) == [
        (1, 10800), (1, 14400), (1, 18000), (1, 21600), (2, 0),
    ]
