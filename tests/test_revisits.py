"""Repeat counting and re-fetch drift, checked against brute force on built rows."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from hourwise.operators.repeats import repeat_counts
from hourwise.plans import revisits

WEEK = 7 * 24 * 3600


def brute_repeats(rows, within):
    per_key = Counter()
    repeats = Counter()
    for key, t in rows:
        if t is None:
            continue
        per_key[key] += 1
        if any(k == key and u is not None and t - within <= u < t for k, u in rows):
            repeats[key] += 1
    return {k: (n, repeats[k]) for k, n in per_key.items()}


def _edge_rows():
    b = 40 * WEEK
    return [
        ("a", b), ("a", b),  # same instant: neither repeats the other
        ("a", b + WEEK), ("a", b + 2 * WEEK + 1),  # exactly one span apart; one second more
        ("b", b - 1), ("b", b),  # across a bucket edge
        ("b", b + WEEK - 1), ("b", b + WEEK - 1),  # two at a bucket's first instant after a close one
        ("c", None), ("c", 5),  # null time is left out
        (None, 100), (None, 200),  # null key is its own key
        ("d", -WEEK - 30), ("d", -WEEK + 30),  # before the epoch
        ("e", b + 3 * WEEK),  # alone
    ]


def _run(spark, rows, within):
    df = spark.createDataFrame(rows, "k string, t bigint")
    return {r["k"]: (r["events"], r["repeats"]) for r in repeat_counts(df, ["k"], "t", within).collect()}


def test_repeat_edges_match_brute_force(spark):
    rows = _edge_rows()
    assert _run(spark, rows, WEEK) == brute_repeats(rows, WEEK)


def test_repeat_random_and_hot_key_match_brute_force(spark):
    rng = random.Random(7)
    rows = [("hot", rng.randrange(0, 30 * WEEK, 600)) for _ in range(900)]
    rows += [(rng.choice(["x", "y", "z", None]), rng.choice([None, rng.randrange(0, 60 * WEEK, 3600)])) for _ in range(300)]
    for within in (WEEK, 3 * 3600):
        assert _run(spark, rows, within) == brute_repeats(rows, within)


def _occ_text(seconds):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)).strftime("%m/%d/%Y 12:00:00 AM")


def test_repeat_victimisation_on_built_reports(spark, tmp_path):
    # Made-up reports: one address written with different spacing and case,
    # a second version of a report, and an address-less report.
    day = 24 * 3600
    base = 19700 * day
    rows = [
        (1, 1, "1ST  ST", base, 0, "BURGLARY", 1),
        (2, 1, "1st st", base + 2 * day, 130, "BURGLARY", 1),
        (3, 1, "1ST ST ", base + 9 * day + 2 * 3600, 0, "BURGLARY", 1),
        (4, 1, "1ST ST", base + 3 * day, 0, "VEHICLE THEFT", 1),
        (2, 1, "1ST ST", base + 2 * day, 130, "BURGLARY", 2),
        (5, 1, "   ", base, 0, "BURGLARY", 1),
    ]
    reports = spark.createDataFrame(
        [(r, loc, addr, _occ_text(d - d % day), (d % day) // 3600 * 100 + hhmm, desc, v)
         for r, loc, addr, d, hhmm, desc, v in rows],
        "dr_no bigint, location_id bigint, location string, date_occ string, time_occ int, crm_cd_desc string, v int",
    ).withColumn("ingested_at", F.timestamp_seconds(F.col("v").cast("bigint"))).drop("v")
    reports.write.parquet(str(tmp_path / "crime_reports.parquet"))
    got = {
        r["Crime_Category"]: (r["crimes"], r["repeat_crimes"], r["addresses"], r["repeat_addresses"])
        for r in revisits.crime_repeat_victimisation_from_tables(spark, str(tmp_path)).collect()
    }
    # Day 2 at 01:30 follows day 0 within a week; day 9 at 02:00 is half an
    # hour more than a week after it.
    assert got == {"Burglary": (3, 1, 1, 1), "VEHICLE THEFT": (1, 0, 1, 0)}


def test_refetch_drift_on_built_records(spark, tmp_path):
    # Made-up records: hour 0 fetched twice with revised values, hour 3600
    # fetched twice at the same instant (not a re-fetch), hour 7200 once.
    schema = (
        "location_id bigint, dt bigint, main struct<temp:double,feels_like:double,pressure:bigint,humidity:bigint,"
        "temp_min:double,temp_max:double>, wind struct<speed:double,deg:bigint,gust:double>, clouds struct<all:bigint>,"
        "rain struct<`1h`:double>, visibility bigint, fetched_at timestamp"
    )
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        (1, 0, (280.0, 279.0, 1000, 50, 279.0, 281.0), (2.0, 90, None), (10,), None, 10000, t0),
        (1, 0, (281.5, 279.0, 1002, 50, 279.0, 281.0), (2.0, 90, None), (40,), (1.5,), None, t1),
        (1, 3600, (280.0, 279.0, 1000, 50, 279.0, 281.0), (2.0, 90, None), (10,), None, 10000, t0),
        (1, 3600, (290.0, 279.0, 1000, 50, 279.0, 281.0), (2.0, 90, None), (10,), None, 10000, t0),
        (1, 7200, (280.0, 279.0, 1000, 50, 279.0, 281.0), (2.0, 90, None), (10,), None, 10000, t0),
    ]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "weather_obs.parquet"))
    got = {r["field"]: r for r in revisits.weather_refetch_drift_from_tables(spark, str(tmp_path)).collect()}
    assert set(got) == {name for name, _ in revisits.DRIFT_FIELDS}
    assert all(r["refetched_hours"] == 1 for r in got.values())
    assert abs(got["temperature"]["max_spread"] - 1.5) < 1e-9 and got["temperature"]["changed_hours"] == 1
    assert got["pressure"]["max_spread"] == 2.0 and got["cloudiness"]["mean_spread"] == 30.0
    assert got["humidity"]["changed_hours"] == 0 and got["humidity"]["hours_with_value"] == 1
    assert got["rain_1h"]["max_spread"] == 0.0 and got["rain_1h"]["hours_with_value"] == 1
    assert got["wind_speed"]["changed_hours"] == 0
