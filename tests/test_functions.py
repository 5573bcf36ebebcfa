"""Column functions on small, made-up values, including awkward ones."""

import pytest
from pyspark.sql import functions as F

from hourwise.functions import labels as L
from hourwise.functions.temporal import hhmm_parts, occurrence_epoch, parse_incident_date
from hourwise.functions.text import normalise_spaces_upper, redact_api_key
from hourwise.sources.http import redact


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("x")).first().x


@pytest.mark.parametrize(
    "hhmm,expected",
    [(5, (0, 5)), (659, (6, 59)), (2400, (24, 0)), (1275, (12, 75)), (12345, (12, 345)), (-130, (-1, 30)),
     (-5, (0, 5)), (0, (0, 0)), (None, (None, None))],
)
def test_hhmm_parts(spark, hhmm, expected):
    h, m = hhmm_parts("n")
    row = spark.createDataFrame([(hhmm,)], "n int").select(h.alias("h"), m.alias("m")).first()
    assert (row.h, row.m) == expected


@pytest.mark.parametrize(
    "text,ok",
    [("03/01/2024 12:00:00 AM", True), ("3/1/2024 12:00:00 am", True), ("03/01/2024 01:45:00 PM", True),
     (" 03/01/2024 12:00:00 AM", False), ("03/01/2024 12:00:00 AM ", False), ("02/30/2024 12:00:00 AM", False),
     ("2024-03-01", False), ("03/01/2024 00:00:00 AM", False), ("", False), (None, False), ("not recorded", False)],
)
def test_incident_date_rule(spark, text, ok):
    assert (one(spark, parse_incident_date("s"), text, "s string") is not None) == ok


def test_occurrence_adds_clock_to_existing_time(spark):
    # 13:45 plus 01:30 is 15:15 on 2024-03-01
    v = one(spark, occurrence_epoch(F.lit("03/01/2024 01:45:00 PM"), "n"), 130, "n int")
    assert v == 1709305200 + 15 * 60


@pytest.mark.parametrize(
    "celsius,band", [(10.0, "cold"), (10.01, "mild"), (283.16 - 273.15, "mild"), (20.0, "mild"), (20.01, "hot"), (None, "hot")]
)
def test_temp_band_edges(spark, celsius, band):
    assert one(spark, L.temp_type("c"), celsius, "c double") == band


@pytest.mark.parametrize("hour,label", [(5, "night"), (6, "morning"), (12, "afternoon"), (18, "evening"), (23, "evening"), (None, "night")])
def test_time_of_day(spark, hour, label):
    assert one(spark, L.time_of_day("h"), hour, "h int") == label


@pytest.mark.parametrize("desc,label", [("clear sky", "good"), ("few clouds", "good"), ("Clear Sky", "bad"), ("clear sky ", "bad"), (None, "bad")])
def test_weather_quality(spark, desc, label):
    assert one(spark, L.weather_type("d"), desc, "d string") == label


@pytest.mark.parametrize("month,label", [(12, "winter"), (2, "winter"), (3, "spring"), (8, "summer"), (9, "fall"), (None, "fall")])
def test_season(spark, month, label):
    assert one(spark, L.season("m"), month, "m int") == label


def test_redaction_removes_every_key_value(spark):
    # made-up error texts with a made-up key
    texts = [
        "HTTPError: 500 for url: /h?lat=1&appid=abc123&x=1",
        "ReadTimeout (url: /h?start=1&appid=abc123)",
        "two appid=abc123 and 'appid=abc123' and appid=abc123\tend",
        "no key here",
    ]
    got = [r.x for r in spark.createDataFrame([(t,) for t in texts], "t string").select(redact_api_key("t").alias("x")).collect()]
    assert all("abc123" not in g for g in got)
    assert got[0] == "HTTPError: 500 for url: /h?lat=1&appid=***&x=1"
    assert got[1] == "ReadTimeout (url: /h?start=1&appid=***)"
    assert got[3] == "no key here"
    assert redact(texts[0], "abc123") == got[0]


def test_normalise_spaces(spark):
    assert one(spark, normalise_spaces_upper("s"), "  12  main\tst ", "s string") == "12 MAIN ST"


def test_time_helpers(spark):
    from hourwise.functions.arrays import array_first_field
    from hourwise.functions.temporal import add_clock_offset, floor_to_hour, timestamp_to_epoch

    row = spark.createDataFrame([("2024-03-01 00:00:00",)], "s string").select(
        F.to_timestamp("s").alias("t")
    ).select(
        timestamp_to_epoch(floor_to_hour(add_clock_offset("t", F.lit(24), F.lit(75)))).alias("e"),
        array_first_field(F.array(F.struct(F.lit("a").alias("f"))), "f").alias("first"),
        array_first_field(F.array().cast("array<struct<f:string>>"), "f").alias("none"),
    ).first()
    assert row.e == 1709251200 + 25 * 3600 and row.first == "a" and row.none is None


def test_struct_flatten(spark):
    from hourwise.operators.tables import struct_flatten

    df = spark.createDataFrame([(1, (280.0, 3), (7,))], "dt bigint, main struct<temp:double,x:int>, clouds struct<all:bigint>")
    out = struct_flatten(df, {"dt": "timestamp_unix", "main.temp": "temperature", "clouds.all": "cloudiness"})
    assert out.columns == ["timestamp_unix", "temperature", "cloudiness"] and tuple(out.first()) == (1, 280.0, 7)


def test_timestamp_to_epoch_reads_the_wall_clock_as_utc(spark):
    from hourwise.functions.temporal import timestamp_to_epoch

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.sql("SELECT timestamp'1970-01-02 00:00:00' AS t").select(timestamp_to_epoch("t").alias("e")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.e == 86400
