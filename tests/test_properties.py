"""Properties of the layers on generated and real inputs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourwise.plans.crime import crime_silver
from hourwise.plans.gold import hourly_join
from hourwise.plans.quality import crime_key_local_tz
from hourwise.plans.weather import weather_silver
from hourwise.schemas import CRIME_REPORTS_DDL
from hourwise.sources.tables import read_table

NAMES = [f.split()[0] for f in CRIME_REPORTS_DDL.split(", ")]


def reports(spark, rows):
    out = []
    for i, (date, hhmm) in enumerate(rows):
        r = dict.fromkeys(NAMES)
        r.update(dr_no=i, location_id=1, date_occ=date, time_occ=hhmm, crm_cd_desc="X")
        out.append(tuple(r[n] for n in NAMES))
    return spark.createDataFrame(out, CRIME_REPORTS_DDL)


dates = st.one_of(
    st.dates(dt.date(2023, 1, 1), dt.date(2026, 12, 31)).map(lambda d: d.strftime("%m/%d/%Y 12:00:00 AM")),
    st.sampled_from(["", " 01/02/2024 12:00:00 AM", "2024-01-02", "13/40/2024 12:00:00 AM", None]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(dates, st.one_of(st.none(), st.integers(-99999, 99999))), min_size=1, max_size=40))
def test_crime_keys_are_whole_hours_and_rows_are_kept(spark, rows):
    # generated, made-up dates and clocks
    silver = crime_silver(reports(spark, rows)).collect()
    assert len(silver) == len(rows)
    for r, (date, hhmm) in zip(sorted(silver, key=lambda r: r.dr_no), rows):
        if r.timestamp_unix is not None:
            assert r.timestamp_unix % 3600 == 0
            assert hhmm is not None and date is not None


def test_gold_size_is_sum_of_key_products(spark, sf0001):
    w = weather_silver(read_table(spark, sf0001, "weather_obs"))
    c = crime_silver(read_table(spark, sf0001, "crime_reports"))
    keys = ["location_id", "timestamp_unix"]
    wc = w.groupBy(*keys).agg(F.count(F.lit(1)).alias("a"))
    cc = c.groupBy(*keys).agg(F.count(F.lit(1)).alias("b"))
    expected = wc.join(cc, keys).agg(F.sum(F.col("a") * F.col("b"))).first()[0]
    assert hourly_join(w, c).count() == expected
    assert w.count() == read_table(spark, sf0001, "weather_obs").count()


def test_local_time_keys_across_clock_changes(spark):
    # made-up reports at the repeated and the skipped Los Angeles hour
    rows = [("11/03/2024 12:00:00 AM", 100), ("03/10/2024 12:00:00 AM", 200), ("07/01/2024 12:00:00 AM", 0)]
    places = spark.createDataFrame([(1, "America/Los_Angeles")], "location_id bigint, tz_name string")
    got = {r.dr_no: r.timestamp_unix for r in crime_key_local_tz(crime_silver(reports(spark, rows)), places).collect()}

    def utc(*a):
        return int(dt.datetime(*a, tzinfo=dt.timezone.utc).timestamp())

    assert got[0] == utc(2024, 11, 3, 8)   # 01:00 occurs twice; the earlier instant (PDT)
    assert got[1] == utc(2024, 3, 10, 10)  # 02:00 does not exist; moved to 03:00 PDT
    assert got[2] == utc(2024, 7, 1, 7)
