"""From JSON and CSV files to gold, on UTC clocks and on local ones."""

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from hourwise.plans import gold, layers
from hourwise.plans.files import files_to_gold
from hourwise.sources import sinks
from hourwise.sources.bronze import crimes_from_csv, weather_from_json
from hourwise.sources.files import csv_scan
from hourwise.sources.tables import EmptyInputError

# Made-up observations and reports for these tests.
NIGHT = 1710054000  # 2024-03-10 07:00 UTC, 23:00 the day before in Los Angeles


def observation(dt, fetched="2024-04-01T00:00:00.000000Z"):
    return {
        "dt": dt, "main": {"temp": 285.0}, "clouds": {"all": 5}, "fetched_at": fetched,
        "weather": [{"main": "Clear", "description": "clear sky"}],
    }


REPORTS = """\
,DR_NO,Date Rptd,DATE OCC,TIME OCC,Part 1-2,Crm Cd,Crm Cd Desc,LOCATION,LAT,Remark
0,1,03/11/2024 12:00:00 AM,03/10/2024 12:00:00 AM,740.0,1,310,BURGLARY,"1ST, ST",34.5,seen
1,2,03/11/2024 12:00:00 AM,03/09/2024 12:00:00 AM,2310,x,330,THEFT,,,
2,3,03/11/2024 12:00:00 AM,,0001,1,330,THEFT,,,
"""


@pytest.fixture()
def bronze(spark, scratch):
    weather, crimes = os.path.join(scratch, "weather.json"), os.path.join(scratch, "crimes.csv")
    with open(weather, "w") as f:
        # The hour where two slices meet was fetched twice.
        f.writelines(json.dumps(observation(NIGHT, t)) + "\n" for t in ("2024-04-01T00:00:00.000000Z", "2024-04-02T00:00:00.000000Z"))
    with open(crimes, "w") as f:
        f.write(REPORTS)
    return weather_from_json(spark, weather, 1), crimes_from_csv(spark, crimes, 1)


def test_reports_take_bronze_names_and_types(bronze):
    first, second, third = bronze[1].orderBy("dr_no").collect()
    assert (first.time_occ, second.time_occ, third.time_occ) == (740, 2310, 1)
    assert (first.part_1_2, second.part_1_2) == (1, None)
    assert (first.location, first.lat, first.remark, first.location_id) == ("1ST, ST", 34.5, "seen", 1)
    assert first.weapon_desc is None and "_c0" not in bronze[1].columns


def test_weather_as_one_array(spark, scratch):
    path = os.path.join(scratch, "array.json")
    with open(path, "w") as f:
        json.dump([observation(NIGHT), observation(NIGHT + 3600)], f, indent=1)
    assert weather_from_json(spark, path, 7, multi_line=True).where("location_id = 7").count() == 2


def test_files_to_gold(spark, scratch, bronze):
    out = [os.path.join(scratch, x) for x in ("weather", "crime", "gold")]
    layers.layers_full_refresh(spark, *bronze, *out)
    rows = spark.read.parquet(out[2]).select("dr_no", "Crime_Category", "timestamp_unix", "remark").collect()
    assert [tuple(r) for r in rows] == [(1, "Burglary", NIGHT, "seen")] * 2

    gold.run_gold(spark, out[0], out[1], os.path.join(scratch, "again"))
    assert spark.read.parquet(os.path.join(scratch, "again")).count() == 2


def test_gold_on_local_time(spark, bronze):
    zones = spark.createDataFrame([(1, "America/Los_Angeles")], "location_id bigint, tz_name string")
    rows = gold.gold_on_local_time(*bronze, zones).select("dr_no", "timestamp_unix").collect()
    assert [tuple(r) for r in rows] == [(2, NIGHT)]


@pytest.mark.parametrize("day, clock, zone, instant", [
    ("03/10/2024", 130, "America/Los_Angeles", "2024-03-10 09:00:00"),  # before clocks go forward
    ("03/10/2024", 330, "America/Los_Angeles", "2024-03-10 10:00:00"),  # after
    ("11/03/2024", 130, "America/Los_Angeles", "2024-11-03 08:00:00"),  # comes twice; the earlier instant
    ("03/10/2024", 1040, "Asia/Kolkata", "2024-03-10 05:00:00"),  # half an hour off whole hours
])
def test_hours_around_clock_changes(spark, day, clock, zone, instant):
    from hourwise.plans.crime import crime_silver

    report = spark.createDataFrame([(f"{day} 12:00:00 AM", clock, "THEFT")], "date_occ string, time_occ int, crm_cd_desc string")
    assert crime_silver(report, F.lit(zone)).first().timestamp.strftime("%Y-%m-%d %H:%M:%S") == instant


def delivered(folder, place=None, night=NIGHT):
    """Made-up files of one observation and one report in its hour."""
    os.makedirs(folder, exist_ok=True)
    named = {} if place is None else {"location_id": place}
    with open(os.path.join(folder, "weather.json"), "w") as f:
        f.write(json.dumps({**observation(night), **named}) + "\n")
    with open(os.path.join(folder, "crimes.csv"), "w") as f:
        f.write("DR_NO,DATE OCC,TIME OCC,Crm Cd Desc,Mocodes,LOCATION" + ",location_id" * bool(named) + "\n")
        day = datetime.fromtimestamp(night, timezone.utc)
        f.write(f'1,{day:%m/%d/%Y} 12:00:00 AM,{day:%H%M},BURGLARY,0344," 1ST\nST, ""A"" "' + f",{place}" * bool(named) + "\n")
    return os.path.join(folder, "weather.json"), os.path.join(folder, "crimes.csv")


@pytest.mark.parametrize("place", [None, 7])
def test_files_to_gold_layers(spark, scratch, place):
    out = [os.path.join(scratch, x) for x in ("weather", "crime", "gold")]
    rows = files_to_gold(spark, *delivered(scratch, place), *out).collect()
    assert [(r.location_id, r.dr_no, r.mocodes, r.location) for r in rows] == [(place, 1, "0344", ' 1ST\nST, "A" ')]


def test_files_that_disagree_or_are_empty(spark, scratch):
    out = [os.path.join(scratch, x) for x in ("weather", "crime", "gold")]
    weather, crimes = delivered(os.path.join(scratch, "a"))
    named, _ = delivered(os.path.join(scratch, "b"), 7)
    with pytest.raises(ValueError, match="crimes.csv names no place"):
        files_to_gold(spark, named, crimes, *out)
    with open(crimes, "w") as f:
        f.write("DR_NO,DATE OCC,TIME OCC,Crm Cd Desc\n")
    with pytest.raises(EmptyInputError, match="crimes.csv"):
        files_to_gold(spark, weather, crimes, *out)
    assert not any(map(os.path.exists, out))


def test_csv_layers_are_read_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_FILE_ROWS", 3)
    # Made-up rows with a line break inside a value.
    rows = spark.range(10).select("id", F.concat(F.lit("a\nb"), "id").alias("text")).coalesce(1)
    sinks.csv_sink(rows, f"{scratch}/layer")
    assert len([f for f in os.listdir(f"{scratch}/layer") if f.startswith("part-")]) == 4
    back = csv_scan(spark, f"{scratch}/layer", "id long, text string")
    assert sorted(back.collect()) == sorted(rows.collect())


def test_csv_layers_are_compressed(spark, scratch):
    # Made-up rows with a line break and a quote inside a value.
    rows = spark.range(5000).select("id", F.concat(F.lit('theft "petty"\nof a bicycle '), "id").alias("text")).coalesce(1)
    sinks.csv_sink(rows, f"{scratch}/layer")
    size = sum(os.path.getsize(f"{scratch}/layer/{f}") for f in os.listdir(f"{scratch}/layer") if f.startswith("part-"))
    assert size < rows.selectExpr("sum(length(text))").first()[0] / 3
    back = csv_scan(spark, f"{scratch}/layer", "id long, text string")
    assert sorted(back.collect()) == sorted(rows.collect())
