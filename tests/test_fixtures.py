"""Hand-derived edge rows for the weather and crime transforms and the gold join.

All rows below are made up for the test; expected values follow the labelling
and key rules, worked out by hand.
"""

from pyspark.sql import Row

from hourwise.plans.crime import crime_silver
from hourwise.plans.gold import hourly_join
from hourwise.plans.weather import weather_silver
from hourwise.schemas import CRIME_REPORTS_DDL, WEATHER_OBS_DDL

P = 7  # a made-up place id


def cond(*descs):
    if descs == (None,):
        return None
    return [Row(id=1, main=d.split()[0].title(), description=d, icon="x") for d in descs]


# id, dt, temp (K), conditions, time_of_day, temp_type, weather_type, season
WEATHER = [
    ("W1", 1709251200, 283.15, cond("clear sky"), "night", "cold", "good", "spring"),
    ("W2", 1709272800, 283.16, cond("few clouds"), "morning", "mild", "good", "spring"),
    ("W3", 1709294400, 293.15, cond("scattered clouds"), "afternoon", "mild", "bad", "spring"),
    ("W4", 1709316000, 293.16, cond("haze", "clear sky"), "evening", "hot", "bad", "spring"),
    ("W5", 1709337600, None, [], "night", "hot", "bad", "spring"),
    ("W6", 1709337600, None, [], "night", "hot", "bad", "spring"),
    ("W7", 1709247600, 283.155, cond("Clear Sky"), "evening", "cold", "bad", "winter"),
    ("W8", 1717218000, 300.0, None, "night", "hot", "bad", "summer"),
    ("W9", 1725188400, 290.0, cond("light rain"), "morning", "mild", "bad", "fall"),
    ("W10", 1701450000, 273.15, cond("few clouds"), "afternoon", "cold", "good", "winter"),
    ("W11", None, 290.0, cond("clear sky"), "night", "mild", "good", "fall"),
    ("W12", 1709298060, 290.0, cond("clear sky"), "afternoon", "mild", "good", "spring"),
]

MIDNIGHT = "03/01/2024 12:00:00 AM"
# id, date_occ, time_occ, description, category, key, gold rows
CRIME = [
    ("C1", MIDNIGHT, 5, "BURGLARY", "Burglary", 1709251200, 1),
    ("C2", MIDNIGHT, 659, "BURGLARY, ATTEMPTED", "Burglary", 1709272800, 1),
    ("C3", MIDNIGHT, 1200, "burglary from vehicle", "Burglary", 1709294400, 1),
    ("C4", MIDNIGHT, 1830, "PURSE SNATCHING - ATTEMPT", "Pickpocket", 1709316000, 1),
    ("C5", MIDNIGHT, 2400, "PICKPOCKET DURING BURGLARY", "Burglary", 1709337600, 2),
    ("C6", MIDNIGHT, 1275, "Other Theft", "Other Theft", 1709298000, 0),
    ("C7", "03/01/2024 01:45:00 PM", 130, "PICKPOCKET, ATTEMPT", "Pickpocket", 1709305200, 0),
    ("C8", "3/1/2024 12:00:00 am", 0, None, None, 1709251200, 1),
    ("C9", "02/30/2024 12:00:00 AM", 100, "PICKPOCKET", "Pickpocket", None, 0),
    ("C10", MIDNIGHT, None, "ROBBERY", "ROBBERY", None, 0),
    ("C11", MIDNIGHT, 12345, "ROBBERY", "ROBBERY", 1709312400, 0),
    ("C12", MIDNIGHT, -130, "ROBBERY", "ROBBERY", 1709247600, 1),
    ("C13", "2024-03-01", 100, "ROBBERY", "ROBBERY", None, 0),
    ("C14", None, 100, "ROBBERY", "ROBBERY", None, 0),
]


def weather_df(spark):
    rows = [
        (P, dt, None if t is None else Row(temp=t, feels_like=None, pressure=None, humidity=None, temp_min=None, temp_max=None),
         None, Row(all=10), None, w, None, None)
        for _, dt, t, w, *_ in WEATHER
    ]
    return spark.createDataFrame(rows, WEATHER_OBS_DDL)


def crime_df(spark):
    names = [f.split()[0] for f in CRIME_REPORTS_DDL.split(", ")]
    rows = []
    for i, (cid, date, hhmm, desc, *_) in enumerate(CRIME):
        r = dict.fromkeys(names)
        r.update(dr_no=100 + i, location_id=P, date_occ=date, time_occ=hhmm, crm_cd_desc=desc,
                 area_name=f"area {cid}", crm_cd=1, crm_cd_1=2)
        rows.append(tuple(r[n] for n in names))
    return spark.createDataFrame(rows, CRIME_REPORTS_DDL)


def test_weather_labels(spark):
    got = weather_silver(weather_df(spark)).collect()
    assert len(got) == len(WEATHER)
    for row, (wid, dt, *_rest) in zip(got, WEATHER):
        tod, tt, wt, season = _rest[-4:]
        assert (row.time_of_day, row.temp_type, row.weather_type, row.season) == (tod, tt, wt, season), wid
        assert row.timestamp_unix == dt




def test_crime_categories_and_keys(spark):
    got = {r.dr_no: r for r in crime_silver(crime_df(spark)).collect()}
    for i, (cid, _, _, _, category, key, _) in enumerate(CRIME):
        r = got[100 + i]
        assert r.Crime_Category == category, cid
        assert r.timestamp_unix == key, cid
    assert "date_occ" not in crime_silver(crime_df(spark)).columns


def test_gold_rows_per_crime(spark):
    gold = hourly_join(weather_silver(weather_df(spark)), crime_silver(crime_df(spark)))
    counts = {r.dr_no: r["count"] for r in gold.groupBy("dr_no").count().collect()}
    for i, (cid, *_, expected) in enumerate(CRIME):
        assert counts.get(100 + i, 0) == expected, cid
    assert gold.count() == 8
    assert gold.columns.count("timestamp") == 1
    assert "crm_cd" not in gold.columns and "crm_cd_1" not in gold.columns
    # the first condition decides the description: haze, not clear sky
    w4 = gold.where("timestamp_unix = 1709316000").first()
    assert w4.weather_description == "haze" and w4.weather_type == "bad"
