"""Pairs of like crimes against a comparison of all pairs."""

import os

import pytest

from compare import assert_same, duck
from conftest import data_root
from hourwise.plans import near_repeats


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_matches_reference_sql(spark, folder):
    tables = os.path.join(data_root(), folder)
    assert assert_same(near_repeats.crime_near_repeats_from_tables(spark, tables), duck(tables), near_repeats.CRIME_NEAR_REPEATS_SQL)


def test_crowded_cubes_and_all_latitudes(spark, monkeypatch):
    monkeypatch.setattr(near_repeats, "HOT_CUBE_SPOTS", 3)
    # Made-up reports: one spot with many, neighbours across the date line, at a pole and just out of reach.
    step = 1e-3  # about 111 m of latitude
    spots = [(10.0, 20.0)] * 5 + [(10.0 + k * step, 20.0) for k in range(1, 6)] + [(0.5, 179.9995), (0.5, -179.9995)] + [(89.9999, 0.0), (89.9999, 180.0)]
    rows = [(i, 1, 7, "THEFT", f"01/{1 + i % 3:02d}/2024 12:00:00 AM", 900, lat, lon, None) for i, (lat, lon) in enumerate(spots)]
    rows += [(100, 1, 7, "THEFT", "junk", 900, 10.0, 20.0, None), (101, 1, 7, "THEFT", "01/01/2024 12:00:00 AM", 900, 0.0, 0.0, None)]
    reports = spark.createDataFrame(
        rows, "dr_no long, location_id long, crm_cd int, crm_cd_desc string, date_occ string, time_occ int, lat double, lon double, ingested_at timestamp"
    )
    found = {r.distance_m: r.pairs for r in near_repeats.near_repeats(reports).collect()}
    # 10 pairs on the spot; steps of 1, 2 and 3 lie between 111 and 334 m, counted five times from the crowded spot;
    # 111 m across the date line, 22 m across the pole.
    assert found == {0: 10, 100: 1, 200: 5 + 4 + 1, 300: 5 + 3, 400: 5 + 2}


def test_reports_are_read_once(spark):
    folder = os.path.join(data_root(), "sf0.001")
    files = near_repeats.crime_near_repeats_from_tables(spark, folder).inputFiles()
    assert files and all("crime-spots" in f for f in files)
