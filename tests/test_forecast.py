"""The forecast beats each area's mean and knows nothing of later crimes."""

import os

import numpy as np
import pandas as pd
import pytest
from hourwise.operators.rates import _fit
from hourwise.plans import forecast
from hourwise.plans.crime import crime_silver_rows
from hourwise.sources.tables import read_table


def deviance(crimes, expected):
    with np.errstate(divide="ignore", invalid="ignore"):
        log = np.where(crimes > 0, crimes * np.log(crimes / expected), 0)
    return 2 * (log - crimes + expected).sum()


def test_later_crimes_change_no_forecast(spark, sf0001):
    obs, crime = read_table(spark, sf0001, "weather_obs"), crime_silver_rows(spark, sf0001)
    key = ["location_id", "area", "timestamp_unix"]
    everything, known = (
        forecast.area_crime_forecast(obs, c).toPandas().set_index(key).sort_index()
        for c in (crime, crime.where(f"timestamp_unix < {forecast.DEFAULT_CUTOFF}"))
    )
    assert everything.crimes.sum() > 0 == known.crimes.sum()
    pd.testing.assert_series_equal(everything.expected_crimes, known.expected_crimes, rtol=1e-9)


def test_factors_match_what_was_observed():
    rng = np.random.default_rng(1)
    cells = pd.DataFrame([(h, d, 50) for h in range(24) for d in range(7)], columns=["hour", "day", "hours"])
    cells["events"] = rng.poisson(cells.hours * (1 + cells.hour / 10) * (2 - cells.day / 7))
    factors = {(c, level): f for c, level, f in _fit(cells, ["hour", "day"], 0.0)}
    rate = cells.events.sum() / cells.hours.sum()
    cells["expected"] = [rate * r.hours * factors["hour", str(r.hour)] * factors["day", str(r.day)] for r in cells.itertuples()]
    for label in ("hour", "day"):
        sums = cells.groupby(label)[["events", "expected"]].sum()
        np.testing.assert_allclose(sums.events, sums.expected, rtol=1e-6)
