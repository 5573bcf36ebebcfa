"""Labels derived from weather and incident values.

Each label is an ordered ``CASE WHEN`` chain, so nulls fall through to the
final value, exactly like the original rules.  The rule values below are the
ones the weather and incident layers have always used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kelvin offset of the Celsius scale.
KELVIN_OFFSET = 273.15

# Time of day by UTC hour: [6, 12) morning, [12, 18) afternoon,
# [18, 24) evening; everything else, null included, is night.
TIME_OF_DAY_RANGES = (("morning", 6, 12), ("afternoon", 12, 18), ("evening", 18, 24))
TIME_OF_DAY_OTHERWISE = "night"

# Temperature band in Celsius: below 10.01 cold, up to 20.0 inclusive mild,
# everything else, null included, hot.
COLD_BELOW = 10.01
MILD_UP_TO = 20.0

# Weather descriptions that count as good weather (exact text).
GOOD_WEATHER_DESCRIPTIONS = ("clear sky", "few clouds")

# Season by month; any other value, null included, is fall.
SEASON_MONTHS = (("winter", (12, 1, 2)), ("spring", (3, 4, 5)), ("summer", (6, 7, 8)))
SEASON_OTHERWISE = "fall"

# Crime category keywords, tested in this order against the upper-cased
# description; the first keyword contained in it decides the category.
CRIME_CATEGORY_RULES = (
    ("BURGLARY", "Burglary"),
    ("PICKPOCKET", "Pickpocket"),
    ("PURSE SNATCHING", "Pickpocket"),
)

# Victim age bands for known ages 1 to 120.
AGE_BANDS = (("1-17", 1, 17), ("18-29", 18, 29), ("30-44", 30, 44), ("45-64", 45, 64), ("65+", 65, 120))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kelvin_to_celsius(kelvin: str | Column) -> Column:
    """Kelvin to Celsius, unrounded."""
    return _col(kelvin) - F.lit(KELVIN_OFFSET)


def time_of_day(hour: str | Column) -> Column:
    h = _col(hour)
    expr = None
    for label, lo, hi in TIME_OF_DAY_RANGES:
        cond = (h >= lo) & (h < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(TIME_OF_DAY_OTHERWISE)


def temp_type(celsius: str | Column) -> Column:
    c = _col(celsius)
    return F.when(c < COLD_BELOW, "cold").when(c <= MILD_UP_TO, "mild").otherwise("hot")


def weather_type(description: str | Column) -> Column:
    d = _col(description)
    return F.when(d.isin(*GOOD_WEATHER_DESCRIPTIONS), "good").otherwise("bad")


def season(month: str | Column) -> Column:
    m = _col(month)
    expr = None
    for label, months in SEASON_MONTHS:
        cond = m.isin(*months)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(SEASON_OTHERWISE)


def keyword_category(text: str | Column, rules: Sequence[tuple[str, str]] = CRIME_CATEGORY_RULES) -> Column:
    """First rule whose keyword the upper-cased text contains; else the text unchanged."""
    t = _col(text)
    upper = F.upper(t)
    expr = None
    for keyword, label in rules:
        cond = upper.contains(keyword)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(t)


def crime_category(description: str | Column) -> Column:
    return keyword_category(description, CRIME_CATEGORY_RULES)


def age_band(age: str | Column) -> Column:
    """Band of a known victim age (1 to 120); null for unknown ages."""
    a = _col(age)
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = (a >= lo) & (a <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def rain_band(rain_mm: str | Column) -> Column:
    """Rain intensity band of an hourly amount; null counts as dry."""
    r = F.coalesce(_col(rain_mm), F.lit(0.0))
    return (
        F.when(r == 0, "dry")
        .when(r < 2.5, "light")
        .when(r < 7.6, "moderate")
        .otherwise("heavy")
    )
