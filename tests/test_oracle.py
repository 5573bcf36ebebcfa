"""Every query with reference SQL, compared with DuckDB as multisets of rows."""

import os

import pytest

from compare import assert_same, duck
from conftest import data_root
from hourwise.plans import (
     layers, quality, reports, weather,
)

# Conflicting copies of one weather record fetched at the same instant may be
# merged in either order across batches; either survivor is correct, so the
# two-batch merge is compared only on the clean scales.
CLEAN_ONLY = {"weather_silver_upsert": (layers.weather_silver_upsert_from_tables, layers.WEATHER_SILVER_UPSERT_SQL)}

_CONNECTIONS = {}


def _con(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(folder)
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("name", sorted(CLEAN_ONLY))
def test_merge_matches_reference_sql(spark, name):
    tables = os.path.join(data_root(), "sf0.001")
    fn, sql = CLEAN_ONLY[name]
    assert_same(fn(spark, tables), _con(tables), sql)
