"""Rules between method codes against a count of every set of codes."""

import os

import pytest

from compare import assert_same, duck
from conftest import data_root
from hourwise.plans import habits

SCHEMA = "dr_no long, location_id long, mocodes string, ingested_at timestamp"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, folder):
    tables = os.path.join(data_root(), folder)
    assert assert_same(habits.code_rules_from_tables(spark, tables), duck(tables), habits.CODE_RULES_SQL) > 0


def test_places_of_different_size_have_their_own_least_count(spark, monkeypatch):
    monkeypatch.setattr(habits, "ONE_IN", 10)
    # Made-up reports: the same six reports with A and B, too few for the larger place.
    together = ["A B", "B A A", " A  B ", "A B", "A B C", "B A"]
    rows = [(place, codes) for place in (1, 2, None) for codes in together]
    rows += [(2, f"X{i % 3}") for i in range(94)] + [(1, None), (1, " ")]
    reports = spark.createDataFrame([(i, *row, None) for i, row in enumerate(rows)], SCHEMA)
    got = {(r.location_id, *r.antecedent, r.consequent): (r.reports, r.confidence, r.lift) for r in habits.code_rules(reports).collect()}
    assert got == {(place, *pair): (6, 1.0, 1.0) for place in (1, None) for pair in ("AB", "BA")}


def test_no_reports_no_rules(spark):
    assert habits.code_rules(spark.createDataFrame([], SCHEMA)).count() == 0
