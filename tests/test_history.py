"""Histories of versions, table differences and mergeable summaries."""

import math
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from conftest import data_root
from hourwise.operators import skew
from hourwise.operators.changes import apply_changes, table_changes
from hourwise.operators.latest import latest_per_key
from hourwise.plans import corrected, history, sketches
from hourwise.plans.crime import CRIME_SILVER_SQL, crime_silver
from hourwise.plans.gold import crimes_by_hour
from hourwise.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("run, sql", [
    (history.crime_report_history_from_tables, history.CRIME_REPORT_HISTORY_SQL),
    (corrected.gold_local_deduplicated_from_tables, corrected.GOLD_LOCAL_DEDUPLICATED_SQL),
    (corrected.layer_changes_from_tables, corrected.LAYER_CHANGES_SQL),
], ids=["history", "corrected gold", "changes"])
def test_matches_reference_sql(spark, run, sql, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(run(spark, tables), duck(tables), sql)


def test_busy_hours_are_found_without_comparing_versions(spark, sf0001, monkeypatch):
    counted = []
    plain = skew.hot_keys
    monkeypatch.setattr(skew, "hot_keys", lambda df, *rest: counted.append(df) or plain(df, *rest))
    inputs = [read_table(spark, sf0001, t) for t in ("weather_obs", "crime_reports", "locations")]
    salted = corrected.corrected_gold(*inputs, hot_key_rows=1)
    assert "max(struct" not in counted[0]._jdf.queryExecution().optimizedPlan().toString()
    assert table_changes(corrected.corrected_gold(*inputs), salted).isEmpty()


def test_crimes_are_moved_once_to_compare_versions_of_gold(spark, sf0001):
    broadcasts = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to be sent to every task
    try:
        changes = corrected.layer_changes_from_tables(spark, sf0001)
        changes.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcasts)
    plan = changes._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = [line for line in plan.splitlines() if "FileScan" in line and "mocodes" in line]
    assert "isFinalPlan=true" in plan and len(scans) == 1
    assert "Exchange" not in plan.split("Union")[0]


def test_corrected_gold_is_the_same_by_clock(spark, sf0001):
    weather, reports, locations = (read_table(spark, sf0001, t) for t in ("weather_obs", "crime_reports", "locations"))
    # Made-up later versions: at other hours, in the hours that a clock skips or shows twice, and without an hour.
    later = reports.where("dr_no % 2 = 0").withColumns({
        "ingested_at": F.expr("ingested_at + interval 900 days"),
        "date_occ": F.expr("element_at(array('03/10/2024', '11/03/2024', '07/01/2024', 'unknown'), int(dr_no % 8 / 2) + 1) || ' 12:00:00 AM'"),
        "time_occ": F.expr("int(dr_no % 5) * 100 + 30"),
    })
    reports = reports.union(later).union(later.where("dr_no % 3 = 0"))
    expected = corrected.corrected_gold(weather, reports, locations)
    found = corrected.corrected_gold(weather, reports, locations, by_clock=crimes_by_hour(crime_silver(reports)))
    assert expected.where("year = 2024 and month = 3 and day = 10 and hour = 3").count() > 0
    assert not found.where("timestamp_unix <> unix_seconds(timestamp)").isEmpty()
    assert table_changes(expected, found.withColumn("timestamp_unix", F.unix_seconds("timestamp"))).isEmpty()


def test_versions_open_on_changes_only(spark):
    day = lambda d: datetime(2024, 1, d)
    rows = [(1, "open", None, day(5)), (1, "open", None, day(1)), (1, "open", None, day(1)), (1, "shut", None, day(7)),
            (1, "open", "x", day(9)), (2, None, None, day(2)), (2, None, None, day(3)), (2, "open", None, day(4))]
    found = history.version_history(spark.createDataFrame(rows, "id int, status string, note string, at timestamp"), "id", "at")
    assert [tuple(r) for r in found.orderBy("id", "valid_from").collect()] == [
        (1, "open", None, day(1), day(7), False, []), (1, "shut", None, day(7), day(9), False, ["status"]),
        (1, "open", "x", day(9), None, True, ["status", "note"]),
        (2, None, None, day(2), day(4), False, []), (2, "open", None, day(4), None, True, ["status"]),
    ]


def test_versions_are_moved_once(spark, sf0001):
    plan = history.crime_report_history_from_tables(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_copies_of_busy_reports_are_removed_first(spark, monkeypatch):
    day = lambda d: datetime(2024, 1, d)
    rows = [(1, "open", day(1))] * 9 + [(1, "shut", day(2))] * 9 + [(None, "open", day(3))] * 9 + [(2, "open", day(1))] * 2
    reports = spark.createDataFrame(rows, "id int, status string, at timestamp")
    assert skew.thin_busy_keys(reports, "id", 5).count() == 5
    assert skew.thin_busy_keys(reports, "id", 50).count() == len(rows)
    plain = history.version_history(reports, "id", "at")
    monkeypatch.setattr(history, "BUSY_KEY_ROWS", 5)
    assert table_changes(plain, history.version_history(reports, "id", "at")).isEmpty() and plain.count() == 4


def test_any_past_state_can_be_rebuilt(spark, sf0001):
    reports = read_table(spark, sf0001, "crime_reports")
    kept = history.crime_report_history_from_tables(spark, sf0001)
    arrivals = [r[0] for r in reports.select("ingested_at").distinct().orderBy("ingested_at").collect()]
    for instant in (arrivals[0], arrivals[len(arrivals) // 2], arrivals[-1]):
        then = latest_per_key(reports.where(reports.ingested_at <= instant), ["dr_no"], "ingested_at").drop("ingested_at")
        assert table_changes(then, history.as_of(kept, str(instant))).isEmpty()


def test_changes_turn_one_version_into_the_other(spark):
    schema = "a int, b string"
    old = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "gone"), (4, "same")], schema)
    new = spark.createDataFrame([(4, "same"), (1, "x"), (2, None), (2, None), (5, "X")], schema)
    changes = table_changes(old, new)
    assert sorted(map(tuple, changes.collect()), key=str) == [(1, "x", -1), (2, None, 1), (3, "gone", -1), (5, "X", 1)]
    assert table_changes(apply_changes(old, changes), new).isEmpty()
    assert {(*r[:2], -r[2]) for r in table_changes(new, old).collect()} == set(map(tuple, changes.collect()))
    with pytest.raises(ValueError, match="extra"):
        table_changes(old, new.selectExpr("*", "1 as extra"))


def test_counts_from_summaries_stay_close(spark, sf001, scratch):
    exact = {r[:4]: r[4:] for r in duck(sf001).sql(sketches.EXACT_DISTINCT_COUNTS_SQL.format(silver=CRIME_SILVER_SQL)).fetchall()}
    found = {tuple(r)[:4]: tuple(r)[4:] for r in sketches.report_sketch_rollup_from_tables(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    off = [abs(a - b) / max(1, math.ceil(0.05 * b)) for k in exact for a, b in zip(found[k], exact[k])]
    assert sum(x <= 1 for x in off) >= 0.99 * len(off) and max(off) <= 4

    # Reports added in two parts, some of them twice, give the same counts up to the estimator's rounding.
    reports, path = read_table(spark, sf001, "crime_reports"), os.path.join(scratch, "summaries")
    sketches.add_reports(reports.where("dr_no % 3 > 0"), path)
    sketches.add_reports(reports.where("dr_no % 3 < 2"), path)
    again = {tuple(r)[:4]: tuple(r)[4:] for r in sketches.distinct_counts(spark.read.parquet(path)).collect()}
    assert again.keys() == found.keys()
    assert all(abs(a - b) <= 1 + 0.005 * b for k in found for a, b in zip(again[k], found[k]))
