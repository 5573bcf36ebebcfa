"""Recovered hours enter bronze and gold once."""

import os

import pytest

from compare import assert_same, duck
from conftest import data_root
from hourwise.operators.changes import table_changes
from hourwise.plans import backfill
from hourwise.plans.crime import crime_silver
from hourwise.plans.gold import hourly_join
from hourwise.plans.weather import weather_silver
from hourwise.sources import sinks
from hourwise.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(backfill.gold_backfill_from_tables(spark, tables), duck(tables), backfill.GOLD_BACKFILL_SQL)


def test_filled_layers_and_second_run(spark, sf0001, scratch, monkeypatch):
    obs, reports, replies = (read_table(spark, sf0001, t) for t in ("weather_obs", "crime_reports", "weather_responses"))
    paths = [f"{scratch}/{x}" for x in ("bronze", "gold", "log")]
    sinks.parquet_sink(obs, paths[0])
    sinks.parquet_sink(hourly_join(weather_silver(obs), crime_silver(reports)), paths[1])
    before = spark.read.parquet(paths[1]).count()

    # The run dies once the append is decided and one file is moved.
    moved = []

    def dying(spark, source, to):
        if "/part-" in source and moved:
            raise OSError("made-up failure")
        moved.append(source) if "/part-" in source else None
        return plain(spark, source, to)

    plain = sinks.rename
    monkeypatch.setattr(sinks, "rename", dying)
    with pytest.raises(OSError, match="made-up"):
        backfill.backfill_gold(spark, replies, reports, *paths)
    monkeypatch.undo()

    # The next run completes it and finds nothing more to add.
    assert backfill.backfill_gold(spark, replies, reports, *paths).isEmpty()
    bronze, gold = spark.read.parquet(paths[0]), spark.read.parquet(paths[1])
    assert bronze.count() > obs.count() and gold.count() > before
    assert table_changes(gold, hourly_join(weather_silver(bronze), crime_silver(reports))).isEmpty()


def test_few_recovered_hours_are_sent_to_the_crimes(spark, sf0001, scratch, monkeypatch):
    obs, reports, replies = (read_table(spark, sf0001, t) for t in ("weather_obs", "crime_reports", "weather_responses"))
    sinks.parquet_sink(obs, f"{scratch}/bronze")
    sinks.parquet_sink(hourly_join(weather_silver(obs), crime_silver(reports)), f"{scratch}/gold")
    gained = []
    plain = backfill.append_together
    monkeypatch.setattr(backfill, "append_together", lambda s, log, parts: gained.append(parts["gold"][0]) or plain(s, log, parts))
    # As with tables whose size Spark takes for too large.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        backfill.backfill_gold(spark, replies, reports, *[f"{scratch}/{x}" for x in ("bronze", "gold", "log")])
        assert "BroadcastHashJoin" in gained[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
