"""Layer writes: whole replacement, refusal of empty writes, all-or-nothing refresh,
partition pruning, keyed merges, and the incremental and streaming restarts."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from hourwise.operators import merge
from hourwise.plans import layers
from hourwise.plans.crime import crime_silver
from hourwise.plans.gold import hourly_join
from hourwise.plans.weather import weather_silver
from hourwise.sources import sinks
from hourwise.sources.sinks import EmptyWriteError, parquet_sink
from hourwise.sources.tables import EmptyInputError, read_table


def test_parquet_sink_replaces_whole_and_refuses_empty(spark, scratch, sf0001):
    path = os.path.join(scratch, "layer")
    parquet_sink(spark.range(10).toDF("a"), path)
    parquet_sink(spark.range(3).toDF("b"), path)
    back = spark.read.parquet(path)
    assert back.columns == ["b"] and back.count() == 3
    with pytest.raises(EmptyWriteError):
        parquet_sink(spark.range(0).toDF("b"), path)
    assert spark.read.parquet(path).count() == 3


def test_full_refresh_fails_before_writing_on_empty_input(spark, scratch, sf0001):
    obs = read_table(spark, sf0001, "weather_obs")
    empty = read_table(spark, sf0001, "crime_reports").limit(0)
    outs = [os.path.join(scratch, n) for n in ("ws", "cs", "gold")]
    with pytest.raises(EmptyInputError, match="crime bronze"):
        layers.layers_full_refresh(spark, obs, empty, *outs)
    assert not any(os.path.exists(o) for o in outs)


def test_full_refresh_failure_midway_keeps_previous_layers(spark, scratch, sf0001):
    obs = read_table(spark, sf0001, "weather_obs")
    crimes = read_table(spark, sf0001, "crime_reports")
    outs = [os.path.join(scratch, n) for n in ("ws", "cs", "gold")]
    layers.layers_full_refresh(spark, obs, crimes, *outs)
    before = [spark.read.parquet(o).count() for o in outs]
    # a crime bronze without its date column fails while building crime silver
    broken = crimes.drop("date_occ")
    with pytest.raises(ValueError):
        layers.layers_full_refresh(spark, obs.limit(5), broken, *outs)
    assert [spark.read.parquet(o).count() for o in outs] == before
    assert not [n for n in os.listdir(scratch) if "staging" in n]


def test_refreshed_layers_read_back_as_their_queries(spark, scratch, sf0001):
    from hourwise.plans.crime import crime_silver_from_tables
    from hourwise.plans.gold import gold_from_tables
    from hourwise.plans.weather import weather_silver_from_tables

    outs = [os.path.join(scratch, n) for n in ("ws", "cs", "gold")]
    layers.layers_full_refresh(spark, read_table(spark, sf0001, "weather_obs"), read_table(spark, sf0001, "crime_reports"), *outs)
    for out, query in zip(outs, (weather_silver_from_tables, crime_silver_from_tables, gold_from_tables)):
        expected = query(spark, sf0001)
        back = spark.read.parquet(out)
        assert back.schema.simpleString() == expected.schema.simpleString()
        assert spark_rows(back) == spark_rows(expected)


def test_partitioned_gold_reads_back_and_prunes(spark, scratch, sf0001):
    gold = hourly_join(weather_silver(read_table(spark, sf0001, "weather_obs")),
                       crime_silver(read_table(spark, sf0001, "crime_reports")))
    out = os.path.join(scratch, "gold")
    back = layers.write_gold_partitioned(gold, out)
    assert spark_rows(back) == spark_rows(gold)
    years = [n for n in os.listdir(out) if not n.startswith((".", "_"))]
    assert years and all(n.startswith("year=") for n in years)
    assert all(m.startswith("month=") for m in os.listdir(os.path.join(out, years[0])) if not m.startswith("."))
    month = spark.read.parquet(out).where("year = 2024 AND month = 3")
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    assert spark_rows(month.select(*gold.columns)) == spark_rows(gold.where("year = 2024 AND month = 3"))


def test_crime_upsert_any_batch_order_and_replay(spark, scratch, sf0001):
    reports = read_table(spark, sf0001, "crime_reports")
    a, b = reports.where(F.col("dr_no") % 3 == 0), reports.where(F.col("dr_no") % 3 != 0)
    t1, t2 = os.path.join(scratch, "t1"), os.path.join(scratch, "t2")
    for batch in (a, b, a):  # the last batch is a replay
        layers.merge_crime_silver(spark, t1, batch)
    for batch in (b, a):
        layers.merge_crime_silver(spark, t2, batch)
    r1 = spark_rows(spark.read.parquet(t1).drop("bucket"))
    r2 = spark_rows(spark.read.parquet(t2).drop("bucket"))
    assert r1 == r2
    assert len(r1) == reports.select("dr_no").distinct().count()


def test_upsert_keeps_target_on_equal_version(spark, scratch):
    # made-up versions of one report: equal ingested_at must not replace
    from hourwise.operators.latest import newest_wins_merge

    target = spark.createDataFrame([(1, 10, "old")], "k int, v int, s string")
    upd = spark.createDataFrame([(1, 10, "same time"), (2, 5, "new key")], "k int, v int, s string")
    got = {r.k: r.s for r in newest_wins_merge(target, upd, ["k"], "v").collect()}
    assert got == {1: "old", 2: "new key"}
    newer = spark.createDataFrame([(1, 11, "newer")], "k int, v int, s string")
    assert newest_wins_merge(target, newer, ["k"], "v").first().s == "newer"


def _split_bronze(spark, sf0001, folder, parts):
    """Write crime bronze as several files arriving one after another."""
    reports = read_table(spark, sf0001, "crime_reports")
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        chunk = reports.where(F.pmod(F.col("dr_no"), F.lit(parts)) == i)
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return reports


def test_interrupted_merge_is_finished_by_the_next_read(spark, scratch, monkeypatch):
    target = os.path.join(scratch, "keyed")
    rows = spark.range(100).select(F.col("id").alias("k"), F.lit(1).alias("v"))
    merge.merge_into(spark, target, rows, ["k"], "v", buckets=4)

    def lose_a_bucket(spark, staging, target):
        # the swap ends after removing an old bucket and before writing the new one
        shutil.rmtree(os.path.join(target, "buckets=4", "bucket=0"))
        raise OSError("stopped")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(merge, "_swap_in", lose_a_bucket)
        merge.merge_into(spark, target, rows.withColumn("v", F.lit(2)), ["k"], "v")
    back = merge.read_merged(spark, target, ["k", "v"])
    assert sorted(tuple(r) for r in back.collect()) == [(k, 2) for k in range(100)]


def test_merge_keeps_the_bucket_count_of_its_table(spark, scratch):
    target = os.path.join(scratch, "keyed")
    rows = spark.range(100).select(F.col("id").alias("k"), F.lit(1).alias("v"))
    merge.merge_into(spark, target, rows, ["k"], "v", buckets=8)
    merge.merge_into(spark, target, rows.limit(3).withColumn("v", F.lit(2)), ["k"], "v", buckets=16)
    assert merge.read_merged(spark, target, ["k"]).distinct().count() == merge.read_merged(spark, target, ["k"]).count() == 100


def test_merge_moves_rows_once_and_reduces_busy_keys(spark, scratch, monkeypatch):
    monkeypatch.setattr(merge, "BUSY_KEY_ROWS", 5)
    plans, stage = [], merge.stage_layer

    def watched(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, *args, **kwargs)

    monkeypatch.setattr(merge, "stage_layer", watched)
    target = os.path.join(scratch, "keyed")
    # Every key once, and both key 7 and the null key twenty times more.
    once = spark.range(100).select(F.col("id").alias("k"), F.lit(1).cast("long").alias("v"))
    often = spark.range(40).select(F.when(F.col("id") % 2 == 0, 7).cast("long").alias("k"), F.col("id").alias("v"))
    merge.merge_into(spark, target, once, ["k"], "v", buckets=4)
    merge.merge_into(spark, target, once.withColumn("v", F.col("v") + 1), ["k"], "v")
    assert [p.count("Exchange hashpartitioning") + p.count("Exchange rebalance") for p in plans] == [1, 1]
    merge.merge_into(spark, target, often, ["k"], "v")
    back = {r.k: r.v for r in merge.read_merged(spark, target, ["k", "v"]).collect()}
    assert back == {**{k: 2 for k in range(100)}, 7: 38, None: 39}


def test_failed_publish_puts_all_layers_back(spark, scratch, monkeypatch):
    one, two = os.path.join(scratch, "one"), os.path.join(scratch, "two")
    for path in (one, two):
        parquet_sink(spark.range(1).toDF("old"), path)
    publish = sinks.publish

    def fail_on_second(spark, staged):
        if staged.target == two:
            raise OSError("stopped")
        return publish(spark, staged)

    monkeypatch.setattr(sinks, "publish", fail_on_second)
    with pytest.raises(OSError):
        sinks.replace_layers([(spark.range(2).toDF("new"), one, "parquet"), (spark.range(2).toDF("new"), two, "parquet")])
    assert spark.read.parquet(one).columns == spark.read.parquet(two).columns == ["old"]


def test_layer_moved_aside_by_an_interrupted_publish_is_restored(spark, scratch):
    path = os.path.join(scratch, "layer")
    for name in ("a", "b"):
        parquet_sink(spark.range(2).toDF(name), path)
    assert sinks.restore_interrupted(spark, path) is None
    os.rename(path, os.path.join(scratch, "_layer.replaced-zzz"))
    sinks.restore_interrupted(spark, path)
    assert spark.read.parquet(path).columns == ["b"]


def test_empty_gold_is_written(spark, scratch, sf0001):
    gold = hourly_join(
        weather_silver(read_table(spark, sf0001, "weather_obs")), crime_silver(read_table(spark, sf0001, "crime_reports"))
    ).where("false")
    back = layers.write_gold_partitioned(gold, os.path.join(scratch, "gold"))
    assert back.columns == gold.columns and back.count() == 0
