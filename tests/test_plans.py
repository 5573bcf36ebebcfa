"""Physical-plan properties that matter at scale."""

from hourwise.plans import dashboards, gold, weather
from hourwise.plans.crime import crime_silver_from_tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_transforms_are_one_stage_without_python(spark, sf0001):
    for df in (weather.weather_silver_from_tables(spark, sf0001), crime_silver_from_tables(spark, sf0001)):
        p = plan(df)
        assert "Exchange" not in p
        assert "EvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_weather_scan_reads_only_used_leaves(spark, sf0001):
    p = plan(weather.weather_silver_from_tables(spark, sf0001))
    assert "main:struct<temp:double>" in p
    assert "wind" not in p and "fetched_at" not in p and "visibility" not in p


def test_gold_pushes_key_filters_into_both_scans(spark, sf0001):
    p = plan(gold.gold_from_tables(spark, sf0001))
    assert p.count("PushedFilters: [IsNotNull(location_id)") == 2


def test_count_breakdowns_aggregate_crimes_before_the_join(spark, sf0001):
    p = plan(dashboards.weather_label_cube_from_tables(spark, sf0001))
    join_at = p.find("Join")
    assert join_at >= 0
    assert "partial_count" in p[join_at:]
    assert "crime_reports" in p and "ReadSchema: struct<location_id:bigint,date_occ:string,time_occ:int>" in p
