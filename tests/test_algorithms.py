"""Queries without reference SQL, checked against brute force, exact counts,
their own fixed-point conditions or held-out accuracy."""

import math
from collections import Counter, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourwise.operators.components import connected_cells
from hourwise.operators.markov import stationary_distribution
from hourwise.plans import dashboards, reports, weather_series
from hourwise.plans.crime import crime_silver
from hourwise.plans.gold import gold_from_tables
from hourwise.sources.tables import read_table


def brute_components(cells):
    left, comps = set(cells), {}
    while left:
        start = min(left)
        queue, members = deque([start]), []
        left.discard(start)
        while queue:
            p, a, b = queue.popleft()
            members.append((p, a, b))
            for da in (-1, 0, 1):
                for db in (-1, 0, 1):
                    n = (p, a + da, b + db)
                    if n in left:
                        left.discard(n)
                        queue.append(n)
        root = min(members)
        for m in members:
            comps[m] = (root[1], root[2], len(members))
    return comps


def test_components_match_breadth_first_search(spark):
    # made-up hot cells: a long snake, a diagonal chain, isolated cells, two places
    cells = [(1, i, (i // 2) * 2 if i % 4 < 2 else 5) for i in range(60)]
    cells += [(1, 100 + i, 100 + i) for i in range(25)]
    cells += [(1, 200, 200), (1, 202, 202), (2, 0, 0), (2, 1, 1), (2, 5, 5)]
    cells = sorted(set(cells))
    df = spark.createDataFrame([(p, a, b, 20 + a % 3) for p, a, b in cells], "location_id bigint, cell_lat bigint, cell_lon bigint, crimes bigint")
    got = {(r.location_id, r.cell_lat, r.cell_lon): (r.component_lat, r.component_lon, r.component_cells) for r in connected_cells(df).collect()}
    assert got == brute_components(cells)


def test_hotspot_components_on_reports(spark, sf0001):
    out = reports.hotspot_cell_components_from_tables(spark, sf0001, min_crimes=3).collect()
    cells = [(r.location_id, r.cell_lat, r.cell_lon) for r in out]
    expected = brute_components(cells)
    assert {(r.location_id, r.cell_lat, r.cell_lon): (r.component_lat, r.component_lon, r.component_cells) for r in out} == expected
    crimes = {(r.location_id, r.cell_lat, r.cell_lon): r.crimes for r in out}
    for r in out:
        members = [c for c, v in expected.items() if v[:2] == (r.component_lat, r.component_lon) and c[0] == r.location_id]
        assert r.component_crimes == sum(crimes[m] for m in members)


def test_stationary_distribution_by_power_iteration(spark):
    # made-up transition counts for one place, with a state that has no way out
    counts = [("A", "A", 5), ("A", "B", 3), ("B", "A", 2), ("B", "C", 1), ("C", "C", 0)]
    df = spark.createDataFrame([(1, a, b, n) for a, b, n in counts if n] + [(1, "B", "D", 1)],
                               "location_id bigint, from_state string, to_state string, transitions bigint")
    got = {r.state: r.probability for r in stationary_distribution(df).collect()}
    states = ["A", "B", "C", "D"]
    m = np.zeros((4, 4))
    for a, b, n in [("A", "A", 5), ("A", "B", 3), ("B", "A", 2), ("B", "C", 1), ("B", "D", 1)]:
        m[states.index(a), states.index(b)] += n
    p = np.array([row / row.sum() if row.sum() else np.eye(4)[i] for i, row in enumerate(m)])
    q = (np.eye(4) + p) / 2
    pi = np.full(4, 0.25)
    for _ in range(20000):
        pi = pi @ q
    assert set(got) == set(states)
    for s, v in zip(states, pi):
        assert got[s] == pytest.approx(v, abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0)


def test_distinct_report_sketch_within_bounds(spark, sf001):
    approx = reports.approx_reports_per_area_day_from_tables(spark, sf001)
    silver = crime_silver(read_table(spark, sf001, "crime_reports")).where("timestamp IS NOT NULL")
    exact = silver.groupBy("location_id", "area", F.to_date("timestamp").alias("date")).agg(F.countDistinct("dr_no").alias("n"))
    j = approx.join(exact, ["location_id", "area", "date"], "full").collect()
    assert all(r.n is not None and r.approx_reports is not None for r in j)
    errs = [abs(r.approx_reports - r.n) for r in j]
    within5 = sum(e <= math.ceil(0.05 * r.n) for e, r in zip(errs, j))
    assert within5 >= 0.99 * len(j)
    assert all(e <= math.ceil(0.2 * r.n) for e, r in zip(errs, j))


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    tol = max(1, int(0.01 * n))
    exact = max(1, math.ceil(q * n))
    lo, hi = max(1, exact - tol), min(n, exact + tol)
    return got in values[lo - 1:hi]


def test_temperature_quantile_sketch_ranks(spark, sf001):
    got = weather_series.approx_temperature_quantiles_from_tables(spark, sf001).collect()
    d = weather_series._dedup(spark, sf001).where("main.temp IS NOT NULL")
    import hourwise.functions.labels as L
    vals = d.select("location_id", L.season(F.month(F.timestamp_seconds("dt"))).alias("season"),
                    (F.col("main.temp") - 273.15).alias("t")).toPandas()
    for r in got:
        v = vals[(vals.location_id == r.location_id) & (vals.season == r.season)].t.tolist()
        assert r.n == len(v)
        for q, x in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
            assert _rank_ok(v, q, x)


def test_delay_quantile_sketch_ranks(spark, sf001):
    got = reports.approx_reporting_delay_quantiles_from_tables(spark, sf001).collect()
    d = reports._delays(spark, sf001).toPandas()
    for r in got:
        v = d[d.Crime_Category.isna()].delay_days.tolist() if r.Crime_Category is None else d[d.Crime_Category == r.Crime_Category].delay_days.tolist()
        assert r.reports == len(v)
        for q, x in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(v, q, x)


def test_heavy_hitters_rules(spark, sf001):
    got = {r.crm_cd_desc: r.est_rows for r in reports.heavy_hitter_descriptions_from_tables(spark, sf001).collect()}
    raw = read_table(spark, sf001, "crime_reports")
    n = raw.count()
    exact = {r.crm_cd_desc: r["count"] for r in raw.where("crm_cd_desc IS NOT NULL").groupBy("crm_cd_desc").count().collect()}
    for text, c in exact.items():
        if c >= 0.02 * n:
            assert text in got
        if c < 0.01 * n:
            assert text not in got
    for text, est in got.items():
        assert exact[text] <= est <= exact[text] + 0.001 * n


def test_stratified_sample_bounds_and_repeatability(spark, sf001):
    gold = gold_from_tables(spark, sf001)
    f = 0.05
    s1 = dashboards.stratified_gold_sample(gold, f, seed=11)
    s2 = dashboards.stratified_gold_sample(gold, f, seed=11)
    from compare import spark_rows

    r1 = spark_rows(s1)
    assert r1 == spark_rows(s2)
    sizes = Counter(r.Crime_Category for r in s1.select("Crime_Category").collect())
    totals = {r.Crime_Category: r["count"] for r in gold.groupBy("Crime_Category").count().collect()}
    for cat, n in totals.items():
        assert abs(sizes.get(cat, 0) - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 1, cat
    whole = Counter(spark_rows(gold))
    assert all(whole[k] >= v for k, v in Counter(r1).items())


def test_sample_of_one_huge_copy_group(spark):
    # made-up rows: one row repeated 30,000 times (a third of the input) and many unique rows
    df = spark.range(60000).select((F.col("id") + 1).alias("k"), F.lit("x").alias("Crime_Category")).unionByName(
        spark.range(30000).select(F.lit(0).cast("bigint").alias("k"), F.lit("hot").alias("Crime_Category"))
    )
    s = dashboards.stratified_gold_sample(df, 0.1, seed=5)
    counts = {r.Crime_Category: r["count"] for r in s.groupBy("Crime_Category").count().collect()}
    for cat, n in (("x", 60000), ("hot", 30000)):
        assert abs(counts[cat] - 0.1 * n) <= 4 * math.sqrt(0.1 * 0.9 * n) + 1
    assert counts == {r.Crime_Category: r["count"] for r in dashboards.stratified_gold_sample(df, 0.1, seed=5).groupBy("Crime_Category").count().collect()}


def test_salted_join_equals_plain_join(spark):
    from compare import spark_rows
    from hourwise.operators.skew import salted_join

    # made-up data: one hour holds most crime rows
    weather = spark.createDataFrame([(1, h, f"w{h}") for h in range(5)] + [(1, 0, "dup")], "location_id bigint, timestamp_unix bigint, w string")
    crime = spark.range(5000).select(F.lit(1).cast("bigint").alias("location_id"),
                                     F.when(F.col("id") < 4000, 0).otherwise(F.col("id") % 5).cast("bigint").alias("timestamp_unix"),
                                     F.col("id").alias("dr_no"))
    plain = weather.join(crime, ["location_id", "timestamp_unix"])
    salted = salted_join(weather, crime, ["location_id", "timestamp_unix"], hot_key_rows=1000, salts=8)
    assert spark_rows(salted.select(*plain.columns)) == spark_rows(plain)
