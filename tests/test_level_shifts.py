"""Levels against all possible cuts of short series, planted shifts and the reports' own totals."""

import math
import os
from itertools import combinations

import numpy as np

from compare import duck
from conftest import data_root
from hourwise.operators.levels import TIE, cut_levels
from hourwise.plans.crime import CRIME_REPORT_DEDUPE_SQL, CRIME_SILVER_SQL
from hourwise.plans.level_shifts import crime_level_shifts_from_tables


def test_cuts_are_the_best_of_all():
    rng = np.random.default_rng(8)
    for _ in range(60):
        counts = rng.poisson(rng.choice([0, 1, 6, 20], 9))
        penalty = rng.choice([0.0, 1.0, 4.0])

        def cost(starts):
            parts = [counts[i:j] for i, j in zip(starts, [*starts[1:], 9])]
            return sum(penalty - (2 * p.sum() * math.log(p.mean()) if p.sum() else 0) for p in parts)

        cuts = [(0, *c) for k in range(9) for c in combinations(range(1, 9), k)]
        least = min(map(cost, cuts))
        best = min((c for c in cuts if cost(c) < least + TIE), key=lambda c: (len(c), c))
        assert cut_levels(counts, penalty) == list(best)


def test_finds_planted_shifts_and_none_in_flat_series():
    rng = np.random.default_rng(3)
    penalty = 3 * math.log(104)
    assert cut_levels(np.full(104, 5), penalty) == cut_levels(np.zeros(104), penalty) == [0]
    assert sum(len(cut_levels(rng.poisson(20, 104), penalty)) > 1 for _ in range(100)) < 10
    found = cut_levels(np.concatenate([rng.poisson(20, 40), rng.poisson(60, 30), rng.poisson(5, 34)]), penalty)
    assert len(found) == 3 and abs(found[1] - 40) <= 1 and abs(found[2] - 70) <= 1


def test_levels_cover_all_weeks_and_reports(spark):
    for folder in ("sf0.001", "odd"):
        tables = os.path.join(data_root(), folder)
        rows = crime_level_shifts_from_tables(spark, tables).orderBy("location_id", "area", "level").collect()
        series = {}
        for r in rows:
            series.setdefault((r.location_id, r.area), []).append(r)
        for levels in series.values():
            assert (str(levels[0].first_week), str(levels[-1].last_week)) == ("2023-12-04", "2025-11-24")
            assert all((b.first_week - a.last_week).days == 7 and b.level == a.level + 1 for a, b in zip(levels, levels[1:]))
        exact = duck(tables).sql(f"""WITH r AS ({CRIME_REPORT_DEDUPE_SQL})
            SELECT location_id, area, count(*) FROM ({CRIME_SILVER_SQL.replace("FROM crime_reports", "FROM r")})
            WHERE "timestamp" >= '2023-12-04' AND "timestamp" < '2025-12-01' GROUP BY ALL""").fetchall()
        assert {k: sum(r.crimes for r in v) for k, v in series.items()} == {(a, b): n for a, b, n in exact}
