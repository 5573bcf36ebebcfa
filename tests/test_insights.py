"""Poisson rate intervals, checked against exact bounds found by bisection."""

import math

import pytest
from pyspark.sql import functions as F

from hourwise.plans.insights import beaufort_force, poisson_interval


def _poisson_cdf(k, mu):
    term = total = math.exp(-mu)
    for i in range(1, k + 1):
        term *= mu / i
        total += term
    return total


def _solve(f, lo, hi):
    for _ in range(200):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if f(mid) else (lo, mid)
    return (lo + hi) / 2


def exact_bounds(k, alpha=0.05):
    """Exact two-sided bounds: P(X >= k | lo) = alpha/2 and P(X <= k | hi) = alpha/2."""
    lo = 0.0 if k == 0 else _solve(lambda m: 1 - _poisson_cdf(k - 1, m) < alpha / 2, 0.0, 10.0 * k + 10)
    hi = _solve(lambda m: _poisson_cdf(k, m) > alpha / 2, 0.0, 10.0 * k + 20)
    return lo, hi


@pytest.mark.parametrize("k", [0, 1, 2, 3, 5, 10, 30, 100, 400])
def test_byar_bounds_close_to_exact(spark, k):
    lo, hi = poisson_interval(F.lit(k))
    got = spark.range(1).select(lo.alias("lo"), hi.alias("hi")).first()
    want_lo, want_hi = exact_bounds(k)
    assert got["lo"] <= k <= got["hi"]
    assert got["hi"] == pytest.approx(want_hi, rel=0.02)
    if k >= 5:
        assert got["lo"] == pytest.approx(want_lo, rel=0.02, abs=1e-9)
    else:
        # Few counts: the approximate lower bound is below the exact one.
        assert 0.0 <= got["lo"] <= want_lo


def test_beaufort_force_bounds(spark):
    speeds = [None, 0.0, 0.49, 0.5, 1.59, 1.6, 7.99, 8.0, 32.69, 32.7, 60.0]
    df = spark.createDataFrame([(v,) for v in speeds], "speed double")
    got = [r[0] for r in df.select(beaufort_force(F.col("speed"))).collect()]
    assert got == [None, 0, 0, 1, 1, 2, 4, 5, 11, 12, 12]
