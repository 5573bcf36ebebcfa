"""Stationary distribution of per-place Markov chains of weather states.

Transition counts are produced by Spark (a self-join of each hour with the
next hour); the per-place matrices handed to ``applyInPandas`` have one row
and column per weather state, so each group is tiny and bounded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hourwise.session import ship_code_by_value


def _stationary(pdf: pd.DataFrame, group: str) -> pd.DataFrame:
    states = sorted(set(pdf["from_state"]).union(pdf["to_state"]))
    idx = {s: i for i, s in enumerate(states)}
    k = len(states)
    counts = np.zeros((k, k))
    for a, b, n in zip(pdf["from_state"], pdf["to_state"], pdf["transitions"]):
        counts[idx[a], idx[b]] += n
    p = np.zeros((k, k))
    for i in range(k):
        total = counts[i].sum()
        if total > 0:
            p[i] = counts[i] / total
        else:
            p[i, i] = 1.0
    q = (np.eye(k) + p) / 2.0
    # pi Q^k for k = 2^64 by repeated squaring: far past convergence of the
    # lazy chain, in 64 small matrix products.
    m = q
    for _ in range(64):
        m = m @ m
        m = m / m.sum(axis=1, keepdims=True)
    pi = np.full(k, 1.0 / k) @ m
    pi = pi / pi.sum()
    return pd.DataFrame({group: [pdf[group].iloc[0]] * k, "state": states, "probability": pi})


def stationary_distribution(transitions: DataFrame, group: str = "location_id") -> DataFrame:
    """``transitions`` has (group, from_state, to_state, transitions) counts."""
    ship_code_by_value()
    return transitions.groupBy(group).applyInPandas(
        lambda pdf: _stationary(pdf, group), f"{group} bigint, state string, probability double"
    )
