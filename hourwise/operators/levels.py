"""Lasting levels of a series of counts, told from chance by a penalty for each level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from hourwise.session import ship_code_by_value

# Costs closer than this count as equal.
TIE = 1e-6


def cut_levels(counts: np.ndarray, penalty: float) -> list[int]:
    """Where the levels of ``counts`` start, the first at 0.

    A level of w steps and s events costs ``penalty - 2 s ln(s / w)``, twice
    its negative Poisson log-likelihood up to a constant.  The cut with the
    least total cost is exact, over all numbers and lengths of levels; of
    equal costs the fewest levels win, then the earliest starts.
    """
    n = len(counts)
    total = np.append(0.0, np.cumsum(counts))
    events = total[None, :] - total[:, None]
    steps = np.arange(n + 1)[None, :] - np.arange(n + 1)[:, None]
    rate = np.where((steps > 0) & (events > 0), events / np.maximum(steps, 1), 1.0)
    cost = np.where(steps > 0, penalty - 2 * events * np.log(rate), np.inf)  # of a level from a row's step to a column's
    rest = [np.append(np.full(n, np.inf), 0.0)]  # rest[k][i]: the least cost of k levels from step i to the end
    for _ in range(n):
        rest.append((cost + rest[-1][None, :]).min(axis=1))
    least = min(r[0] for r in rest[1:])
    levels = next(k for k in range(1, n + 1) if rest[k][0] < least + TIE)
    starts, spent = [0], 0.0
    for k in range(levels - 1, 0, -1):
        through = spent + cost[starts[-1]] + rest[k]
        starts.append(int(np.flatnonzero(through < rest[levels][0] + TIE)[0]))
        spent += cost[starts[-2], starts[-1]]
    return starts


def level_starts(counts: Column | str, penalty: float) -> Column:
    """``cut_levels`` of an array column; a series is short, so each is cut within one row."""
    ship_code_by_value()

    @F.pandas_udf("array<int>")
    def starts(series: pd.Series) -> pd.Series:
        return pd.Series([cut_levels(np.asarray(s, float), penalty) for s in series], dtype=object)

    return starts(counts)
