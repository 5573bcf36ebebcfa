"""Poisson regression on categorical labels, fitted per group.

The heavy lifting (building hourly counts and reducing them to label cells)
is done by Spark aggregations before this operator runs; each group handed
to ``applyInPandas`` is a table of at most a few hundred cells, so the
per-group Newton iterations are small and bounded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hourwise.session import ship_code_by_value

# Indicator terms with the reference level of each label left out.
POISSON_LEVELS = (
    ("temp_type", ("mild", "hot")),
    ("weather_type", ("good",)),
    ("time_of_day", ("morning", "afternoon", "evening")),
    ("season", ("spring", "summer", "fall")),
)
POISSON_TERMS = ["intercept"] + [f"{col}={lvl}" for col, lvls in POISSON_LEVELS for lvl in lvls]

# A coefficient whose magnitude grows past this while the likelihood still
# improves belongs to a direction without a finite maximum.
_DIVERGED = 25.0


def _fit_cells(cells: pd.DataFrame) -> dict[str, float | None]:
    """Newton-Raphson on cell totals: crimes ~ Poisson(hours * exp(x b))."""
    x_cols, names = [np.ones(len(cells))], ["intercept"]
    result: dict[str, float | None] = {t: None for t in POISSON_TERMS}
    for col, lvls in POISSON_LEVELS:
        for lvl in lvls:
            ind = (cells[col] == lvl).to_numpy(dtype=float)
            if (ind * cells["hours"].to_numpy()).sum() > 0:
                x_cols.append(ind)
                names.append(f"{col}={lvl}")
    x = np.column_stack(x_cols)
    y = cells["crimes"].to_numpy(dtype=float)
    n = cells["hours"].to_numpy(dtype=float)
    if y.sum() <= 0:
        return result
    beta = np.zeros(x.shape[1])
    beta[0] = np.log(y.sum() / n.sum())
    converged = False
    for _ in range(200):
        mu = n * np.exp(np.clip(x @ beta, -700, 700))
        grad = x.T @ (y - mu)
        hess = x.T @ (x * mu[:, None])
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        beta = beta + step
        if np.max(np.abs(step)) < 1e-10:
            converged = True
            break
    if not np.all(np.isfinite(beta)):
        return result
    for name, b in zip(names, beta):
        if converged and abs(b) < _DIVERGED:
            result[name] = float(b)
    return result


def poisson_by_group(cells: DataFrame, group: str) -> DataFrame:
    """Fit one model per ``group`` from cells with label columns, ``hours`` and ``crimes``."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        coefs = _fit_cells(pdf)
        return pd.DataFrame(
            {group: [pdf[group].iloc[0]] * len(POISSON_TERMS), "term": POISSON_TERMS,
             "coefficient": [coefs[t] for t in POISSON_TERMS]}
        )

    ship_code_by_value()
    return cells.groupBy(group).applyInPandas(fit, f"{group} bigint, term string, coefficient double")
