"""Multiplicative event rates: a base rate times a factor for each label of an hour."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.session import ship_code_by_value

# Events that each factor is given beforehand at the average rate; it keeps labels with few events near 1.
PRIOR_EVENTS = 20.0


def _fit(cells: pd.DataFrame, labels: Sequence[str], prior: float) -> list[tuple[str, str, float]]:
    """Factors at which every label's expected events equal those observed, the prior counted on both sides.

    Each round sets one label's factors with the others held; the likelihood
    with its prior is concave, so the rounds settle.
    """
    events, hours = (cells[c].to_numpy(float) for c in ("events", "hours"))
    codes = {c: pd.factorize(cells[c], use_na_sentinel=False) for c in labels}
    factor = {c: np.ones(len(levels)) for c, (_, levels) in codes.items()}
    expected = hours * events.sum() / hours.sum()
    moved = 1.0
    while moved > 1e-9:
        moved = 0.0
        for c, (code, levels) in codes.items():
            seen, due = (np.bincount(code, v, len(levels)) for v in (events, expected / factor[c][code]))
            new = (seen + prior) / (due + prior)
            moved = max(moved, float(np.abs(np.log(new / factor[c])).max()))
            expected *= (new / factor[c])[code]
            factor[c] = new
    return [(c, str(level), float(f)) for c, (_, levels) in codes.items() for level, f in zip(levels, factor[c])]


def rate_factors(cells: DataFrame, group: str, labels: Sequence[str], prior: float = PRIOR_EVENTS) -> DataFrame:
    """``group`` and ``factors``, a map from ``label=level`` to its factor.

    ``cells`` holds the hours and events of each combination of labels, so a
    group is as small as the labels have combinations, whatever its events.
    Groups without an event have no row.
    """
    ship_code_by_value()

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        found = _fit(pdf, labels, prior) if pdf["events"].sum() > 0 else []
        return pd.DataFrame([(pdf[group].iloc[0], f"{c}={level}", f) for c, level, f in found], columns=[group, "label", "factor"])

    rows = cells.groupBy(group).applyInPandas(fit, f"{group} bigint, label string, factor double")
    return rows.groupBy(group).agg(F.map_from_entries(F.collect_list(F.struct("label", "factor"))).alias("factors"))


def combined_factor(factors: str, labels: Sequence[str]):
    """Product of the factors of a row's labels; levels never met before count as average."""
    product = F.lit(1.0)
    for c in labels:
        level = F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("None")))
        product = product * F.coalesce(F.try_element_at(F.col(factors), level), F.lit(1.0))
    return product
