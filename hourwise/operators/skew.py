"""Equi-joins that stay balanced when a few keys hold a large share of rows.

Hot keys are found with one aggregation over the large side's keys
(combined map-side), so the list holds at most ``rows / hot_key_rows``
keys and is broadcast after a size check.  Rows of the large side with a
hot key are spread over ``salts`` sub-keys by a hash of the row; the small
side's rows for those keys are replicated once per salt.  Rows with other
keys join as usual.  The result is the same multiset as the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.operators.tables import broadcast_if_small

_SALT = "__salt"
_HOT = "__hot"


def hot_keys(df: DataFrame, keys: Sequence[str], hot_key_rows: int) -> DataFrame:
    """Keys of ``df`` with more than ``hot_key_rows`` rows."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .where(F.col("__rows") > hot_key_rows)
        .select(*keys, F.lit(True).alias(_HOT))
    )


def thin_busy_keys(df: DataFrame, key: str, busy_rows: int) -> DataFrame:
    """``df`` with the copies of rows removed where ``key`` has more than ``busy_rows`` rows.

    Other rows stay as they are, copies included.  For a step that gathers the
    rows of each key: a row repeated very often no longer fills one task, and
    the rows of all other keys need not be moved to be compared.  A null key
    counts as a key.
    """
    busy = df.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("__rows")).where(F.col("__rows") > busy_rows)
    busy = busy.select("__key", F.lit(True).alias(_HOT)).checkpoint()
    if busy.isEmpty():
        return df
    marked = df.join(broadcast_if_small(busy), F.col(key).eqNullSafe(F.col("__key")), "left").drop("__key")
    return marked.where(F.col(_HOT).isNull()).drop(_HOT).union(marked.where(_HOT).drop(_HOT).distinct())


def salted_join(
    small: DataFrame, large: DataFrame, keys: Sequence[str], hot_key_rows: int, salts: int = 32, how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """``small.join(large, keys, how)`` with hot keys of ``large`` spread over ``salts`` tasks.

    ``counted`` is where hot keys are looked for, by default ``large``: give rows that
    cost less to compute and hold every key at least as often.
    """
    if how != "inner":
        raise ValueError("salted_join supports inner joins")
    # The hot-key list is computed once and checkpointed: it is small, and
    # both sides of the join read it.
    hot = broadcast_if_small(hot_keys(large if counted is None else counted, keys, hot_key_rows).checkpoint())
    big = large.join(hot, list(keys), "left").withColumn(
        _SALT,
        F.when(F.col(_HOT), F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in large.columns]), F.lit(salts))).otherwise(0),
    ).drop(_HOT)
    fan = F.when(F.col(_HOT), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    sm = small.join(hot, list(keys), "left").withColumn(_SALT, F.explode(fan)).drop(_HOT)
    return sm.join(big, [*keys, _SALT], "inner").drop(_SALT)
