"""Range joins between point events and an hourly series, by hour buckets.

Spark has no native as-of or band join, and a plain non-equi join would be a
nested loop.  Instead each event key is expanded to the few hour buckets its
time range can touch, the series rows are keyed by their own hour bucket,
and the two meet in an equi-join on (place, bucket) followed by an exact
range filter.  The expansion is bounded by the range width (at most
``width / 3600 + 2`` buckets), so the join stays linear in the data.

Results depend only on (place, instant), so they are computed once per
distinct key and joined back to the events: repeated or co-occurring events
cost nothing extra, and a hot hour holding many events is reduced to one key
before any range work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.functions.temporal import HOUR


def _bucket(c):
    return F.floor(c / F.lit(HOUR)).cast("bigint")


def band_candidates(keys: DataFrame, key_col: str, series: DataFrame, lo: int, hi: int) -> DataFrame:
    """Pairs of (location_id, key_col) with series rows whose dt is in [key + lo, key + hi]."""
    k = keys.select(
        "location_id", key_col,
        F.explode(F.sequence(_bucket(F.col(key_col) + lo), _bucket(F.col(key_col) + hi))).alias("__b"),
    )
    s = series.withColumn("__b", _bucket(F.col("dt")))
    j = k.join(s, ["location_id", "__b"])
    return j.where(F.col("dt").between(F.col(key_col) + lo, F.col(key_col) + hi)).drop("__b")


def asof_latest(keys: DataFrame, key_col: str, series: DataFrame, tolerance: int, value_cols) -> DataFrame:
    """For each distinct key, the series row with the greatest dt in [key - tolerance, key].

    Returns (location_id, key_col, dt, *value_cols); keys without a candidate
    are absent.
    """
    cand = band_candidates(keys, key_col, series, -tolerance, 0)
    packed = F.struct(F.col("dt"), *[F.col(c) for c in value_cols])
    best = cand.groupBy("location_id", key_col).agg(F.max(packed).alias("__best"))
    return best.select(
        "location_id", key_col, F.col("__best.dt").alias("dt"),
        *[F.col("__best").getField(c).alias(c) for c in value_cols],
    )
