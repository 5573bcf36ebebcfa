"""Count events that follow an earlier event of the same key within a time span.

The plain way is a window ordered by time per key, which gathers every event
of a key into one task; a key holding a third of all events would then be
one task's work.  Here time is cut into buckets as wide as the span, so an
event's earlier partner within the span lies in its own bucket or the one
before it:

* any event later than its bucket's first instant has an earlier event in
  the same bucket, less than one span before it;
* events at the bucket's first instant are repeats exactly when the
  previous bucket's last instant is at most one span earlier (two buckets
  back is always more than a span away).

So only three aggregates per (key, bucket) are needed: the number of
events, the first instant with its number of events, and the last instant.
All combine map-side, the join that brings each bucket's predecessor is
between one-row-per-bucket tables, and no group of events is ever gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeat_counts(events: DataFrame, keys: Sequence[str], time_col: str, within: int) -> DataFrame:
    """Per key: ``events`` and ``repeats``, the events with an earlier event of the
    same key at most ``within`` seconds before them.

    ``time_col`` holds whole epoch seconds; events with a null time are left
    out.  Earlier means strictly earlier, so events at the same instant do
    not repeat one another.  Null key values form their own key.
    """
    if within <= 0:
        raise ValueError("within must be positive")
    keys = list(keys)
    t = F.col(time_col)
    bucket = F.floor(t / F.lit(within)).cast("bigint")
    per_instant = (
        events.where(t.isNotNull())
        .groupBy(*keys, bucket.alias("__b"), t.alias("__t"))
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    per_bucket = per_instant.groupBy(*keys, "__b").agg(
        F.sum("__n").alias("__n"),
        F.min("__t").alias("__first"),
        F.min_by("__n", "__t").alias("__n_first"),
        F.max("__t").alias("__last"),
    )
    cur = per_bucket.alias("cur")
    prev = per_bucket.select(*keys, (F.col("__b") + 1).alias("__b"), F.col("__last").alias("__prev_last")).alias("prev")
    on = [F.col(f"cur.`{k}`").eqNullSafe(F.col(f"prev.`{k}`")) for k in keys] + [F.col("cur.__b") == F.col("prev.__b")]
    joined = cur.join(prev, on, "left").select(
        *[F.col(f"cur.`{k}`").alias(k) for k in keys], "cur.__n", "cur.__first", "cur.__n_first", "prev.__prev_last"
    )
    close = F.col("__prev_last").isNotNull() & (F.col("__first") - F.col("__prev_last") <= within)
    repeats = F.col("__n") - F.col("__n_first") + F.when(close, F.col("__n_first")).otherwise(F.lit(0))
    return joined.groupBy(*keys).agg(F.sum("__n").alias("events"), F.sum(repeats).alias("repeats"))
