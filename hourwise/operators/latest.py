"""Keep the newest version of every key.

Implemented as an aggregation of ``max(struct(version, other columns...))``
per key rather than a window: the aggregation combines map-side before the
shuffle, so even a key holding a large share of the rows never lands whole
in one task, and ties on the version are broken deterministically by the
remaining columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PACKED = "__latest"
_VERSION = "__version"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: str, tiebreak: Sequence[Column] = ()
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version``, columns as they are.

    Rows tied on the version are decided by the greatest ``tiebreak`` values
    in order (null lowest), then by the remaining columns.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(
        F.col(version).alias(_VERSION),
        *[c.alias(f"__t{i}") for i, c in enumerate(tiebreak)],
        *[F.col(f"`{c}`") for c in others],
    )
    agg = df.groupBy(*keys).agg(F.max(packed).alias(_PACKED))
    return agg.select(
        *[F.col(f"`{c}`") if c in keys else F.col(_PACKED).getField(c).alias(c) for c in df.columns]
    )


def newest_wins_merge(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], version: str, tiebreak: Sequence[Column] = (),
    together: Sequence[str] = (),
) -> DataFrame:
    """Merge ``updates`` into ``target``: an update replaces a target row only
    when its version is strictly greater; new keys are inserted; nothing is deleted.

    All versions of a key, old and new, meet in one aggregation: the greatest
    version wins, on a tie with the target the target row stays, and among
    updates tied on the version ``tiebreak`` decides.  With ``together``, some
    of the keys, rows equal in them meet in one task and the result stays there.
    """
    cols = target.columns
    tagged = target.select(*cols, F.lit(1).alias("__side")).unionByName(
        updates.select(*cols, F.lit(0).alias("__side"))
    )
    if together:
        tagged = tagged.repartition(*together)
    others = [c for c in cols if c not in keys]
    packed = F.struct(
        F.col(version).alias(_VERSION), F.col("__side"),
        *[c.alias(f"__t{i}") for i, c in enumerate(tiebreak)],
        *[F.col(f"`{c}`") for c in others],
    )
    agg = tagged.groupBy(*keys).agg(F.max(packed).alias(_PACKED))
    return agg.select(
        *[F.col(f"`{c}`") if c in keys else F.col(_PACKED).getField(c).alias(c) for c in cols]
    )
