"""Keyed merges into a Parquet table laid out in hash buckets.

The target is partitioned by ``buckets``, the number of buckets it was made
with, and ``bucket = pmod(xxhash64(keys), buckets)``.  A merge reads only the
buckets its batch touches (a partition filter built from the touched bucket
ids), resolves each key with ``newest_wins_merge``, stages the merged buckets,
and swaps them in with a dynamic partition overwrite, so the cost of a merge
grows with the batch, not with the target.  Replaying a batch changes nothing:
an update must be strictly newer than the target row to replace it.

A new table is renamed into place.  Before a swap the staged buckets are renamed to ``_<name>.merging`` beside
the target.  A run that ends during the swap leaves them there, and the next
merge or read finishes the swap first, so no row is lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.operators.latest import latest_per_key, newest_wins_merge
from hourwise.operators.tables import broadcast_if_small
from hourwise.sources.sinks import discard_staging, path_exists, rename, stage_layer

BUCKET = "bucket"
BUCKETS = "buckets"
# Parts of a bucket that different tasks may merge and write.
SLICE = "__slice"
SLICES = 16
# Rows of one key in a batch from which on they are reduced before they are moved.
BUSY_KEY_ROWS = 10_000


def bucket_of(keys: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _few_versions(batch: DataFrame, keys: Sequence[str], version: str, tiebreak) -> DataFrame:
    """``batch`` with the newest row alone of each key that has very many, so that none fills a task."""
    names = [f"__key{i}" for i in range(len(keys))]
    busy = batch.groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names)]).agg(F.count(F.lit(1)).alias("__rows"))
    busy = busy.where(F.col("__rows") > BUSY_KEY_ROWS)
    if busy.isEmpty():
        return batch
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, names)])
    marked = batch.join(broadcast_if_small(busy), same, "left")
    rest, many = (marked.where(c).select(*batch.columns) for c in (F.col("__rows").isNull(), F.col("__rows").isNotNull()))
    return rest.union(latest_per_key(many, keys, version, tiebreak))


def _swap_in(spark: SparkSession, staging: str, target: str) -> None:
    (
        spark.read.parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKETS, BUCKET)
        .parquet(target)
    )


def _merging(target: str) -> str:
    head, _, name = target.rstrip("/").rpartition("/")
    return f"{head}/_{name}.merging"


def finish_interrupted_merge(spark: SparkSession, target: str) -> bool:
    """Swap in the buckets an interrupted merge left beside ``target``; whether there were any.

    The left-over folder is kept under another name, since another run made it.
    """
    left = _merging(target)
    if not path_exists(spark, left):
        return False
    _swap_in(spark, left, target)
    rename(spark, left, f"{left}-finished-{uuid.uuid4().hex[:12]}")
    return True


def merge_into(
    spark: SparkSession,
    target: str,
    updates: DataFrame,
    keys: Sequence[str],
    version: str,
    buckets: int = 64,
    tiebreak=(),
) -> int:
    """Merge ``updates`` into the bucketed Parquet table at ``target``; returns rows staged.

    ``buckets`` counts for a new table only; an existing one keeps its own
    number.  One merge at a time may run on a table.
    """
    finish_interrupted_merge(spark, target)
    current = spark.read.parquet(target) if path_exists(spark, target) else None
    if current is not None:
        buckets = current.select(BUCKETS).first()[0]
    batch = updates.withColumn(BUCKETS, F.lit(buckets)).withColumn(BUCKET, bucket_of(keys, buckets))
    # Rows are moved once, to the task that both merges and writes their slice of a bucket.
    sliced = lambda df: df.withColumn(SLICE, F.pmod(F.xxhash64(F.lit(SLICE), *[F.col(k) for k in keys]), F.lit(SLICES)))
    placed = [BUCKETS, BUCKET, SLICE, *keys]
    few = sliced(_few_versions(batch, keys, version, tiebreak))
    if current is not None:
        # The touched bucket ids (at most ``buckets`` integers) become a
        # partition filter, so only those bucket folders are read.
        touched = [r[0] for r in batch.select(BUCKET).distinct().collect()]
        old = current.where(F.col(BUCKET).isin(touched))
        merged = newest_wins_merge(sliced(old).select(*few.columns), few, placed, version, tiebreak, [BUCKET, SLICE])
    else:
        merged = latest_per_key(few.repartition(BUCKET, SLICE), placed, version, tiebreak)
    staged = stage_layer(merged.drop(SLICE), target, "parquet", partition_by=[BUCKETS, BUCKET], allow_empty=True)
    if not staged.rows:
        discard_staging(spark, staged.staging)
        return 0
    if current is None:
        rename(spark, staged.staging, target)
        return staged.rows
    rename(spark, staged.staging, _merging(target))
    _swap_in(spark, _merging(target), target)
    discard_staging(spark, _merging(target))
    return staged.rows


def read_merged(spark: SparkSession, target: str, columns: Sequence[str]) -> DataFrame:
    """The merged table without its bucket columns."""
    finish_interrupted_merge(spark, target)
    return spark.read.parquet(target).select(*[f"`{c}`" for c in columns])
