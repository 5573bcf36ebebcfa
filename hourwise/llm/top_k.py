"""Exact top-k search by distributed histogram selection.

All queries are scored against all vectors, but no score leaves its task:
tasks send histograms, whose sum shows in which bin each query's k-th best
score lies.  That bin is cut into finer bins until it is a single value; then
the vectors above it, and the smallest ids of those that equal it, are kept.
Queries are taken in blocks of bounded size, each scored in one pass over the
vectors per refinement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourwise.llm.vectors import usable
from hourwise.session import run_dir, ship_code_by_value, staged, table_path

BINS = 2048
QUERY_BLOCK = 2048
_ROWS = 1024


def _scores(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray):
    """Ids and scores (a row per query) of the vectors, some rows at a time; which are the query itself."""
    for batch in batches:
        key = batch["id"].to_numpy()
        flat = batch["v"].flatten().to_numpy().astype(float).reshape(len(key), -1)
        for i in range(0, len(key), _ROWS):
            part = key[i:i + _ROWS]
            yield part, (queries @ flat[i:i + _ROWS].T).astype(np.int64), ids[:, None] == part[None, :]


def _kth_scores(vectors: DataFrame, model, ids: np.ndarray, k: int, low: int, high: int) -> np.ndarray:
    """Each query's k-th best score, or ``low`` if it has fewer than k vectors."""
    floor = np.full(len(ids), low, np.int64)
    above = np.zeros(len(ids), np.int64)
    width = high - low + 1
    while width > 1:
        step = -(-width // BINS)

        def histogram(batches: Iterator[pa.RecordBatch], floor=floor, step=step, width=width) -> Iterator[pa.RecordBatch]:
            own, queries = model.value
            counts = np.zeros((len(own), BINS), np.int64)
            for _, scores, self_ in _scores(batches, own, queries):
                off = scores - floor[:, None]
                query, column = np.nonzero((off >= 0) & (off < width) & ~self_)
                cell = query * BINS + off[query, column] // step
                counts += np.bincount(cell, minlength=counts.size).reshape(counts.shape)
            # Bins below a task's own k-th best score cannot hold the k-th best of all.
            beyond = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
            query, cell = np.nonzero((counts > 0) & (beyond < k))
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(cell), pa.array(counts[query, cell])], ["query", "bin", "n"]
            )

        bins = vectors.mapInArrow(histogram, "query bigint, bin bigint, n bigint").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("query").orderBy(F.desc("bin"))
        known = F.create_map(*[F.lit(int(x)) for pair in enumerate(above) for x in pair]) if above.any() else None
        before = F.lit(0) if known is None else known[F.col("query")]
        reached = bins.withColumn("sum", F.sum("n").over(down) + before)
        found = reached.where((F.col("sum") >= k) & (F.col("sum") - F.col("n") < k)).collect()  # one row per query of the block
        enough = np.zeros(len(ids), bool)
        for r in found:
            enough[r.query] = True
            floor[r.query] += r.bin * step
            above[r.query] = r["sum"] - r.n
        floor[~enough] = low
        above[~enough] = k  # fewer than k vectors: everything counts
        width = step
    return floor


def _best_of_block(vectors: DataFrame, rows: list, longest: float, k: int) -> DataFrame:
    """The k best vectors for each of a block's queries."""
    schema = "query_id bigint, id bigint, score bigint"
    ids, matrix = np.array([r.id for r in rows]), np.array([r.v for r in rows], float)
    model = vectors.sparkSession.sparkContext.broadcast((ids, matrix))
    reach = int(np.ceil(np.sqrt((matrix**2).sum(axis=1)).max() * longest)) + 1
    least = _kth_scores(vectors, model, ids, k, -reach, reach)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, queries = model.value
        ties: list[np.ndarray] = [np.empty(0, np.int64)] * len(own)
        for key, scores, self_ in _scores(batches, own, queries):
            query, column = np.nonzero((scores > least[:, None]) & ~self_)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[query]), pa.array(key[column]), pa.array(scores[query, column])], ["query_id", "id", "score"]
            )
            equal = (scores == least[:, None]) & ~self_
            for q in np.flatnonzero(equal.any(axis=1)).tolist():
                # No more than k of them can be among the best.
                ties[q] = np.sort(np.concatenate([ties[q], key[equal[q]]]))[:k]
        counts = [len(t) for t in ties]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(own, counts)), pa.array(np.concatenate(ties)), pa.array(np.repeat(least, counts))],
            ["query_id", "id", "score"],
        )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = vectors.mapInArrow(select, schema).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k vectors with the greatest inner product with each query.

    Both tables have id (bigint) and v (array of whole numbers); a query is
    scored against the vectors of its own length.  Its own id is no candidate;
    equal scores go to the smaller id.  Returns query_id, rank from 1, id and
    score.  Hand in written tables with few different lengths.

    Each block of queries is written before the next one starts, so the plan
    stays the same however many there are.
    """
    ship_code_by_value()
    spark = vectors.sparkSession
    schema = "query_id bigint, rank int, id bigint, score bigint"
    found = run_dir(spark, "top-k")
    spark.createDataFrame([], schema).write.parquet(found)
    size = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    for length, total in queries.groupBy(F.size("v")).count().collect():
        same = vectors.where(F.size("v") == length)
        longest = same.agg(F.max(size)).first()[0] or 0.0
        blocks = -(-total // QUERY_BLOCK)
        for block in range(blocks):
            own = (F.size("v") == length) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
            rows = queries.where(own).collect()
            if rows:
                _best_of_block(same, rows, longest, k).write.mode("append").parquet(found)
    return spark.read.schema(schema).parquet(found)


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """Usable vectors with components turned into floor(scale * x).

    Vectors that are null, empty or hold null or non-finite components are left out.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where(usable("v") & F.col("id").isNotNull())
    return rows.select("id", F.transform("v", lambda x: F.floor(x.cast("double") * scale).cast("bigint")).alias("v"))


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = staged(whole_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")), "vec_id", "embedding"), "whole-vectors")
    found = top_k(vectors, vectors.where(F.col("id") % every == 0), k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
