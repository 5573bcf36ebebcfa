"""Near-duplicate embeddings by dual traversal of a cover tree.

The tree grows from its root: a node with more vectors than a block takes new
centres from a bounded sample of its own vectors, in nested levels with
halving radii, and hands every vector to the nearest.  The level is the one
expected to cost least, so a node whose vectors have no structure stays whole.
Every node knows how far its farthest vector really lies.

Pairs of nodes descend with the tree.  Two nodes can only hold a linked pair if
their centres are no farther apart than both radii and the link distance: all
other pairs go, with everything below them.  Where even the farthest vectors
are close enough, all pairs are links and only their number is needed.  What
remains at the leaves is compared exactly, in double precision, block by block.

Nodes and their pairs are tables: their number grows with the vectors.  Vectors
without any structure cannot be pruned by distances; their blocks are all compared.

Equal vectors are one vector with a weight.  A task sends link counts and one
edge per vector to its group's smallest vector, never pairs.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.llm.vectors import usable
from hourwise.operators.graph import connected_components
from hourwise.session import ship_code_by_value, staged, table_path

SAMPLE = 2048
BLOCK = 4096
# Sending a vector to one more block costs about as much as so many comparisons.
COPY_COST = 2000
_ROWS = 512
# Distances between nearly equal unit vectors are off by up to a few 1e-8.
_SLACK = 1e-6


def _unit(v: np.ndarray) -> np.ndarray:
    v = np.ldexp(v, -np.frexp(np.abs(v).max())[1])  # no square overflows or vanishes
    return v / np.sqrt((v * v).sum())


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(v, np.float64) for v in vectors])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * a @ b.T, 0))


def nested_centres(sample: np.ndarray) -> list[np.ndarray]:
    """Positions of each level's centres in the sample: every row lies within 2, 1, 1/2, ... of one.

    Each level starts from the centres of the level above.
    """
    levels, radius = [np.array([0])], 2.0
    while len(levels[-1]) < len(sample) and radius > 0.05:
        radius /= 2
        centres = levels[-1].tolist()
        nearest = _distances(sample, sample[centres]).min(axis=1)
        while (far := int(nearest.argmax())) is not None and nearest[far] > radius:
            centres.append(far)
            nearest = np.minimum(nearest, _distances(sample, sample[[far]])[:, 0])
        levels.append(np.array(centres))
    return levels


def _may_link(apart: np.ndarray, radii: np.ndarray, others: np.ndarray, reach: float) -> np.ndarray:
    """Which pairs of nodes may hold vectors within ``reach`` of each other."""
    return apart <= radii[:, None] + others[None, :] + reach + _SLACK


def _all_link(apart: np.ndarray, radii: np.ndarray, others: np.ndarray, reach: float) -> np.ndarray:
    """Which pairs of nodes hold no vectors farther than ``reach`` from each other."""
    return apart + radii[:, None] + others[None, :] <= reach - _SLACK


def best_centres(sample: np.ndarray, reach: float, total: int, block: int) -> np.ndarray:
    """Centres of the level expected to cost least for ``total`` vectors.

    Half of the sample gives the centres, the other half shows how far from
    them other vectors lie.
    """
    given, others = sample[::2], sample[1::2] if len(sample) > 1 else sample
    best, least = given[:1], np.inf
    for level in nested_centres(given):
        centres = given[level]
        apart = _distances(others, centres)
        node, own = apart.argmin(axis=1), apart.min(axis=1)
        radii = np.full(len(level), np.median(own))
        np.maximum.at(radii, node, own)
        between = _distances(centres, centres)
        near = _may_link(between, radii, radii, reach) & ~_all_link(between, radii, radii, reach)
        rows = np.bincount(node, minlength=len(level)) * (total / len(others))
        cost = rows @ near @ rows + COPY_COST * rows @ near @ np.ceil(np.maximum(rows, 1) / block)
        if cost < least:
            best, least = centres, cost
    return best


def _linked(pdf: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links within one block, or between two: per vector its number of links and its group's smallest id."""
    sides = pdf["side"].to_numpy()
    one, other = pdf[sides == 0], pdf[sides == 1]
    within = not len(other)
    other = one if within else other
    columns = ["id", "links", "group"]
    if not len(one):
        return pd.DataFrame(columns=columns)
    a, b = _matrix(one["v"]), _matrix(other["v"])
    hits = np.zeros((len(a), len(b)), bool)
    for i in range(0, len(a), _ROWS):
        hits[i:i + _ROWS] = a[i:i + _ROWS] @ b.T >= cosine
    if within:
        np.fill_diagonal(hits, False)
    rows, cols = np.flatnonzero(hits.any(axis=1)), np.flatnonzero(hits.any(axis=0))
    if not len(rows):
        return pd.DataFrame(columns=columns)
    hits = hits[np.ix_(rows, cols)]
    id_a, id_b = one["id"].to_numpy()[rows], other["id"].to_numpy()[cols]
    links_a = hits @ other["weight"].to_numpy()[cols]
    links_b = one["weight"].to_numpy()[rows] @ hits
    # Every vector takes the smallest id among its own and its links', until none changes.
    group_a, group_b, top = id_a.copy(), id_b.copy(), np.iinfo(np.int64).max
    while True:
        least = np.concatenate([
            np.where(hits[i:i + _ROWS], group_b[None, :], top).min(axis=1) for i in range(0, len(rows), _ROWS)
        ])
        new_a = np.minimum(group_a, least)
        least = np.min([
            np.where(hits[i:i + _ROWS], new_a[i:i + _ROWS, None], top).min(axis=0) for i in range(0, len(rows), _ROWS)
        ], axis=0)
        new_b = np.minimum(group_b, least)
        if (new_a == group_a).all() and (new_b == group_b).all():
            break
        group_a, group_b = new_a, new_b
    if within:
        return pd.DataFrame({"id": id_a, "links": links_a, "group": group_a})
    return pd.DataFrame({
        "id": np.append(id_a, id_b), "links": np.append(links_a, links_b), "group": np.append(group_a, group_b),
    })


def _children(pdf: pd.DataFrame, reach: float, block: int) -> pd.DataFrame:
    """New centres for a node from a sample of its vectors; none if it had better stay whole."""
    node, centres = pdf["parent"].iloc[0], best_centres(_matrix(pdf["v"]), reach, int(pdf["n"].iloc[0]), block)
    found = range(len(centres)) if len(centres) > 1 else []
    return pd.DataFrame({
        "parent": [node for _ in found], "node": [f"{node}.{i}" for i in found], "centre": [centres[i].tobytes() for i in found],
    }, dtype=object)


def _nearest(pdf: pd.DataFrame) -> pd.DataFrame:
    """Vectors (without a node yet) with the nearest of the centres among them."""
    given = pdf["node"].notna().to_numpy()
    rows, centres = pdf[~given], pdf[given]
    if not len(rows):
        return pd.DataFrame(columns=["id", "weight", "v", "node", "distance"])
    apart = _distances(_matrix(rows["v"]), _matrix(centres["v"]))
    nodes = centres["node"].to_numpy(dtype=object)[apart.argmin(axis=1)]
    return rows[["id", "weight", "v"]].assign(node=pd.Series(nodes, rows.index, dtype=object), distance=apart.min(axis=1))


def _node_pairs(pdf: pd.DataFrame, reach: float) -> pd.DataFrame:
    """Pairs of nodes below two others (or below one) that may hold links, and whether all their vectors are linked."""
    sides = pdf["side"].to_numpy()
    one, other = pdf[sides == 0], pdf[sides == 1]
    within = not len(other)
    other = one if within else other
    apart = _distances(_matrix(one["centre"]), _matrix(other["centre"]))
    radii = one["radius"].to_numpy(), other["radius"].to_numpy()
    near = _may_link(apart, *radii, reach)
    i, j = np.nonzero(np.triu(near) if within else near)
    a, b = (pd.Series(side["node"].to_numpy(dtype=object)[k], dtype=object) for side, k in ((one, i), (other, j)))
    return pd.DataFrame({"a": a, "b": b, "whole": _all_link(apart, *radii, reach)[i, j]})


def _cover_tree(rows: DataFrame, reach: float, block: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Leaves of the tree over ``rows`` (id, weight, v, node: the root each belongs to).

    Returns the vectors with their leaf, the leaves (node, n, weight, least id)
    and the pairs of leaves (a, b, whole) that may hold links, each pair once.
    """
    def described(placed: DataFrame) -> DataFrame:
        return placed.groupBy("node").agg(
            F.max("distance").alias("radius"), F.count(F.lit(1)).alias("n"), F.sum("weight").alias("weight"), F.min("id").alias("least")
        )

    moving = rows.withColumn("distance", F.lit(2.0))
    leaves, settled = [], []
    fresh = staged(described(moving).withColumn("centre", F.lit(None).cast("binary")), "cover-nodes")
    pairs = fresh.select(F.col("node").alias("a"), F.col("node").alias("b"), F.lit(False).alias("whole"))
    while True:
        large = fresh.where((F.col("n") > block) & (2 * F.col("radius") > reach - _SLACK)).select(F.col("node").alias("parent"), "n")
        own = moving.withColumnRenamed("node", "parent").join(large, "parent")
        draw = F.pmod(F.xxhash64("id", "parent"), F.lit(1 << 40)) / float(1 << 40)
        children = staged(
            own.where(draw * F.col("n") < 2 * SAMPLE).select("parent", "n", "v").groupBy("parent")
            .applyInPandas(lambda pdf: _children(pdf, reach, block), "parent string, node string, centre binary"),
            "cover-centres",
        )
        split = children.select("parent").distinct()
        kept = fresh.join(split, F.col("node") == F.col("parent"), "left_anti")
        settled.append(kept)
        leaves.append(moving.join(split, F.col("node") == F.col("parent"), "left_anti"))
        if children.isEmpty():
            break
        # A node's vectors go to tasks in portions of a few blocks, each with all of its new centres.
        portions = F.ceil(F.col("n") / (4 * block))
        columns = ["parent", "portion", "id", "weight", "v", "node"]
        there = own.join(split, "parent").select(
            "parent", F.pmod(F.xxhash64("id"), portions).alias("portion"), "id", "weight", "v", F.lit(None).cast("string").alias("node")
        )
        centres = children.join(large, "parent").select(
            "parent", F.explode(F.sequence(F.lit(0).cast("bigint"), portions - 1)).alias("portion"),
            F.lit(0).cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("weight"), F.col("centre").alias("v"), "node",
        )
        moving = staged(
            there.select(columns).union(centres.select(columns)).groupBy("parent", "portion")
            .applyInPandas(_nearest, "id bigint, weight bigint, v binary, node string, distance double"),
            "covered-vectors",
        )
        fresh = staged(described(moving).join(children.select("node", "centre"), "node"), "cover-nodes")
        # Pairs with a node that was split descend to its children; a node that was not stands for itself.
        below = fresh.join(children.select("node", "parent"), "node").select("parent", "node", "centre", "radius")
        for old in settled:
            below = below.union(old.select(F.col("node").alias("parent"), "node", "centre", "radius"))
        moved = split.withColumn("moved", F.lit(True))
        marked = pairs.join(moved.toDF("a", "moved_a"), "a", "left").join(moved.toDF("b", "moved_b"), "b", "left")
        touched = F.coalesce("moved_a", "moved_b", F.lit(False)) & ~F.col("whole")
        descending = marked.where(touched).select("a", "b")
        one = descending.join(below, F.col("a") == F.col("parent")).withColumn("side", F.lit(0))
        other = descending.where("a != b").join(below, F.col("b") == F.col("parent")).withColumn("side", F.lit(1))
        pairs = staged(
            one.union(other).drop("parent").groupBy("a", "b")
            .applyInPandas(lambda pdf: _node_pairs(pdf, reach), "a string, b string, whole boolean")
            .union(marked.where(~touched).select("a", "b", "whole")),
            "cover-pairs",
        )
    return reduce(DataFrame.union, [x.select("id", "weight", "v", "node") for x in leaves]), reduce(
        DataFrame.union, [x.select("node", "n", "weight", "least") for x in settled]
    ), pairs


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding", block: int = BLOCK
) -> DataFrame:
    """Link all equally long vectors with a cosine of at least ``cosine``.

    Returns a row per input row: id, n_links (other vectors linked directly),
    component (smallest id reachable, its own included), kept (whether it is
    that vector).  Vectors that are null, zero or that hold null or non-finite
    components link with nothing.  Repeated rows are linked copies.  Different
    vectors under one id count as one document with the links of all of them.
    """
    ship_code_by_value()
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    whole = rows.where(usable("v") & F.exists("v", lambda x: x != 0) & F.col("id").isNotNull())

    @F.pandas_udf("binary")
    def unit(v: pd.Series) -> pd.Series:
        return v.map(lambda x: _unit(np.asarray(x, float)).tobytes())

    classes = staged(
        whole.groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")).withColumn("unit", unit("v")),
        "vector-classes",
    )
    # Every length has a tree of its own.
    trees = classes.select("id", "weight", F.col("unit").alias("v"), F.size("v").cast("string").alias("node"))
    placed, nodes, near = _cover_tree(trees, float(np.sqrt(2 - 2 * cosine)), block)
    placed, nodes = staged(placed, "leaf-vectors"), staged(nodes, "leaves")
    near = near.union(near.where("a != b").select("b", "a", "whole"))
    blocks = nodes.select("node", F.ceil(F.col("n") / block).alias("blocks"))
    partners = near.where("NOT whole").join(blocks.toDF("a", "own_blocks"), "a").join(blocks.toDF("b", "blocks"), "b")
    # Each vector goes to every pair of blocks its own block is part of; the smaller block is side 0.
    own = F.struct("node", F.pmod(F.xxhash64("id"), F.col("own_blocks")).alias("block"))
    pairs = placed.join(partners, F.col("node") == F.col("a")).select(
        "id", "weight", "v", own.alias("own"), "b", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block")
    ).withColumn("other", F.struct(F.col("b").alias("node"), "block")).select(
        "id", "weight", "v", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
        (F.col("own") > F.col("other")).cast("int").alias("side"),
    )
    compared = pairs.groupBy("a", "b").applyInPandas(lambda pdf: _linked(pdf, cosine), "id bigint, links bigint, group bigint")
    # Where all vectors of two leaves are linked, each counts the other leaf and names its smallest vector.
    linked_leaves = near.where("whole").join(nodes.select(F.col("node").alias("b"), "weight", "least"), "b")
    known = linked_leaves.groupBy("a").agg(
        F.sum("weight").alias("linked"), F.min("least").alias("group"), F.max(F.col("a") == F.col("b")).alias("itself")
    )
    counted = placed.join(known, F.col("node") == F.col("a")).select(
        "id", (F.col("linked") - F.when(F.col("itself"), F.col("weight")).otherwise(0)).alias("links"), "group"
    )
    bridges = linked_leaves.where("a < b").join(nodes.select(F.col("node").alias("a"), F.col("least").alias("id")), "a").select(
        "id", F.lit(0).cast("bigint").alias("links"), F.col("least").alias("group")
    )
    linked = staged(compared.union(counted).union(bridges), "vector-links")
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(linked, "id", "group").withColumnRenamed("node", "id")
    found = classes.join(links, "id", "left").join(components, "id", "left").select(
        "v", "weight", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("component")
    )
    group = F.coalesce("component", "id")
    return rows.join(found, "v", "left").select(
        "id", F.coalesce(F.col("links") + F.col("weight") - 1, F.lit(0)).alias("n_links"), group.alias("component"),
        F.coalesce(F.col("id") == group, F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its links and group at a cosine of 0.95."""
    found = near_duplicate_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")
