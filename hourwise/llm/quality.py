"""Text quality by gradient-boosted trees over document statistics.

Each document is read once into a row of statistics.  Spark's histogram-based
boosted trees learn from the labelled rows; the fitted trees are flattened
into arrays, so that scoring walks all rows of a batch down a tree level by
level in numpy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.session import ship_code_by_value, staged, table_path

STATISTICS = [
    "log_words", "mean_word", "distinct_words", "top_word", "repeated_pairs", "upper", "digits", "punctuation",
    "pipes", "marks", "other_symbols", "space", "beyond_ascii", "repeated_lines", "mean_line", "short_words",
]
# Labelled rows used for learning, at most about.
TRAINING_ROWS = 40_000
_UPPER, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
_POINTS, _MARKS, _SYMBOLS = b".,;:'\"()-", b"!?", b"#$%&*+/<=>@[\\]^_`{}~"
_SPACE, _HIGH = b" \t\n\r\x0b\x0c", bytes(range(128, 256))


def statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of a whole text; all zero for null and empty texts."""
    raw = (text or "").encode()
    if not raw:
        return [0.0] * len(STATISTICS)
    share = lambda some: (len(raw) - len(raw.translate(None, some))) / len(raw)
    words = raw.split()
    n = max(len(words), 1)
    counts = Counter(words)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return [
        np.log1p(len(words)), sum(map(len, words)) / n, len(counts) / n, max(counts.values(), default=0) / n,
        1 - len(set(zip(words, words[1:]))) / max(n - 1, 1), share(_UPPER), share(_DIGITS), share(_POINTS),
        share(b"|"), share(_MARKS), share(_SYMBOLS), share(_SPACE), share(_HIGH),
        1 - len(set(lines)) / max(len(lines), 1), np.log1p(len(raw) / max(len(lines), 1)),
        sum(len(w) < 4 for w in counts) / max(len(counts), 1),
    ]


def document_statistics(text: Column | str) -> Column:
    """Array of the ``STATISTICS`` of a text column."""
    ship_code_by_value()

    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([statistics(t) for t in texts], dtype=object)

    return measured.asNondeterministic()(text)


def flat_trees(model) -> dict[str, np.ndarray]:
    """Boosted trees as arrays: each node's feature, threshold, children and value; each tree's root and weight."""
    feature, threshold, children, value, roots = [], [], [], [], []

    def add(node) -> int:
        at = len(feature)
        leaf = node.subtreeDepth() == 0
        feature.append(0 if leaf else node.split().featureIndex())
        threshold.append(np.inf if leaf else node.split().threshold())
        value.append(node.prediction())
        children.append([at, at])
        if not leaf:
            children[at] = [add(node.leftChild()), add(node.rightChild())]
        return at

    for tree in model.trees:
        roots.append(add(tree._java_obj.rootNode()))
    return {
        "feature": np.array(feature), "threshold": np.array(threshold), "children": np.array(children),
        "value": np.array(value), "roots": np.array(roots), "weights": np.array(model.treeWeights),
        "depth": np.array(max(t.depth for t in model.trees)),
    }


def walk_trees(trees: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of statistics."""
    total, each = np.zeros(len(rows)), np.arange(len(rows))
    for root, weight in zip(trees["roots"], trees["weights"]):
        node = np.full(len(rows), root)
        for _ in range(int(trees["depth"])):
            right = rows[each, trees["feature"][node]] > trees["threshold"][node]
            node = trees["children"][node, right.astype(int)]
        total += weight * trees["value"][node]
    return 1 / (1 + np.exp(-2 * total))


def labelled_rows(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Rows of ``docs`` whose doc_id has a 0/1 quality in ``labels``, with that ``label``.

    Of more than ``training_rows`` labels about that many are drawn first, so
    they are sent to the documents and no document is shuffled or read
    further for a label that learning would not use.
    """
    usable = labels.select("doc_id", F.col("quality").cast("double").alias("label")).where("label in (0, 1)")
    share = min(1.0, training_rows / max(usable.count(), 1))
    return docs.join(F.broadcast(usable.sample(share, seed=7) if share < 1 else usable), "doc_id")


def fit_quality(labelled: DataFrame, label: str, statistics_col: str, training_rows: int = TRAINING_ROWS) -> dict[str, np.ndarray] | None:
    """Trees fitted to rows with a 0/1 label; None if there is no label 0 or no label 1.

    Of more than ``training_rows`` rows, a random sample of about that many is used.
    """
    rows = labelled.select(F.col(label).cast("double").alias("label"), F.col(statistics_col).alias("s")).where("label in (0, 1)")
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    share = min(1.0, training_rows / sum(counts.values()))
    sample = rows.sample(share, seed=7) if share < 1 else rows
    trees = GBTClassifier(featuresCol="x", labelCol="label", maxIter=12, maxDepth=4, maxBins=64, stepSize=0.3, seed=7)
    # Learning reads its few rows many times; they are gathered from all tasks once and written.
    learning = staged(sample.repartition(8), "quality-training")
    return flat_trees(trees.fit(learning.select("label", array_to_vector("s").alias("x"))))


def quality_score(spark: SparkSession, statistics_col: Column | str, trees: dict[str, np.ndarray] | None) -> Column:
    """Probability that a row's statistics are those of a good text; 0.5 without trees."""
    if trees is None:
        return F.lit(0.5)
    ship_code_by_value()
    model = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(walk_trees(model.value, np.stack(rows.to_numpy())) if len(rows) else [], dtype=float)

    return score(statistics_col)


def text_quality(spark: SparkSession, text: Column | str, trees: dict[str, np.ndarray] | None) -> Column:
    """``quality_score`` of a text column itself, measured and scored in one step."""
    if trees is None:
        return F.lit(0.5)
    ship_code_by_value()
    model = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(walk_trees(model.value, np.array([statistics(t) for t in texts])) if len(texts) else [], dtype=float)

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out from learning."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    measured = staged(docs.select("doc_id", held_out.alias("held_out"), document_statistics("text").alias("s")), "statistics")
    trees = fit_quality(labelled_rows(measured, labels.where(~held_out)), "label", "s")
    scored = measured.select("doc_id", "held_out", quality_score(spark, "s", trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
