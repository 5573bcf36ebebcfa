"""Prepare a corpus for training: keep documents in a recognisable language and
of good quality, keep one of each group of near copies, and pack what is left
into sequences of tokens.

``run`` writes each stage's result below the shared checkpoint folder and
hands it to the next stage; all stages but the last return the columns of
their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.llm.languages import language_of, language_samples
from hourwise.llm.near_texts import near_duplicate_groups
from hourwise.llm.packing import packed_documents
from hourwise.llm.quality import document_statistics, fit_quality, labelled_rows, text_quality
from hourwise.session import staged, table_path

# Documents go when no language compresses them better than the next one by this score.  Of held-out documents named
# rightly, one in a thousand scores less; most of those named wrongly do, and so do most texts in other languages.
LEAST_LANGUAGE_SCORE = 0.3
LEAST_QUALITY = 0.5


def recognisable_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language shows; null texts, texts without letters and most in no learned language go."""
    return docs.where(language_of(spark, "text", language_samples(docs))["score"] >= LEAST_LANGUAGE_SCORE)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score like those labelled good."""
    learning = labelled_rows(docs.select("doc_id", "text"), spark.read.parquet(table_path(sf_dir, "labels")))
    trees = fit_quality(learning.select("label", document_statistics("text").alias("s")), "label", "s")
    return docs.where(text_quality(spark, "text", trees) >= LEAST_QUALITY)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The row with the least doc_id of each group of near copies, by five-word shingles.

    Rows are told apart by a key of their own, as a doc_id may come again with the same text or another.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    rows = staged(docs.withColumn(row, F.monotonically_increasing_id()), "corpus-rows")
    groups = near_duplicate_groups(rows, id_col=row, words=5, threshold=80).select(F.col("id").alias(row), "component")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    first = groups.join(rows.select(row, "doc_id"), row).groupBy("component").agg(F.min(order).alias("first"))
    return rows.join(first.select(F.col("first.row").alias(row)), row, "left_semi").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return packed_documents(docs)


STAGES = [
    ("language", recognisable_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
