"""Tokenizer files: where they are, and how executors get them."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str):
    """A model file's bytes as a broadcast, so executors need no copy of the file."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())
