"""Quality rules on how much of a text repeats itself.

Pages of menus, templates and stuck generators say the same thing again and
again.  For several lengths n, all runs of n words of a text are hashed at
once: the hash of a run of n words continues that of n - 1 words by one word,
so each further length costs one pass over a flat array.  What is measured is
how many of the text's characters lie in runs that occurred before, and in
lines that did, so a short phrase that comes often weighs less than a long
passage that comes twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.session import ship_code_by_value, table_path

# Largest share of a text's word characters inside repeated runs of so many words, and inside repeated lines.
# One short line that comes twice in a text of 50 words stays below.
RUN_LIMITS = {5: 0.20, 6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.15}
LINE_LIMIT = 0.30
LEAST_WORDS = 50
# Percent of a text's words that may lie in runs of three words found twice or more.
MOST_REPEATED_WORDS = 50
# Most marks of markup and tables for each word.
MOST_SYMBOLS = 0.1
_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\x0b\x0c\r"
_BASE = np.uint64(0x9E3779B97F4A7C15)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES_DDL = ", ".join([f"{c} bigint" for c in COUNTS] + ["dup_line_chars bigint", "dup_run_chars array<bigint>"])


def _again(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occurred before, and which occur twice or more."""
    _, first, inverse, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    before = np.ones(len(hashes), bool)
    before[first] = False
    return before, count[inverse] > 1


def _covered(starts: np.ndarray, width: int, words: int) -> np.ndarray:
    """Which of ``words`` words lie in a run of ``width`` words from one of the marked starts."""
    change = np.zeros(words + 1, np.int64)
    at = np.flatnonzero(starts)
    change[at] += 1
    np.subtract.at(change, at + width, 1)
    return np.cumsum(change[:-1]) > 0


def measures(text: str | None) -> tuple:
    """The fields of ``MEASURES_DDL``; a null text counts as empty.

    Words are runs of characters other than ASCII white space, and their
    characters are code points.
    """
    import xxhash

    raw = (text or "").encode()
    tokens = raw.split()
    n = len(tokens)
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    if not n:
        return 0, 0, symbols, 0, 0, 0, [0] * len(RUN_LIMITS)
    chars = len(text) - (len(raw) - len(raw.translate(None, _SPACES)))
    size_of: dict[bytes, int] = {}
    hash_of: dict[bytes, int] = {}
    for w in set(tokens):
        hash_of[w] = xxhash.xxh3_64_intdigest(w)
        size_of[w] = len(w) if w.isascii() else len(w.decode())
    size = np.fromiter(map(size_of.__getitem__, tokens), np.int64, n)

    seen, dup_lines, dup_line_chars, at = set(), 0, 0, 0
    total = np.append(0, np.cumsum(size))
    for line in raw.split(b"\n"):
        if words := len(line.split()):
            if line in seen:
                dup_lines += 1
                dup_line_chars += int(total[at + words] - total[at])
            seen.add(line)
            at += words

    word = np.fromiter(map(hash_of.__getitem__, tokens), np.uint64, n)
    run, repeated, covered = word, 0, dict.fromkeys(RUN_LIMITS, 0)
    for width in range(2, min(n, max(RUN_LIMITS)) + 1):
        run = run[:-1] * _BASE + word[width - 1:]
        if width == 3 or width in RUN_LIMITS:
            before, twice = _again(run)
            if width == 3:
                repeated = int(_covered(twice, width, n).sum())
            if width in RUN_LIMITS:
                if not before.any():
                    break  # no longer run can repeat either
                covered[width] = int(size[_covered(before, width, n)].sum())
    return n, chars, symbols, dup_lines, repeated, dup_line_chars, list(covered.values())


def repetition_measures(text: Column | str) -> Column:
    """Struct of the measures of a text column, over whole texts."""
    ship_code_by_value()

    @F.pandas_udf(MEASURES_DDL)
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measures(t) for t in texts], columns=[*COUNTS, "dup_line_chars", "dup_run_chars"])

    return measured.asNondeterministic()(text)


def too_short_or_repetitive(m: str) -> Column:
    """Whether a text has too few words, or too many of them in repeated runs of three."""
    f = lambda name: F.col(f"{m}.{name}")
    return (f("n_words") < LEAST_WORDS) | (100 * f("n_repeat_words") > MOST_REPEATED_WORDS * f("n_words"))


def repeats_itself(m: str) -> Column:
    """Whether too many characters lie in lines or runs of words that occurred before, or markup does between all words."""
    chars = F.col(f"{m}.word_chars")
    over = (F.col(f"{m}.dup_line_chars") > LINE_LIMIT * chars) | (F.col(f"{m}.n_symbols") > MOST_SYMBOLS * F.col(f"{m}.n_words"))
    for i, limit in enumerate(RUN_LIMITS.values()):
        over |= F.col(f"{m}.dup_run_chars")[i] > limit * chars
    return over


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's repetition measures and whether it passes the rules.

    Returns a row per input row: id, the measures, base_failed (too short or
    too repetitive in runs of three words) and kept.  Null texts and texts
    without words fail; repeated ids and other columns play no part.
    """
    measured = docs.select(F.col(id_col).alias("id"), repetition_measures(text_col).alias("m"))
    failed = too_short_or_repetitive("m")
    return measured.select("id", "m.*", failed.alias("base_failed"), (~failed & ~repeats_itself("m")).alias("kept"))


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = repetition_rules(docs).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", *COUNTS, "base_failed", "kept", "dup_line_chars", "dup_run_chars")
