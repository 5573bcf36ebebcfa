"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language
gets a raw-content zstandard dictionary made of sample texts; a text is
compressed with each, and the smallest result names the language.  Long texts
are compressed in pieces, so that every part meets the whole dictionary.
The score is the margin between the two smallest results.  Texts with a narrow
margin are compressed once more, at a level that searches harder.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.session import ship_code_by_value, table_path

UNDETERMINED = "und"
# The sample behind each dictionary: at most about so many texts, of each at most so many characters.
SAMPLE_TEXTS, SAMPLE_CHARS = 120, 1500
DICTIONARY_BYTES = 96 * 1024
PIECE_CHARS = 4096
# A saving of this share of the compressed size over the next language counts as certain.
CLEAR_MARGIN = 0.10
LEVEL, HARDER_LEVEL = 8, 12
_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> str:
    """The text's words in lower case with single spaces between them."""
    return _NO_LETTERS.sub(" ", text.lower()).strip()


def language_samples(
    docs: DataFrame, language: str = "lang", text: str = "text", key: str = "doc_id",
    sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS,
) -> dict[str, bytes]:
    """Dictionary content per language, from a bounded sample of labelled texts.

    About ``sample_texts`` texts of each language are drawn by a hash of
    ``key``, and the first ``sample_chars`` characters of each are taken.
    Languages are expected to be few (they become one dictionary each).
    """
    labelled = docs.select(
        F.col(language).alias("language"), F.col(text).alias("text"), F.col(key).alias("key")
    ).where("language is not null and text is not null and key is not null")
    counts = {r.language: r["count"] for r in labelled.groupBy("language").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, sample_texts / n))])
    draw = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) / 1_000_000
    rows = labelled.where(draw < F.try_element_at(share, F.col("language"))).select(
        "language", "key", F.substring("text", 1, sample_chars).alias("text")
    ).limit(4 * sample_texts * len(counts)).collect()
    out: dict[str, bytes] = {k: b"" for k in counts}
    for r in sorted(rows, key=lambda r: str(r.key)):
        if len(out[r.language]) < DICTIONARY_BYTES:
            out[r.language] += letters(r.text).encode() + b" "
    return {k: v[:DICTIONARY_BYTES] for k, v in sorted(out.items()) if len(v) >= 8}


class LanguageGuesser:
    def __init__(self, samples: dict[str, bytes]):
        import zstandard as zstd

        def compressors(level: int) -> dict:
            out = {}
            for language, content in samples.items():
                d = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
                d.precompute_compress(level=level)
                out[language] = zstd.ZstdCompressor(dict_data=d, write_content_size=False, write_dict_id=False)
            return out

        self.compressors = [compressors(LEVEL), compressors(HARDER_LEVEL)]

    def __call__(self, text: str | None) -> tuple[str, float]:
        """Language and score; und and 0 for texts without letters."""
        words = letters(text or "")
        # Number signs such as fractions are word characters too.
        if not any(map(str.isalpha, words)) or not self.compressors[0]:
            return UNDETERMINED, 0.0
        pieces = [words[i:i + PIECE_CHARS].encode() for i in range(0, len(words), PIECE_CHARS)]
        for level in self.compressors:
            sizes = sorted((sum(len(c.compress(p)) for p in pieces), k) for k, c in level.items())
            if len(sizes) == 1:
                return sizes[0][1], 1.0
            margin = (sizes[1][0] - sizes[0][0]) / sizes[1][0]
            if margin >= CLEAR_MARGIN / 2:
                break
        return sizes[0][1], min(1.0, margin / CLEAR_MARGIN)


def language_of(spark: SparkSession, text: Column | str, samples: dict[str, bytes]) -> Column:
    """Struct (language, score) of a text column.

    Null texts and texts without a letter give ``und`` and 0; equal sizes go
    to the language first in order and score 0.
    """
    ship_code_by_value()
    content = spark.sparkContext.broadcast(samples)

    @F.pandas_udf("language string, score double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        guesser = LanguageGuesser(content.value)
        for texts in batches:
            yield pd.DataFrame([guesser(t) for t in texts], columns=["language", "score"])

    return guess.asNondeterministic()(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    samples = language_samples(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language_of(spark, "text", samples).alias("guess")
    ).select("doc_id", "held_out", F.col("guess.language").alias("lang_pred"), F.col("guess.score").alias("score"))
