"""Best-fit packing of token sequences, planned on a histogram of lengths.

However many documents there are, their pieces have at most ``capacity``
distinct lengths.  The plan places counts of equal pieces, longest first, each
into the fullest sequence that still takes it; sequences filled alike stay one
range of numbers, so the plan's size depends on the number of lengths only.
Pieces then take planned places by their rank among pieces of their length.

Ranks come from two levels of counts, per length and bucket of ids, so a
length that a third of all pieces share is spread over all buckets.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourwise.llm.arrays import flat, runs
from hourwise.llm.model_files import broadcast_file, tokenizer_file
from hourwise.llm.sentencepieces import in_portions
from hourwise.session import ship_code_by_value, staged, table_path

TOKENIZER = "word_bpe_49k.json"
CAPACITY = 2048
SEPARATOR = 0
# Pieces per bucket of ids, about; bounds the rows of one length that are ranked together.
BUCKET_ROWS = 5_000
CACHED_WORDS = 500_000
WORDS_AT_ONCE = 200
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Letters, and marks that may follow them.
_PLAIN = re.compile(f"({_LETTERS.pattern})([.,;:!?%$#&*|]*)")


class WordTokenizer:
    """Token ids of whole texts, remembering the ids of words between spaces.

    The tokenizer drops white space and never joins characters across it, so
    a text's ids are those of its words in order.
    """

    def __init__(self, definition: bytes):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.ends_word = np.array([
            (self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(self.tokenizer.get_vocab_size())
        ])
        self.clear()

    def clear(self) -> None:
        # Words and parts of words not met before take the next number when they are looked up.
        self.word: defaultdict[str, int] = defaultdict(count().__next__)
        self.part: defaultdict[str, int] = defaultdict(count().__next__)
        self.parts_of = np.empty((0, 2), np.int64)  # the parts of each word
        self.ids = self.start = self.length = np.empty(0, np.int64)  # where each part's ids lie

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self.word) > CACHED_WORDS:
            self.clear()
        known = len(self.word)
        split = [t.replace("\n", " ").split(" ") for t in texts]
        words = np.fromiter(map(self.word.__getitem__, chain.from_iterable(split)), np.int64, sum(map(len, split)))
        if len(self.word) > known:
            self._learn(list(islice(self.word, known, None)))
        parts = self.parts_of[words].ravel()
        ids = self.ids[runs(self.start[parts], self.length[parts])].astype("<u4")
        stops = np.cumsum(self.length[parts])[2 * np.cumsum(list(map(len, split))) - 1].tolist()
        return [ids[i:j].tobytes() for i, j in zip([0, *stops], stops)]

    def _learn(self, words: list[str]) -> None:
        """Parts of new words, and ids of new parts."""
        known = len(self.part)
        # The tokenizer lower-cases letters and never joins a mark to them, so many words share a part.
        split = [(m[1].lower(), m[2]) if (m := _PLAIN.fullmatch(w)) else (w, "") for w in words]
        parts = np.fromiter(map(self.part.__getitem__, chain.from_iterable(split)), np.int64, 2 * len(words))
        self.parts_of = np.append(self.parts_of, parts.reshape(-1, 2), axis=0)

        new = list(islice(self.part, known, None))
        # Letters go to the tokenizer as joined texts and are told apart by the tokens that end a word.
        plain = np.fromiter(map(bool, map(_LETTERS.fullmatch, new)), bool, len(new))
        letters, other = np.flatnonzero(plain).tolist(), np.flatnonzero(~plain).tolist()
        encode = lambda texts: [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        joined = [" ".join(new[i] for i in letters[k:k + WORDS_AT_ONCE]) for k in range(0, len(letters), WORDS_AT_ONCE)]
        ids, single = flat(encode(joined)), encode([new[i] for i in other])
        length, start = np.zeros((2, len(new)), np.int64)
        length[letters] = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        length[other] = list(map(len, single))
        order = np.array(letters + other, np.int64)
        start[order] = len(self.ids) + np.append(0, np.cumsum(length[order])[:-1])[:len(new)]
        self.ids = np.concatenate([self.ids, ids, flat(single)])
        self.start, self.length = np.append(self.start, start), np.append(self.length, length)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = CAPACITY, with_ids: bool = False,
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, whole if it fits.

    A document's tokens are its text's ids and a separator; a null text counts
    as empty.  Returns id, piece, start, length, crc (of the ids as
    little-endian 32-bit integers) and, on demand, those ids as binary.
    """
    ship_code_by_value()
    definition = broadcast_file(docs.sparkSession, tokenizer_path)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    names = ["id", "piece", "start", "length", "crc"] + ["ids"] * with_ids
    end = np.array([SEPARATOR], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = WordTokenizer(definition.value)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            at = 0
            for portion in in_portions(texts):
                out, row = [], []
                for ids in tokenize(portion):
                    ids += end
                    for piece, k in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[k:k + 4 * capacity]
                        out.append((piece, k // 4, len(part) // 4, zlib.crc32(part)) + (part,) * with_ids)
                        row.append(at)
                    at += 1
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(row)), *columns], names)

    schema = f"id {kind}, piece int, start bigint, length bigint, crc bigint" + ", ids binary" * with_ids
    return rows.mapInArrow(cut, schema)


def plan_best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length.

    Each entry (length, first_rank, pieces, first_sequence, per_sequence,
    offset) sends pieces ranked from ``first_rank`` on to consecutive
    sequences, ``per_sequence`` to each, from ``offset`` on.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # room left -> ranges (first sequence, how many)
    sequences, plan = 0, []
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            room = min((r for r in free if r >= length), default=None)
            if room is None:
                room = capacity
                opened = -(-left // (capacity // length))
                free[room] = [(sequences, opened)]
                sequences += opened
            first, many = free[room].pop()
            if not free[room]:
                del free[room]
            each = room // length
            full = min(many, left // each)
            if full:
                plan.append((length, rank, full * each, first, each, capacity - room))
                free.setdefault(room - each * length, []).append((first, full))
                rank, left, first, many = rank + full * each, left - full * each, first + full, many - full
            if many and 0 < left < each:
                plan.append((length, rank, left, first, each, capacity - room))
                free.setdefault(room - left * length, []).append((first, 1))
                left, first, many = 0, first + 1, many - 1
            if many:
                free.setdefault(room, []).append((first, many))
        free.pop(0, None)
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add sequence_id and offset to a stored table of pieces (id, piece, length, ...).

    Each piece lies whole in one sequence and sequences have no gaps.  Every
    length must be from 1 to ``capacity``.  The table is read three times, so
    hand in a written one.
    """
    spark = pieces.sparkSession
    total = pieces.count()
    buckets = max(1, total // bucket_rows)
    placed = pieces.withColumn("bucket", F.pmod(F.xxhash64("id", "piece"), F.lit(buckets)))
    cells = placed.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    counts = {r.length: r.n for r in cells.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_best_fit(counts, capacity),
        "length bigint, first_rank bigint, pieces bigint, first_sequence bigint, per_sequence bigint, first_offset bigint",
    )
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "bucket").orderBy("id", "piece")
    ranked = (
        placed.withColumn("own", F.row_number().over(own) - 1).join(starts, ["length", "bucket"])
        .withColumn("rank", F.col("before") + F.col("own"))
    )
    # The plan has a few entries for each of at most ``capacity`` lengths, whatever the number of pieces.
    found = ranked.join(F.broadcast(plan), "length").where("rank >= first_rank and rank < first_rank + pieces")
    within = F.col("rank") - F.col("first_rank")
    return found.select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(within / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + within % F.col("per_sequence") * F.col("length")).alias("offset"),
    )


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in packed sequences of 2048 tokens."""
    pieces = staged(token_pieces(docs, tokenizer_path or tokenizer_file(TOKENIZER)), "token-pieces")
    return pack(pieces).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.col("crc").alias("ids_crc32"), "sequence_id", "offset"
    )


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_documents(spark.read.parquet(table_path(tables_dir, "documents")))
