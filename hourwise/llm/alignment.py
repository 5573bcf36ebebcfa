"""How two tokenizers cut the same texts, and which of their tokens correspond.

Tokenizer A is a byte-level BPE, tokenizer B a SentencePiece model; A reads a
space and the text, since B adds that space itself.  Where tokens of both end
at one byte, a group ends; an A and a B token whose bytes overlap are linked.
The more documents hold a pair of linked tokens, the surer it is that the two
stand for each other.

1. Equal texts are brought together by a shuffle on the full text, so each
   distinct text is tokenised and aligned once and counts for all its copies.
2. Neither tokenizer joins characters across a space that follows a word, so
   a text's alignment is that of its words in order, and a word met again is
   looked up.  The words known to a task form a *block*; when a block grows
   past a bound, it is handed on and the next one starts empty.
3. Pairs are counted per block before they are shuffled, and their counts over
   the whole corpus return to the blocks that hold them, not to each text.
4. Measures join the documents by their text's digest.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.llm.arrays import distinct, flat, runs
from hourwise.llm.model_files import broadcast_file, tokenizer_file
from hourwise.llm.sentencepieces import in_portions
from hourwise.operators.skew import salted_join
from hourwise.session import ship_code_by_value, staged, table_path

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
# Bounds of a block: characters read and distinct words met.
BLOCK_CHARS, BLOCK_WORDS = 32_000_000, 400_000
# Documents with one text from which on they are spread over several tasks.
HOT_TEXT_ROWS = 10_000
_WORDS_AT_ONCE = 200
# Spaces at which a text can be cut for both tokenizers: those after a character that is no white space.
_CUT = re.compile(r"(?<=\S) (?!\Z)")
_SOLID = re.compile(r"\S+")

_TEXT_FIELDS = "key string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, words binary"
_BLOCK_FIELDS = "pairs binary, weights binary, links binary, links_of_word binary"


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordAligner:
    """Alignments of distinct words, numbered in the order they were met."""

    def __init__(self, definition: bytes, model: bytes):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(definition.decode())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        byte = _byte_of_character()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.bytes_a = [bytes(map(byte.get, t)) if all(c in byte for c in t) else t.encode() for t in names]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.length_a, self.length_b = (np.array(list(map(len, t))) for t in (self.bytes_a, self.bytes_b))
        self.opens = np.array([t.startswith(b" ") for t in self.bytes_a])
        # Ids as they stand in a written group: inside it, and as its last of A or of B.
        self.written = [b"%d%s" % (i, end) for i in range(len(names)) for end in (b",", b"|")]
        self.written += [b"%d%s" % (i, end) for i in range(len(pieces)) for end in (b",", b";")]
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[bytes] = []  # each word's groups in writing
        self.counts = np.empty((0, 4), np.int64)  # A tokens, B tokens, groups and links of each word; -1 if unusable
        self.links = np.empty(0, np.int64)  # linked ids of all words in order

    def numbers(self, texts: list[str]) -> list[list[int]]:
        """Each text as the numbers of its words."""
        split = [_CUT.split(t) for t in texts]
        new = set(chain.from_iterable(split)).difference(self.number)
        if new:
            # Solid words first; those that hold white space are tokenised one by one.
            solid = [w for w in new if _SOLID.fullmatch(w)]
            self._align(solid, list(new.difference(solid)))
        known = self.number.__getitem__
        return [list(map(known, words)) for words in split]

    def _ids_a(self, solid: list[str], loose: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A's ids of all words, each behind a space, and how many each has; solid words go in as joined texts."""
        joined = [" " + " ".join(solid[i:i + _WORDS_AT_ONCE]) for i in range(0, len(solid), _WORDS_AT_ONCE)]
        ids, single = (
            [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)] for texts in (joined, [" " + w for w in loose])
        )
        ids, rest = flat(ids), flat(single)
        starts = np.append(np.flatnonzero(self.opens[ids]), len(ids))
        return np.append(ids, rest), np.append(np.diff(starts), np.array(list(map(len, single)), np.int64))

    def _align(self, solid: list[str], loose: list[str]) -> None:
        words = solid + loose
        a, count_a = self._ids_a(solid, loose)
        each_b = self.b.encode(words, num_threads=1)
        b, count_b = flat(each_b), np.array(list(map(len, each_b)))
        surface = [(" " + w).encode() for w in words]
        size = np.array(list(map(len, surface)))
        parts_a, parts_b = (list(map(t.__getitem__, x.tolist())) for t, x in ((self.bytes_a, a), (self.bytes_b, b)))
        if not b"".join(parts_a) == b"".join(parts_b) == b"".join(surface):
            own = lambda parts, count: [b"".join(parts[i:j]) for i, j in _spans(count)]
            unusable = {w for w, x, y, s in zip(words, own(parts_a, count_a), own(parts_b, count_b), surface) if not x == y == s}
            self._register(list(unusable))
            if len(unusable) < len(words):
                self._align([w for w in solid if w not in unusable], [w for w in loose if w not in unusable])
            return
        end_a, end_b, end_word = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]), np.cumsum(size)
        both = end_a[end_b[np.minimum(np.searchsorted(end_b, end_a), len(end_b) - 1)] == end_a]
        # Every stretch between neighbouring ends of either side lies in one A and one B token, each pair in one stretch.
        ends = distinct(np.append(end_a, end_b))
        links = a[np.searchsorted(end_a, ends)] << 32 | b[np.searchsorted(end_b, ends)]
        per_word = lambda places: np.bincount(np.searchsorted(end_word, places), minlength=len(words))
        # Written groups: A's ids of a group, then B's.
        group_a, group_b = np.searchsorted(both, end_a), np.searchsorted(both, end_b)
        code = np.concatenate([2 * a + (both[group_a] == end_a), 2 * (len(self.bytes_a) + b) + (both[group_b] == end_b)])
        code = code[np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")]
        parts = list(map(self.written.__getitem__, code.tolist()))
        written = [b"".join(parts[i:j]) for i, j in _spans(count_a + count_b)]
        self._register(words, written, np.column_stack([count_a, count_b, per_word(both), per_word(ends)]), links)

    def _register(self, words, written=None, counts=None, links=None) -> None:
        first = len(self.groups)
        self.number.update(zip(words, range(first, first + len(words))))
        self.groups += written or [b""] * len(words)
        if counts is None:
            counts, links = np.tile([-1, -1, -1, 0], (len(words), 1)), []
        self.counts = np.concatenate([self.counts, counts])
        self.links = np.concatenate([self.links, np.asarray(links, np.int64)])


def _spans(count: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where each of several neighbouring runs begins and ends."""
    stops = np.cumsum(count).tolist()
    return zip([0, *stops], stops)


def _aligned_texts(texts: DataFrame, definition_path: str, model_path: str) -> DataFrame:
    """A row for each distinct text and one for each block.

    ``texts`` has text, key and copies.  A text's row holds its measures and
    the numbers of its words; a block's row holds its distinct pairs, the
    documents that each pair occurs in, and which pairs each word links.
    """
    ship_code_by_value()
    definition, model = (broadcast_file(texts.sparkSession, p) for p in (definition_path, model_path))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner = WordAligner(definition.value, model.value)
        block, chars, seen = TaskContext.get().partitionId() << 32, 0, []

        def rows(**columns) -> pa.RecordBatch:
            n = len(next(iter(columns.values())))
            return pa.RecordBatch.from_arrays(
                [pa.array([block] * n, f.type) if f.name == "block" else pa.array(columns.get(f.name, [None] * n), f.type)
                 for f in schema], schema=schema)

        def summary() -> pa.RecordBatch:
            pairs = distinct(aligner.links)
            links = np.searchsorted(pairs, aligner.links)
            weights = np.zeros(len(pairs), np.int64)
            for some, weight in seen:
                weights[np.searchsorted(pairs, some)] += weight
            return rows(pairs=[pairs.tobytes()], weights=[weights.tobytes()], links=[links.astype(np.int32).tobytes()],
                        links_of_word=[aligner.counts[:, 3].astype(np.int32).tobytes()])

        for batch in batches:
            keys, copies, at = batch["key"].to_pylist(), batch["copies"].to_numpy(), 0
            for portion in in_portions(batch["text"].to_pylist()):
                numbers = aligner.numbers(portion)
                words = flat(numbers)
                count = np.array(list(map(len, numbers)))
                first = np.append(0, np.cumsum(count)[:-1])
                usable = np.minimum.reduceat(aligner.counts[words, 0], first) >= 0
                sums = np.where(usable[:, None], np.add.reduceat(aligner.counts[words], first), 0)
                # Documents per pair: every text counts a pair once, times its copies.
                text = np.repeat(np.arange(len(portion)), count)
                text, words_once = np.divmod(distinct((text * len(aligner.groups) + words)[usable[text]]), len(aligner.groups))
                size = aligner.counts[:, 3]
                start = np.append(0, np.cumsum(size)[:-1])
                links = aligner.links[runs(start[words_once], size[words_once])]
                pairs = distinct(links)
                rank = np.repeat(text, size[words_once]) * max(1, len(pairs)) + np.searchsorted(pairs, links)
                text, rank = np.divmod(distinct(rank), max(1, len(pairs)))
                seen.append((pairs, np.bincount(rank, copies[at:at + len(portion)][text], len(pairs)).astype(np.int64)))
                written = [
                    hashlib.sha256(b"".join(map(aligner.groups.__getitem__, x))[:-1]).hexdigest() if ok else ""
                    for x, ok in zip(numbers, usable)
                ]
                yield rows(key=keys[at:at + len(portion)], n_a=sums[:, 0], n_b=sums[:, 1], n_groups=sums[:, 2],
                           n_links=sums[:, 3], groups_sha256=written,
                           words=[np.array(x, np.int32).tobytes() if ok else b"" for x, ok in zip(numbers, usable)])
                at += len(portion)
                chars += sum(map(len, portion))
                if chars > BLOCK_CHARS or len(aligner.groups) > BLOCK_WORDS:
                    yield summary()
                    aligner.clear()
                    block, chars, seen = block + 1, 0, []
        if seen:
            yield summary()

    ddl = f"block bigint, {_TEXT_FIELDS}, {_BLOCK_FIELDS}"
    types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in (f.split() for f in ddl.split(", "))])
    return texts.select("text", "key", "copies").mapInArrow(align, ddl)


def _pairs_of_blocks(aligned: DataFrame) -> DataFrame:
    """block, place, pair, documents: one row for each distinct pair of a block."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, weights in zip(*(batch[c].to_pylist() for c in ("block", "pairs", "weights"))):
                pairs, weights = np.frombuffer(pairs, np.int64), np.frombuffer(weights, np.int64)
                for i in range(0, len(pairs), 50_000):
                    part = pairs[i:i + 50_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(part), block)), pa.array(np.arange(i, i + len(part), dtype=np.int32)),
                         pa.array(part), pa.array(weights[i:i + 50_000])], ["block", "place", "pair", "documents"])

    return aligned.where("pairs is not null").select("block", "pairs", "weights").mapInArrow(
        spread, "block bigint, place int, pair bigint, documents bigint"
    )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair (A's id * 2^32 + B's id), documents holding it, and whether no pair of that A id is in more."""
    counts = _pairs_of_blocks(aligned).groupBy("pair").agg(F.sum("documents").alias("documents")).where("documents > 0")
    counts = staged(counts.withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    # One row for each id of A's vocabulary at most.
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    return counts.join(F.broadcast(highest), "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def _measured(aligned: DataFrame) -> DataFrame:
    """key, the measures and groups_sha256 of every distinct text."""
    counted = _pairs_of_blocks(aligned).drop("documents").join(pair_counts(aligned), "pair").select("block", "place", "documents", "best")
    names = ["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def measure(block: pa.Table, counted: pa.Table) -> pa.Table:
        dictionary = block.filter(pa.compute.is_valid(block["links"])).to_pylist()[0]
        texts = block.filter(pa.compute.is_valid(block["key"]))
        links, size = (np.frombuffer(dictionary[c], np.int32) for c in ("links", "links_of_word"))
        place = counted["place"].to_numpy()
        first = np.append(0, np.cumsum(size, dtype=np.int64))
        words = [np.frombuffer(w, np.int32) for w in texts["words"].to_pylist()]
        out = []
        for column in ("best", "documents"):
            value = np.zeros(len(dictionary["pairs"]) // 8 + 1, np.int64)
            value[place] = counted[column].to_numpy()
            total = np.append(0, np.cumsum(value[links]))[first]
            of_word = np.diff(total)
            out.append(pa.array([int(of_word[w].sum()) for w in words], pa.int64()))
        return pa.table([*(texts[c] for c in names), *out], names=[*names, "n_best", "count_sum"])

    return aligned.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        measure, "key string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
        "n_best bigint, count_sum bigint",
    )


def tokenizer_alignment(
    docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Measures of how both tokenizers cut each document: id, ``MEASURES`` and groups_sha256.

    n_a and n_b count tokens, n_groups the bytes where both sides end, n_links
    the overlapping pairs; count_sum adds up in how many documents each linked
    pair occurs, and n_best counts the links that no other partner of their A
    token beats.  groups_sha256 is the digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, and those that a tokenizer does not give
    back byte for byte, have no tokens: their measures are 0 and their digest
    is ''.  There is a row for every input row, repeated ids included.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    digest = F.sha2(F.col("text").cast("binary"), 256)
    once = rows.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    aligned = staged(_aligned_texts(once.withColumn("key", digest), byte_level_path, pieces_path), "aligned-texts")
    keyed = staged(rows.select("id", F.when(F.col("text") != "", digest).alias("key")), "document-keys")
    found = salted_join(staged(_measured(aligned), "alignment-measures"), keyed.where("key is not null"), ["key"], HOT_TEXT_ROWS)
    without = keyed.where("key is null").select(
        "id", *[F.lit(0).cast("bigint").alias(c) for c in MEASURES], F.lit("").alias("groups_sha256")
    )
    return found.select("id", *MEASURES, "groups_sha256").union(without)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's alignment between the byte-level and the SentencePiece tokenizer."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return tokenizer_alignment(docs, tokenizer_file(BYTE_LEVEL), tokenizer_file(PIECES)).withColumnRenamed("id", "doc_id")
