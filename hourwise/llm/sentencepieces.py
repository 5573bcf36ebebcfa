"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A text's symbols start as its characters.  In each round every word finds the
best-ranked pair of neighbours that the vocabulary joins, merges all of that
pair's places from the left at once, and drops out when no pair is left.  The
symbols of all distinct words of a batch lie in flat numpy arrays, so a round
costs a few array operations however many words there are, and a word met
again is looked up instead of merged.

Merging all places at once equals merging them one by one unless a merge
gives rise to a pair that ranks at least as well.  Such words, and words of
more than ``LONG_WORD`` symbols, whose rounds would each touch few places,
are merged one pair at a time with a heap.

Null texts encode like empty ones; encoding never truncates.  Ids come as
binary: little-endian unsigned 32-bit integers, begin and end ids included.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.llm.model_files import broadcast_file, tokenizer_file
from hourwise.session import ship_code_by_value, table_path

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
LONG_WORD = 256
# Words remembered between batches, and characters handled at once; both bound memory only.
CACHED_WORDS = 300_000
CHARS_AT_ONCE = 1_500_000
DECODED_AT_ONCE = 256
_NONE = np.iinfo(np.int64).max


class PieceCoder:
    """Encoder and decoder tables of one BPE model, given as the model file's bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        pieces = [sp.id_to_piece(i) for i in range(size)]
        special = [sp.is_control(i) or sp.is_byte(i) or sp.is_unknown(i) for i in range(size)]
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (sp.bos_id(), sp.eos_id()))
        byte_ids = {int(p[1:-1], 16): i for i, p in enumerate(pieces) if sp.is_byte(i)}

        self.surface = [p.replace(SPACE, " ").encode() for p in pieces]
        for i in range(size):
            if sp.is_control(i):
                self.surface[i] = b""
            elif sp.is_unknown(i):
                self.surface[i] = " ⁇ ".encode()
        for b, i in byte_ids.items():
            self.surface[i] = bytes([b])
        self.control = {i for i in range(size) if sp.is_control(i)}
        self.opens_word = {i for i, p in enumerate(pieces) if p.startswith(SPACE) and not special[i]}
        self.byte_pieces = set(byte_ids.values())

        self._build_merges = lambda: self._merge_tables(pieces, special, -np.array([sp.get_score(i) for i in range(size)]), byte_ids)
        self.words = None

    # -- encoding ---------------------------------------------------------

    def _merge_tables(self, pieces: list[str], special: list[bool], scores: np.ndarray, byte_ids: dict[int, int]) -> None:
        size = len(pieces)
        # Symbols are the normal pieces, then characters that only occur inside longer pieces.
        symbols = {p: i for i, p in enumerate(pieces) if not special[i]}
        for c in sorted(set("".join(symbols)) - symbols.keys()):
            symbols[c] = size + len(symbols)
        self.symbols = symbols
        ranks = np.unique(scores, return_inverse=True)[1]
        pairs = {}
        for piece, whole in list(symbols.items()):
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = (int(ranks[whole]), whole)
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k][0] for k in self.keys.tolist()], np.int64)
        self.wholes = np.array([pairs[k][1] for k in self.keys.tolist()], np.int64)
        self.words = _independent_words(symbols)
        self.fallback = lambda c: [byte_ids[b] for b in c.encode()]
        self.vocabulary = size
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text between the begin and end id."""
        if self.words is None:
            self._build_merges()
        split = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        new = list(set(chain.from_iterable(split)).difference(self.cache))
        if new:
            self.cache.update(zip(new, self._merged(new)))
        known = self.cache.__getitem__
        return [self.begin + b"".join(map(known, words)) + self.end for words in split]

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair (``_NONE`` if nothing joins it) and the symbol it becomes."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], _NONE), self.wholes[at]

    def _merged(self, words: list[str]) -> list[bytes]:
        """Ids of each distinct word."""
        out: list[bytes] = [b""] * len(words)
        short = [i for i, w in enumerate(words) if len(w) <= LONG_WORD]
        for i, w in enumerate(words):
            if len(w) > LONG_WORD:
                out[i] = self._one_by_one(w)
        if not short:
            return out
        joined = "".join(words[i] for i in short)
        chars, place = np.unique(np.frombuffer(joined.encode("utf-32-le"), np.uint32), return_inverse=True)
        # Characters that no piece holds stay as they are, told apart by negative numbers.
        own = np.array([self.symbols.get(chr(c), -1 - int(c)) for c in chars], np.int64)
        symbol = own[place]
        word = np.repeat(np.arange(len(short)), [len(words[i]) for i in short])
        done_symbol, done_word = [], []
        after = np.append(symbol[1:], -1)
        rank, whole = self._pair(symbol, after)
        rank[np.append(word[:-1] != word[1:], True)] = _NONE
        while len(symbol):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            if (over := best == _NONE).any():
                done_symbol.append(symbol[over])
                done_word.append(word[over])
                keep = ~over
                symbol, word, rank, whole, best = symbol[keep], word[keep], rank[keep], whole[keep], best[keep]
                if not len(symbol):
                    break
            # Of overlapping places, the leftmost merges and the one after it does not.
            hit = rank == best
            at = np.flatnonzero(hit)
            index = np.arange(len(at))
            first = np.append(True, np.diff(at) > 1)
            at = at[(index - np.maximum.accumulate(np.where(first, index, 0))) % 2 == 0]
            hit[:] = False
            hit[at] = True
            made, held = whole[at], word[at]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            # Words with several places, where one merge makes a pair as good, go one by one.
            several = np.flatnonzero(np.bincount(held, minlength=len(short))[held] > 1)
            slow = self._overtaken(symbol, word, whole, best, hit, at[several])
            for i in slow.tolist():
                out[short[i]] = self._one_by_one(words[short[i]])
            symbol[at] = made
            if len(slow):
                keep &= ~np.isin(word, slow)
                at = at[keep[at]]
            position = np.cumsum(keep) - 1
            symbol, word, rank, whole = symbol[keep], word[keep], rank[keep], whole[keep]
            # Only pairs that touch a merged symbol are new.
            touched = np.zeros(len(symbol), bool)
            touched[position[at]] = True
            touched[:-1] |= touched[1:]
            new = np.flatnonzero(touched)
            right = np.minimum(new + 1, len(symbol) - 1)
            rank[new], whole[new] = self._pair(symbol[new], symbol[right])
            rank[new[(right == new) | (word[right] != word[new])]] = _NONE
        if done_word:
            symbol, word = np.concatenate(done_symbol), np.concatenate(done_word)
            order = np.argsort(word, kind="stable")
            symbol, word = symbol[order], word[order]
            bounds = np.searchsorted(word, np.arange(len(short) + 1))
            plain = (symbol >= 0) & (symbol < self.vocabulary)
            bare = np.minimum.reduceat(plain, bounds[:-1][np.diff(bounds) > 0]) if len(symbol) else []
            ids = symbol.astype("<u4")
            filled = np.flatnonzero(np.diff(bounds) > 0)
            for i, ok in zip(filled.tolist(), bare):
                part = slice(bounds[i], bounds[i + 1])
                out[short[i]] = ids[part].tobytes() if ok else self._ids(symbol[part].tolist())
        return out

    def _overtaken(self, symbol, word, whole, best, hit, at) -> np.ndarray:
        """Words in which a merge at one of the places ``at`` makes a pair ranked as well or better."""
        made, held, last = whole[at], word[at], len(symbol) - 1
        right, left, second = np.minimum(at + 2, last), np.maximum(at - 1, 0), np.maximum(at - 2, 0)
        before = np.where((at >= 2) & hit[second], whole[second], symbol[left])
        better = (self._pair(made, symbol[right])[0] <= best[at]) & (at + 2 <= last) & (word[right] == held)
        better |= (self._pair(before, made)[0] <= best[at]) & (at >= 1) & (word[left] == held)
        return np.unique(held[better])

    def _ids(self, symbols: list[int]) -> bytes:
        """Ids of merged symbols; a character outside the vocabulary becomes its bytes' ids."""
        ids: list[int] = []
        for s in symbols:
            if 0 <= s < self.vocabulary:
                ids.append(s)
            else:
                ids += self.fallback(chr(-1 - s) if s < 0 else next(c for c, i in self.symbols.items() if i == s))
        return np.array(ids, "<u4").tobytes()

    def _one_by_one(self, word: str) -> bytes:
        """The same merges with a heap: best rank first, then leftmost."""
        symbol = [self.symbols.get(c, -1 - ord(c)) for c in word]
        n = len(symbol)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else n
            if i >= 0 and j < n and symbol[i] >= 0 and symbol[j] >= 0:
                found = self.pairs.get(symbol[i] << 32 | symbol[j])
                if found:
                    heapq.heappush(heap, (found[0], i, symbol[i], symbol[j], found[1]))

        for i in range(n - 1):
            offer(i)
        gone = [False] * n
        while heap:
            _, i, left, right, whole = heapq.heappop(heap)
            j = after[i]
            if gone[i] or j >= n or symbol[i] != left or symbol[j] != right:
                continue
            symbol[i], gone[j], after[i] = whole, True, after[j]
            if after[i] < n:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return self._ids([s for s, g in zip(symbol, gone) if not g])

    # -- decoding ---------------------------------------------------------

    def decode(self, ids: bytes) -> str:
        """Text of the ids; bytes that are no UTF-8 each give a replacement character."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        raw = b"".join(map(self.surface.__getitem__, numbers))
        first = next((i for i in numbers if i not in self.control), None)
        if first in self.opens_word:
            raw = raw[1:]
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return _lenient(raw)


def _independent_words(pieces) -> re.Pattern:
    """A pattern for runs of text that merge independently, as no piece crosses their ends."""
    if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
        return re.compile("(?s).+")
    joined = {m[1] for p in pieces for m in re.finditer(r"(?<=\w)([^\w])", p)}
    ends = "".join(re.escape(c) for c in ".,;:!?|$%&*#\n" if c not in joined)
    return re.compile(f"{SPACE}*\\w++(?=[{ends}{SPACE}]|$)|{SPACE}*[^{SPACE}]+|{SPACE}+")


def _lenient(raw: bytes) -> str:
    out = []
    while raw:
        try:
            out.append(raw.decode())
            break
        except UnicodeDecodeError as e:
            out.append(raw[: e.start].decode() + "�")
            raw = raw[e.start + 1:]
    return "".join(out)


def in_portions(texts: list[str], chars: int = CHARS_AT_ONCE) -> Iterator[list[str]]:
    """Consecutive runs of texts of about ``chars`` characters, at least one text each."""
    part, size = [], 0
    for t in texts:
        if part and size + len(t) > chars:
            yield part
            part, size = [], 0
        part.append(t)
        size += len(t)
    if part:
        yield part


def piece_ids(spark: SparkSession, text: Column | str, model_path: str) -> Column:
    """Ids of a text column under the model at ``model_path``, as binary."""
    ship_code_by_value()
    model = broadcast_file(spark, model_path)

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = PieceCoder(model.value)
        for batch in batches:
            for part in in_portions([t or "" for t in batch]):
                yield pd.Series(coder.encode(part), dtype=object)

    # Nondeterministic to the planner only, so that a column used twice is computed once.
    return encoded.asNondeterministic()(text)


def piece_text(spark: SparkSession, ids: Column | str, model_path: str) -> Column:
    """Text of a column of binary ids; null ids give null."""
    ship_code_by_value()
    model = broadcast_file(spark, model_path)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = PieceCoder(model.value)
        for batch in batches:
            for i in range(0, len(batch), DECODED_AT_ONCE):
                part = batch[i:i + DECODED_AT_ONCE]
                yield pd.Series([None if ids is None else coder.decode(ids) for ids in part], dtype=object)

    return decoded.asNondeterministic()(ids)


def documents_as_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document's token count and the digests of its ids and of their decoded text."""
    path = model_path or tokenizer_file(MODEL)
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    ids = docs.select("doc_id", piece_ids(spark, "text", path).alias("ids"))
    both = ids.select("doc_id", "ids", piece_text(spark, "ids", path).alias("decoded"))
    return both.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
