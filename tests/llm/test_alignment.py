"""Tokenizer alignment against a plain reading of both libraries' tokens."""

import hashlib
import os
from collections import Counter

import pytest

from conftest import data_root
from hourwise.llm import alignment
from hourwise.llm.model_files import tokenizer_file

# Made-up texts: marks of special tokens, characters outside both vocabularies, white space of all kinds.
ODD = [None, "", " ", "a", " a", "a ", "a  b \n c\n", "<|endoftext|> <s>x</s>", "日本 🙂 é\x00", "low▁line", " x　y  ", "word " * 500]


def brute_force(texts):
    """The measures of every text, from token byte ranges alone."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(tokenizer_file(alignment.BYTE_LEVEL))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer_file(alignment.PIECES))
    byte = alignment._byte_of_character()

    def ranges(pairs):
        out, at = [], 0
        for i, surface in pairs:
            out.append((at, at + len(surface), i))
            at += len(surface)
        return out

    found = []
    for text in texts:
        if not text:
            found.append(None)
            continue
        left = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                 for i in b.encode(text)]
        if not b"".join(s for _, s in left) == b"".join(s for _, s in right) == (" " + text).encode():
            found.append(None)
            continue
        left, right = ranges(left), ranges(right)
        ends = sorted({e for _, e, _ in left} & {e for _, e, _ in right})
        links, groups, k, before = [], [], 0, 0
        for s, e, i in left:
            while k and right[k][0] >= s:
                k -= 1
            while k < len(right) and right[k][0] < e:
                if right[k][1] > s:
                    links.append((i, right[k][2]))
                k += 1
            k = min(k, len(right) - 1)
        x = y = 0
        for end in ends:
            sides = []
            for tokens, at in ((left, x), (right, y)):
                stop = at
                while stop < len(tokens) and tokens[stop][1] <= end:
                    stop += 1
                sides.append((stop, ",".join(str(t[2]) for t in tokens[at:stop])))
            (x, one), (y, other) = sides
            groups.append(f"{one}|{other}")
        found.append((len(left), len(right), len(groups), links, ";".join(groups)))
    held = Counter(p for f in found if f for p in set(f[3]))
    highest = {}
    for (i, _), n in held.items():
        highest[i] = max(n, highest.get(i, 0))
    return [
        (0, 0, 0, 0, 0, 0, "") if f is None else
        (f[0], f[1], f[2], len(f[3]), sum(held[p] == highest[p[0]] for p in f[3]), sum(held[p] for p in f[3]),
         hashlib.sha256(f[4].encode()).hexdigest())
        for f in found
    ]


def measured(spark, rows):
    # columns named like the operator's own must not disturb it
    docs = spark.createDataFrame([(i, t, 7, "k") for i, t in rows], "doc_id long, text string, copies int, key string")
    found = alignment.tokenizer_alignment(docs, tokenizer_file(alignment.BYTE_LEVEL), tokenizer_file(alignment.PIECES))
    return sorted((r.id, tuple(r)[1:]) for r in found.collect())


@pytest.mark.parametrize("block_words", [alignment.BLOCK_WORDS, 40])
def test_matches_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(alignment, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(alignment, "HOT_TEXT_ROWS", 5)
    # Made-up texts; one of them holds a third of all rows, and an id comes twice.
    texts = ODD + [f"Some words {i % 7}, others{i % 3}; und wörter." for i in range(30)] + ["the same text again"] * 20
    rows = list(enumerate(texts)) + [(3, "another text")]
    expected = brute_force([t for _, t in rows])
    assert measured(spark, rows) == sorted((i, e) for (i, _), e in zip(rows, expected))


def test_empty_table(spark):
    assert measured(spark, []) == []


def test_whole_documents(spark):
    folder = os.path.join(data_root(), "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    found = alignment.aligned_documents(spark, folder)
    assert found.columns == ["doc_id", *alignment.MEASURES, "groups_sha256"]
    expected = brute_force([r.text for r in docs])
    assert sorted(map(tuple, found.collect())) == sorted((r.doc_id, *e) for r, e in zip(docs, expected))
