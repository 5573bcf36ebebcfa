"""Repetition measures against a plain count, and verdicts on labelled documents."""

import os
import random
import re
from collections import Counter

from conftest import data_root
from hourwise.llm import repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_count(text):
    """The five counts, and the characters in repeated runs and lines, one run after the other."""
    text = text or ""
    words = WORD.findall(text)
    seen, dup, dup_chars = set(), 0, 0
    for line in text.split("\n"):
        if WORD.search(line):
            if line in seen:
                dup += 1
                dup_chars += sum(map(len, WORD.findall(line)))
            seen.add(line)

    def inside(width, first_too):
        runs = [tuple(words[i:i + width]) for i in range(len(words) - width + 1)]
        count, met, marked = Counter(runs), set(), set()
        for i, r in enumerate(runs):
            if r in met or (first_too and count[r] > 1):
                marked.update(range(i, i + width))
            met.add(r)
        return marked

    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside(3, True)), dup_chars,
            [sum(len(words[i]) for i in inside(n, False)) for n in repetition.RUN_LIMITS])


def test_measures_equal_a_plain_count():
    draw = random.Random(2)
    pieces = ["a", "bé", "日本", " ", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x85", " ", "|", "the same few words again here\n"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(120))) for _ in range(400)]
    # Made-up odd texts, one of them very long.
    for text in texts + [None, "", " \n", "one", "x x", "x x x x", "ab " * 20_000, "a\nb\n" * 3_000]:
        assert repetition.measures(text) == plain_count(text), text


def test_rules_on_odd_rows(spark):
    fresh = " ".join(f"word{i}" for i in range(60))
    rows = [(1, None), (2, ""), (3, fresh), (3, fresh), (None, fresh), (4, " ".join(["stuck"] * 90)), (5, fresh.replace(" ", " | ")),
            (6, f"{fresh}\n{fresh}"), (7, " ".join(f"w{i}" for i in range(49)))]
    # columns named like the measures must not disturb them
    docs = spark.createDataFrame([(i, t, 1, "m") for i, t in rows], "doc_id long, text string, n_words int, m string")
    found = repetition.repetition_rules(docs).collect()
    assert len(found) == len(rows)
    assert Counter((r.id, r.base_failed, r.kept) for r in found) == Counter(
        {(1, True, False): 1, (2, True, False): 1, (3, False, True): 2, (None, False, True): 1, (4, True, False): 1,
         (5, False, False): 1, (6, True, False): 1, (7, True, False): 1})
    assert repetition.repetition_rules(docs.limit(0)).collect() == []


def test_good_documents_stay_and_repetitive_ones_go(spark):
    folder = os.path.join(data_root(), "sf0.1")
    quality = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    found = repetition.document_repetition(spark, folder).where("not base_failed").join(quality, "doc_id")
    kept = {r.quality: r.share for r in found.groupBy("quality").agg({"kept": "count"}).withColumnRenamed("count(kept)", "share").collect()}
    stay = {r.quality: r["count"] for r in found.where("kept").groupBy("quality").count().collect()}
    assert stay[1] / kept[1] > 0.99 and stay.get(0, 0) / kept[0] < 0.1
