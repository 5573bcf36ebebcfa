"""Corpus operators on small made-up rows, odd ones included, against brute force."""

import os
import random
import time
import zlib

import numpy as np
import pytest

import corpus_pipeline
from hourwise.llm import languages, licences, near_texts, near_vectors, packing, quality, sentencepieces, sharding, top_k, url_trust
from hourwise.llm.model_files import tokenizer_file

WORDS = "stone river green house walk under cloud seven light paper north open glass tree sound"
ODD = [(900, None), (901, ""), (902, " \t\n"), (903, "one"), (904, "One"), (905, "é ▁ 日本 \x00 🙂"), (906, "!?")]


def frame(spark, rows, schema="doc_id long, text string, id string, size string"):
    # columns named like the operators' own must not disturb them
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], schema)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    rows = []
    for i in range(12):
        base = [draw.choice(WORDS.split()) + str(draw.randrange(40)) for _ in range(60)]
        rows.append((10 * i, " ".join(base)))
        for j in range(1, 4):
            copy = list(base)
            for _ in range(2 * j):
                copy[draw.randrange(60)] = f"new{draw.randrange(999)}"
            rows.append((10 * i + j, " ".join(copy)))
    return rows + [(500, rows[0][1]), (501, rows[0][1].upper())] + ODD


def components(n, linked):
    group = list(range(n))
    while True:
        new = [min([group[i]] + [group[j] for j in range(n) if linked(i, j)]) for i in range(n)]
        if new == group:
            return group
        group = new


def test_near_texts_match_brute_force(spark, texts):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} - {()}

    rows = sorted(texts)
    sets = [shingles(t) for _, t in rows]
    group = components(len(rows), lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    got = {r.id: (r.n_shingles, r.component, r.kept) for r in near_texts.near_duplicate_groups(frame(spark, rows), words=2).collect()}
    assert got == {i: (len(s), rows[g][0], rows[g][0] == i) for (i, _), s, g in zip(rows, sets, group)}


def test_many_edited_copies_match_brute_force(spark):
    # Made-up copies of one text, from barely to heavily edited; edits recur, so some copies link only with each other.
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(90)]
    texts = []
    for i in range(220):
        words = list(base)
        for at in rng.choice(90, rng.integers(1, 16), replace=False):
            words[at] = f"edit{at}x{rng.integers(3)}"
        texts.append((i, " ".join(words)))
    found = near_texts.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), words=2)
    sets = [set(zip(t.split(), t.split()[1:])) for _, t in texts]
    linked = [[100 * len(a & b) >= 80 * len(a | b) for b in sets] for a in sets]
    group = components(len(sets), lambda i, j: linked[i][j])
    assert len(set(group)) > 10
    assert {r.id: r.component for r in found.collect()} == dict(enumerate(group))


def test_pieces_equal_the_library(spark, texts):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file(sentencepieces.MODEL)
    library = SentencePieceProcessor(model_file=path)
    hard = [(1000 + i, t) for i, t in enumerate(["a" * 700, " " * 40, "the the in er " * 20, "\n\n=-=-==", "<s> x</s>"])]
    df = frame(spark, texts + hard)
    ids = df.select("text", sentencepieces.piece_ids(spark, "text", path).alias("ids"))
    for r in ids.select("*", sentencepieces.piece_text(spark, "ids", path).alias("back")).collect():
        expected = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == expected
        assert r.back == library.decode(expected)


def test_packing_is_whole_and_gapless(spark, texts):
    from tokenizers import Tokenizer

    path = tokenizer_file(packing.TOKENIZER)
    library = Tokenizer.from_file(path)
    pieces = packing.token_pieces(frame(spark, texts), path, capacity=64, with_ids=True).cache()
    rows = packing.pack(pieces, capacity=64, bucket_rows=5).collect()
    parts, used = {}, {}
    for r in rows:
        parts.setdefault(r.id, []).append((r.start, r.ids))
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.crc == zlib.crc32(r.ids)
    for i, text in texts:
        joined = b"".join(ids for _, ids in sorted(parts[i]))
        assert np.frombuffer(joined, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids + [0]
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_plan_places_every_piece():
    draw = random.Random(5)
    counts = {length: draw.randrange(1, 60) for length in draw.sample(range(1, 101), 40)}
    places = set()
    for length, rank, pieces, first, each, offset in packing.plan_best_fit(counts, 100):
        for i in range(pieces):
            for token in range(length):
                place = (first + i // each, offset + i % each * length + token)
                assert place not in places and place[1] < 100
                places.add(place)
    assert len(places) == sum(length * n for length, n in counts.items())
    # as many sequences as best fit gives when it places the pieces one by one, longest first
    room = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fitting = [(r, i) for i, r in enumerate(room) if r >= length]
            if fitting:
                room[min(fitting)[1]] -= length
            else:
                room.append(100 - length)
    assert len({s for s, _ in places}) == len(room)


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(30, 12))
    vectors = np.concatenate([base, base[:15] + draw.normal(size=(15, 12)) * 0.12, np.repeat(base[:1], 20, axis=0), base[:3] * 2])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32).astype(float))]
    odd = [(100, None), (101, [0.0] * 12), (102, [1.0] * 3), (103, [float("nan")] * 12), (104, [None] * 12), (105, [])]
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    group = components(len(unit), lambda i, j: linked[i, j])
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {r.id: (r.n_links, r.component, r.kept) for r in near_vectors.near_duplicate_vectors(df, block=16).collect()}
    expected = {i: (int(linked[i].sum()), group[i], group[i] == i) for i in range(len(unit))}
    assert got == expected | {i: (0, i, True) for i, _ in odd}


def test_nested_groups_of_vectors_of_two_lengths_match_brute_force(spark):
    # groups of groups, the closest of them within the link distance of each other, and one crowded group
    draw = np.random.default_rng(5)
    vectors, expected = [], {}
    for size, shapes in ((8, (6, 6, 12)), (5, (3, 4, 10))):
        points = np.zeros((1, size))
        for n, spread in zip(shapes, (1.0, 0.25, 0.05)):
            points = (points[:, None] + draw.normal(size=(len(points), n, size)) * spread).reshape(-1, size)
        points = np.concatenate([points, points[:1] + draw.normal(size=(150, size)) * 0.001])
        unit = points / np.linalg.norm(points, axis=1, keepdims=True)
        linked = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
        group, first = np.arange(len(unit)), len(vectors)
        while (new := np.minimum(group, np.where(linked, group, len(unit)).min(axis=1))).tolist() != group.tolist():
            group = new
        expected |= {first + i: (int(linked[i].sum()), first + int(group[i])) for i in range(len(unit))}
        vectors += points.tolist()
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r.id: (r.n_links, r.component) for r in near_vectors.near_duplicate_vectors(df, block=20).collect()}
    assert got == expected


def test_top_k_breaks_ties_by_id(spark):
    draw = np.random.default_rng(4)
    vectors = draw.integers(-3, 4, (60, 4))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, v array<long>").cache()
    got = {}
    for r in top_k.top_k(df, df.where("id % 7 = 0"), 5).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    for q in range(0, 60, 7):
        best = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(60) if i != q)[:5]
        assert got[q] == [(i, -s) for s, i in best]
    few = df.where("id < 4")
    assert top_k.top_k(few, few, 5).count() == 12
    assert top_k.top_k(few, few.where("id < 0"), 5).count() == 0


def test_top_k_takes_queries_in_blocks_and_by_length(spark, monkeypatch):
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 4)
    draw = np.random.default_rng(6)
    vectors = {i: draw.normal(size=4 if i % 3 else 6).tolist() for i in range(40)}
    odd = [(50, None), (51, [float("nan")] * 4), (52, [None] * 4), (53, [])]
    df = spark.createDataFrame(list(vectors.items()) + odd, "vec_id long, embedding array<double>")
    whole = top_k.whole_vectors(df, "vec_id", "embedding").cache()
    got = sorted((r.query_id, r["rank"], r.id, r.score) for r in top_k.top_k(whole, whole, 3).collect())
    ints = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items()}
    expected = []
    for q, v in ints.items():
        best = sorted((-int(v @ w), i) for i, w in ints.items() if i != q and len(v) == len(w))[:3]
        expected += [(q, n, i, -score) for n, (score, i) in enumerate(best, 1)]
    assert got == sorted(expected)


def test_shards_are_even_and_gapless(spark, texts):
    placed = sharding.shard_by_bytes(frame(spark, texts), 5).collect()
    assert {r.id for r in placed} == {i for i, _ in texts}
    sizes = [sum(r.size for r in placed if r.shard == s) for s in range(5)]
    assert sum(sizes) == sum(len((t or "").encode()) + 16 for _, t in texts)
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in placed)
    for s in range(5):
        slots = sorted(r.slot for r in placed if r.shard == s)
        assert slots == list(range(len(slots)))


def test_url_rules(spark):
    urls = [
        "http://Shop.Example.com/en/1", "https://www.example.com/en/x?q#f", "http://a.com/z", "http://a.net/es/1",
        "http://a.net/fr", "no scheme", None, "http://a.com", "x://b.net/fr/?u=http://c.com/",
    ]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.id: (r.host, r.path, r.rule) for r in url_trust.judge_urls(pages).collect()}
    assert got == {
        0: ("shop.example.com", "/en/1", "example.com/en/"), 1: ("www.example.com", "/en/x", "www.example.com/en/"),
        2: ("a.com", "/z", "com/"), 3: ("a.net", "/es/1", "net/es/"), 4: ("a.net", "/fr", None), 5: ("", "", None),
        6: ("", "", None), 7: ("a.com", "", None), 8: ("b.net", "/fr/", "net/fr/"),
    }


def test_distrust_spreads_back_over_links(spark):
    # made-up pages: one host links to a host that the rules block
    rows = [(1, "http://bad.net/fr/1", ""), (2, "http://lure.org/1", '<a href="http://bad.net/fr/1">'), (3, "http://calm.org/1", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.id: r.verdict for r in url_trust.judge_urls(pages).collect()} == {1: "block", 2: "block", 3: "allow"}


def test_pages_without_a_rule_follow_their_host(spark):
    # made-up pages: rules block a third of one host's pages and a hundredth of another's, and decide no others there
    urls = ["http://third.net/fr/"] + ["http://third.net/en/"] * 2 + ["http://hardly.com.net/fr/"] + ["http://hardly.com.net/en/"] * 99
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {(r.host, r.path): r.verdict for r in url_trust.judge_urls(pages).collect()}
    assert got == {
        ("third.net", "/fr/"): "block", ("third.net", "/en/"): "block",
        ("hardly.com.net", "/fr/"): "block", ("hardly.com.net", "/en/"): "allow",
    }


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    # made-up pages: each host links to the one before it, the first of them to a host with many blocked pages
    rows = [(i, "http://bad.net/fr/", "") for i in range(50)]
    rows += [(100 + i, f"http://h{i}.org/", f'<a href="http://{f"h{i - 1}.org" if i else "bad.net"}/">') for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.verdict for r in url_trust.judge_urls(pages).collect()} == {"block"}


def test_licences(spark):
    mit = "Copyright (c) 2020 Somebody\n" + licences.TEXTS["MIT"].upper().replace("SUBLICENSE", "sub-license")
    rows = [(1, mit), (2, "words\nLicenced under the Apache Licence, version 2.0!\nwords"), (3, None), (4, "")]
    got = {r.id: (r.licence, r.notices) for r in licences.scan_licences(frame(spark, rows)).collect()}
    assert got == {1: ("MIT", []), 2: (None, ["Apache-2.0"]), 3: (None, []), 4: (None, [])}


def test_titled_and_long_licence_files(spark):
    mit, isc = licences.TEXTS["MIT"], licences.TEXTS["ISC"]
    # made-up holders; the longer texts are those the system installs
    rows = {
        "MIT": ["MIT License\n\nCopyright (c) 2020 Somebody\n" + mit, "The MIT License (MIT)\nCopyright Some Body\n\n" + mit],
        "ISC": ["ISC License\n\nCopyright 2020 Somebody\n" + isc],
    }
    installed = {
        "Apache-2.0": "Apache-2.0", "BSD": "BSD-3-Clause", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only",
        "LGPL-2.1": "LGPL-2.1-only", "LGPL-3": "LGPL-3.0-only", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0",
    }
    for name, licence in installed.items():
        path = os.path.join("/usr/share/common-licenses", name)
        if os.path.exists(path):
            with open(path, encoding="utf-8") as f:
                rows[licence] = [f.read()]
    flat = [(licence, text) for licence, texts in rows.items() for text in texts]
    got = {r.id: r.licence for r in licences.scan_licences(frame(spark, [(i, t) for i, (_, t) in enumerate(flat)])).collect()}
    assert got == {i: licence for i, (licence, _) in enumerate(flat)}


def test_a_title_alone_is_not_cut(spark):
    got = licences.scan_licences(frame(spark, [(1, "MIT License"), (2, "Copyright Somebody")])).collect()
    assert all(r.text_digest and r.licence is None for r in got)


def test_learned_operators_on_held_out_rows(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).select("doc_id", "quality")
    lang = languages.document_languages(spark, sf001).where("held_out").join(docs.where("lang is not null"), "doc_id").toPandas()
    assert (lang.lang == lang.lang_pred).mean() > 0.97
    good = quality.document_quality(spark, sf001).where("held_out").join(labels, "doc_id").toPandas()
    assert ((good.score >= 0.5) == (good.quality == 1)).mean() > 0.95


def test_odd_texts_have_no_language_and_finite_statistics():
    guess = languages.LanguageGuesser({"aa": b"some words of one kind " * 9, "bb": b"quite other stuff " * 9})
    assert [guess(t) for t in (None, "", "12 !?")] == [("und", 0.0)] * 3
    assert all(np.isfinite(quality.statistics(t)).all() for _, t in ODD)


def test_pipeline_stages_keep_columns(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).cache()
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    placed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert placed.select("doc_id").distinct().count() == before


def test_texts_in_no_learned_language_go(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text", "lang")
    # made-up texts of random letters, in no language
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(draw.randrange(2, 10)))
    strange = [(-i, " ".join(word() for _ in range(200)), None) for i in range(1, 21)]
    both = docs.union(spark.createDataFrame(strange, docs.schema))
    left = {r.doc_id for r in corpus_pipeline.recognisable_language(spark, both, sf0001).select("doc_id").collect()}
    clean = {r.doc_id for r in docs.where("lang is not null and length(text) > 500").collect()}
    assert not any(i < 0 for i in left)
    assert len(clean & left) > 0.97 * len(clean)


def test_near_copies_go_by_row(spark):
    # made-up rows: a row that comes twice, and a doc_id that has a near copy of it and a text of its own
    text, own = " ".join(f"w{i}" for i in range(80)), " ".join(f"v{i}" for i in range(80))
    rows = [(1, text), (1, text), (2, text + " end"), (2, own), (None, text), (3, None)]
    left = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, left.collect())) == [(1, text), (2, own), (3, None)]


@pytest.mark.parametrize("name", ["near", "pack", "shard", "vectors", "urls", "licences"])
def test_empty_tables(spark, name):
    docs = frame(spark, [])
    run = {
        "near": lambda: near_texts.near_duplicate_groups(docs),
        "pack": lambda: packing.packed_documents(docs),
        "shard": lambda: sharding.shard_by_bytes(docs, 4),
        "vectors": lambda: near_vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        "urls": lambda: url_trust.judge_urls(spark.createDataFrame([], "page_id long, url string, html string")),
        "licences": lambda: licences.scan_licences(docs),
    }[name]
    assert run().count() == 0


def test_texts_without_letters_have_no_language():
    guess = languages.LanguageGuesser({"en": b"the and of a to in is that " * 20, "de": b"der die und das ist nicht " * 20})
    assert [guess(t) for t in (None, "", "12 _", "\u00bd \u00b2", "\u2460")] == [("und", 0.0)] * 5
    assert guess("the and of the")[0] == "en"


def test_many_lines_without_words_are_read_once():
    start = time.process_time()
    assert licences._COPYRIGHT.sub("", "-\n" * 100_000 + "copyright (c) 2020 a\nkept") == "-\n" * 100_000 + "\nkept"
    assert time.process_time() - start < 5
