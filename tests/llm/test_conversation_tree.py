"""The prefix tree of conversations against a plain dictionary of openings."""

import hashlib
import random

import pytest

from hourwise.llm.conversation_tree import conversation_tree


def plain_tree(conversations):
    """conversations: {conv: [(role, text), ...]}; one row per opening, as the operator returns them."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children, leaves, saved = {p: 0 for p in members}, dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = leaves[p] or 1
        saved[p] += (len(members[p]) - 1) * (len(p[-1][1].encode()) if p else 0)
        if p:
            children[p[:-1]] += 1
            leaves[p[:-1]] += leaves[p]
            saved[p[:-1]] += saved[p]
    ends = lambda p: ",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p))
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p],
         hashlib.sha256(ends(p).encode()).hexdigest())
        for p, m in members.items()
    )


def found(spark, rows, ids, **options):
    # columns named like the operator's own must not disturb it
    turns = spark.createDataFrame([(*r, "h", 1) for r in rows], "c long, at int, role string, text string, head string, depth int")
    known = spark.createDataFrame([(i,) for i in ids], "c long")
    nodes = conversation_tree(turns, "c", ["at"], conversations=known, **options).collect()
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in nodes)


@pytest.mark.parametrize("container_bytes", [2_000_000, 3_000, 150])
def test_equals_plain_tree(spark, container_bytes):
    # Made-up chat turns: openings shared at all depths, one conversation held by a third of all, long ones that part late.
    draw = random.Random(4)
    talks = {i: [("user", f"hi {draw.randrange(2)}")] + [(draw.choice(["user", "bot"]), draw.choice("aébc")) for _ in range(draw.randrange(6))]
             for i in range(120)}
    talks |= {i: [("user", "hi 0"), ("bot", "the same")] for i in range(200, 290)}
    long = [("user", f"turn {k}") for k in range(40)]
    talks |= {300 + i: long[:20 + i] + [("bot", str(i))] for i in range(12)}
    talks |= {400: [], 401: [], 7: [("", ""), ("user", "")]}
    rows = [(c, k, r, t) for c, turns in talks.items() for k, (r, t) in enumerate(turns)]
    rows = [(c, None if k == 0 else k, r or None, t or None) for c, k, r, t in rows]
    draw.shuffle(rows)
    assert found(spark, rows + [(None, 1, "user", "lost")], talks, container_bytes=container_bytes) == plain_tree(talks)


def test_without_turns(spark):
    assert found(spark, [], []) == []
    assert found(spark, [], [5, 3, 5]) == plain_tree({3: [], 5: []})
