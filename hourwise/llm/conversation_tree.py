"""A prefix tree of conversations: which openings they share, and what sharing saves.

Every distinct opening of a conversation, its first d turns, is a node; the
conversations that begin with it are its members.  Processing a shared opening
once instead of once for each member saves its text all other times.

1. A turn becomes a record of fixed width, the digest of its role and text and
   the text's size, and a conversation the row of its turns' records.  Equal
   conversations become one row with a count.
2. A *container* holds all suffixes that follow one opening, its head.  At
   first there is one, below the root.  A container beyond a size bursts: the
   turns that all its suffixes share become a chain of nodes, and the suffixes
   go to new containers by the turn that follows.
3. The remaining containers are sorted and swept: neighbouring suffixes part
   where their nodes do, so one pass over each gives its nodes with their
   subtrees' sums.
4. Burst nodes add up their containers' sums from the last burst to the first.

A conversation is one row of 20 bytes a turn; texts are only read to take
their digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.operators.tables import broadcast_if_small
from hourwise.session import ship_code_by_value, staged

# Bytes of a turn's record: a digest of 16, then the size of its text.
TURN, SIZE_AT = 20, 16
# A container with more bytes than this bursts; each suffix counts as this many more.
CONTAINER_BYTES, SUFFIX_BYTES = 2_000_000, 40
NO_IDS = hashlib.sha256(b"").hexdigest()
NODE_DDL = (
    "conv bigint, depth bigint, parent_conv bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_bytes bigint, ends_sha256 string, above binary"
)
_TYPES = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def _batches(rows: Iterator[tuple], ddl: str, at_once: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Rows of the columns of ``ddl`` as record batches."""
    fields = [f.split() for f in ddl.split(", ")]
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, _TYPES[kind]) for c, (_, kind) in zip(zip(*held), fields)], [name for name, _ in fields]
        )

    for row in rows:
        held.append(row)
        if len(held) == at_once:
            yield batch()
            held = []
    if held:
        yield batch()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _sequences(turns: DataFrame, conv: str, place: list[str], role: str, text: str) -> DataFrame:
    """conv, turns: each conversation's records in order."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    record = F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    said = turns.select(F.col(conv).cast("bigint").alias("conv"), F.struct(*place, record.alias("record")).alias("turn"))
    in_order = F.sort_array(F.collect_list("turn"))
    return said.where("conv is not null").groupBy("conv").agg(
        F.unhex(F.array_join(F.transform(in_order, lambda t: t["record"]), "")).alias("turns")
    )


def _digests_of_ids(members: DataFrame) -> DataFrame:
    """key, ends: SHA-256 of each key's conv ids, ascending and joined by commas.

    A key may hold any share of all rows: ids are joined to longer pieces
    in tasks that each take a range of them, and the pieces of a key pass
    through one digest in order, never held together.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces():
            for batch in batches:
                key, ids = None, []
                for k, conv in _rows([batch]):
                    if k != key and ids:
                        yield key, ids[0], ",".join(map(str, ids))
                        ids = []
                    key = k
                    ids.append(conv)
                if ids:
                    yield key, ids[0], ",".join(map(str, ids))

        yield from _batches(pieces(), "key binary, first bigint, ids string", 1_000)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests():
            key = running = None
            for k, _, ids in _rows(batches):
                if k != key:
                    if running:
                        yield key, running.hexdigest()
                    key, running = k, hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            if running:
                yield key, running.hexdigest()

        yield from _batches(digests(), "key binary, ends string")

    ranges = members.select("key", "conv").repartitionByRange("key", "conv").sortWithinPartitions("key", "conv")
    pieces = ranges.mapInArrow(join, "key binary, first bigint, ids string")
    return pieces.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "key binary, ends string")


def _turns(count: Column | str) -> Column:
    return (F.length(count) / TURN).cast("bigint")


def _size_of_turn(suffix: str, start: Column) -> Column:
    """Size of the text whose record begins after ``start`` bytes."""
    return F.conv(F.hex(F.substring(F.col(suffix), start + SIZE_AT + 1, F.lit(TURN - SIZE_AT))), 16, 10).cast("bigint")


def _burst(rows: DataFrame, large: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes at which large containers burst, and the suffixes below in new containers."""

    @F.pandas_udf("binary")
    def shared(least: pd.Series, greatest: pd.Series) -> pd.Series:
        return pd.Series([a[:TURN * _common_turns(a, b)] for a, b in zip(least, greatest)], dtype=object)

    held = rows.join(broadcast_if_small(large), "head")
    nodes = held.groupBy("head", "depth", "above", "parent", "size").agg(
        F.min("suffix").alias("least"), F.max("suffix").alias("greatest"), F.min("conv").alias("conv"), F.sum("n").alias("n")
    ).withColumn("shared", shared("least", "greatest")).drop("least", "greatest")
    nodes = staged(nodes, "burst-nodes")
    skips = nodes.select("head", F.length("shared").alias("skip"), F.col("conv").alias("next_parent"))
    moved = rows.join(broadcast_if_small(skips), "head")
    ended = moved.where(F.length("suffix") == F.col("skip")).select("head", "ends")
    opening = F.substring(F.col("suffix"), F.lit(1), F.col("skip") + TURN)
    below = moved.where(F.length("suffix") > F.col("skip")).select(
        F.unhex(F.md5(F.concat("head", opening))).alias("head"),
        (F.col("depth") + F.col("skip") / TURN + 1).cast("bigint").alias("depth"),
        F.col("head").alias("above"), F.col("next_parent").alias("parent"), _size_of_turn("suffix", F.col("skip")).alias("size"),
        F.substring(F.col("suffix"), F.col("skip") + TURN + 1, F.length("suffix")).alias("suffix"), "conv", "n", "ends",
    )
    return nodes.join(ended, "head", "left"), staged(below, "conversation-suffixes")


def _common_turns(a: bytes, b: bytes) -> int:
    k, least = 0, min(len(a), len(b))
    while k < least and a[k:k + TURN] == b[k:k + TURN]:
        k += TURN
    return k // TURN


class _Node:
    __slots__ = ("size", "conv", "n", "children", "leaves", "saved", "ends")

    def __init__(self, size: int):
        self.size, self.conv, self.n, self.leaves, self.saved, self.ends = size, None, 0, 0, 0, NO_IDS
        self.children: list[tuple] = []


def _swept(containers: DataFrame) -> DataFrame:
    """All nodes of the containers, their heads included."""

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def nodes():
            path: list[_Node] = []
            here = before = None

            def close(depth: int):
                """Finish the deepest open node; its children's parent is known now."""
                node = path.pop()
                leaves, saved = node.leaves or 1, node.saved + (node.n - 1) * node.size
                found = [(c[0], depth + 1, node.conv, *c[1:], None) for c in node.children]
                done = (node.conv, node.n, len(node.children), leaves, saved, node.ends)
                if path:
                    up = path[-1]
                    up.conv = node.conv if up.conv is None else min(up.conv, node.conv)
                    up.n, up.leaves, up.saved = up.n + node.n, up.leaves + leaves, up.saved + saved
                    up.children.append(done)
                else:
                    found.append((done[0], depth, here[2], *done[1:], here[3]))
                return found

            for head, depth, above, parent, size, suffix, conv, n, ends in _rows(batches):
                if here is None or head != here[0]:
                    while path:
                        yield from close(here[1] + len(path) - 1)
                    here, before = (head, depth, parent, above), b""
                    path.append(_Node(size))
                shared = _common_turns(before, suffix)
                while len(path) > shared + 1:
                    yield from close(here[1] + len(path) - 1)
                for k in range(shared * TURN, len(suffix), TURN):
                    path.append(_Node(int.from_bytes(suffix[k + SIZE_AT:k + TURN], "big")))
                node, before = path[-1], suffix
                node.conv = conv if node.conv is None else min(node.conv, conv)
                node.n, node.ends = node.n + n, ends
            while path:
                yield from close(here[1] + len(path) - 1)

        yield from _batches(nodes(), NODE_DDL)

    columns = ["head", "depth", "above", "parent", "size", "suffix", "conv", "n", "ends"]
    return containers.select(columns).repartition("head").sortWithinPartitions("head", "suffix").mapInArrow(sweep, NODE_DDL)


def _chains(burst: DataFrame, below: DataFrame) -> DataFrame:
    """Nodes of burst containers, from each head along the turns its suffixes share; ``below`` sums up what follows."""

    def unroll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def nodes():
            for depth, above, parent, size, conv, n, shared, ends, children, leaves, saved in _rows(batches):
                sizes = [size] + [int.from_bytes(shared[k + SIZE_AT:k + TURN], "big") for k in range(0, len(shared), TURN)]
                for k in range(len(sizes) - 1, -1, -1):
                    last = k == len(sizes) - 1
                    saved += (n - 1) * sizes[k]
                    yield (conv, depth + k, conv if k else parent, n, children if last else 1, max(1, leaves), saved,
                           ends or NO_IDS if last else NO_IDS, None if k else above)

        yield from _batches(nodes(), NODE_DDL)

    sums = below.where("above is not null").groupBy(F.col("above").alias("head")).agg(
        F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_bytes").alias("saved")
    )
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return burst.join(sums, "head", "left").select(
        "depth", "above", "parent", "size", "conv", "n", "shared", "ends", zero("children"), zero("leaves"), zero("saved")
    ).mapInArrow(unroll, NODE_DDL)


def conversation_tree(
    turns: DataFrame, conv: str, place: list[str], role: str = "role", text: str = "text",
    conversations: DataFrame | None = None, container_bytes: int = CONTAINER_BYTES,
) -> DataFrame:
    """Every distinct opening of the conversations in ``turns``, the empty one included.

    ``turns`` has a row for each turn of conversation ``conv`` (a whole
    number), ordered by ``place``, nulls first; turns in one place are ordered
    by digest.  A null role or text counts as empty, and rows without a conv
    are left out.  ``conversations`` may name, in a column ``conv``, further
    conversations that have no turn.  Without any conversation there is no node.

    Returns per node: conv (its smallest member), depth, parent_conv (null for
    the root), n_convs, n_children, n_leaves (nodes without children in its
    subtree), saved_bytes (over its subtree: the bytes of each node's last text
    times its members but one) and ends_sha256 (digest of the ascending ids
    of the members that end here, joined by commas).
    """
    ship_code_by_value()
    sequences = _sequences(turns, conv, place, role, text)
    if conversations is not None:
        silent = conversations.select(F.col(conv).cast("bigint").alias("conv")).where("conv is not null").distinct()
        sequences = sequences.union(silent.join(sequences, "conv", "left_anti").select("conv", F.lit(b"").alias("turns")))
    members = staged(sequences.withColumn("key", F.unhex(F.md5("turns"))), "conversations")
    # Rows of equal conversations meet as one; only their ids go through the digest.
    distinct = members.groupBy("key", "turns").agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n"))
    rows = staged(distinct.join(_digests_of_ids(members), "key").select(
        F.lit(b"").alias("head"), F.lit(0).cast("bigint").alias("depth"), F.lit(None).cast("binary").alias("above"),
        F.lit(None).cast("bigint").alias("parent"), F.lit(0).cast("bigint").alias("size"), F.col("turns").alias("suffix"),
        "conv", "n", "ends",
    ), "conversation-suffixes")

    settled, bursts = [], []
    while True:
        held = F.sum(F.length("suffix") + SUFFIX_BYTES)
        large = staged(rows.groupBy("head").agg(held.alias("held")).where(F.col("held") > container_bytes).select("head"), "large-containers")
        if large.isEmpty():
            break
        settled.append(rows.join(broadcast_if_small(large), "head", "left_anti"))
        burst, rows = _burst(rows, large)
        bursts.append(burst)
    swept = staged(_swept(reduce(DataFrame.unionByName, settled, rows)), "conversation-nodes")
    found = [swept]
    for burst in reversed(bursts):
        found.append(staged(_chains(burst, reduce(DataFrame.union, found)), "conversation-nodes"))
    return reduce(DataFrame.union, found).drop("above")
