"""Near-duplicate documents by word shingles, found through SetSketch registers.

A document's set holds its distinct runs of ``words`` consecutive words; two
documents link when the Jaccard similarity of their sets reaches a threshold.

1. *Sketch.*  Register j keeps the least of one hash of all shingles, as the
   exponent of an exponentially spaced scale (base ``BASE``), cut to 16 bits.
   Sketches merge by taking the greater register.
2. *Band.*  Documents that agree in all ``BAND`` registers of one of the bands
   share a bucket.  At similarity 0.8 a pair misses every bucket with
   probability 5e-8.
3. *Estimate.*  For a pair from a bucket, the counts of greater, smaller and
   equal registers and both set sizes give the likelihood of each similarity;
   pairs whose most likely similarity is well below the threshold go.
4. *Verify.*  What is left is decided on the full sets.

Documents with equal sets are one class with one sketch.  Buckets are not
expanded into pairs: first each member meets the bucket's most central document,
then members that are still in different components meet if they share enough
of their differences from it.  So every pair of a bucket is tested, already
joined through others, or provably too different.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourwise.operators.graph import connected_components
from hourwise.operators.skew import salted_join
from hourwise.session import ship_code_by_value, staged, table_path

REGISTERS, BAND, BASE = 128, 4, 1.001
# How far below the threshold an estimate may lie for the pair still to be verified:
# over four standard deviations of an estimate from 128 registers.
MARGIN = 0.17
_MIX = np.uint64(0x9E3779B97F4A7C15)
CACHED_WORDS = 100_000
# Pairs with one document from which on they are spread over several tasks.
HOT_HUB_PAIRS = 1_000
# Differences sent on at once.
_AT_ONCE = 100_000


class Shingler:
    """Sets of word shingles as sorted distinct 64-bit hashes.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  A text with fewer words than a shingle has its whole
    sequence of words as its only shingle; one without words has none.
    """

    def __init__(self, words: int):
        self.words = words
        self.known: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        import xxhash

        tokens = (text or "").encode().lower().split()
        if not tokens:
            return np.empty(0, np.uint64)
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        for w in set(tokens).difference(known):
            known[w] = xxhash.xxh3_64_intdigest(w)
        hashes = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
        width = min(self.words, len(hashes))
        count = len(hashes) - width + 1
        out = np.full(count, width, np.uint64)
        for j in range(width):
            out = (out ^ hashes[j:j + count]) * _MIX
            out ^= out >> np.uint64(29)
        return np.unique(out)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes."""
    rng = np.random.default_rng(20_240_601)
    xor, times = rng.integers(0, 2**32, (2, REGISTERS), dtype=np.uint64).astype(np.uint32)
    times |= np.uint32(1)
    low = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for start in range(0, len(low), 256):
        h = (low[start:start + 256, None] ^ xor) * times
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        h ^= h >> np.uint32(12)
        np.minimum(least, h.min(axis=0), out=least)
    # With the offset, every minimum of 32 bits has an exponent of its own within 16 bits.
    exponential = -np.log1p(-(least + 0.5) / 2**32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)) + 3_200, 0, 2**16 - 1).astype(np.uint16)


def likeliest_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs, from their registers (one row each) and set sizes."""
    greater, smaller = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - greater - smaller
    u = size_a / (size_a + size_b)
    v = 1 - u

    def share(x):  # probability that a register is greater, if x is the share of own elements
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    def likelihood(j):
        up, down = share(u - v * j), share(v - u * j)
        return greater * np.log(up) + smaller * np.log(down) + equal * np.log(np.maximum(1 - up - down, 1e-12))

    low, high = np.zeros(len(a)), np.minimum(u / v, v / u)
    for _ in range(25):  # the likelihood has one peak, so thirds close in on it
        first, second = low + (high - low) / 3, high - (high - low) / 3
        rising = likelihood(first) < likelihood(second)
        low, high = np.where(rising, first, low), np.where(rising, high, second)
    return (low + high) / 2


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """id, size of its set, a key equal for equal sets, registers."""

    @F.pandas_udf("size bigint, key binary, registers binary")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import xxhash

        shingler = Shingler(words)
        for texts in batches:
            rows = []
            for text in texts:
                s = shingler(text)
                rows.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), registers(s).tobytes()) if len(s) else (0, None, None))
            yield pd.DataFrame(rows, columns=["size", "key", "registers"])

    return docs.select("id", sketch("text").alias("s")).select("id", "s.*")


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    @F.pandas_udf("binary")
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shingler = Shingler(words)
        for texts in batches:
            yield pd.Series([shingler(t).tobytes() for t in texts], dtype=object)

    return docs.select("id", shingles("text").alias("shingles"))


def _buckets(classes: DataFrame) -> DataFrame:
    """bucket, id, size and the number of members, for buckets of two or more."""
    width = 2 * BAND
    bands = F.array(*[
        F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width)) for i in range(REGISTERS // BAND)
    ])
    rows = classes.select("id", "size", F.explode(bands).alias("bucket"))
    return rows.join(rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "bucket")


def _hub_pairs(buckets: DataFrame) -> DataFrame:
    """Each member of a bucket beside the bucket's hub: columns a, b, size_a, size_b.

    The hub is the member that meets most others over all its buckets.  In a
    group of edited copies that is one of the least edited, which more of the
    others link with than with any other copy.
    """
    met = buckets.groupBy("id").agg(F.sum("members").alias("met"))
    hubs = buckets.join(met, "id").groupBy("bucket").agg(F.max(F.struct("met", "id", "size")).alias("hub"))
    return buckets.join(hubs, "bucket").where("id != hub.id").select(
        F.col("hub.id").alias("a"), F.col("id").alias("b"), F.col("hub.size").alias("size_a"), F.col("size").alias("size_b")
    )


def _similar_size(a: str, b: str, threshold: int):
    """No pair can reach the threshold if one set is too small beside the other."""
    return 100 * F.least(a, b) >= threshold * F.greatest(a, b)


def _verified(pairs: DataFrame, classes: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the threshold."""
    least = threshold / 100 - MARGIN

    @F.pandas_udf("boolean")
    def promising(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        table = [np.frombuffer(b"".join(x), np.uint16).reshape(len(x), -1) for x in (a, b)]
        return pd.Series(likeliest_similarity(*table, size_a.to_numpy(float), size_b.to_numpy(float)) >= least)

    @F.pandas_udf("bigint")
    def common(a: pd.Series, b: pd.Series) -> pd.Series:
        read = lambda x: np.frombuffer(x, np.uint64)
        return pd.Series([len(np.intersect1d(read(x), read(y), assume_unique=True)) for x, y in zip(a, b)], dtype="int64")

    side = lambda df, end, value: df.select(F.col("id").alias(end), F.col(value).alias(f"{value}_{end}"))
    # A document at the centre of a large group is end a of many pairs.
    likely = staged(
        salted_join(side(classes, "a", "registers"), pairs, ["a"], HOT_HUB_PAIRS).join(side(classes, "b", "registers"), "b")
        .where(promising("registers_a", "registers_b", "size_a", "size_b"))
        .select("a", "b", "size_a", "size_b"),
        "likely-pairs",
    )
    both = salted_join(side(sets, "a", "shingles"), likely, ["a"], HOT_HUB_PAIRS).join(side(sets, "b", "shingles"), "b")
    counted = both.select("a", "b", "size_a", "size_b", common("shingles_a", "shingles_b").alias("common"))
    return counted.where(100 * F.col("common") >= threshold * (F.col("size_a") + F.col("size_b") - F.col("common"))).select("a", "b")


def _alike_beside_hub(met: DataFrame, so_far: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Pairs of documents that met the same hub, are not connected yet and may still link.

    Two sets that both lie near a hub's set can only be alike if they differ
    from it in the same shingles.  How many differences they must share follows
    from the sizes of both sets and of their differences, so they share one of
    the rarest few, and only documents that do are paired.
    """
    connected = met.join(so_far.withColumnRenamed("node", "b"), "b", "left").withColumn(
        "component", F.coalesce("component", "b")
    )
    parted = connected.groupBy("a").agg(
        F.min("component").alias("least"), F.max("component").alias("greatest")
    ).where("least != greatest").select("a")

    kind = connected.schema["b"].dataType.simpleString()
    kept = ["hub", "id", "hub_size", "size", "component"]

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each shingle in which a document's set and its hub's differ."""
        read = lambda x: np.frombuffer(x, np.int64)
        for batch in batches:
            first, held, found = 0, 0, []
            for i, (a, b) in enumerate(zip(batch["shingles_a"], batch["shingles_b"])):
                found.append(np.setxor1d(read(a.as_py()), read(b.as_py()), assume_unique=True))
                held += len(found[-1])
                if held > _AT_ONCE or i == len(batch) - 1:
                    n = np.array(list(map(len, found)))
                    at = pa.array(np.repeat(np.arange(first, i + 1), n))
                    yield pa.RecordBatch.from_arrays(
                        [*(batch[c].take(at) for c in kept), pa.array(np.repeat(n, n).astype(np.int32)), pa.array(np.concatenate(found))],
                        [*kept, "n", "x"],
                    )
                    first, held, found = i + 1, 0, []

    side = lambda end: sets.select(F.col("id").alias(end), F.col("shingles").alias(f"shingles_{end}"))
    differing = salted_join(parted.join(side("a"), "a"), connected, ["a"], HOT_HUB_PAIRS).join(side("b"), "b").select(
        F.col("a").alias("hub"), F.col("b").alias("id"), F.col("size_a").alias("hub_size"), F.col("size_b").alias("size"),
        "component", "shingles_a", "shingles_b",
    )
    each = staged(differing.mapInArrow(
        differences, f"hub {kind}, id {kind}, hub_size bigint, size bigint, component {kind}, n int, x bigint"
    ), "differences")
    counts = each.groupBy("hub", "x").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    rarest_first = Window.partitionBy("hub", "id").orderBy(F.coalesce("holders", F.lit(1)), "x")
    placed = each.join(counts, ["hub", "x"], "left").withColumn("place", F.row_number().over(rarest_first))
    # Linked sets differ in at most this share of their summed sizes.
    share = (100 - threshold) / (100 + threshold)
    # One of two unconnected documents is not linked with the hub, so it differs by more than that from it.
    far = F.col("n") > share * (F.col("size") + F.col("hub_size"))
    least_shared = F.when(far, F.col("n") - share * (F.col("size") + F.col("hub_size"))).otherwise(
        F.col("n") + share * (F.col("hub_size") - F.col("size"))
    ) / 2
    rare = staged(
        placed.where((F.col("holders") > 1) & (F.col("place") <= F.col("n") - least_shared + 1 + 1e-6))
        .select("hub", "x", "id", "size", "component", "n", "place", far.alias("far")),
        "rare-differences",
    )
    one = rare.where("far").select("hub", "x", *[F.col(c).alias(f"{c}_a") for c in ("id", "size", "component", "n", "place")])
    other = rare.select("hub", "x", "far", *[F.col(c).alias(f"{c}_b") for c in ("id", "size", "component", "n", "place")])
    shared = (F.col("n_a") + F.col("n_b") - share * (F.col("size_a") + F.col("size_b"))) / 2 - 1 - 1e-6
    return one.join(other, ["hub", "x"]).where(
        (F.col("component_a") != F.col("component_b")) & (~F.col("far") | (F.col("id_a") < F.col("id_b")))
        & (F.col("place_a") <= F.col("n_a") - shared) & (F.col("place_b") <= F.col("n_b") - shared)
    ).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "size_a", "size_b").distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, threshold: int = 80
) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``threshold`` percent.

    Returns a row per input row: id, n_shingles (size of the set), component
    (smallest id reachable by links, its own included), kept (whether it is
    that document).  Null texts and texts without words link with nothing;
    rows with a null id link with nothing and are kept.  Other columns of
    ``docs`` play no part.
    """
    ship_code_by_value()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = staged(_sketches(docs, words), "sketches")
    members = sketched.where("size > 0 and id is not null")
    classes = staged(
        members.groupBy("key").agg(F.min(F.struct("id", "size", "registers")).alias("r")).select("key", "r.*"),
        "sketch-classes",
    )
    buckets = staged(_buckets(classes), "buckets")
    in_buckets = buckets.select("id").distinct()
    sets = staged(_shingle_sets(docs.join(in_buckets, "id", "left_semi"), words), "shingle-sets")

    met = staged(_hub_pairs(buckets).distinct(), "hub-pairs")
    links = staged(_verified(met.where(_similar_size("size_a", "size_b", threshold)), classes, sets, threshold), "links")
    so_far = connected_components(links, "a", "b")
    apart = staged(_alike_beside_hub(met, so_far, sets, threshold).where(_similar_size("size_a", "size_b", threshold)), "apart-pairs")
    more = staged(_verified(apart, classes, sets, threshold), "links")
    component = connected_components(links.union(more), "a", "b")

    of_class = classes.join(component.withColumnRenamed("node", "id"), "id", "left").select(
        "key", F.coalesce("component", "id").alias("component")
    )
    found = sketched.join(of_class, "key", "left")
    group = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(
        "id", F.col("size").alias("n_shingles"), group.alias("component"),
        F.coalesce(F.col("id") == group, F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies, by two-word shingles at a similarity of 0.8."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    groups = near_duplicate_groups(docs, words=2, threshold=80)
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept"
    )
