"""URL filtering by rules, and by trust that spreads over links between hosts.

A rule names a host and the start of a path and fits the host's subdomains
too; the longest fitting rule decides.  Urls that no rule fits are judged by
their host.  Each page that the rules allow is trust for its host, which flows
along links to the hosts it points to; each page that they block is distrust,
which flows back to the hosts that point to it (a personalised PageRank each).
A host is blocked if it has clearly more distrust than trust, and enough of it
for its number of pages.

Edges are hyperlinks between hosts, and the tie between a host and the domain
above it, in both directions.  They are counted per pair of hosts before
anything is joined, so a host with a third of all pages is a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.session import staged, table_path

RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]
DAMPING = 0.85
# Scores are settled when a few rounds move less than this share of them; they are written after so many rounds.
TOLERANCE, WRITTEN_ROUNDS = 1e-4, 6
# How many times its trust a host's distrust must be for the host to be blocked.
BLOCK_RATIO = 2.0
# The distrust that blocks a host is at least what this share of its pages would give it if rules blocked them.
LEAST_BLOCKED = 0.25
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question or number sign, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _domains(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


def _spread(edges: DataFrame, seeds: DataFrame, tolerance: float) -> DataFrame:
    """Personalised PageRank of each kind of seed: columns kind, host, score.

    ``edges`` (kind, host, to, share) has the shares of each host's score that
    it hands on; ``seeds`` (kind, host, seed) are counts of pages.  Rounds end
    when the scores have settled: each round leaves at most ``DAMPING`` of the
    change of the one before.
    """
    total = seeds.agg(F.sum("seed")).first()[0] or 0.0
    own = seeds.select("kind", "host", (F.col("seed") * (1 - DAMPING)).alias("score"))
    scores, moved = seeds.withColumnRenamed("seed", "score"), total
    while moved > tolerance * total:
        before = scores
        for _ in range(WRITTEN_ROUNDS):
            handed = scores.join(edges, ["kind", "host"]).select(
                "kind", F.col("to").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score")
            )
            scores = handed.union(own).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = staged(scores, "host-scores")
        change = scores.union(before.select("kind", "host", -F.col("score"))).groupBy("kind", "host").agg(F.sum("score").alias("change"))
        moved = change.agg(F.sum(F.abs("change"))).first()[0] or 0.0
    return scores


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, id_col: str = "page_id",
    url_col: str = "url", html_col: str = "html", tolerance: float = TOLERANCE,
) -> DataFrame:
    """Host, path, deciding rule and verdict (allow or block) of every page.

    Null urls and urls without ``://`` have an empty host and path, which no
    rule fits; they are allowed, like hosts that neither trust nor distrust
    reaches.  Other columns of ``pages`` play no part.
    """
    spark = pages.sparkSession
    url = F.col(url_col)
    links = F.transform(
        F.array_distinct(F.regexp_extract_all(F.coalesce(F.col(html_col), F.lit("")), F.lit(_LINK), F.lit(1))),
        lambda h: F.translate(h, _UPPER, _LOWER),
    )
    read = staged(
        pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"), links.alias("links")),
        "page-links",
    )
    table = spark.createDataFrame(
        [(h, p, h + p, v) for h, p, v in rules], "domain string, rule_path string, rule string, verdict string"
    )
    hosts = read.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    fitting = hosts.select("host", F.explode(_domains(F.col("host"))).alias("domain")).join(table, "domain").groupBy("host").agg(
        F.collect_list(F.struct(F.length("rule").alias("length"), "rule", "rule_path", "verdict")).alias("rules")
    )
    fitting = staged(fitting, "host-rules")
    best = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["rule_path"])))
    ruled = read.select("id", "host", "path").join(fitting, "host", "left").select("id", "host", "path", best.alias("best"))

    counts = ruled.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("best.verdict") == "allow").alias("allowed"),
        F.count_if(F.col("best.verdict") == "block").alias("blocked"),
    )
    counts = staged(counts.where("host != ''"), "host-verdicts")
    kinds = F.expr("stack(2, 'trust', double(allowed), 'distrust', double(blocked)) as (kind, seed)")
    seeds = counts.select("host", kinds).where("seed > 0")

    hyperlinks = read.select("host", F.explode("links").alias("to")).groupBy("host", "to").agg(F.count(F.lit(1)).alias("n"))
    above = hosts.select("host", F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1).alias("to"), F.lit(1).alias("n")).where("to != ''")
    pairs = hyperlinks.union(above).union(above.select("to", "host", "n")).where("host != to and host != '' and to != ''")
    directed = pairs.select(F.lit("trust").alias("kind"), "host", "to", "n").union(
        pairs.select(F.lit("distrust"), F.col("to"), F.col("host"), "n")
    ).groupBy("kind", "host", "to").agg(F.sum("n").alias("n"))
    out = directed.groupBy("kind", "host").agg(F.sum("n").alias("out"))
    edges = staged(directed.join(out, ["kind", "host"]).select("kind", "host", "to", (F.col("n") / F.col("out")).alias("share")), "host-edges")
    scores = _spread(edges, seeds, tolerance).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "trust", F.col("score")).otherwise(0)).alias("trust"),
        F.sum(F.when(F.col("kind") == "distrust", F.col("score")).otherwise(0)).alias("distrust"),
    )
    enough = LEAST_BLOCKED * (1 - DAMPING) * F.col("pages")
    bad = scores.join(counts, "host").where(
        (F.col("distrust") > BLOCK_RATIO * F.col("trust")) & (F.col("distrust") >= enough)
    ).select("host", F.lit("block").alias("spread"))
    return ruled.join(bad, "host", "left").select(
        "id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", "spread", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(spark.read.parquet(table_path(tables_dir, "pages"))).withColumnRenamed("id", "page_id")
