"""Which method codes go together in a place's reports.

Codes that often occur in the same reports point to the habits of one offender
or group.  Frequent sets grow by one code at a time.  Reports with the same
codes are counted as one row, and so are the rows in which a set can grow in
the same ways, so the work follows the different lists of codes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.plans.crime import CRIME_REPORT_DEDUPE_SQL, dedupe_reports
from hourwise.session import ensure_utc, staged
from hourwise.sources.tables import read_table

LEAST_REPORTS = 5
# One report in so many must have a set of codes for it to be frequent.
ONE_IN = 10_000
LEAST_CONFIDENCE = 0.5


def _frequent_sets(lists: DataFrame) -> DataFrame:
    """Frequent sets of codes per place, single codes included: place, codes (ascending), reports, n.

    Takes each place's different lists of ascending codes and the ``reports`` that have them.
    """
    places = staged(lists.groupBy("place").agg(F.sum("reports").alias("n")).withColumn(
        "least", F.greatest(F.lit(LEAST_REPORTS), F.ceil(F.col("n") / ONE_IN))
    ), "places")
    # ``later`` holds a row's codes that come after those of its set: a set grows only by these, so it is met once.
    sets = lists.select("place", F.array().cast("array<string>").alias("codes"), F.col("codes").alias("later"), "reports")
    found = []
    while True:
        grown = staged(
            sets.select("place", "codes", "later", "reports", F.posexplode("later").alias("i", "code")).groupBy(
                "place", F.concat("codes", F.array("code")).alias("codes"),
                F.slice("later", F.col("i") + 2, F.size("later")).alias("later"),
            ).agg(F.sum("reports").alias("reports")), "grown-sets",
        )
        frequent = staged(
            grown.groupBy("place", "codes").agg(F.sum("reports").alias("reports")).join(places, "place").where("reports >= least").select(
                "place", "codes", "reports", "n"
            ), "code-sets",
        )
        found.append(frequent)
        if frequent.isEmpty():
            return reduce(DataFrame.union, found)
        # No set is frequent unless all of its parts are.
        sets = grown.where(F.size("later") > 0).join(frequent.select("place", "codes"), ["place", "codes"], "left_semi")


def code_rules(reports: DataFrame) -> DataFrame:
    """Codes that at least half of a place's reports with certain other codes have too.

    Takes the newest version of each report with a code.  A rule says: of the
    reports with all codes of ``antecedent``, the share ``confidence`` also has
    ``consequent``, which is ``lift`` times its share among all reports.
    Reports without a place form a place of their own.
    """
    known = dedupe_reports(reports, ["location_id", "mocodes"]).select(
        F.coalesce(F.col("location_id").cast("string"), F.lit("")).alias("place"), "mocodes"
    ).where("mocodes is not null").groupBy("place", "mocodes").agg(F.count(F.lit(1)).alias("reports"))
    codes = F.array_sort(F.array_distinct(F.filter(F.split("mocodes", r"\s+"), lambda x: x != "")))
    lists = known.select("place", codes.alias("codes"), "reports").where(F.size("codes") > 0)
    sets = _frequent_sets(staged(lists.groupBy("place", "codes").agg(F.sum("reports").alias("reports")), "code-lists"))
    rules = sets.where(F.size("codes") > 1).withColumn("consequent", F.explode("codes")).withColumn(
        "antecedent", F.array_remove("codes", F.col("consequent"))
    )
    # All parts of a frequent set are frequent, so both counts are there.
    given = sets.select("place", F.col("codes").alias("antecedent"), F.col("reports").alias("with_antecedent"))
    single = sets.where(F.size("codes") == 1).select("place", F.col("codes")[0].alias("consequent"), F.col("reports").alias("with_consequent"))
    confidence = F.col("reports") / F.col("with_antecedent")
    return rules.join(given, ["place", "antecedent"]).join(single, ["place", "consequent"]).where(confidence >= LEAST_CONFIDENCE).select(
        F.expr("CASE WHEN place <> '' THEN CAST(place AS BIGINT) END").alias("location_id"), "antecedent", "consequent", "reports",
        confidence.alias("confidence"), (confidence / (F.col("with_consequent") / F.col("n"))).alias("lift"),
    )


def code_rules_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return code_rules(read_table(spark, tables_dir, "crime_reports"))


# Reference SQL (DuckDB): counts every part of every report's codes.
CODE_RULES_SQL = f"""
WITH d AS ({CRIME_REPORT_DEDUPE_SQL}),
c AS (SELECT location_id, list_sort(list_distinct(list_filter(regexp_split_to_array(mocodes, '\\s+'), lambda x: x <> ''))) AS codes
      FROM d WHERE mocodes IS NOT NULL),
p AS (SELECT location_id AS place, count(*) AS n FROM c WHERE len(codes) > 0 GROUP BY ALL),
s AS (SELECT location_id, list_filter(codes, lambda x, i: (m >> (i - 1)) & 1 = 1) AS items, count(*) AS reports
      FROM (SELECT *, unnest(range(1, 1 << len(codes))) AS m FROM c) GROUP BY ALL),
f AS (SELECT s.*, n FROM s JOIN p ON location_id IS NOT DISTINCT FROM place WHERE reports >= 5 AND reports * 10000 >= n),
r AS (SELECT *, unnest(items) AS consequent FROM f WHERE len(items) > 1)
SELECT r.location_id, a.items AS antecedent, r.consequent, r.reports, r.reports / a.reports AS confidence,
       r.reports / a.reports / (o.reports / r.n) AS lift
FROM r JOIN f a ON a.location_id IS NOT DISTINCT FROM r.location_id AND a.items = list_filter(r.items, lambda x: x <> r.consequent)
JOIN f o ON o.location_id IS NOT DISTINCT FROM r.location_id AND o.items = [r.consequent]
WHERE r.reports / a.reports >= 0.5"""
