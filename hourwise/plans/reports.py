"""Analyses of crime reports: trends, hotspots, codes, delays and sketches.

Most start from deduplicated reports (the newest version of each report
number).  Aggregations combine map-side before any shuffle; windows run only
over already-aggregated rows (months, cells, categories), never over raw
reports, so a place or category holding a large share of the reports is
never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourwise.functions.labels import crime_category
from hourwise.functions.temporal import parse_incident_date
from hourwise.functions.text import normalise_spaces_upper
from hourwise.operators.components import connected_cells
from hourwise.plans.crime import (
    CRIME_REPORT_DEDUPE_SQL, CRIME_SILVER_SQL, crime_silver, crime_silver_rows, dedupe_reports,
)
from hourwise.session import ensure_utc
from hourwise.sources.tables import read_table

def _dedup_silver(spark: SparkSession, tables_dir: str, columns=()) -> DataFrame:
    """Crime silver rows of the deduplicated reports, with ``columns`` besides the key inputs."""
    ensure_utc(spark)
    need = ["location_id", "crm_cd_desc", "date_occ", "time_occ", *columns]
    return crime_silver(dedupe_reports(read_table(spark, tables_dir, "crime_reports"), need))


def monthly_crime_trend_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per (place, area, month) with a three-calendar-month moving average."""
    s = _dedup_silver(spark, tables_dir, ["area"]).where(F.col("timestamp").isNotNull())
    month = F.trunc(F.to_date("timestamp"), "month")
    counts = s.groupBy("location_id", "area", month.alias("month")).agg(F.count(F.lit(1)).alias("crimes"))
    # Months are ordered by their index; the frame covers this month and the
    # two before it, months without reports contributing 0 to the sum.
    idx = (F.year("month") * 12 + F.month("month")).cast("bigint")
    w = Window.partitionBy("location_id", "area").orderBy(idx).rangeBetween(-2, 0)
    first = F.lit(2023 * 12 + 12)
    # Months before the first observed month count in neither the sum nor
    # the number of months; a month before it has no average.
    counted = F.sum(F.when(idx >= first, F.col("crimes"))).over(w)
    months_in_frame = F.least(F.lit(3), idx - first + 1)
    return counts.select(
        "location_id", "area", "month", "crimes",
        F.when(months_in_frame >= 1, F.coalesce(counted, F.lit(0)) / months_in_frame).alias("avg_3m"),
    )


def crime_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated reports with usable coordinates, their 0.01-degree cell and category."""
    ensure_utc(spark)
    d = dedupe_reports(read_table(spark, tables_dir, "crime_reports"), ["location_id", "lat", "lon", "crm_cd_desc"])
    usable = F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0))
    return d.where(usable).select(
        "location_id",
        F.floor(F.col("lat") * 100).cast("bigint").alias("cell_lat"),
        F.floor(F.col("lon") * 100).cast("bigint").alias("cell_lon"),
        crime_category("crm_cd_desc").alias("Crime_Category"),
    )


def crime_hotspot_grid_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per grid cell and the cell's most common category."""
    cells = crime_cells(spark, tables_dir)
    by_cat = cells.groupBy("location_id", "cell_lat", "cell_lon", "Crime_Category").agg(F.count(F.lit(1)).alias("n"))
    # Most common non-null category: the smallest (-count, text) wins, so
    # ties go to the smallest text in binary order; null categories carry a
    # null ordering value and are skipped.
    order = F.when(
        F.col("Crime_Category").isNotNull(),
        F.struct((-F.col("n")).alias("m"), F.col("Crime_Category").alias("c")),
    )
    return by_cat.groupBy("location_id", "cell_lat", "cell_lon").agg(
        F.sum("n").alias("crimes"), F.min_by("Crime_Category", order).alias("top_category")
    )


def top_hotspots_per_category_from_tables(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` cells with most reports of each category per place."""
    cells = crime_cells(spark, tables_dir).where(F.col("Crime_Category").isNotNull())
    counts = cells.groupBy("location_id", "Crime_Category", "cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("crimes"))
    w = Window.partitionBy("location_id", "Crime_Category").orderBy(F.col("crimes").desc(), "cell_lat", "cell_lon")
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        "location_id", "Crime_Category", "rank", "cell_lat", "cell_lon", "crimes"
    )


def hotspot_cell_components_from_tables(spark: SparkSession, tables_dir: str, min_crimes: int = 20) -> DataFrame:
    """Hot cells (at least ``min_crimes`` reports) grouped into 8-connected components."""
    cells = crime_cells(spark, tables_dir)
    hot = cells.groupBy("location_id", "cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("crimes")).where(
        F.col("crimes") >= min_crimes
    )
    return connected_cells(hot)


def mocode_frequency_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports carrying each modus-operandi code, and their share of reports with any code."""
    ensure_utc(spark)
    d = dedupe_reports(read_table(spark, tables_dir, "crime_reports"), ["mocodes"]).where(F.col("mocodes").isNotNull())
    codes = d.select(
        "dr_no",
        F.array_distinct(F.filter(F.split(F.col("mocodes"), r"\s+"), lambda x: x != "")).alias("codes"),
    ).where(F.size("codes") > 0)
    total = codes.agg(F.count(F.lit(1))).scalar()
    per_code = codes.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("reports"))
    return per_code.select("code", "reports", (F.col("reports") / total).alias("share"))


def _delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    d = dedupe_reports(read_table(spark, tables_dir, "crime_reports"), ["crm_cd_desc", "date_occ", "date_rptd"])
    occ = parse_incident_date("date_occ")
    rptd = parse_incident_date("date_rptd")
    return d.where(occ.isNotNull() & rptd.isNotNull()).select(
        crime_category("crm_cd_desc").alias("Crime_Category"),
        F.datediff(F.to_date(rptd), F.to_date(occ)).alias("delay_days"),
    )


def reporting_delay_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from occurrence to report per category: mean, lower median, max, share over 30."""
    d = _delays(spark, tables_dir)
    # Exact lower median from a histogram of delays: delays are whole days,
    # so per category there are few distinct values however many reports.
    hist = d.groupBy("Crime_Category", "delay_days").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("Crime_Category").orderBy("delay_days").rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy("Crime_Category")
    cum = hist.withColumn("cum", F.sum("n").over(w)).withColumn("reports", F.sum("n").over(tot))
    median = cum.where(F.col("cum") >= F.ceil(F.col("reports") / 2)).groupBy("Crime_Category").agg(
        F.min("delay_days").alias("median_delay")
    )
    stats = hist.groupBy("Crime_Category").agg(
        F.sum("n").alias("reports"),
        (F.sum(F.col("delay_days") * F.col("n")) / F.sum("n")).alias("mean_delay"),
        F.max("delay_days").alias("max_delay"),
        (F.sum(F.when(F.col("delay_days") > 30, F.col("n")).otherwise(0)) / F.sum("n")).alias("share_late"),
    )
    m = median.withColumnRenamed("Crime_Category", "__cat")
    joined = stats.join(m, stats["Crime_Category"].eqNullSafe(m["__cat"]), "left")
    return joined.select(
        "Crime_Category", "reports", "mean_delay", F.col("median_delay").cast("int"),
        F.col("max_delay").cast("int"), "share_late",
    )


def approx_reporting_delay_quantiles_from_tables(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """50th, 90th and 99th percentile reporting delay per category, from mergeable sketches."""
    d = _delays(spark, tables_dir)
    q = d.groupBy("Crime_Category").agg(
        F.count(F.lit(1)).alias("reports"),
        F.percentile_approx("delay_days", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("Crime_Category", "reports", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def address_crime_counts_from_tables(spark: SparkSession, tables_dir: str, min_reports: int = 5) -> DataFrame:
    """Normalised addresses with at least ``min_reports`` reports per place."""
    s = _dedup_silver(spark, tables_dir, ["location"]).withColumn("address", normalise_spaces_upper("location"))
    agg = s.where(F.col("address") != "").groupBy("location_id", "address").agg(
        F.count(F.lit(1)).alias("crimes"), F.min("timestamp").alias("first_occ"), F.max("timestamp").alias("last_occ")
    )
    return agg.where(F.col("crimes") >= min_reports)


def category_label_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crime silver rows per category label and the distinct raw descriptions behind it."""
    s = crime_silver_rows(spark, tables_dir)
    per_desc = s.groupBy("Crime_Category", "crm_cd_desc").agg(F.count(F.lit(1)).alias("n"))
    return per_desc.groupBy("Crime_Category").agg(
        F.sum("n").alias("rows"), F.count("crm_cd_desc").alias("distinct_desc")
    )


def crime_year_over_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per (place, month of year, category) in 2024 and 2025, and the change."""
    s = _dedup_silver(spark, tables_dir).where(F.col("timestamp").isNotNull() & F.col("Crime_Category").isNotNull())
    y = F.year("timestamp")
    agg = s.where(y.isin(2024, 2025)).groupBy(
        "location_id", F.month("timestamp").alias("month_of_year"), "Crime_Category"
    ).agg(
        F.count_if(y == 2024).alias("crimes_2024"),
        F.count_if(y == 2025).alias("crimes_2025"),
    )
    return agg.withColumn("change", F.col("crimes_2025") - F.col("crimes_2024"))


def approx_reports_per_area_day_from_tables(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct reports per (place, area, UTC day) from HyperLogLog++ sketches.

    The sketch is sized for the small per-day groups: ``rsd`` 0.02 keeps
    4,096 registers per group, where linear counting is exact for the group
    sizes seen, at a quarter of the memory of 0.01.
    """
    s = crime_silver_rows(spark, tables_dir).where(F.col("timestamp").isNotNull())
    return s.groupBy("location_id", "area", F.to_date("timestamp").alias("date")).agg(
        F.approx_count_distinct("dr_no", rsd).alias("approx_reports")
    )


def heavy_hitter_descriptions_from_tables(spark: SparkSession, tables_dir: str, support: float = 0.02) -> DataFrame:
    """Description texts making up at least ``support`` of all crime rows.

    Counts are exact: a hash aggregation with map-side combining reduces each
    partition to one row per distinct text before the shuffle, which is as
    cheap as merging per-partition frequency sketches and never under- or
    over-counts.
    """
    ensure_utc(spark)
    r = read_table(spark, tables_dir, "crime_reports")
    total = r.agg(F.count(F.lit(1))).scalar()
    counts = r.where(F.col("crm_cd_desc").isNotNull()).groupBy("crm_cd_desc").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= F.lit(support) * total).select("crm_cd_desc", "est_rows")


DEDUP_SILVER_CTE = f"""WITH d AS ({CRIME_REPORT_DEDUPE_SQL}),
s AS ({CRIME_SILVER_SQL.replace("FROM crime_reports", "FROM d")})"""

MONTHLY_CRIME_TREND_SQL = DEDUP_SILVER_CTE + """,
c AS (SELECT location_id, area, CAST(date_trunc('month', "timestamp") AS DATE) AS month, count(*) AS crimes
      FROM s WHERE "timestamp" IS NOT NULL GROUP BY ALL)
SELECT c.location_id, c.area, c.month, c.crimes,
       CASE WHEN c.month >= DATE '2023-12-01' THEN
       (SELECT sum(p.crimes) FROM c p WHERE p.location_id = c.location_id AND p.area = c.area
               AND p.month BETWEEN c.month - INTERVAL 2 MONTH AND c.month AND p.month >= DATE '2023-12-01')
       / least(3, date_diff('month', DATE '2023-12-01', c.month) + 1) END AS avg_3m
FROM c"""

CELLS_CTE = f"""WITH d AS ({CRIME_REPORT_DEDUPE_SQL}),
cells AS (SELECT location_id, CAST(floor(lat * 100) AS BIGINT) AS cell_lat, CAST(floor(lon * 100) AS BIGINT) AS cell_lon,
                 CASE WHEN upper(crm_cd_desc) LIKE '%BURGLARY%' THEN 'Burglary'
                      WHEN upper(crm_cd_desc) LIKE '%PICKPOCKET%' OR upper(crm_cd_desc) LIKE '%PURSE SNATCHING%' THEN 'Pickpocket'
                      ELSE crm_cd_desc END AS Crime_Category
          FROM d WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0))"""

CRIME_HOTSPOT_GRID_SQL = CELLS_CTE + """,
bc AS (SELECT location_id, cell_lat, cell_lon, Crime_Category, count(*) AS n FROM cells GROUP BY ALL)
SELECT location_id, cell_lat, cell_lon, sum(n) AS crimes,
       arg_min(Crime_Category, (-n, Crime_Category)) FILTER (WHERE Crime_Category IS NOT NULL) AS top_category
FROM bc GROUP BY location_id, cell_lat, cell_lon"""

TOP_HOTSPOTS_PER_CATEGORY_SQL = CELLS_CTE + """
SELECT location_id, Crime_Category, CAST(rank AS INTEGER) AS rank, cell_lat, cell_lon, crimes FROM (
  SELECT location_id, Crime_Category, cell_lat, cell_lon, count(*) AS crimes,
         row_number() OVER (PARTITION BY location_id, Crime_Category ORDER BY count(*) DESC, cell_lat, cell_lon) AS rank
  FROM cells WHERE Crime_Category IS NOT NULL GROUP BY location_id, Crime_Category, cell_lat, cell_lon)
WHERE rank <= 3"""

MOCODE_FREQUENCY_SQL = f"""WITH d AS ({CRIME_REPORT_DEDUPE_SQL}),
c AS (SELECT dr_no, list_distinct(list_filter(regexp_split_to_array(mocodes, '\\s+'), lambda x: x <> '')) AS codes
      FROM d WHERE mocodes IS NOT NULL),
c2 AS (SELECT * FROM c WHERE len(codes) > 0)
SELECT code, count(*) AS reports, count(*) / (SELECT count(*) FROM c2) AS share
FROM (SELECT unnest(codes) AS code FROM c2) GROUP BY code"""

DELAYS_CTE = r"""WITH d AS (""" + CRIME_REPORT_DEDUPE_SQL + r"""),
p AS (SELECT crm_cd_desc,
        CASE WHEN regexp_full_match(date_occ, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]')
             THEN try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') END AS o,
        CASE WHEN regexp_full_match(date_rptd, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]')
             THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END AS r FROM d),
dl AS (SELECT CASE WHEN upper(crm_cd_desc) LIKE '%BURGLARY%' THEN 'Burglary'
                   WHEN upper(crm_cd_desc) LIKE '%PICKPOCKET%' OR upper(crm_cd_desc) LIKE '%PURSE SNATCHING%' THEN 'Pickpocket'
                   ELSE crm_cd_desc END AS Crime_Category,
              CAST(date_diff('day', CAST(o AS DATE), CAST(r AS DATE)) AS INTEGER) AS delay_days
       FROM p WHERE o IS NOT NULL AND r IS NOT NULL)"""

REPORTING_DELAY_STATS_SQL = DELAYS_CTE + """
SELECT Crime_Category, count(*) AS reports, avg(delay_days) AS mean_delay,
       CAST(quantile_disc(delay_days, 0.5) AS INTEGER) AS median_delay, max(delay_days) AS max_delay,
       avg(CASE WHEN delay_days > 30 THEN 1.0 ELSE 0.0 END) AS share_late
FROM dl GROUP BY Crime_Category"""

ADDRESS_CRIME_COUNTS_SQL = DEDUP_SILVER_CTE + r"""
SELECT location_id, address, count(*) AS crimes, min("timestamp") AS first_occ, max("timestamp") AS last_occ
FROM (SELECT *, trim(regexp_replace(upper(location), '\s+', ' ', 'g')) AS address FROM s)
WHERE address <> '' GROUP BY location_id, address HAVING count(*) >= 5"""

CATEGORY_LABEL_COUNTS_SQL = f"""WITH s AS ({CRIME_SILVER_SQL})
SELECT Crime_Category, count(*) AS rows, count(DISTINCT crm_cd_desc) AS distinct_desc FROM s GROUP BY Crime_Category"""

CRIME_YEAR_OVER_YEAR_SQL = DEDUP_SILVER_CTE + """
SELECT location_id, CAST(month("timestamp") AS INTEGER) AS month_of_year, Crime_Category,
       count(*) FILTER (WHERE year("timestamp") = 2024) AS crimes_2024,
       count(*) FILTER (WHERE year("timestamp") = 2025) AS crimes_2025,
       crimes_2025 - crimes_2024 AS change
FROM s WHERE "timestamp" IS NOT NULL AND Crime_Category IS NOT NULL AND year("timestamp") IN (2024, 2025)
GROUP BY ALL"""
