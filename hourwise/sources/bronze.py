"""Bronze tables from the files they arrive in: JSON weather and headed CSV crime reports.

Both readers return the columns and types of the Parquet bronze tables, so
every job takes their result as it takes those tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.operators.tables import drop_if_present, rename_if_present
from hourwise.schemas import CRIME_REPORTS_DDL, WEATHER_OBS_DDL
from hourwise.sources.files import csv_scan, json_scan

# Column headings of the published crime reports whose bronze name is not just lower case with underscores.
CRIME_HEADINGS = {"Part 1-2": "part_1_2"}
# Row numbers that some tools write as a first column without a heading.
_ROW_NUMBERS = ["_c0"]


def weather_from_json(
    spark: SparkSession, path: str, location_id: int | None = None, multi_line: bool = False
) -> DataFrame:
    """Weather observations from JSON records, one per line or (``multi_line``) one array per file.

    ``location_id`` is the place of records that name none.
    """
    obs = json_scan(spark, path, WEATHER_OBS_DDL, multi_line=multi_line)
    return obs.withColumn("location_id", F.coalesce("location_id", F.lit(location_id).cast("bigint")))


def crimes_from_csv(
    spark: SparkSession, path: str, location_id: int | None = None, headings: dict[str, str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Crime reports from headed CSV.

    Headings such as ``DATE OCC`` become ``date_occ``; ``headings`` names the
    bronze column of those that differ otherwise.  Whole numbers may be
    written with decimals (``130.0``); values that do not fit their column are
    null, and so are columns the file lacks.  Further columns follow as text,
    named the same way.
    Files split across tasks unless ``multi_line`` allows line breaks in values.
    """
    raw = csv_scan(spark, path, options={"inferSchema": "false", "multiLine": str(multi_line).lower()})
    raw = drop_if_present(raw, _ROW_NUMBERS)
    named = {c: c.lower().replace(" ", "_") for c in raw.columns} | CRIME_HEADINGS | (headings or {})
    for heading, name in named.items():
        raw = rename_if_present(raw, heading, name)
    fields = T.StructType.fromDDL(CRIME_REPORTS_DDL).fields

    def value(field: T.StructField) -> Column:
        if field.name not in raw.columns:
            return F.lit(None).cast(field.dataType)
        text = F.col(field.name)
        return (text.try_cast("double") if isinstance(field.dataType, T.IntegralType) else text).try_cast(field.dataType)

    known = {f.name for f in fields}
    reports = raw.select(*[value(f).alias(f.name) for f in fields], *[f"`{c}`" for c in raw.columns if c not in known])
    return reports.withColumn("location_id", F.coalesce("location_id", F.lit(location_id).cast("bigint")))
