"""File scans: JSON, CSV, Parquet and whole-text documents.

Schemas are declared wherever they are known, which saves an inference pass
over the data and keeps types stable from run to run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.sources.tables import require_non_empty

# Options that make CSV lossless for the values our layers hold: spaces
# kept, embedded quotes, commas and line breaks quoted, timestamps to the
# microsecond.  Nulls are written as empty fields and empty strings as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


# Timestamps in JSON and CSV layers carry microseconds and an offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


_EMPTY_MARK = "\u0000"


def json_scan(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    multi_line: bool = False,
    require_rows: bool = True,
) -> DataFrame:
    """JSON records from a file or folder.

    ``multi_line=True`` reads files that each hold one JSON document, such as
    a single top-level array (one row per element); the default reads one
    record per line, which splits across tasks.  With a schema, fields not in
    it are ignored.
    """
    reader = spark.read.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path, multiLine=multi_line, mode="PERMISSIVE")
    return require_non_empty(df, path) if require_rows else df


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    options: dict | None = None,
    require_rows: bool = True,
) -> DataFrame:
    """Headed CSV from a file or folder of parts.

    With a declared schema the columns are bound by header name
    (``enforceSchema=false``), not by position.
    """
    opts = dict(CSV_OPTIONS, inferSchema="true")
    # A quoted "" parses to a marker first, so it is not taken for an
    # unquoted empty field (null), and is turned back into "" below.
    opts["emptyValue"] = _EMPTY_MARK
    opts.update(options or {})
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    df = reader.csv(path)
    strings = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    df = df.select(
        *[
            F.when(F.col(f"`{c}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c)
            if c in strings else F.col(f"`{c}`")
            for c in df.columns
        ]
    )
    return require_non_empty(df, path) if require_rows else df


def parquet_scan(spark: SparkSession, path: str, *, require_rows: bool = False) -> DataFrame:
    df = spark.read.parquet(path)
    return require_non_empty(df, path) if require_rows else df


def whole_text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``path`` and the file's whole text as UTF-8, unparsed.

    Read with the binary-file source, so every file gives exactly one row,
    an empty file an empty string, and bytes are decoded without any line
    handling.  Each file is read inside a task; nothing passes through the
    driver.
    """
    text = spark.read.format("binaryFile").load(path).select(
        F.col("path"), F.decode(F.col("content"), "UTF-8").alias("content")
    )
    # File scans skip zero-length files; they are added back from the file
    # listing, keeping only the (usually few) empty paths while iterating.
    empty = _empty_files(spark, path)
    if not empty:
        return text
    return text.unionByName(spark.createDataFrame([(p, "") for p in empty], "path string, content string"))


def _empty_files(spark: SparkSession, path: str) -> list[str]:
    jvm = spark._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(path)
    fs = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for status in fs.globStatus(pattern) or []:
        if status.isDirectory():
            files = fs.listFiles(status.getPath(), True)
            while files.hasNext():
                f = files.next()
                if f.getLen() == 0 and not f.getPath().getName().startswith((".", "_")):
                    found.append(f.getPath().toString())
        elif status.getLen() == 0:
            found.append(status.getPath().toString())
    return found


def reply_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stored reply documents named ``<request_id>.json``: request_id and unparsed content."""
    docs = whole_text_scan(spark, f"{folder.rstrip('/')}/*.json")
    return docs.select(
        F.regexp_extract("path", r"([0-9]+)\.json$", 1).cast("bigint").alias("request_id"), "content"
    )
