"""Contiguous shards of equal size from global prefix sums.

Rows are laid out in one global order, cells of equal texts side by side.
Per-range totals of bytes and rows give every range its start, running sums
within the range give every cell its start, and a row's place in its cell
gives its own.  Shards are cut at equal targets of the byte total.

A cell holds the rows of one text whose ids hash alike, so a text that a third
of all rows share is spread over many cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourwise.session import staged, table_path

ROW_BYTES = 16
RANGES = 4096
SPREAD = 1024


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign each row to one of ``shards`` contiguous shards of nearly equal bytes.

    A row's size is its text's UTF-8 bytes (none for null) plus ``ROW_BYTES``.
    Returns id, size, text_crc32, shard and slot, the row's place in its shard
    counted from 0.  Shard sizes differ by about one row at most.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("same"),
    ).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(SPREAD)))
    rows = staged(rows, "sizes")
    cell = ["range", "same", "part"]
    # A range holds cells, not rows: of a frequent text there are at most SPREAD.
    ranged = rows.withColumn("range", F.floor(F.shiftrightunsigned("same", 1) / F.lit(2.0**63 / RANGES)))
    cells = ranged.groupBy(*cell).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    sums = lambda w: [F.coalesce(F.sum(c).over(before(w)), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows")]
    ranges = cells.groupBy("range").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    range_starts = ranges.select("range", *sums(Window.orderBy("range")))  # at most RANGES rows
    cell_starts = cells.select(*cell, *sums(Window.partitionBy("range").orderBy("same", "part")))
    starts = cell_starts.join(F.broadcast(range_starts.toDF("range", "range_bytes", "range_rows")), "range").select(
        *cell, (F.col("bytes_before") + F.col("range_bytes")).alias("from_byte"),
        (F.col("rows_before") + F.col("range_rows")).alias("from_row"),
    )
    total = rows.agg(F.sum("size")).first()[0] or 1
    own = Window.partitionBy(*cell).orderBy("id")
    placed = ranged.withColumn("own", F.row_number().over(own) - 1).withColumn(
        "own_bytes", F.sum("size").over(own.rowsBetween(Window.unboundedPreceding, -1))
    ).join(starts, cell)
    middle = F.col("from_byte") + F.coalesce("own_bytes", F.lit(0)) + F.col("size") / 2
    placed = staged(placed.select(
        "id", "size", "text_crc32", (F.col("from_row") + F.col("own")).alias("row"),
        F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
    ), "placed-rows")
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))  # one row per shard
    return placed.join(F.broadcast(firsts), "shard").select(
        "id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """All documents in shards of nearly equal bytes."""
    placed = shard_by_bytes(spark.read.parquet(table_path(tables_dir, "documents")), shards)
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
