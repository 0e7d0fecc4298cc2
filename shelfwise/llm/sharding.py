"""Contiguous shards of nearly equal byte size, from global prefix sums.

The rows are range-partitioned by id, each partition's bytes and rows are
summed, and the sums before a partition plus those within it place every row
on one global scale of bytes. The scale is cut at equal targets. Only the sums
per partition, and at most one row per shard, are ever brought together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.stored import store

SHARDS = 40
#: Bytes that a row takes besides its text.
ROW_BYTES = 16


def text_bytes(row_bytes: int = ROW_BYTES) -> Column:
    """UTF-8 bytes of the text (none if null), plus those of the row itself."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + row_bytes


def plan_shards(documents: DataFrame, shards: int = SHARDS, row_bytes: int = ROW_BYTES) -> DataFrame:
    """Place every row of ``documents`` (doc_id, text) in one of ``shards`` shards, 0 first.

    Returns one row per row: doc_id, ``size`` in bytes, ``text_crc32`` (null
    texts count as empty), ``shard`` and ``slot``, the row's place in its shard
    from 0 without gaps. Shards follow the order of doc_id (null first, then
    by ``text_crc32``), and their sizes differ by about one row at most. With
    fewer rows than shards some stay empty.
    """
    rows = documents.select(
        "doc_id", text_bytes(row_bytes).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    )
    order = ("doc_id", "text_crc32")
    rows = store(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "sized_rows")

    parts = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = parts.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("total"),
    )
    within = Window.partitionBy("part").orderBy(*order)
    placed = rows.withColumns(
        {"bytes_to": F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)), "row": F.row_number().over(within)}
    ).join(F.broadcast(parts), "part")  # one row per partition
    middle = F.col("bytes_before") + F.col("bytes_to") - F.col("size") / 2
    placed = placed.withColumns(
        {
            "shard": F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int"),
            "row": F.col("rows_before") + F.col("row"),
        }
    )
    placed = store(placed.select(*order, "size", "shard", "row"), "placed_rows")
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    placed = placed.join(F.broadcast(firsts), "shard")  # one row per shard
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot"))


def shard_documents(documents: DataFrame, shards: int = SHARDS, row_bytes: int = ROW_BYTES) -> DataFrame:
    """``documents`` with their ``shard``, found from the first id of each shard, so no text is moved.

    Rows with equal doc_id and text share a shard. A column named ``shard`` is replaced.
    """
    order = F.struct(F.col("doc_id"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    plan = plan_shards(documents, shards, row_bytes)
    firsts = plan.groupBy("shard").agg(F.min(F.struct("doc_id", "text_crc32")).alias("first")).orderBy("shard").collect()
    kinds = documents.schema["doc_id"].dataType

    def starts_by(row) -> Column:
        first = F.struct(F.lit(row["first"]["doc_id"]).cast(kinds).alias("doc_id"), F.lit(row["first"]["text_crc32"]).alias("text_crc32"))
        return order >= first

    shard = reduce(lambda found, row: F.when(starts_by(row), row["shard"]).otherwise(found), firsts, F.lit(0))
    return documents.withColumn("shard", shard.cast("int"))
