"""Contiguous shards of equal bytes, from global prefix sums.

Documents are ordered by id over range partitions. Each partition's totals, one small row
each, give the bytes and rows before it; a running sum within the partition does the rest. The
order is cut wherever the prefix sum passes the next of equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelscope.llm.tables import store

# Bytes that a stored document takes besides its text.
OVERHEAD = 16


def balanced(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) per row of ``docs``.

    Shards are ranges of the ids in ascending order, those without an id first. A document
    belongs to the shard in whose range the middle of its bytes falls, so a shard misses its
    target by less than one document. ``slot`` counts from 0 within a shard. A null text has
    no bytes of its own. A document larger than a shard's target may leave shards empty.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + OVERHEAD
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    narrow = store(docs.select(F.col("doc_id").cast("long"), size.alias("size"), crc.alias("text_crc32")), "shards")
    order = ["doc_id", "text_crc32", "size"]
    # Stored with its partition number, so totals and running sums are of the same partitions.
    parts = store(narrow.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "shards")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))  # one row per partition
    starts = totals.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    total = totals.agg(F.sum("bytes")).first()[0] or 1
    running = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = parts.withColumns({"end": F.sum("size").over(running), "nth": F.count("*").over(running)}).join(F.broadcast(starts), "part")
    middle = 2 * (F.col("bytes_before") + F.col("end")) - F.col("size")
    cut = placed.select(*order, F.floor(middle.cast("decimal(30,0)") * shards / (2 * total)).cast("int").alias("shard"),
                        (F.col("rows_before") + F.col("nth") - 1).alias("row"))
    cut = store(cut, "shards")
    firsts = cut.groupBy("shard").agg(F.min("row").alias("first"))  # one row per shard
    return cut.join(F.broadcast(firsts), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))
