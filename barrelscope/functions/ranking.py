"""Distributed global ranking.

A window without a partition key moves every row to one task. Instead, rows are
range-partitioned on the sort key and stored with their partition's number, then numbered
within each partition and shifted by the row counts of the partitions before them (one small
row per partition, broadcast). Storing them first matters: a range partitioning samples its
input, so two runs of it may cut at different places and would give numbers twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelscope.functions.storage import run_dir, write_and_reload


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based dense position ``name`` over all rows ordered by ``order``."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    parts = write_and_reload(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()),
                             run_dir(df.sparkSession, "ranking"))
    local = parts.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    return out.withColumn(name, (F.col("_local") + F.col("_offset")).cast("long")) \
        .drop("_pid", "_local", "_offset")


def grouped_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, ``value``): the exact median of each group, the midpoint of two middles, for groups of any size.

    Counts by whole numbers find where the middle lies; only the values there are put in order.
    """
    cells = df.where(F.col(value).isNotNull()).groupBy(*keys, F.floor(value).alias("_cell")).agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*keys)
    cells = cells.withColumns({"_all": F.sum("_n").over(group), "_before": F.sum("_n").over(group.orderBy("_cell")) - F.col("_n")})
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = cells.where((F.col("_before") < high) & (F.col("_before") + F.col("_n") >= low)).withColumns({"_low": low, "_high": high})
    place = F.row_number().over(Window.partitionBy(*keys, "_cell").orderBy(value)) + F.col("_before")
    found = df.withColumn("_cell", F.floor(value)).join(middle, [*keys, "_cell"]).withColumn("_place", place)
    return found.where("_place in (_low, _high)").groupBy(*keys).agg(F.avg(value).alias(value))
