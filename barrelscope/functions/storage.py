"""Where jobs write intermediate and result tables.

Jobs write under the shared folder named by ``spark.checkpoint.dir`` (or the SparkContext's
checkpoint directory), which on a cluster is a distributed file system every executor
reaches. Each run writes into a fresh sub-folder, so concurrent runs never collide.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, read from the session.

    Without a checkpoint folder it is the warehouse, which every executor reaches too.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() \
        or spark.conf.get("spark.sql.warehouse.dir")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is configured."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        path = fallback
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "barrelscope", job, uuid.uuid4().hex)


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a table at ``path`` and return the stored table, cutting lineage."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path) if not partition_by \
        else df.sparkSession.read.format(fmt).load(path).select(*df.columns)


def part_folders(spark: SparkSession, table: str) -> dict[int, str]:
    """The folders of the parts of ``table`` that were written to their end, by number."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/part-*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    folders = sorted((str(f.getPath().getParent()) for f in found), reverse=True)
    return {int(f.rsplit("/part-", 1)[1].split("-")[0]): f for f in folders}


def append_part(rows: DataFrame, table: str, number: int) -> DataFrame:
    """Add ``rows`` to ``table`` as its part ``number`` and return that part as stored.

    A part that is there already stays as it is, so a step that is repeated after a failure adds
    nothing twice. What a failed step leaves behind is never read.
    """
    spark = rows.sparkSession
    stored = part_folders(spark, table).get(number)
    return spark.read.schema(rows.schema).parquet(stored) if stored else \
        write_and_reload(rows, f"{table}/part-{number:012d}-{uuid.uuid4().hex}")


def read_parts(spark: SparkSession, table: str, schema: str | StructType, below: int | None = None) -> DataFrame:
    """All parts of ``table``, or those numbered ``below`` a limit; without any, an empty table."""
    folders = [f for n, f in part_folders(spark, table).items() if below is None or n < below]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _manifest(spark: SparkSession, table: str, at: int | None) -> dict[int, str]:
    """The folder that holds each year of ``table`` in its latest version, or in that of number ``at`` or before."""
    versions = {n: f for n, f in part_folders(spark, f"{table}/manifest").items() if at is None or n <= at}
    rows = spark.read.schema("year int, folder string").parquet(versions[max(versions)]).collect() if versions else []  # a row per year
    return {r.year: f"{table}/{r.folder}" for r in rows}


def read_years(spark: SparkSession, table: str, schema: str | StructType, years: list[int] | None = None, at: int | None = None) -> DataFrame:
    """The rows of a table kept by ``merge_years``, all or those of some ``years``; without any, an empty table."""
    folders = [f for y, f in _manifest(spark, table, at).items() if years is None or y in years]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_years(table: str, incoming: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], date: str, at: int | None = None) -> int:
    """Merge ``incoming`` into the table kept at ``table``, which is divided by the year of column ``date``.

    Only years in which ``incoming`` has rows that are not stored yet are written anew, each to a new
    folder; a manifest, written last, says where every year is. So readers of older versions
    and runs that fail halfway do no harm. The merge starts from version ``at``, by default the
    latest. Returns the number of the resulting version, to be read with ``read_years``.
    """
    spark, schema, year = incoming.sparkSession, incoming.schema, F.year(date)
    latest = max(part_folders(spark, f"{table}/manifest"), default=0)
    at = latest if at is None else at
    fresh = incoming.subtract(read_years(spark, table, schema, at=at))
    years = [r[0] for r in fresh.select(year).distinct().collect()]
    if not years:
        return at
    merged = merge(read_years(spark, table, schema, years, at), incoming.where(year.isin(years)))
    data = f"data-{uuid.uuid4().hex}"
    merged.withColumn("_year", year).write.partitionBy("_year").parquet(f"{table}/{data}")
    places = {y: f.removeprefix(f"{table}/") for y, f in _manifest(spark, table, at).items()} | {y: f"{data}/_year={y}" for y in years}
    append_part(spark.createDataFrame(list(places.items()), "year int, folder string").coalesce(1), f"{table}/manifest", latest + 1)
    return latest + 1
