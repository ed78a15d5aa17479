"""Reading, storing and keying the document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelscope.functions.storage import run_dir, write_and_reload

# Stands for a missing doc_id wherever ids are compared: a null id comes before every other.
NO_ID = -(1 << 63)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that no later step repeats its
    work or depends on one executor."""
    return write_and_reload(df, run_dir(df.sparkSession, job))


def doc_key() -> list[Column]:
    """Two never-null columns that tell documents apart, also where ids are missing or repeat:
    the id and a hash of the text. Rows equal in both are copies of one row."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_id"), F.xxhash64("text").alias("_text")]


def keep_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_key`` is in ``keys`` (``_id``, ``_text``), each key once.

    The row travels as one struct, so its own columns may have any names.
    """
    rows = docs.select(*doc_key(), F.struct("*").alias("_row"))
    return rows.join(keys, ["_id", "_text"], "left_semi").dropDuplicates(["_id", "_text"]).select("_row.*")
