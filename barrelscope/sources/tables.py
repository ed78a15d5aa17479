"""Explicit schemas of the delivered tables and a reader for a folder of Parquet tables.

Every job reads through :func:`read_table`, so no schema is inferred and column pruning
and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "instruments": T.StructType([
        T.StructField("symbol", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("companion", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("listed_on", T.DateType()),
    ]),
    "price_bars": T.StructType([
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "quote_ticks": T.StructType([
        T.StructField("quote_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "news_items": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("headline", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("description", T.StringType()),
    ]),
    "fetched_payloads": T.StructType([
        T.StructField("payload_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "macro_series": T.StructType([
        T.StructField("series_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("units", T.StringType()),
    ]),
    "macro_observations": T.StructType([
        T.StructField("series_id", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("value", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
