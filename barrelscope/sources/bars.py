"""Ingest of delivered daily bars into the clean bar table, and its quality report.

Delivered bars carry repeated rows, restatements (later loads of the same ticker and date),
NaN and null prices and tickers no instrument knows. The clean table has one row per
(symbol, date): the latest load, NaN turned into null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelscope.functions.columns import nan_to_null

PRICE_FIELDS = ["open", "high", "low", "close", "volume"]
BAR_COLUMNS = ["symbol", "date", *PRICE_FIELDS, "loaded_at", "bad"]


def resolve_bars(bars: DataFrame, instruments: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (symbol, date) from delivered bars, or for each value of the columns ``by`` too.

    Tickers map to symbols by exact match; unknown tickers drop out. Among a key's rows the
    greatest ``loaded_at`` wins, then the greatest close (nulls last), then the greatest open.
    The rows are hash-partitioned by symbol once, here: the (symbol, date) choice is a
    grouped max over a struct within those partitions, and every per-symbol window that
    reads the result runs on the same layout with no further shuffle. One symbol holds at
    most one row per calendar day (times its restatements), which bounds any partition.
    """
    inst = instruments.select("symbol", "ticker")
    cleaned = bars.select("ticker", "date", "loaded_at", *by,
                          *[nan_to_null(c).alias(c) for c in PRICE_FIELDS])
    joined = cleaned.join(inst, "ticker").repartition("symbol")
    best = (joined.groupBy("symbol", "date", *by)
            .agg(F.max(F.struct("loaded_at", "close", "open", "high", "low", "volume")).alias("b")))
    out = best.select("symbol", "date", *[F.col("b." + c).alias(c) for c in PRICE_FIELDS],
                      F.col("b.loaded_at").alias("loaded_at"), *by)
    bad = (F.coalesce(F.col("close") <= 0, F.lit(True))
           | F.coalesce(F.col("high") < F.col("low"), F.lit(False))
           | F.coalesce(F.col("volume") < 0, F.lit(False)))
    return out.withColumn("bad", bad)


def clean_bars(resolved: DataFrame) -> DataFrame:
    """Rows with a close: the series every price job reads."""
    return resolved.filter(F.col("close").isNotNull())


def unknown_ticker_rows(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Delivered rows whose ticker matches no instrument, counted per ticker."""
    return (bars.join(instruments.select("ticker"), "ticker", "left_anti")
            .groupBy("ticker").count())


def upsert_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge newly resolved bars into the stored table on (symbol, date); latest load wins.

    Applying the same input twice leaves the table unchanged.
    """
    both = stored.select(*BAR_COLUMNS).unionByName(incoming.select(*BAR_COLUMNS))
    best = both.groupBy("symbol", "date").agg(
        F.max(F.struct("loaded_at", "close", "open", "high", "low", "volume", "bad")).alias("b"))
    return best.select("symbol", "date", *[F.col("b." + c).alias(c) for c in PRICE_FIELDS],
                       F.col("b.loaded_at").alias("loaded_at"), F.col("b.bad").alias("bad"))


def bar_quality(bars: DataFrame, instruments: DataFrame, gap_days: int = 7) -> DataFrame:
    """Per delivered ticker, counts of the defects ingest must handle."""
    fields = ["date", *PRICE_FIELDS, "loaded_at"]
    # NaN equals NaN for repeat detection: compare the values' text-free canonical form.
    canon = bars.select("ticker", *[
        (F.when(F.isnan(c), F.lit("NaN")).otherwise(F.col(c).cast("string")) if c in PRICE_FIELDS
         else F.col(c)).alias(c) for c in fields])
    distinct_rows = canon.groupBy("ticker", *fields).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct_rows.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("versions"))
    restated = per_key.groupBy("ticker").agg(
        F.count_if(F.col("versions") >= 2).alias("restated"),
        F.count(F.lit(1)).alias("distinct_dates"))
    w = Window.partitionBy("ticker").orderBy("date")
    gaps = (per_key.select("ticker", "date")
            .withColumn("prev", F.lag("date").over(w))
            .groupBy("ticker")
            .agg(F.count_if(F.datediff("date", "prev") > gap_days).alias("long_gaps")))
    base = bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("close").isNull() | F.isnan("close")).alias("null_close"),
        F.count_if((F.col("close") <= 0) | (F.col("high") < F.col("low")) | (F.col("volume") < 0))
        .alias("bad"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    n_distinct = distinct_rows.groupBy("ticker").agg(F.count(F.lit(1)).alias("distinct_rows"))
    known = instruments.select("ticker").distinct().withColumn("known", F.lit(True))
    return (base.join(n_distinct, "ticker").join(restated, "ticker").join(gaps, "ticker")
            .join(known, "ticker", "left")
            .select("ticker", "rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
                    "restated", "null_close", "bad",
                    F.coalesce("known", F.lit(False)).alias("known"),
                    "first_date", "last_date", "long_gaps"))
