"""The wide date-first CSV layout of price fields: one column per instrument and field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELDS = [("open", "Open"), ("high", "High"), ("low", "Low"), ("close", "Close"), ("volume", "Volume")]


def write_wide_csv(bars: DataFrame, path: str, symbols: list[str]) -> None:
    """Write bars as one CSV table: Date, then {symbol}_{Field} columns in symbol order."""
    wide = bars.groupBy("date").pivot("symbol", symbols).agg(*[F.first(c).alias(n) for c, n in FIELDS])
    cols = [F.col(f"{s}_{n}") for s in symbols for _, n in FIELDS]
    wide.select(F.col("date").alias("Date"), *cols).write.mode("overwrite") \
        .option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide CSV back into long bars with an explicit schema from its header."""
    header = spark.read.text(path).limit(1).collect()[0][0]
    names = [h.strip() for h in header.split(",")]
    schema = T.StructType([T.StructField(names[0], T.DateType())] +
                          [T.StructField(n, T.DoubleType()) for n in names[1:]])
    wide = spark.read.schema(schema).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)
    symbols = []
    for n in names[1:]:
        s = n.rsplit("_", 1)[0]
        if s not in symbols:
            symbols.append(s)
    items = F.array(*[F.struct(F.lit(s).alias("symbol"), *[F.col(f"`{s}_{n}`").alias(c) for c, n in FIELDS])
                      for s in symbols])
    long = wide.select(F.col(names[0]).alias("date"), F.inline(items))
    present = F.lit(False)
    for c, _ in FIELDS:
        present = present | F.col(c).isNotNull()
    return long.filter(present).select("symbol", "date", *[c for c, _ in FIELDS])
