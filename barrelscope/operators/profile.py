"""Validation of the feature table: missing values, constant columns, correlation with the target,
and the model input matrix.

Each statistic is one grouped aggregate per symbol over all columns at once, then unpivoted,
so the table is scanned once regardless of how many columns it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barrelscope.functions.columns import div
from barrelscope.functions.windows import dealt

KEYS = ("symbol", "date")
TARGET = "target_return_1d"
NON_FEATURES = (TARGET, "open", "high", "low", "volume")


def value_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in KEYS]


def _is_missing(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def _unpivot(df: DataFrame, cols: list[str], names: list[str]) -> DataFrame:
    """Long form of per-column struct fields: one row per (symbol, column)."""
    items = F.array(*[F.struct(F.lit(c).alias("column"), *[F.col(f"{c}__{n}").alias(n) for n in names])
                      for c in cols])
    return df.select("symbol", F.inline(items))


def null_profile(features: DataFrame) -> DataFrame:
    """Per (symbol, column): rows and missing values, plus a '*' row with the total."""
    cols = value_columns(features)
    agg = features.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(_is_missing(features, c)).alias(f"{c}__nulls") for c in cols])
    long = _unpivot(agg.select("symbol", "rows", *[f"{c}__nulls" for c in cols]), cols, ["nulls"])
    long = long.join(agg.select("symbol", "rows"), "symbol")
    total = agg.select("symbol", F.lit("*").alias("column"), "rows",
                       sum((F.col(f"{c}__nulls") for c in cols), F.lit(0)).alias("nulls"))
    return long.select("symbol", "column", "rows", "nulls").unionByName(total)


def constant_columns(features: DataFrame) -> DataFrame:
    """Per symbol, columns with exactly one distinct non-null value, and that value."""
    cols = value_columns(features)
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.min(v).alias(f"{c}__lo"), F.max(v).alias(f"{c}__hi")]
    agg = features.groupBy("symbol").agg(*aggs)
    long = _unpivot(agg, cols, ["lo", "hi"])
    return long.filter(F.col("lo").isNotNull() & (F.col("lo") == F.col("hi"))) \
        .select("symbol", "column", F.col("lo").alias("value"))


def target_correlation(features: DataFrame, target: str = TARGET, weak: float = 0.05) -> DataFrame:
    """|Pearson correlation| of every numeric column with the target, ranked per symbol."""
    cols = value_columns(features)
    y = F.col(target)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xx, yy = F.when(both, x), F.when(both, y)
        aggs += [F.count_if(both).alias(f"{c}__n"), F.covar_samp(xx, yy).alias(f"{c}__cov"),
                 F.var_samp(xx).alias(f"{c}__vx"), F.var_samp(yy).alias(f"{c}__vy")]
    agg = features.groupBy("symbol").agg(*aggs)
    long = _unpivot(agg, cols, ["n", "cov", "vx", "vy"])
    defined = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    corr = F.abs(div(F.col("cov"), F.sqrt(F.col("vx") * F.col("vy"))))
    # A column's correlation with itself is exactly 1; do not let rounding say otherwise.
    corr = F.when(F.col("column") == target, F.lit(1.0)).otherwise(F.least(corr, F.lit(1.0)))
    out = long.select("symbol", "column", F.when(defined, corr).alias("abs_corr"))
    w = Window.partitionBy("symbol").orderBy(F.col("abs_corr").desc_nulls_last(), F.col("column"))
    return out.select("symbol", "column", "abs_corr", F.row_number().over(w).alias("rank"),
                      (F.col("abs_corr") < weak).alias("weak"))


def feature_names(features: DataFrame) -> list[str]:
    """Model feature columns in table order: numeric columns except target and own OHLV."""
    return [c for c in value_columns(features)
            if c not in NON_FEATURES and isinstance(features.schema[c].dataType, T.NumericType)]


def training_matrix(features: DataFrame, min_rows: int = 100, holdout: int = 20) -> DataFrame:
    """Feature arrays per (symbol, date), the target, and the last ``holdout`` rows flagged."""
    names = feature_names(features)
    w_desc = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    w_all = Window.partitionBy("symbol")
    df = features.select("symbol", "date", F.array(*[F.col(c).cast("double") for c in names]).alias("features"),
                         F.col(TARGET).alias("target"))
    df = dealt(df, "symbol").withColumns({"_n": F.count(F.lit(1)).over(w_all), "_back": F.row_number().over(w_desc)})
    return df.filter(F.col("_n") >= min_rows).select(
        "symbol", "date", "features", "target", (F.col("_back") <= holdout).alias("holdout"))
