"""Per-series window specifications and guarded rolling aggregates.

A series is one key's rows in order; an n-row window is the current row and the n-1 rows
before it in that order. Gaps in dates do not matter: positions do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barrelscope.functions.columns import col_


def series(key: str | list = "symbol", order: str = "date") -> WindowSpec:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(order)


def trailing(spec: WindowSpec, n: int) -> WindowSpec:
    return spec.rowsBetween(1 - n, Window.currentRow)


def rolling(agg, c, spec: WindowSpec, n: int, min_count: int | None = None) -> Column:
    """``agg(c)`` over the trailing n rows, null unless at least ``min_count`` values exist.

    ``min_count`` defaults to n (a full window of non-null values).
    """
    frame = trailing(spec, n)
    need = n if min_count is None else min_count
    c = col_(c)
    return F.when(F.count(c).over(frame) >= need, agg(c).over(frame))


def rolling_rows(agg, c, spec: WindowSpec, n: int, min_rows: int) -> Column:
    """``agg(c)`` over the trailing n rows, null while fewer than ``min_rows`` rows exist."""
    frame = trailing(spec, n)
    return F.when(F.count(F.lit(1)).over(frame) >= min_rows, agg(col_(c)).over(frame))


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of each key in one task, for steps that take long for few bytes.

    Spark merges the tasks of its own shuffles by size until there are about as many as cores. With one
    more than that, most cores would wait for the last; here all ``spark.sql.shuffle.partitions`` tasks stay.
    Windows by the same keys come after this, as Spark leaves out a second shuffle by them.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
