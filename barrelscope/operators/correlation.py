"""Correlations of all pairs of series, as blocked matrix products.

Joining the returns with themselves on the date would make one row per pair and day. Instead the
symbols are dealt into blocks, and each pair of blocks gets the year's returns of its symbols as
two matrices, whose products hold all sums that the correlations need. A task thus sees at most
two blocks of symbols and one year, however many series there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelscope.session import ship_library

BLOCK_SYMBOLS = 128
SCHEMA = "symbol string, other string, year int, days long, correlation double"


def _moments(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(matched days, correlation) of every column of ``a`` with every column of ``b``; NaN marks missing days."""
    has_a, has_b = ~np.isnan(a), ~np.isnan(b)
    # Shifting a series changes no correlation, and centred values lose nothing to cancellation.
    x, y = (np.where(has, m - np.nansum(m, 0) / np.maximum(has.sum(0), 1), 0.0) for m, has in ((a, has_a), (b, has_b)))
    ma, mb = has_a.astype(float), has_b.astype(float)
    days = ma.T @ mb
    n, sum_x, sum_y = np.maximum(days, 1), x.T @ mb, ma.T @ y
    square_x, square_y = (x * x).T @ mb, ma.T @ (y * y)
    var_x, var_y = square_x - sum_x**2 / n, square_y - sum_y**2 / n
    with np.errstate(invalid="ignore", divide="ignore"):
        found = (x.T @ y - sum_x * sum_y / n) / np.sqrt(var_x * var_y)
    # Where hardly any variance is left it may be rounding alone: these few pairs are computed on their own.
    for i, j in np.argwhere((days > 0) & ((var_x <= 1e-8 * square_x) | (var_y <= 1e-8 * square_y) | (days < 3))):
        both = has_a[:, i] & has_b[:, j]
        p, q = a[both, i], b[both, j]
        found[i, j] = np.corrcoef(p, q)[0, 1] if len(p) > 1 and np.ptp(p) > 0 and np.ptp(q) > 0 else np.nan
    return days, found


def _pairs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    year, low, high = key
    wide = rows.pivot(index="date", columns="symbol", values="return_1d")
    block = rows.drop_duplicates("symbol").set_index("symbol")["block"]
    first, second = (wide.loc[:, [s for s in wide if block[s] == b]] for b in (low, high))
    days, found = _moments(first.to_numpy(float), second.to_numpy(float))
    i, j = np.nonzero(days)
    left, right = first.columns.to_numpy(object)[i], second.columns.to_numpy(object)[j]
    out = pd.DataFrame({"symbol": np.minimum(left, right), "other": np.maximum(left, right), "year": year,
                        "days": days[i, j].astype("int64"), "correlation": found[i, j]})
    return out[left < right] if low == high else out


def yearly_correlations(returns: DataFrame, block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """(symbol, other, year, days, correlation) for each pair of symbols and year with a common day.

    ``returns``: symbol, date, return_1d; one row per symbol and date. Only days on which both have
    a return count. The correlation is null on fewer than two days, or if either side never changes.
    """
    ship_library(returns.sparkSession)
    known = returns.where(F.col("return_1d").isNotNull() & ~F.isnan("return_1d"))
    blocks = -(-known.select("symbol").distinct().count() // block_symbols) or 1
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    meets = F.sequence(F.lit(0), F.lit(blocks - 1))
    sent = known.select("symbol", "date", "return_1d", F.year("date").alias("year"), own.alias("block")).select("*", F.explode(meets).alias("_with"))
    grouped = sent.withColumns({"low": F.least("block", "_with"), "high": F.greatest("block", "_with")}).drop("_with").groupBy("year", "low", "high")
    return grouped.applyInPandas(_pairs, SCHEMA).withColumn("correlation", F.nanvl("correlation", F.lit(None).cast("double")))
