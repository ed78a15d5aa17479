"""Null-safe arithmetic, rounding and clipping as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c, places: int) -> Column:
    """Round half away from zero on the value's shortest decimal form (Spark ``round``)."""
    return F.round(col_(c), places)


def div(a, b) -> Column:
    """a / b, null when b is null or 0 (never raises under ANSI mode)."""
    return F.try_divide(col_(a), col_(b))


def nan_to_null(c) -> Column:
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clip(c, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; null stays null (``least``/``greatest`` alone would skip nulls)."""
    c = col_(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(c, F.lit(float(lo))), F.lit(float(hi))))


def polarity_label(c, threshold: float = 0.05, up: str = "bullish", down: str = "bearish",
                   flat: str = "neutral") -> Column:
    """Three-level label of a score: above +threshold, below -threshold, else flat."""
    c = col_(c)
    return (F.when(c > threshold, F.lit(up))
            .when(c < -threshold, F.lit(down))
            .when(c.isNotNull(), F.lit(flat)))


def mean_of_present(cols: list) -> Column:
    """Mean of the non-null values among ``cols``; null when all are null."""
    vals = F.array(*[col_(c).cast("double") for c in cols])
    present = F.filter(vals, lambda x: x.isNotNull())
    total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(present) > 0, total / F.size(present))
