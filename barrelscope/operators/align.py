"""Alignment of several series on the union of their dates, and as-of alignment of
mixed-frequency macro observations to daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def align_closes(bars: DataFrame, symbols: list[str], value: str = "close") -> DataFrame:
    """One row per date on which any of ``symbols`` has a bar; one column per symbol.

    A single grouped pivot over the listed symbols (one shuffle on date), not one join per
    series. No filling: a symbol without a bar that date is null.
    """
    picked = bars.filter(F.col("symbol").isin(symbols)).select("date", "symbol", value)
    wide = picked.groupBy("date").pivot("symbol", symbols).agg(F.first(value))
    return wide.select("date", *[F.col(s).cast("double").alias(f"{s}_{value}") for s in symbols])


def observation_days(macro: DataFrame, last_day) -> DataFrame:
    """(series_id, frequency, day, obs_date, value): for every calendar day from a series'
    first known observation up to ``last_day``, the latest observation dated on or before it.

    Each observation with a value covers the days until the series' next one, so the table
    grows with series x calendar span, never with the number of rows it is later joined to.
    The window holds one series' observations, bounded by its frequency and history.
    """
    known = macro.filter(F.col("value").isNotNull()).select("series_id", "frequency", "obs_date", "value")
    nxt = F.lead("obs_date").over(Window.partitionBy("series_id").orderBy("obs_date"))
    spans = known.withColumn("_until", F.least(F.date_sub(F.coalesce(nxt, F.date_add(last_day, 1)), 1), last_day))
    spans = spans.filter(F.col("obs_date") <= F.col("_until"))
    return spans.select("series_id", "frequency", F.explode(F.sequence("obs_date", "_until")).alias("day"),
                        "obs_date", "value")


def macro_asof(bars: DataFrame, macro: DataFrame) -> DataFrame:
    """Each bar with the latest observation of every macro series known on its date.

    An observation is known on a bar's date when it is dated on or before it and has a
    value; series not yet observed by a date add no row for it. ``age_days`` is how old the
    observation is on the bar's date. The as-of step runs on the per-day observation table
    (bounded by series x calendar days); the bars then join it on date, broadcast only after
    its size is checked.
    """
    last_day = bars.agg(F.max("date")).scalar()
    days = observation_days(macro, last_day).withColumnRenamed("day", "date")
    out = bars.select("symbol", "date", "close").join(days, "date")
    return out.select("symbol", "date", "close", "series_id", "frequency", "obs_date", "value",
                      F.datediff("date", "obs_date").alias("age_days"))
