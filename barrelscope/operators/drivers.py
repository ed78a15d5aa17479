"""Macro series as drivers of prices: correlations at each series' own frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelscope.functions.columns import div
from barrelscope.functions.windows import series


def changes(macro: DataFrame) -> DataFrame:
    """(series_id, name, frequency, begins, ends, change) between consecutive observations with a value."""
    before = F.lag(F.struct("obs_date", "value")).over(series("series_id", "obs_date"))
    known = macro.where("value is not null").withColumn("_before", before).where("_before is not null")
    return known.select("series_id", "name", "frequency", F.col("_before.obs_date").alias("begins"), F.col("obs_date").alias("ends"),
                        (F.col("value") - F.col("_before.value")).alias("change"))


def daily_closes(bars: DataFrame, last_day) -> DataFrame:
    """(symbol, day, date, close): for every calendar day until ``last_day``, the symbol's last bar until then."""
    following = F.coalesce(F.date_sub(F.lead("date").over(series()), 1), F.greatest("date", last_day))
    return bars.select("symbol", "date", "close", following.alias("_until")).select("symbol", F.explode(F.sequence("date", "_until")).alias("day"), "date", "close")


def macro_drivers(macro: DataFrame, bars: DataFrame, min_periods: int = 10) -> DataFrame:
    """Per (symbol, series_id), the correlation of the series' changes with the symbol's returns over the same periods, ranked.

    Returns are computed once for every distinct period and symbol, however many series share it. Without
    ``min_periods`` periods, or where either side never varies, there is no correlation and no rank.
    """
    moved = changes(macro)
    days = daily_closes(bars, moved.agg(F.max("ends")).scalar())
    spans = moved.select("begins", "ends").distinct()
    first = days.select("symbol", F.col("day").alias("begins"), F.col("close").alias("_close"))
    last = days.select("symbol", F.col("day").alias("ends"), "date", "close")
    returns = spans.join(first, "begins").join(last, ["symbol", "ends"]).where((F.col("date") > F.col("begins")) & (F.col("_close") != 0)) \
        .select("symbol", "begins", "ends", (F.col("close") / F.col("_close") - 1).alias("return"))
    varies = (F.min("change") < F.max("change")) & (F.min("return") < F.max("return"))
    correlation = div(F.covar_samp("change", "return"), F.stddev_samp("change") * F.stddev_samp("return"))
    found = moved.join(returns, ["begins", "ends"]).groupBy("symbol", "series_id", "name", "frequency").agg(
        F.count("*").alias("periods"), F.when((F.count("*") >= min_periods) & varies, correlation).alias("correlation"))
    order = Window.partitionBy("symbol").orderBy(F.round(F.abs("correlation"), 6).desc_nulls_last(), "series_id")
    return found.withColumn("rank", F.when(F.col("correlation").isNotNull(), F.row_number().over(order)))
