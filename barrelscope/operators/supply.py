"""Week-over-week changes of reported supply series (stocks, runs, product supplied)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelscope.functions.columns import div, rnd

SERIES_KEY = ["dataset", "area", "process", "units"]


def weekly_reports(records: DataFrame) -> DataFrame:
    """One value per (dataset, area, process, units, week): the latest fetched report.

    Records without a value or a valid period date are not reports. Several fetches carry the
    same week; the latest fetch wins, then the greatest payload id and value. The choice is a
    grouped max over a struct, reduced inside each task before the shuffle.
    """
    attrs = F.col("attrs")
    rows = records.select(
        "dataset", attrs["duoarea"].alias("area"), attrs["process"].alias("process"), attrs["units"].alias("units"),
        F.try_to_date(F.col("period"), "yyyy-MM-dd").alias("period"), "value", "fetched_at", "payload_id").filter(F.col("value").isNotNull() & F.col("period").isNotNull())
    best = rows.groupBy(*SERIES_KEY, "period").agg(F.max(F.struct("fetched_at", "payload_id", "value")).alias("_r"))
    return best.select(*SERIES_KEY, "period", F.col("_r.value").alias("value"),
                       F.col("_r.fetched_at").alias("fetched_at"))


def weekly_changes(records: DataFrame) -> DataFrame:
    """Each weekly report with the change from the same series' report seven days earlier.

    ``prev_value``, ``change`` and ``pct_change`` (percent, 2 places) are null when the series
    has no report exactly one week before. The window holds one series (one row per week).
    """
    reports = weekly_reports(records)
    w = Window.partitionBy(*SERIES_KEY).orderBy("period")
    prev = F.lag(F.struct("period", "value")).over(w)
    out = reports.withColumn("_p", prev)
    one_week = F.datediff("period", F.col("_p.period")) == 7
    prev_value = F.when(one_week, F.col("_p.value"))
    out = out.withColumn("prev_value", prev_value)
    change = F.col("value") - F.col("prev_value")
    return out.select(*SERIES_KEY, "period", "value", "prev_value", change.alias("change"),
                      rnd(div(change * 100.0, F.abs(F.col("prev_value"))), 2).alias("pct_change"))


def report_directions(records: DataFrame) -> DataFrame:
    """(dataset, period, direction, reports): how many series rose ('build') or fell ('draw') against seven days earlier.

    A series is one dataset, area, product, process and unit; its value for a period is the
    one fetched last.
    """
    series = ["dataset", "duoarea", "product", "process", "units"]
    rows = records.select("dataset", *[F.col("attrs")[c].alias(c) for c in series[1:]], F.try_to_date("period", "yyyy-MM-dd").alias("period"),
                          "fetched_at", "payload_id", "position", "value").where("value is not null and period is not null")
    latest = rows.groupBy(*series, "period").agg(F.max(F.struct("fetched_at", "payload_id", "position", "value"))["value"].alias("value"))
    week_before = Window.partitionBy(*series).orderBy(F.unix_date("period")).rangeBetween(-7, -7)
    change = F.col("value") - F.max("value").over(week_before)
    moved = latest.withColumn("direction", F.when(change > 0, "build").when(change < 0, "draw")).where("direction is not null")
    return moved.groupBy("dataset", "period", "direction").agg(F.count("*").alias("reports"))


def following_returns(bars: DataFrame, rows: int = 5) -> DataFrame:
    """(symbol, period, reaction): for every calendar day, the return from the last bar until then to the ``rows``-th bar after it.

    A bar answers for the days until the symbol's next one, so the bars after such a day are those
    that follow it in the series, whatever days are missing.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    found = bars.select("symbol", "date", F.lead("date").over(w).alias("_next"), (div(F.lead("close", rows).over(w), F.col("close")) - 1).alias("reaction"))
    days = F.sequence("date", F.date_sub("_next", 1))
    return found.where("reaction is not null").select("symbol", F.explode(days).alias("period"), "reaction")


def price_reactions(records: DataFrame, bars: DataFrame) -> DataFrame:
    """Per (dataset, symbol, direction), the mean return over the five bars after supply reports and the share that rose."""
    both = report_directions(records).join(following_returns(bars), "period")
    n = F.sum("reports")
    return both.groupBy("dataset", "symbol", "direction").agg(
        n.alias("reports"), (100 * F.sum(F.col("reports") * F.col("reaction")) / n).alias("mean_return_pct"),
        (F.sum(F.when(F.col("reaction") > 0, F.col("reports")).otherwise(0)) / n).alias("up_share"))
