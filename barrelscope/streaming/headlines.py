"""The live headline feed: new stories, their summaries, and trailing windows per topic.

A headline is kept unless its topic had the same story before. Kept headlines are summarised by
the five minutes of their publication and of their arrival: how often each score occurs, and the
latest headlines. Summaries of the same cell simply add up, and as scores have three places, the
counts give every window's mean, deviation and median exactly. So a window of any cadence that
is a multiple of five minutes is put together from summaries, never from the headlines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelscope.functions.columns import polarity_label, rnd
from barrelscope.functions.text import story_key
from barrelscope.operators.sentiment import rule_score

CELL_MINUTES = 5
LATEST = 3
KEPT_COLUMNS = ["topic", "seq", "ts", "arrived_at", "headline", "source", "score", "label"]
KEPT_SCHEMA = "topic string, seq long, ts timestamp, arrived_at timestamp, headline string, source string, score double, label string"
STORY = ["story_1", "story_2"]
COUNTS_SCHEMA = "topic string, published timestamp, arrived timestamp, milli int, n long"
LATEST_SCHEMA = "topic string, published timestamp, arrived timestamp, seq long, headline string"


def admissible(items: DataFrame, min_length: int = 15) -> DataFrame:
    """Rows that may claim a story key: a headline of at least ``min_length`` characters."""
    rows = items.filter(F.col("headline").isNotNull() & (F.length("headline") >= min_length))
    return rows.select("topic", "seq", F.coalesce("published_at", "arrived_at").alias("ts"), "arrived_at",
                       "headline", "source", story_key("headline").alias("_key"))


def score_kept(kept: DataFrame) -> DataFrame:
    return kept.withColumn("score", rule_score("headline")).withColumn("label", polarity_label("score"))


def new_stories(items: DataFrame, earlier: DataFrame, min_length: int = 15) -> DataFrame:
    """The scored first headline of every story of ``items`` that ``earlier`` (topic and story hashes) lacks.

    The rows of ``earlier`` are cut down to the stories of ``items`` first, so that a small delivery
    against a long history needs one pass over its narrow keys and no shuffle of them.
    """
    keys = ["topic", *STORY]
    rows = admissible(items, min_length).withColumns({"story_1": F.xxhash64("_key"), "story_2": F.xxhash64(F.lit(1), "_key")})
    values = ["seq", "ts", "arrived_at", "headline", "source"]
    first = rows.groupBy(*keys).agg(F.min(F.struct(*values)).alias("_r"))
    met = earlier.select(*keys).join(first.select(*keys), keys, "left_semi")
    new = first.join(met, keys, "left_anti").select(*keys, "_r.*")
    # Scoring takes far longer than its few bytes suggest, so the rows are spread over all cores.
    new = new.repartition(items.sparkSession.sparkContext.defaultParallelism)
    return score_kept(new).select(*KEPT_COLUMNS, *STORY)


def dedupe_and_score_batch(items: DataFrame, min_length: int = 15) -> DataFrame:
    """Batch twin of the stream: the smallest seq per (topic, story key)."""
    rows = admissible(items, min_length)
    first = rows.groupBy("topic", "_key").agg(F.min(F.struct("seq", "ts", "arrived_at", "headline", "source")).alias("_r"))
    kept = first.select("topic", *[F.col("_r." + c).alias(c) for c in ["seq", "ts", "arrived_at", "headline", "source"]])
    return score_kept(kept).select(*KEPT_COLUMNS)


def ceil_to(ts: Column, minutes: int) -> Column:
    """The first multiple of ``minutes`` (UTC) at or after ``ts``."""
    step = minutes * 60
    secs = F.unix_micros(ts)
    unit = step * 1_000_000
    return F.timestamp_micros((F.ceil(secs / unit) * unit).cast("long"))


def floor_to(ts: Column, minutes: int) -> Column:
    unit = minutes * 60 * 1_000_000
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / unit) * unit).cast("long"))


def _cells(kept: DataFrame) -> DataFrame:
    return kept.withColumns({"published": floor_to("ts", CELL_MINUTES), "arrived": ceil_to("arrived_at", CELL_MINUTES)})


def score_counts(kept: DataFrame) -> DataFrame:
    """How often each score, in thousandths, occurs among the headlines of each cell."""
    return _cells(kept).groupBy("topic", "published", "arrived", F.round(F.col("score") * 1000).cast("int").alias("milli")).agg(F.count("*").alias("n"))


def latest_of_cells(kept: DataFrame) -> DataFrame:
    """The latest headlines of each cell."""
    return _latest(_cells(kept), ["topic", "published", "arrived"]).select("topic", "published", "arrived", "seq", "headline")


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("seq")))
    return rows.withColumn("_newest", newest).where(F.col("_newest") <= LATEST).drop("_newest")


def _with_ticks(cells: DataFrame, cadence: int, window: int, after: dt.datetime | None, until: dt.datetime | None) -> DataFrame:
    """One row per (cell, tick t) with arrival by t and publication in [t - window, t), for ticks in (after, until]."""
    if cadence % CELL_MINUTES or window % CELL_MINUTES:
        raise ValueError(f"cadence and window must be multiples of {CELL_MINUTES} minutes")
    if after is not None:
        cells = cells.where(F.col("published") > F.lit(after - dt.timedelta(minutes=window)))
    if until is not None:
        cells = cells.where(F.col("arrived") <= F.lit(until))
    first = ceil_to(F.greatest("arrived", F.col("published") + F.expr(f"INTERVAL {CELL_MINUTES} MINUTES")), cadence)
    last = floor_to(F.col("published") + F.expr(f"INTERVAL {window} MINUTES"), cadence)
    ticks = F.when(first <= last, F.sequence(first, last, F.expr(f"INTERVAL {cadence} MINUTES")))
    rows = cells.select("*", F.explode(ticks).alias("tick"))
    for bound, kind in ((after, "gt"), (until, "le")):
        if bound is not None:
            rows = rows.where(F.col("tick") > F.lit(bound) if kind == "gt" else F.col("tick") <= F.lit(bound))
    return rows


def window_table(counts: DataFrame, latest: DataFrame, cadence: int = 10, window: int = 120,
                 after: dt.datetime | None = None, until: dt.datetime | None = None) -> DataFrame:
    """Unrounded statistics of each (topic, tick) window that holds headlines, for ticks in (after, until]."""
    n, milli, total = F.col("n"), F.col("milli"), F.sum("n")
    label = polarity_label(milli / 1000)
    sums = _with_ticks(counts, cadence, window, after, until).groupBy("topic", "tick").agg(
        total.alias("headline_count"), F.sum(n * milli).alias("_sum"), F.sum((n * milli * milli).cast("decimal(38,0)")).alias("_squares"),
        (F.percentile(milli, F.lit(0.5), n) / 1000).alias("median_raw"),
        *[(F.sum(F.when(label == lab, n).otherwise(0)) / total).alias(f"{lab}_raw") for lab in ("bullish", "bearish", "neutral")])
    last = _latest(_with_ticks(latest, cadence, window, after, until), ["topic", "tick"]).groupBy("topic", "tick").agg(
        F.array_sort(F.collect_list(F.struct("seq", "headline"))).alias("_last3"))
    count, whole = F.col("headline_count"), F.col("_sum").cast("decimal(38,0)")
    spread = (count * F.col("_squares") - whole * whole).cast("double")
    return sums.join(last, ["topic", "tick"]).select(
        "topic", "tick", "headline_count", (F.col("_sum") / (count * 1000)).alias("mean_raw"), "median_raw",
        (F.sqrt(spread) / (count * 1000)).alias("std_raw"), "bullish_raw", "bearish_raw", "neutral_raw", "_last3")


def window_sentiment(raw: DataFrame) -> DataFrame:
    """Rounded view of the per-(topic, tick) window statistics."""
    return raw.select(
        "topic", "tick", "headline_count", rnd("mean_raw", 4).alias("mean_sentiment"),
        rnd("median_raw", 4).alias("median_sentiment"), rnd("std_raw", 4).alias("sentiment_std"),
        rnd("bullish_raw", 3).alias("bullish_pct"), rnd("bearish_raw", 3).alias("bearish_pct"),
        rnd("neutral_raw", 3).alias("neutral_pct"),
        F.transform("_last3", lambda x: x["headline"]).alias("latest_3"))


def signal_of(m: Column) -> Column:
    return (F.when(m > 0.3, "STRONG BULLISH").when(m > 0.15, "MODERATE BULLISH").when(m > 0.05, "SLIGHT BULLISH")
            .when(m > -0.05, "NEUTRAL").when(m > -0.15, "SLIGHT BEARISH").when(m > -0.3, "MODERATE BEARISH")
            .otherwise("STRONG BEARISH"))


def window_signal(raw: DataFrame) -> DataFrame:
    m, s = F.col("mean_raw"), F.col("std_raw")
    return raw.select("topic", "tick", signal_of(m).alias("signal"), rnd(F.abs(m), 3).alias("strength"),
                      F.when(s < 0.15, "high agreement").when(s < 0.30, "mixed").otherwise("divided").alias("agreement"),
                      F.when(m > 0.05, "BULLISH").when(m < -0.05, "BEARISH").otherwise("NEUTRAL").alias("simple_signal"))


def arrivals_per_tick(counts: DataFrame, cadence: int = 10) -> DataFrame:
    """New headlines per (topic, tick), tick = first multiple at or after arrival."""
    return counts.groupBy("topic", ceil_to("arrived", cadence).alias("tick")).agg(F.sum("n").alias("new_headlines"))


def counters(counts: DataFrame, cadence: int = 10) -> DataFrame:
    """Zero-filled per-topic tick series of new headlines with the running total."""
    per_tick, last = arrivals_per_tick(counts, cadence), counts.agg(ceil_to(F.max("arrived"), cadence)).scalar()
    starts = per_tick.groupBy("topic").agg(F.min("tick").alias("_start"))
    grid = starts.select(
        "topic", F.explode(F.sequence("_start", last, F.expr(f"INTERVAL {cadence} MINUTES"))).alias("tick"))
    j = grid.join(per_tick, ["topic", "tick"], "left").withColumn("new_headlines", F.coalesce("new_headlines", F.lit(0)).cast("long"))
    total = F.sum("new_headlines").over(Window.partitionBy("topic").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0))
    return j.select("topic", "tick", "new_headlines", total.cast("long").alias("total_seen"), total.cast("long").alias("total_new"))
