"""Headline feed reduction and the news statistics built on scored headlines.

Per-topic statistics group by (topic, ...) and aggregate map-side; a topic holding a large
share of the feed is reduced within each task before the shuffle. Rankings keep the top k
per topic with a window limit, which Spark applies before the exchange as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelscope.functions.columns import col_, div, polarity_label, rnd
from barrelscope.functions.ranking import grouped_median
from barrelscope.functions.text import story_key
from barrelscope.functions.windows import series

LABELS = ("bullish", "bearish", "neutral")
HEADLINE_COLUMNS = ["topic", "seq", "ts", "date", "source", "headline", "url", "description"]


def feed_rows(items: DataFrame) -> DataFrame:
    """News items with ts (published, else arrived) and its UTC date."""
    ts = F.coalesce("published_at", "arrived_at")
    return items.withColumns({"ts": ts, "date": F.to_date(ts)})


def first_per_key(df: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """Per key, the row with the smallest ``order``; a min over a struct led by ``order``,
    aggregated map-side so a key with many copies costs little before the shuffle."""
    rest = [c for c in columns if c not in keys and c != order]
    agg = df.groupBy(*keys).agg(F.min(F.struct(order, *rest)).alias("_r"))
    return agg.select(*keys, *[F.col("_r." + c).alias(c) for c in [order, *rest]])


def story_copies(items: DataFrame, min_length: int = 16, key_chars: int = 60) -> DataFrame:
    """The items that belong to a story, with its key ``_key`` within their topic."""
    rows = items.filter(F.col("headline").isNotNull() & (F.length("headline") >= min_length))
    return rows.withColumn("_key", story_key("headline", key_chars))


def dedupe_headlines(items: DataFrame, min_length: int = 16, key_chars: int = 60) -> DataFrame:
    """One row per (topic, story key): the earliest arrival; headlines shorter than
    ``min_length`` characters drop out and claim no key."""
    rows = story_copies(feed_rows(items), min_length, key_chars)
    first = first_per_key(rows, ["topic", "_key"], "seq", HEADLINE_COLUMNS)
    return first.select(*HEADLINE_COLUMNS)


def _thousandths(c) -> Column:
    return F.round(col_(c) * 1000).cast("long")


def mean_of_thousandths(c) -> Column:
    """Mean of 3-place scores as an exact integer sum divided once."""
    return F.sum(_thousandths(c)) / (1000.0 * F.count(col_(c)))


def daily_index(scored: DataFrame, score: str = "consensus_score", label: str = "consensus_label") -> DataFrame:
    """Daily sentiment index per (topic, date) with day-over-day change and 3-day mean."""
    s = F.col(score)
    n = F.count(F.lit(1))
    day = scored.groupBy("topic", "date").agg(
        rnd(mean_of_thousandths(score), 4).alias("mean_sentiment"),
        rnd(F.median(s), 4).alias("median_sentiment"),
        rnd(F.coalesce(F.stddev_samp(s), F.lit(0.0)), 4).alias("sentiment_std"),
        rnd(F.max(s), 4).alias("max_sentiment"),
        rnd(F.min(s), 4).alias("min_sentiment"),
        n.alias("headline_count"),
        *[rnd(F.count_if(F.col(label) == lab) / n, 4).alias(f"{lab}_pct") for lab in LABELS])
    w = series("topic")
    return day.select(
        "topic", "date", "mean_sentiment", "median_sentiment", "sentiment_std", "max_sentiment",
        "min_sentiment", "headline_count", "bullish_pct", "bearish_pct", "neutral_pct",
        rnd(F.col("max_sentiment") - F.col("min_sentiment"), 4).alias("sentiment_range"),
        (F.col("mean_sentiment") - F.lag("mean_sentiment").over(w)).alias("sentiment_delta"),
        rnd(F.avg("mean_sentiment").over(w.rowsBetween(-2, 0)), 4).alias("sentiment_ma3"))


def sentiment_trend(index: DataFrame, rows: int = 5, threshold: float = 0.1) -> DataFrame:
    """Latest daily mean against the one ``rows - 1`` index rows earlier, per topic."""
    w = series("topic")
    d = index.select("topic", "date", "mean_sentiment",
                     (F.col("mean_sentiment") - F.lag("mean_sentiment", rows - 1).over(w)).alias("_chg"))
    last = d.groupBy("topic").agg(F.max_by(F.struct("date", "_chg"), "date").alias("_r"))
    last = last.select("topic", F.col("_r.date").alias("last_date"), F.col("_r._chg").alias("_chg")) \
        .filter(F.col("_chg").isNotNull())
    return last.select("topic", "last_date", rnd("_chg", 4).alias("change"),
                       F.when(F.col("_chg") > threshold, "IMPROVING")
                       .when(F.col("_chg") < -threshold, "DETERIORATING").otherwise("STABLE").alias("trend"))


def label_distribution(scored: DataFrame, label: str = "consensus_label") -> DataFrame:
    """Count and percent per (topic, label), every label listed."""
    counts = scored.groupBy("topic").agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(label) == lab).alias(lab) for lab in LABELS])
    items = F.array(*[F.struct(F.lit(lab).alias("label"), F.col(lab).alias("headlines")) for lab in LABELS])
    long = counts.select("topic", "_total", F.inline(items))
    return long.select("topic", "label", F.col("headlines").cast("long").alias("headlines"),
                       rnd(100.0 * F.col("headlines") / F.col("_total"), 1).alias("percent"))


def agreement_distribution(scored: DataFrame) -> DataFrame:
    counts = scored.groupBy("topic", "agreement").agg(F.count(F.lit(1)).alias("headlines"))
    total = F.sum("headlines").over(Window.partitionBy("topic"))
    return counts.select("topic", "agreement", "headlines", rnd(100.0 * F.col("headlines") / total, 1).alias("percent"))


def corpus_summary(scored: DataFrame, score: str = "consensus_score", label: str = "consensus_label",
                   tilt: float = 0.05) -> DataFrame:
    mean = mean_of_thousandths(score)
    agg = scored.groupBy("topic").agg(
        F.count(F.lit(1)).alias("headlines"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"), F.count_distinct("source").alias("sources"),
        mean.alias("_mean"), *[F.count_if(F.col(label) == lab).alias(lab) for lab in LABELS])
    return agg.select("topic", "headlines", "first_date", "last_date", "sources",
                      rnd("_mean", 3).alias("overall_score"), "bullish", "bearish", "neutral",
                      F.when(F.col("_mean") > tilt, "BULLISH").when(F.col("_mean") < -tilt, "BEARISH")
                      .otherwise("NEUTRAL").alias("tilt"))


def equal_width_histogram(values: DataFrame, group: list[str], value: str, bins) -> DataFrame:
    """Equal-width bins over each group's own [min, max]; the maximum lands in the last bin,
    a constant group in bin 1; every bin is listed, empty ones with 0.

    ``bins`` is an int or a Column giving the bin count per group.
    """
    nb = F.lit(bins) if isinstance(bins, int) else bins
    bounds = values.groupBy(*group).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    bounds = bounds.withColumn("_bins", nb)
    # Equal values are counted first, so that a few large groups don't meet their bounds row by row.
    v = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n")).join(bounds, group)
    width = (F.col("hi") - F.col("lo")) / F.col("_bins")
    raw = F.floor((F.col(value) - F.col("lo")) / width).cast("int") + 1
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.col("_bins")))
    counts = v.select(*group, b.alias("bin"), "_n").groupBy(*group, "bin").agg(F.sum("_n").alias("n"))
    grid = bounds.select(*group, "lo", "hi", "_bins", F.explode(F.sequence(F.lit(1), F.col("_bins"))).alias("bin"))
    return grid.join(counts, [*group, "bin"], "left").select(
        *group, "bin", "lo", "hi", "_bins", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def score_histogram(scored: DataFrame, methods=("dict_score", "rule_score", "ml_score"),
                    threshold: float = 0.05) -> DataFrame:
    """Per (method, band) equal-width histogram: 15 bullish, 5 neutral, 15 bearish bins."""
    items = F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("value")) for m in methods])
    long = scored.select(F.inline(items)).filter(F.col("value").isNotNull())
    band = F.when(F.col("value") > threshold, "bullish").when(F.col("value") < -threshold, "bearish") \
        .otherwise("neutral")
    long = long.withColumn("band", band)
    nbins = F.when(F.col("band") == "neutral", F.lit(5)).otherwise(F.lit(15))
    hist = equal_width_histogram(long, ["method", "band"], "value", nbins)
    return hist.select("method", "band", "bin", "lo", "hi", F.col("n").alias("headlines"))


def _tie_order(score: Column) -> list[Column]:
    return [score, F.col("date").desc(), F.col("source").asc_nulls_last(), F.col("seq").asc()]


def extreme_headlines(scored: DataFrame, k: int = 15, score: str = "consensus_score",
                      join_ends_at: int = 15) -> DataFrame:
    """The k highest and k lowest scored headlines per topic."""
    s = F.col(score)
    cols = ["topic", "seq", "headline", "source", score, "date"]
    top = scored.select(*cols).withColumn("rank", F.row_number().over(
        Window.partitionBy("topic").orderBy(*_tie_order(s.desc())))).filter(F.col("rank") <= k) \
        .withColumn("end", F.lit("top"))
    bottom = scored.select(*cols).withColumn("rank", F.row_number().over(
        Window.partitionBy("topic").orderBy(*_tie_order(s.asc())))).filter(F.col("rank") <= k) \
        .withColumn("end", F.lit("bottom"))
    both = top.unionByName(bottom)
    if k == join_ends_at:
        first = Window.partitionBy("topic", "headline").orderBy(
            F.when(F.col("end") == "top", 0).otherwise(1), "rank")
        both = both.withColumn("_first", F.row_number().over(first)).filter(
            F.col("headline").isNull() | (F.col("_first") == 1))
    return both.select("topic", "end", "rank", "seq", "headline", "source", score)


def top_sources(headlines: DataFrame, k: int = 15) -> DataFrame:
    counts = headlines.groupBy("topic", "source").agg(F.count(F.lit(1)).alias("headlines"))
    w = Window.partitionBy("topic").orderBy(F.col("headlines").desc(), F.col("source").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select("topic", "rank", "source", "headlines")


def source_sentiment(scored: DataFrame, k: int = 15, min_rows: int = 2, score: str = "consensus_score") -> DataFrame:
    agg = scored.groupBy("topic", "source").agg(F.count(F.lit(1)).alias("headlines"),
                                                mean_of_thousandths(score).alias("_mean"))
    agg = agg.filter(F.col("headlines") >= min_rows)
    w = Window.partitionBy("topic").orderBy(F.col("_mean").desc(), F.col("source").asc())
    return agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select("topic", "rank", "source", rnd("_mean", 3).alias("mean_score"), "headlines")


def approx_source_counts(items: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Per (topic, arrival day): exact headline count, sketched distinct sources and stories.

    The distinct counts use mergeable HLL sketches (``hll_sketch_agg``), which aggregate
    map-side and whose size does not grow with the feed; small sets are counted exactly by
    the sketch's list mode.
    """
    rows = items.filter(F.col("headline").isNotNull()).withColumns(
        {"day": F.to_date("arrived_at"), "_key": story_key("headline")})
    per_seq = rows.dropDuplicates(["seq"])
    return per_seq.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("headlines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("source", sketch_bits)).alias("sources"),
        F.hll_sketch_estimate(F.hll_sketch_agg("_key", sketch_bits)).alias("stories"))


def tail_rows(bars: DataFrame, headlines: DataFrame, bar_rows: int = 500, headline_rows: int = 50) -> DataFrame:
    """Newest rows served per symbol (bars) and per topic (headlines), newest first."""
    wb = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    b = bars.select(F.lit("bar").alias("kind"), F.col("symbol").alias("item"),
                    F.row_number().over(wb).alias("rank"),
                    F.to_timestamp(F.col("date").cast("string")).alias("at"),
                    F.col("close").alias("value"), F.lit(None).cast("string").alias("text")) \
        .filter(F.col("rank") <= bar_rows)
    wh = Window.partitionBy("topic").orderBy(F.col("ts").desc(), F.col("seq").desc())
    h = headlines.select(F.lit("headline").alias("kind"), F.col("topic").alias("item"),
                         F.row_number().over(wh).alias("rank"), F.col("ts").alias("at"),
                         F.lit(None).cast("double").alias("value"), F.col("headline").alias("text")) \
        .filter(F.col("rank") <= headline_rows)
    return b.unionByName(h)


def source_lead_times(items: DataFrame) -> DataFrame:
    """Per (topic, source): the stories it carries, breaks and has alone, and its median delay in minutes on the others.

    The copy with the smallest seq breaks a story. A source's copies of a story are reduced to
    their first before anything else, so stories that many repeat cost little.
    """
    own = story_copies(items).groupBy("topic", "_key", "source").agg(F.min(F.struct("seq", "arrived_at")).alias("copy"))
    story = Window.partitionBy("topic", "_key")
    minutes = (F.unix_micros("copy.arrived_at") - F.unix_micros("first.arrived_at")) / 60e6
    carried = own.withColumns({"first": F.min("copy").over(story), "sources": F.count("*").over(story)}).withColumn("broke", F.col("copy.seq") == F.col("first.seq")) \
        .select("topic", "source", "sources", "broke", F.when(~F.col("broke"), minutes).alias("median_delay_minutes"))
    counts = carried.groupBy("topic", "source").agg(
        F.count("*").alias("stories"), F.count_if("broke").alias("broken"), F.count_if(F.col("sources") == 1).alias("exclusive"))
    return counts.join(grouped_median(carried, ["topic", "source"], "median_delay_minutes"), ["topic", "source"], "left")
