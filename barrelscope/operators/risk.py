"""Price signals, the weighted risk score and the views built on them.

The risk score is a weighted mean of up to six component scores; higher means safer.
All functions are keyed by symbol (and date) and compute every (symbol, date) at once;
"latest" views take each symbol's greatest date with a grouped ``max_by``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelscope.functions.columns import clip, div, rnd
from barrelscope.functions.ranking import global_rank
from barrelscope.functions.windows import series
from barrelscope.operators import features as feat

SIGNAL_COLUMNS = ["symbol", "date", "price", "return_1d_pct", "return_5d_pct", "return_20d_pct",
                  "trend", "rsi", "volatility_pct", "macd_hist", "spread", "vix"]

# Component weights of the price risk score, and the news component's cap.
WEIGHTS = {"trend": 0.30, "rsi": 0.15, "macd": 0.15, "return": 0.15, "vix": 0.10}
NEWS_MIN_WEIGHT = 0.05


def price_signal_inputs(bars: DataFrame, instruments: DataFrame, reference_symbol: str = "VLX") -> DataFrame:
    """Unrounded per-bar inputs of the signals: returns, MAs, RSI, volatility, MACD, spread, VIX."""
    base = bars.select("symbol", "date", "close")
    df = feat.add_spread(base, instruments, base)
    df = feat.add_returns(df, spans=(1, 5, 20), momentum=())
    df = feat.add_moving_averages(df, spans=(5, 20, 50, 200))
    df = feat.add_volatility(df, spans=(20,))
    df = feat.add_rsi(df)
    df = feat.add_macd(df)
    ref = bars.filter(F.col("symbol") == reference_symbol).select("date", "close")
    return feat.add_reference_close(df, ref, "vix_close")


def trend_of(ma_fast: Column, ma_slow: Column, up: str = "UP", down: str = "DOWN") -> Column:
    return F.when(ma_fast.isNull() | ma_slow.isNull(), F.lit(None).cast("string")) \
        .when(ma_fast > ma_slow, F.lit(up)).otherwise(F.lit(down))


def price_signals(inputs: DataFrame) -> DataFrame:
    """Rounded signals per (symbol, date) as the risk score reads them."""
    return inputs.select(
        "symbol", "date",
        rnd("close", 2).alias("price"),
        rnd(F.col("return_1d") * 100, 2).alias("return_1d_pct"),
        rnd(F.col("return_5d") * 100, 2).alias("return_5d_pct"),
        rnd(F.col("return_20d") * 100, 2).alias("return_20d_pct"),
        trend_of(F.col("ma_50"), F.col("ma_200")).alias("trend"),
        rnd("rsi_14", 1).alias("rsi"),
        rnd(F.col("volatility_20d") * 100, 1).alias("volatility_pct"),
        rnd("macd_histogram", 3).alias("macd_hist"),
        rnd("spread", 2).alias("spread"),
        rnd("vix_close", 1).alias("vix"),
    )


def _component_scores(sig: DataFrame) -> dict[str, Column]:
    rsi, vix = F.col("rsi"), F.col("vix")
    return {
        "trend": F.when(F.col("trend").isNull(), None)
                  .when(F.col("trend") == "UP", F.lit(1.0)).otherwise(F.lit(-1.0)),
        "rsi": F.when(rsi.isNull(), None).when(rsi > 70, -0.7).when(rsi > 60, 0.3)
                .when(rsi < 30, 0.7).when(rsi < 40, -0.3).otherwise(0.0),
        "macd": clip(F.col("macd_hist") * 10, -1, 1),
        "return": clip(F.col("return_5d_pct") / 5, -1, 1),
        "vix": F.when(vix.isNull(), None).when(vix > 30, -0.8).when(vix > 25, -0.4)
                .when(vix < 15, 0.3).otherwise(0.0),
    }


def effect_of(score: Column) -> Column:
    return F.when(score > 0.05, "up").when(score < -0.05, "down").otherwise("neutral")


def risk_components(signals: DataFrame) -> DataFrame:
    """One row per (symbol, date, component) whose signal is present."""
    scores = _component_scores(signals)
    items = F.array(*[F.struct(F.lit(name).alias("component"), scores[name].cast("double").alias("score"),
                               F.lit(WEIGHTS[name]).alias("weight")) for name in WEIGHTS])
    rows = signals.select("symbol", "date", F.inline(F.filter(items, lambda s: s["score"].isNotNull())))
    return rows.select("symbol", "date", "component", rnd("score", 3).alias("score"), "weight",
                       effect_of(F.col("score")).alias("effect"))


def risk_label(score: Column, components: Column) -> Column:
    return (F.when(components == 0, "NO DATA").when(score > 0.4, "LOW")
            .when(score > 0.15, "LOW-MODERATE").when(score > -0.15, "MODERATE")
            .when(score > -0.4, "ELEVATED").otherwise("HIGH"))


def weighted_score(parts: list[tuple[Column, Column]]) -> tuple[Column, Column, Column]:
    """(unrounded score, weight sum, component count) over the (score, weight) pairs present."""
    num = F.lit(0.0)
    den = F.lit(0.0)
    cnt = F.lit(0)
    for score, weight in parts:
        present = score.isNotNull() & weight.isNotNull()
        num = num + F.when(present, score * weight).otherwise(0.0)
        den = den + F.when(present, weight).otherwise(0.0)
        cnt = cnt + F.when(present, 1).otherwise(0)
    raw = F.when(cnt > 0, num / den).otherwise(F.lit(0.0))
    return raw, den, cnt


def with_risk(signals: DataFrame) -> DataFrame:
    """Signals with their risk score, label and component count (one projection)."""
    scores = _component_scores(signals)
    raw, _, cnt = weighted_score([(scores[n], F.lit(w)) for n, w in WEIGHTS.items()])
    out = signals.withColumns({"_raw": raw, "components": cnt.cast("int")})
    return out.withColumns({"risk_score": rnd("_raw", 4),
                            "risk_label": risk_label(F.col("_raw"), F.col("components"))}).drop("_raw")


def risk_history(signals: DataFrame) -> DataFrame:
    """Risk score and label per (symbol, date) from the unrounded component scores."""
    return with_risk(signals).select("symbol", "date", "risk_score", "risk_label", "components")


def label_outcomes(history: DataFrame, bars: DataFrame, horizons: tuple[int, ...] = (1, 5, 20)) -> DataFrame:
    """Per (symbol, risk_label, horizon): how the price moved in the ``horizon`` rows after days with that label."""
    later = [F.struct(F.lit(h).alias("horizon"), (div(F.lead("close", h).over(series()), F.col("close")) - 1).alias("outcome")) for h in horizons]
    moves = bars.select("symbol", "date", F.array(*later).alias("_later")).select("symbol", "date", F.inline("_later")).where("outcome is not null")
    return moves.join(history.select("symbol", "date", "risk_label"), ["symbol", "date"]).groupBy("symbol", "risk_label", "horizon").agg(
        F.count("*").alias("days"), (100 * F.avg("outcome")).alias("mean_return_pct"), (100 * F.min("outcome")).alias("worst_return_pct"),
        (F.count_if(F.col("outcome") < 0) / F.count("*")).alias("down_share"))


def latest_per_key(df: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Each key's row with the greatest ``order`` value (grouped ``max_by``, map-side partial)."""
    others = [c for c in df.columns if c != key]
    agg = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_r"))
    return agg.select(key, *[F.col("_r." + c).alias(c) for c in others])


def current_risk(signals: DataFrame) -> DataFrame:
    """Risk on each symbol's latest clean bar, with its price (one pass over the signals)."""
    latest = latest_per_key(with_risk(signals).select("symbol", "date", "price", "risk_score", "risk_label",
                                                      "components"))
    return latest.select("symbol", "date", "price", "risk_score", "risk_label", "components")


def risk_ranking(current: DataFrame, instruments: DataFrame) -> DataFrame:
    """All instruments ranked riskiest first (lowest score); NO DATA after the rest."""
    joined = current.join(instruments.select("symbol", "name", "topic"), "symbol", "left")
    order = [(F.col("risk_label") == "NO DATA").asc(), F.col("risk_score").asc(), F.col("symbol").asc()]
    ranked = global_rank(joined, order)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "symbol", F.regexp_replace("name", r"^\s+|\s+$", "").alias("name"),
                         "topic", "date", "risk_score", "risk_label")


def price_assessment(inputs: DataFrame) -> DataFrame:
    """Text assessments of each symbol's latest bar from unrounded values."""
    latest = latest_per_key(inputs.select("symbol", "date", "ma_50", "ma_200", "volatility_20d", "rsi_14"))
    v, r = F.col("volatility_20d"), F.col("rsi_14")
    return latest.select(
        "symbol", "date", rnd("ma_50", 2).alias("ma50"), rnd("ma_200", 2).alias("ma200"),
        trend_of(F.col("ma_50"), F.col("ma_200"), "UPTREND (Golden Cross)", "DOWNTREND (Death Cross)")
        .alias("trend"),
        rnd(v * 100, 1).alias("volatility_pct"),
        F.when(v.isNull(), None).when(v > 0.40, "VERY HIGH").when(v > 0.30, "HIGH")
        .when(v > 0.20, "MODERATE").otherwise("LOW").alias("vol_assessment"),
        rnd(r, 1).alias("rsi"),
        F.when(r.isNull(), None).when(r > 70, "OVERBOUGHT").when(r < 30, "OVERSOLD")
        .otherwise("NEUTRAL").alias("rsi_assessment"),
    )


def stale_series(bars: DataFrame, as_of=None, max_age_days: int = 3) -> DataFrame:
    """Age in days of each symbol's latest clean bar against ``as_of``.

    ``as_of`` defaults to the greatest date of any clean bar (one global max, a tiny
    aggregate evaluated once as a scalar subquery).
    """
    last = bars.groupBy("symbol").agg(F.max("date").alias("last_date"))
    if as_of is None:
        last = last.withColumn("_as_of", last.agg(F.max("last_date")).scalar())
    else:
        last = last.withColumn("_as_of", F.lit(as_of).cast("date"))
    age = F.datediff("_as_of", "last_date")
    return last.select("symbol", "last_date", age.cast("int").alias("age_days"),
                       (age > max_age_days).alias("stale"))


def latest_prints(quotes: DataFrame) -> DataFrame:
    """Each symbol's print with the greatest ts (ties: greatest quote_id).

    Re-sent prints are exact copies, so they cannot change a maximum and need no
    de-duplication shuffle; the grouped max aggregates map-side, so a symbol holding a
    large share of the prints is reduced within each task first.
    """
    best = quotes.groupBy("symbol").agg(F.max(F.struct("ts", "quote_id", "price")).alias("_p"))
    return best.select("symbol", F.col("_p.ts").alias("ts"), F.col("_p.quote_id").alias("quote_id"),
                       F.col("_p.price").alias("price"))


def latest_quote(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Live display price: latest print if positive, else the latest clean close."""
    prints = latest_prints(quotes)
    closes = latest_per_key(bars.select("symbol", "date", "close"))
    j = prints.join(closes, "symbol", "full")
    good = F.col("price").isNotNull() & (F.col("price") > 0)
    return j.select(
        "symbol",
        rnd(F.when(good, F.col("price")).otherwise(F.col("close")), 2).alias("live_price"),
        F.when(good, F.col("ts")).alias("live_time"),
        F.when(good, F.lit("quote")).otherwise(F.lit("close")).alias("basis"))


def guarded_corr(x: str, y: str) -> Column:
    """Pearson correlation over complete pairs; null for fewer than 2 pairs or a constant side.

    ``corr`` would raise on a constant column under ANSI mode; the covariance form yields null.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xx = F.when(both, F.col(x))
    yy = F.when(both, F.col(y))
    return div(F.covar_samp(xx, yy), F.stddev_samp(xx) * F.stddev_samp(yy))


def news_weight(returns: DataFrame, daily_index: DataFrame, instruments: DataFrame,
                min_pairs: int = 10, floor: float = 0.05, cap: float = 0.5,
                fallback: float = 0.10) -> DataFrame:
    """Measured weight of news per symbol: |corr(return, previous index day's sentiment)|.

    ``returns`` has (symbol, date, return_1d) for every clean bar; ``daily_index`` has
    (topic, date, mean_sentiment).
    """
    shifted = daily_index.select("topic", "date", F.lag("mean_sentiment").over(
        series("topic")).alias("prev_sentiment"))
    r = returns.select("symbol", "date", "return_1d").join(
        instruments.select("symbol", "topic"), "symbol", "left")
    pairs = r.join(shifted, ["topic", "date"]).filter(
        F.col("return_1d").isNotNull() & F.col("prev_sentiment").isNotNull())
    stats = pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("pairs"), guarded_corr("return_1d", "prev_sentiment").alias("correlation"))
    symbols = returns.select("symbol").distinct()
    out = symbols.join(stats, "symbol", "left").withColumn("pairs", F.coalesce("pairs", F.lit(0)).cast("long"))
    measured = (F.col("pairs") >= min_pairs) & F.col("correlation").isNotNull() & ~F.isnan("correlation")
    weight = rnd(F.least(F.greatest(F.abs("correlation"), F.lit(floor)), F.lit(cap)), 3)
    return out.select("symbol", "pairs", "correlation",
                      F.when(measured, weight).otherwise(F.lit(fallback)).alias("weight"),
                      F.when(measured, "measured").otherwise("estimated").alias("basis"))


def outlook(latest_signals: DataFrame, corpus: DataFrame, instruments: DataFrame) -> DataFrame:
    """Vote of the monthly return, the trend and the topic's mean news score."""
    j = (latest_signals.select("symbol", "return_20d_pct", "trend")
         .join(instruments.select("symbol", "topic"), "symbol", "left")
         .join(corpus.select("topic", "overall_score"), "topic", "left"))
    r, s = F.col("return_20d_pct"), F.col("overall_score")
    votes = [
        F.when(r.isNull(), None).when(r > 5, 1).when(r < -5, -1).otherwise(0),
        F.when(F.col("trend").isNull(), None).when(F.col("trend") == "UP", 1).otherwise(-1),
        F.when(s.isNull(), None).when(s > 0.1, 1).when(s < -0.1, -1).otherwise(0),
    ]
    arr = F.filter(F.array(*[v.cast("double") for v in votes]), lambda x: x.isNotNull())
    n = F.size(arr)
    avg = F.when(n > 0, F.aggregate(arr, F.lit(0.0), lambda a, x: a + x) / n)
    out = j.select("symbol", n.cast("int").alias("votes"), avg.alias("avg_vote"))
    a = F.col("avg_vote")
    return out.withColumn("outlook", F.when(a.isNull(), None).when(a > 0.3, "BULLISH")
                          .when(a < -0.3, "BEARISH").when(a > 0, "SLIGHTLY BULLISH")
                          .when(a < 0, "SLIGHTLY BEARISH").otherwise("NEUTRAL / MIXED"))


def asof_before(days: DataFrame, dates: DataFrame, key: str = "symbol", day: str = "_day",
                date: str = "date", out: str = "signal_date") -> DataFrame:
    """For each (key, day), the greatest ``date`` of ``dates`` strictly before the day.

    Both inputs are small (distinct keys x days); the match is a running
    ``last(..., ignorenulls)`` over their union ordered by date, days sorting before
    signals at equal dates so only strictly earlier signals are visible.
    """
    marks = (days.select(key, F.col(day).alias("_d"), F.lit(0).alias("_k"), F.lit(None).cast("date").alias("_sdate"))
             .unionByName(dates.select(key, F.col(date).alias("_d"), F.lit(1).alias("_k"), F.col(date).alias("_sdate"))))
    w = Window.partitionBy(key).orderBy("_d", "_k").rowsBetween(Window.unboundedPreceding, -1)
    return (marks.withColumn(out, F.last("_sdate", ignorenulls=True).over(w))
            .filter(F.col("_k") == 0).select(key, F.col("_d").alias(day), out))


def asof_signals(quotes: DataFrame, signals: DataFrame) -> DataFrame:
    """Attach to each print the latest daily signals dated strictly before its UTC day.

    The tick table is the largest input and is skewed toward a few symbols, so it is not
    shuffled by symbol. The as-of step runs on the small set of distinct (symbol, tick day)
    pairs (:func:`asof_before`); the resolved signals, one row per (symbol, tick day), then
    join the ticks on that pair.
    """
    ticks = quotes.dropDuplicates(["quote_id"]).withColumn("_day", F.to_date("ts"))
    days = quotes.select("symbol", F.to_date("ts").alias("_day")).distinct()
    sig = with_risk(signals).select("symbol", F.col("date").alias("signal_date"),
                                    F.col("price").alias("signal_price"), "trend", "rsi", "risk_score")
    resolved = asof_before(days, sig.select("symbol", F.col("signal_date").alias("date"))) \
        .join(sig, ["symbol", "signal_date"], "left")
    out = ticks.join(resolved, ["symbol", "_day"], "left")
    return out.select("quote_id", "symbol", "ts", "price", "signal_date", "signal_price",
                      "trend", "rsi", "risk_score")
