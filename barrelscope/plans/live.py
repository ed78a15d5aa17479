"""Live jobs: the headline stream, trailing sentiment windows, cycle counters, quote state,
risk cycles with alerts, history sinks and the documents that dashboards read.

Streams read the feed tables under ``root`` with an available-now trigger and append to tables
made of numbered parts under ``out``. A job called again with the same ``out`` goes on where the
last run ended. A cycle is stored once a later arrival has closed it, while the stream runs;
the open last cycle is computed whenever the history is read, so the rows do not depend on how
the feed was split into batches or runs. Headlines are taken to arrive in order.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelscope.functions.columns import rnd
from barrelscope.functions.storage import append_part, part_folders, read_parts, run_dir, write_and_reload
from barrelscope.operators import intraday, live_risk
from barrelscope.operators import risk as riskop
from barrelscope.plans.prices import clean_bars
from barrelscope.sources import news_ingest
from barrelscope.sources.tables import read_table
from barrelscope.streaming import feeds
from barrelscope.streaming import headlines as hl

STORIES_SCHEMA = f"{hl.KEPT_SCHEMA}, story_1 long, story_2 long"
# Computes the rows of the cycles after one tick and up to another.
Cycles = Callable[[dt.datetime, dt.datetime], DataFrame]


def run_headline_stream(spark: SparkSession, root: str, out: str, max_files: int | None = None,
                        after_batch: Callable[[], None] | None = None) -> DataFrame:
    """Dedupe, score and summarise the feed into tables under ``out``; returns the kept headlines.

    ``after_batch`` is called at the end of every micro-batch, when the tables hold its headlines.
    """
    def take(batch: DataFrame, number: int) -> None:
        earlier = read_parts(spark, os.path.join(out, "kept"), STORIES_SCHEMA, below=number)
        new = append_part(hl.new_stories(batch, earlier), os.path.join(out, "kept"), number)
        append_part(hl.score_counts(new), os.path.join(out, "counts"), number)
        append_part(hl.latest_of_cells(new), os.path.join(out, "latest"), number)
        if after_batch:
            after_batch()

    items = feeds.table_stream(spark, root, "news_items", max_files)
    feeds.run_to_end(items.writeStream.foreachBatch(take).option("checkpointLocation", os.path.join(out, "_cp_kept")))
    return read_parts(spark, os.path.join(out, "kept"), STORIES_SCHEMA).select(*hl.KEPT_COLUMNS)


def _counts(spark: SparkSession, out: str) -> DataFrame:
    return read_parts(spark, os.path.join(out, "counts"), hl.COUNTS_SCHEMA)


def run_window_stream(spark: SparkSession, out: str, cadence: int = 10, window: int = 120,
                      after: dt.datetime | None = None, until: dt.datetime | None = None) -> DataFrame:
    """Window statistics per (topic, tick) from the summaries under ``out``, up to the last tick if not ``until`` another."""
    until = until or _ticks(spark, out, cadence)[2]
    return hl.window_table(_counts(spark, out), read_parts(spark, os.path.join(out, "latest"), hl.LATEST_SCHEMA), cadence, window, after, until)


def _ticks(spark: SparkSession, out: str, cadence: int) -> tuple[dt.datetime, dt.datetime, dt.datetime]:
    """The tick before the first one, the last one that a later arrival has closed, and the last one."""
    low, high, cell = F.min("arrived"), F.max("arrived"), F.expr(f"INTERVAL {hl.CELL_MINUTES} MINUTES")
    row = _counts(spark, out).agg(hl.ceil_to(low, cadence), hl.floor_to(high - cell, cadence), hl.ceil_to(high, cadence)).first()
    first, closed, last = (t or dt.datetime(1970, 1, 2) for t in row)
    return first - dt.timedelta(minutes=cadence), closed, last


def _number(tick: dt.datetime) -> int:
    return round(tick.timestamp()) // 60


def _stored_until(spark: SparkSession, table: str, first: dt.datetime) -> dt.datetime:
    """The last tick that ``table`` holds; its parts are numbered by their last ticks in minutes."""
    parts = part_folders(spark, table)
    return dt.datetime.fromtimestamp(max(parts) * 60) if parts else first


def _store_closed(spark: SparkSession, out: str, name: str, cadence: int, cycles: Cycles) -> None:
    """Append to table ``name`` the cycles that were closed since its last part."""
    table, (first, closed, _) = os.path.join(out, name), _ticks(spark, out, cadence)
    after = _stored_until(spark, table, first)
    if closed > after:
        append_part(cycles(after, closed), table, _number(closed))


def _with_open_cycles(spark: SparkSession, out: str, name: str, cadence: int, cycles: Cycles) -> DataFrame:
    """The stored rows of table ``name`` and those of the cycles that are still open."""
    table, (first, _, last) = os.path.join(out, name), _ticks(spark, out, cadence)
    still_open = cycles(_stored_until(spark, table, first), last)
    return read_parts(spark, table, still_open.schema).union(still_open)


def stream_dedupe_score(spark: SparkSession, root: str) -> DataFrame:
    return run_headline_stream(spark, root, run_dir(spark, "live"))


def headline_price_impact(spark: SparkSession, root: str) -> DataFrame:
    """How each instrument's price moved in the 10 and 120 minutes around bullish, bearish and neutral headlines on its topic."""
    kept = run_headline_stream(spark, root, run_dir(spark, "headline_impact"))
    return intraday.headline_impact(kept, read_table(spark, root, "quote_ticks"), read_table(spark, root, "instruments"))


def stream_window_sentiment(spark: SparkSession, root: str, cadence: int = 10) -> DataFrame:
    out = run_dir(spark, "live")
    run_headline_stream(spark, root, out)
    return hl.window_sentiment(run_window_stream(spark, out, cadence))


def stream_signal(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "live")
    run_headline_stream(spark, root, out)
    return hl.window_signal(run_window_stream(spark, out, 10))


def stream_counters(spark: SparkSession, root: str, cadence: int = 10) -> DataFrame:
    out = run_dir(spark, "live")
    run_headline_stream(spark, root, out)
    return hl.counters(_counts(spark, out), cadence)


def headline_feed(spark: SparkSession, root: str, as_of=None, window: int = 120, label: str | None = None) -> DataFrame:
    """The live window's headlines per topic, latest arrival first."""
    kept = run_headline_stream(spark, root, run_dir(spark, "live"))
    # The default reference time is one global max, evaluated once as a scalar subquery.
    ref = kept.agg(F.max("arrived_at")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    k = kept.withColumn("_as_of", ref)
    cond = (F.col("arrived_at") <= F.col("_as_of")) & (F.col("ts") < F.col("_as_of")) & \
        (F.col("ts") >= F.col("_as_of") - F.expr(f"INTERVAL {window} MINUTES"))
    if label is not None:
        cond = cond & (F.col("label") == label)
    k = k.filter(cond)
    w = Window.partitionBy("topic").orderBy(F.col("seq").desc())
    return k.select("topic", F.row_number().over(w).alias("rank"), F.col("ts").alias("datetime"), "score", "label",
                    "headline", "source")


def append_new_headlines(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "live")
    kept = run_headline_stream(spark, root, out)
    return news_ingest.append_to_log(spark, kept, os.path.join(out, "headline_log"))


def run_quote_stream(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> DataFrame:
    """Per symbol the latest print and print counts, each ``quote_id`` counted once however late it is sent again.

    Every micro-batch stores the prints that no earlier batch has; the result is one grouped
    pass over the stored prints.
    """
    path = os.path.join(out, "prints")
    columns = ["quote_id", "symbol", "ts", "price"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*columns).dropDuplicates(["quote_id"])
        if batch_id:
            earlier = spark.read.parquet(path).where(F.col("batch") < batch_id).select("quote_id")
            new = new.join(earlier, "quote_id", "left_anti")
        new.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    stream = feeds.table_stream(spark, root, "quote_ticks", max_files)
    feeds.run_to_end(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", os.path.join(out, "_cp_prints")))
    bad = F.col("price").isNull() | (F.col("price") <= 0)
    return spark.read.parquet(path).groupBy("symbol").agg(
        F.max(F.struct("ts", "quote_id", "price")).alias("_last"), F.count(F.lit(1)).alias("prints"), F.count_if(bad).alias("bad_prints"))


def stream_latest_quote(spark: SparkSession, root: str) -> DataFrame:
    s = run_quote_stream(spark, root, run_dir(spark, "quotes"))
    return s.select("symbol", F.col("_last.ts").alias("last_ts"), F.col("_last.quote_id").alias("last_quote_id"),
                    F.col("_last.price").alias("last_price"),
                    (F.col("_last.price").isNotNull() & (F.col("_last.price") > 0)).alias("valid"),
                    F.col("prints").cast("long").alias("prints"), F.col("bad_prints").cast("long").alias("bad_prints"))


def risk_cycles(spark: SparkSession, root: str, out: str, cadence: int = 10) -> Cycles:
    """How to score the cycles of the headline stream under ``out`` for every symbol with clean bars.

    Price signals, news weights and prints are read once, when the run begins.
    """
    from barrelscope.plans.news import news_weight_table
    from barrelscope.plans.risk import price_signals
    run = run_dir(spark, "live_risk")
    signals = write_and_reload(price_signals(spark, root), os.path.join(run, "signals"))
    weights = write_and_reload(news_weight_table(spark, root), os.path.join(run, "news_weight"))
    prints = write_and_reload(live_risk.latest_prints(read_table(spark, root, "quote_ticks"), cadence), os.path.join(run, "prints"))
    symbols = signals.select("symbol").distinct()

    def score(after: dt.datetime, until: dt.datetime) -> DataFrame:
        grid = live_risk.tick_grid(symbols, after, until, cadence)
        windows = run_window_stream(spark, out, cadence, after=after, until=until)
        r = live_risk.cycle_risk(grid, signals, windows, weights, read_table(spark, root, "instruments"))
        r = r.join(live_risk.prints_asof_ticks(prints, grid), ["symbol", "tick"], "left")
        good = F.col("_best.price").isNotNull() & (F.col("_best.price") > 0)
        live_price = F.when(good, rnd(F.col("_best.price"), 2)).when(F.col("_best").isNotNull(), F.col("price"))
        return r.withColumns({"live_price": live_price, "live_time": F.when(good, F.col("_best.ts"))}).drop("_best")

    return score


HISTORY_COLUMNS = ["symbol", "timestamp", "risk_score", "risk_label", "price", "return_1d", "return_5d", "trend", "rsi", "vix", "volatility",
                   "live_price", "live_time", "news_score", "news_bullish_pct", "news_weight", "news_weight_source", "headlines_in_window"]


def _history_rows(cycles: Cycles) -> Cycles:
    names = {"tick": "timestamp", "return_1d_pct": "return_1d", "return_5d_pct": "return_5d", "volatility_pct": "volatility"}
    return lambda after, until: cycles(after, until).withColumnsRenamed(names).select(*HISTORY_COLUMNS)


def stream_risk(spark: SparkSession, root: str, cadence: int = 10) -> DataFrame:
    """The risk score of every symbol at every cycle of the headline stream."""
    out = run_dir(spark, "live_risk")
    run_headline_stream(spark, root, out)
    before, _, last = _ticks(spark, out, cadence)
    return risk_cycles(spark, root, out, cadence)(before, last).select(
        "symbol", "tick", "risk_score", "risk_label", "news_score", "news_weight", "headlines_in_window")


def stream_history_sink(spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Risk history per (symbol, cycle), and sentiment history per active topic window beside it.

    ``out`` is the folder that keeps the history between runs, by default a new one.
    """
    out = out or run_dir(spark, "history")
    risk, sentiment = _history_rows(risk_cycles(spark, root, out)), _sentiment_cycles(spark, out, 10)

    def store() -> None:
        _store_closed(spark, out, "risk_history", 10, risk)
        _store_closed(spark, out, "sentiment_history_10", 10, sentiment)

    run_headline_stream(spark, root, out, max_files, store)
    return _with_open_cycles(spark, out, "risk_history", 10, risk)


def live_risk_alerts(spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """An alert for every cycle at which a symbol's risk label differs from that of the cycle before.

    Every micro-batch scores the cycles that it closes and appends their alerts, so alerts are
    there while the stream runs. ``out`` keeps them between runs, by default in a new folder.
    """
    out = out or run_dir(spark, "alerts")
    score = _history_rows(risk_cycles(spark, root, out))

    def alerts(after: dt.datetime, until: dt.datetime) -> DataFrame:
        # The last cycle before these is scored again: its windows are closed, so the label is the same.
        first = max(after - dt.timedelta(minutes=10), _ticks(spark, out, 10)[0])
        order = Window.partitionBy("symbol").orderBy("timestamp")
        rows = score(first, until).withColumns({"previous_label": F.lag("risk_label").over(order), "previous_score": F.lag("risk_score").over(order)})
        return rows.where((F.col("timestamp") > F.lit(after)) & (F.col("previous_label") != F.col("risk_label"))).select(
            "symbol", F.col("timestamp").alias("tick"), "previous_label", "risk_label", "previous_score", "risk_score", "news_score", "headlines_in_window")

    run_headline_stream(spark, root, out, max_files, lambda: _store_closed(spark, out, "alerts", 10, alerts))
    return _with_open_cycles(spark, out, "alerts", 10, alerts)


def _sentiment_cycles(spark: SparkSession, out: str, cadence: int) -> Cycles:
    return lambda after, until: run_window_stream(spark, out, cadence, after=after, until=until).select(
        "topic", F.col("tick").alias("timestamp"), rnd("mean_raw", 4).alias("mean_sentiment"), rnd("bullish_raw", 3).alias("bullish_pct"),
        rnd("bearish_raw", 3).alias("bearish_pct"), "headline_count", hl.signal_of(F.col("mean_raw")).alias("signal"))


def live_sentiment_monitor(spark: SparkSession, root: str, cadence: int = 15, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Dedupe and score the feed, append new headlines to the log, and one sentiment
    history row per active (topic, cycle) at a ``cadence``-minute poll.

    ``out`` keeps the log and the history between runs, by default in a new folder.
    """
    out = out or run_dir(spark, "sentiment_monitor")
    name, cycles = f"sentiment_history_{cadence}", _sentiment_cycles(spark, out, cadence)
    kept = run_headline_stream(spark, root, out, max_files, lambda: _store_closed(spark, out, name, cadence, cycles))
    news_ingest.append_to_log(spark, kept, os.path.join(out, "headline_log"))
    return _with_open_cycles(spark, out, name, cadence, cycles)


def live_risk_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Risk rows per (symbol, cycle) combining news window, prices, quotes and news weight."""
    return stream_history_sink(spark, root)


def dashboard_state(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's complete state at the last cycle, written as JSON documents and read back.

    The risk score with all its components, news included; price, live price and news weight; and
    the news window of the symbol's topic with every headline in it.
    """
    out = run_dir(spark, "dashboard")
    kept = run_headline_stream(spark, root, out)
    last = _ticks(spark, out, 10)[2]
    before = last - dt.timedelta(minutes=10)
    windows = run_window_stream(spark, out, 10, after=before, until=last)
    news = hl.window_sentiment(windows).join(hl.window_signal(windows), ["topic", "tick"]).select(
        "topic", *[F.col(f"{lab}_pct").alias(f"news_{lab}_pct") for lab in ("bullish", "bearish", "neutral")],
        F.col("simple_signal").alias("news_signal"), F.col("headline_count").alias("news_count"))
    in_window = (F.col("arrived_at") <= F.lit(last)) & (F.col("ts") < F.lit(last)) & (F.col("ts") >= F.lit(last - dt.timedelta(minutes=120)))
    item = F.struct(F.col("ts").alias("datetime"), "score", "label", "headline", "source")
    headlines = kept.where(in_window).groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("seq", item.alias("item"))), asc=False).alias("_items")) \
        .select("topic", F.transform("_items", lambda i: i["item"]).alias("headlines"))
    empty = F.array().cast(headlines.schema["headlines"].dataType)
    state = risk_cycles(spark, root, out)(before, last).drop("news_bullish_pct").join(news, "topic", "left").join(headlines, "topic", "left").select(
        "symbol", "tick", "risk_score", "risk_label", "components", "price", "live_price", "live_time", "news_weight", "news_weight_source", "news_score",
        *[F.coalesce(f"news_{lab}_pct", F.lit(0.0)).alias(f"news_{lab}_pct") for lab in ("bullish", "bearish", "neutral")],
        "news_signal", F.coalesce("news_count", F.lit(0)).cast("long").alias("news_count"), F.coalesce("headlines", empty).alias("headlines"))
    path, micros = os.path.join(out, "state"), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    state.write.options(**micros).json(path)
    return spark.read.schema(state.schema).options(**micros).json(path)


def market_state_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest market state per symbol as one nested document, written as JSON and read back."""
    from barrelscope.plans.risk import price_signals
    out = run_dir(spark, "state")
    kept = run_headline_stream(spark, root, out)
    windows = hl.window_sentiment(run_window_stream(spark, out, 10))
    signals = price_signals(spark, root)
    signals = write_and_reload(signals, os.path.join(out, "signals"))
    current = riskop.current_risk(signals)
    comps = riskop.risk_components(signals).join(current.select("symbol", "date"), ["symbol", "date"], "left_semi") \
        .groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct("component", "score", "weight", "effect"))).alias("component_scores"))
    quote = riskop.latest_quote(read_table(spark, root, "quote_ticks"), clean_bars(spark, root))
    latest_window = windows.groupBy("topic").agg(F.max_by(F.struct(*[c for c in windows.columns if c != "topic"]), "tick").alias("news"))
    inst = read_table(spark, root, "instruments").select("symbol", "topic")
    doc = (current.join(comps, "symbol", "left").join(quote, "symbol", "left").join(inst, "symbol", "left")
           .join(latest_window, "topic", "left")
           .select("symbol", "topic",
                   F.struct("date", "price", "risk_score", "risk_label", "components", "component_scores").alias("risk"),
                   F.struct("live_price", "live_time", "basis").alias("quote"), "news"))
    path = os.path.join(out, "snapshot")
    doc.write.mode("overwrite").json(path)
    return spark.read.schema(doc.schema).json(path)
