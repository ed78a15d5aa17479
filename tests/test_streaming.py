"""Streams equal their batch twins across micro-batch sizes and restarts."""

import datetime as dt
import os
import shutil
import tempfile
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barrelscope.functions.storage import part_folders
from barrelscope.plans import live
from barrelscope.sources.tables import SCHEMAS, read_table
from barrelscope.streaming import headlines as hl


def land_feed(src_root: str, parts: int, first: int = 0, last: int | None = None, folder: str | None = None) -> str:
    """Copy news_items into ``parts`` arrival-ordered files (a feed landing folder)."""
    table = pq.read_table(os.path.join(src_root, "news_items.parquet")).to_pandas().sort_values("seq", kind="mergesort")
    folder = folder or tempfile.mkdtemp(prefix="feed-")
    os.makedirs(os.path.join(folder, "news_items"), exist_ok=True)
    bounds = [round(i * len(table) / parts) for i in range(parts + 1)]
    for k in range(first, parts if last is None else last):
        part = table.iloc[bounds[k]:bounds[k + 1]]
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), os.path.join(folder, "news_items", f"part-{k:03d}.parquet"))
        time.sleep(0.05)
    return folder


def batch_kept(spark, root):
    return hl.dedupe_and_score_batch(read_table(spark, root, "news_items")).toPandas()


def key(df: pd.DataFrame) -> pd.DataFrame:
    return df[["topic", "seq", "score", "label"]].sort_values(["topic", "seq"]).reset_index(drop=True)


def test_stream_equals_batch_in_small_batches(spark, sf0001):
    feed = land_feed(sf0001, 4)
    out = tempfile.mkdtemp(prefix="live-")
    kept = live.run_headline_stream(spark, feed, out, max_files=1).toPandas()
    expected = batch_kept(spark, sf0001)
    pd.testing.assert_frame_equal(key(kept), key(expected))


def test_restart_neither_loses_nor_repeats(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="feed-")
    land_feed(sf0001, 4, 0, 2, folder)
    out = tempfile.mkdtemp(prefix="live-")
    live.run_headline_stream(spark, folder, out, max_files=1)
    land_feed(sf0001, 4, 2, 4, folder)
    kept = live.run_headline_stream(spark, folder, out, max_files=1).toPandas()
    assert not kept.duplicated(["topic", "seq"]).any()
    pd.testing.assert_frame_equal(key(kept), key(batch_kept(spark, sf0001)))
    again = live.run_headline_stream(spark, folder, out, max_files=1).toPandas()
    assert len(again) == len(kept)


def brute_windows(kept: pd.DataFrame, cadence: int, window: int = 120) -> dict:
    """(topic, tick) -> statistics, by picking every window's headlines from the whole table."""
    step, found = pd.Timedelta(minutes=cadence), {}
    last = kept.arrived_at.max().ceil(step)
    for topic, rows in kept.groupby("topic"):
        for tick in {t for a, p in zip(rows.arrived_at, rows.ts) for t in pd.date_range(max(a, p).floor(step), p + pd.Timedelta(minutes=window), freq=step)}:
            own = rows[(rows.arrived_at <= tick) & (rows.ts < tick) & (rows.ts >= tick - pd.Timedelta(minutes=window))]
            if len(own) and tick <= last:
                s = own.score
                found[topic, tick] = (len(own), s.mean(), s.median(), s.std(ddof=0), (own.label == "bullish").mean(), (own.label == "neutral").mean(),
                                      own.sort_values("seq").headline.tolist()[-3:])
    return found


@pytest.mark.parametrize("cadence", [10, 15])
def test_windows_from_summaries_match_the_headlines(spark, sf0001, cadence):
    out = tempfile.mkdtemp(prefix="live-")
    kept = live.run_headline_stream(spark, land_feed(sf0001, 3), out, max_files=1).toPandas()
    got = live.run_window_stream(spark, out, cadence).collect()
    want = brute_windows(kept, cadence)
    assert {(r.topic, pd.Timestamp(r.tick)) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        n, mean, median, std, bullish, neutral, last = want[r.topic, pd.Timestamp(r.tick)]
        assert r.headline_count == n and [h.headline for h in r["_last3"]] == last
        assert (r.mean_raw, r.median_raw, r.std_raw, r.bullish_raw, r.neutral_raw) == pytest.approx((mean, median, std, bullish, neutral), abs=1e-9)


FEED_SCHEMA = SCHEMAS["news_items"]
T = dt.datetime(2026, 7, 1, 10, 0)


def item(seq: int, published: int, arrived: int, text: str = "oil prices rise on strong demand") -> dict:
    """A made-up headline; times are minutes after T."""
    row = {f.name: None for f in FEED_SCHEMA} | {"seq": seq, "topic": "crude oil", "source": "s", "headline": f"{seq} {text}"}
    return row | {"published_at": T + dt.timedelta(minutes=published), "arrived_at": T + dt.timedelta(minutes=arrived)}


def deliver(spark, feed: str, rows: list[dict]) -> None:
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(feed, "news_items"))


def test_window_membership_rules(spark):
    feed, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="live-")
    deliver(spark, feed, [item(1, -5, -1), item(2, -200, -2), item(3, 0, 0), item(4, 300, 300)])
    live.run_headline_stream(spark, feed, out)
    got = {pd.Timestamp(r.tick): r.headline_count for r in live.run_window_stream(spark, out, 10).collect()}
    tick = lambda m: pd.Timestamp(T + dt.timedelta(minutes=m))
    # The second is too old on arrival; the third counts from the tick after it to the one two hours later.
    assert got == {tick(0): 1, **{tick(m): 2 for m in range(10, 111, 10)}, tick(120): 1}


def test_headline_dated_ahead_keeps_later_windows(spark):
    """The first is dated hours after its arrival."""
    feed, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="live-")
    for rows in ([item(1, 281, 0)], [item(2, 18, 20)], [item(3, 38, 40)]):
        deliver(spark, feed, rows)
        kept = live.run_headline_stream(spark, feed, out).toPandas()
    got = live.run_window_stream(spark, out, 10).collect()
    assert {(r.topic, pd.Timestamp(r.tick)): r.headline_count for r in got} == {k: v[0] for k, v in brute_windows(kept, 10).items()}
    counts = hl.counters(spark.read.parquet(*part_folders(spark, os.path.join(out, "counts")).values())).toPandas().sort_values("tick")
    assert counts.new_headlines.tolist() == [1, 0, 1, 0, 1] and counts.total_seen.tolist() == [1, 1, 2, 2, 3]


def market(folder: str) -> str:
    """The small tables of ``folder`` in a new one, where a headline feed can be delivered beside them."""
    root = tempfile.mkdtemp(prefix="market-")
    for name in ("instruments", "price_bars", "quote_ticks", "news_items"):
        shutil.copy(os.path.join(folder, f"{name}.parquet"), root)
    return root


FEED = [item(1, -3, 1), item(2, 1, 4, "crude slumps as recession fears deepen"), item(3, 5, 9, "oil crash, collapse and crisis"),
        item(4, 11, 12), item(5, 17, 20, "war fears: crude plunges"), item(6, 150, 155), item(7, 151, 155, "oil slump deepens, weak demand")]


@pytest.mark.parametrize("job", [live.stream_history_sink, live.live_sentiment_monitor, live.live_risk_alerts])
def test_any_split_into_runs_gives_the_same_rows(spark, sf0001, job):
    results = []
    for cuts in ([7], [2, 5, 7]):
        root, out, start = market(sf0001), tempfile.mkdtemp(prefix="live-"), 0
        for cut in cuts:
            deliver(spark, root, FEED[start:cut])
            got, start = job(spark, root, out=out), cut
        results.append(sorted(map(repr, got.collect())))
    assert results[0] == results[1]
    assert results[0] and len(set(results[0])) == len(results[0])


def test_alerts_are_changes_of_the_label(spark, sf0001):
    root = market(sf0001)
    deliver(spark, root, FEED[:4])
    deliver(spark, root, FEED[4:])
    history = live.stream_history_sink(spark, root).toPandas().sort_values(["symbol", "timestamp"])
    before = history.groupby("symbol")[["risk_label", "risk_score"]].shift()
    changed = history[before.risk_label.notna() & (before.risk_label != history.risk_label)]
    want = set(zip(changed.symbol, changed.timestamp, before.risk_label[changed.index], changed.risk_label, before.risk_score[changed.index]))
    out = tempfile.mkdtemp(prefix="live-")
    alerts = live.live_risk_alerts(spark, root, out, max_files=1).toPandas()
    assert set(zip(alerts.symbol, alerts.tick, alerts.previous_label, alerts.risk_label, alerts.previous_score)) == want and len(want) == len(alerts) > 0
    # All but those of the open last cycle were stored while the stream ran.
    stored = spark.read.parquet(*part_folders(spark, os.path.join(out, "alerts")).values()).count()
    assert stored == (alerts.tick < history.timestamp.max()).sum()


def test_dashboard_holds_the_whole_window(spark, sf0001):
    root = market(sf0001)
    deliver(spark, root, FEED)
    state = {r.symbol: r for r in live.dashboard_state(spark, root).collect()}
    history = live.stream_history_sink(spark, root).toPandas()
    last = history[history.timestamp == history.timestamp.max()].set_index("symbol")
    assert set(state) == set(last.index)
    for symbol, r in state.items():
        assert (r.risk_score, r.risk_label, r.news_weight) == tuple(last.loc[symbol, ["risk_score", "risk_label", "news_weight"]])
        parts = {c.component: (c.score, c.weight) for c in r.components}
        if parts:
            assert r.risk_score == pytest.approx(sum(s * w for s, w in parts.values()) / sum(w for _, w in parts.values()), abs=2e-3)
        assert ("news" in parts) == bool(r.news_count) and r.news_count == len(r.headlines)
    oil = state["WTX"]
    assert [h.headline[0] for h in oil.headlines] == ["7", "6"] and oil.news_bullish_pct + oil.news_bearish_pct == 1.0
    feed = live.headline_feed(spark, root, as_of=T + dt.timedelta(minutes=160)).collect()
    assert [(r["rank"], r.headline[0]) for r in sorted(feed, key=lambda r: r["rank"])] == [(1, "7"), (2, "6")]
    assert [r.headline[0] for r in live.headline_feed(spark, root, T + dt.timedelta(minutes=160), label="bearish").collect()] == ["7"]


def test_print_sent_again_days_later_counts_once(spark):
    t = dt.datetime(2026, 12, 1, 10, 0)
    schema = SCHEMAS["quote_ticks"]
    row = lambda q, day, price: {"quote_id": q, "symbol": "X", "ts": t, "received_at": t + dt.timedelta(days=day), "price": price, "size": 1, "venue": "v"}
    feed, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="quotes-")
    for rows in ([row(1, 0, 5.0), row(1, 0, 5.0), row(2, 0, -1.0)], [row(3, 1, 6.0)], [row(1, 9, 5.0)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(feed, "quote_ticks"))
        state = live.run_quote_stream(spark, feed, out)
    r = state.first()
    assert (r.prints, r.bad_prints, r["_last"].quote_id) == (3, 1, 3)


def test_tables_of_part_files_are_streamed(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="parts-")
    for name in ("quote_ticks", "news_items"):
        table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        os.makedirs(os.path.join(folder, f"{name}.parquet"))
        for k, start in enumerate(range(0, len(table), len(table) // 2 + 1)):
            pq.write_table(table.slice(start, len(table) // 2 + 1), os.path.join(folder, f"{name}.parquet", f"part-{k}.parquet"))
    quotes = [live.stream_latest_quote(spark, root).toPandas().sort_values("symbol").reset_index(drop=True) for root in (folder, sf0001)]
    assert len(quotes[0])
    pd.testing.assert_frame_equal(*quotes)
    kept = live.stream_dedupe_score(spark, folder).toPandas()
    pd.testing.assert_frame_equal(key(kept), key(batch_kept(spark, sf0001)))
