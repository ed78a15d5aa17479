"""Headline statistics on a few scored headlines, invented for these tests."""

import datetime as dt

import pytest

from barrelscope.operators import news

D1, D2 = dt.date(2026, 7, 1), dt.date(2026, 7, 2)
SCORED = ("topic string, seq long, date date, source string, headline string, consensus_score double, "
          "consensus_label string, agreement string, dict_score double, rule_score double, ml_score double")


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame([
        ("oil", 1, D1, "A", "Oil up", 0.5, "bullish", "3/3", 0.1, 0.2, None),
        ("oil", 2, D1, "B", "Oil down", -0.3, "bearish", "2/3", 0.85, 0.2, None),
        ("oil", 3, D1, "A", "Oil flat", 0.0, "neutral", "3/3", 0.0, 0.2, None),
        ("oil", 4, D2, "A", "Oil up again", 0.4, "bullish", "3/3", -0.4, 0.2, None),
        ("gas", 5, D1, "C", "Gas flat", 0.02, "neutral", "3/3", 0.16, 0.2, None)], SCORED).cache()


def test_daily_index(scored):
    got = {(r.topic, r.date): r for r in news.daily_index(scored).collect()}
    first, second = got["oil", D1], got["oil", D2]
    assert (first.mean_sentiment, first.median_sentiment, first.sentiment_std) == (0.0667, 0.0, 0.4041)
    assert (first.max_sentiment, first.min_sentiment, first.sentiment_range, first.headline_count) == (0.5, -0.3, 0.8, 3)
    assert (first.bullish_pct, first.bearish_pct, first.neutral_pct, first.sentiment_delta) == (0.3333, 0.3333, 0.3333, None)
    assert second.sentiment_delta == pytest.approx(0.3333) and second.sentiment_ma3 == pytest.approx(0.23335, abs=1e-4)
    assert second.sentiment_std == 0.0 and len(got) == 3


def test_trend_compares_with_the_fifth_last_row(spark):
    paths = {"up": [0.0, 0.9, 0.9, 0.9, 0.2], "down": [0.5, 0.0, 0.0, 0.0, 0.0, 0.3, -0.2], "same": [0.0, 0.5, 0.5, 0.5, 0.1], "short": [0.0] * 4}
    rows = [(t, D1 + dt.timedelta(2 * i), v) for t, values in paths.items() for i, v in enumerate(values)]
    got = {r.topic: (r.change, r.trend) for r in news.sentiment_trend(spark.createDataFrame(rows, "topic string, date date, mean_sentiment double")).collect()}
    assert got == {"up": (0.2, "IMPROVING"), "down": (-0.2, "DETERIORATING"), "same": (0.1, "STABLE")}


def test_label_and_agreement_shares(scored):
    labels = {(r.topic, r.label): (r.headlines, r.percent) for r in news.label_distribution(scored).collect()}
    assert labels == {("oil", "bullish"): (2, 50.0), ("oil", "bearish"): (1, 25.0), ("oil", "neutral"): (1, 25.0),
                      ("gas", "bullish"): (0, 0.0), ("gas", "bearish"): (0, 0.0), ("gas", "neutral"): (1, 100.0)}
    agreed = {(r.topic, r.agreement): (r.headlines, r.percent) for r in news.agreement_distribution(scored).collect()}
    assert agreed == {("oil", "3/3"): (3, 75.0), ("oil", "2/3"): (1, 25.0), ("gas", "3/3"): (1, 100.0)}


def test_corpus_summary(scored):
    got = {r.topic: tuple(r)[1:] for r in news.corpus_summary(scored).collect()}
    assert got == {"oil": (4, D1, D2, 2, 0.15, 2, 1, 1, "BULLISH"), "gas": (1, D1, D1, 1, 0.02, 0, 0, 1, "NEUTRAL")}


def test_histogram_lists_every_bin(scored):
    got = {(r.method, r.band, r.bin): r for r in news.score_histogram(scored).collect()}
    full = {k: r.headlines for k, r in got.items() if r.headlines}
    assert full == {("dict_score", "bullish", 1): 1, ("dict_score", "bullish", 2): 1, ("dict_score", "bullish", 15): 1,
                    ("dict_score", "neutral", 1): 1, ("dict_score", "bearish", 1): 1, ("rule_score", "bullish", 1): 5}
    assert len(got) == 15 + 5 + 15 + 15 and (got["dict_score", "bullish", 7].lo, got["dict_score", "bullish", 7].hi) == (0.1, 0.85)


def test_extremes_and_sources(scored):
    ends = {(r.topic, r.end, r["rank"]): r.seq for r in news.extreme_headlines(scored, k=2).collect()}
    assert ends == {("oil", "top", 1): 1, ("oil", "top", 2): 4, ("oil", "bottom", 1): 2, ("oil", "bottom", 2): 3,
                    ("gas", "top", 1): 5, ("gas", "bottom", 1): 5}
    once = news.extreme_headlines(scored, k=15).collect()
    assert sorted(r.seq for r in once) == [1, 2, 3, 4, 5] and {r.end for r in once} == {"top"}
    assert [tuple(r) for r in news.source_sentiment(scored).collect()] == [("oil", 1, "A", 0.3, 3)]


def test_sketched_counts_are_exact_for_few_rows(spark):
    at = dt.datetime(2026, 7, 1, 12)
    rows = [(1, "oil", "A", at, "Oil rises on supply"), (1, "oil", "A", at, "Oil rises on supply"), (2, "oil", "B", at, " OIL rises on supply"),
            (3, "oil", "B", at, "Something else"), (4, "oil", "C", at, None)]
    got = news.approx_source_counts(spark.createDataFrame(rows, "seq long, topic string, source string, arrived_at timestamp, headline string")).collect()
    assert [(r.headlines, r.sources, r.stories) for r in got] == [(3, 2, 2)]


def test_newest_rows(spark):
    bars = spark.createDataFrame([("S", D1, 1.0), ("S", D2, 2.0), ("T", D1, 3.0)], "symbol string, date date, close double")
    at = dt.datetime(2026, 7, 1, 12)
    heads = spark.createDataFrame([("oil", 1, at, "a"), ("oil", 2, at, "b")], "topic string, seq long, ts timestamp, headline string")
    got = {(r.kind, r.item, r["rank"]): r.value or r.text for r in news.tail_rows(bars, heads, 1, 1).collect()}
    assert got == {("bar", "S", 1): 2.0, ("bar", "T", 1): 3.0, ("headline", "oil", 1): "b"}
