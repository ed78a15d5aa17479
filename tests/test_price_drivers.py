"""What moves prices: risk labels, headlines and macro series, against plain loops over the tables."""

import bisect
import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barrelscope.functions.ranking import grouped_median
from barrelscope.plans import live, news, prices, risk
from barrelscope.sources.tables import read_table


def closes(spark, root) -> dict:
    rows = prices.clean_bars(spark, root).select("symbol", "date", "close").toPandas().sort_values("date")
    return {s: (r.date.tolist(), r.close.tolist()) for s, r in rows.groupby("symbol")}


@pytest.fixture(params=["sf0001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_outcomes_after_risk_labels(spark, root):
    labels = {(r.symbol, r.date): r.risk_label for r in risk.risk_history(spark, root).collect()}
    want = {}
    for s, (days, close) in closes(spark, root).items():
        for h in (1, 5, 20):
            for i in range(len(days) - h):
                if close[i]:
                    want.setdefault((s, labels[s, days[i]], h), []).append(close[i + h] / close[i] - 1)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in risk.risk_label_outcomes(spark, root).collect()}
    assert got.keys() == want.keys() and want
    for key, moves in want.items():
        assert got[key] == pytest.approx((len(moves), 100 * np.mean(moves), 100 * min(moves), np.mean(np.array(moves) < 0)), abs=1e-9)


def test_moves_around_headlines(spark, root):
    topics, prints, want = {}, {}, {}
    for r in read_table(spark, root, "instruments").collect():
        topics.setdefault(r.topic, []).append(r.symbol)
    for r in read_table(spark, root, "quote_ticks").where("price > 0 and price < double('infinity')").orderBy("ts", "quote_id").collect():
        prints.setdefault(r.symbol, []).append((r.ts, r.price))

    def last(symbol, after, until):
        found = prints.get(symbol, [])
        i = bisect.bisect_right(found, until, key=lambda p: p[0]) - 1
        return found[i][1] if i >= 0 and found[i][0] > after else None

    for r in live.stream_dedupe_score(spark, root).collect():
        for s in topics.get(r.topic, []):
            for h in (10, 120):
                span = dt.timedelta(minutes=h)
                before, after = last(s, r.arrived_at - span, r.arrived_at), last(s, r.arrived_at, r.arrived_at + span)
                if before and after:
                    want.setdefault((s, r.label, h), []).append(after / before - 1)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in live.headline_price_impact(spark, root).collect()}
    assert got.keys() == want.keys() and want
    for key, moves in want.items():
        m = np.array(moves)
        assert got[key] == pytest.approx((len(m), 100 * m.mean(), (m > 0).mean(), (m < 0).mean()), abs=1e-9)


def test_medians_of_groups(spark):
    rnd = random.Random(5)
    rows = [(g, rnd.choice([rnd.uniform(-3, 3), 1.5, None])) for g in range(9) for _ in range(rnd.randint(1, 30))] + [(10, None)]
    got = {r.g: r.x for r in grouped_median(spark.createDataFrame(rows, "g int, x double"), ["g"], "x").collect()}
    want = {g: np.median(v) for g in range(9) if (v := [x for k, x in rows if k == g and x is not None])}
    assert got == pytest.approx(want)


def test_sources_break_every_story_once(spark, root):
    first = {r.topic: r["count"] for r in news.dedupe_headlines(spark, root).groupBy("topic").count().collect()}
    rows = news.source_lead_times(spark, root)
    assert first == {r.topic: r.n for r in rows.groupBy("topic").agg(F.sum("broken").alias("n")).collect()}
    assert rows.where("exclusive > broken or broken > stories or (broken = stories) != (median_delay_minutes is null)").count() == 0
