"""Risk score components and labels on hand-derived signal rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barrelscope.operators import risk

SIG_SCHEMA = ("symbol string, date date, price double, return_1d_pct double, return_5d_pct double, "
              "return_20d_pct double, trend string, rsi double, volatility_pct double, macd_hist double, "
              "spread double, vix double")


def signals(spark, rows):
    return spark.createDataFrame(rows, SIG_SCHEMA)


def test_price_risk_example(spark):
    s = signals(spark, [("A", dt.date(2024, 1, 2), 50.0, 0.1, -2.5, 1.0, "UP", 65.0, 20.0, 0.05, None, 27.0)])
    h = risk.risk_history(s).collect()[0]
    assert (h["risk_score"], h["risk_label"], h["components"]) == (0.3588, "LOW-MODERATE", 5)
    comps = {r["component"]: (r["score"], r["weight"], r["effect"]) for r in risk.risk_components(s).collect()}
    assert comps == {"trend": (1.0, 0.3, "up"), "rsi": (0.3, 0.15, "up"), "macd": (0.5, 0.15, "up"),
                     "return": (-0.5, 0.15, "down"), "vix": (-0.4, 0.1, "down")}


def test_no_signals_is_no_data(spark):
    s = signals(spark, [("A", dt.date(2024, 1, 2), 50.0, None, None, None, None, None, None, 0.0, None, None)])
    h = risk.risk_history(s).collect()[0]
    assert h["components"] == 1  # the MACD histogram exists from the first row
    s = signals(spark, [("A", dt.date(2024, 1, 2), 50.0, None, None, None, None, None, None, None, None, None)])
    h = risk.risk_history(s).collect()[0]
    assert (h["risk_score"], h["risk_label"], h["components"]) == (0.0, "NO DATA", 0)


def test_news_weight_fallbacks(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(12)]
    ret = spark.createDataFrame([("A", d, 0.01 * (i % 3)) for i, d in enumerate(days)],
                                "symbol string, date date, return_1d double")
    inst = spark.createDataFrame([("A", "t")], "symbol string, topic string")
    nine = spark.createDataFrame([("t", d, float(i)) for i, d in enumerate(days[:10])],
                                 "topic string, date date, mean_sentiment double")
    w = risk.news_weight(ret, nine, inst).collect()[0]
    assert (w["pairs"], w["weight"], w["basis"]) == (9, 0.1, "estimated")
    const = spark.createDataFrame([("t", d, 0.2) for d in days], "topic string, date date, mean_sentiment double")
    w = risk.news_weight(ret, const, inst).collect()[0]
    assert (w["weight"], w["basis"]) == (0.1, "estimated")


def test_global_rank_is_dense_and_ordered(spark):
    from barrelscope.functions.ranking import global_rank
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v"))
    ranked = global_rank(df, [F.col("v").desc()], partitions=7).toPandas().sort_values("rank")
    assert ranked["rank"].tolist() == list(range(1, 1001))
    assert ranked["v"].tolist() == sorted(ranked["v"], reverse=True)
