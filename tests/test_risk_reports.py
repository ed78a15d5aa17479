"""Signals, assessments, votes and as-of joins on hand-made rows."""

import datetime as dt

from barrelscope.operators import risk
from tests.test_risk import SIG_SCHEMA

D = [dt.date(2026, 7, d) for d in range(1, 10)]


def test_signals_are_rounded(spark):
    row = ("S", D[0], 70.126, 0.01234, -0.05, None, 2.0, 1.0, 55.55, 0.2346, 0.12345, -1.005, 17.25)
    df = spark.createDataFrame([row], "symbol string, date date, close double, return_1d double, return_5d double, return_20d double, ma_50 double, "
                               "ma_200 double, rsi_14 double, volatility_20d double, macd_histogram double, spread double, vix_close double")
    assert tuple(risk.price_signals(df).first()) == ("S", D[0], 70.13, 1.23, -5.0, None, "UP", 55.6, 23.5, 0.123, -1.01, 17.3)


def test_assessment_reads_the_latest_bar(spark):
    rows = [("S", D[0], 1.0, 2.0, 0.5, 80.0), ("S", D[1], 2.0, 1.0, 0.30, 70.0), ("T", D[0], 1.0, 2.0, 0.41, 29.9), ("U", D[0], None, None, None, None)]
    df = spark.createDataFrame(rows, "symbol string, date date, ma_50 double, ma_200 double, volatility_20d double, rsi_14 double")
    got = {r.symbol: (r.date, r.trend, r.vol_assessment, r.rsi_assessment) for r in risk.price_assessment(df).collect()}
    assert got == {"S": (D[1], "UPTREND (Golden Cross)", "MODERATE", "NEUTRAL"), "T": (D[0], "DOWNTREND (Death Cross)", "VERY HIGH", "OVERSOLD"),
                   "U": (D[0], None, None, None)}


def test_outlook_votes(spark):
    latest = spark.createDataFrame([("A", 6.0, "UP"), ("B", None, "DOWN"), ("C", None, None), ("D", 5.0, "UP"), ("E", -6.0, "UP")],
                                   "symbol string, return_20d_pct double, trend string")
    topics = spark.createDataFrame([("A", "oil"), ("B", "gas"), ("C", "none"), ("D", "gas"), ("E", "none")], "symbol string, topic string")
    corpus = spark.createDataFrame([("oil", 0.2), ("gas", 0.1)], "topic string, overall_score double")
    got = {r.symbol: (r.votes, r.outlook) for r in risk.outlook(latest, corpus, topics).collect()}
    assert got == {"A": (3, "BULLISH"), "B": (2, "BEARISH"), "C": (0, None), "D": (3, "BULLISH"), "E": (2, "NEUTRAL / MIXED")}


def _signal(symbol, date, price):
    return symbol, date, price, 0.0, 0.0, 0.0, "UP", 50.0, 20.0, 0.0, None, 20.0


def test_prints_see_only_earlier_days(spark):
    signals = spark.createDataFrame([_signal("S", D[0], 10.0), _signal("S", D[2], 12.0), _signal("T", D[0], 5.0)], SIG_SCHEMA)
    at = lambda d, h: dt.datetime(2026, 7, d, h)
    prints = [(1, "S", at(1, 9), 1.0), (2, "S", at(2, 9), 1.0), (3, "S", at(3, 9), 1.0), (4, "S", at(4, 0), 1.0), (5, "S", at(9, 9), None),
              (2, "S", at(2, 9), 1.0), (6, "U", at(9, 9), 1.0)]
    got = {r.quote_id: (r.signal_date, r.signal_price) for r in risk.asof_signals(
        spark.createDataFrame(prints, "quote_id long, symbol string, ts timestamp, price double"), signals).collect()}
    assert got == {1: (None, None), 2: (D[0], 10.0), 3: (D[0], 10.0), 4: (D[2], 12.0), 5: (D[2], 12.0), 6: (None, None)}


def test_ranking_puts_missing_data_last(spark):
    current = spark.createDataFrame([("A", D[0], 0.3, "LOW-MODERATE"), ("B", D[0], 0.0, "NO DATA"), ("C", D[0], -0.5, "HIGH"), ("D", D[0], 0.3, "LOW-MODERATE")],
                                    "symbol string, date date, risk_score double, risk_label string")
    names = spark.createDataFrame([("A", " Alpha ", "oil"), ("C", "Gamma", "gas")], "symbol string, name string, topic string")
    got = sorted((r["rank"], r.symbol, r.name) for r in risk.risk_ranking(current, names).select("rank", "symbol", "name").collect())
    assert [g[:2] for g in got] == [(1, "C"), (2, "A"), (3, "D"), (4, "B")]
