"""Window features against pandas on small made-up series, and their boundary cases."""

import datetime as dt
from functools import reduce

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from barrelscope.operators import features as feat


def series_frame(spark, closes, symbol="S1", start=dt.date(2024, 1, 1)):
    rows = [(symbol, start + dt.timedelta(days=i), float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, date date, close double")


def test_rsi_boundaries(spark):
    up = feat.add_rsi(series_frame(spark, range(1, 16))).orderBy("date").toPandas()
    assert up["rsi_14"].iloc[:13].isna().all()
    assert up["rsi_14"].iloc[13] == 100.0
    flat = feat.add_rsi(series_frame(spark, [5.0] * 15)).toPandas()
    assert flat["rsi_14"].isna().all()


def test_macd_start(spark):
    m = feat.add_macd(series_frame(spark, [10, 11])).orderBy("date").toPandas()
    a = 2 / 13
    e12 = [10.0, (1 - a) * 10 + a * 11]
    b = 2 / 27
    e26 = [10.0, (1 - b) * 10 + b * 11]
    assert m["macd"].tolist() == pytest.approx([e12[0] - e26[0], e12[1] - e26[1]])


def test_macd_matches_pandas_over_many_blocks(spark):
    closes = {s: 50 * np.exp(np.cumsum(np.random.default_rng(n).normal(0, 0.02, rows))) for n, (s, rows) in enumerate([("A", 1700), ("B", 540), ("C", 541), ("D", 1)])}
    df = reduce(DataFrame.union, [series_frame(spark, c, s) for s, c in closes.items()])
    got = feat.add_macd(df.repartition(3)).orderBy("symbol", "date").toPandas()
    for s, c in closes.items():
        macd = pd.Series(c).ewm(span=12, adjust=False).mean() - pd.Series(c).ewm(span=26, adjust=False).mean()
        rest = macd - macd.ewm(span=9, adjust=False).mean()
        found = got[got.symbol == s]
        np.testing.assert_allclose(found.macd, macd, rtol=0, atol=1e-11)
        np.testing.assert_allclose(found.macd_histogram, rest, rtol=0, atol=1e-11)


def test_windows_match_pandas(spark):
    rng = np.random.default_rng(7)
    closes = 50 * np.exp(np.cumsum(rng.normal(0, 0.02, 320)))
    df = series_frame(spark, closes)
    out = feat.add_bollinger(feat.add_volatility(feat.add_moving_averages(feat.add_returns(df))))
    out = feat.add_lagged_features(out)
    got = out.orderBy("date").toPandas()
    p = pd.Series(closes)
    r = p / p.shift(1) - 1
    exp = pd.DataFrame({
        "return_5d": p / p.shift(5) - 1,
        "ma_50": p.rolling(50).mean(),
        "ma_200": p.rolling(200).mean(),
        "volatility_20d": r.rolling(20).std() * np.sqrt(252),
        "bb_middle": p.rolling(20).mean(),
        "bb_upper": p.rolling(20).mean() + 2 * p.rolling(20).std(),
        "volatility_5d_lag1": (r.rolling(5, min_periods=3).std() * np.sqrt(252)).shift(1),
        "price_pctl_20d": ((p - p.rolling(20, min_periods=10).min()) /
                           (p.rolling(20, min_periods=10).max() - p.rolling(20, min_periods=10).min())).shift(1),
        "return_zscore_20d": ((r - r.rolling(20, min_periods=10).mean()) / r.rolling(20, min_periods=10).std()).shift(1),
        "target_return_1d": r.shift(-1),
    })
    for c in exp.columns:
        np.testing.assert_allclose(got[c].astype(float).to_numpy(), exp[c].to_numpy(), rtol=1e-9, atol=1e-12,
                                   equal_nan=True, err_msg=c)


def test_symbols_do_not_affect_each_other(spark):
    a = series_frame(spark, [1, 2, 3, 5, 8, 13, 21, 34], "A")
    b = series_frame(spark, [100, 90, 80, 70, 60, 50, 40, 30], "B")
    both = feat.add_rsi(feat.add_returns(a.unionByName(b))).filter("symbol = 'A'").orderBy("date").toPandas()
    alone = feat.add_rsi(feat.add_returns(a)).orderBy("date").toPandas()
    pd.testing.assert_frame_equal(both.reset_index(drop=True), alone.reset_index(drop=True))


def test_appending_rows_changes_only_target(spark):
    closes = list(np.linspace(10, 30, 260))
    short = feat.add_lagged_features(feat.add_moving_averages(feat.add_returns(series_frame(spark, closes))))
    longer = feat.add_lagged_features(feat.add_moving_averages(feat.add_returns(series_frame(spark, closes + [31.0, 29.0]))))
    s = short.orderBy("date").toPandas().drop(columns=["target_return_1d"])
    l = longer.orderBy("date").toPandas().drop(columns=["target_return_1d"]).iloc[:len(s)]
    pd.testing.assert_frame_equal(s.reset_index(drop=True), l.reset_index(drop=True))
