"""Regime inputs, rules, choice of method and statistics on hand-made rows."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from barrelscope.operators import regimes

DAY = lambda i: dt.date(2026, 1, 1) + dt.timedelta(i)


def test_inputs_match_pandas(spark):
    rng = np.random.default_rng(4)
    close = pd.Series(50 * np.exp(np.cumsum(rng.normal(0, 0.02, 300))))
    rows = spark.createDataFrame([("S", DAY(i), float(c), 50.0) for i, c in enumerate(close)] + [("T", DAY(i), 1.0 + i, 50.0) for i in range(140)],
                                 "symbol string, date date, close double, rsi_14 double")
    vix = spark.createDataFrame([(DAY(i), 20.0) for i in range(300) if i != 250], "date date, close double")
    got = regimes.regime_features(rows, vix).toPandas().set_index("date").sort_index()
    assert set(got.symbol) == {"S"}  # T has fewer than 100 complete rows
    assert DAY(250) not in got.index and len(got) == 300 - 49 - 1
    i = 280
    r = close.pct_change()
    mean = close.rolling(200).mean()[i]
    want = {"return_1d": r[i], "return_20d": close[i] / close[i - 20] - 1, "volatility_20d": r.rolling(20).std()[i] * 252 ** 0.5,
            "drawdown": close[i] / close.rolling(252).max()[i] - 1, "price_vs_ma200": close[i] / mean - 1}
    assert {k: got.loc[DAY(i), k] for k in want} == pytest.approx(want)


def test_rules(spark):
    rows = [(-0.21, 0.1, 0.1, 0.1), (-0.1, 0.46, 0.1, 0.1), (-0.20, 0.45, 0.1, 0.1), (0.0, 0.1, 0.1, 0.0), (0.0, 0.1, -0.1, 0.1)]
    df = spark.createDataFrame([("S", DAY(i), *r) for i, r in enumerate(rows)], "symbol string, date date, drawdown double, volatility_20d double, price_vs_ma200 double, return_20d double")
    assert [r.regime for r in regimes.rule_regimes(df).orderBy("date").collect()] == ["crisis", "crisis", "bull", "bear", "bear"]


def test_choice_of_method(spark):
    every = [(s, DAY(i)) for s in "ABC" for i in range(2)]
    hmm = [(s, d, "bull" if s == "A" else None, "ok" if s == "A" else "failed") for s, d in every]
    km = [(s, d, "bear") for s, d in every if s != "C"]
    keys = "symbol string, date date"
    got = regimes.primary_regime(spark.createDataFrame(every, keys), spark.createDataFrame(hmm, keys + ", regime string, status string"),
                                 spark.createDataFrame(km, keys + ", regime string"), spark.createDataFrame([(*k, "crisis") for k in every], keys + ", regime string"))
    assert {(r.symbol, r.method, r.primary_regime) for r in got.collect()} == {("A", "hmm", "bull"), ("B", "kmeans", "bear"), ("C", "rules", "crisis")}
    assert got.count() == 6


@pytest.fixture(scope="module")
def days(spark):
    values = [0.01, 0.02, 0.03, 0.04, 0.05, 1.0, -0.01, -0.03]
    features = spark.createDataFrame([("S", DAY(i), v, 0.2, -0.1) for i, v in enumerate(values)], "symbol string, date date, return_1d double, volatility_20d double, drawdown double")
    return features, spark.createDataFrame([("S", DAY(i), "bull" if i < 6 else "bear") for i in range(8)], "symbol string, date date, regime string")


def test_box_plot_numbers(days):
    got = {(r.regime, r.metric): r for r in regimes.regime_box_stats(*days).collect()}
    box = got["bull", "return_1d"]
    assert (box.n, box.outliers, box.whisker_low, box.whisker_high) == (6, 1, 0.01, 0.05)
    assert (box.q1, box.median, box.q3) == pytest.approx((0.0225, 0.035, 0.0475))
    near = {(r.regime, r.metric): r for r in regimes.approx_regime_quartiles(*days).collect()}
    assert set(near) == set(got) and near["bull", "return_1d"].median in (0.03, 0.04)


def test_breakdown_lists_every_regime(days):
    got = {r.regime: (r.days, r.percent, r.annual_return_pct, r.volatility_pct) for r in regimes.regime_breakdown(*days).collect()}
    assert got == {"bull": (6, 75.0, 4830.0, 20.0), "bear": (2, 25.0, -504.0, 20.0), "crisis": (0, 0.0, 0.0, 0.0)}


def test_current_regime(spark, days):
    primary = days[1].selectExpr("symbol", "date", "regime as primary_regime", "'hmm' as method")
    factors = spark.createDataFrame([("S", "bear", k, f"f{k}") for k in range(1, 8)], "symbol string, regime string, rank int, feature string")
    got = regimes.current_regime(primary, regimes.regime_episodes(days[1]), factors).first()
    assert (got.as_of, got.regime, got.streak, got.method) == (DAY(7), "bear", 2, "hmm")
    assert got.counts == {"bull": 6, "bear": 2, "crisis": 0} and got.top_factors == {"bear": ["f1", "f2", "f3", "f4", "f5"]}
