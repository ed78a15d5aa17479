"""Forecast baselines on made-up series: worked trend cases, weekday steps, ARIMA laws."""

import datetime as dt

import numpy as np
import pytest

from barrelscope.functions.models import BoostedTrees, arma_forecast, fit_arma


def bars(spark, closes, symbol="S", start=dt.date(2024, 1, 1)):
    rows = [(symbol, start + dt.timedelta(days=i), float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, date date, close double")


def test_arma_recovers_one_step_forecasts():
    rng = np.random.default_rng(3)
    phi = np.array([0.4, -0.2, 0.1, 0.05, -0.05])
    theta = np.array([0.3, 0.1])
    n = 3000
    e = rng.normal(0, 1, n)
    d = np.zeros(n)
    for t in range(5, n):
        d[t] = phi @ d[t - 5:t][::-1] + e[t] + theta @ e[t - 2:t][::-1]
    est_phi, est_theta, resid = fit_arma(d[:-1])
    ours = arma_forecast(d[:-1], est_phi, est_theta, resid, 1)[0]
    true = phi @ d[-6:-1][::-1] + theta @ e[-3:-1][::-1]
    assert abs(ours - true) <= 0.02 * max(1.0, abs(true)) + 0.1


def test_boosted_trees_planted_feature():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 12))
    y = 0.01 * x[:, 4]
    m = BoostedTrees(trees=200, depth=5, rate=0.05, row_sample=0.8, col_sample=0.8).fit(x[:500], y[:500])
    p = m.predict(x[500:])
    assert np.corrcoef(p, y[500:])[0, 1] > 0.9
    assert p.min() >= y[:500].min() - 1e-12 and p.max() <= y[:500].max() + 1e-12
    imp = m.importances()
    assert imp.argmax() == 4 and abs(imp.sum() - 1) < 1e-12


def test_trees_count_each_level_at_once(monkeypatch):
    calls, count = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda *a, **k: calls.append(1) or count(*a, **k))
    x = np.random.default_rng(3).normal(size=(500, 4))
    model = BoostedTrees(trees=10, depth=5).fit(x, x[:, 1])
    assert len(calls) <= 2 * 5 * 10 and model.importances().argmax() == 1


def test_trees_find_the_best_cut_and_add_up_only_the_smaller_siblings(monkeypatch):
    added, count = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda places, *a, **k: added.append(len(places)) or count(places, *a, **k))
    rng = np.random.default_rng(7)
    x, y = rng.normal(size=(1000, 10)), rng.normal(size=1000)
    model = BoostedTrees(trees=1, depth=5).fit(x, y)
    assert sum(added) < 5 * x.size
    errors = {}
    for feature, edges in enumerate(model.edges):
        for cut, edge in enumerate(edges):
            left = x[:, feature] < edge
            errors[feature, cut] = sum(((part - part.mean()) ** 2).sum() for part in (y[left], y[~left]))
    assert (model.forest[0].feature[0], model.forest[0].cut[0]) == min(errors, key=errors.get)


def test_models_grown_side_by_side_equal_single_ones():
    rng = np.random.default_rng(8)
    sets = [(x := rng.normal(size=(n, 6)), scale * x[:, k] + rng.normal(size=n)) for n, k, scale in ((300, 1, 1.0), (80, 4, 50.0), (7, 0, 0.0))]
    make = lambda: BoostedTrees(trees=20, depth=4, row_sample=0.8, col_sample=0.8)
    for (x, y), model in zip(sets, make().fit_each(sets)):
        alone = make().fit(x, y)
        assert np.array_equal(model.predict(x), alone.predict(x)) and np.array_equal(model.importances(), alone.importances())
