"""Correlations and reactions to supply reports, against plain pandas loops."""

import datetime as dt
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from barrelscope.operators.correlation import yearly_correlations
from barrelscope.plans import prices
from barrelscope.sources.tables import read_table


def made_up_returns() -> pd.DataFrame:
    """Series over two years with gaps; one never changes, one has a single day, two move together."""
    rnd = np.random.default_rng(4)
    days = pd.date_range("2024-06-01", "2025-06-01", freq="B").date
    base, found = rnd.normal(0, 0.02, len(days)), []
    for k in range(14):
        values = base * (k % 3) + rnd.normal(0, 0.01, len(days)) if k < 11 else np.full(len(days), 0.1) if k < 13 else base * 2 + 5
        keep = rnd.random(len(days)) < (0.8 if k else 0.004)
        found.append(pd.DataFrame({"symbol": f"S{k:02d}", "date": days[keep], "return_1d": values[keep]}))
    return pd.concat(found)


def brute_correlations(returns: pd.DataFrame) -> dict:
    wide, found = returns.pivot(index="date", columns="symbol", values="return_1d"), {}
    for year, rows in wide.groupby([d.year for d in wide.index]):
        for a, b in combinations(sorted(rows), 2):
            both = rows[[a, b]].dropna()
            if len(both):
                flat = len(both) < 2 or both[a].nunique() < 2 or both[b].nunique() < 2
                found[a, b, year] = (len(both), None if flat else np.corrcoef(both[a], both[b])[0, 1])
    return found


def assert_same(got, want):
    got = {(r.symbol, r.other, r.year): (r.days, r.correlation) for r in got.collect()}
    assert {k: (d, c is None) for k, (d, c) in got.items()} == {k: (d, c is None) for k, (d, c) in want.items()}
    assert all(got[k][1] == pytest.approx(c, abs=1e-9) for k, (_, c) in want.items() if c is not None)


@pytest.mark.parametrize("block", [128, 3])
def test_correlations_of_made_up_returns(spark, block):
    returns = made_up_returns()
    df = spark.createDataFrame(returns, "symbol string, date date, return_1d double")
    assert_same(yearly_correlations(df, block), brute_correlations(returns))
    assert yearly_correlations(df.limit(0)).count() == 0


def test_correlations_of_delivered_bars(spark, odd):
    returns = prices.price_returns(spark, odd).select("symbol", "date", "return_1d").toPandas()
    assert_same(prices.market_correlations(spark, odd), brute_correlations(returns))
