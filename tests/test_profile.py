"""Missing values, constant columns, correlations and model inputs of a small feature table."""

import datetime as dt

import numpy as np
import pytest

from barrelscope.operators import profile


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(3)
    rows = []
    for symbol, n in (("S", 120), ("T", 30)):
        for i in range(n):
            x = float(rng.normal())
            rows.append((symbol, dt.date(2026, 1, 1) + dt.timedelta(i), None if i == 3 else x, 7.0, float("nan") if i < 2 else float(rng.normal()), 2 * x + 0.1 * float(rng.normal())))
    return spark.createDataFrame(rows, "symbol string, date date, driver double, same double, noise double, target_return_1d double").cache()


def test_missing_values(table):
    got = {(r.symbol, r.column): (r.rows, r.nulls) for r in profile.null_profile(table).collect()}
    assert got["S", "driver"] == (120, 1) and got["T", "noise"] == (30, 2) and got["S", "same"] == (120, 0) and got["S", "*"] == (120, 3)
    assert len(got) == 10


def test_constant_columns(table):
    assert sorted(map(tuple, profile.constant_columns(table).collect())) == [("S", "same", 7.0), ("T", "same", 7.0)]


def test_correlation_with_the_target(table):
    got = {r.column: r for r in profile.target_correlation(table.where("symbol = 'S' and not isnan(noise)")).collect()}
    data = table.where("symbol = 'S' and driver is not null and not isnan(noise)").toPandas()
    assert got["driver"].abs_corr == pytest.approx(abs(data.driver.corr(data.target_return_1d)))
    assert [got[c]["rank"] for c in ("target_return_1d", "driver", "noise", "same")] == [1, 2, 3, 4]
    assert got["same"].abs_corr is None and got["driver"].weak is False


def test_model_inputs(table):
    assert profile.feature_names(table) == ["driver", "same", "noise"]
    rows = sorted(profile.training_matrix(table).collect(), key=lambda r: r.date)
    assert {r.symbol for r in rows} == {"S"} and [r.holdout for r in rows] == [False] * 100 + [True] * 20
    assert rows[50].features[1] == 7.0 and len(rows[50].features) == 3
