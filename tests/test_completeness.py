"""Which bars the feature and regime tables keep, also where a companion is unknown or never traded."""

import datetime as dt
import random

import pandas as pd
import pytest
from barrelscope.plans import prices


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """Made-up bars of 420 days: A has companion B, which lacks one day; C's is unknown, D's has no bars, B has none."""
    rnd, folder = random.Random(6), tmp_path_factory.mktemp("market")
    pairs = {"A": "B", "B": None, "C": "ZZZ", "D": "E", "E": None, "VLX": None}
    spark.createDataFrame([(s, f"{s}=F", c) for s, c in pairs.items()], "symbol string, ticker string, companion string") \
        .coalesce(1).write.parquet(f"{folder}/instruments.parquet")
    rows = []
    for name in [*"ABCD", "VLX"]:
            price = 100.0
            for day in range(420):
                price *= 1 + rnd.uniform(-0.03, 0.031)
                if (name, day) != ("B", 300):
                    rows.append((f"{name}=F", dt.date(2025, 1, 1) + dt.timedelta(days=day), price, price + 1, price - 1, price, 10.0, dt.datetime(2026, 3, 1)))
    spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, close double, volume double, loaded_at timestamp") \
        .coalesce(1).write.parquet(f"{folder}/price_bars.parquet")
    return str(folder)


def test_companions_without_bars_are_ignored(spark, market):
    table = prices.build_feature_table(spark, market).toPandas()
    counts = table.groupby("symbol").size().to_dict()
    # 199 first rows and the last one have no complete features; A also misses the day that its companion lacks.
    assert counts == {"A": 219, "B": 219, "C": 220, "D": 220, "VLX": 220}
    assert table[table.symbol.isin(["C", "D"])].spread.isna().all() and table[table.symbol == "A"].spread.notna().all()
