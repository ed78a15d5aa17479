"""Rolling statistics against Spark's own sliding frames."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from barrelscope.functions.rolling import Frame, add_rolling
from barrelscope.functions.windows import rolling, series
from barrelscope.operators.features import technical_features


def test_equal_to_sliding_frames_without_them(spark, capsys):
    rows = spark.range(600).selectExpr("concat('s', id % 3) symbol", "date_add(date'2020-01-01', int(id)) date",
                                       "if(id % 7 = 1, null, if(id < 90, 0.1, rand(5) * 100)) x").localCheckpoint()
    frames = [Frame("avg", "x", 20, 5), Frame("stddev", "x", 20, 1), Frame("min", "x", 5, 2), Frame("max", "x", 30, 10), Frame("avg", "x", 3)]
    aggs = {"avg": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
    found = add_rolling(rows, frames)
    expected = rows.withColumns({f.name: rolling(aggs[f.kind], "x", series(), f.rows, f.least) for f in frames})
    assert found.count() == 600 and found.exceptAll(expected).isEmpty()
    found.explain()
    assert "Window" not in capsys.readouterr().out


def test_lagged_and_weighted_frames(spark):
    x = pd.Series([(i * 37 % 101) / 7 for i in range(1500)])
    rows = spark.createDataFrame([("S", dt.date(2020, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(x)], "symbol string, date date, x double")
    lagged, mean = Frame("max", "x", 5, 2, 1), Frame("ewma", "x", 9, 1)
    nested = Frame("ewma", mean.name, 26, 1)
    found = add_rolling(rows, [lagged, mean, nested]).orderBy("date").toPandas()
    pd.testing.assert_series_equal(found[lagged.name], x.rolling(5, 2).max().shift(1), check_names=False)
    expected = x.ewm(span=9, adjust=False).mean()
    pd.testing.assert_series_equal(found[mean.name], expected, check_names=False, rtol=1e-11)
    pd.testing.assert_series_equal(found[nested.name], expected.ewm(span=26, adjust=False).mean(), check_names=False, rtol=1e-11)


def test_features_are_dealt_out_once(spark, capsys):
    bars = spark.createDataFrame([], "symbol string, date date, open double, high double, low double, close double, volume double")
    technical_features(bars, spark.createDataFrame([], "symbol string, companion string")).explain()
    series_steps = capsys.readouterr().out.split("BroadcastExchange")[0].split("FlatMapGroupsInArrow")
    assert len(series_steps) == 2 and "Exchange" not in series_steps[0] and "Window" not in series_steps[0]
