"""As-of alignment of macro observations to daily bars, against a brute-force pandas as-of."""

import datetime as dt

import pandas as pd
import pytest

from barrelscope.operators.align import macro_asof
from barrelscope.plans.prices import clean_bars
from barrelscope.sources import macro
from barrelscope.sources.tables import read_table
from tests.helpers import assert_frames_match

D = dt.date


def brute_force(bars: pd.DataFrame, obs: pd.DataFrame) -> pd.DataFrame:
    """For every bar and series, the observation with a value dated latest on or before the bar."""
    rows = []
    known = obs[obs["value"].notna()]
    groups = list(known.groupby("series_id"))
    for b in bars.itertuples():
        for sid, group in groups:
            before = group[group["obs_date"] <= b.date]
            if len(before):
                o = before.loc[before["obs_date"].idxmax()]
                rows.append((b.symbol, b.date, b.close, sid, o["frequency"], o["obs_date"], o["value"],
                             (b.date - o["obs_date"]).days))
    return pd.DataFrame(rows, columns=["symbol", "date", "close", "series_id", "frequency", "obs_date", "value",
                                       "age_days"])


def test_small_made_up_series(spark):
    bars = spark.createDataFrame(
        [("A", D(2026, 1, 5), 10.0), ("A", D(2026, 1, 6), 11.0), ("B", D(2026, 1, 6), 5.0),
         ("A", D(2026, 2, 2), 12.0), ("B", D(2026, 1, 1), 4.0)],
        "symbol string, date date, close double")
    # Monthly series with a missing value in February; a weekly series observed after the last bar;
    # a series with no value at all.
    obs = spark.createDataFrame(
        [("M", "M", D(2025, 12, 1), 1.5), ("M", "M", D(2026, 1, 1), 2.5), ("M", "M", D(2026, 2, 1), None),
         ("W", "W", D(2026, 1, 5), 7.0), ("W", "W", D(2026, 3, 2), 9.0),
         ("N", "D", D(2026, 1, 2), None)],
        "series_id string, frequency string, obs_date date, value double")
    got = macro_asof(bars, obs).toPandas()
    want = brute_force(bars.toPandas(), obs.toPandas())
    assert len(want) == 9
    assert_frames_match(got, want, ["symbol", "date", "series_id"])
