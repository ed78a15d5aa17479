"""Week-over-week supply changes, against a brute-force pandas computation."""

import datetime as dt
import math

import pandas as pd
import pytest

from barrelscope.operators.supply import weekly_changes
from barrelscope.sources.tables import read_table
from tests.helpers import assert_frames_match

KEY = ["dataset", "area", "process", "units"]


def brute_force(records: pd.DataFrame) -> pd.DataFrame:
    rows = {}
    for r in records.itertuples():
        attrs = dict(r.attrs) if r.attrs is not None else {}
        try:
            period = dt.date.fromisoformat(r.period) if r.period is not None else None
        except ValueError:
            period = None
        if r.value is None or (isinstance(r.value, float) and math.isnan(r.value)) or period is None:
            continue
        key = (r.dataset, attrs.get("duoarea"), attrs.get("process"), attrs.get("units"), period)
        rank = (pd.Timestamp(r.fetched_at), r.payload_id, r.value)
        if key not in rows or rank > rows[key]:
            rows[key] = rank
    out = []
    for key, (_, _, value) in rows.items():
        week_before = key[:4] + (key[4] - dt.timedelta(days=7),)
        prev = rows[week_before][2] if week_before in rows else None
        change = None if prev is None else value - prev
        pct = None if prev is None or prev == 0 else round(change * 100.0 / abs(prev), 2)
        out.append(key + (value, prev, change, pct))
    return pd.DataFrame(out, columns=KEY + ["period", "value", "prev_value", "change", "pct_change"])


def records_frame(spark, rows):
    return spark.createDataFrame(
        rows, "payload_id long, dataset string, position int, period string, value double, "
              "attrs map<string,string>, fetched_at timestamp")


def test_made_up_reports(spark):
    t1, t2 = dt.datetime(2026, 1, 20, 9), dt.datetime(2026, 1, 27, 9)
    a = {"duoarea": "R10", "process": "SAE", "units": "MBBL"}
    b = {"duoarea": "R20", "process": "SAE", "units": "MBBL"}
    # Made-up reports: a revision of week 2 in a later fetch, a gap before week 5, a missing
    # value, a bad period, a zero base and a second area.
    rows = [(1, "crude_stocks", 0, "2026-01-01", 100.0, a, t1), (1, "crude_stocks", 1, "2026-01-08", 110.0, a, t1),
            (2, "crude_stocks", 0, "2026-01-08", 120.0, a, t2), (2, "crude_stocks", 1, "2026-01-15", None, a, t2),
            (2, "crude_stocks", 2, "2026-01-29", 90.0, a, t2), (2, "crude_stocks", 3, "not a date", 5.0, a, t2),
            (3, "crude_stocks", 0, "2026-01-01", 0.0, b, t1), (3, "crude_stocks", 1, "2026-01-08", 4.0, b, t1)]
    df = records_frame(spark, rows)
    got = weekly_changes(df).toPandas()
    want = brute_force(df.toPandas())
    assert len(got) == 5
    assert_frames_match(got, want, KEY + ["period"])
    revised = got[(got["area"] == "R10") & (got["period"] == dt.date(2026, 1, 8))].iloc[0]
    assert revised["value"] == 120.0 and revised["change"] == 20.0 and revised["pct_change"] == 20.0
    zero_base = got[(got["area"] == "R20") & (got["period"] == dt.date(2026, 1, 8))].iloc[0]
    assert zero_base["change"] == 4.0 and pd.isna(zero_base["pct_change"])
