"""Payload parsing on small made-up payloads, including malformed ones, and table round trips."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from barrelscope.sources import macro, wide_csv
from barrelscope.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 12, 2, 12, 0, 0)


def payload_frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["fetched_payloads"])


# Made-up RSS bodies for the test: a normal feed, a truncated one and a non-XML error page.
RSS = ("<?xml version='1.0'?><rss><channel><title>t</title>"
       "<item><title>  Crude &amp; gas rally hard  </title><link> https://x.example/1 </link>"
       "<pubDate>Wed, 02 Dec 2026 10:00:00 GMT</pubDate><source url='u'>Wire A</source></item>"
       "<item><link>https://x.example/2</link></item>"
       "<item><title></title><pubDate>sometime soon</pubDate></item>"
       "<item><title><![CDATA[Oil <b>keeps</b> &amp; holds]]></title></item>"
       "</channel></rss>")


# Made-up news page for the test, with tags hidden in a script and a comment.
PAGE = """<html><head><script>var s = '<h3>script text that is long enough</h3>';</script>
<style>h3 { color: red }</style></head><body>
<!-- <h3>commented headline long enough to count</h3> -->
<h3 class="x"><span>Seaborne c</span> <b>rude hardly soars after cuts</b></h3>
<h3>Diesel margins crash &amp;amp; more trouble</h3>
<h3>short one</h3>
<a href="/n/1">Jet fuel never rebounds as supply tightens</a>
<a href="/n/2">Jet fuel never rebounds as supply tightens</a>
<a href="https://www.site.example/Article/9">Gold upswing as supply tightens fast</a>
<a href="/Article/10">Crude plunges on oversupply to new lows</a>
<a href="/video/11">Crude video clip about oversupply lows</a>
</body></html>"""


def test_macro_latest_revision(spark):
    cat = spark.createDataFrame([("GDPQ", "Output", "Q", "idx")], SCHEMAS["macro_series"])
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    obs = spark.createDataFrame([("GDPQ", dt.date(2023, 10, 1), "1.5", t1), ("GDPQ", dt.date(2023, 10, 1), " 1.7 ", t2),
                                 ("GDPQ", dt.date(2024, 1, 1), ".", t1), ("NOPE", dt.date(2024, 1, 1), "3", t1)],
                                SCHEMAS["macro_observations"])
    got = macro.resolve_macro(obs, cat).orderBy("obs_date").collect()
    assert [(r.obs_date, r.value) for r in got] == [(dt.date(2023, 10, 1), 1.7), (dt.date(2024, 1, 1), None)]


def test_wide_csv_round_trip(spark):
    rows = [("A_1", dt.date(2024, 1, 1), 1.0, 2.0, 0.5, 1.5, 1e-7), ("A_1", dt.date(2024, 1, 2), None, None, None, 1.25, None),
            ("B", dt.date(2024, 1, 2), 3.0, 4.0, 2.0, 3.3333333333333335, 12345678.9)]
    bars = spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, close double, volume double")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "wide")
    wide_csv.write_wide_csv(bars, path, ["A_1", "B"])
    back = wide_csv.read_wide_csv(spark, path)
    assert back.exceptAll(bars).count() == 0 and bars.exceptAll(back).count() == 0
