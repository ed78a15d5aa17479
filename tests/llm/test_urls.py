"""URL verdicts against a plain loop over all rules."""

import random
import re

import pytest

from barrelscope.llm import urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("a.b.net", "/e", "block"), ("b.net", "/es/x/y", "allow"), ("Org", "", "block"), ("org", "", "allow")]
SCHEMA = "host string, path string, verdict string"


def brute(url, rules):
    after = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", after)[0]
    path = re.match(r"[^?#]*", after[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in ((h.lower(), p, v) for h, p, v in rules)
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def made_up_urls():
    rnd = random.Random(8)
    hosts = ["example.com", "WWW.Example.com", "m.www.example.com", "badexample.com", "a.b.net", "x.a.b.net", "b.net", "net", "com", "x.org", "É.org", "com.", ""]
    paths = ["", "/", "/en", "/en/", "/en/1?q=/es/", "/es/x/yz", "/es/x", "/e#/en/", "?a=://com/", "/es//x", "/EN/"]
    fixed = [None, "", "no scheme.com/en/", "http://", "://com/en/", "a://b://com/", "x\ny://example.com/en/\n1", "http://com/" + "a/" * 5000]
    return fixed + [f"http://{rnd.choice(hosts)}{rnd.choice(paths)}" for _ in range(400)]


def test_verdicts_match_a_loop_over_the_rules(spark):
    pages = made_up_urls()
    df = spark.createDataFrame([(i, u, "clash", 1) for i, u in enumerate(pages)], "page_id long, url string, host string, verdict int")
    got = {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(df, spark.createDataFrame(RULES, SCHEMA)).collect()}
    assert got == {i: brute(u, RULES) for i, u in enumerate(pages)}
    kept = urls.drop_blocked(df, spark.createDataFrame(RULES, SCHEMA))
    assert kept.columns == df.columns
    assert sorted(r.page_id for r in kept.collect()) == [i for i, u in enumerate(pages) if brute(u, RULES)[3] == "allow"]


@pytest.mark.parametrize("rules", [[], [(None, None, "block")], [("com", "/", None)]])
def test_odd_rules_and_repeated_rows(spark, rules):
    df = spark.createDataFrame([(None, "http://a.com/"), (1, "http://a.com/"), (1, "http://a.com/"), (2, None)], "page_id long, url string")
    got = urls.judge(df, spark.createDataFrame(rules, SCHEMA)).collect()
    assert len(got) == 4
    # A rule without a host fits the URL without one.
    assert [r.verdict for r in sorted(got, key=lambda r: r.row.page_id or 0)] == ["allow"] * 3 + ["block" if rules and rules[0][2] else "allow"]
    assert urls.judge(df.limit(0), spark.createDataFrame(RULES, SCHEMA)).count() == 0
