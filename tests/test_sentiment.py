"""Lexicon scorers on hand-derived headlines, consensus rules and the learned scorer's laws."""

import pytest
from pyspark.sql import functions as F

from barrelscope.operators import sentiment

CASES = [
    ("Oil prices surge on OPEC cuts", 1.0, 0.706),
    ("Crude sharply falls amid recession fears", -1.0, -0.880),
    ("Oil not expected to rally", 1.0, 0.380),
    ("Oil is not very strong today", 1.0, -0.251),
    ("Demand very not strong today", -1.0, 0.446),
    ("Oil prices collapse overnight", 0.0, -0.508),
    ("Oil crashes as market dips", -1.0, -0.310),
    ("Sell-off deepens, despite record draw!", 0.333, 0.235),
    ("Crude holds steady before report", 0.0, 0.0),
    ("  SURGE\ton cuts  ", 1.0, 0.706),
    ("", 0.0, 0.0),
]


def test_worked_headlines(spark):
    df = spark.createDataFrame([(h,) for h, _, _ in CASES], "headline string")
    got = df.select("headline", sentiment.dictionary_score("headline").alias("d"),
                    sentiment.rule_score("headline").alias("r")).collect()
    by = {r["headline"]: (r["d"], r["r"]) for r in got}
    for h, d, r in CASES:
        assert by[h] == (d, r), (h, by[h], (d, r))


@pytest.mark.parametrize("scores,expected", [
    ((1.0, -0.251, 0.0), (0.25, "bullish", "1/3")),
    ((0.0, -0.508, 0.0), (-0.169, "neutral", "2/3")),
    ((0.5, 0.6, 0.7), (0.6, "bullish", "3/3")),
    ((-0.5, 0.0, 0.5), (0.0, "bearish", "1/3")),
])
def test_consensus(spark, scores, expected):
    df = spark.createDataFrame([scores], "a double, b double, c double")
    row = df.select(*sentiment.consensus(["a", "b", "c"]).values()).collect()[0]
    assert tuple(row) == expected


def test_weak_label_corpus_shape(spark):
    c = sentiment.weak_label_corpus(spark)
    counts = {r["label"]: r["count"] for r in c.groupBy("label").count().collect()}
    assert counts == {1: 150, -1: 150, 0: 100}
    assert c.select("label", "template", "word", "copy").distinct().count() == 400


def test_learned_scorer_laws(spark):
    corpus = sentiment.weak_label_corpus(spark)
    scorer = sentiment.LearnedScorer.fit(corpus)
    scored = scorer.score(corpus, "text").cache()
    stats = scored.agg(F.min("ml_score").alias("lo"), F.max("ml_score").alias("hi"),
                       F.avg(F.when(F.col("label") != 0, (F.signum("ml_score") == F.col("label")).cast("double")))
                       .alias("agree")).collect()[0]
    assert -1.0 <= stats["lo"] <= stats["hi"] <= 1.0
    assert stats["agree"] >= 0.95
    # texts with no vocabulary term all score the same
    blank = spark.createDataFrame([("zzzz qqqq",), ("xxxx yyyy",)], "text string")
    vals = {r["ml_score"] for r in scorer.score(blank, "text").collect()}
    assert len(vals) == 1
    again = sentiment.LearnedScorer.fit(corpus).score(corpus, "text")
    assert scored.select("text", "ml_score").exceptAll(again.select("text", "ml_score")).count() == 0


def test_tfidf_rows_are_unit_length(spark):
    corpus = sentiment.weak_label_corpus(spark)
    model = sentiment.TfidfModel.fit(corpus)
    assert len(model.vocabulary) == 500
    df = spark.createDataFrame([(1, "crude futures surge as refiners bid"), (2, "nothing matches here")],
                               "seq long, headline string")
    w = model.weights(df, ["seq"], "headline")
    norms = {r["seq"]: r["n"] for r in w.groupBy("seq").agg(F.sum(F.col("weight") ** 2).alias("n")).collect()}
    assert 1 in norms and abs(norms[1] - 1.0) < 1e-12
    assert 2 not in norms
