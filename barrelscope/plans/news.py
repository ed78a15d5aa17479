"""Jobs over the headline feed: dedupe, scoring, the daily index and news statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelscope.functions.columns import polarity_label
from barrelscope.functions.storage import run_dir, write_and_reload
from barrelscope.operators import news, sentiment
from barrelscope.operators import risk as riskop
from barrelscope.operators import features as feat
from barrelscope.plans.prices import clean_bars
from barrelscope.sources.tables import read_table


def dedupe_headlines(spark: SparkSession, root: str) -> DataFrame:
    return news.dedupe_headlines(read_table(spark, root, "news_items"))


def source_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Which outlets report first: the stories each one carries and breaks, and how far it trails on the others."""
    return news.source_lead_times(read_table(spark, root, "news_items"))


def dictionary_score(spark: SparkSession, root: str) -> DataFrame:
    h = dedupe_headlines(spark, root)
    return h.select("topic", "seq", sentiment.dictionary_score("headline").alias("dict_score"))


def rule_score(spark: SparkSession, root: str) -> DataFrame:
    h = dedupe_headlines(spark, root)
    s = h.select("topic", "seq", sentiment.rule_score("headline").alias("rule_score"))
    return s.withColumn("label", polarity_label("rule_score"))


_SCORERS: dict[str, sentiment.LearnedScorer] = {}


def learned_scorer(spark: SparkSession) -> sentiment.LearnedScorer:
    """The learned scorer, fitted once per application. Its training corpus is fixed (built
    from the lexicon, not from the feed), so every fit in one application gives the same
    model; later jobs reuse it instead of re-running the optimiser's iterations."""
    app = spark.sparkContext.applicationId
    if app not in _SCORERS:
        _SCORERS[app] = sentiment.LearnedScorer.fit(sentiment.weak_label_corpus(spark))
    return _SCORERS[app]


def tfidf_features(spark: SparkSession, root: str) -> DataFrame:
    model = sentiment.TfidfModel.fit(sentiment.weak_label_corpus(spark))
    w = model.weights(dedupe_headlines(spark, root), ["topic", "seq"], "headline")
    return w.select("topic", "seq", "term", "weight")


def ml_score(spark: SparkSession, root: str) -> DataFrame:
    scorer = learned_scorer(spark)
    return scorer.score(dedupe_headlines(spark, root).select("topic", "seq", "headline"), "headline") \
        .select("topic", "seq", "ml_score")


SCORED_COLUMNS = ["topic", "seq", "ts", "date", "source", "headline", "dict_score", "rule_score",
                  "ml_score", "consensus_score", "consensus_label", "agreement"]


def scored_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Every deduplicated headline with the three scores and their consensus (not stored)."""
    return sentiment.score_all(dedupe_headlines(spark, root), learned_scorer(spark)).select(*SCORED_COLUMNS)


def score_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Score every deduplicated headline and store the scored table."""
    return write_and_reload(scored_headlines(spark, root), run_dir(spark, "scored") + "/scored_headlines")


def _scored(spark: SparkSession, root: str) -> DataFrame:
    # Later statistics read the stored scored table so the model is applied once.
    return score_headlines(spark, root)


def daily_sentiment_index(spark: SparkSession, root: str) -> DataFrame:
    index = news.daily_index(_scored(spark, root))
    return write_and_reload(index, run_dir(spark, "daily_index") + "/daily_index")


def sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    return news.sentiment_trend(news.daily_index(_scored(spark, root)))


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    return news.label_distribution(_scored(spark, root))


def agreement_distribution(spark: SparkSession, root: str) -> DataFrame:
    return news.agreement_distribution(_scored(spark, root))


def corpus_summary(spark: SparkSession, root: str) -> DataFrame:
    return news.corpus_summary(_scored(spark, root))


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    return news.score_histogram(_scored(spark, root))


def extreme_headlines(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    return news.extreme_headlines(_scored(spark, root), k)


def top_sources(spark: SparkSession, root: str) -> DataFrame:
    return news.top_sources(dedupe_headlines(spark, root))


def source_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return news.source_sentiment(_scored(spark, root))


def approx_source_counts(spark: SparkSession, root: str) -> DataFrame:
    return news.approx_source_counts(read_table(spark, root, "news_items"))


def tail_rows(spark: SparkSession, root: str) -> DataFrame:
    return news.tail_rows(clean_bars(spark, root), dedupe_headlines(spark, root))


def news_weight_table(spark: SparkSession, root: str, scored: DataFrame | None = None) -> DataFrame:
    bars = clean_bars(spark, root).select("symbol", "date", "close")
    returns = feat.add_returns(bars, spans=(1,), momentum=())
    index = news.daily_index(scored if scored is not None else _scored(spark, root))
    return riskop.news_weight(returns, index, read_table(spark, root, "instruments"))


def news_weight(spark: SparkSession, root: str) -> DataFrame:
    return news_weight_table(spark, root)


def outlook(spark: SparkSession, root: str) -> DataFrame:
    from barrelscope.plans.risk import price_signals
    latest = riskop.latest_per_key(price_signals(spark, root))
    corpus = news.corpus_summary(_scored(spark, root))
    return riskop.outlook(latest, corpus, read_table(spark, root, "instruments"))
