"""The combined market analysis report: one flat row per instrument."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelscope.functions.storage import run_dir, write_and_reload
from barrelscope.operators import news
from barrelscope.operators import risk as riskop
from barrelscope.plans.news import score_headlines
from barrelscope.plans.prices import clean_bars
from barrelscope.plans.risk import signal_inputs
from barrelscope.sources.tables import read_table


def market_analysis_report(spark: SparkSession, root: str) -> DataFrame:
    """Latest price signals and assessment, the topic's news summary and trend, and the
    outlook vote, joined through the instrument's topic; written as the report table."""
    inputs = signal_inputs(spark, root)
    signals = riskop.price_signals(inputs)
    latest = riskop.latest_per_key(signals)
    assessment = riskop.price_assessment(inputs).drop("date", "volatility_pct", "rsi").withColumnRenamed("trend", "ma_trend")
    scored = score_headlines(spark, root)
    corpus = news.corpus_summary(scored)
    trend = news.sentiment_trend(news.daily_index(scored))
    instruments = read_table(spark, root, "instruments")
    vote = riskop.outlook(latest, corpus, instruments)
    prefixed = corpus.select("topic", *[F.col(c).alias(f"news_{c}") for c in corpus.columns if c != "topic"])
    trend_p = trend.select("topic", F.col("change").alias("news_trend_change"), F.col("trend").alias("news_trend"))
    report = (latest.join(assessment, "symbol", "left")
              .join(instruments.select("symbol", "topic"), "symbol", "left")
              .join(prefixed, "topic", "left").join(trend_p, "topic", "left")
              .join(vote, "symbol", "left"))
    return write_and_reload(report, run_dir(spark, "report") + "/market_analysis")
