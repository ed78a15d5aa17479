"""Jobs for price signals, the risk score and the views that serve them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelscope.functions.storage import run_dir, write_and_reload
from barrelscope.operators import features as feat
from barrelscope.operators import risk
from barrelscope.plans.prices import REFERENCE_SYMBOL, clean_bars, stored_bars
from barrelscope.sources.tables import read_table


def signal_inputs(spark: SparkSession, root: str) -> DataFrame:
    return risk.price_signal_inputs(clean_bars(spark, root), read_table(spark, root, "instruments"),
                                    REFERENCE_SYMBOL)


def price_signals(spark: SparkSession, root: str) -> DataFrame:
    return risk.price_signals(signal_inputs(spark, root))


def risk_components(spark: SparkSession, root: str) -> DataFrame:
    return risk.risk_components(price_signals(spark, root))


def risk_history(spark: SparkSession, root: str) -> DataFrame:
    """Compute and store the daily risk history of every symbol."""
    history = risk.risk_history(price_signals(spark, root))
    return write_and_reload(history, run_dir(spark, "risk_history") + "/risk_history")


def risk_label_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What each instrument's price did in the 1, 5 and 20 trading days after every risk label: does the score warn in time?"""
    bars = stored_bars(spark, root)
    signals = risk.price_signals(risk.price_signal_inputs(bars, read_table(spark, root, "instruments"), REFERENCE_SYMBOL))
    return risk.label_outcomes(risk.risk_history(signals), bars)


def current_risk_score(spark: SparkSession, root: str) -> DataFrame:
    return risk.current_risk(price_signals(spark, root))


def risk_ranking(spark: SparkSession, root: str) -> DataFrame:
    return risk.risk_ranking(current_risk_score(spark, root), read_table(spark, root, "instruments"))


def price_assessment(spark: SparkSession, root: str) -> DataFrame:
    bars = clean_bars(spark, root).select("symbol", "date", "close")
    df = feat.add_rsi(feat.add_volatility(feat.add_moving_averages(
        feat.add_returns(bars, spans=(1,), momentum=()), spans=(50, 200)), spans=(20,)))
    return risk.price_assessment(df)


def stale_series(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return risk.stale_series(clean_bars(spark, root), as_of)


def latest_quote(spark: SparkSession, root: str) -> DataFrame:
    return risk.latest_quote(read_table(spark, root, "quote_ticks"), clean_bars(spark, root))


def asof_signals(spark: SparkSession, root: str) -> DataFrame:
    """Daily signals attached to every print; the signal table is stored once because the
    as-of step reads it twice (its dates, then its values)."""
    signals = write_and_reload(price_signals(spark, root), run_dir(spark, "asof") + "/signals")
    return risk.asof_signals(read_table(spark, root, "quote_ticks"), signals)
