"""Jobs over daily bars: ingest, technical features, feature validation and alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelscope.functions.storage import merge_years, read_years, run_dir, write_and_reload
from barrelscope.operators import features as feat
from barrelscope.operators import intraday, profile
from barrelscope.operators.correlation import yearly_correlations
from barrelscope.sources import bars as barsrc
from barrelscope.sources.tables import read_table

DEFAULT_ALIGN = ("WTX", "BRX", "VLX", "NGX")
REFERENCE_SYMBOL = "VLX"


def resolved_bars(spark: SparkSession, root: str) -> DataFrame:
    return barsrc.resolve_bars(read_table(spark, root, "price_bars"), read_table(spark, root, "instruments"))


def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars (rows with a close) resolved from the delivered tables under ``root``."""
    return barsrc.clean_bars(resolved_bars(spark, root))


def stored_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars for jobs that read them several times: resolved once and stored for the run."""
    return write_and_reload(clean_bars(spark, root), run_dir(spark, "clean_bars"))


def ingest_price_bars(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Resolve delivered bars and upsert them into the bar table kept at ``store``.

    Without ``store`` the table starts anew in a folder of this run. Unknown tickers are counted
    into a side table of the run.
    """
    instruments = read_table(spark, root, "instruments")
    raw = read_table(spark, root, "price_bars")
    out = run_dir(spark, "bars")
    write_and_reload(barsrc.unknown_ticker_rows(raw, instruments), out + "/unknown_tickers")
    bars, table = barsrc.resolve_bars(raw, instruments), store or out + "/bars"
    return read_years(spark, table, bars.schema, at=merge_years(table, bars, barsrc.upsert_bars, "date"))


def bar_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return barsrc.bar_quality(read_table(spark, root, "price_bars"), read_table(spark, root, "instruments"))


def _keyed(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select("symbol", "date", *cols)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    bars = clean_bars(spark, root).select("symbol", "date")
    return feat.add_calendar(bars).select("symbol", "date", "day_of_week", "month", "quarter")


def price_returns(spark: SparkSession, root: str) -> DataFrame:
    bars = clean_bars(spark, root).select("symbol", "date", "close")
    return _keyed(feat.add_returns(bars), ["close", "return_1d", "return_5d", "return_20d",
                                           "momentum_10", "momentum_30", "target_return_1d"])


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    bars = clean_bars(spark, root).select("symbol", "date", "close")
    return _keyed(feat.add_moving_averages(bars),
                  ["ma_5", "ma_20", "ma_50", "ma_200", "ma_5_20_cross", "ma_50_200_cross"])


def volatility(spark: SparkSession, root: str) -> DataFrame:
    bars = clean_bars(spark, root).select("symbol", "date", "close")
    return _keyed(feat.add_volatility(feat.add_returns(bars, spans=(1,), momentum=())),
                  ["volatility_20d", "volatility_60d"])


def rsi(spark: SparkSession, root: str) -> DataFrame:
    bars = clean_bars(spark, root).select("symbol", "date", "close")
    return _keyed(feat.add_rsi(bars), ["rsi_14"])


def bollinger(spark: SparkSession, root: str) -> DataFrame:
    bars = clean_bars(spark, root).select("symbol", "date", "close")
    return _keyed(feat.add_bollinger(bars), ["bb_middle", "bb_upper", "bb_lower", "bb_position"])


def macd(spark: SparkSession, root: str) -> DataFrame:
    bars = clean_bars(spark, root).select("symbol", "date", "close")
    return _keyed(feat.add_macd(bars), ["macd", "macd_signal", "macd_histogram"])


def lagged_features(spark: SparkSession, root: str) -> DataFrame:
    bars = clean_bars(spark, root).select("symbol", "date", "close")
    df = feat.add_lagged_features(feat.add_returns(bars, spans=(1,), momentum=()))
    return _keyed(df, ["volatility_5d_lag1", "volatility_20d_lag1", "volatility_60d_lag1",
                       "price_pctl_20d", "return_zscore_20d"])


def drawdown_vs_ma(spark: SparkSession, root: str) -> DataFrame:
    bars = clean_bars(spark, root).select("symbol", "date", "close")
    return _keyed(feat.add_drawdown(bars), ["drawdown", "price_vs_ma200"])


def benchmark_spread(spark: SparkSession, root: str) -> DataFrame:
    bars = clean_bars(spark, root).select("symbol", "date", "close")
    df = feat.add_spread(bars, read_table(spark, root, "instruments"), bars)
    return _keyed(df, ["companion", "spread"])


def all_features(spark: SparkSession, root: str, bars: DataFrame | None = None) -> DataFrame:
    """Every feature of every clean bar, before the completeness filter."""
    return feat.technical_features(bars or stored_bars(spark, root), read_table(spark, root, "instruments"), REFERENCE_SYMBOL)


def feature_rows(spark: SparkSession, root: str, bars: DataFrame | None = None) -> DataFrame:
    """Rows of the feature table: complete rows only (computed, not stored)."""
    bars = bars or stored_bars(spark, root)
    return feat.complete_feature_rows(all_features(spark, root, bars), read_table(spark, root, "instruments"), bars)


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Compute, validate and store the feature table; returns the stored table.

    The stored copy is what models read, so the window pipeline runs once per refresh.
    Validation tables (null profile, constant columns, target correlation) are written
    beside it.
    """
    out, bars = run_dir(spark, "features"), stored_bars(spark, root)
    full = write_and_reload(all_features(spark, root, bars), out + "/all_rows")
    table = write_and_reload(
        feat.complete_feature_rows(full, read_table(spark, root, "instruments"), bars), out + "/features")
    write_and_reload(profile.null_profile(full), out + "/null_profile")
    write_and_reload(profile.constant_columns(table), out + "/constant_columns")
    write_and_reload(profile.target_correlation(table), out + "/target_correlation")
    return table


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_profile(all_features(spark, root))


def constant_columns(spark: SparkSession, root: str) -> DataFrame:
    return profile.constant_columns(feature_rows(spark, root))


def target_correlation(spark: SparkSession, root: str) -> DataFrame:
    return profile.target_correlation(feature_rows(spark, root))


def training_matrix(spark: SparkSession, root: str) -> DataFrame:
    return profile.training_matrix(feature_rows(spark, root))


def align_series(spark: SparkSession, root: str, symbols=DEFAULT_ALIGN) -> DataFrame:
    from barrelscope.operators.align import align_closes
    return align_closes(clean_bars(spark, root), list(symbols))


def market_correlations(spark: SparkSession, root: str) -> DataFrame:
    """For every pair of instruments and calendar year, the correlation of their daily returns."""
    bars = clean_bars(spark, root).select("symbol", "date", "close")
    # Stored, as the number of symbols decides how they are dealt into blocks.
    returns = write_and_reload(feat.add_returns(bars, spans=(1,), momentum=()).select("symbol", "date", "return_1d"), run_dir(spark, "returns"))
    return yearly_correlations(returns)


def intraday_bars(spark: SparkSession, root: str) -> DataFrame:
    """Store the ten-minute bars of every instrument, made from its trade prints."""
    return write_and_reload(intraday.intraday_bars(read_table(spark, root, "quote_ticks")), run_dir(spark, "intraday_bars"))
