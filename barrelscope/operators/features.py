"""Technical features of daily price series.

Every function takes clean bars (``symbol``, ``date``, ``close`` and any other columns) and
returns them with feature columns added. All windows partition by symbol and order by date,
so Spark shuffles the bars once by symbol and evaluates every frame on that one layout. A
symbol's series holds at most one row per calendar day, which bounds the rows any one task
sees no matter how the data grows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelscope.functions.columns import div
from barrelscope.functions.rolling import Frame, add_rolling
from barrelscope.functions.windows import dealt, rolling, series

ANNUAL = math.sqrt(252.0)


def add_returns(df: DataFrame, spans=(1, 5, 20), momentum=(10, 30), price: str = "close") -> DataFrame:
    """Simple returns over k rows, momentum over k rows and the next row's return."""
    w = series()
    p = F.col(price)
    cols = {f"return_{k}d": div(p, F.lag(p, k).over(w)) - 1 for k in spans}
    cols.update({f"momentum_{k}": p - F.lag(p, k).over(w) for k in momentum})
    out = df.withColumns(cols)
    if 1 in spans:
        out = out.withColumn("target_return_1d", F.lead("return_1d").over(w))
    return out


def _without(df: DataFrame, frames: list[Frame], before: DataFrame) -> DataFrame:
    """``df`` without the statistics that were added since ``before``."""
    return df.drop(*[f.name for f in frames if f.name not in before.columns])


def add_moving_averages(df: DataFrame, spans=(5, 20, 50, 200), price: str = "close") -> DataFrame:
    """Trailing means of the close and the two cross states (1 while the faster is above)."""
    frames = [Frame("avg", price, n) for n in spans]
    out = add_rolling(df, frames).withColumns({f"ma_{f.rows}": F.col(f.name) for f in frames})
    crosses = {}
    for fast, slow in ((5, 20), (50, 200)):
        if fast in spans and slow in spans:
            crosses[f"ma_{fast}_{slow}_cross"] = F.coalesce(
                (F.col(f"ma_{fast}") > F.col(f"ma_{slow}")).cast("int"), F.lit(0))
    return _without(out.withColumns(crosses) if crosses else out, frames, df)


def add_volatility(df: DataFrame, spans=(20, 60)) -> DataFrame:
    """Annualised sample deviation of one-row returns over full windows of n returns."""
    frames = [Frame("stddev", "return_1d", n) for n in spans]
    out = add_rolling(df, frames).withColumns({f"volatility_{f.rows}d": F.col(f.name) * ANNUAL for f in frames})
    return _without(out, frames, df)


def add_moves(df: DataFrame, price: str = "close") -> DataFrame:
    """How far the price rose (``_gain``) or fell (``_loss``) since the row before."""
    d = F.coalesce(F.col(price) - F.lag(price).over(series()), F.lit(0.0))
    return df.withColumns({"_gain": F.greatest(d, F.lit(0.0)), "_loss": F.greatest(-d, F.lit(0.0))})


def add_rsi(df: DataFrame, n: int = 14, price: str = "close") -> DataFrame:
    """Relative strength from simple n-row means of gains and losses (not Wilder's)."""
    frames = [Frame("avg", "_gain", n), Frame("avg", "_loss", n)]
    out = add_rolling(df if "_gain" in df.columns else add_moves(df, price), frames)
    gain, loss = (F.col(f.name) for f in frames)
    return _without(out.withColumn(f"rsi_{n}", div(100 * gain, gain + loss)), frames, df).drop("_gain", "_loss")


def add_bollinger(df: DataFrame, n: int = 20, width: float = 2.0, price: str = "close") -> DataFrame:
    """n-row mean, bands ``width`` sample deviations away, and the unclipped position."""
    frames = [Frame("avg", price, n), Frame("stddev", price, n)]
    middle, deviation = (F.col(f.name) for f in frames)
    out = add_rolling(df, frames).withColumns({"bb_middle": middle, "bb_upper": middle + width * deviation,
                                               "bb_lower": middle - width * deviation})
    return _without(out.withColumn(
        "bb_position", div(F.col(price) - F.col("bb_lower"), F.col("bb_upper") - F.col("bb_lower"))), frames, df)


LAG_FRAMES = [Frame("stddev", "return_1d", 5, 3, 1), Frame("stddev", "return_1d", 20, 10, 1), Frame("stddev", "return_1d", 60, 30, 1),
              Frame("min", "close", 20, 10, 1), Frame("max", "close", 20, 10, 1), Frame("avg", "return_1d", 20, 10, 1),
              Frame("max", "close", 1, 1, 1), Frame("max", "return_1d", 1, 1, 1)]


def add_lagged_features(df: DataFrame) -> DataFrame:
    """Statistics known before the day: every value is the previous row's."""
    v5, v20, v60, low, high, mean, close, change = (F.col(f.name) for f in LAG_FRAMES)
    out = add_rolling(df, LAG_FRAMES).withColumns({
        "volatility_5d_lag1": v5 * ANNUAL,
        "volatility_20d_lag1": v20 * ANNUAL,
        "volatility_60d_lag1": v60 * ANNUAL,
        "price_pctl_20d": div(close - low, high - low),
        "return_zscore_20d": div(change - mean, v20),
    })
    return _without(out, LAG_FRAMES, df)


def add_drawdown(df: DataFrame, peak_rows: int = 252, peak_min: int = 20, ma_rows: int = 200,
                 ma_min: int = 50, price: str = "close") -> DataFrame:
    """Drawdown from the trailing peak and distance from the long mean."""
    frames = [Frame("max", price, peak_rows, peak_min), Frame("avg", price, ma_rows, ma_min)]
    peak, mean = (F.col(f.name) for f in frames)
    out = add_rolling(df, frames).withColumns({"drawdown": div(F.col(price) - peak, peak), "price_vs_ma200": div(F.col(price) - mean, mean)})
    return _without(out, frames, df)


def add_calendar(df: DataFrame) -> DataFrame:
    """Day of week (Monday 0), month and quarter of the date."""
    return df.withColumns({"day_of_week": F.weekday("date"), "month": F.month("date"),
                           "quarter": F.quarter("date")})


def add_spread(df: DataFrame, instruments: DataFrame, companions: DataFrame) -> DataFrame:
    """Companion close minus own close on the same date; no carrying forward.

    ``companions`` are clean bars (symbol, date, close) in which benchmarks are looked up.
    Only benchmark symbols' bars are looked up. Spark broadcasts them if they are small enough.
    """
    pair = instruments.select("symbol", "companion")
    targets = pair.select(F.col("companion").alias("symbol")).filter(F.col("symbol").isNotNull()).distinct()
    comp = companions.join(targets, "symbol", "left_semi").select(
        F.col("symbol").alias("companion"), "date", F.col("close").alias("_cclose"))
    out = df.join(pair, "symbol", "left")
    out = out.join(comp, ["companion", "date"], "left")
    return out.withColumn("spread", F.col("_cclose") - F.col("close")).drop("_cclose")


def add_reference_close(df: DataFrame, reference: DataFrame, name: str, column: str = "close") -> DataFrame:
    """Attach one reference symbol's value on the same date.

    ``reference`` is a single symbol's series: at most one row per date, so its size is
    bounded by the calendar and it is broadcast to every task.
    """
    ref = reference.select("date", F.col(column).alias(name))
    return df.join(F.broadcast(ref), "date", "left")


def macd_frames(fast: int = 12, slow: int = 26, signal: int = 9, price: str = "close") -> list[Frame]:
    """The fast and the slow weighted mean, and the signal's mean of each."""
    means = [Frame("ewma", price, n, 1) for n in (fast, slow)]
    return [*means, *[Frame("ewma", m.name, signal, 1) for m in means]]


def add_macd(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9,
             price: str = "close") -> DataFrame:
    """MACD line, signal and histogram from exponentially weighted means started at each symbol's first row."""
    frames = macd_frames(fast, slow, signal, price)
    quick, slower, quick_signal, slower_signal = (F.col(f.name) for f in frames)
    out = add_rolling(df, frames).withColumns({"macd": quick - slower, "macd_signal": quick_signal - slower_signal})
    return _without(out.withColumn("macd_histogram", F.col("macd") - F.col("macd_signal")), frames, df)


def technical_features(bars: DataFrame, instruments: DataFrame, reference_symbol: str = "VLX") -> DataFrame:
    """Every daily feature of every clean bar, before any completeness filter."""
    base = bars.select("symbol", "date", "open", "high", "low", "close", "volume")
    df = add_spread(base, instruments, bars.select("symbol", "date", "close"))
    df = add_moves(add_returns(dealt(df.drop("companion"), "symbol")))
    # All statistics in one pass; the functions below find them there. It comes after all windows, as Spark deals the rows
    # out anew for a window that follows it.
    df = add_rolling(df, [*[Frame("avg", "close", n) for n in (5, 20, 50, 200)], *[Frame("stddev", "return_1d", n) for n in (20, 60)],
                          Frame("avg", "_gain", 14), Frame("avg", "_loss", 14), Frame("stddev", "close", 20), *LAG_FRAMES, *macd_frames()])
    df = add_moving_averages(df)
    df = add_volatility(df)
    df = add_rsi(df)
    df = add_bollinger(df)
    df = add_lagged_features(df)
    df = add_macd(df)
    vix_ma = reference_moving_average(bars, reference_symbol, 20)
    df = df.join(F.broadcast(vix_ma), "date", "left")
    df = add_calendar(df)
    return df.select(*FEATURE_COLUMNS)


def reference_moving_average(bars: DataFrame, symbol: str, n: int) -> DataFrame:
    """The n-row moving average of one symbol's close, keyed by date (one row per date)."""
    one = bars.filter(F.col("symbol") == symbol).select("symbol", "date", "close")
    w = series()
    return one.select("date", rolling(F.avg, "close", w, n).alias(f"vix_ma_{n}"))


FEATURE_COLUMNS = [
    "symbol", "date", "open", "high", "low", "close", "volume",
    "return_1d", "return_5d", "return_20d", "ma_5", "ma_20", "ma_50", "ma_200",
    "ma_5_20_cross", "ma_50_200_cross", "volatility_20d", "volatility_60d", "rsi_14",
    "bb_middle", "bb_upper", "bb_lower", "bb_position", "macd", "macd_signal", "macd_histogram",
    "momentum_10", "momentum_30", "spread", "vix_ma_20", "day_of_week", "month", "quarter",
    "volatility_5d_lag1", "volatility_20d_lag1", "volatility_60d_lag1", "price_pctl_20d",
    "return_zscore_20d", "target_return_1d",
]


def with_missing(features: DataFrame, instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """``features`` with ``missing``, the names of the feature columns that a row lacks.

    The spread is only asked of symbols whose companion has any bars.
    """
    traded = bars.select(F.col("symbol").alias("companion")).distinct()
    paired = instruments.join(traded, "companion", "left_semi").select("symbol", F.lit(True).alias("_paired"))
    lacks = {c: F.col(c).isNull() for c in FEATURE_COLUMNS[2:]}
    lacks["spread"] &= F.col("_paired").isNotNull()
    missing = F.array_compact(F.array(*[F.when(lack, F.lit(c)) for c, lack in lacks.items()]))
    return features.join(paired, "symbol", "left").withColumn("missing", missing).drop("_paired")


def complete_feature_rows(features: DataFrame, instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """The rows that lack no feature."""
    return with_missing(features, instruments, bars).where(F.size("missing") == 0).select(*FEATURE_COLUMNS)
