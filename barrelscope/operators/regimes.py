"""Market regimes: bull, bear and crisis labels per (symbol, date), and their statistics.

Three labelling methods (rules, a Gaussian HMM, k-means) run per symbol; the model fits
are grouped pandas calls, one symbol's series per call, run in parallel across symbols.
Statistics over the labels (episodes, transitions, box plots, durations) are window and
grouped aggregates keyed by symbol.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barrelscope.functions.columns import div, rnd
from barrelscope.functions.models import BoostedTrees, fit_gaussian_hmm, kmeans
from barrelscope.functions.rolling import Frame, add_rolling
from barrelscope.functions.windows import dealt, series
from barrelscope.operators.features import add_drawdown, add_volatility
from barrelscope.operators.news import equal_width_histogram
from barrelscope.session import ship_library

REGIMES = ("bull", "bear", "crisis")
FEATURE_COLUMNS = ["symbol", "date", "return_1d", "return_5d", "return_20d", "volatility_20d",
                   "drawdown", "price_vs_ma200", "vix", "rsi"]
ANNUAL = math.sqrt(252.0)


def regime_features(feature_rows: DataFrame, reference: DataFrame, min_rows: int = 100) -> DataFrame:
    """Regime inputs recomputed on the feature table's own rows (positions in that table).

    ``reference`` is the VIX-like symbol's clean series (date, close), at most one row per
    date, broadcast.
    """
    w = series()
    p = F.col("close")
    df = dealt(feature_rows.select("symbol", "date", "close", F.col("rsi_14").alias("rsi")), "symbol")
    df = df.withColumns({f"return_{k}d": div(p, F.lag(p, k).over(w)) - 1 for k in (1, 5, 20)})
    df = add_rolling(df, [Frame("stddev", "return_1d", 20), Frame("max", "close", 252, 20), Frame("avg", "close", 200, 50)])
    df = add_drawdown(add_volatility(df, spans=(20,)))
    df = df.join(F.broadcast(reference.select("date", F.col("close").alias("vix"))), "date", "left")
    cond = F.lit(True)
    for c in FEATURE_COLUMNS[2:]:
        cond = cond & F.col(c).isNotNull()
    counted = dealt(df.filter(cond), "symbol").withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("symbol")))
    return counted.filter(F.col("_n") >= min_rows).select(*FEATURE_COLUMNS)


def rule_regimes(features: DataFrame, crash: float = -0.20, high_vol: float = 0.45) -> DataFrame:
    regime = (F.when((F.col("drawdown") < crash) | (F.col("volatility_20d") > high_vol), "crisis")
              .when((F.col("price_vs_ma200") > 0) & (F.col("return_20d") > 0), "bull").otherwise("bear"))
    return features.select("symbol", "date", regime.alias("regime"))


def name_by_return(states: np.ndarray, returns: np.ndarray) -> np.ndarray:
    """Map state ids to bull, bear, crisis by the mean return of their rows, highest first."""
    present = sorted(set(states.tolist()), key=lambda s: (-returns[states == s].mean(), s))
    names = {s: REGIMES[i] if i < len(REGIMES) else REGIMES[-1] for i, s in enumerate(present)}
    return np.array([names[s] for s in states], dtype=object)


HMM_SCHEMA = "symbol string, date date, regime string, status string"


def _hmm_group(iterations: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="mergesort")
        x = pdf[["return_1d", "volatility_20d", "vix"]].to_numpy(dtype=float)
        try:
            states, _, _ = fit_gaussian_hmm(x, 3, iterations)
            labels, status = name_by_return(states, x[:, 0]), "ok"
        except Exception as exc:  # a failed fit labels nothing but never stops other symbols
            labels, status = np.array([None] * len(pdf), dtype=object), f"error: {exc}"
        return pd.DataFrame({"symbol": pdf["symbol"].to_numpy(), "date": pdf["date"].to_numpy(),
                             "regime": labels, "status": status})
    return run


def hmm_regimes(features: DataFrame, iterations: int = 200) -> DataFrame:
    """Three-state Gaussian HMM on (return, volatility, VIX) per symbol, Viterbi-decoded."""
    cols = features.select("symbol", "date", "return_1d", "volatility_20d", "vix")
    ship_library(features.sparkSession)
    return dealt(cols, "symbol").groupBy("symbol").applyInPandas(_hmm_group(iterations), HMM_SCHEMA)


KMEANS_SCHEMA = "symbol string, date date, regime string"
KMEANS_INPUTS = ["return_1d", "volatility_20d", "drawdown", "vix"]


def _kmeans_group(k: int, starts: int, seed: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")  # seeded starts pick rows by place
        x = pdf[KMEANS_INPUTS].to_numpy(dtype=float)
        sd = x.std(axis=0)
        z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0), 0.0)
        labels, _, _ = kmeans(z, k, starts, seed)
        return pd.DataFrame({"symbol": pdf["symbol"].to_numpy(), "date": pdf["date"].to_numpy(),
                             "regime": name_by_return(labels, x[:, 0])})
    return run


def kmeans_regimes(features: DataFrame, k: int = 3, starts: int = 10, seed: int = 42) -> DataFrame:
    """k-means on standardised return, volatility, drawdown and VIX per symbol."""
    cols = features.select("symbol", "date", *KMEANS_INPUTS)
    ship_library(features.sparkSession)
    return dealt(cols, "symbol").groupBy("symbol").applyInPandas(_kmeans_group(k, starts, seed), KMEANS_SCHEMA)


def primary_regime(features: DataFrame, hmm: DataFrame, km: DataFrame, rules: DataFrame) -> DataFrame:
    """Pick one method per symbol (HMM if it worked, else k-means, else rules)."""
    h = hmm.select("symbol", "date", F.col("regime").alias("hmm_regime"), F.col("status").alias("_hs"))
    k = km.select("symbol", "date", F.col("regime").alias("kmeans_regime"))
    r = rules.select("symbol", "date", F.col("regime").alias("rule_regime"))
    j = (features.select("symbol", "date").join(h, ["symbol", "date"], "left")
         .join(k, ["symbol", "date"], "left").join(r, ["symbol", "date"], "left"))
    ws = Window.partitionBy("symbol")
    hmm_ok = F.max(F.coalesce((F.col("_hs") == "ok").cast("int"), F.lit(0))).over(ws) == 1
    km_ok = F.max(F.col("kmeans_regime").isNotNull().cast("int")).over(ws) == 1
    method = F.when(hmm_ok, "hmm").when(km_ok, "kmeans").otherwise("rules")
    j = j.withColumn("method", method)
    primary = F.when(F.col("method") == "hmm", F.col("hmm_regime")) \
        .when(F.col("method") == "kmeans", F.col("kmeans_regime")).otherwise(F.col("rule_regime"))
    return j.select("symbol", "date", primary.alias("primary_regime"), "hmm_regime", "kmeans_regime",
                    "rule_regime", "method")


def labels_of(primary: DataFrame, method: str = "primary") -> DataFrame:
    """(symbol, date, regime) from the primary table, for the chosen method's column."""
    col = {"primary": "primary_regime", "hmm": "hmm_regime", "kmeans": "kmeans_regime",
           "rule": "rule_regime", "rules": "rule_regime"}[method]
    return primary.select("symbol", "date", F.col(col).alias("regime")).filter(F.col("regime").isNotNull())


def _grid(symbols: DataFrame, names: list[str] | None, cols: list[str]) -> DataFrame:
    """Every symbol with each entry of a fixed small list (at most 9 combinations), expanded
    from a literal array on the symbol's own row, so no join is needed."""
    import itertools
    rows = list(itertools.product(*([REGIMES] * len(cols)))) if names is None else [(n,) for n in names]
    entries = F.array(*[F.struct(*[F.lit(v).alias(c) for v, c in zip(row, cols)]) for row in rows])
    return symbols.select(*symbols.columns, F.inline(entries))


def regime_transitions(labels: DataFrame) -> DataFrame:
    """3 x 3 next-row transition counts and probabilities per symbol."""
    w = series()
    pairs = labels.select("symbol", F.col("regime").alias("from_regime"),
                          F.lead("regime").over(w).alias("to_regime")).filter(F.col("to_regime").isNotNull())
    counts = pairs.groupBy("symbol", "from_regime", "to_regime").agg(F.count(F.lit(1)).alias("transitions"))
    grid = _grid(labels.select("symbol").distinct(), None, ["from_regime", "to_regime"])
    j = grid.join(counts, ["symbol", "from_regime", "to_regime"], "left") \
        .withColumn("transitions", F.coalesce("transitions", F.lit(0)).cast("long"))
    total = F.sum("transitions").over(Window.partitionBy("symbol", "from_regime"))
    return j.select("symbol", "from_regime", "to_regime", "transitions",
                    F.coalesce(div(F.col("transitions"), total), F.lit(0.0)).alias("probability"))


def regime_episodes(labels: DataFrame) -> DataFrame:
    """Runs of one label: start, last row date, rows and calendar days to the next start."""
    w = series()
    runs = labels.withColumn("_new", F.coalesce((F.lag("regime").over(w) != F.col("regime")).cast("int"), F.lit(1)))
    runs = runs.withColumn("episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    ep = runs.groupBy("symbol", "episode").agg(
        F.first("regime").alias("regime"), F.min("date").alias("start_date"),
        F.max("date").alias("last_date"), F.count(F.lit(1)).cast("int").alias("rows"))
    we = Window.partitionBy("symbol").orderBy("episode")
    nxt = F.lead("start_date").over(we)
    return ep.select("symbol", "episode", "regime", "start_date", "last_date", "rows",
                     F.datediff(F.coalesce(nxt, F.col("last_date")), F.col("start_date")).cast("int")
                     .alias("duration_days"))


def regime_duration_stats(episodes: DataFrame, bins: int = 20) -> DataFrame:
    vals = episodes.select("symbol", "regime", F.col("duration_days").cast("double").alias("v"))
    means = vals.groupBy("symbol", "regime").agg(rnd(F.avg("v"), 1).alias("mean_days"))
    hist = equal_width_histogram(vals, ["symbol", "regime"], "v", bins)
    width = (F.col("hi") - F.col("lo")) / F.col("_bins")
    return hist.join(means, ["symbol", "regime"]).select(
        "symbol", "regime", "mean_days", "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
        F.when(F.col("bin") == F.col("_bins"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width)
        .alias("bin_hi"),
        F.col("n").alias("episodes"))


def regime_breakdown(features: DataFrame, labels: DataFrame) -> DataFrame:
    j = features.select("symbol", "date", "return_1d", "volatility_20d").join(labels, ["symbol", "date"])
    agg = j.groupBy("symbol", "regime").agg(F.count(F.lit(1)).alias("days"), F.avg("return_1d").alias("_r"),
                                            F.avg("volatility_20d").alias("_v"))
    grid = _grid(labels.select("symbol").distinct(), list(REGIMES), ["regime"])
    g = grid.join(agg, ["symbol", "regime"], "left").withColumn("days", F.coalesce("days", F.lit(0)).cast("long"))
    total = F.sum("days").over(Window.partitionBy("symbol"))
    return g.select("symbol", "regime", "days", rnd(100.0 * F.col("days") / total, 1).alias("percent"),
                    F.coalesce(rnd(F.col("_r") * 252 * 100, 1), F.lit(0.0)).alias("annual_return_pct"),
                    F.coalesce(rnd(F.col("_v") * 100, 1), F.lit(0.0)).alias("volatility_pct"))


BOX_METRICS = ("return_1d", "volatility_20d", "drawdown")


def _metric_long(features: DataFrame, labels: DataFrame) -> DataFrame:
    j = features.join(labels, ["symbol", "date"])
    items = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in BOX_METRICS])
    return j.select("symbol", "regime", F.inline(items)).filter(F.col("value").isNotNull())


def regime_box_stats(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Exact quartiles (linear interpolation), 1.5 IQR whiskers and outlier counts."""
    long = _metric_long(features, labels)
    keys = ["symbol", "regime", "metric"]
    q = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    q = q.select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumns({"_lo": F.col("q1") - 1.5 * iqr, "_hi": F.col("q3") + 1.5 * iqr})
    j = long.join(q, keys)
    inside = (F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi"))
    w = j.groupBy(*keys).agg(
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"))
    return q.join(w, keys).select(*keys, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def approx_regime_quartiles(features: DataFrame, labels: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles from the mergeable percentile sketch (rank error about 1/accuracy of n)."""
    long = _metric_long(features, labels)
    keys = ["symbol", "regime", "metric"]
    q = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"))


IMPORTANCE_SCHEMA = "symbol string, regime string, rank int, feature string, importance double"


def _importance_group(names: list[str], target: str, top: int, trees: int, depth: int, rate: float,
                      min_rows: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        sets = {}
        for regime, part in pdf.groupby("regime", sort=True):
            keep = [c for c in names if part[c].notna().any()]
            x, y = part[keep].to_numpy(dtype=float), part[target].to_numpy(dtype=float)
            ok = ~np.isnan(x).any(axis=1) & ~np.isnan(y)
            if ok.sum() >= min_rows:
                sets.setdefault(len(keep), []).append((regime, keep, (x[ok], y[ok])))
        rows = []
        for alike in sets.values():
            models = BoostedTrees(trees=trees, depth=depth, rate=rate).fit_each([xy for _, _, xy in alike])
            for (regime, keep, _), imp in zip(alike, (m.importances() for m in models)):
                order = sorted(range(len(keep)), key=lambda i: (-imp[i], keep[i]))[:top]
                rows += [(pdf["symbol"].iloc[0], regime, k + 1, keep[i], round(float(imp[i]) + 0.0, 4)) for k, i in enumerate(order)]
        return pd.DataFrame(rows, columns=["symbol", "regime", "rank", "feature", "importance"])
    return run


def regime_factor_importance(feature_rows: DataFrame, labels: DataFrame, names: list[str],
                             target: str = "target_return_1d", min_rows: int = 50, top: int = 10,
                             trees: int = 100, depth: int = 4, rate: float = 0.05) -> DataFrame:
    """Per (symbol, regime) with enough rows, boosted trees on that regime's days; top features."""
    j = feature_rows.select("symbol", "date", *names, target).join(labels, ["symbol", "date"])
    ship_library(feature_rows.sparkSession)
    return dealt(j, "symbol").groupBy("symbol").applyInPandas(
        _importance_group(names, target, top, trees, depth, rate, min_rows), IMPORTANCE_SCHEMA)


def current_regime(primary: DataFrame, episodes: DataFrame, importance: DataFrame, top: int = 5) -> DataFrame:
    latest = primary.groupBy("symbol").agg(
        F.max_by(F.struct("date", "primary_regime", "method"), "date").alias("_r"),
        *[F.count_if(F.col("primary_regime") == r).alias(f"_{r}") for r in REGIMES])
    last_ep = episodes.groupBy("symbol").agg(F.max_by("rows", "episode").alias("streak"))
    factors = (importance.filter(F.col("rank") <= top).groupBy("symbol", "regime")
               .agg(F.array_sort(F.collect_list(F.struct("rank", "feature"))).alias("_f"))
               .select("symbol", "regime", F.transform("_f", lambda s: s["feature"]).alias("features"))
               .groupBy("symbol").agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("regime", "features")))).alias("top_factors")))
    counts = F.map_from_arrays(F.array(*[F.lit(r) for r in REGIMES]),
                               F.array(*[F.col(f"_{r}").cast("long") for r in REGIMES]))
    out = latest.join(last_ep, "symbol", "left").join(factors, "symbol", "left")
    return out.select("symbol", F.col("_r.date").alias("as_of"), F.col("_r.primary_regime").alias("regime"),
                      F.col("streak").cast("int").alias("streak"), F.col("_r.method").alias("method"),
                      counts.alias("counts"),
                      F.coalesce("top_factors", F.create_map().cast("map<string,array<string>>")).alias("top_factors"))
