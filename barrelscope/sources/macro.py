"""Ingest of delivered macro observations into a long table of mixed frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelscope.sources.payloads import number_text

MACRO_COLUMNS = ["series_id", "name", "frequency", "obs_date", "value", "loaded_at"]


def resolve_macro(observations: DataFrame, catalog: DataFrame, start_date=None, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (series_id, obs_date), and per value of the columns ``by`` if any: latest load, then greatest value text; value
    parsed as a number ('.', empty and non-numbers become null but the row is kept)."""
    obs = observations.join(catalog.select("series_id"), "series_id", "left_semi")
    if start_date is not None:
        obs = obs.filter(F.col("obs_date") >= F.lit(start_date).cast("date"))
    best = obs.groupBy("series_id", "obs_date", *by).agg(F.max(F.struct("loaded_at", "value")).alias("_r"))
    out = best.join(catalog.select("series_id", "name", "frequency"), "series_id")
    return out.select("series_id", "name", "frequency", "obs_date", number_text(F.col("_r.value")).alias("value"),
                      F.col("_r.loaded_at").alias("loaded_at"), *by)


def upsert_macro(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    both = stored.select(*MACRO_COLUMNS).unionByName(incoming.select(*MACRO_COLUMNS))
    best = both.groupBy("series_id", "obs_date").agg(
        F.max(F.struct("loaded_at", "value", "name", "frequency")).alias("_r"))
    return best.select("series_id", F.col("_r.name").alias("name"), F.col("_r.frequency").alias("frequency"),
                       "obs_date", F.col("_r.value").alias("value"), F.col("_r.loaded_at").alias("loaded_at"))
