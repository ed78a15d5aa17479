"""The daily refresh: new load days go into a stored table, and a log says what each of them changed.

All new days are handled in one pass. Within a day the latest load of a key wins, as in the whole
table, so a key's successive days are its successive versions, and comparing neighbours tells
what a day inserted and what it revised. The log is written last: a run that fails before leaves
the table at the version of the last logged day, from which the next run starts again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelscope.functions.storage import append_part, merge_years, read_parts, read_years, run_dir, write_and_reload
from barrelscope.sources import bars, macro

LOG_SCHEMA = "load_date date, delivered long, unknown long, inserted long, revised long, stored_rows long, version int"


@dataclass(frozen=True)
class Dataset:
    """How a delivered table is resolved and stored."""

    catalog_id: str
    key: tuple[str, str]
    values: tuple[str, ...]
    resolve: Callable[..., DataFrame]
    merge: Callable[[DataFrame, DataFrame], DataFrame]

    @property
    def date(self) -> str:
        return self.key[1]


BARS = Dataset("ticker", ("symbol", "date"), tuple(bars.PRICE_FIELDS), bars.resolve_bars, bars.upsert_bars)
MACRO = Dataset("series_id", ("series_id", "obs_date"), ("value",), macro.resolve_macro, macro.upsert_macro)


def refresh(store: str, kind: Dataset, delivered: DataFrame, catalog: DataFrame) -> DataFrame:
    """Bring the table kept at ``store``/table up to the last load day of ``delivered``; returns the whole log.

    Load days up to the last logged one are skipped. ``catalog`` has the ids that may be stored.
    """
    spark, log, table = delivered.sparkSession, f"{store}/log", f"{store}/table"
    done = read_parts(spark, log, LOG_SCHEMA).agg(F.max(F.struct("load_date", "version", "stored_rows")).alias("_r")).first()[0]
    rows = delivered.withColumn("load_date", F.to_date("loaded_at"))
    if done:
        rows = rows.where(F.col("load_date") > F.lit(done.load_date))
    last = rows.agg(F.max("load_date")).first()[0]
    if last:
        version = done.version if done else 0
        days = write_and_reload(kind.resolve(rows, catalog, by=("load_date",)), run_dir(spark, "refresh"))
        newest = days.groupBy(*kind.key).agg(F.max_by(F.struct(*[c for c in days.columns if c not in (*kind.key, "load_date")]), "load_date").alias("_r"))
        newest = newest.select(*kind.key, "_r.*").select(*[c for c in days.columns if c != "load_date"])
        years = [r[0] for r in days.select(F.year(kind.date)).distinct().collect()]
        stored = read_years(spark, table, newest.schema, years, version)
        now = merge_years(table, newest, kind.merge, kind.date, version)
        entries = _day_log(rows, days, stored, catalog, kind, done.stored_rows if done else 0)
        append_part(entries.withColumn("version", F.lit(now)).coalesce(1), log, (last - dt.date(1970, 1, 1)).days)
    return read_parts(spark, log, LOG_SCHEMA)


def _day_log(rows: DataFrame, days: DataFrame, stored: DataFrame, catalog: DataFrame, kind: Dataset, before: int) -> DataFrame:
    """One row per load day of ``rows``; ``days`` has each key's version of each day, ``stored`` those from before."""
    now = F.struct(*[F.col(v) for v in kind.values]).alias("now")
    versions = days.select(*kind.key, "load_date", now).union(stored.select(*kind.key, F.lit(None).cast("date"), now))
    earlier = F.lag("now").over(Window.partitionBy(*kind.key).orderBy(F.col("load_date").asc_nulls_first()))
    changes = versions.withColumn("earlier", earlier).where("load_date is not null").groupBy("load_date").agg(
        F.count_if(F.col("earlier").isNull()).alias("inserted"),
        F.count_if(F.col("earlier").isNotNull() & ~F.col("earlier").eqNullSafe(F.col("now"))).alias("revised"))
    known = catalog.select(kind.catalog_id, F.lit(True).alias("_known")).distinct()
    counts = rows.join(known, kind.catalog_id, "left").groupBy("load_date").agg(
        F.count("*").alias("delivered"), F.count_if(F.col("_known").isNull()).alias("unknown"))
    total = F.sum("inserted").over(Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0))  # a row per day
    return counts.join(changes, "load_date", "left").fillna(0).withColumn("stored_rows", total + before) \
        .select("load_date", "delivered", "unknown", "inserted", "revised", "stored_rows")
