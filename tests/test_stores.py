"""Stored results between runs: global ranks, the daily cache and appended history."""

import datetime as dt
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barrelscope.functions.ranking import global_rank
from barrelscope.functions.storage import append_part, read_parts
from barrelscope.operators.regimes import KMEANS_INPUTS, kmeans_regimes


def test_rank_of_many_wide_rows_has_no_gap(spark):
    path = tempfile.mkdtemp(prefix="rank-") + "/rows"
    spark.range(400_000).select(F.xxhash64("id").alias("v"), F.repeat(F.lit("x"), 200).alias("wide")).write.parquet(path)
    r = global_rank(spark.read.parquet(path), [F.col("v")], partitions=16)
    got = r.agg(F.count_distinct("rank").alias("n"), F.min("rank").alias("a"), F.max("rank").alias("b")).first()
    assert tuple(got) == (400_000, 1, 400_000)


def test_parts_are_appended_once_and_unfinished_ones_never_read(spark):
    table = tempfile.mkdtemp(prefix="history-") + "/rows"
    assert read_parts(spark, table, "id long").count() == 0
    assert append_part(spark.range(5), table, 1).count() == 5
    assert append_part(spark.range(9), table, 1).count() == 5
    assert append_part(spark.range(5, 7), table, 12).count() == 2
    spark.range(100).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/part-000000000013-half")
    assert sorted(r.id for r in read_parts(spark, table, "id long").collect()) == list(range(7))
    assert read_parts(spark, table, "id long", below=12).count() == 5


def test_kmeans_ignores_row_order(spark):
    days = spark.range(300).select(F.lit("X").alias("symbol"), F.expr("date'2025-01-01' + cast(id as int)").alias("date"),
                                   *[(F.xxhash64("id", F.lit(c)) % 1000 / 1000.0).alias(c) for c in KMEANS_INPUTS])
    pick = lambda df: sorted((r.date, r.regime) for r in kmeans_regimes(df).collect())
    assert pick(days.coalesce(1)) == pick(days.orderBy(F.xxhash64("date")).coalesce(1))


def _tables(folder, **tables):
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_bars_merge_into_the_kept_table(spark, tmp_path):
    from barrelscope.plans.prices import ingest_price_bars
    names = spark.createDataFrame([("S", "S=F")], "symbol string, ticker string")
    deliver = lambda folder, rows: _tables(tmp_path / folder, instruments=names, price_bars=spark.createDataFrame(
        [("S=F", dt.date(2026, 1, d), c, c, c, c, 1.0, dt.datetime(2026, 2, load)) for d, c, load in rows],
        "ticker string, date date, open double, high double, low double, close double, volume double, loaded_at timestamp"))
    first, second = deliver("first", [(1, 10.0, 1), (2, 11.0, 5)]), deliver("second", [(1, 10.5, 2), (2, 99.0, 2), (3, 12.0, 2)])
    store = str(tmp_path / "bars")
    read = lambda df: sorted((r.date.day, r.close) for r in df.collect())
    assert read(ingest_price_bars(spark, first, store)) == [(1, 10.0), (2, 11.0)]
    for _ in range(2):  # a delivery loaded again changes nothing
        assert read(ingest_price_bars(spark, second, store)) == [(1, 10.5), (2, 11.0), (3, 12.0)]
    assert read(ingest_price_bars(spark, second)) == [(1, 10.5), (2, 99.0), (3, 12.0)]


def test_only_changed_years_are_written_and_unfinished_versions_passed_over(spark, tmp_path):
    from barrelscope.functions.storage import merge_years, read_years
    table = str(tmp_path / "table")

    def merge(*rows):
        df = spark.createDataFrame([(dt.date(y, 1, 1), v) for y, v in rows], "day date, v int")
        version = merge_years(table, df, lambda old, new: old.union(new).groupBy("day").agg(F.max("v").alias("v")), "day")
        return version, sorted((r.day.year, r.v) for r in read_years(spark, table, df.schema).collect())

    assert merge((2024, 1), (2025, 1)) == (1, [(2024, 1), (2025, 1)])
    written = set(tmp_path.glob("table/data-*/_year=2024/*.parquet"))
    (tmp_path / "table" / "manifest" / "part-000000000002-half").mkdir()  # as a run leaves it that was stopped
    assert merge((2024, 1), (2025, 3)) == (2, [(2024, 1), (2025, 3)])
    assert set(tmp_path.glob("table/data-*/_year=2024/*.parquet")) == written
    assert merge((2025, 3)) == (2, [(2024, 1), (2025, 3)])
