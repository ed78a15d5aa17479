"""Prefix sums along a linked list that is far too long for one task.

The list is shortened in steps: every element whose hash is smaller than those of both its
neighbours leaves, about a third of them, and tells the two of each other. As no two neighbours
leave together, a step is one grouped pass without a self-join, and all steps together handle
about three times the list. What is left in the end, at most ``SHORT`` elements, is walked in
one task. Then the elements return in reverse order, each adding what lies between it and
its former predecessor to that one's sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelscope.llm.tables import store
from barrelscope.session import ship_library

SHORT = 10_000


def _link(step: int, to: str | None) -> Column:
    """A link with the step that made it, so that the latest one is the greatest."""
    return F.when(F.col(to).isNotNull(), F.struct(F.lit(step).alias("step"), F.col(to).alias("id"))) if to \
        else F.lit(None).cast("struct<step:int,id:long>")


def _gathered(parts: DataFrame, values: list[str], step: int) -> DataFrame:
    """One stored row per element: its neighbours, what lies between it and the one before, and whether it leaves."""
    rows = parts.groupBy("id").agg(F.max("next").alias("next"), F.max("prev").alias("prev"), *[F.sum(v).alias(v) for v in values])
    draw = [F.xxhash64(F.lit(step), F.col(c)) for c in ("id", "next.id", "prev.id")]
    leaves = F.col("next").isNotNull() & F.col("prev").isNotNull() & (draw[0] < draw[1]) & (draw[0] < draw[2])
    return store(rows.withColumn("leaves", leaves), "lists")


def _parts(links: DataFrame, values: list[str], step: int) -> DataFrame:
    """What ``links`` (id, next, values) tell both ends: the first of its new neighbour, the second also of the values between."""
    return links.select("id", _link(step, "next").alias("next"), _link(step, None).alias("prev"), *[F.lit(0).cast("long").alias(v) for v in values]) \
        .union(links.where("next is not null").select("next", _link(step, None), _link(step, "id"), *values))


def _walk(frames: Iterator[pd.DataFrame], values: list[str]) -> Iterator[pd.DataFrame]:
    rows = [r for frame in frames for r in zip(*(frame[c].tolist() for c in ("id", "after", "first", *values)))]
    after, sums = {r[0]: r for r in rows}, []
    for at in (r[0] for r in rows if r[2]):
        total = [0] * len(values)
        while at is not None:
            _, following, _, *between = after[at]
            total = [a + b for a, b in zip(total, between)]
            sums.append((at, *total))
            at = following if following >= 0 else None
    yield pd.DataFrame(sums, columns=["id", *values], dtype="int64")


def sums_before(links: DataFrame, values: list[str]) -> DataFrame:
    """(id, *values): for each element of one list the sums of ``values`` over all elements before it.

    ``links`` has one row per element: ``id`` and ``next`` (long from 0 on; null at the end) and the
    ``values`` (long). An empty table gives no rows.
    """
    ship_library(links.sparkSession)
    step, left = 0, []
    rows = _gathered(_parts(links, values, step), values, step)
    while rows.count() > SHORT:
        gone, step = rows.where("leaves"), step + 1
        left.append(gone)
        told = gone.select(F.col("prev.id").alias("id"), F.col("next.id").alias("next"), *values)
        rows = _gathered(rows.where("not leaves").drop("leaves").union(_parts(told, values, step)), values, step)
    flat = rows.select("id", F.coalesce("next.id", F.lit(-1)).alias("after"), F.col("prev").isNull().alias("first"), *values)
    schema = ", ".join(f"{c} long" for c in ["id", *values])
    found = store(flat.coalesce(1).mapInPandas(partial(_walk, values=values), schema), "lists")
    for gone in reversed(left):
        before = found.select(F.col("id").alias("_prev"), *[F.col(v).alias(f"_{v}") for v in values])
        back = gone.join(before, F.col("prev.id") == F.col("_prev")).select("id", *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])
        found = store(found.union(back), "lists")
    return found
