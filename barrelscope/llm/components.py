"""Connected components of a large graph, by alternating star steps.

Every step replaces the links of a node by links to the smallest node that it knows, first
from its larger neighbours (large star), then from its smaller ones (small star). The number
of links never grows, each component ends as one star around its smallest node, and no step
gathers a node's neighbours: they meet in grouped minima and plain joins only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelscope.llm.tables import store


def _lowest(pairs: DataFrame) -> DataFrame:
    """(node, low): the smallest of each node and its neighbours; pairs: (node, other)."""
    return pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    return both.where("other > node").join(_lowest(both), "node").select(F.col("other").alias("b"), F.col("low").alias("a"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    low = _lowest(down)
    moved = down.join(low, "node").select(F.col("other").alias("b"), F.col("low").alias("a"))
    return moved.union(low.select("node", "low"))


def components(links: DataFrame, job: str = "components") -> DataFrame:
    """(node, component) for every node of ``links`` (``a``, ``b``: long, neither null).

    ``component`` is the smallest node that can be reached. Nodes linked to none but
    themselves, and an empty table, give no rows.
    """
    links = store(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), job)
    seen = None
    while True:
        links = store(_small_star(_large_star(links)).where("a < b").distinct(), job)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(links.select("a", "a").distinct())
