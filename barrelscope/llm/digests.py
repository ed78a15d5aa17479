"""SHA-256 over all rows of a group, joined in order, for groups of any size.

The rows of a group are joined in blocks first, so its one digest, which only a single task can
form, is made from a thousandth of the rows, read one after another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelscope.functions.ranking import global_rank
from barrelscope.session import ship_library

BLOCK = 1_000


def _digest(frames: Iterator[pd.DataFrame], separator: bytes) -> Iterator[pd.DataFrame]:
    """Digests of the groups of one partition, whose blocks come group by group in order."""
    key = running = None
    for frame in frames:
        done = []
        for group, block in zip(frame["group"].tolist(), frame["joined"]):
            if running is None or group != key:
                done += [(key, running.hexdigest())] if running else []
                key, running = group, hashlib.sha256()
            else:
                running.update(separator)
            running.update(block.encode("utf-8", "replace"))
        yield pd.DataFrame(done, columns=["group", "sha256"])
    if running:
        yield pd.DataFrame([(key, running.hexdigest())], columns=["group", "sha256"])


def joined_digests(rows: DataFrame, separator: str) -> DataFrame:
    """(group, sha256): the lowercase SHA-256 of the UTF-8 ``piece`` of all rows of each group, joined by ``separator``.

    ``rows``: ``group`` and ``place`` (long, never null) and ``piece`` (string; null counts as empty). Pieces
    are joined by ascending place; those of equal places in the order of the pieces.
    """
    ship_library(rows.sparkSession)
    pieces = rows.select("group", "place", F.coalesce("piece", F.lit("")).alias("piece"))
    ranked = global_rank(pieces, [F.col(c) for c in ("group", "place", "piece")], "_row")
    blocks = ranked.groupBy("group", F.floor(F.col("_row") / BLOCK).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_row", "piece"))), lambda r: r["piece"]), separator).alias("joined"))
    return blocks.repartition("group").sortWithinPartitions("group", "block").select("group", "joined") \
        .mapInPandas(partial(_digest, separator=separator.encode()), "group long, sha256 string")
