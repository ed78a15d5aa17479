"""The order of turns in conversations, numbered without gathering a conversation in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelscope.functions.ranking import global_rank
from barrelscope.llm.tables import NO_ID, store


def in_order(conversations: DataFrame) -> DataFrame:
    """(conv, row, turn, role, text) per row of ``conversations``, stored.

    ``row`` numbers all rows from 1 on, conversation after conversation, each by turn with missing
    turns first and equal turns by role and text. ``conv`` is the conv_id; rows without one form a
    conversation of their own. A null role or text counts as empty.
    """
    rows = conversations.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv"), "turn",
                                *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.col(c).asc_nulls_first() for c in ("conv", "turn", "role", "text")]
    return store(global_rank(rows, order, "row"), "turns")


def with_places(ordered: DataFrame) -> DataFrame:
    """The rows of ``in_order`` with ``place``, their position in the conversation from 0 on."""
    firsts = ordered.groupBy("conv").agg(F.min("row").alias("_first"))
    return ordered.join(firsts, "conv").withColumn("place", F.col("row") - F.col("_first")).drop("_first")
