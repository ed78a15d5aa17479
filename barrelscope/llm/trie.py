"""The prefix trie of conversations: which openings they share and what sharing them would save.

Every distinct sequence of first turns is a node, known by a hash of its turns that comes from
prefix sums, so that no conversation is gathered in one task. The nodes' Euler tour then passes
each node twice, entering and leaving it: an arc's successor is the entry of the first child, the
entry of the next sibling or the exit of the parent. The distributed ranking of that list
gives the sums over all arcs before an arc, and the difference between a node's two arcs is the sum
over its subtree, however deep or wide the trie is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelscope.functions.ranking import global_rank
from barrelscope.llm.lists import sums_before
from barrelscope.llm.tables import NO_ID, store
from barrelscope.llm.turns import in_order, with_places

# Rows whose running sums are formed in one task.
BLOCK = 200_000
WORD = r"[^\x20\x09-\x0D]+"


def _hashes(*values: str | Column) -> dict[str, Column]:
    """Two independent 64-bit hashes, so that equal pairs mean equal values."""
    return {"h1": F.xxhash64(*values), "h2": F.xxhash64(F.lit(1), *values)}


def _key(depth: Column, s1: Column, s2: Column, names: tuple[str, str]) -> list[Column]:
    return [h.alias(n) for h, n in zip(_hashes(depth, s1, s2).values(), names)]


def _running(rows: DataFrame, values: list[str]) -> DataFrame:
    """``rows`` (numbered by ``row``) with the sums of ``values`` over all rows up to each, in place of the values."""
    rows = rows.withColumn("_block", F.floor(F.col("row") / BLOCK))
    totals = rows.groupBy("_block").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    starts = totals.select("_block", *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    within = Window.partitionBy("_block").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    sums = rows.withColumns({v: F.sum(v).over(within) for v in values}).join(starts, "_block")
    return sums.withColumns({v: F.col(v) + F.col(f"_{v}") for v in values}).drop("_block", *[f"_{v}" for v in values])


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and opening of it: depth, node key (a, b), parent's key (pa, pb), words of the last turn."""
    ordered = in_order(turns)
    hashed = with_places(ordered).select(
        "conv", "row", "place", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
        *[h.cast("decimal(20,0)").alias(n) for n, h in _hashes("place", "role", "text").items()])
    hashed = store(hashed, "trie")
    # A turn's own hash is taken out again, which leaves the sums over the turns before it.
    sums = _running(hashed.withColumns({"s1": F.col("h1"), "s2": F.col("h2")}), ["s1", "s2"]) \
        .withColumns({"p1": F.col("s1") - F.col("h1"), "p2": F.col("s2") - F.col("h2")})
    sums = store(sums, "trie")
    starts = sums.where("place = 0").select("conv", F.col("p1").alias("_1"), F.col("p2").alias("_2"))
    own = {c: (F.col(c) - F.col(f"_{c[1]}")).cast("decimal(38,0)") for c in ("s1", "s2", "p1", "p2")}
    depth, zero = F.col("place") + 1, F.lit(0).cast("decimal(38,0)")
    openings = sums.join(starts, "conv").select(
        "conv", depth.alias("depth"), *_key(depth, own["s1"], own["s2"], ("a", "b")),
        *_key(F.col("place"), own["p1"], own["p2"], ("pa", "pb")), "words")
    everyone = hashed.select("conv")
    if conversations is not None:
        everyone = everyone.union(conversations.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID))))
    none = F.lit(None).cast("long")
    roots = everyone.distinct().select("conv", F.lit(0).cast("long").alias("depth"), *_key(F.lit(0).cast("long"), zero, zero, ("a", "b")), none, none, F.lit(0).cast("long"))
    return store(openings.union(roots), "trie")


def _tree(prefixes: DataFrame) -> DataFrame:
    """One numbered row per node. Siblings have successive numbers, in order of their smallest conversations."""
    nodes = prefixes.groupBy("a", "b").agg(
        F.min("depth").alias("depth"), F.min("conv").alias("conv"), F.count("*").alias("n_convs"),
        F.min("pa").alias("pa"), F.min("pb").alias("pb"), F.max("words").alias("words"))
    nodes = store(global_rank(nodes, [F.col(c) for c in ("depth", "pa", "pb", "conv")], "node"), "trie")
    families = nodes.where("depth > 0").groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(
        F.min("node").alias("first_child"), F.max("node").alias("last_child"), F.count("*").alias("n_children"))
    return store(nodes.join(families, ["a", "b"], "left").fillna(0, "n_children"), "trie")


def _tour(tree: DataFrame) -> DataFrame:
    """The Euler tour as a linked list: node n is entered by arc 2n and left by arc 2n + 1.

    Entries carry whether the node is a leaf and what sharing its last turn saves.
    """
    leaf = (F.col("n_children") == 0).cast("long")
    entries = tree.select((2 * F.col("node")).alias("id"), F.coalesce(2 * F.col("first_child"), 2 * F.col("node") + 1).alias("next"),
                          leaf.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    lasts = tree.where("last_child is not null").select(F.col("last_child").alias("node"), F.col("node").alias("parent"))
    after = F.when(F.col("parent").isNotNull(), 2 * F.col("parent") + 1).when(F.col("depth") > 0, 2 * F.col("node") + 2)
    exits = tree.select("node", "depth").join(lasts, "node", "left").select(2 * F.col("node") + 1, after, F.lit(0).cast("long"), F.lit(0).cast("long"))
    return entries.union(exits)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of the conversations in ``turns`` (conv_id, turn, role, text).

    ``nodes``: node (its number), conv_id (the smallest of its conversations), depth (turns),
    parent_conv_id, n_convs, n_children, n_leaves (childless nodes in its subtree, itself included)
    and saved_tokens: over its subtree, the words of each node's last turn times the
    conversations that repeat it. The root, depth 0, holds all conversations. ``ends``: conv_id and
    the node at which each conversation ends.

    Turns are ordered as in ``turns.in_order``; roles and texts must be equal to be shared, null
    ones count as empty. ``conversations`` may add ids (conv_id) of conversations without turns.
    Rows without a conv_id form one conversation, whose conv_id is null and comes before all
    others. Without any conversation both tables are empty.
    """
    prefixes = _prefixes(turns, conversations)
    tree = _tree(prefixes)
    sums = sums_before(_tour(tree), ["n_leaves", "saved_tokens"])
    sign = F.when(F.col("id") % 2 == 1, 1).otherwise(-1)
    below = sums.groupBy(F.floor(F.col("id") / 2).alias("node")).agg(*[F.sum(sign * F.col(c)).alias(c) for c in ("n_leaves", "saved_tokens")])

    def outer_id(name: str) -> Column:
        return F.when(F.col(name) != NO_ID, F.col(name))

    parents = tree.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv").alias("parent"))
    nodes = tree.join(below, "node").join(parents, ["pa", "pb"], "left").select(
        "node", outer_id("conv").alias("conv_id"), "depth", outer_id("parent").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens")
    last = prefixes.groupBy("conv").agg(F.max(F.struct("depth", "a", "b")).alias("_last")).select("conv", "_last.a", "_last.b")
    ends = last.join(tree.select("a", "b", "node"), ["a", "b"]).select(outer_id("conv").alias("conv_id"), "node")
    return nodes, ends
