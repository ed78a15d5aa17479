"""Repair of the turn structure of conversations with the cheapest edits.

A repaired conversation alternates user and assistant, after at most one system turn, and ends with
the assistant. Each turn may be kept, given another role or deleted, and empty turns inserted;
a shortest path through four states (what came last) finds the cheapest edits. Conversations
are cut into chunks of bounded length that are solved in parallel (rank convergence): costs run
backwards through each chunk from a guessed vector of costs at its end. Chunks whose guess was
wrong, by more than a constant, run again from the vector that the following chunk really has,
until none is left; errors rarely survive a few turns, so this takes one or two passes. The
vectors then drive the choice of edits, again chunk by chunk, from each state in which a
chunk may begin.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelscope.llm.tables import NO_ID, store
from barrelscope.llm.turns import in_order
from barrelscope.session import ship_library

BLANKS = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The turn that a state asks for next, unless it is the system turn.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# Costs of ending in each state: what has to be inserted still.
END = (0, 2 * INSERT, INSERT, 0)
Costs = tuple[int, ...]
# Repaired turns that a task hands on at once.
BATCH = 50_000


def _edits(turn: str, state: int) -> list[tuple[str, int, int]]:
    """(letter, cost, next state) of what can be done with a turn in ``state``, by letter.

    ``turn`` is the role's initial, in upper case if the text is truncated, or ``-`` if it must go.
    """
    found = [("D", DELETE, state)]
    if turn == "-":
        return found
    extra, role, wanted = TRUNCATED * turn.isupper(), turn.lower(), NEXT[state]
    if role == "s" and state == START:
        found.append(("K", KEEP + extra, SYSTEM))
    if role == {USER: "u", ASSISTANT: "a"}[wanted]:
        found.append(("K", KEEP + extra, wanted))
    return [*found, ("R", REROLE + extra, wanted)]


STEPS = {(t, s): _edits(t, s) for t in "suaxSUAX-" for s in range(4)}


def _with_inserts(costs: list[int]) -> Costs:
    """Costs in each state if up to two turns may be inserted first."""
    once = [min(c, INSERT + costs[NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(min(c, INSERT + once[NEXT[s]]) for s, c in enumerate(once))


def _backwards(turns: str, end: Costs) -> list[Costs]:
    """The cost vectors before each turn and after the last."""
    vectors = [tuple(end)]
    for turn in reversed(turns):
        after = vectors[-1]
        vectors.append(_with_inserts([min(cost + after[to] for _, cost, to in STEPS[turn, s]) for s in range(4)]))
    return vectors[::-1]


@lru_cache(10_000)
def _first_vector(turns: str, end: Costs) -> Costs:
    return _backwards(turns, end)[0]


@lru_cache(10_000)
def _trace(turns: str, end: Costs, last: bool, state: int) -> tuple[str, int]:
    """The cheapest edits from ``state`` on, the least string of equally cheap ones, and the state after them."""
    vectors, audit = _backwards(turns, end), []
    for turn, here, after in zip(turns, vectors, vectors[1:]):
        while True:
            options = [(letter, to) for letter, cost, to in STEPS[turn, state] if cost + after[to] == here[state]]
            if options and options[0][0] == "D" or INSERT + here[NEXT[state]] != here[state]:
                break
            audit.append("I")
            state = NEXT[state]
        letter, state = options[0]
        audit.append(letter)
    while last and END[state]:
        audit.append("I")
        state = NEXT[state]
    return "".join(audit), state


def _faults(ordered: DataFrame) -> DataFrame:
    """The rows of ``in_order`` with ``fault``, the first that a turn has, and ``initial``, that of its role."""
    core = F.btrim("text", F.lit(BLANKS))
    same = {"h1": F.xxhash64("role", "text"), "h2": F.xxhash64(F.lit(1), "role", "text")}
    rows = ordered.select("conv", "row", "turn", F.substring("role", 1, 1).alias("initial"), (core == "").alias("blank"),
                          F.substring(core, -1, 1).isin(".", "!", "?").alias("whole"), *[h.alias(n) for n, h in same.items()])
    firsts = rows.groupBy("conv", "h1", "h2").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("whole"), "truncated").otherwise("none")
    return store(rows.join(firsts, "row", "left").select("conv", "row", "turn", "initial", fault.alias("fault")), "repair")


def _chunks(faults: DataFrame, chunk_turns: int) -> DataFrame:
    """(conv, chunk, turns, first_row, illegal, last): the turns of each chunk as one string, a character each.

    The row after a chunk is there too while neighbouring roles are counted.
    """
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    chunk = F.floor(F.col("row") / chunk_turns)
    both = F.when(F.col("row") % chunk_turns == 0, F.array(chunk, chunk - 1)).otherwise(F.array(chunk))
    rows = faults.select("conv", "row", role.alias("role"), mark.alias("mark"), chunk.alias("own"), F.explode(both).alias("chunk"))
    found = rows.groupBy("conv", "chunk").agg(
        F.array_sort(F.collect_list(F.struct("row", "role"))).alias("roles"), F.min("row").alias("first_row"),
        F.array_sort(F.collect_list(F.when(F.col("own") == F.col("chunk"), F.struct("row", "mark")))).alias("marks"))
    pairs = F.transform(F.sequence(F.lit(1), F.size("roles") - 1), lambda i: F.concat(F.get("roles", i - 1)["role"], F.get("roles", i)["role"]))
    illegal = F.when(F.size("roles") > 1, F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au")))).otherwise(0)
    found = found.where(F.size("marks") > 0).select(
        "conv", "chunk", F.array_join(F.transform("marks", lambda m: m["mark"]), "").alias("turns"), "first_row", illegal.cast("long").alias("illegal"))
    ends = found.groupBy("conv").agg(F.max("chunk").alias("_last"))
    return store(found.join(ends, "conv").select("*", (F.col("chunk") == F.col("_last")).alias("last")).drop("_last"), "repair")


def _solved(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield frame.assign(begin=[list(_first_vector(t, tuple(e))) for t, e in zip(frame["turns"], frame["end"])])


def _relative(costs: str) -> Column:
    return F.transform(costs, lambda c: c - F.array_min(costs))


def _converged(chunks: DataFrame) -> DataFrame:
    """``chunks`` with the costs at each one's ``end``, which are right but for a constant, and at its ``begin``."""
    def solve(rows: DataFrame) -> DataFrame:
        return rows.mapInPandas(_solved, f"{', '.join(f'{n} {t}' for n, t in rows.dtypes)}, begin array<int>")

    chunks = store(solve(chunks.withColumn("end", F.array(*[F.lit(c) for c in END]))), "repair")
    while True:
        following = chunks.select("conv", (F.col("chunk") - 1).alias("chunk"), _relative("begin").alias("real"))
        checked = chunks.where("not last").join(following, ["conv", "chunk"])
        wrong = store(checked.where(F.col("real") != _relative("end")), "repair")
        if wrong.isEmpty():
            return chunks
        again = solve(wrong.drop("begin", "end").withColumnRenamed("real", "end")).select(*chunks.columns)
        chunks = store(chunks.join(wrong.select("conv", "chunk"), ["conv", "chunk"], "left_anti").union(again), "repair")


def _traced(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = [[_trace(t, tuple(e), l, s) for s in range(4)] for t, e, l in zip(frame["turns"], frame["end"], frame["last"])]
        yield frame[["conv", "chunk"]].assign(audits=[[a for a, _ in f] for f in found], states=[[s for _, s in f] for f in found],
                                              kept=[[len(a) - a.count("D") for a, _ in f] for f in found])


def _composed(chunks: DataFrame) -> DataFrame:
    """(conv, chunk, state, turn): the state in which each chunk begins and the turns that the ones before it leave.

    A chunk maps each state to another; the maps of ever longer runs of chunks are composed, doubling each time.
    """
    first = chunks.groupBy("conv").agg(F.min("chunk").alias("_first"))
    runs = store(chunks.join(first, "conv").select("conv", "chunk", (F.col("chunk") - F.col("_first")).alias("nth"), "states", "kept"), "repair")
    longest, reach = runs.agg(F.max("nth")).first()[0] or 0, 1
    while reach <= longest:
        before = runs.select("conv", (F.col("nth") + reach).alias("nth"), F.col("states").alias("_s"), F.col("kept").alias("_k"))
        through = F.transform("_s", lambda s: F.get("states", s))
        left = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.get("_k", i) + F.get("kept", F.get("_s", i)))
        joined = runs.join(before, ["conv", "nth"], "left")
        runs = store(joined.select("conv", "chunk", "nth", F.coalesce(through, "states").alias("states"),
                                   F.when(F.col("_k").isNull(), F.col("kept")).otherwise(left).alias("kept")), "repair")
        reach *= 2
    begins = runs.select("conv", (F.col("nth") + 1).alias("nth"), F.get("states", F.lit(START)).alias("state"), F.get("kept", F.lit(START)).alias("turn"))
    return runs.select("conv", "chunk", "nth").join(begins, ["conv", "nth"], "left").fillna({"state": START, "turn": 0}).drop("nth")


def _applied(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The turns that the edits leave: which row each one comes from, if any, and its role, if it is a new one."""
    columns, found = ["conv", "turn", "row", "role"], []
    for frame in frames:
        for conv, row, turns, audit, state, turn in zip(*(frame[c].tolist() for c in ("conv", "first_row", "turns", "audit", "state", "turn"))):
            marks = iter(turns)
            for letter in audit:
                mark = "" if letter == "I" else next(marks)
                if letter != "D":
                    state = SYSTEM if letter == "K" and state == START and mark in "sS" else NEXT[state]
                    role = None if letter == "K" else {USER: "user", ASSISTANT: "assistant"}[state]
                    found.append((conv, turn, row if mark else None, role))
                    turn += 1
                row += bool(mark)
            if len(found) >= BATCH:
                yield pd.DataFrame(found, columns=columns).astype({"row": "Int64"})
                found = []
    yield pd.DataFrame(found, columns=columns).astype({"row": "Int64"})


def repair(conversations: DataFrame, chunk_turns: int = 1_000) -> tuple[DataFrame, DataFrame]:
    """(turns, reports) of the repaired ``conversations`` (conv_id, turn, role, text).

    ``turns``: conv_id, turn (from 0 on), role, text. ``reports``, one row per conversation: conv_id; gaps
    (missing turn numbers); blank, duplicate, truncated (turns by their first fault); illegal
    (neighbouring roles other than system-user, user-assistant, assistant-user); cost; audit (the
    edits in order: K keep, R rerole, D delete, I insert).

    Blank texts and turns whose role and text came before must go. A text whose last character other
    than a blank is none of ``.!?`` is truncated; it may stay at a cost. Roles are told by
    their first letter. Of equally cheap repairs the one whose audit is first in ASCII order is taken; a
    conversation of which nothing is worth keeping ends up empty.

    Turns are ordered as in ``turns.in_order``. Null roles and texts count as empty; missing turn
    numbers don't count for gaps. Rows without a conv_id form one conversation. An empty table gives
    empty tables. Only the audit, one string, gathers what belongs to a conversation.
    """
    ship_library(conversations.sparkSession)
    ordered = in_order(conversations)
    faults = _faults(ordered)
    chunks = _converged(_chunks(faults, chunk_turns))
    traced = store(chunks.select("conv", "chunk", "turns", "end", "last").mapInPandas(
        _traced, "conv long, chunk long, audits array<string>, states array<int>, kept array<long>"), "repair")
    begins = _composed(traced.drop("audits"))
    chosen = store(chunks.join(traced.select("conv", "chunk", "audits"), ["conv", "chunk"]).join(begins, ["conv", "chunk"]).select(
        "conv", "chunk", "first_row", "turns", "illegal", "begin", "state", "turn", F.get("audits", "state").alias("audit")), "repair")

    conv_id = F.when(F.col("conv") != NO_ID, F.col("conv")).alias("conv_id")
    edits = chosen.select("conv", "first_row", "turns", "audit", "state", "turn").mapInPandas(_applied, "conv long, turn long, row long, role string")
    source = ordered.select("row", F.col("role").alias("_role"), "text")
    turns = edits.join(source, "row", "left").select(
        conv_id, "turn", F.coalesce("role", "_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    cost = F.when(F.col("nth") == F.col("chunk"), F.get("begin", F.lit(START))).otherwise(F.array_min("begin"))
    firsts = chosen.groupBy("conv").agg(F.min("chunk").alias("nth"))
    solved = chosen.join(firsts, "conv").groupBy("conv").agg(
        F.sum("illegal").alias("illegal"), F.sum(cost).alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "audit"))), lambda c: c["audit"]), "").alias("audit"))
    counted = faults.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    return turns, counted.join(solved, "conv").select(conv_id, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
