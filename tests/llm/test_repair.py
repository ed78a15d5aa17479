"""Conversation repair against a search over whole conversations."""

import heapq
import random
import re

import pytest

from barrelscope.llm import repair
from barrelscope.llm.digests import joined_digests

SCHEMA = "conv_id long, turn long, role string, text string, cost string, row int"
BLANK = " \t\n\x0b\x0c\r"


def brute(rows):
    """Report and repaired turns of one conversation, by a search ordered by cost and then by edits."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    turns, seen = [], set()
    for _, role, text in rows:
        role, text = role or "", text or ""
        core = text.strip(BLANK)
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "" if core[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [r[0] for r in rows if r[0] is not None]
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    report = (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
              *[sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")],
              sum(p not in ("su", "ua", "au") for p in pairs))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, out = heapq.heappop(queue)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return (*report, cost, audit), list(out)
        state = (i, roles[-2:] if len(roles) < 2 else roles[-1:])
        if state in done:
            continue
        done.add(state)

        def push(more, letter, step, initial, turn):
            if re.fullmatch("s?(ua)*u?", roles + initial):
                heapq.heappush(queue, (cost + more, audit + letter, i + step, roles + initial, out + turn))

        for role in ("user", "assistant"):
            push(5, "I", 0, role[0], ((role, ""),))
        if i < len(turns):
            role, text, fault = turns[i]
            push(2, "D", 1, "", ())
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if role[:1] in ("s", "u", "a"):
                    push(extra, "K", 1, role[0], ((role, text),))
                for new in ("user", "assistant"):
                    push(1 + extra, "R", 1, new[0], ((new, text),))


def made_up():
    """Made-up conversations with every fault: wrong roles, cut, blank and repeated texts, missing numbers."""
    rnd = random.Random(3)
    texts = ["Yes.", "No!", "why?", "cut off", "", None, " \t", "end. ", "é\x0b"]
    rows = []
    for conv in range(120):
        texts_here = texts + [f"say {i}." for i in range(rnd.choice([0, 5, 40]))]
        for turn in range(rnd.choice([1, 2, 5, 9, 30])):
            role = rnd.choice(["system", "user", "assistant", "user", "assistant", "tool", None]) if conv % 3 else ["user", "assistant"][turn % 2]
            rows.append((conv, rnd.choice([turn, turn, turn + 2, None]), role, rnd.choice(texts_here)))
    return rows + [(None, 1, "user", "Hi."), (None, 1, "user", "Hi.")]


@pytest.mark.parametrize("chunk_turns", [1_000, 3])
def test_repairs_match_a_search_over_whole_conversations(spark, chunk_turns):
    rows = made_up()
    turns, reports = repair.repair(spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(5), chunk_turns)
    turns = turns.collect()
    got = {r.conv_id: tuple(r)[1:] for r in reports.collect()}
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r[1:])
    for conv, own in by.items():
        report, repaired = brute(own)
        assert got.pop(conv) == report, (conv, own)
        kept = sorted((t.turn, t.role, t.text) for t in turns if t.conv_id == conv)
        assert kept == [(i, *t) for i, t in enumerate(repaired)]
    assert not got


def test_no_conversations(spark):
    turns, reports = repair.repair(spark.createDataFrame([], SCHEMA))
    assert turns.count() == reports.count() == 0


def test_digests_of_joined_rows(spark, monkeypatch):
    import hashlib

    from barrelscope.llm import digests
    monkeypatch.setattr(digests, "BLOCK", 4)
    rows = [(g, p, None if p == 3 else f"é{p * 7 % 11}") for g in range(6) for p in range(g * 5)] + [(9, 1, "b"), (9, 1, "a")]
    got = {r.group: r.sha256 for r in joined_digests(spark.createDataFrame(rows, "group long, place long, piece string").repartition(3), "\n").collect()}
    by = {}
    for g, p, piece in sorted(rows, key=lambda r: (r[0], r[1], r[2] or "")):
        by.setdefault(g, []).append(piece or "")
    assert got == {g: hashlib.sha256("\n".join(own).encode()).hexdigest() for g, own in by.items()}
