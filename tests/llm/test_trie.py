"""The prefix trie against a plain walk over all prefixes."""

import random

import pytest

from barrelscope.llm import lists, trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int"


def brute(convs):
    """node prefix -> (smallest id, depth, parent's smallest id, members, children, leaves, saved), and ends."""
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = {}
    for p, own in members.items():
        below = [q for q in members if q[:len(p)] == p]
        leaves = [q for q in below if not any(len(r) == len(q) + 1 and r[:len(q)] == q for r in members)]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].split()) for q in below if q)
        out[p] = (min(own), len(p), min(members[p[:-1]]) if p else None, len(own),
                  sum(len(q) == len(p) + 1 for q in below), len(leaves), saved)
    return out, {c: tuple(t) for c, t in convs.items()}


def made_up():
    """Made-up conversations that share openings: copies, openings of others, one long one, one without turns."""
    rnd = random.Random(5)
    texts = ["", "hello there", "one two  three", "é\tü", "x"]
    convs = {i: [(rnd.choice(["user", "assistant"]), rnd.choice(texts)) for _ in range(rnd.randint(1, 5))] for i in range(60)}
    convs |= {100 + i: convs[3] for i in range(30)} | {200: [("user", "x")] * 40, 201: [("user", "x")] * 25, 300: []}
    return convs


@pytest.mark.parametrize("short", [10_000, 7])
def test_nodes_and_ends_match_a_plain_walk(spark, monkeypatch, short):
    monkeypatch.setattr(lists, "SHORT", short)
    monkeypatch.setattr(trie, "BLOCK", 50)
    convs = made_up()
    rows = [(c, None if d == 0 else d, r or None, t or None, "clash", 1) for c, turns in convs.items() for d, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    nodes, ends = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(300,), (5,)], "conv_id long"))
    nodes = nodes.collect()
    want, ended = brute(convs)
    assert sorted(tuple(r)[1:] for r in nodes) == sorted(want.values(), key=lambda v: (v[0], v[1]))
    place = {r.node: (r.conv_id, r.depth) for r in nodes}
    assert {r.conv_id: place[r.node] for r in ends.collect()} == {c: want[p][:2] for c, p in ended.items()}


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, 0, "user", "a b"), (None, 0, "user", "a b"), (4, 0, "user", "a b")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {tuple(r)[1:] for r in trie.prefix_trie(df)[0].collect()}
    assert got == {(None, 0, None, 2, 1, 1, 2), (None, 1, None, 2, 1, 1, 2), (None, 2, None, 1, 0, 1, 0)}
    nodes, ends = trie.prefix_trie(df.limit(0))
    assert nodes.count() == ends.count() == 0


def test_sums_along_a_list(spark, monkeypatch):
    monkeypatch.setattr(lists, "SHORT", 3)
    order = random.Random(2).sample(range(500), 300)
    links = [(a, b, a % 7, 1) for a, b in zip(order, [*order[1:], None])]
    got = {r.id: (r.x, r.n) for r in lists.sums_before(spark.createDataFrame(links, "id long, next long, x long, n long"), ["x", "n"]).collect()}
    assert got == {a: (sum(b % 7 for b in order[:i]), i) for i, a in enumerate(order)}
