"""Shared lines against a brute-force version."""

import random
from collections import defaultdict

from barrelscope.llm.lines import drop_shared_lines, shared_lines_removed


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def brute(rows, chars=40, docs=5):
    held = defaultdict(set)
    for d, t in rows:
        for line in (t or "").split("\n"):
            held[key(line)].add(d)
    gone = {k: max(ds) for k, ds in held.items() if len(k) >= chars and len(ds) >= docs}
    out = []
    for d, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if gone.get(key(x), d) == d]
        out.append((d, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_lines_match_brute_force(spark):
    rnd = random.Random(2)
    shared = [f"line {i} " + "wordÉ " * n for i, n in enumerate([5, 6, 7, 9, 30, 60])] + ["a" * 39, "b" * 40, "", " \t"]
    rows = []
    for d in range(120):
        lines = [rnd.choice(shared) if rnd.random() < 0.4 else f"own {d} {i} " + "x" * rnd.randint(0, 60) for i in range(rnd.randint(0, 12))]
        lines = [rnd.choice([x, x.upper(), "\t" + x + "\r"]) if "É" not in x else x for x in lines]
        rows.append((d * 3, "\n".join(lines)))
    rows += [(1000, None), (1001, ""), (1002, "\n\n"), (2, shared[4] + "\n" + shared[4]), (2, shared[4] + "\n" + shared[4])]
    df = spark.createDataFrame([(d, t, 9, "c") for d, t in rows], "doc_id long, text string, keeper int, kept string")
    got = sorted((r.row.doc_id, r.n_lines, r.n_dropped, r.kept) for r in shared_lines_removed(df).collect())
    want = brute(rows)
    assert got == want and sum(w[2] for w in want) > 100
    done = drop_shared_lines(df)
    assert done.columns == df.columns
    assert sorted((r.doc_id, r.text or "") for r in done.collect()) == sorted((w[0], w[3]) for w in want)


def test_missing_ids_and_empty_tables(spark):
    long = "the same long line in all of the documents here"
    df = spark.createDataFrame([(None, long)] * 3 + [(i, long) for i in range(4)], "doc_id long, text string")
    got = sorted((-1 if r.row.doc_id is None else r.row.doc_id, r.kept) for r in shared_lines_removed(df).collect())
    assert got == [(-1, "")] * 3 + [(0, ""), (1, ""), (2, ""), (3, long)]
    assert shared_lines_removed(df.limit(0)).count() == 0
