"""Weighted fingerprints: the estimate of similarity, equal texts, and columns that pass through."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from barrelscope.llm.weighted import SAMPLES, fingerprints, likeness, signature


def test_estimate_follows_generalised_jaccard(spark):
    rnd = random.Random(6)
    rows, true = [], []
    for n in range(150):
        a = [f"w{n}_{int(rnd.paretovariate(0.7))}" for _ in range(300)]
        b = a[:rnd.randint(0, 300)] + [f"w{n}_{int(rnd.paretovariate(0.7))}" for _ in range(200)]
        x, y = Counter(a), Counter(b)
        true.append(sum((x & y).values()) / sum((x | y).values()))
        rows.append((n, " ".join(a), " ".join(b)))
    both = fingerprints(spark.createDataFrame(rows, "n int, a string, b string"), ["a", "b"])
    got = [r.near for r in both.select("n", likeness(F.col("a"), F.col("b")).alias("near")).orderBy("n").collect()]
    assert got == [float(np.mean(signature(a) == signature(b))) for _, a, b in rows]
    assert abs(np.mean(np.subtract(got, true))) < 0.02 and np.std(np.subtract(got, true)) < 0.08


def test_odd_rows(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "b  a", None), (2, None, "y"), (3, "", "y"), (4, "word " * 200_000 + " ".join(map(str, range(9_000))), "z")]
    got = fingerprints(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    assert sorted(map(str, [(r.doc_id, r.fingerprint) for r in got])) == sorted(map(str, [(d, f) for d, _, f in rows]))
    of = {r.doc_id: r.text for r in got}
    assert of[1] == of[None] and of[2] == of[3] == "0000" * SAMPLES and len(set(of.values())) == 3
    assert fingerprints(spark.createDataFrame([], "text string")).count() == 0
