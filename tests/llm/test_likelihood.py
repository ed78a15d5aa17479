"""Document probabilities: segmentations listed one by one, plain counts, and held-out gain."""

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barrelscope.llm import likelihood
from barrelscope.llm.likelihood import END, Lattice, document_scores, tokens


def model():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_all_segmentations_count():
    first = {"▁": 0.3, "▁a": 0.5, "▁ab": 0.2}
    later = {"a": 0.1, "b": 0.2, "ab": 0.1, "ba": 0.1, "aba": 0.05}
    lattice = Lattice({k: math.log(v) for k, v in first.items()}, {k: math.log(v) for k, v in later.items()}, math.log(0.25), math.log(0.001))

    def total(rest, begun):
        if not rest:
            return 1.0
        return sum(w * total(rest[len(p):], True) for p, w in (later if begun else first).items() if rest.startswith(p))

    for word in ["a", "ab", "abab", "babaab"]:
        assert math.isclose(math.exp(lattice.log_probability(word)), 0.25 * total("▁" + word, False))
        uses = Counter()
        lattice.expected(word, 3, uses)
        assert math.isclose(sum(n * len(p) for (_, p), n in uses.items()), 3 * (len(word) + 1))


def test_scores_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "HEAD_WORDS", 5)
    rnd = random.Random(8)
    words = ["the", "The", "of", "token", "naïve", "漢", "x" * 300] + [f"w{i}" for i in range(40)]
    rows = [(d, " ".join(rnd.choice(words) for _ in range(rnd.randint(0, 30)))) for d in range(60)] + [(60, None), (61, ""), (None, "of"), (None, "of")]
    df = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, score int")
    learn = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False))
    got = document_scores(df, learn, model()).collect()
    c = Counter(w for d, t in rows if d and d % 3 for w in tokens(t))
    n, v = sum(c.values()), len(c)
    assert c[END] == sum(1 for d, _ in rows if d and d % 3) and len(got) == len(rows)
    by = {r.doc_id: r for r in got}
    for d, t in rows:
        own = tokens(t)
        assert (by[d].n_tokens, by[d].n_known, by[d].train_tokens) == (len(own), sum(c[w] > 0 for w in own), n)
        assert math.isclose(by[d].base_score, sum(math.log10((c[w] + 1) / (n + v + 1)) for w in own), abs_tol=1e-9)
        assert by[d].score < 0
    assert document_scores(df.limit(0), learn, model()).count() == 0
    assert document_scores(df, F.lit(False), model()).where("score < 0").count() == len(rows)


def test_held_out_words_beat_random_letters(spark):
    rnd = random.Random(9)
    parts = ["ing", "the", "tion", "er", "st", "ab", "om"]
    words = lambda: " ".join("".join(rnd.choice(parts) for _ in range(3)) for _ in range(30))
    junk = lambda t: "".join(rnd.sample(t, len(t)))
    rows = [(d, words()) for d in range(300)]
    rows += [(1000 + d, junk(t)) for d, t in rows if d % 3 == 0]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in document_scores(df, (F.col("doc_id") < 1000) & (F.col("doc_id") % 3 != 0), model()).collect()}
    assert all(got[d] > got[1000 + d] for d in range(0, 300, 3))


def test_kinds_and_recurring_words_beat_plain_counts_on_held_out_texts(spark):
    rnd = random.Random(10)
    kinds = {k: [f"{k}{a}{b}" for a in "aeiou" for b in "lmnrst"] for k in ("ba", "ko", "zu")}
    rows = [(d, " ".join(rnd.choices(kinds[k], k=40)), k) for d in range(150) for k in [rnd.choice(list(kinds))]]
    df = spark.createDataFrame([*rows, (200, None, None), (201, "", "ba")], "doc_id long, text string, lang string")
    learn = F.col("doc_id") % 3 != 0
    got = {r.doc_id: r for r in document_scores(df, learn, model()).collect()}
    held_out = [got[d] for d in range(0, 150, 3)]
    assert all(r.score > r.base_score + 10 for r in held_out)
    # The kind of a document is not looked at when it is scored.
    hidden = df.withColumn("lang", F.when(learn, F.col("lang")))
    again = {r.doc_id: r.score for r in document_scores(hidden, learn, model()).collect()}
    assert all(math.isclose(again[d], got[d].score, rel_tol=1e-9) for d in got)
    assert got[200].score == got[201].score


def test_rare_words_are_weighed_by_kind_like_common_ones(spark, monkeypatch):
    rnd = random.Random(13)
    rows = [(d, " ".join(rnd.choices([f"{k}{a}{b}" for a in "aeiou" for b in "lmn"], k=30)), k) for d in range(90) for k in [f"q{d % 9}"]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    scores = []
    for head in (100_000, 4):
        monkeypatch.setattr(likelihood, "HEAD_WORDS", head)
        scores.append({r.doc_id: r.score for r in document_scores(df, F.col("doc_id") % 4 != 0, model()).collect()})
    assert len(scores[0]) == 90 and all(math.isclose(s, scores[1][d], rel_tol=1e-9) for d, s in scores[0].items())


def test_draws_from_the_urn():
    own = likelihood.URN * 10 ** -2.0
    assert math.isclose(likelihood.again(-2.0, 4), sum(math.log10(own + j) for j in (1, 2, 3)), rel_tol=1e-9)
    assert likelihood.again(-400.0, 1) == 0
