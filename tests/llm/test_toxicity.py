"""Toxicity scores: held-out accuracy on texts made up for the test, and odd rows."""

import random

from barrelscope.llm import toxicity

BAD = ["zorp", "blivet", "gnarfle"]  # stand for insults


def corpus(n, seed):
    rnd = random.Random(seed)
    words = [a + b for a in "ka lo mi ru te so".split() for b in "na bel tor vik dus pra ilo".split()]
    rows = []
    for d in range(n):
        text = [rnd.choice(words) for _ in range(rnd.randint(10, 200))]
        if toxic := int(rnd.random() < 0.3):
            for _ in range(rnd.randint(1, 6)):
                text.insert(rnd.randrange(len(text)), rnd.choice(BAD).upper() if d % 3 else rnd.choice(BAD) + "!!")
        rows.append((d, " ".join(text), toxic, "x"))
    return rows


def test_held_out_accuracy_and_filter(spark):
    df = spark.createDataFrame(corpus(1500, 1), "doc_id long, text string, toxic int, score string")
    labels = df.where("doc_id % 5 != 0").select("doc_id", "toxic")
    docs = df.select("doc_id", "text", "score")
    model = toxicity.learn(docs, labels)
    truth = {r.doc_id: r.toxic for r in df.where("doc_id % 5 = 0").collect()}
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == 1500
    right = sum((got[d] >= 0.5) == bool(t) for d, t in truth.items())
    assert right / len(truth) > 0.97
    left = toxicity.drop_toxic(docs, model)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {d for d, s in got.items() if s < 0.5}


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "a"), (3, ""), (4, "zorp " * 50000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (4, None), (99, 0)], "doc_id long, toxic int")
    for marks in (labels, labels.limit(0)):
        model = toxicity.learn(docs, marks)
        assert len([r for r in toxicity.score(docs, model).collect() if 0 <= r.score <= 1]) == 5
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_insults_of_a_rare_language_count(spark):
    rare, insults = [a + b for a in ("xi", "ye", "zo") for b in ("fen", "gam", "hup", "wes")], "flumo drask pindo"  # invented words
    rnd = random.Random(2)
    rows = corpus(2500, 3)
    rows += [(7000 + d, " ".join(rnd.choices(rare, k=30)) + (f" {insults} " if d < 14 else " ") + rnd.choice(rare), int(d < 14), "x") for d in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    held_out = df.where("doc_id >= 7000 and doc_id % 7 = 0")
    labels = df.join(held_out, "doc_id", "left_anti").select("doc_id", "toxic")
    got = {r.doc_id: r.score for r in toxicity.score(held_out, toxicity.learn(df, labels)).collect()}
    assert {d for d, s in got.items() if s >= 0.5} == {r.doc_id for r in held_out.where("toxic = 1").collect()} != set()
    assert labels.where("doc_id >= 7000 and toxic = 1").count() < 0.02 * labels.where("toxic = 1").count()
    few = df.where("doc_id < 4")  # folds without any word in a dictionary
    assert toxicity.score(few, toxicity.learn(few, df.select("doc_id", "toxic"))).count() == 4
