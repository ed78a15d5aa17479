"""Benchmark leaks against containment computed for every pair."""

import random

from barrelscope.llm.leaks import drop_leaks, leaks


def brute(docs, items, n=5, least=0.8):
    import re
    grams = lambda t: set(zip(*(re.findall(r"[^\W_]+", (t or "").lower())[i:] for i in range(n))))
    out = set()
    for d, t in docs:
        own = grams(t)
        out |= {(d, i, round(len(g & own) / len(g), 9)) for i, x in items if (g := grams(x)) and len(g & own) / len(g) >= least}
    return out


def test_every_leak_is_found(spark):
    rnd = random.Random(3)
    vocabulary = [f"{a}{b}" for a in "blÉ kor vän pri".split() for b in range(60)]
    text = lambda n: [rnd.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(text(n))) for i, n in enumerate([3, 5, 6, 11, 20, 21, 40, 60, 61, 150, 400])] + [(99, None), (98, ""), (4, "x y")]
    docs = []
    for d in range(300):
        body = text(rnd.choice([0, 3, 30, 200, 3000]))
        if d % 2:
            item = rnd.choice(items[:11])[1].split()
            if d % 3 == 0:
                item[rnd.randrange(len(item))] = "changed"
            at = rnd.randint(0, len(body))
            body[at:at] = item
        docs.append((d, (", " if d % 5 else "\n").join(body).upper() if d % 7 == 0 else " ".join(body)))
    docs += [(None, items[7][1]), (1000, None), (1000, None)]
    df = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, item_id int")
    it = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id, round(r.containment, 9)) for r in leaks(df, it).collect()}
    want = brute(docs, items)
    assert got == want and len(want) > 80
    left = drop_leaks(df, it)
    assert left.columns == df.columns
    hit = {d for d, _, _ in want}
    assert sorted(r.doc_id for r in left.collect()) == sorted(d for d, _ in docs if d not in hit)
    assert leaks(df.limit(0), it).count() == 0 and leaks(df, it.limit(0)).count() == 0 and drop_leaks(df, it.limit(0)).count() == len(docs)
