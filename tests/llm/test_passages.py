"""Repeated passages: planted copies are found with their offsets, unique text stays."""

import random

from barrelscope.llm.passages import cut, remove_spans, repeated_spans


def test_planted_passages(spark):
    rnd = random.Random(11)
    sentence = lambda: " ".join(f"w{rnd.randint(0, 10**6)}" for _ in range(rnd.randint(3, 12))).capitalize() + rnd.choice([". ", "! ", ".\n"])
    passage = "".join(sentence() for _ in range(12)).strip()
    rows, held = [], set()
    for d in range(80):
        text = "".join(sentence() for _ in range(rnd.randint(1, 15)))
        if d % 4 == 0:
            text += f"broken off {d} " + (passage.upper() if d % 8 == 0 else passage) + " " + sentence()
            held.add(d)
        rows.append((d, text))
    rows += [(90, None), (91, ""), (92, max((t for d, t in rows if d % 4), key=len)), (None, "x y")]
    df = spark.createDataFrame([(d, t, 5) for d, t in rows], "doc_id long, text string, spans int")
    found = repeated_spans(df)
    texts = dict(rows)
    got = {r._id: r.spans for r in found.collect()}
    assert set(got) == held - {0} | {92}
    for d, spans in got.items():
        removed = " ".join(texts[d][s.start:s.end] for s in spans).lower().split()
        if d != 92:
            # The first sentence follows unfinished text and stays; all others go.
            assert removed == passage.lower().split()[-len(removed):] and len(removed) >= 0.7 * len(passage.split())
    done = remove_spans(df, found)
    assert done.columns == df.columns
    assert sorted((r.doc_id or -1, r.text or "", r.spans) for r in done.collect()) == sorted(
        (d or -1, cut(t, [s.asDict() for s in got.get(d, [])]) or "", 5) for d, t in rows)
    assert repeated_spans(df.limit(0)).count() == 0


def test_every_repeated_line_goes_and_first_ones_stay(spark):
    """Made-up texts of few different lines, short ones too, against a loop over all lines."""
    rnd = random.Random(7)
    lines = [" ".join(f"v{rnd.randint(0, 99)}" for _ in range(rnd.randint(1, 14))) + rnd.choice([".", ", and more.", ""]) for _ in range(400)]
    rows = [(d, "\n".join(rnd.choice([str.upper, str.title, str])(rnd.choice(lines)) for _ in range(rnd.randint(1, 9)))) for d in range(150)]
    rows += [(150, "\n".join(lines * 100)), (151, "x " * 30_000), (152, "begins otherwise " + "x " * 900), (3, rows[3][1])]
    found = {r._id: r.spans for r in repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    seen = set()
    for d, text in rows[:151]:
        gone, at = [range(s.start, s.end) for s in found.get(d, [])], 0
        for line in text.split("\n"):
            key, middle = " ".join(line.lower().split()), at + len(line) // 2
            assert any(middle in g for g in gone) or key not in seen, (d, line)
            # What stays is whole: no short passage within a new line is taken out.
            assert key in seen or not any(at in g and at + len(line) - 1 in g for g in gone)
            seen.add(key)
            at += len(line) + 1
    assert 151 not in found and sum(s.words for s in found[152]) >= 900


def test_repeated_rows_are_one_document(spark):
    text = "only here.\n" + "word " * 3
    df = spark.createDataFrame([(1, text), (1, text), (None, "else")], "doc_id long, text string")
    assert repeated_spans(df).count() == 0
