"""SimHash groups against a brute-force version over all pairs."""

import re

import xxhash

from barrelscope.llm import simhash
from barrelscope.llm.components import components

SCHEMA = "doc_id long, text string, fingerprint string, _text int"


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(bits, distance):
    group = {d: d for d in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def documents():
    """Made up for the test: copies, near copies, empty and one-word texts, odd white space."""
    base = " ".join(f"w{i * i % 97}x{i}" for i in range(400))
    texts = [base, base.upper(), base + " end", base.replace("w4x2 ", ""), None, "", "  \t", "one", "One", "two words",
             "a b c\x0bd É é", base[:900], base[:905], "x " * 300, "x  " * 301]
    texts += [" ".join(f"v{(i * k) % 89}" for i in range(60)) for k in range(3, 30)]
    return list(enumerate(texts))


def test_groups_match_brute_force(spark):
    rows = documents()
    df = spark.createDataFrame([(d, t, "clash", 1) for d, t in rows], SCHEMA)
    bits = {d: brute_fingerprint(t) for d, t in rows}
    want = brute_groups(bits, 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(df).collect()}
    assert got == {d: (f"{bits[d]:016x}", want[d]) for d, _ in rows}
    assert len(set(want.values())) < len(rows)
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_links_are_all_pairs_within_the_distance(spark):
    values = [0, 1, 3, 7, 1 << 32, 3 << 31, 1 << 62, -1, -2, -(1 << 33), 0x0F0F, 0x0F0E, 0x1F0E | 1 << 40]
    df = spark.createDataFrame([(v,) for v in values], "bits long")
    for distance, segments in ((1, 2), (2, 2), (3, 2), (2, 3), (4, 3)):
        got = {(r.a, r.b) for r in simhash.near_links(df, distance, segments).collect()}
        assert got == {(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "no id at all"), (7, "same"), (7, "same"), (9, "same"), (None, "same")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(df).collect())
    assert got == [(0, 0), (0, 7), (7, 7), (7, 7), (9, 7)]
    assert sorted((r.doc_id or 0, r.text) for r in simhash.drop_near_duplicates(df).collect()) == [(0, "no id at all"), (7, "same")]
    assert simhash.near_duplicates(df.limit(0)).count() == 0
    assert simhash.drop_near_duplicates(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(200, 100), (100, 300), (5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 200: 100, 300: 100}


def test_balls_are_not_broadcast(spark, capsys):
    bits = spark.range(100).selectExpr("xxhash64(id) bits")
    simhash.near_links(bits, 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
