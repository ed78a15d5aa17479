"""Balanced shards: contiguous, near equal and gapless."""

import random
import zlib

from barrelscope.llm.shards import balanced


def test_shards_are_contiguous_and_near_equal(spark):
    rnd = random.Random(4)
    rows = [(d, "é" * rnd.randint(0, 50)) for d in rnd.sample(range(10**6), 3000)] + [(5, None), (5, None), (None, "x")]
    df = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, shard int").repartition(7)
    got = balanced(df, 10).collect()
    want = sorted((d or 0, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t in rows)
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in got) == want
    by = {}
    for r in got:
        by.setdefault(r.shard, []).append(r)
    total = sum(r.size for r in got)
    assert sorted(by) == list(range(10))
    last = -1
    for k in range(10):
        own = sorted(by[k], key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own)))
        ids = [r.doc_id or 0 for r in own]
        assert ids == sorted(ids) and ids[0] >= last
        last = ids[-1]
        assert abs(sum(r.size for r in own) - total / 10) <= 120
    assert balanced(df.limit(0), 10).count() == 0
