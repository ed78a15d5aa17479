"""The document pipeline on stored tables with planted copies, leaks and shared lines."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_every_stage_takes_effect(spark, sf0001, tmp_path):
    """The planted documents are made up for the test; their ids come after all others."""
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    words = lambda seed, n: " ".join(f"word{seed * 7919 % 1009}x{i * seed % 613}" for i in range(n))
    item = spark.read.parquet(os.path.join(sf0001, "benchmark.parquet")).orderBy(F.desc(F.length("text"))).first().text
    line = "this made-up notice stands at the end of several documents"
    texts = {1: words(3, 300), 2: words(3, 300), 3: f"{words(5, 80)}\n{item}\n{words(11, 80)}", **{k: f"{words(k, 120)}\n{line}" for k in range(20, 26)}}
    planted = spark.createDataFrame([(10**6 + k, t, "en", "made up", len(t)) for k, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.union(planted.select(*[F.col(c).cast(t) for c, t in docs.dtypes])).coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))

    rows, ids = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        rows = corpus_pipeline.store(stage(spark, rows, str(tmp_path)), "pipeline")
        ids[name] = {r.doc_id - 10**6 for r in rows.select("doc_id").where("doc_id > 1000000").collect()}
        if name == "line dedup":
            assert [r.doc_id for r in rows.where(F.col("text").contains(line)).collect()] == [10**6 + 25]
        if name != corpus_pipeline.STAGES[-1][0]:
            assert rows.columns == docs.columns
    assert ids["toxicity"] == ids["line dedup"] == set(texts)
    assert ids["SimHash near-dedup"] == set(texts) - {2}
    assert ids["benchmark decontamination"] == ids["SentencePiece encoding and decoding"] == set(texts) - {2, 3}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()} == {r.doc_id for r in rows.select("doc_id").collect()}
