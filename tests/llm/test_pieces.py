"""Piece ids against the SentencePiece library, and exact round trips."""

import os
import random

import pytest
import sentencepiece

from barrelscope.llm.pieces import Pieces, decode, encode


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def texts():
    rnd = random.Random(5)
    signs = ["the", "ing", " ", "  ", "\n", "é", "Ж", "漢字", "🙂", "\t", "0123", "AbC", ".", " ", "qz", "'s ", "token", " of"]
    return ["", None, " ", "a", "\n\n", "x" * 5000, "ab" * 30 + " end", "<s> </s> <0x0A>", "\x00​", "the same the same"] + \
        ["".join(rnd.choice(signs) for _ in range(rnd.randint(1, 120))) for _ in range(400)]


def test_ids_equal_the_library_and_decode_back(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = list(enumerate(texts())) + [(None, "no id"), (7, "repeated"), (7, "repeated")]
    df = spark.createDataFrame([(d, t, [1]) for d, t in rows], "doc_id long, text string, ids array<int>")
    coded = encode(df, model)
    got = coded.collect()
    assert sorted((r.doc_id or -1, r.ids) for r in got) == sorted((d or -1, library.encode(t or "")) for d, t in rows)
    assert all(r.exact and r.n_pieces == len(r.ids) for r in got)
    back = sorted((r.doc_id or -1, r.text) for r in decode(coded, model).collect())
    assert back == sorted((d or -1, t or "") for d, t in rows)
    assert encode(df.limit(0), model).count() == 0


def test_long_words_merge_like_short_ones(model, monkeypatch):
    words = ["".join(random.Random(i).choice("thedinga") for _ in range(40)) for i in range(50)]
    together = Pieces(model).encode(words)
    monkeypatch.setattr("barrelscope.llm.pieces.SHORT", 0)
    assert Pieces(model).encode(words) == together
