"""From raw documents to piece ids: the operators of ``barrelscope.llm`` as one pipeline.

Every stage takes (spark, docs, folder of tables) and returns a DataFrame; ``run`` writes each
result to the shared folder and reads it again as the next stage's documents, so a stage
works on all that the one before it kept and no lost executor makes an earlier stage run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barrelscope.llm import leaks, lines, pieces, simhash, toxicity
from barrelscope.llm.queries import piece_model, training_labels
from barrelscope.llm.tables import read, store


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that do not score as toxic."""
    return toxicity.drop_toxic(docs, toxicity.learn(docs, training_labels(spark, root)))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the long lines that many of them share."""
    return lines.drop_shared_lines(docs, min_chars=40, min_docs=5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return leaks.drop_leaks(docs, read(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The piece ids of each document."""
    return pieces.encode(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ids of all documents that pass every stage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), "pipeline")
    return docs
