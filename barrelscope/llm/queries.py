"""The operators applied to the stored tables under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelscope.llm import leaks, likelihood, lines, passages, pieces, secrets, shards, simhash, toxicity, urls
from barrelscope.llm.tables import NO_ID, read, store

# Host, path and verdict of the rules for web pages.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _fold(folds: int) -> Column:
    """The fold of a document: CRC-32 of its id's digits, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def piece_model(path: str | None = None) -> bytes:
    """The SentencePiece file at ``path``, by default the merge vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint over three-word shingles and its group at two bits or fewer."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle_words=3, max_distance=2)


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """The labels that models may learn from: those outside fold 0 of 5."""
    return read(spark, root, "labels").where(_fold(5) != 0)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity, learned from the labelled documents outside fold 0 of 5."""
    docs = read(spark, root, "documents")
    model = toxicity.learn(docs, training_labels(spark, root))
    return toxicity.score(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses to documents with larger ids, and a digest of the rest."""
    done = lines.shared_lines_removed(read(spark, root, "documents"), min_chars=40, min_docs=5)
    return done.select(F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 contiguous shards of nearly equal bytes."""
    return shards.balanced(read(spark, root, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, by five-word shingles from a containment of 0.8."""
    return leaks.leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each document's piece ids, and whether they decode to its text."""
    return pieces.encode(read(spark, root, "documents"), piece_model())


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's log10 probability, learned from all documents outside fold 2 of 7."""
    held_out = _fold(7) == 2
    scored = likelihood.document_scores(read(spark, root, "documents"), ~held_out, piece_model())
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """The lines that a document repeats of earlier ones, and other passages from 20 words on."""
    found = passages.repeated_spans(read(spark, root, "documents"), min_words=20)
    return found.select(F.when(F.col("_id") != NO_ID, F.col("_id")).alias("doc_id"), F.col("_text").alias("text_hash"), "spans")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Digests and places of likely secrets in all documents."""
    docs = read(spark, root, "documents")
    found = store(secrets.candidates(docs, secrets.dictionary(docs)), "secrets")
    return secrets.findings(found, secrets.train(secrets.weak_labels(found)))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """The rule that decides on each page's URL, and whether it is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge(read(spark, root, "pages"), rules).select(F.col("row.page_id").alias("page_id"), "host", "path", "rule", "verdict")
