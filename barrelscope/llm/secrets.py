"""Secrets in documents: long mixed tokens, judged by a random forest.

A pattern alone finds serial numbers, addresses and digests as readily as keys. A forest
trained on labelled findings sorts them by length, changes between kinds of characters, the
share that dictionary words cover, the document's path and the words around. Native functions
and Spark ML only; the secrets themselves never leave, only their digests.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = "[ \\t\\n\\x0B\\f\\r]+"
MIN_CHARS = 16
# A word falls into names before colons, values with their padding, and runs of other signs between them.
SIGNS = "[^A-Za-z0-9+/_-]+"
VALUE = "[A-Za-z0-9+/_-](?:[A-Za-z0-9+/_.@:-]*[A-Za-z0-9+/_-])?(?:=+(?![A-Za-z0-9+/_=.@:-]|[\"'`]+[A-Za-z0-9+/_-]))?"
PARTS = f"[A-Za-z_][A-Za-z0-9_.-]*+(?=:)|{VALUE}|{SIGNS}"
# Names that credentials are usually assigned to.
CREDENTIAL_NAMES = "(?i)(token|secret|passw|api_?key|access_?key|private_?key|credential|auth)"
TEST_PATHS = "(?i)(test|example|sample|fixture|mock|demo)"
FEATURES = ["n_chars", "changes", "digits", "upper", "variety", "covered", "test_path", "named", "assigned", "quoted", "word_after"]


def _share(value: Column, kind: str) -> Column:
    return F.length(F.regexp_replace(value, f"[^{kind}]", "")) / F.length(value)


def dictionary(docs: DataFrame, size: int = 2000) -> list[str]:
    """The ``size`` lower-case words of three letters or more that most documents have."""
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), "[^\\p{L}]+"))
    counts = docs.select(F.explode(words).alias("word")).where(F.length("word") >= 3).groupBy("word").count()
    return [r.word for r in counts.orderBy(F.desc("count"), "word").limit(size).collect()]


def candidates(docs: DataFrame, words: list[str], path: str = "source") -> DataFrame:
    """(doc_id, place, part, value, FEATURES...) of each value that might be a secret.

    Candidates have ``MIN_CHARS`` characters or more without quotes and signs around them, and
    both letters and digits. ``place`` counts the words before it, ``part`` the ``PARTS`` before it in its
    own word, as code, addresses and JSON without blanks hold many values in one. ``words`` is a dictionary, ``path`` the
    column that says where a document comes from, if ``docs`` has it. Null texts have none.
    """
    where = F.coalesce(F.col(path).cast("string"), F.lit("")) if path in docs.columns else F.lit("")
    split = docs.select("doc_id", where.alias("path"), F.split(F.coalesce("text", F.lit("")), BLANKS).alias("words"))
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: (F.length(F.get("words", i)) >= MIN_CHARS) & F.get("words", i).rlike("[0-9]"))
    near = split.where(F.exists("words", lambda w: F.length(w) >= MIN_CHARS)).select("doc_id", "path", "words", F.explode(places).alias("place"))
    around = near.select("doc_id", "path", "place", F.get("words", F.col("place")).alias("token"), *[
        F.coalesce(F.get("words", F.col("place") + k), F.lit("")).alias(n) for k, n in ((-2, "before_2"), (-1, "before"), (1, "after"))])
    part = lambda i: F.coalesce(F.get("parts", i), F.lit(""))
    fits = lambda v: (F.length(v) >= MIN_CHARS) & v.rlike("[A-Za-z]") & v.rlike("[0-9]")
    at = F.filter(F.sequence(F.lit(0), F.size("parts") - 1), lambda i: fits(F.get("parts", i)))
    values = F.transform(at, lambda i: F.struct(i.alias("part"), part(i).alias("value"), part(i - 2).alias("name"), part(i - 1).alias("left"), part(i + 1).alias("right")))
    found = around.withColumn("parts", F.regexp_extract_all("token", F.lit(PARTS), F.lit(0))) \
        .select("doc_id", "path", "place", "before_2", "before", "after", F.inline(values)) \
        .withColumn("own", F.when(F.col("left").rlike("[=:(]"), F.col("name")).otherwise(""))  # NAME=value, "NAME":"value", NAME("value")
    value = F.col("value")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0"), "[^aA0]+", "-")
    known = F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")
    parts = F.array_intersect(F.split(F.lower(value), "[^a-z]+"), known)
    named = F.concat_ws(" ", "own", "before", "before_2")
    flag = lambda c: c.cast("double")
    return found.select(
        "doc_id", "place", "part", "value", F.length(value).cast("double").alias("n_chars"), (F.length(kinds) / F.length(value)).alias("changes"),
        _share(value, "0-9").alias("digits"), _share(value, "A-Z").alias("upper"),
        (F.size(F.array_distinct(F.split(value, ""))) / F.length(value)).alias("variety"),
        (F.aggregate(parts, F.lit(0), lambda n, p: n + F.length(p)) / F.length(value)).alias("covered"),
        flag(F.col("path").rlike(TEST_PATHS)).alias("test_path"), flag(named.rlike(CREDENTIAL_NAMES)).alias("named"),
        flag(F.col("left").rlike("[=:]") | F.col("before").rlike("[=:]$")).alias("assigned"),
        flag(F.concat("left", "right").rlike("[\"'`]")).alias("quoted"),
        flag(F.lower("after").isin(words)).alias("word_after") if words else F.lit(0.0).alias("word_after"))


def _vectors(found: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)


def train(labelled: DataFrame, max_findings: int = 20_000) -> RandomForestClassificationModel | None:
    """A forest from candidates with ``secret`` (0/1), from at most ``max_findings`` of each class, picked by hash.

    None if either class is missing.
    """
    classes = [labelled.where(F.col("secret") == c).orderBy(F.xxhash64("value", "doc_id", "place", "part")).limit(max_findings) for c in (0, 1)]
    sample = classes[0].union(classes[1]).select(*FEATURES, F.col("secret").cast("double").alias("secret"))
    if sample.select("secret").distinct().count() < 2:
        return None
    return RandomForestClassifier(labelCol="secret", numTrees=24, maxDepth=6, seed=42).fit(_vectors(sample))


def findings(found: DataFrame, model: RandomForestClassificationModel | None, threshold: float = 0.5) -> DataFrame:
    """(doc_id, place, part, secret_sha256, score) of the candidates from ``threshold`` up; without a model all, with score 1."""
    digest = F.sha2("value", 256).alias("secret_sha256")
    if model is None:
        return found.select("doc_id", "place", "part", digest, F.lit(1.0).alias("score"))
    scored = model.transform(_vectors(found)).withColumn("score", vector_to_array("probability")[1])
    return scored.where(F.col("score") >= threshold).select("doc_id", "place", "part", digest, "score")


def weak_labels(found: DataFrame) -> DataFrame:
    """Candidates with ``secret`` set by rule, for tables without reviewed findings.

    A quoted value assigned to a credential's name is one; addresses, and values that
    dictionary words cover by half, are none. The rest stays unlabelled.
    """
    secret = (F.col("named") == 1) & (F.col("quoted") == 1)
    harmless = F.col("value").rlike("[@]|^[0-9.:]+$") | (F.col("covered") >= 0.5)
    return found.withColumn("secret", F.when(secret & ~harmless, 1).when(harmless, 0)).where("secret is not null")
