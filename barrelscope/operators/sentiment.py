"""Headline sentiment: dictionary, rule and learned scorers, and their consensus.

The dictionary and rule scorers are single projections over token arrays with map lookups,
so scoring adds no shuffle. The learned scorer is an MLlib pipeline (TF-IDF over a fixed
vocabulary, multinomial logistic regression) trained on a small weakly labelled corpus; the
vocabulary, IDF vector and coefficients are the only things that reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barrelscope.functions.columns import col_, polarity_label, rnd
from barrelscope.functions.lexicon import DEFAULT_LEXICON, Lexicon
from barrelscope.functions.text import tokens


def dictionary_score(headline, lex: Lexicon = DEFAULT_LEXICON) -> Column:
    """(pos - neg) / (pos + neg) to 3 places; a negator directly before a hit flips it."""
    toks = tokens(headline)
    pol, neg = lex.polarity_map(), lex.negator_map()

    def hit(t, i):
        p = F.try_element_at(pol, t)
        prev = F.get(toks, i - 1)
        flipped = (i > 0) & F.coalesce(F.map_contains_key(neg, F.coalesce(prev, F.lit(""))), F.lit(False))
        return F.when(p.isNull(), F.lit(0.0)).when(flipped, -p).otherwise(p)

    hits = F.transform(toks, hit)
    pos = F.size(F.filter(hits, lambda h: h > 0))
    negs = F.size(F.filter(hits, lambda h: h < 0))
    total = pos + negs
    return F.when(total > 0, rnd((pos - negs) / total, 3)).otherwise(F.lit(0.0))


def rule_score(headline, lex: Lexicon = DEFAULT_LEXICON, gain: float = 0.8) -> Column:
    """tanh(gain * sum of modified weights) to 3 places.

    For each weighted token the token two before is tested first, then the one before; the
    first negator (x -0.8) or booster (x factor) found is the only modifier applied.
    """
    toks = tokens(headline)
    wmap, mmap = lex.weight_map(), lex.modifier_map()

    def modified(t, i):
        w = F.try_element_at(wmap, t)
        m2 = F.when(i >= 2, F.try_element_at(mmap, F.coalesce(F.get(toks, i - 2), F.lit(""))))
        m1 = F.when(i >= 1, F.try_element_at(mmap, F.coalesce(F.get(toks, i - 1), F.lit(""))))
        return w * F.coalesce(m2, m1, F.lit(1.0))

    vals = F.filter(F.transform(toks, modified), lambda v: v.isNotNull())
    total = F.aggregate(vals, F.lit(0.0), lambda a, v: a + v)
    return F.when(F.size(vals) > 0, rnd(F.tanh(total * gain), 3)).otherwise(F.lit(0.0))


def consensus(scores: list[str], out_score: str = "consensus_score") -> dict[str, Column]:
    """Consensus of per-method scores already rounded to 3 places.

    Score: mean of the scores to 3 places, summed as integer thousandths so the order of
    addition cannot move a tie. Label: majority vote of the methods' labels; without a
    majority the first method's label. Agreement: 'votes/methods'.
    """
    thousandths = sum((F.round(col_(s) * 1000).cast("long") for s in scores), F.lit(0).cast("long"))
    score = rnd(thousandths / (1000.0 * len(scores)), 3)
    labels = F.array(*[polarity_label(col_(s)) for s in scores])
    counts = F.transform(labels, lambda lab: F.size(F.filter(labels, lambda o: o == lab)))
    best = F.array_max(counts)
    # first label reaching the highest vote count
    pos = F.array_position(counts, best)
    label = F.element_at(labels, pos.cast("int"))
    return {out_score: score, "consensus_label": label,
            "agreement": F.concat(best.cast("string"), F.lit(f"/{len(scores)}"))}


# --- learned scorer ------------------------------------------------------------------------

# Sentence templates of the weakly labelled training corpus: one {w} slot for a lexicon word.
POSITIVE_TEMPLATES = (
    "{w} was the word of the morning on the trading floor",
    "brokers put {w} at the top of their notes on diesel",
    "one more {w} for heating oil, says the evening bulletin",
    "cargo buyers woke up to {w} in the market for crude",
    "from the pit: {w} in every barrel contract",
)
NEGATIVE_TEMPLATES = (
    "{w} filled the afternoon call with refinery owners",
    "the gasoline page led with {w} for a second day",
    "owners of crude blame {w} for a long night at the port",
    "no desk escaped the {w} in jet fuel",
    "pension funds ask how far the {w} in oil will go",
)
NEUTRAL_SENTENCES = (
    "a tanker of crude left the terminal on Tuesday as planned",
    "the exchange publishes its contract calendar for next year",
    "the ministry names a new head of its pipeline office",
    "an annual energy forum opens in the harbour city",
    "surveyors finish their map of the northern gas field",
)
WORDS_PER_POLARITY = 30
NEUTRAL_COPIES = 20

CORPUS_SCHEMA = T.StructType([
    T.StructField("text", T.StringType()), T.StructField("label", T.IntegerType()),
    T.StructField("word", T.StringType()), T.StructField("template", T.IntegerType()),
    T.StructField("copy", T.IntegerType()),
])


def weak_label_corpus(spark: SparkSession, lex: Lexicon = DEFAULT_LEXICON,
                      positive_templates=POSITIVE_TEMPLATES, negative_templates=NEGATIVE_TEMPLATES,
                      neutral=NEUTRAL_SENTENCES) -> DataFrame:
    """Training sentences: each of the first 30 (sorted) positive words in each positive
    template (label 1), likewise negative (-1), and each neutral sentence 20 times (0)."""
    pos_words = sorted(lex.positive)[:WORDS_PER_POLARITY]
    neg_words = sorted(lex.negative)[:WORDS_PER_POLARITY]
    rows = []
    for label, words, templates in ((1, pos_words, positive_templates), (-1, neg_words, negative_templates)):
        for word in words:
            for t, pattern in enumerate(templates):
                rows.append((pattern.replace("{w}", word), label, word, t, 0))
    for t, sentence in enumerate(neutral):
        rows.extend((sentence, 0, None, t, c) for c in range(NEUTRAL_COPIES))
    # A fixed 400-row parameter table: one partition is enough.
    return spark.createDataFrame(rows, CORPUS_SCHEMA).coalesce(1)


TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def terms(text) -> Column:
    """Unigrams and bigrams of lower-cased runs of 2+ word characters."""
    toks = F.regexp_extract_all(F.lower(col_(text)), F.lit(TERM_PATTERN), 0)
    pairs = F.transform(F.sequence(F.lit(1), F.size(toks) - 1),
                        lambda i: F.concat_ws(" ", F.get(toks, i - 1), F.get(toks, i)))
    bigrams = F.when(F.size(toks) >= 2, pairs).otherwise(F.array().cast("array<string>"))
    return F.concat(toks, bigrams)


class TfidfModel:
    """Vocabulary and IDF fitted on a corpus; weights of any text's terms on that vocabulary."""

    def __init__(self, vocabulary: list[str], idf: list[float]):
        self.vocabulary = vocabulary
        self.idf = idf

    @classmethod
    def fit(cls, corpus: DataFrame, text: str = "text", max_terms: int = 500) -> "TfidfModel":
        n = corpus.count()
        docs = corpus.select(F.monotonically_increasing_id().alias("_doc"), terms(text).alias("_t"))
        exploded = docs.select("_doc", F.explode("_t").alias("term"))
        stats = exploded.groupBy("term").agg(F.count(F.lit(1)).alias("tf"),
                                             F.count_distinct("_doc").alias("df"))
        top = stats.orderBy(F.col("tf").desc(), F.col("term")).limit(max_terms).collect()
        vocab = [r["term"] for r in top]
        idf = [math.log((1.0 + n) / (1.0 + r["df"])) + 1.0 for r in top]
        return cls(vocab, idf)

    def table(self, spark: SparkSession) -> DataFrame:
        """(term, index, idf), one row per vocabulary term."""
        return spark.createDataFrame([(t, i, v) for i, (t, v) in enumerate(zip(self.vocabulary, self.idf))],
                                     "term string, index int, idf double")

    def weights(self, df: DataFrame, keys: list[str], text: str) -> DataFrame:
        """One row per (keys..., term) with a non-zero L2-normalised TF-IDF weight."""
        vocab = F.broadcast(self.table(df.sparkSession))  # at most max_terms rows
        counts = (df.select(*keys, F.explode(terms(text)).alias("term"))
                  .join(vocab, "term").groupBy(*keys, "term", "index", "idf").agg(F.count(F.lit(1)).alias("tf")))
        raw = counts.withColumn("_w", F.col("tf") * F.col("idf"))
        from pyspark.sql import Window
        norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(*keys)))
        return raw.select(*keys, "term", "index", (F.col("_w") / norm).alias("weight"))

    def vectors(self, df: DataFrame, text: str, out: str = "features") -> DataFrame:
        """Append the TF-IDF vector of ``text`` as an MLlib vector column, without a shuffle."""
        from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
        from pyspark.ml.linalg import Vectors
        staged = df.withColumn("_terms", terms(text))
        cv = CountVectorizerModel.from_vocabulary(self.vocabulary, inputCol="_terms", outputCol="_tf")
        scaled = ElementwiseProduct(scalingVec=Vectors.dense(self.idf), inputCol="_tf", outputCol="_tfidf")
        norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol=out)
        return norm.transform(scaled.transform(cv.transform(staged))).drop("_terms", "_tf", "_tfidf")


# Class order of the learned scorer: index 0 bearish (-1), 1 neutral (0), 2 bullish (+1).
def _label_index(label: Column) -> Column:
    return (label + 1).cast("double")


class LearnedScorer:
    """TF-IDF + multinomial logistic regression; score = P(bullish) - P(bearish)."""

    def __init__(self, tfidf: TfidfModel, model):
        self.tfidf = tfidf
        self.model = model

    @classmethod
    def fit(cls, corpus: DataFrame, reg: float = 1.0, max_iter: int = 500) -> "LearnedScorer":
        from pyspark.ml.classification import LogisticRegression
        tfidf = TfidfModel.fit(corpus)
        train = tfidf.vectors(corpus, "text").withColumn("_y", _label_index(F.col("label"))) \
            .coalesce(1).cache()
        n = train.count()
        # C on the summed log-loss equals regParam = 1 / (C n) on MLlib's mean log-loss.
        lr = LogisticRegression(featuresCol="features", labelCol="_y", family="multinomial",
                                regParam=1.0 / (reg * n), elasticNetParam=0.0, standardization=False,
                                maxIter=max_iter, tol=1e-6, fitIntercept=True)
        model = lr.fit(train)
        train.unpersist()
        return cls(tfidf, model)

    def score(self, df: DataFrame, text: str, out: str = "ml_score") -> DataFrame:
        from pyspark.ml.functions import vector_to_array
        vec = self.tfidf.vectors(df, text, "_features")
        self.model.setFeaturesCol("_features").setProbabilityCol("_prob") \
            .setRawPredictionCol("_raw").setPredictionCol("_pred")
        scored = self.model.transform(vec)
        p = vector_to_array(F.col("_prob"))
        return scored.withColumn(out, rnd(p[2] - p[0], 3)).drop("_features", "_prob", "_raw", "_pred")


def score_all(headlines: DataFrame, scorer: LearnedScorer, lex: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Dictionary, rule and learned scores with their consensus, per headline."""
    df = headlines.withColumns({"dict_score": dictionary_score("headline", lex),
                                "rule_score": rule_score("headline", lex)})
    df = scorer.score(df, "headline")
    return df.withColumns(consensus(["dict_score", "rule_score", "ml_score"]))
