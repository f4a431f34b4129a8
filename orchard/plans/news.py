"""Labelled news: parsing, tokens, bigrams, vocabulary and naive Bayes classifiers.

Each line is ``CLASS,TEXT``; the class is a digit.  Tokens are the text
lower-cased and split on runs of white space.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.text import WHITESPACE_RUN
from orchard.operators.ids import numbered, train_test_split
from orchard.operators.metrics import accuracy
from orchard.operators.models import save_and_load
from orchard.operators.text import document_frequency_ranking, naive_bayes_scores, token_class_tests, top_terms
from orchard.session import stored, work_dir
from orchard.sources.lines import parse_labeled_text, tokenize_labeled_text
from orchard.sources.tables import read_table

log = logging.getLogger(__name__)

HASH_WIDTH = 500_000
SPLIT_SEED = 42


def news_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, text) split at the first comma; lines without a comma dropped."""
    return parse_labeled_text(read_table(spark, data_dir, "news_lines"))


def news_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize_labeled_text(news_parse(spark, data_dir))


def news_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    out = NGram(n=2, inputCol="tokens", outputCol="bigrams").transform(news_tokens(spark, data_dir))
    return out.select("label", "text", "bigrams")


def news_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tokens with the number of lines containing them and their total occurrences."""
    return document_frequency_ranking(news_tokens(spark, data_dir), "text", "tokens")


def labelled_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines whose label is one ASCII digit, with the label as an integer class."""
    parsed = news_parse(spark, data_dir).where(F.col("label").rlike("\\A[0-9]\\z"))
    return parsed.select(F.col("label").cast("int").alias("label"), "text")


def news_classifier_pipeline(width: int = HASH_WIDTH) -> Pipeline:
    """Tokens, hashed term counts, IDF and multinomial naive Bayes (smoothing 1)."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=WHITESPACE_RUN, gaps=True,
                       toLowercase=True, minTokenLength=1),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=width),
        IDF(inputCol="tf", outputCol="tfidf"),
        NaiveBayes(featuresCol="tfidf", labelCol="label_value", smoothing=1.0, modelType="multinomial"),
    ])


def fit_news_classifier(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED):
    """Fit on 70 percent of labelled lines (split by a seeded hash of the line)."""
    lines = labelled_news(spark, data_dir).withColumn("label_value", F.col("label").cast("double"))
    train, test = train_test_split(lines, ["label", "text"], (0.7, 0.3), seed)
    return news_classifier_pipeline().fit(train), train, test


def news_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out lines with the class predicted by a saved-and-reloaded classifier."""
    model, _, test = fit_news_classifier(spark, data_dir)
    loaded = save_and_load(model, work_dir(spark, "news-classifier"), spark.newSession())
    scored = loaded.transform(test).select("label", "text", F.col("prediction").cast("int").alias("prediction"))
    log.info("news classifier held-out accuracy %s", accuracy(scored).first()["accuracy"])
    return scored


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled line scored by the fitted classifier and by its copy loaded in a new session."""
    model, _, _ = fit_news_classifier(spark, data_dir)
    other = spark.newSession()
    loaded = save_and_load(model, work_dir(spark, "news-model"), other)
    lines = labelled_news(spark, data_dir).withColumn("_row", F.monotonically_increasing_id())
    lines = lines.checkpoint()
    first = model.transform(lines).select("_row", "label", "text", F.col("prediction").cast("int").alias("prediction"))
    second = loaded.transform(lines).select("_row", F.col("prediction").cast("int").alias("prediction_loaded"))
    return first.join(second, "_row").drop("_row")


VOCAB_SIZE = 500


def news_nb_exact(spark: SparkSession, data_dir: str, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """Closed-form naive Bayes over the 500 most frequent tokens, trained on all labelled lines."""
    lines = tokenize_labeled_text(labelled_news(spark, data_dir))
    counts = lines.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("total"))
    vocab = top_terms(counts, "total", vocab_size)
    # The text is split again after the shuffle instead of sending its tokens along.
    distinct_lines = tokenize_labeled_text(lines.select("label", "text").distinct())
    scored = naive_bayes_scores(lines, distinct_lines, vocab, "label", "tokens", ["label", "text"])
    return scored.select("label", "text", F.col("prediction").cast("int"), F.col("score").cast("double"))


def news_word_selection(spark: SparkSession, data_dir: str, share: float = 0.1, false_positives: float = 0.1) -> DataFrame:
    """Words ranked by how much their presence depends on the class, and which a share or a p-value would select."""
    tests = token_class_tests(tokenize_labeled_text(labelled_news(spark, data_dir))).withColumn("_down", -F.round("statistic", 6))
    ranked = stored(numbered(tests, ["_down", "token"], "_place"), "word-tests")
    rank = (F.col("_place") + 1).cast("int")
    return ranked.select("token", "n_docs", "statistic", "dof", "p_value", rank.alias("rank"), (rank <= share * ranked.count()).alias("in_share"),
                         (F.col("p_value") < false_positives).alias("in_fpr"))
