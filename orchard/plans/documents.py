"""Named documents: parsing, TF-IDF, hashed counts, vocabularies, stop words and k-means.

Each line is ``NAME.txt<TAB>TEXT``; the first character of the name is the
document's class.  A name is one document, whatever number of lines it has.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.text import whitespace_tokens
from pyspark.ml import PipelineModel

from orchard.operators.clustering import (
    assign_documents,
    assigned_distances,
    centre_table,
    cluster_agreement,
    cluster_cost,
    tfidf_kmeans_pipeline,
)
from orchard.operators.text import (
    bucket_dictionary,
    count_vectorize,
    count_with_vocabulary as vocabulary_counts,
    hashed_counts,
    learned_vocabulary,
    remove_words,
    term_counts,
    tf_idf,
    top_terms,
)
from orchard.session import stored, work_dir
from orchard.sources.lines import parse_named_documents
from orchard.sources.tables import read_table

log = logging.getLogger(__name__)


def doc_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_named_documents(read_table(spark, data_dir, "doc_lines"))


def doc_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(name, text, tokens) for every distinct document line."""
    return doc_parse(spark, data_dir).select("name", "text", whitespace_tokens(F.col("text")).alias("tokens"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per name: its lines' tokens concatenated in ascending text order."""
    lines = doc_tokens(spark, data_dir)
    grouped = lines.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("text", "tokens"))).alias("_l"))
    return grouped.select("name", F.flatten(F.transform("_l", lambda x: x["tokens"])).alias("tokens"))


def doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_counts(doc_tokens(spark, data_dir), "name", "tokens")


def doc_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf_idf(doc_tokens(spark, data_dir), "name", "tokens")


def doc_hashing_tf(spark: SparkSession, data_dir: str, width: int = 6000) -> DataFrame:
    return hashed_counts(doc_tokens(spark, data_dir), "name", "tokens", width).select(
        "name", F.col("bucket").cast("int"), "count"
    )


def hash_dictionary(spark: SparkSession, data_dir: str, width: int = 5000) -> DataFrame:
    tokens = doc_tokens(spark, data_dir).select(F.explode("tokens").alias("token"))
    return bucket_dictionary(tokens, "token", width).select("token", F.col("bucket").cast("int"), "n_in_bucket")


def most_common_terms(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    """(term_index, token): the n tokens present in most documents, ties token ascending."""
    counts = doc_counts(spark, data_dir)
    ranking = counts.groupBy("token").agg(F.count(F.lit(1)).alias("n_docs"))
    return top_terms(ranking, "n_docs", n)


def doc_count_vectorize(spark: SparkSession, data_dir: str, vocab_size: int = 3, min_df: int = 2) -> DataFrame:
    counts = doc_counts(spark, data_dir)
    vocab = learned_vocabulary(counts, vocab_size, min_df)
    return count_vectorize(counts, vocab, "name", doc_parse(spark, data_dir))


def count_with_vocabulary(spark: SparkSession, data_dir: str, vocabulary: DataFrame | None = None) -> DataFrame:
    """Counts of the vocabulary words per document (default: the 100 most widespread tokens)."""
    vocab = most_common_terms(spark, data_dir, 100) if vocabulary is None else vocabulary
    return vocabulary_counts(doc_counts(spark, data_dir), vocab, "name")


def doc_stop_words(spark: SparkSession, data_dir: str, n_stop: int = 20) -> DataFrame:
    """Document tokens without the stop words (default: the 20 most widespread tokens)."""
    stop = [r["token"] for r in most_common_terms(spark, data_dir, n_stop).collect()]
    docs = documents(spark, data_dir).select("name", remove_words(F.col("tokens"), stop).alias("tokens"))
    return docs.where(F.size("tokens") > 0)


def kmeans_documents(spark: SparkSession, data_dir: str, k: int = 10, width: int = 6000, seed: int = 1) -> DataFrame:
    """Hashed TF-IDF of documents clustered by k-means: cluster and squared distance per document."""
    docs = documents(spark, data_dir).persist()
    model = tfidf_kmeans_pipeline("tokens", width, k, seed).fit(docs)
    model_path = work_dir(spark, "kmeans-model")
    model.write().overwrite().save(model_path)
    scored = model.transform(docs)
    centres = centre_table(model)
    centres_path = work_dir(spark, "kmeans-centres")
    centres.write.mode("overwrite").parquet(centres_path)
    assigned = stored(assigned_distances(scored, spark.read.parquet(centres_path), "name"), "kmeans-assignments")
    cost = cluster_cost(assigned).first()
    log.info("k-means total cost %s over %s documents", cost["cost"], cost["n"])
    agreement = cluster_agreement(assigned.withColumn("class", F.substring("name", 1, 1)), "class")
    log.info("class agreement: %s", agreement.orderBy(F.col("label").asc_nulls_last()).collect())
    # New documents go through the saved featuriser and model; the corpus itself must map alike.
    again = assign_documents(PipelineModel.load(model_path), docs, "name")
    moved = again.join(assigned.select("name", F.col("cluster").alias("_c")), "name").where("cluster <> _c").count()
    log.info("documents assigned differently by the saved model: %s", moved)
    docs.unpersist()
    return assigned
