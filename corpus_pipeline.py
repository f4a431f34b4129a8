"""A training corpus from raw documents: select, deduplicate, decontaminate, redact and encode.

``STAGES`` lists the steps in order.  Each takes the session, the documents left by the step before and the
data folder with the other tables, and returns documents with the same columns; the last returns token ids.
``run`` applies all of them, with a table written after each, so a lost executor repeats part of one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.decontamination import leaks
from orchard.llm.near_dedup import near_duplicates
from orchard.llm.personal_data import personal_data, redacted
from orchard.llm.quality import resample
from orchard.llm.queries import tokenizer_path
from orchard.llm.word_bpe import encode_decode
from orchard.session import stored
from orchard.sources.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn by importance resampling towards those labelled good."""
    return docs.join(resample(docs, read_table(spark, data_dir, "labels")).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of 5-word shingles."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return docs.join(leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id"), "doc_id", "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and lengths to match."""
    found = personal_data(docs).withColumn("text", redacted(F.col("row.text"), F.col("spans")))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return found.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every document."""
    return encode_decode(docs, tokenizer_path("word_bpe_49k.json")).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", select_quality),
    ("MinHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("PII", redact_personal_data),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
