"""Jobs on the document, page and vector tables of a data folder.

Each function takes a session and the folder and returns one row per document, page or vector.  Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.chat_windows import chat_windows, read_turns
from orchard.llm.decontamination import contamination
from orchard.llm.embedding_dedup import near_duplicate_vectors
from orchard.llm.language_id import identify_languages
from orchard.llm.licenses import license_notices
from orchard.llm.near_dedup import near_duplicates
from orchard.llm.page_text import extract
from orchard.llm.periodic_runs import periodic_runs
from orchard.llm.personal_data import KINDS, listed, personal_data
from orchard.llm.quality import resample
from orchard.llm.target_draw import draw_like_target
from orchard.llm.token_counts import token_counts
from orchard.llm.word_bpe import encode_decode
from orchard.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are drawn as similar to those labelled good: ``doc_id, log_weight, kept``."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 percent of their 4-word shingles: ``doc_id, n_shingles, component_id, kept``."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document: ``doc_id, licenses, notices``."""
    return license_notices(read_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page: ``page_id, url, text, n_chars``."""
    return extract(read_table(spark, data_dir, "pages"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and places of personal data: ``doc_id``, finds of the patterns by kind and their digest, and all ``spans``."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["pattern"])
    counts = [_count(base, kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, _sha256(listed(base)).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors linked from a cosine of 0.95 on: ``vec_id, n_links, component_id, kept``."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed 1,024: ``doc_id, n_bytes, n_tokens, over_limit``."""
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def document_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    coded = encode_decode(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _sha256(ids).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or with other values: ``doc_id, contaminated, item_ids``."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document: ``doc_id, held_out, lang_pred, score``."""
    return identify_languages(read_table(spark, data_dir, "documents"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document's words, the strongest one, and digests of all runs and of the text without repeats.

    The strongest run has the most periods; of equals the first, then the shortest period counts.
    """
    found = periodic_runs(docs)
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, r: F.when(r["length"] * a["period"] > a["length"] * r["period"], r).otherwise(a))
    listed_runs = F.concat_ws("", F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))))
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), _sha256(listed_runs).alias("runs_sha256"), _sha256(F.col("collapsed")).alias("collapsed_sha256"))
    return rows.select("doc_id", "n_runs", "best.start", "best.length", "best.period", F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def target_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts: ``doc_id, n_features, weight, score, rank``."""
    return draw_like_target(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted as training windows and read back: turns, texts under the loss and formatted length, as counts and digests.

    A digest covers a whole conversation, so its windows meet in one row; everything before that is spread.
    """
    window = F.struct("block", "window", "turns", "targets", "n_chars")
    whole = read_turns(chat_windows(turns)).groupBy("conv_id").agg(F.sort_array(F.collect_list(window)).alias("windows"))
    said = F.flatten("windows.turns")
    whole = whole.select("conv_id", said.alias("turns"), F.concat_ws("", F.flatten("windows.targets")).alias("targets"), F.aggregate("windows.n_chars", F.lit(0).cast("long"), lambda a, n: a + n).alias("formatted_chars"))
    return whole.select("conv_id", F.size("turns").cast("long").alias("n_turns"), _sha256(F.concat_ws("", F.transform("turns", lambda t: F.concat(t, F.lit("\n"))))).alias("turns_sha256"),
                        F.length("targets").cast("long").alias("loss_chars"), _sha256(F.col("targets")).alias("loss_sha256"), "formatted_chars")
