"""Mail ingest and spam filtering.

Raw mail files are labelled from the spam index, decoded from GBK and
flattened to one line; the labelled corpus is written as ``LABEL:TEXT`` lines
per folder.  Chinese text has no blanks, so words come from dictionary
segmentation: dictionary terms stay whole, other Han characters are single
words and Latin letters or digits form runs.  The terms come from the user's
dictionary table.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.text import BETWEEN, segment
from orchard.operators.ids import hash_split_side, train_test_split
from orchard.operators.metrics import confusion_metrics
from orchard.operators.models import fit_persisted, positive_score, save_and_load
from orchard.operators.text import remove_words
from orchard.session import stored, work_dir
from orchard.sources.lines import parse_label_index
from orchard.sources.mail import address_domain, attach_labels, decode_text, flatten_lines, header_value, ingest_mail, read_file_corpus, write_file_corpus, write_labeled_text
from orchard.sources.tables import read_table

log = logging.getLogger(__name__)

# Learned stop words: words found in at least this share of mails.
STOP_MIN_SHARE = 0.9
SPLIT_SEED = 42


def mail_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_label_index(read_table(spark, data_dir, "mail_index"))


def decoded_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """(folder, file, label, text): every mail file, labelled and flattened to one line."""
    mail = read_table(spark, data_dir, "mail")
    return ingest_mail(mail, mail_label_index(spark, data_dir))


def mail_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Decode and label every mail, write ``LABEL:TEXT`` lines per folder, return the rows.

    Writing to the same ``out`` again replaces each folder's files, so a rerun
    after a stop leaves every folder written once.
    """
    rows = decoded_mail(spark, data_dir).checkpoint()
    path = write_labeled_text(rows, out or work_dir(spark, "mail-corpus"))
    log.info("labelled corpus written to %s", path)
    return rows


def dictionary_terms(spark: SparkSession, data_dir: str) -> list[str]:
    """The user's dictionary, in lower case and without white space; its size doesn't depend on the mails."""
    terms = read_table(spark, data_dir, "mail_terms").select(F.regexp_replace(F.lower("term"), BETWEEN, "").alias("term"))
    return sorted(r["term"] for r in terms.where("term <> ''").distinct().collect())


def learned_stop_words(words: DataFrame, terms: list[str], min_share: float = STOP_MIN_SHARE) -> list[str]:
    """Words present in at least ``min_share`` of the documents, without dictionary terms.

    A text of w words has at most w of them, so there are at most w / ``min_share`` for a mean of w.
    """
    n = words.count()
    present = words.select(F.explode(F.array_distinct("words")).alias("w"))
    common = present.groupBy("w").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= F.lit(min_share * n))
    return sorted({r["w"] for r in common.collect()} - set(terms))


def segmented_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """(folder, file, label, words): decoded mail cut into words, stop words dropped."""
    terms = dictionary_terms(spark, data_dir)
    words = stored(decoded_mail(spark, data_dir).select("folder", "file", "label", segment(F.col("text"), terms).alias("words")), "mail-words")
    return words.withColumn("words", remove_words(F.col("words"), learned_stop_words(words, terms)))


def mail_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmented_mail(spark, data_dir)


def mail_token_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the labelled, segmented corpus as a (category, words) table and read it back."""
    staged = segmented_mail(spark, data_dir).where(F.col("label").isNotNull()).select(
        "folder", "file", F.col("label").cast("string").alias("category"), "words"
    )
    path = work_dir(spark, "mail-tokens")
    staged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fit_spam_filter(train: DataFrame, dictionary: list[str], width: int, classifier) -> PipelineModel:
    """Learn stop words, term weights and the classifier from mails with ``words`` and a ``label_value``."""
    return fit_persisted(Pipeline(stages=[
        StopWordsRemover(inputCol="words", outputCol="kept", stopWords=learned_stop_words(train, dictionary), caseSensitive=True),
        HashingTF(inputCol="kept", outputCol="tf", numFeatures=width),
        IDF(inputCol="tf", outputCol="tfidf"),
        classifier,
    ]), train)


def labelled_words(spark: SparkSession, data_dir: str, terms: list[str]) -> DataFrame:
    """(folder, file, label, words, label_value) of the labelled mails, cut into words once and stored."""
    mail = decoded_mail(spark, data_dir).where(F.col("label").isNotNull())
    words = stored(mail.select("folder", "file", "label", segment(F.col("text"), terms).alias("words")), "mail-words")
    return words.withColumn("label_value", F.col("label").cast("double"))


def _spam_filter(spark: SparkSession, data_dir: str, width: int, classifier, name: str, seed: int) -> DataFrame:
    terms = dictionary_terms(spark, data_dir)
    train, test = train_test_split(labelled_words(spark, data_dir, terms), ["folder", "file"], (0.7, 0.3), seed)
    model = fit_spam_filter(train, terms, width, classifier)
    loaded = save_and_load(model, work_dir(spark, name), spark.newSession())
    scored = loaded.transform(test).select(
        "folder", "file", "label",
        F.col("prediction").cast("int").alias("prediction"),
        positive_score("probability").alias("p_spam"),
    )
    m = confusion_metrics(scored).first()
    log.info("%s held-out accuracy %s precision %s recall %s", name, m["accuracy"], m["precision"], m["recall"])
    return scored


def spam_filter_nb(spark: SparkSession, data_dir: str, width: int = 500_000, seed: int = SPLIT_SEED) -> DataFrame:
    nb = NaiveBayes(featuresCol="tfidf", labelCol="label_value", smoothing=1.0, modelType="multinomial")
    return _spam_filter(spark, data_dir, width, nb, "spam-filter-nb", seed)


def spam_filter_lr(spark: SparkSession, data_dir: str, width: int = 5000, seed: int = SPLIT_SEED) -> DataFrame:
    lr = LogisticRegression(featuresCol="tfidf", labelCol="label_value", family="auto")
    return _spam_filter(spark, data_dir, width, lr, "spam-filter-lr", seed)


def save_spam_filter(spark: SparkSession, model: PipelineModel, terms: list[str], path: str) -> None:
    """Save all that scoring needs: the fitted pipeline and the dictionary that its words were cut with."""
    model.write().save(f"{path}/model")
    spark.createDataFrame([(t,) for t in terms], "term string").write.parquet(f"{path}/terms")


def score_mail(spark: SparkSession, filter_path: str, mail: DataFrame) -> DataFrame:
    """``(folder, file, prediction, p_spam)`` of undecoded mails by the spam filter saved at ``filter_path``."""
    try:
        terms = [r["term"] for r in spark.read.parquet(f"{filter_path}/terms").collect()]
    except AnalysisException as error:
        raise ValueError(f"no saved spam filter at {filter_path}") from error
    text = F.coalesce(flatten_lines(decode_text(F.col("content"))), F.lit(""))
    words = mail.select("folder", "file", text.alias("text")).select("folder", "file", segment(F.col("text"), terms).alias("words"))
    scored = PipelineModel.read().session(spark).load(f"{filter_path}/model").transform(words)
    return scored.select("folder", "file", F.col("prediction").cast("int").alias("prediction"), positive_score("probability").alias("p_spam"))


def mail_score_saved(spark: SparkSession, data_dir: str, width: int = 500_000, seed: int = SPLIT_SEED) -> DataFrame:
    """Train and save a spam filter, then score every mail in a session that knows only the filter's path."""
    terms = dictionary_terms(spark, data_dir)
    train, _ = train_test_split(labelled_words(spark, data_dir, terms), ["folder", "file"], (0.7, 0.3), seed)
    nb = NaiveBayes(featuresCol="tfidf", labelCol="label_value", smoothing=1.0, modelType="multinomial")
    path, out = work_dir(spark, "spam-filter"), work_dir(spark, "mail-scores")
    save_spam_filter(spark, fit_spam_filter(train, terms, width, nb), terms, path)
    other = spark.newSession()
    score_mail(other, path, read_table(other, data_dir, "mail")).write.parquet(out)
    scores = attach_labels(spark.read.parquet(out), mail_label_index(spark, data_dir))
    trained = F.col("label").isNotNull() & (hash_split_side(["folder", "file"], (0.7, 0.3), seed) == "train")
    return scores.select("folder", "file", F.col("label").cast("int").alias("label"), trained.alias("trained"), "prediction", "p_spam")


def mail_tree_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every mail to a file of its own, then load the folder tree from its root alone."""
    root = work_dir(spark, "mail-tree")
    log.info("%s mail files written", write_file_corpus(read_table(spark, data_dir, "mail"), root))
    return read_file_corpus(spark, root)


def mail_sender_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mails, spam, ham and spam share per sending domain; mails without a usable From header have a NULL domain."""
    senders = read_table(spark, data_dir, "mail").select("folder", "file", address_domain(header_value(F.col("content"), "From")).alias("domain"))
    spam, ham = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    return attach_labels(senders, mail_label_index(spark, data_dir)).groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_mails"), spam.alias("n_spam"), ham.alias("n_ham"), F.count_if(F.col("label").isNull()).alias("n_unlabelled"),
        F.try_divide(spam, spam + ham).alias("spam_share"))
