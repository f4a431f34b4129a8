"""The multilingual document corpus: which language is each held-out document in?"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators.ids import train_test_split
from orchard.operators.models import fit_persisted, save_and_load
from orchard.session import work_dir
from orchard.sources.tables import read_table

log = logging.getLogger(__name__)

# Words are maximal runs of letters and digits, so accented words stay whole.
WORD = "[\\p{L}\\p{N}]+"


def language_pipeline(labels: list[str], width: int = 5000) -> Pipeline:
    """Letter/digit tokens, hashed counts, IDF, naive Bayes and the decoded language."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=WORD, gaps=False, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=width),
        IDF(inputCol="tf", outputCol="tfidf"),
        NaiveBayes(featuresCol="tfidf", labelCol="label", smoothing=1.0, modelType="multinomial"),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=labels),
    ])


def language_predictions(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """(doc_id, lang, predicted) for the held-out 30 percent, scored by a saved-and-reloaded model."""
    docs = read_table(spark, data_dir, "documents").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    docs = docs.select("doc_id", "lang", "text")
    train, test = train_test_split(docs, ["doc_id"], (0.7, 0.3), seed)
    labels = [r[0] for r in train.select("lang").distinct().orderBy("lang").collect()]
    # The saved pipeline needs texts alone, so it also scores documents in languages that it hasn't learned.
    label = (F.array_position(F.array(*map(F.lit, labels)), F.col("lang")) - 1).cast("double")
    model = fit_persisted(language_pipeline(labels), train.withColumn("label", label))
    loaded = save_and_load(model, work_dir(spark, "language-classifier"), spark.newSession())
    return loaded.transform(test).select("doc_id", "lang", "predicted")


def documents_language_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out confusion counts: (lang, predicted, n)."""
    scored = language_predictions(spark, data_dir)
    confusion = scored.groupBy("lang", "predicted").agg(F.count(F.lit(1)).alias("n"))
    return confusion
