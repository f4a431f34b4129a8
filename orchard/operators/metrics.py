"""Evaluation tables: each metric is one aggregation over (label, prediction) rows."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, tp, fp, fn, tn for class 1, accuracy, precision and recall.

    A ratio with a zero denominator is NULL.
    """
    y, p = F.col(label), F.col(prediction)
    counts = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y != 1) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p != 1)).alias("fn"),
        F.count_if((y != 1) & (p != 1)).alias("tn"),
    )
    return counts.select(
        "n", "tp", "fp", "fn", "tn",
        F.try_divide(F.col("tp") + F.col("tn"), F.col("n")).cast("double").alias("accuracy"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("precision"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double").alias("recall"),
    )


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: share of rows whose prediction equals the label."""
    return df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def curve_areas(df: DataFrame, label: str = "label", score: str = "score", num_bins: int = 0) -> tuple[float | None, float | None]:
    """Areas under the ROC and precision-recall curves of a continuous score.

    Thresholds are the distinct scores (``num_bins=0``) or a down-sampled set
    of them.  ROC runs from (0, 0) to (1, 1); PR starts at recall 0 with the
    precision of the highest threshold.  Both are ``None`` when a class is
    absent.
    """
    data = df.select(F.col(label).cast("double").alias("label"), F.col(score).cast("double").alias("score"))
    both = data.agg(F.count_if(F.col("label") == 1.0).alias("p"), F.count_if(F.col("label") != 1.0).alias("q")).first()
    if not both["p"] or not both["q"]:
        return None, None
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=num_bins)
    roc = ev.setMetricName("areaUnderROC").evaluate(data)
    pr = ev.setMetricName("areaUnderPR").evaluate(data)
    return float(roc), float(pr)


def weighted_f1(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: accuracy, class-weighted F1 over label classes, and one minus it."""
    conf = df.groupBy(F.col(label).alias("y"), F.col(prediction).alias("p")).agg(
        F.count(F.lit(1)).alias("n")
    )
    by_label = conf.groupBy(F.col("y").alias("c")).agg(
        F.sum("n").alias("n_label"), F.sum(F.when(F.col("y") == F.col("p"), F.col("n")).otherwise(0)).alias("correct")
    )
    by_pred = conf.groupBy(F.col("p").alias("c")).agg(F.sum("n").alias("n_pred"))
    per_class = by_label.join(by_pred, "c", "left").select(
        "n_label",
        "correct",
        F.coalesce(F.try_divide(F.col("correct"), F.col("n_pred")), F.lit(0.0)).alias("precision"),
        (F.col("correct") / F.col("n_label")).alias("recall"),
    )
    per_class = per_class.withColumn(
        "f1",
        F.coalesce(
            F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
            F.lit(0.0),
        ),
    )
    out = per_class.agg(
        (F.sum("correct") / F.sum("n_label")).alias("accuracy"),
        (F.sum(F.col("f1") * F.col("n_label")) / F.sum("n_label")).alias("weighted_f1"),
    )
    return out.select(
        F.col("accuracy").cast("double"),
        F.col("weighted_f1").cast("double"),
        (F.lit(1.0) - F.col("weighted_f1")).cast("double").alias("one_minus_f1"),
    )


def regression_errors(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, mse, rmse, mae, r2, msle, rmsle and n_invalid.

    ``msle`` is the mean of (ln(y + 1) - ln(p + 1))^2 over rows where both
    logs exist; ``n_invalid`` counts the rows left out of it.
    """
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    valid = (p > -1) & (y > -1)
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((y - p) * (y - p)).alias("mse"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.sum((y - p) * (y - p)).alias("_sse"),
        F.var_pop(y).alias("_var"),
        F.avg(F.when(valid, F.pow(F.log1p(y) - F.log1p(p), 2))).alias("msle"),
        F.count_if(~valid).alias("n_invalid"),
    )
    return agg.select(
        "n",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var") * F.col("n"))).alias("r2"),
        "msle",
        F.sqrt("msle").alias("rmsle"),
        "n_invalid",
    )


def average_precision_at_k(
    recs: DataFrame,
    truth: DataFrame,
    k: int = 10,
    user: str = "user_id",
    item: str = "item_id",
    rank: str = "rank",
) -> DataFrame:
    """Per user of ``truth``: ``(user, ap, hits)`` of the ranked lists in ``recs``.

    ``recs`` holds (user, rank, item) with ranks 1..k and each item once in a list; without a user column, it is one list for all.
    ``truth`` has the relevant (user, item) pairs.  ap = sum over hit ranks of (hits so far / rank),
    divided by min(|truth|, k).  One pass over the truth counts each user's pairs and gathers the ranks of at most k hits.
    """
    keys = [user, item] if user in recs.columns else [item]
    listed = recs.where(F.col(rank) <= k).select(*keys, F.col(rank).alias("_rank"))
    marked = truth.select(user, item).distinct().join(listed, keys, "left")
    per_user = marked.groupBy(user).agg(F.count(F.lit(1)).alias("_size"), F.sort_array(F.collect_list("_rank")).alias("_ranks"))
    precisions = F.transform("_ranks", lambda r, i: (i + 1) / r)
    return per_user.select(
        user,
        (F.aggregate(precisions, F.lit(0.0), lambda a, x: a + x) / F.least(F.col("_size"), F.lit(k))).alias("ap"),
        F.size("_ranks").alias("hits"),
    )


def mean_average_precision(ap: DataFrame) -> DataFrame:
    """One row: the number of users and the mean of their average precision."""
    return ap.agg(F.count(F.lit(1)).alias("n_users"), F.avg("ap").cast("double").alias("map"))
