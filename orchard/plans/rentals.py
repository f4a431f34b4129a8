"""Hourly bike rentals: feature transforms, splits, regressions and a tree classifier.

Records are keyed by ``instant``; a record delivered twice is a whole-row copy
and counts once.  The weather vector is [temp, atemp, hum, windspeed].
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import features as fx
from orchard.operators.ids import hash_split_side, train_test_split as split_by_key
from orchard.operators.medians import exact_medians
from orchard.operators.metrics import regression_errors, weighted_f1
from orchard.operators.models import (
    elastic_net_fits,
    fit_least_squares,
    fit_tree_regressor,
    regression_summary,
    tree_nodes,
)
from orchard.session import stored, work_dir
from orchard.sources.lines import format_labeled_points, format_libsvm, parse_labeled_points, read_libsvm
from orchard.sources.tables import read_table

log = logging.getLogger(__name__)

WEATHER = ["temp", "atemp", "hum", "windspeed"]
CATEGORIES = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]
# Thresholds of the stand-in humidity rule for the weather class.
HUMIDITY_STEPS = [0.55, 0.7, 0.85]


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct rental record."""
    return read_table(spark, data_dir, "rentals").dropDuplicates(["instant"])


def weather_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records with a humidity value, plus their weather vector ``x``."""
    r = records(spark, data_dir).where(F.col("hum").isNotNull())
    return fx.assemble(r, WEATHER, "x")


def binarize_humidity(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    r = records(spark, data_dir)
    return r.select("instant", fx.binarize(F.col("hum"), threshold).alias("humid"))


def bucketize_casual(spark: SparkSession, data_dir: str, splits=(0.0, 18.0, 35.0, 50.0, float("inf"))) -> DataFrame:
    r = records(spark, data_dir)
    return r.select("instant", "casual", fx.bucketize(F.col("casual"), splits).alias("bucket"))


def quantile_bins_cnt(spark: SparkSession, data_dir: str, buckets: int = 3, rel_error: float = 0.001) -> DataFrame:
    r = records(spark, data_dir).select("instant", "cnt")
    return fx.quantile_bins(r, "cnt", buckets, rel_error).select("instant", "cnt", "bucket", "lo", "hi")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fx.standard_scale(weather_records(spark, data_dir), "x", "s", with_mean=False, with_std=True)
    return out.select("instant", fx.as_array("s").alias("scaled"))


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fx.min_max_scale(weather_records(spark, data_dir), "x", "s")
    return out.select("instant", fx.as_array("s").alias("scaled"))


def max_abs_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fx.max_abs_scale(weather_records(spark, data_dir), "x", "s")
    return out.select("instant", fx.as_array("s").alias("scaled"))


def normalize_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    w = weather_records(spark, data_dir)
    w = fx.normalize(w, "x", "n1", 1.0)
    w = fx.normalize(w, "x", "ninf", float("inf"))
    return w.select("instant", fx.as_array("n1").alias("l1"), fx.as_array("ninf").alias("linf"))


def polynomial_expand(spark: SparkSession, data_dir: str, degree: int = 3) -> DataFrame:
    r = fx.assemble(records(spark, data_dir).where(F.col("hum").isNotNull()), ["temp", "hum"], "th")
    out = fx.polynomial_expand(r, "th", "p", degree)
    return out.select("instant", fx.as_array("p").alias("expanded"))


def dct_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fx.dct(weather_records(spark, data_dir), "x", "d")
    return out.select("instant", fx.as_array("d").alias("dct"))


def pca_weather(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    w = weather_records(spark, data_dir)
    axes = fx.principal_components(w, "x", k)
    values = F.array(*[F.col(c).cast("double") for c in WEATHER])
    return w.select("instant", fx.project(values, axes).alias("pc"))


def interact_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    r = records(spark, data_dir).where(F.col("hum").isNotNull())
    r = fx.assemble(fx.assemble(r, ["temp", "hum"], "a"), ["atemp", "windspeed"], "b")
    out = fx.interact(r, ["season", "a", "b"], "i")
    return out.select("instant", fx.as_array("i").alias("interaction"))


def slice_vector(spark: SparkSession, data_dir: str, names=("hum", "windspeed"), indices=()) -> DataFrame:
    out = fx.slice_vector(weather_records(spark, data_dir), "x", "s", names, indices)
    return out.select("instant", fx.as_array("s").alias("sliced"))


def index_vector(spark: SparkSession, data_dir: str, max_categories: int = 10) -> DataFrame:
    r = fx.assemble(records(spark, data_dir), ["season", "yr", "mnth", "hr", "weathersit", "temp"], "x")
    out, positions = fx.index_vector(r, "x", "ix", max_categories)
    cats = F.array(*[F.lit(p) for p in positions]) if positions else F.array().cast("array<int>")
    return out.select("instant", fx.as_array("ix").alias("indexed"), cats.cast("array<int>").alias("categorical"))


def linear_features(df: DataFrame) -> DataFrame:
    """Full-width indicator blocks for the eight categories, then the weather numbers."""
    return fx.one_of_k_pipeline(CATEGORIES, WEATHER, "features").fit(df).transform(df)


def one_of_k_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    out = linear_features(records(spark, data_dir).where(F.col("hum").isNotNull()))
    return out.select("instant", fx.as_array("features").alias("features"))


# Statement of the SQL transform: every input column plus a sum and a product.
SUM_AND_PRODUCT = "SELECT *, CAST(casual + registered AS BIGINT) AS v_sum, temp * hum AS v_prod FROM __THIS__"


def sql_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fx.sql_transform(records(spark, data_dir), SUM_AND_PRODUCT)
    return out.select("instant", "v_sum", "v_prod")


def train_test_split(spark: SparkSession, data_dir: str, weights=(0.7, 0.3), seed: int = 7) -> DataFrame:
    r = records(spark, data_dir)
    return r.select("instant", hash_split_side(["instant"], weights, seed).alias("side"))


def rentals_rule_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the stand-in prediction 1.25 * registered."""
    r = records(spark, data_dir).select(F.col("cnt").alias("y"), (F.col("registered") * 1.25).alias("p"))
    return regression_errors(r, "y", "p")


def humidity_rule(hum: F.Column) -> F.Column:
    """Stand-in weather class: 1 plus the number of humidity steps reached."""
    total = F.lit(1)
    for t in HUMIDITY_STEPS:
        total = total + F.when(hum >= t, 1).otherwise(0)
    return total


def weather_rule_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    r = records(spark, data_dir).where(F.col("hum").isNotNull())
    scored = r.select(F.col("weathersit").alias("label"), humidity_rule(F.col("hum")).alias("prediction"))
    return weighted_f1(scored)


def least_squares_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """cnt = b * temp through the origin, by its closed form, with RMSE and centred R^2."""
    r = records(spark, data_dir).select(F.col("temp").cast("double").alias("x"), F.col("cnt").cast("double").alias("y"))
    b = r.agg(F.sum(F.col("x") * F.col("y")) / F.sum(F.col("x") * F.col("x"))).scalar()
    res = F.col("y") - b * F.col("x")
    return r.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(res * res).alias("_sse"),
        F.var_pop("y").alias("_var"),
    ).select(
        "n",
        b.alias("coefficient"),
        F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
        (F.lit(1.0) - F.col("_sse") / (F.col("_var") * F.col("n"))).alias("r2_centered"),
    )


def labeled_points_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``cnt,temp atemp hum windspeed`` lines and read them back with an explicit schema."""
    r = read_table(spark, data_dir, "rentals").where(F.col("hum").isNotNull())
    path = work_dir(spark, "labeled-points")
    format_labeled_points(r, "cnt", WEATHER).write.mode("overwrite").text(path)
    lines = spark.read.schema("value string").text(path)
    return parse_labeled_points(lines)


LIBSVM_FEATURES = ["temp", "atemp", "hum", "windspeed", "holiday", "workingday"]


def libsvm_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sparse ``label i:v`` lines and read them back as dense 6-value features."""
    r = read_table(spark, data_dir, "rentals").where(F.col("hum").isNotNull())
    path = work_dir(spark, "libsvm")
    format_libsvm(r, "cnt", LIBSVM_FEATURES).write.mode("overwrite").text(path)
    back = read_libsvm(spark, path, len(LIBSVM_FEATURES))
    return back.select("label", fx.as_array("features").alias("features"))


def elastic_net_points(spark: SparkSession, data_dir: str, reg: float = 0.3, l1_ratio: float = 0.8,
                       max_iter: int = 10) -> DataFrame:
    """Labelled-point lines read back, an elastic-net fit, and its training summary."""
    r = records(spark, data_dir).where(F.col("hum").isNotNull())
    path = work_dir(spark, "elastic-net-points")
    format_labeled_points(r, "cnt", WEATHER).write.mode("overwrite").text(path)
    points = parse_labeled_points(spark.read.schema("value string").text(path))
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import LinearRegression

    data = points.select("label", array_to_vector("features").alias("features"))
    model = LinearRegression(regParam=reg, elasticNetParam=l1_ratio, maxIter=max_iter).fit(data)
    s = regression_summary(model)
    log.info("elastic net objective history %s", s["objective_history"])
    log.info("elastic net residuals: %s", s["residuals"].agg(F.min("residuals"), F.max("residuals")).first())
    return spark.createDataFrame(
        [(s["coefficients"], s["intercept"], s["iterations"], s["rmse"], s["r2"])],
        "coefficients array<double>, intercept double, iterations int, rmse double, r2 double",
    )


def rentals_regression(spark: SparkSession, data_dir: str, evaluation: DataFrame | None = None) -> DataFrame:
    """Least squares on indicator blocks and a depth-5 regression tree, evaluated on a table.

    ``evaluation`` defaults to the training rows.
    """
    train = records(spark, data_dir).where(F.col("hum").isNotNull())
    evaluation = train if evaluation is None else evaluation
    lin_pipe = fx.one_of_k_pipeline(CATEGORIES, WEATHER, "features").fit(train)
    lin = fit_least_squares(lin_pipe.transform(train), "features", "cnt", intercept=False)
    tree_cols = [*CATEGORIES, *WEATHER]
    tree_asm = VectorAssembler(inputCols=tree_cols, outputCol="tfeatures")
    tree = fit_tree_regressor(tree_asm.transform(train), "tfeatures", "cnt", depth=5, bins=32)
    lin_pred = lin.transform(lin_pipe.transform(evaluation))
    tree_pred = tree.transform(tree_asm.transform(evaluation))
    errs = []
    for name, pred in [("least_squares", lin_pred), ("regression_tree", tree_pred)]:
        e = regression_errors(pred, "cnt", "prediction")
        errs.append(e.select(F.lit(name).alias("model"), "mse", "rmse", "mae", "msle", "rmsle", "n_invalid"))
    return errs[0].unionByName(errs[1])


SWEEP_REGS = (0.0, 0.01, 0.1, 1.0, 100.0, 1000.0)


def regularization_sweep(spark: SparkSession, data_dir: str, regs=SWEEP_REGS) -> DataFrame:
    """Training RMSE of elastic-net regression on ln(cnt) for each penalty strength."""
    r = records(spark, data_dir).where(F.col("hum").isNotNull() & (F.col("cnt") != 0))
    r = r.withColumn("log_cnt", F.log(F.col("cnt").cast("double")))
    data = linear_features(r).select("features", "log_cnt").persist()
    try:
        rows = [(reg, float(m.summary.rootMeanSquaredError)) for reg, m in
                elastic_net_fits(data, "features", "log_cnt", regs, 0.8, 100)]
    finally:
        data.unpersist()
    return spark.createDataFrame(rows, "reg double, rmse double")


def weather_tree_model(train: DataFrame, seed: int = 11):
    """Label index, categorical-dimension index, Gini tree of depth 5, label decode."""
    label_idx = StringIndexer(inputCol="weathersit", outputCol="label", stringOrderType="frequencyDesc").fit(train)
    pipe = Pipeline(stages=[
        label_idx,
        VectorAssembler(inputCols=WEATHER, outputCol="raw"),
        VectorIndexer(inputCol="raw", outputCol="features", maxCategories=10),
        DecisionTreeClassifier(featuresCol="features", labelCol="label", impurity="gini", maxDepth=5, seed=seed),
        IndexToString(inputCol="prediction", outputCol="predicted_label", labels=label_idx.labels),
    ])
    return pipe.fit(train)


def weather_tree_classifier(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Held-out weather classes predicted by a depth-5 tree trained on 70 percent."""
    r = records(spark, data_dir).where(F.col("hum").isNotNull())
    train, test = split_by_key(r, ["instant"], (0.7, 0.3), seed)
    model = weather_tree_model(train)
    scored = model.transform(test).select(
        "instant", "weathersit", F.col("predicted_label").cast("int").alias("predicted")
    )
    f1 = weighted_f1(scored.select(F.col("weathersit").alias("label"), F.col("predicted").alias("prediction"))).first()
    log.info("weather tree: accuracy %.4f weighted_f1 %.4f one_minus_f1 %.4f", f1["accuracy"], f1["weighted_f1"], f1["one_minus_f1"])
    single = spark.createDataFrame([(0.5, 0.48, 0.9, 0.2)], ", ".join(f"{c} double" for c in WEATHER))
    one = model.transform(single).select("predicted_label").first()[0]
    log.info("single literal row scored as weathersit %s", one)
    log.info("learned split rules:\n%s", model.stages[3].toDebugString)
    return scored


def describe_tree(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """The split rules of the weather tree as a node table (saved, then read back)."""
    r = records(spark, data_dir).where(F.col("hum").isNotNull())
    train, _ = split_by_key(r, ["instant"], (0.7, 0.3), seed)
    model = weather_tree_model(train)
    return tree_nodes(model.stages[3], work_dir(spark, "weather-tree"))


def unusual_days(rows: DataFrame, limit: float = 3.5) -> DataFrame:
    """``(dteday, n_records, n_high, n_low, deviation)``: days on which far more or fewer bikes than usual were rented.

    A record is compared with those of its station for the same season, hour and kind of day.  Its ``deviation`` from their median is measured in
    units of their usual spread (the median distance from the median, scaled to a standard deviation); records without any spread have none.
    Records with the same ``instant`` count once.
    """
    peers = ["station_id", "season", "workingday", "hr"]
    once = stored(rows.select("instant", "dteday", "cnt", *peers).dropDuplicates(["instant"]), "rental-records")
    # Counts of bikes have few different values, so these two medians are taken from their frequencies.
    seen = once.groupBy(*peers, "cnt").agg(F.count(F.lit(1)).alias("n"))
    expected = seen.groupBy(*peers).agg(F.percentile("cnt", 0.5, F.col("n")).alias("expected"))
    off = F.abs(F.col("cnt") - F.col("expected"))
    usual = seen.join(expected, peers).groupBy(*peers, "expected").agg(F.percentile(off, 0.5, F.col("n")).alias("spread"))
    scored = stored(once.join(usual, peers).select("dteday", F.when(F.col("spread") > 0, 0.6745 * (F.col("cnt") - F.col("expected")) / F.col("spread")).alias("deviation")), "rental-deviations")
    days = scored.groupBy("dteday").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("deviation") > limit).alias("n_high"), F.count_if(F.col("deviation") < -limit).alias("n_low"))
    return days.join(exact_medians(scored, ["dteday"], "deviation", "deviation"), "dteday", "left")


def rentals_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which events made people rent far more or fewer bikes than usual."""
    return unusual_days(read_table(spark, data_dir, "rentals"))
