"""Supervised models on ``pyspark.ml``: classifiers, regressors, their scores and trees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def clip_negative(vec: str, out: str) -> Column:
    """Vector with negative entries set to 0, as multinomial naive Bayes requires."""
    return array_to_vector(F.transform(vector_to_array(F.col(vec)), lambda x: F.greatest(x, F.lit(0.0)))).alias(out)


def binary_classifiers(features: str = "features", label: str = "label", max_iter: int = 10, depth: int = 5) -> dict:
    """The four model families compared on page features, each with its continuous score column."""
    return {
        "logistic_regression": (LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter,
                                                   fitIntercept=False, family="binomial"), "probability"),
        "linear_svm": (LinearSVC(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=0.01,
                                 fitIntercept=False), "rawPrediction"),
        "naive_bayes": (NaiveBayes(featuresCol=features, labelCol=label, smoothing=1.0,
                                   modelType="multinomial"), "probability"),
        "decision_tree": (DecisionTreeClassifier(featuresCol=features, labelCol=label, impurity="entropy",
                                                 maxDepth=depth), "probability"),
    }


def positive_score(score_vec: str) -> Column:
    """The class-1 entry of a probability or raw-prediction vector."""
    return F.get(vector_to_array(F.col(score_vec)), 1)


def fit_least_squares(df: DataFrame, features: str, label: str, intercept: bool = False):
    """Unpenalised linear least squares (normal equations, L-BFGS if singular)."""
    return LinearRegression(featuresCol=features, labelCol=label, regParam=0.0, fitIntercept=intercept,
                            solver="auto").fit(df)


def fit_tree_regressor(df: DataFrame, features: str, label: str, depth: int = 5, bins: int = 32):
    """Variance-split regression tree; every feature is treated as continuous."""
    return DecisionTreeRegressor(featuresCol=features, labelCol=label, maxDepth=depth, maxBins=bins).fit(df)


def elastic_net_fits(df: DataFrame, features: str, label: str, regs: Sequence[float], l1_ratio: float = 0.8,
                     max_iter: int = 100) -> list[tuple[float, object]]:
    """One elastic-net linear regression per penalty strength (fitted together with ``fitMultiple``)."""
    lr = LinearRegression(featuresCol=features, labelCol=label, elasticNetParam=l1_ratio, maxIter=max_iter)
    maps = [{lr.regParam: float(r)} for r in regs]
    fitted = dict(lr.fitMultiple(df, maps))
    return [(float(regs[i]), fitted[i]) for i in range(len(regs))]


def regression_summary(model) -> dict:
    """Coefficients, intercept, iterations, objective history and fit measures of a linear model."""
    s = model.summary
    return {
        "coefficients": [float(x) for x in model.coefficients],
        "intercept": float(model.intercept),
        "iterations": int(s.totalIterations),
        "objective_history": [float(x) for x in s.objectiveHistory],
        "rmse": float(s.rootMeanSquaredError),
        "r2": float(s.r2),
        "mse": float(s.meanSquaredError),
        "residuals": s.residuals,
    }


def tree_nodes(model: Model, path: str) -> DataFrame:
    """The split rules of a fitted decision tree as a table, one row per node.

    The model is saved to ``path`` and its node data read back, so the table
    holds exactly what a later job would load.
    """
    model.write().overwrite().save(path)
    spark = SparkSession.getActiveSession()
    nodes = spark.read.parquet(f"{path}/data")
    return nodes.select(
        F.col("id").cast("int").alias("node_id"),
        (F.col("leftChild") < 0).alias("is_leaf"),
        F.when(F.col("leftChild") >= 0, F.col("split.featureIndex")).cast("int").alias("feature"),
        F.when((F.col("leftChild") >= 0) & (F.col("split.numCategories") < 0),
               F.get(F.col("split.leftCategoriesOrThreshold"), 0)).alias("threshold"),
        F.when((F.col("leftChild") >= 0) & (F.col("split.numCategories") >= 0),
               F.col("split.leftCategoriesOrThreshold")).alias("left_categories"),
        F.when(F.col("leftChild") >= 0, F.col("leftChild")).cast("int").alias("left_child"),
        F.when(F.col("rightChild") >= 0, F.col("rightChild")).cast("int").alias("right_child"),
        F.col("prediction").cast("double").alias("prediction"),
        F.col("impurity").cast("double").alias("impurity"),
        F.when(F.col("leftChild") >= 0, F.col("gain")).cast("double").alias("gain"),
    )


def save_and_load(model: PipelineModel, path: str, spark: SparkSession | None = None) -> PipelineModel:
    """Save a fitted pipeline whole and load it back, in ``spark`` when given."""
    model.write().overwrite().save(path)
    if spark is not None:
        return PipelineModel.read().session(spark).load(path)
    return PipelineModel.load(path)


def fit_persisted(pipeline, df: DataFrame) -> PipelineModel:
    """Fit a pipeline, persisting the input of each estimator so earlier stages run once.

    ``Pipeline.fit`` recomputes every upstream transformer for each estimator
    it fits; on long texts tokenising dominates, so each estimator's input is
    stored (memory, then disk) for the duration of the fit.
    """
    from pyspark.ml import Estimator

    fitted, current, held = [], df, []
    stages = pipeline.getStages()
    try:
        for i, stage in enumerate(stages):
            if isinstance(stage, Estimator):
                current = current.persist(StorageLevel.MEMORY_AND_DISK)
                held.append(current)
                stage = stage.fit(current)
            fitted.append(stage)
            if i < len(stages) - 1:
                current = stage.transform(current)
    finally:
        for h in held:
            h.unpersist()
    return PipelineModel(stages=fitted)
