"""Feature engineering on top of ``pyspark.ml.feature``.

Operators take column names and return DataFrames whose vector outputs are
converted to ``array<double>`` (``vector_to_array``) so they can be compared,
stored and joined like any other column.  Fitted statistics (scaling
factors, category maps, principal components) are small by construction: one
value per input dimension or per category.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    DCT,
    Interaction,
    MaxAbsScaler,
    MinMaxScaler,
    Normalizer,
    OneHotEncoder,
    PCA,
    PolynomialExpansion,
    RFormula,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
    VectorIndexer,
    VectorSlicer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_array(vec: str | Column) -> Column:
    """A vector column as ``array<double>``."""
    return vector_to_array(F.col(vec) if isinstance(vec, str) else vec, "float64")


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features", handle_invalid: str = "error") -> DataFrame:
    """Concatenate scalar and vector columns, in order, into one vector with named slots."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid=handle_invalid).transform(df)


def binarize(value: Column, threshold: float = 0.5) -> Column:
    """1.0 when strictly above the threshold, else 0.0; NULL stays NULL."""
    return F.when(value.isNull(), F.lit(None).cast("double")).when(value > threshold, 1.0).otherwise(0.0)


def bucketize(value: Column, splits: Sequence[float]) -> Column:
    """Index of the ``[split_j, split_j+1)`` bucket as a double; NULL outside all buckets.

    The last bucket also holds its upper split when that is +infinity.
    """
    v = value.cast("double")
    expr = F.lit(None).cast("double")
    for j in reversed(range(len(splits) - 1)):
        lo, hi = float(splits[j]), float(splits[j + 1])
        inside = (v >= F.lit(lo)) & ((v < F.lit(hi)) | F.lit(np.isinf(hi) and j == len(splits) - 2))
        expr = F.when(inside, F.lit(float(j))).otherwise(expr)
    return expr


def quantile_splits(df: DataFrame, col: str, buckets: int = 3, rel_error: float = 0.001) -> list[float]:
    """Inner split points of equal-frequency buckets (approximate quantiles)."""
    probs = [i / buckets for i in range(1, buckets)]
    return [float(s) for s in df.approxQuantile(col, probs, rel_error)]


def quantile_bins(df: DataFrame, col: str, buckets: int = 3, rel_error: float = 0.001) -> DataFrame:
    """Add ``bucket``, ``lo`` and ``hi``: equal-frequency bins with infinite outer bounds.

    Splits are kept even when two coincide, so bucket numbers always mean
    the same quantile range; a bucket between equal splits is empty.
    """
    bounds = [float("-inf"), *quantile_splits(df, col, buckets, rel_error), float("inf")]
    v = F.col(col).cast("double")
    bucket, lo, hi = F.lit(None).cast("double"), F.lit(None).cast("double"), F.lit(None).cast("double")
    for j in reversed(range(len(bounds) - 1)):
        inside = (v >= F.lit(bounds[j])) & (v < F.lit(bounds[j + 1]))
        bucket = F.when(inside, F.lit(float(j))).otherwise(bucket)
        lo = F.when(inside, F.lit(bounds[j])).otherwise(lo)
        hi = F.when(inside, F.lit(bounds[j + 1])).otherwise(hi)
    return df.withColumn("bucket", bucket).withColumn("lo", lo).withColumn("hi", hi)


def standard_scale(df: DataFrame, vec: str, out: str, with_mean: bool = False, with_std: bool = True) -> DataFrame:
    """Scale each dimension by its sample deviation (and centre it if asked); a constant dimension gives 0."""
    model = StandardScaler(inputCol=vec, outputCol=out, withMean=with_mean, withStd=with_std).fit(df)
    return model.transform(df)


def min_max_scale(df: DataFrame, vec: str, out: str, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Rescale each dimension linearly to [lo, hi]; a constant dimension maps to the middle."""
    return MinMaxScaler(inputCol=vec, outputCol=out, min=lo, max=hi).fit(df).transform(df)


def max_abs_scale(df: DataFrame, vec: str, out: str) -> DataFrame:
    """Divide each dimension by its largest absolute value (0 stays 0)."""
    return MaxAbsScaler(inputCol=vec, outputCol=out).fit(df).transform(df)


def normalize(df: DataFrame, vec: str, out: str, p: float) -> DataFrame:
    """Scale each row to unit p-norm; a zero vector is unchanged."""
    return Normalizer(inputCol=vec, outputCol=out, p=p).transform(df)


def polynomial_expand(df: DataFrame, vec: str, out: str, degree: int = 3) -> DataFrame:
    """All monomials of degree 1..degree of the vector's entries."""
    return PolynomialExpansion(inputCol=vec, outputCol=out, degree=degree).transform(df)


def dct(df: DataFrame, vec: str, out: str, inverse: bool = False) -> DataFrame:
    """Orthonormal DCT-II (or its inverse) of each vector."""
    return DCT(inputCol=vec, outputCol=out, inverse=inverse).transform(df)


def principal_components(df: DataFrame, vec: str, k: int) -> np.ndarray:
    """Top-k principal axes (d x k) of the sample covariance, largest entry of each made positive."""
    pc = np.array(PCA(inputCol=vec, outputCol="_pca", k=k).fit(df).pc.toArray(), dtype=np.float64)
    for j in range(pc.shape[1]):
        if pc[np.argmax(np.abs(pc[:, j])), j] < 0:
            pc[:, j] = -pc[:, j]
    return pc


def project(values: Column, axes: np.ndarray) -> Column:
    """``array<double>`` of dot products of ``values`` with each axis, without centring."""
    comps = []
    for j in range(axes.shape[1]):
        terms = [F.get(values, i) * F.lit(float(axes[i, j])) for i in range(axes.shape[0])]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        comps.append(total)
    return F.array(*comps)


def interact(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    """Every product of one entry from each input, the last input varying fastest."""
    return Interaction(inputCols=list(cols), outputCol=out).transform(df)


def slice_vector(df: DataFrame, vec: str, out: str, names: Sequence[str] = (), indices: Sequence[int] = ()) -> DataFrame:
    """Selected slots: those given by index first, then those given by name."""
    slicer = VectorSlicer(inputCol=vec, outputCol=out)
    if names:
        slicer.setNames(list(names))
    if indices:
        slicer.setIndices(list(indices))
    return slicer.transform(df)


def index_vector(df: DataFrame, vec: str, out: str, max_categories: int = 10) -> tuple[DataFrame, list[int]]:
    """Recode low-cardinality dimensions as category indices; returns the table and their positions."""
    model = VectorIndexer(inputCol=vec, outputCol=out, maxCategories=max_categories).fit(df)
    return model.transform(df), sorted(int(i) for i in model.categoryMaps.keys())


def index_strings(df: DataFrame, col: str, out: str, order: str = "frequencyDesc", invalid: str = "error"):
    """Fit a string indexer: 0 for the most frequent value, ties in value order."""
    return StringIndexer(inputCol=col, outputCol=out, stringOrderType=order, handleInvalid=invalid).fit(df)


def one_hot(df: DataFrame, index_col: str, out: str, drop_last: bool = True) -> DataFrame:
    """Indicator vectors of an index column."""
    return OneHotEncoder(inputCols=[index_col], outputCols=[out], dropLast=drop_last).fit(df).transform(df)


def one_of_k_pipeline(categorical: Sequence[str], numeric: Sequence[str], out: str = "features") -> Pipeline:
    """Full-width indicator blocks (values in text order, nothing dropped), then numeric columns."""
    texts, indexes, blocks = ([f"_{c}_{kind}" for c in categorical] for kind in "siv")
    as_text = ", ".join(f"CAST({c} AS STRING) AS {t}" for c, t in zip(categorical, texts))
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {as_text} FROM __THIS__"),
        # One indexer learns the values of all columns in one pass.
        StringIndexer(inputCols=texts, outputCols=indexes, stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexes, outputCols=blocks, dropLast=False),
        VectorAssembler(inputCols=[*blocks, *numeric], outputCol=out),
    ])


def chi_square_table(df: DataFrame, vec: str, label: str) -> DataFrame:
    """Per vector position: Pearson statistic, degrees of freedom and p-value against the label."""
    return ChiSquareTest.test(df, vec, label, flatten=True)


def formula_features(df: DataFrame, formula: str, features: str = "features", label: str = "label_value") -> DataFrame:
    """Features and label from an R-style formula; strings are dummy-coded, last level dropped."""
    return RFormula(formula=formula, featuresCol=features, labelCol=label).fit(df).transform(df)


def sql_transform(df: DataFrame, statement: str) -> DataFrame:
    """Apply a SQL statement over the placeholder table ``__THIS__``."""
    return SQLTransformer(statement=statement).transform(df)
