"""Helpers for fitting an MLlib model on one DataFrame and scoring another."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when


def with_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble numeric or vector columns into a `features` vector. Inputs must be non-null."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp `value` to the range [lower, upper], preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def fit_predict_linear(
    train_df: DataFrame,
    test_df: DataFrame,
    ridge: float,
    fallback: float,
    weight: str | None = None,
) -> DataFrame:
    """Fit a ridge regression on `label` in a single pass and add `prediction` to `test_df`.

    If `train_df` is empty, the prediction is `fallback`.
    """
    if train_df.isEmpty():
        return test_df.withColumn("prediction", lit(float(fallback)))
    regression = GeneralizedLinearRegression(regParam=ridge)
    if weight is not None:
        regression.setWeightCol(weight)
    return regression.fit(train_df).transform(test_df)


def fit_predict_probability(
    train_df: DataFrame, test_df: DataFrame, ridge: float, fallback: Column
) -> DataFrame:
    """Fit a logistic regression and add the `probability` that `label` is 1 to `test_df`.

    If `train_df` is empty, the probability is `fallback`.
    """
    if train_df.isEmpty():
        return test_df.withColumn("probability", fallback)
    regression = LogisticRegression(
        family="binomial", regParam=ridge, tol=1e-4, maxIter=30
    )
    scored = regression.fit(train_df).transform(test_df)
    return scored.withColumn("probability", vector_to_array("probability")[1])
