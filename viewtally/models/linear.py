"""Generalized linear models on a small number of features, fitted with Spark ML."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit

from viewtally.storage.scratch import materialize

_REG_PARAM = 1e-3
_DECIMALS = 6


def fit_linear_predictor(
    train_df: DataFrame, label: Column, features: Sequence[Column], family: str
) -> Column | None:
    """Fit a GLM to ``label`` and return its linear predictor as an expression over ``features``.

    All examples are used, with duplicates collapsed into one weighted row. Returns ``None`` only if
    the training set is empty or has a single distinct label. Coefficients are rounded to six
    decimals so that floating-point summation order across tasks does not affect predictions.
    """
    feature_names = [f"feature_{index}" for index in range(len(features))]
    examples = train_df.select(label.cast("double"), *features).toDF(
        "label", *feature_names
    )
    weighted_df = materialize(examples.groupBy(*examples.columns).count())
    if not weighted_df.agg(F.min("label") < F.max("label")).first()[0]:
        return None
    assembled_df = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(weighted_df)
    regression = GeneralizedLinearRegression(
        family=family, regParam=_REG_PARAM, weightCol="count"
    )
    model = regression.fit(assembled_df)
    terms = (
        round(float(w), _DECIMALS) * x
        for w, x in zip(model.coefficients.toArray(), features)
    )
    return sum(terms, lit(round(model.intercept, _DECIMALS)))


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))
