"""Logistic regression that scores with a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_logistic_regression(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    penalty: float = 0.01,
) -> Column:
    """Fit on ``examples`` and return the positive-class probability as a column expression.

    Falls back to the smoothed base rate if ``examples`` does not contain both classes.
    """
    count, positives = examples.agg(
        F.count("*"), F.count_if(F.col(label_col) == 1)
    ).first()
    if positives in (0, count):
        return F.lit((positives + 1) / (count + 2))
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(examples)
    model = LogisticRegression(labelCol=label_col, regParam=penalty).fit(vectors)
    terms = (
        float(weight) * F.col(name)
        for weight, name in zip(model.coefficients, feature_cols)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
