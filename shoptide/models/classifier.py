"""Logistic regression over numeric columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_probability_expr(
    training: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a model for the boolean ``label``, and return its predicted chance as an expression.

    Scoring is then plain generated code. Training rows of a single outcome, or none, leave nothing
    to learn and give the same smoothed rate for everyone.
    """
    rows, positives = training.agg(F.count("*"), F.count_if(label)).first()
    if positives in (0, rows):
        return F.lit((positives + 1) / (rows + 2))

    vector = array_to_vector(
        F.array(*(F.col(name).cast("double") for name in features))
    )
    examples = training.select(vector, F.col(label).cast("double")).toDF(
        "features", "label"
    )
    # The penalty weighs as much as a fixed number of rows, so it fades as the data grows.
    model = LogisticRegression(regParam=20 / rows, maxIter=30, tol=1e-4).fit(examples)
    terms = (
        F.col(name) * float(w)
        for name, w in zip(features, model.coefficients, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
