"""Logistic regression from named feature expressions to a probability column."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def log_scale(value: Column | str) -> Column:
    """Return ``ln(1 + value)``, treating null and negative values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def fit_probability(
    training_data: DataFrame, label: Column, features: Mapping[str, Column]
) -> Column:
    """Fit a logistic regression for ``label`` and return a probability expression for rows with the same schema.

    ``training_data`` is scanned several times and should be materialized. Features must not be null. Unless both
    classes are present, the probability falls back to the Laplace-smoothed positive rate.
    """
    feature_array = F.array(*(feature.cast("double") for feature in features.values()))
    row_count, positive_count = training_data.agg(
        F.count("*"), F.count_if(label)
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    assembled = training_data.select(
        label.cast("double").alias("label"),
        array_to_vector(feature_array).alias("features"),
    )
    model = LogisticRegression(regParam=1 / row_count, tol=1e-4).fit(assembled)
    terms = (
        float(weight) * feature.cast("double")
        for weight, feature in zip(model.coefficients, features.values())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
