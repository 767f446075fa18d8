"""Logistic regression shared by the binary classification models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit, log

from depositlens.functions.columns import ColumnLike, as_column
from depositlens.sources.scratch import materialize

# Keeps the coefficients finite when a feature perfectly separates a small training set.
_RIDGE_PENALTY = 1e-3


def smoothed_log_odds(
    successes: ColumnLike, trials: ColumnLike, prior: float, weight: float
) -> Column:
    """Return the log-odds of a success rate, smoothed towards `prior` by `weight` pseudo-counts."""
    successes = as_column(successes)
    trials = as_column(trials)
    return log(
        (successes + prior * weight) / (trials - successes + (1 - prior) * weight)
    )


def with_predicted_probability(
    df: DataFrame, features: Sequence[Column], label: Column, output_col: str
) -> DataFrame:
    """Train on rows with a non-null `label` and add the predicted probability that it is true.

    If the training data does not contain both classes, no model is fitted and every row gets the
    Laplace-smoothed positive rate.
    """
    inputs = {
        "_inputs": array(*(f.cast("double") for f in features)),
        "label": label.cast("int"),
    }
    prepared = materialize(df.withColumns(inputs), "features").withColumn(
        "features", array_to_vector(col("_inputs"))
    )
    num_labelled, num_positive = prepared.select(
        count("label"), count_if(col("label") == 1)
    ).first()
    if not 0 < num_positive < num_labelled:
        return prepared.select(
            *df.columns, lit((num_positive + 1) / (num_labelled + 2)).alias(output_col)
        )

    model = LogisticRegression(regParam=_RIDGE_PENALTY).fit(
        prepared.dropna(subset="label")
    )
    # Avoid `model.transform`: it serializes the model along with the session held by its training
    # summary, and Spark 4.1 cannot serialize a session that has used an `Observation`.
    terms = (
        col("_inputs")[i] * float(weight) for i, weight in enumerate(model.coefficients)
    )
    log_odds = sum(terms, lit(model.intercept))
    return prepared.select(*df.columns, (1 / (1 + exp(-log_odds))).alias(output_col))
