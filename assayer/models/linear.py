"""Linear and logistic models, fitted with MLlib and scored as native column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, exp, lit

from assayer.functions.clock import to_local_date
from assayer.functions.numeric import is_finite

TEST_DAYS = 3

# Round to this many decimals, since the last digits of distributed sums vary between runs.
_WEIGHT_PLACES = 6


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        """Return the sigmoid of the score."""
        return 1 / (1 + exp(-self.score()))


def fit_least_squares(
    examples: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a ridge regression in a single pass. With no examples, the model predicts 0."""
    labelled_df = examples.select(*features, label.alias("label"))
    min_label, max_label = labelled_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return LinearModel(min_label or 0.0, {})
    return _fit_glm(labelled_df, features, "gaussian", penalty=1e-3)


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a ridge logistic regression, or use the smoothed base rate if either class is missing."""
    labelled_df = examples.select(*features, label.cast("double").alias("label"))
    n_positive, n_negative = labelled_df.agg(
        *(count_if(col("label") == value) for value in (1, 0))
    ).first()
    if not (n_positive and n_negative):
        return LinearModel(math.log((n_positive + 1) / (n_negative + 1)), {})
    return _fit_glm(labelled_df, features, "binomial", penalty=1e-2)


def holdout_start(ticks: DataFrame) -> Column:
    """Return midnight at the start of the last `TEST_DAYS` dates that have finite prices."""
    dates = sorted(
        ticks.where(is_finite("price")).agg(collect_set(to_local_date("ts"))).first()[0]
    )
    return lit(min(dates[-TEST_DAYS:], default=date.max)).cast("timestamp_ntz")


def _fit_glm(
    labelled_df: DataFrame, features: Sequence[str], family: str, penalty: float
) -> LinearModel:
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled_df)
    model = GeneralizedLinearRegression(family=family, regParam=penalty, tol=1e-4).fit(
        assembled_df
    )
    weights = (round(float(weight), _WEIGHT_PLACES) for weight in model.coefficients)
    return LinearModel(
        round(model.intercept, _WEIGHT_PLACES), dict(zip(features, weights))
    )
