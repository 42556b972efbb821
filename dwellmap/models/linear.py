"""Apply a fitted linear model as a native column expression."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import col

# Round for reproducibility: further digits depend on the partition aggregation order during training.
_DECIMALS = 6


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features_col: str
) -> Column:
    """Return the intercept plus the dot product of the coefficients and the array column ``features_col``."""
    weights = model.coefficients.toArray().round(_DECIMALS).tolist()
    terms = (col(features_col)[index] * weight for index, weight in enumerate(weights))
    return sum(terms, round(model.intercept, _DECIMALS))
