"""Linear regression computed from a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_least_squares(
    df: DataFrame, predictors: Sequence[Column], target: Column
) -> Column:
    """Fit ``target`` by ordinary least squares and return the prediction expression, or null if ``df`` is empty.

    One aggregation computes the means and covariances, and only that small system is solved on the driver.
    Constant and collinear predictors are supported.
    """
    columns = [*predictors, target]
    means, covariances = df.agg(
        F.array(*map(F.avg, columns)),
        F.array(*[F.covar_pop(x, y) for x in predictors for y in columns]),
    ).first()
    if means[-1] is None:
        return F.lit(None).cast("double")
    cov_matrix = np.reshape(covariances, (len(predictors), len(columns)))
    coefficients = np.linalg.lstsq(cov_matrix[:, :-1], cov_matrix[:, -1], rcond=1e-10)[
        0
    ].tolist()
    terms = [
        coef * (predictor - mean)
        for coef, predictor, mean in zip(coefficients, predictors, means)
    ]
    return sum(terms, F.lit(means[-1]))
