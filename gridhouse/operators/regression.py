"""Linear regression on a small number of features, using a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str
) -> dict[str, float]:
    """Fit least squares on the rows with a non-null label and return each feature's weight.

    Spark aggregates the sums of products for the normal equations, which are solved on the driver.
    If the system is underdetermined, e.g. for an all-zero feature or empty input, the minimum-norm
    solution is returned. Features must not be null.
    """
    columns = [*features, label]
    upper_idx = np.triu_indices(len(features), m=len(columns))
    products = [
        F.col(columns[i]) * F.col(columns[j]) for i, j in zip(*upper_idx, strict=True)
    ]
    sums = df.filter(F.col(label).isNotNull()).agg(*map(F.sum, products)).first()
    moments = np.zeros((len(features), len(columns)))
    moments[upper_idx] = [value or 0.0 for value in sums]
    gram = moments[:, :-1] + np.triu(moments[:, :-1], 1).T
    weights = np.linalg.lstsq(gram, moments[:, -1], rcond=1e-10)[0]
    return dict(zip(features, weights.tolist(), strict=True))
