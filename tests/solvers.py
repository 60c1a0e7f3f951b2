"""Closed-form NumPy reference solver for validating models fitted with Spark."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

from tripdemand.models.dataset import FEATURES


def fit_ridge(
    train_pdf: pd.DataFrame, reg_param: float
) -> Callable[[pd.DataFrame], np.ndarray]:
    """Fit a ridge regression for ``trip_count`` and return its prediction function.

    The L2 penalty applies to the standardised weights; the intercept is not penalised.
    """
    non_constant_columns = [name for name in FEATURES if train_pdf[name].nunique() > 1]
    features = train_pdf[non_constant_columns].to_numpy(float)
    demand = train_pdf.trip_count.to_numpy(float)
    feature_means = features.mean(axis=0)
    centred = features - feature_means
    penalty_matrix = reg_param / demand.std() * np.diag(features.var(axis=0))
    weights = np.linalg.solve(
        centred.T @ centred + len(demand) * penalty_matrix,
        centred.T @ (demand - demand.mean()),
    )
    return (
        lambda pdf: (pdf[non_constant_columns].to_numpy(float) - feature_means)
        @ weights
        + demand.mean()
    )
