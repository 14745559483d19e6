"""Models: logistic regression with stored scaling, and external scorers / generators."""

from strata.models.logistic import (
    coefficients, fit_classifier, l2_grid, linear_probability, predict, score_rows, tune_l2,
)

__all__ = ["coefficients", "fit_classifier", "l2_grid", "linear_probability", "predict",
           "score_rows", "tune_l2"]
