"""Ridge, lasso and Huber regression on the seven features.

A 9 x 9 matrix of cross-product sums is a sufficient statistic for a squared-error linear model. Spark
aggregates that matrix, per date or year when several models are needed, and the small system is solved
on the driver. The matrices are additive across periods, so refitting every month takes a single scan.
Features are z-scores, so they are not rescaled or centred. The intercept is never penalized.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from factorloom.functions.scalars import double, row_sum
from factorloom.operators.grouping import aggregate
from factorloom.schemas import FEATURES, LABEL

TERMS = ("intercept", *FEATURES)

_PENALTY_MATRIX = np.diag([0.0] + [1.0] * len(FEATURES))
_UPPER_TRIANGLE = np.triu_indices(len(TERMS) + 1)


class ConvergenceError(RuntimeError):
    """Raised when a solver reaches its iteration limit without converging."""


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model, with coefficients in the order of ``TERMS``."""

    coefficients: tuple[float, ...]
    training_rows: int

    def score(self) -> str:
        """Return the SQL expression for the model's prediction."""
        return linear_score([double(value) for value in self.coefficients])

    def terms(self) -> list[tuple[str, float]]:
        """Return a (name, coefficient) pair for each term."""
        return list(zip(TERMS, self.coefficients))


def linear_score(coefficient_exprs: list[str]) -> str:
    """Build the SQL expression for the intercept plus the weighted features, given one expression per coefficient."""
    intercept, *weights = coefficient_exprs
    return row_sum(
        [
            intercept,
            *(
                f"{weight} * {feature}"
                for weight, feature in zip(weights, FEATURES, strict=True)
            ),
        ]
    )


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a set of rows: summed pairwise products of the constant 1, features and label."""

    row_count: int
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.row_count + other.row_count, self.products + other.products)

    @property
    def gram(self) -> np.ndarray:
        """The Gram matrix of the terms (X'X)."""
        return self.products[:-1, :-1]

    @property
    def with_label(self) -> np.ndarray:
        """The cross-products of each term with the label (X'y)."""
        return self.products[:-1, -1]

    def squared_error(self, coefficients) -> float:
        """Return the sum of squared errors of a linear model on these rows."""
        residual_weights = np.append(coefficients, -1.0)
        return max(0.0, float(residual_weights @ self.products @ residual_weights))


EMPTY_MOMENTS = Moments(0, np.zeros((len(TERMS) + 1,) * 2))


def compute_moments_by_period(
    df: DataFrame, period_expr: str, label: str = LABEL, weight: str = "1D"
) -> dict[Any, Moments]:
    """Compute moments for each value of ``period_expr``, a low-cardinality expression such as a date.

    The features and label must be non-null.
    """
    operands = ["1D", *FEATURES, label]
    sum_exprs = ", ".join(
        f"sum({weight} * {operands[i]} * {operands[j]})"
        for i, j in zip(*_UPPER_TRIANGLE)
    )
    moments_by_period = {}
    for period, row_count, sums in aggregate(
        df, [f"{period_expr} AS period"], "count(*)", f"array({sum_exprs})"
    ).collect():
        products = np.zeros_like(EMPTY_MOMENTS.products)
        products[_UPPER_TRIANGLE] = products.T[_UPPER_TRIANGLE] = sums
        moments_by_period[period] = Moments(row_count, products)
    return moments_by_period


def compute_moments(df: DataFrame, label: str = LABEL) -> Moments:
    """Compute moments over all rows. The features and label must be non-null."""
    return compute_moments_by_period(df, "true", label).get(True, EMPTY_MOMENTS)


def fit_ridge(moments: Moments, penalty: float = 1.0) -> LinearModel | None:
    """Minimize the sum of squared errors plus ``penalty`` times the sum of squared weights.

    Returns None if there are no training rows.
    """
    if not moments.row_count:
        return None
    solution = np.linalg.solve(
        moments.gram + penalty * _PENALTY_MATRIX, moments.with_label
    )
    return LinearModel(tuple(solution.tolist()), moments.row_count)


def fit_lasso(
    moments: Moments, penalty: float, max_iter: int = 200_000
) -> tuple[LinearModel, float] | None:
    """Minimize half the mean squared error plus ``penalty`` times the L1 norm of the weights.

    Returns the model and its objective value, or None if there are no training rows. Coordinate descent
    leaves the weight of an unselected feature at exactly zero.
    """
    if not moments.row_count:
        return None
    means = moments.products[0, 1:] / moments.row_count
    covariance = moments.products[1:, 1:] / moments.row_count - np.outer(means, means)
    weights = np.zeros(len(FEATURES))
    for _ in range(max_iter):
        previous_weights = weights.copy()
        for j in range(len(FEATURES)):
            weights[j] = 0.0
            residual_cov = covariance[j, -1] - covariance[j, :-1] @ weights
            if abs(residual_cov) > penalty and covariance[j, j] > 0:
                weights[j] = (
                    residual_cov - np.copysign(penalty, residual_cov)
                ) / covariance[j, j]
        if np.allclose(weights, previous_weights, rtol=1e-12, atol=1e-13):
            break
    else:
        raise ConvergenceError(
            f"The lasso weights still moved after {max_iter} sweeps."
        )
    coefficients = (float(means[-1] - means[:-1] @ weights), *weights.tolist())
    objective = (
        moments.squared_error(coefficients) / (2 * moments.row_count)
        + penalty * np.abs(weights).sum()
    )
    return LinearModel(coefficients, moments.row_count), float(objective)


def fit_huber(
    df: DataFrame,
    label: str,
    threshold: float,
    penalty: float = 1.0,
    max_iter: int = 500,
) -> tuple[LinearModel, float] | None:
    """Minimize the Huber loss (squared residual up to ``threshold``, linear beyond) plus the ridge penalty.

    Returns the model and its objective value, or None if there are no training rows. MLlib's Huber loss
    estimates its own threshold, so it can't be used here. Each iteration costs one scan. The solver takes
    damped Newton steps, which converge in a few scans. After a rejected step, the damping increases towards
    iteratively reweighted least squares (IRLS), which never increases the objective.
    """
    initial_model = fit_ridge(compute_moments(df, label), penalty)
    if initial_model is None:
        return None

    def evaluate_objective(coefficients: np.ndarray) -> tuple[float, Moments, Moments]:
        score_expr = linear_score([double(value) for value in coefficients])
        weighted_df = df.selectExpr(
            "*",
            f"{double(threshold)} / greatest(abs({label} - {score_expr}), {double(threshold)}) AS trust",
        )
        moments_by_group = compute_moments_by_period(
            weighted_df, "trust = 1", label, weight="trust"
        )
        inliers = moments_by_group.get(True, EMPTY_MOMENTS)
        outliers = moments_by_group.get(False, EMPTY_MOMENTS)
        loss = (
            inliers.squared_error(coefficients)
            + 2 * outliers.squared_error(coefficients)
            - outliers.row_count * threshold**2
        )
        return (
            loss + penalty * float(coefficients @ _PENALTY_MATRIX @ coefficients),
            inliers,
            outliers,
        )

    best_coefficients = np.array(initial_model.coefficients)
    damping = 1e-3
    objective, inliers, outliers = evaluate_objective(best_coefficients)
    for _ in range(max_iter):
        total_moments = inliers + outliers
        neg_gradient = (
            total_moments.with_label
            - (total_moments.gram + penalty * _PENALTY_MATRIX) @ best_coefficients
        )
        step = np.linalg.solve(
            inliers.gram + damping * outliers.gram + penalty * _PENALTY_MATRIX,
            neg_gradient,
        )
        if neg_gradient @ step <= 1e-13 * objective + 1e-24:
            return (
                LinearModel(
                    tuple((best_coefficients + step).tolist()),
                    initial_model.training_rows,
                ),
                objective,
            )
        trial = evaluate_objective(best_coefficients + step)
        if trial[0] < objective or damping == 1.0:
            best_coefficients = best_coefficients + step
            damping = max(damping / 10, 1e-9)
            objective, inliers, outliers = trial
        else:
            damping = min(1.0, damping * 30)
    raise ConvergenceError(f"The Huber objective still fell after {max_iter} steps.")
