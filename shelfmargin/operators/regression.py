"""Least absolute deviations (LAD) linear regression, which is robust to outliers.

Spark ML has no LAD estimator. This module runs Newton's method on ``sqrt(r^2 + s^2)``, a smooth
approximation of ``|r|`` whose smoothing parameter ``s`` (``softness``) shrinks as the fit
improves. Each iteration is one aggregation that evaluates several candidate steps and returns a
few small matrices. It also yields a lower bound on the optimal loss from the dual problem, so the
fit stops only when it is provably within tolerance.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmargin.functions.aggregates import alias_columns
from shelfmargin.scratch import materialize_with_metrics

# Ranges from a reweighted least squares step (1), which always descends, to a full Newton step (0).
_DAMPING_FACTORS = (1, 0.25, 0.06, 0.015, 0.002, 0)
_MAX_ITERATIONS = 200


def linear_prediction(coefficients: Sequence[float], features: Sequence[str]) -> Column:
    """Return the intercept plus the sum of each feature times its coefficient."""
    prediction = F.lit(coefficients[0])
    for name, slope in zip(features, coefficients[1:], strict=True):
        prediction += F.col(name).cast("double") * slope
    return prediction


def fit_least_absolute_deviations(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    rel_tol: float = 0.005,
    abs_tol: float = 0.001,
) -> list[float]:
    """Return the fitted intercept and one coefficient per feature, or zeros if no row is complete.

    The sum of absolute errors is at most ``1 + rel_tol`` times the optimum, plus ``abs_tol``.
    """
    feature_vector = _FeatureVector(width=len(features) + 1)
    numeric_cols = [F.col(name).cast("double") for name in [*features, target]]
    training_df, metrics = materialize_with_metrics(
        df.select(F.lit(1.0), *numeric_cols).toDF(*feature_vector.names, "y").dropna(),
        count=F.count("*"),
        size=F.avg(F.abs("y")),
        gram=feature_vector.outer_sum("1"),
        moment=feature_vector.sum("y"),
    )
    if not metrics["size"]:
        return [0.0] * feature_vector.width

    ols_coefficients = _solve_normal_equations(
        feature_vector.matrix(metrics["gram"]), np.array(metrics["moment"])
    )
    candidates, smoothing, lower_bound, best = (
        [ols_coefficients],
        metrics["size"] / 10,
        0.0,
        None,
    )
    # A loss below the rounding error of the predictions is indistinguishable from 0.
    abs_tol = max(abs_tol, 1e-13 * metrics["size"] * metrics["count"])
    for _ in range(_MAX_ITERATIONS):
        best = _evaluate_candidates(
            training_df, feature_vector, candidates, smoothing, earlier=best
        )
        lower_bound = max(lower_bound, best.lower_bound)
        # An outlier can dominate the loss, so smoothing must also be small next to typical errors.
        is_smoothing_small = smoothing <= max(best.typical_error / 4, abs_tol)
        if is_smoothing_small and best.loss <= (1 + rel_tol) * lower_bound + abs_tol:
            return best.coefficients.tolist()
        candidates = [
            best.coefficients + best.step(damping) for damping in _DAMPING_FACTORS
        ]
        smoothing = max(smoothing / 4, 2 * rel_tol * best.typical_error)
    raise ArithmeticError(
        f"The fit of {target} did not converge in {_MAX_ITERATIONS} passes"
    )


@dataclass(frozen=True)
class _FeatureVector:
    """Builds vector arithmetic expressions over the feature columns ``x0``, ``x1`` and so on."""

    width: int

    @property
    def names(self) -> list[str]:
        return [f"x{index}" for index in range(self.width)]

    def dot(self, vector: str) -> str:
        products = (f"x{index} * {vector}[{index}]" for index in range(self.width))
        return f"({' + '.join(products)})"

    def sum(self, weight: str) -> Column:
        return F.array([F.expr(f"sum({weight} * {name})") for name in self.names])

    def outer_sum(self, weight: str) -> Column:
        """Return the upper triangle of the weighted Gram matrix, which :meth:`matrix` expands."""
        index_pairs = zip(*np.triu_indices(self.width))
        return F.array([F.expr(f"sum({weight} * x{i} * x{j})") for i, j in index_pairs])

    def matrix(self, upper_triangle: Sequence[float]) -> np.ndarray:
        upper = np.zeros((self.width, self.width))
        upper[np.triu_indices(self.width)] = upper_triangle
        return upper + np.triu(upper, 1).T


@dataclass(frozen=True)
class _LossEvaluation:
    """The loss and its derivatives for one set of coefficients."""

    coefficients: np.ndarray
    softness: float
    loss: float
    lower_bound: float
    typical_error: float
    descent: np.ndarray
    curvature: np.ndarray
    safe_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        return _solve_normal_equations(
            (1 - damping) * self.curvature + damping * self.safe_curvature, self.descent
        )


def _evaluate_candidates(
    training_df: DataFrame,
    feature_vector: _FeatureVector,
    candidates: list[np.ndarray],
    smoothing: float,
    earlier: _LossEvaluation | None,
) -> _LossEvaluation:
    """Return the best candidate's evaluation, with a dual lower bound derived from ``earlier``.

    Let ``u`` be the smoothed residual signs of the previous evaluation, moved along its Newton
    step. ``u`` is orthogonal to every feature, so ``sum(r * u) / max|u|`` is the same for the
    residuals ``r`` of any coefficients, and it never exceeds their loss.
    """
    shared_fields = {
        "softness": F.lit(smoothing),
        "old_softness": F.lit(earlier.softness if earlier else smoothing),
        "origin": F.lit((earlier.coefficients if earlier else candidates[0]).tolist()),
        "newton": F.lit(
            earlier.step(0).tolist() if earlier else [0.0] * feature_vector.width
        ),
    }
    candidate_structs = [
        F.struct(
            alias_columns(
                {
                    "choice": F.lit(index),
                    "tried": F.lit(candidate.tolist()),
                    **shared_fields,
                }
            )
        )
        for index, candidate in enumerate(candidates)
    ]
    residuals_df = training_df.select(
        "*", F.inline(F.array(candidate_structs))
    ).selectExpr(
        "*",
        f"y - {feature_vector.dot('tried')} AS r",
        f"y - {feature_vector.dot('origin')} AS old_r",
        "sqrt(r * r + softness * softness) AS smooth",
        "sqrt(old_r * old_r + old_softness * old_softness) AS old_smooth",
        f"(old_r - pow(old_softness / old_smooth, 2) * {feature_vector.dot('newton')}) / old_smooth AS u",
    )
    evaluations_df = residuals_df.groupBy("choice").agg(
        F.expr("sum(smooth) AS smooth_loss"),
        F.expr("sum(abs(r)) AS loss"),
        F.expr("coalesce(try_divide(sum(old_r * u), max(abs(u))), 0) AS lower_bound"),
        F.expr("exp(avg(ln(smooth))) AS typical_error"),
        feature_vector.sum("r / smooth").alias("descent"),
        feature_vector.outer_sum(
            "softness * softness / (smooth * smooth * smooth)"
        ).alias("curvature"),
        feature_vector.outer_sum("1 / smooth").alias("safe_curvature"),
    )
    best = min(evaluations_df.collect(), key=lambda row: (row.smooth_loss, row.choice))
    return _LossEvaluation(
        coefficients=candidates[best.choice],
        softness=smoothing,
        loss=best.loss,
        lower_bound=best.lower_bound if earlier else 0.0,
        typical_error=best.typical_error,
        descent=np.array(best.descent),
        curvature=feature_vector.matrix(best.curvature),
        safe_curvature=feature_vector.matrix(best.safe_curvature),
    )


def _solve_normal_equations(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Solve normal equations whose features may be collinear or differ widely in scale."""
    scale = np.sqrt(np.diag(matrix))
    scale[scale == 0] = 1
    return (
        np.linalg.lstsq(matrix / np.outer(scale, scale), vector / scale, rcond=1e-13)[0]
        / scale
    )
