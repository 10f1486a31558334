"""Conjugate gradient solver for linear systems with one unknown per movie.

Plain fixed-point iteration needs several times as many passes over the ratings. This uses the
Chronopoulos and Gear (1989) variant, with one pass and one global aggregation per iteration.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cinetally.storage.scratch import IterationCheckpoint

# Absolute tolerance, needed because relative error is undefined at zero.
_EPSILON = 1e-12


def solve(
    system: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
    base: float = 0.0,
) -> DataFrame:
    """Solve ``diagonal * x - matvec(x) = target`` and return the system with ``base + x`` as a ``solution`` column.

    ``matvec`` multiplies a vector of (``movie_id``, ``value``) rows by a symmetric non-negative matrix
    and returns (``movie_id``, ``coupled``) rows. ``margin`` is ``diagonal`` minus the matrix's row sum
    and must be positive. The error in ``x`` is then bounded by the largest ratio of absolute residual
    to margin, so iteration stops once every solution is guaranteed to meet the relative tolerance.
    """
    state = IterationCheckpoint()
    input_cols = system.columns
    current = system.selectExpr(
        "*", "0D AS x", "double(target) AS residual", "0D AS direction", "0D AS effect"
    )
    prev_residual_norm_sq = prev_alpha = None
    while True:
        preconditioned_residuals = current.selectExpr(
            "movie_id", "residual / diagonal AS value"
        )
        current, (residual_norm_sq, curvature, error_bound, min_abs_solution) = (
            state.advance_measured(
                current.join(matvec(preconditioned_residuals), "movie_id"),
                "sum(residual * residual / diagonal)",
                "sum((residual - coupled) * residual / diagonal)",
                "max(abs(residual) / margin)",
                f"min(abs({base}D + x))",
            )
        )
        if not residual_norm_sq or error_bound <= max(
            tolerance * (min_abs_solution - error_bound), _EPSILON
        ):
            return current.selectExpr(*input_cols, f"{base}D + x AS solution")
        beta = (
            residual_norm_sq / prev_residual_norm_sq if prev_residual_norm_sq else 0.0
        )
        alpha = residual_norm_sq / (
            curvature - beta * residual_norm_sq / prev_alpha
            if prev_alpha
            else curvature
        )
        prev_residual_norm_sq = residual_norm_sq
        prev_alpha = alpha
        direction = f"(residual / diagonal + {beta}D * direction)"
        matrix_times_direction = f"(residual - coupled + {beta}D * effect)"
        current = current.selectExpr(
            *input_cols,
            f"x + {alpha}D * {direction} AS x",
            f"residual - {alpha}D * {matrix_times_direction} AS residual",
            f"{direction} AS direction",
            f"{matrix_times_direction} AS effect",
        )
