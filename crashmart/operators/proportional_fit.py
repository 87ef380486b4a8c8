"""Iterative proportional fitting (Deming and Stephan, 1940) of a contingency table to its two-way marginals.

Standard IPF needs thousands of iterations on a sparse table. With Anderson acceleration (Anderson, 1965), each
iteration starts from the combination of recent iterates that minimizes the estimated residual. Mixing in log space
preserves the form of the model, so it converges to the same solution, usually in a few iterations.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, greatest, least, lit, ln

from crashmart.operators.joins import join_broadcast_or_salted
from crashmart.operators.sizing import SizedFrame, materialize

_ACCELERATION_HISTORY_SIZE = 5


@dataclass(frozen=True)
class FitResult:
    """The observed ``cells`` with their ``expected`` counts.

    ``gap`` is the maximum relative error between fitted and observed marginals in the last iteration.
    """

    cells: DataFrame
    iterations: int
    gap: float


def fit_two_way_totals(
    df: DataFrame,
    keys: Sequence[str],
    tolerance: float = 5e-4,
    max_iterations: int = 500,
) -> FitResult:
    """Build a contingency table over three keys and fit expected counts from its two-way marginals alone.

    Each iteration is one Spark job that returns only a few aggregates to the driver. Raises ``RuntimeError``
    if the gap is not within ``tolerance`` after ``max_iterations``.
    """
    counts = materialize(df.groupBy(*keys).agg(count("*").alias("observed")))
    if counts.rows == 0:
        return FitResult(counts.frame.withColumn("expected", lit(0.0)), 0, 0.0)
    cells_df = _possible_cells(counts, keys)
    mixing_weights = {}
    log_likelihood = -math.inf
    for iteration in range(1, max_iterations + 1):
        result = _run_iteration(cells_df, keys, mixing_weights, iteration)
        if (
            len(mixing_weights) > 1
            and not result.observed["likelihood"] >= log_likelihood
        ):
            # The accelerated step overshot. A standard step from the last accepted iterate never lowers the likelihood.
            mixing_weights = {max(mixing_weights): 1.0}
            continue
        if result.observed["gap"] <= tolerance:
            fitted_df = result.frame.filter("observed > 0").select(
                *keys, "observed", "expected"
            )
            return FitResult(fitted_df, iteration, result.observed["gap"])
        cells_df = result.frame
        log_likelihood = result.observed["likelihood"]
        mixing_weights = _solve_mixing_weights(
            _recent_iterations(mixing_weights, iteration), result.observed
        )
    raise RuntimeError(
        f"The fit is not within {tolerance} of the totals after {max_iterations} iterations"
    )


def _possible_cells(counts: SizedFrame, keys: Sequence[str]) -> DataFrame:
    """Return the cells whose three two-way marginals are all non-zero. All other cells stay zero in the fit."""
    first_pairs, second_pairs, third_pairs = (
        counts.reshaped(counts.frame.select(*pair).distinct())
        for pair in combinations(keys, 2)
    )
    cells_df = join_broadcast_or_salted(
        first_pairs.frame, second_pairs, keys[:1], "inner", null_safe=True
    )
    cells_df = join_broadcast_or_salted(
        cells_df, third_pairs, keys[1:], "left_semi", null_safe=True
    )
    return join_broadcast_or_salted(
        cells_df, counts, keys, "left", null_safe=True
    ).fillna({"observed": 0})


def _recent_iterations(
    mixing_weights: Mapping[int, float], iteration: int
) -> list[int]:
    return [*mixing_weights, iteration][-_ACCELERATION_HISTORY_SIZE:]


def _run_iteration(
    cells_df: DataFrame,
    keys: Sequence[str],
    mixing_weights: Mapping[int, float],
    iteration: int,
) -> SizedFrame:
    """Mix previous iterates and rescale to each marginal. Iterate ``i`` is stored in ``_log_i``, its residual in ``_move_i``."""
    mixed_log = sum(
        (weight * col(f"_log_{i}") for i, weight in mixing_weights.items()), lit(0.0)
    )
    clamped_log = greatest(least(mixed_log, lit(100.0)), lit(-100.0))
    cells_df = cells_df.withColumns(
        {"_start": clamped_log, "expected": exp(clamped_log), "_gap": lit(0.0)}
    )
    for pair in combinations(keys, 2):
        marginal_ratio = F.sum("expected").over(Window.partitionBy(*pair)) / F.sum(
            "observed"
        ).over(Window.partitionBy(*pair))
        rescaled_cols = {
            "expected": expr("expected / _excess"),
            "_gap": expr("greatest(_gap, abs(_excess - 1))"),
        }
        cells_df = cells_df.withColumn("_excess", marginal_ratio).withColumns(
            rescaled_cols
        )

    recent_iterations = _recent_iterations(mixing_weights, iteration)
    current_cols = {
        f"_log_{iteration}": ln("expected"),
        f"_move_{iteration}": ln("expected") - col("_start"),
    }
    history_cols = [
        f"_{prefix}_{i}" for i in recent_iterations for prefix in ("log", "move")
    ]
    inner_products = {
        f"moves_{i}_{j}": expr(f"sum(expected * _move_{i} * _move_{j})")
        for i, j in combinations_with_replacement(recent_iterations, 2)
    }
    result_df = cells_df.withColumns(current_cols).select(
        *keys, "observed", "expected", "_gap", *history_cols
    )
    return materialize(
        result_df,
        gap=F.max("_gap"),
        likelihood=expr("sum(observed * ln(expected))"),
        **inner_products,
    )


def _solve_mixing_weights(
    iterations: Sequence[int], metrics: Mapping[str, float]
) -> dict[int, float]:
    """Solve for the weights, summing to 1, that minimize the combined residual of the given iterations."""
    gram_matrix = np.array(
        [
            [metrics[f"moves_{min(i, j)}_{max(i, j)}"] for j in iterations]
            for i in iterations
        ]
    )
    weights = np.linalg.solve(
        gram_matrix + np.diag(1e-10 * gram_matrix.diagonal() + 1e-300),
        np.ones(len(iterations)),
    )
    return dict(zip(iterations, (weights / weights.sum()).tolist()))
