"""Ridge regression on two crossed factors, each with too many levels to fit on one machine.

Given the left effects, each right effect has a closed form, so the right side is eliminated. The reduced system
is solved by preconditioned conjugate gradients, using the single-reduction variant (Chronopoulos and Gear, 1989).
Vectors are DataFrames, and a matrix-vector product is two lookup joins with aggregations. The cells are prepared
once for each join, so an iteration shuffles only vectors. Alternating least squares would stall when a
high-weight left level and a high-weight right level mostly co-occur.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketlens.operators.lookup import fits_broadcast, prepare_join
from bucketlens.sources.scratch import drop_materialized, materialize

MAX_ITERATIONS = 500


def fit_crossed_effects(
    cells: DataFrame, penalty: float, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Fit the effects that minimise the squared errors plus ``penalty`` times the squared effects.

    ``cells`` has one row per observed pair of ``left`` and ``right`` levels, with the ``weight`` of its observations
    (usually their count) and the ``total`` of their centred outcomes. Returns ``left, weight, effect`` and
    ``right, weight, effect``. Every effect is guaranteed to be within ``tolerance`` of the exact solution.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("the penalty and the tolerance must be positive")
    with ExitStack() as exit_stack:
        system = _ReducedSystem(materialize(cells), penalty, exit_stack)
        left_effects = _conjugate_gradients(system, tolerance)
        return left_effects, materialize(system.right_effects(left_effects))


class _ReducedSystem:
    """The normal equations for the left effects, with the right effects eliminated (Schur complement)."""

    def __init__(self, cells: DataFrame, penalty: float, exit_stack: ExitStack) -> None:
        self._penalty = penalty
        self._right_sums = materialize(
            cells.groupBy("right").agg(
                (F.sum("weight") + penalty).alias("right_weight"),
                F.sum("total").alias("right_total"),
            )
        )
        left_sums = cells.groupBy("left").agg(F.sum("total").alias("left_total"))
        self._by_left = prepare_join(
            cells, ["left"], broadcast=fits_broadcast(left_sums), reused=exit_stack
        )
        self._by_right = prepare_join(
            cells,
            ["right"],
            broadcast=fits_broadcast(self._right_sums),
            reused=exit_stack,
        )

    def equations(self) -> DataFrame:
        """Return the matrix's ``diagonal`` and ``row_sum``, and the ``residual`` at zero, for each left level."""
        weight_fraction = F.col("weight") / F.col("right_weight")
        return (
            self._by_right(self._right_sums)
            .groupBy("left")
            .agg(
                F.sum("weight").alias("weight"),
                (F.sum(F.col("weight") * (1 - weight_fraction)) + self._penalty).alias(
                    "diagonal"
                ),
                ((F.sum(weight_fraction) + 1) * self._penalty).alias("row_sum"),
                F.sum(F.col("total") - weight_fraction * F.col("right_total")).alias(
                    "residual"
                ),
            )
        )

    def with_product(
        self, state: DataFrame, vector_col: str, product_col: str
    ) -> DataFrame:
        """Add ``product_col``, the product of the matrix and the vector in ``vector_col``."""
        means = (
            self._by_left(state.select("left", vector_col))
            .groupBy("right")
            .agg(
                (
                    F.sum(F.col("weight") * F.col(vector_col))
                    / (F.sum("weight") + self._penalty)
                ).alias("mean")
            )
        )
        cross_terms = (
            self._by_right(means)
            .groupBy("left")
            .agg(F.sum(F.col("weight") * F.col("mean")).alias("echo"))
        )
        diagonal_term = (F.col("weight") + self._penalty) * F.col(vector_col)
        return (
            state.join(cross_terms, "left")
            .withColumn(product_col, diagonal_term - F.col("echo"))
            .drop("echo")
        )

    def right_effects(self, left_effects: DataFrame) -> DataFrame:
        residual_sum = F.sum(F.col("total") - F.col("weight") * F.col("effect"))
        return (
            self._by_left(left_effects.select("left", "effect"))
            .groupBy("right")
            .agg(
                F.sum("weight").alias("weight"),
                (residual_sum / (F.sum("weight") + self._penalty)).alias("effect"),
            )
        )


def _conjugate_gradients(system: _ReducedSystem, tolerance: float) -> DataFrame:
    residual = F.col("residual")
    scaled = F.col("scaled")
    direction = F.col("direction")
    zeros = dict.fromkeys(("effect", "direction", "direction_image"), F.lit(0.0))
    checkpoint = materialize(system.equations())
    state = checkpoint.withColumns(zeros)
    prev_norm, step_size = float("inf"), 1.0
    for _ in range(MAX_ITERATIONS):
        if _error_bound(state) <= tolerance:
            return state.select("left", "weight", "effect")
        state = state.withColumn("scaled", residual / F.col("diagonal"))
        state = materialize(system.with_product(state, "scaled", "scaled_image"))
        drop_materialized(checkpoint)
        checkpoint = state
        norm, curvature = state.agg(
            F.sum(scaled * residual), F.sum(scaled * F.col("scaled_image"))
        ).first()
        beta = norm / prev_norm
        prev_norm = norm
        step_size = norm / (curvature - beta * norm / step_size)
        state = state.withColumns(
            {
                "direction": scaled + beta * direction,
                "direction_image": F.col("scaled_image")
                + beta * F.col("direction_image"),
            }
        ).withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * F.col("direction_image"),
            }
        )
    raise RuntimeError(f"the effects did not settle within {MAX_ITERATIONS} steps")


def _error_bound(state: DataFrame) -> float:
    """Return an upper bound on any effect's error. The bound holds because the matrix has a non-negative inverse."""
    return state.agg(F.max(F.abs("residual") / F.col("row_sum"))).first()[0] or 0.0
