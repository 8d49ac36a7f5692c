"""Ridge regression on two categorical factors of arbitrary cardinality.

Spark ML's linear models store all coefficients in one vector. This module keeps the effects in a DataFrame
and solves the normal equations with joins, so the number of levels can scale with the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwork.errors import MoundworkError
from moundwork.operators.joins import ReusableLookupJoin
from moundwork.sources.scratch import materialise, materialise_and_release

MAX_ITERATIONS = 500


def estimate_subject_effects(
    matchups_df: DataFrame, penalty: float, tolerance: float = 1e-9
) -> DataFrame:
    """Return opponent-adjusted (subject, effect) rows, each within `tolerance` of the exact solution.

    `matchups_df` has one row per `subject` and `opponent`, with the number of observations (`weight`) and
    the sum of their centred values (`excess`). Effects s and o minimise the sum over observations of
    (value - s - o)^2 plus `penalty` times the sum of all squared effects.

    The opponent effects are eliminated, and the reduced system is solved with the conjugate gradient variant
    of Chronopoulos and Gear (1989), which needs one reduction per iteration.
    """
    n_subjects, n_opponents = matchups_df.agg(
        F.count_distinct("subject"), F.count_distinct("opponent")
    ).first()
    with (
        ReusableLookupJoin(matchups_df, "subject", n_subjects) as by_subject,
        ReusableLookupJoin(matchups_df, "opponent", n_opponents) as by_opponent,
    ):
        return _solve(
            _NormalEquations(matchups_df, penalty, by_subject, by_opponent), tolerance
        )


def _solve(system: _NormalEquations, tolerance: float) -> DataFrame:
    zero, checkpoint = F.lit(0.0), system.subjects()
    state = checkpoint.withColumns({"effect": zero, "step": zero, "step_image": zero})
    z = F.col("residual") / F.col("diagonal")
    prev_rho = prev_alpha = None
    for _ in range(MAX_ITERATIONS):
        state = checkpoint = materialise_and_release(
            checkpoint, system.with_image(state.withColumn("guess", z))
        )
        max_residual, rho, curvature = state.agg(
            F.max(F.abs("residual")),
            F.sum(F.col("residual") * z),
            F.sum(F.col("image") * z),
        ).first()
        # The system is diagonally dominant by at least the penalty, which bounds the error.
        if max_residual is None or max_residual / system.penalty <= tolerance:
            return state.select("subject", "effect")
        beta = rho / prev_rho if prev_rho else 0.0
        alpha = (
            rho / (curvature - beta * rho / prev_alpha)
            if prev_alpha
            else rho / curvature
        )
        direction = F.col("guess") + beta * F.col("step")
        direction_matvec = F.col("image") + beta * F.col("step_image")
        state = state.select(
            "subject",
            "diagonal",
            (F.col("residual") - alpha * direction_matvec).alias("residual"),
            (F.col("effect") + alpha * direction).alias("effect"),
            direction.alias("step"),
            direction_matvec.alias("step_image"),
        )
        prev_rho, prev_alpha = rho, alpha
    raise MoundworkError(
        f"The effects did not reach a tolerance of {tolerance} in {MAX_ITERATIONS} passes."
    )


@dataclass(frozen=True)
class _NormalEquations:
    """The normal equations for the subject effects after eliminating the opponent effects."""

    meetings: DataFrame
    penalty: float
    by_subject: ReusableLookupJoin
    by_opponent: ReusableLookupJoin

    def _with_opponent_share(self, amounts_df: DataFrame) -> DataFrame:
        """Return the matchups with `share`, the regularised mean of `amount` per opponent."""
        regularised_mean = F.sum("amount") / (F.sum("weight") + self.penalty)
        return self.by_opponent.join(
            amounts_df.groupBy("opponent").agg(regularised_mean.alias("share"))
        )

    def subjects(self) -> DataFrame:
        """Return the initial (subject, diagonal, residual) rows, with all effects at zero."""
        matchups_df = self._with_opponent_share(
            self.meetings.withColumn("amount", F.col("excess"))
        )
        return materialise(
            matchups_df.groupBy("subject").agg(
                (F.sum("weight") + self.penalty).alias("diagonal"),
                F.sum(F.col("excess") - F.col("weight") * F.col("share")).alias(
                    "residual"
                ),
            )
        )

    def with_image(self, state: DataFrame) -> DataFrame:
        """Add `image`, the product of the system matrix and the vector in `guess`."""
        joined_df = self.by_subject.join(state.select("subject", "guess"))
        amounts_df = joined_df.withColumn("amount", F.col("weight") * F.col("guess"))
        correction = F.sum(F.col("weight") * F.col("share")).alias("echo")
        corrections_df = (
            self._with_opponent_share(amounts_df).groupBy("subject").agg(correction)
        )
        matvec = F.col("diagonal") * F.col("guess") - F.col("echo")
        return (
            state.join(corrections_df, "subject")
            .withColumn("image", matvec)
            .drop("echo")
        )
