"""Estimate a full day's traffic for counters that ran only part of one.

A reading is modelled as its counter's level times a factor for its hour of day, such that fitted
and observed volumes have the same sum for every counter and every hour. Given the factors, each
level follows from that counter's own readings, so there are only 24 unknowns. They minimise a
convex loss and are solved by Newton's method, which converges in a few iterations where iterative
proportional fitting needs hundreds if the counters' hours barely overlap. Each iteration is one
distributed aggregation with a fixed-size result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

from boroscope.traffic.readings import QUARTERS_PER_DAY, quarter_to_hour
from boroscope.workspace import materialize, pickle_module_by_value

HOURS_PER_DAY = 24
_HOURLY_COUNT_COLUMNS = [f"readings_{hour}" for hour in range(HOURS_PER_DAY)]
# Maximum change in the natural log of any factor per step.
_MAX_STEP_SIZE = 2.0
# Maximum consecutive iterations without improvement before the fit is considered stalled.
_PATIENCE = 50

pickle_module_by_value(__name__)


def expand_short_counts(readings: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Return each counter's ``readings`` count, ``total_volume`` and estimated ``daily_volume``.

    Iterates until the relative error of every hourly sum is within ``tolerance``. Raises
    ``ArithmeticError`` if the fit stalls.
    """
    hourly_totals = materialize(
        readings.groupBy("id", quarter_to_hour(col("quarter")).alias("hour")).agg(
            F.count("*").alias("readings"), F.sum("volume").alias("volume")
        )
    )
    counters = materialize(
        hourly_totals.groupBy("id").agg(
            F.sum("readings").alias("readings"),
            F.sum("volume").alias("total_volume"),
            *(
                expr(f"sum(if(hour = {hour}, readings, 0))").alias(name)
                for hour, name in enumerate(_HOURLY_COUNT_COLUMNS)
            ),
        )
    )

    counts = np.zeros(HOURS_PER_DAY)
    volumes = np.zeros(HOURS_PER_DAY)
    for hour, count, volume in (
        hourly_totals.groupBy("hour").sum("readings", "volume").collect()
    ):
        counts[hour], volumes[hour] = count, volume
    factors = volumes / np.maximum(counts, 1)
    if volumes.any():
        nonzero_counters = counters.filter(col("total_volume") > 0).select(
            "total_volume", *_HOURLY_COUNT_COLUMNS
        )
        factors = _fit_factors(nonzero_counters, volumes, factors, tolerance)
        factors /= factors[counts > 0].mean()

    exposure = sum(
        col(name) * float(factor)
        for name, factor in zip(_HOURLY_COUNT_COLUMNS, factors)
    )
    level = coalesce(try_divide("total_volume", exposure), lit(0.0))
    return counters.select(
        "id",
        "readings",
        "total_volume",
        (QUARTERS_PER_DAY * level).alias("daily_volume"),
    )


@dataclass(frozen=True)
class _FitEvaluation:
    """The loss at a set of factors, and its derivatives with respect to the log factors.

    ``excess`` is the gradient (fitted minus observed volume per hour); ``curvature`` is the Hessian.
    """

    factors: np.ndarray
    loss: float
    excess: np.ndarray
    curvature: np.ndarray


def _fit_factors(
    counters: DataFrame,
    volumes: np.ndarray,
    initial_factors: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    weights = np.maximum(volumes, 1)

    def max_relative_error(evaluation: _FitEvaluation) -> float:
        return np.abs(evaluation.excess / weights).max()

    best = _evaluate_factors(
        counters, volumes, initial_factors / initial_factors.mean()
    )
    damping = 1.0
    min_error, stalled_iterations = np.inf, 0
    while not max_relative_error(best) <= tolerance:
        stalled_iterations = (
            0
            if max_relative_error(best) < 0.999 * min_error
            else stalled_iterations + 1
        )
        min_error = min(min_error, max_relative_error(best))
        if stalled_iterations > _PATIENCE:
            raise ArithmeticError(
                f"Hourly sums still differ by a share of {min_error:.1e}"
            )
        # Use least squares because the Hessian is singular: the loss is scale-invariant.
        scale = 1 / np.sqrt(weights)
        scaled_hessian = best.curvature * np.outer(scale, scale)
        step = (
            -scale
            * np.linalg.lstsq(scaled_hessian, scale * best.excess, rcond=1e-14)[0]
        )
        step *= damping * min(1.0, _MAX_STEP_SIZE / np.abs(step).max())

        candidate = _evaluate_factors(counters, volumes, best.factors * np.exp(step))
        if candidate.loss <= best.loss + 1e-12 * weights.sum():
            best, damping = candidate, 1.0
        else:
            damping /= 2
    return best.factors


def _evaluate_factors(
    counters: DataFrame, volumes: np.ndarray, factors: np.ndarray
) -> _FitEvaluation:
    partial_sums = counters.mapInArrow(
        partial(_compute_partial_sums, factors), "term bigint, value double"
    )
    sums = np.array(
        [
            value
            for _, value in sorted(partial_sums.groupBy("term").sum("value").collect())
        ]
    )
    fitted = sums[1 : 1 + HOURS_PER_DAY]
    overlap = sums[1 + HOURS_PER_DAY :].reshape(HOURS_PER_DAY, HOURS_PER_DAY)
    np.fill_diagonal(overlap, 0)
    has_volume = volumes > 0
    return _FitEvaluation(
        factors,
        loss=sums[0] - volumes[has_volume] @ np.log(factors[has_volume]),
        excess=fitted - volumes,
        curvature=np.diag(overlap.sum(axis=1)) - overlap,
    )


def _compute_partial_sums(
    factors: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sums of the loss, hourly fitted volume and overlap matrix."""
    sums = np.zeros(1 + HOURS_PER_DAY + HOURS_PER_DAY * HOURS_PER_DAY)
    for batch in batches:
        totals = batch["total_volume"].to_numpy().astype(float)
        weighted_counts = (
            np.column_stack([batch[name].to_numpy() for name in _HOURLY_COUNT_COLUMNS])
            * factors
        )
        exposure = weighted_counts.sum(axis=1)
        shares = weighted_counts / exposure[:, None]
        fitted = shares * totals[:, None]
        sums += np.concatenate(
            [
                [totals @ np.log(exposure)],
                fitted.sum(axis=0),
                (fitted.T @ shares).ravel(),
            ]
        )
    yield pa.record_batch({"term": np.arange(len(sums)), "value": sums})
