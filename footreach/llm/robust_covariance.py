"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

A group's estimate is the mean and covariance of the most tightly clustered half of its vectors.
It is found with concentration steps, or C-steps (Rousseeuw and Van Driessen, 1999): select the
half nearest to the current estimate, then refit. Each C-step is a single aggregation that sums
moments per group and narrow distance bin (``band``). The nearest half is then assembled from a
few hundred bins, so no group has to be sorted, sampled or collected into a single task.

Each variance is regularized by adding a floor (as in Boudt et al., 2020). Otherwise, a feature
that is constant in half of a group would make the determinant zero and all other distances
infinite.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footreach.functions.sql import double
from footreach.operators.frames import aggregate, top_rows, union_all
from footreach.sources.scratch import stage, stage_and_count

# Vectors and weights are multiples of 1 / QUANTIZATION_SCALE, so sums do not depend on row order.
QUANTIZATION_SCALE = 1024

_BANDS_PER_DOUBLING = 32
_REWEIGHTING_QUANTILE = 0.975
_MAD_TO_STDDEV = 1.4826
_STEP_SCHEMA = (
    "cohort long, start int, centre array<double>, whitening array<double>, log_det double,"
    " gain double, final_centre array<double>, final_whitening array<double>"
)


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    powers = (shape + k for k in range(int(value) + 100))
    return sum(
        math.exp(power * math.log(half_value) - half_value - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def squared_mahalanobis_distance(dimensions: int) -> str:
    """Build SQL for the squared Mahalanobis distance of ``vector``.

    The expression reads the estimate from the ``centre`` and ``whitening`` columns.
    """

    def whitened_component_sql(row: int) -> str:
        terms = (
            f"whitening[{row * dimensions + k}] * (vector[{k}] - centre[{k}])"
            for k in range(row + 1)
        )
        return " + ".join(terms)

    return " + ".join(
        f"pow({whitened_component_sql(row)}, 2)" for row in range(dimensions)
    )


def fit_mcd(
    samples_df: DataFrame,
    stddev_floors: Sequence[float],
    weight_sql: str = "1",
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit an MCD estimate per cohort and return (``cohort``, ``centre``, ``whitening``).

    The input needs a BIGINT ``cohort`` column and a ``vector`` column. ``whitening`` is the inverse
    Cholesky factor of the covariance in row-major order, and ``stddev_floors`` are the minimum
    standard deviations. Each cohort is initialized twice, from its medians and from its means, and
    iterates until its log determinant decreases by less than ``tolerance``. Convergence is
    guaranteed because the floors bound the determinant from below. The run with the lower
    determinant is selected and refitted on all of its inliers.

    ``weight_sql`` is a SQL expression for the sample weight. It must be positive, and is rounded
    up to a multiple of ``1 / QUANTIZATION_SCALE``.
    """
    dimensions = len(stddev_floors)
    samples_df = samples_df.selectExpr(
        "cohort",
        "vector",
        f"ceil({QUANTIZATION_SCALE}D * ({weight_sql})) / {QUANTIZATION_SCALE} weight",
    )
    # Prepend a 1 so that the pairwise products also yield the count and the first-order sums.
    factors = ["1D", *(f"vector[{k}]" for k in range(dimensions))]
    moment_exprs = (
        f"sum(weight * {a} * {b})" for a, b in combinations_with_replacement(factors, 2)
    )
    agg_exprs = (
        f"array({', '.join(moment_exprs)}) AS moments",
        "min(log_det) AS log_det",
    )
    band_sql = f"floor({_BANDS_PER_DOUBLING} * log2(1 + {squared_mahalanobis_distance(dimensions)})) AS band"
    c_step = _ConcentrationStep(stddev_floors)

    def apply_c_step(bands: pa.Table) -> pa.Table:
        return c_step(bands)

    active_df = stage(_starts(samples_df, stddev_floors), "estimates")
    converged_dfs = []
    while True:
        binned_df = samples_df.join(active_df, "cohort").selectExpr("*", band_sql)
        bands_df = aggregate(binned_df, ["cohort", "start", "band"], *agg_exprs)
        estimates_df = bands_df.groupBy("cohort", "start").applyInArrow(
            apply_c_step, _STEP_SCHEMA
        )
        is_active = f"gain >= {double(tolerance)}"
        estimates_df, active_count = stage_and_count(
            estimates_df, "estimates", is_active
        )
        active_df = estimates_df.where(is_active)
        converged_dfs.append(estimates_df.where(f"NOT {is_active}"))
        if not active_count:
            break
    best_df = top_rows(union_all(converged_dfs), ["cohort"], "log_det, start", 1)
    return best_df.selectExpr(
        "cohort", "final_centre AS centre", "final_whitening AS whitening"
    )


def combine_estimates(estimates_col: Column) -> Column:
    """Return the ``centre`` and ``whitening`` of a mixture of estimates weighted by ``share``.

    The mixture has higher variance along directions in which the component centres differ.
    """

    def compute_mixture(estimates: list[dict]) -> dict:
        weights, centres, whitenings = (
            np.array([estimate[name] for estimate in estimates])
            for name in ("share", "centre", "whitening")
        )
        centre = weights @ centres
        cholesky_factors = np.linalg.inv(
            whitenings.reshape(len(weights), len(centre), -1)
        )
        augmented_factors = np.concatenate(
            [cholesky_factors, (centres - centre)[..., None]], axis=2
        )
        covariance = np.einsum(
            "p,pik,pjk->ij", weights, augmented_factors, augmented_factors
        )
        whitening = np.linalg.inv(np.linalg.cholesky(covariance))
        return {"centre": centre, "whitening": whitening.ravel()}

    @F.arrow_udf("centre array<double>, whitening array<double>")
    def mixture_udf(rows: pa.Array) -> pa.Array:
        return pa.array([compute_mixture(row) for row in rows.to_pylist()])

    return mixture_udf(estimates_col)


def _starts(samples_df: DataFrame, stddev_floors: Sequence[float]) -> DataFrame:
    """Compute a robust and a classical initial estimate per cohort, with diagonal covariances.

    Exact quartiles are cheap because the values are quantized.
    """
    feature_indices = range(len(stddev_floors))

    def initial_estimate_sql(
        start_id: int, centre_template: str, stddev_template: str
    ) -> str:
        def whitening_entry_sql(row: int, column: int) -> str:
            stddev_sql = (
                f"hypot({stddev_template.format(row)}, {double(stddev_floors[row])})"
            )
            return f"1 / {stddev_sql}" if row == column else "0D"

        centre_sql = ", ".join(centre_template.format(k) for k in feature_indices)
        whitening_sql = ", ".join(
            whitening_entry_sql(row, column)
            for row in feature_indices
            for column in feature_indices
        )
        return f"struct({start_id} AS start, array({centre_sql}) centre, array({whitening_sql}) whitening)"

    percentile_args = (
        f"array(0.25D, 0.5D, 0.75D), bigint({QUANTIZATION_SCALE} * weight)"
    )
    stats_df = aggregate(
        samples_df,
        ["cohort"],
        *(
            f"percentile(vector[{k}], {percentile_args}) AS q{k}"
            for k in feature_indices
        ),
        *(
            f"sum(weight * vector[{k}]) / sum(weight) AS mean{k}"
            for k in feature_indices
        ),
        *(
            f"sum(weight * vector[{k}] * vector[{k}]) / sum(weight) AS square{k}"
            for k in feature_indices
        ),
    )
    robust_sql = initial_estimate_sql(
        0, "q{0}[1]", f"(q{{0}}[2] - q{{0}}[0]) * {double(_MAD_TO_STDDEV / 2)}"
    )
    classical_sql = initial_estimate_sql(
        1, "mean{0}", "sqrt(abs(square{0} - mean{0} * mean{0}))"
    )
    estimates_sql = f"inline(array({robust_sql}, {classical_sql}))"
    return stats_df.selectExpr("cohort", estimates_sql, "double('inf') AS log_det")


class _ConcentrationStep:
    """Compute a cohort's next estimate from the moments of its distance bins."""

    def __init__(self, stddev_floors: Sequence[float]):
        self._floor = np.diag(np.square(stddev_floors))
        self._dimensions = dimensions = len(stddev_floors)
        cutoff = chi_square_quantile(_REWEIGHTING_QUANTILE, dimensions)
        self._last_ordinary_band = _BANDS_PER_DOUBLING * math.log2(1 + cutoff)
        # Consistency factors: trimming a normal sample underestimates its covariance by this much.
        self._half_factor, self._ordinary_factor = (
            fraction
            / chi_square_cdf(chi_square_quantile(fraction, dimensions), dimensions + 2)
            for fraction in (0.5, _REWEIGHTING_QUANTILE)
        )

    def __call__(self, bands: pa.Table) -> pa.Table:
        bands = bands.sort_by("band")
        moments = np.stack(bands["moments"].to_numpy())
        counts = moments[:, 0]
        support_size = (counts.sum() + self._dimensions + 1) // 2
        # The bin on the support boundary gets a fractional weight, which also resolves ties.
        support_weights = np.clip((support_size - counts.cumsum()) / counts + 1, 0, 1)
        inlier_weights = np.maximum(
            support_weights, bands["band"].to_numpy() <= self._last_ordinary_band
        )
        centre, whitening = self._estimate(support_weights @ moments, self._half_factor)
        final_centre, final_whitening = self._estimate(
            inlier_weights @ moments, self._ordinary_factor
        )
        log_det = -2 * np.log(whitening.diagonal()).sum()
        return pa.table(
            {
                "cohort": bands["cohort"][:1],
                "start": bands["start"][:1],
                "centre": [centre],
                "whitening": [whitening.ravel()],
                "log_det": [log_det],
                "gain": [bands["log_det"][0].as_py() - log_det],
                "final_centre": [final_centre],
                "final_whitening": [final_whitening.ravel()],
            }
        )

    def _estimate(
        self, moments: np.ndarray, consistency_factor: float
    ) -> tuple[np.ndarray, np.ndarray]:
        upper = np.zeros((self._dimensions + 1, self._dimensions + 1))
        upper[np.triu_indices_from(upper)] = moments / moments[0]
        centre = upper[0, 1:]
        second_moments = (upper + np.triu(upper, 1).T)[1:, 1:]
        covariance = (
            consistency_factor * (second_moments - np.outer(centre, centre))
            + self._floor
        )
        return centre, np.linalg.inv(np.linalg.cholesky(covariance))
