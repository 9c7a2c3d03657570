"""Per-group robust Mahalanobis distances using the minimum covariance determinant (MCD), in pure Spark SQL.

The MCD (Rousseeuw and Van Driessen, 1999) is the mean and covariance of the fixed-size subset of a group with
the smallest covariance determinant. A *concentration step* refits on the points closest to the current fit and
never increases that determinant. Steps run to convergence from two deterministic initializations, the better
fit is selected, and a final reweighting step refits on all of its inliers.

Each step is one aggregation over all points in all groups. Moments are summed per narrow distance bucket, so
selecting the closest points sorts buckets rather than points, and large groups do not cause task skew.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.operators.joins import lookup, union_all
from dimflow.scratch import materialize, scratch_scope

SUPPORT = 0.75
REWEIGHTING_QUANTILE = 0.975
TOLERANCE = 0.01

_BANDS_PER_LOG_UNIT = 32
# Coordinates are quantized to integer ticks so that their sums do not depend on row order.
_TICKS_PER_UNIT = 16
_FIT_KEYS = ["group", "start"]


def fit_groups(
    points: DataFrame, min_spreads: Sequence[float], support: float = SUPPORT
) -> DataFrame:
    """Fit a reweighted MCD to the `vector`s in each `group`. Return the fits and `n_points` for `with_distance`.

    Each coordinate's variance is regularized by adding its squared `min_spreads` value (Boudt et al., 2020),
    which keeps the covariance invertible when a coordinate is constant across most or all points.
    """
    if not 0.5 <= support < 1:
        raise ValueError("The support must be at least a half and below 1.")
    n_dims = len(min_spreads)
    points = points.select("group", *_quantize_coordinates(min_spreads))
    with scratch_scope() as keep:
        active_fits, converged_fits = materialize(_initial_fits(points, n_dims)), []
        while not converged_fits or not active_fits.isEmpty():
            fits = materialize(
                _concentration_step(points, active_fits, n_dims, support)
            )
            improved = F.col("log_det") < F.col("before") - TOLERANCE
            active_fits = fits.filter(improved)
            converged_fits.append(fits.filter(~improved))

        fit = F.struct("start", "centre", "precision", "log_det")
        best_fits = (
            union_all(converged_fits)
            .groupBy("group")
            .agg(F.min_by(fit, F.struct("log_det", "start")).alias("fit"))
        )
        joined = lookup(
            points, materialize(best_fits.select("group", "fit.*")), ["group"], "inner"
        )
        is_inlier = _squared_distance(n_dims) <= chi_square_quantile(
            REWEIGHTING_QUANTILE, n_dims
        )
        moments = joined.groupBy("group", is_inlier.alias("inside")).agg(
            *_moments(n_dims)
        )
        # Fall back to the whole group if it has no inliers.
        is_included = F.col("inside") == F.max("inside").over(
            Window.partitionBy("group")
        )
        return keep(
            _estimate_from_moments(
                moments.withColumn("weight", is_included.cast("int")),
                ["group"],
                n_dims,
                REWEIGHTING_QUANTILE,
            )
        )


def with_distance(
    points: DataFrame, fits: DataFrame, min_spreads: Sequence[float]
) -> DataFrame:
    """Add the group's `n_points` and the Mahalanobis `distance` to each point; both are null if the group has no fit."""
    joined = lookup(
        points.select("*", *_quantize_coordinates(min_spreads)), fits, ["group"]
    )
    return joined.select(
        *points.columns,
        "n_points",
        F.sqrt(_squared_distance(len(min_spreads))).alias("distance"),
    )


def chi_square_cdf(x: float, dof: int) -> float:
    """Compute the chi-square CDF from the power series of the regularized lower incomplete gamma function."""
    shape, half_x = dof / 2, x / 2
    powers = (shape + term for term in range(int(x) + 60))
    return sum(
        math.exp(power * math.log(half_x) - half_x - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _quantize_coordinates(min_spreads: Sequence[float]) -> list[Column]:
    scaled = (
        F.col("vector")[i] * _TICKS_PER_UNIT / spread
        for i, spread in enumerate(min_spreads)
    )
    return [F.rint(value).alias(f"x{i}") for i, value in enumerate(scaled)]


def _moment_terms(n_dims: int) -> dict[str, str]:
    """Map each moment name to the SQL expression for a single point's contribution."""
    products = {
        f"s{i}_{j}": f"x{i} * x{j}" for i in range(n_dims) for j in range(i, n_dims)
    }
    return {"n": "1", **{f"s{i}": f"x{i}" for i in range(n_dims)}, **products}


def _moments(n_dims: int) -> list[Column]:
    return [
        F.expr(f"sum({term}) AS {name}") for name, term in _moment_terms(n_dims).items()
    ]


def _squared_distance(n_dims: int) -> Column:
    def row_sql(i: int) -> str:
        terms = (
            f"{1 + (i != j)} * precision[{i * n_dims + j}] * (x{j} - centre[{j}])"
            for j in range(i, n_dims)
        )
        return f"(x{i} - centre[{i}]) * ({' + '.join(terms)})"

    return F.expr(f"greatest(0D, {' + '.join(map(row_sql, range(n_dims)))})")


def _initial_fits(points: DataFrame, n_dims: int) -> DataFrame:
    """Build two initial fits centered on each group's medians: one spherical, one scaled by the interquartile ranges."""
    coordinates = F.posexplode(F.array([f"x{i}" for i in range(n_dims)])).alias(
        "axis", "x"
    )
    axis_window = Window.partitionBy("group", "axis")
    cdf = F.sum("count").over(axis_window.orderBy("x")) / F.sum("count").over(
        axis_window
    )
    histogram = (
        points.select("group", coordinates)
        .groupBy("group", "axis", "x")
        .count()
        .withColumn("share", cdf)
    )

    def quantile_sql(axis: int, probability: float) -> str:
        return f"min(x) FILTER (WHERE axis = {axis} AND share >= {probability})"

    medians = ", ".join(quantile_sql(i, 0.5) for i in range(n_dims))
    iqrs = ", ".join(
        f"{quantile_sql(i, 0.75)} - {quantile_sql(i, 0.25)}" for i in range(n_dims)
    )
    diagonal = f"1 / (start * pow(ranges[cell % {n_dims}], 2) + {_TICKS_PER_UNIT**2})"
    stats = histogram.groupBy("group").agg(
        F.expr(f"array({medians}) AS centre"), F.expr(f"array({iqrs}) AS ranges")
    )
    return stats.selectExpr("*", "explode(array(0, 1)) AS start").selectExpr(
        *_FIT_KEYS,
        "centre",
        f"transform(sequence(0, {n_dims * n_dims - 1}), cell -> if(cell % {n_dims + 1} = 0, {diagonal}, 0D)) AS precision",
        "double('infinity') AS log_det",
    )


def _concentration_step(
    points: DataFrame, fits: DataFrame, n_dims: int, support: float
) -> DataFrame:
    """Re-estimate each fit on the closest `support` fraction of its group. The boundary bucket gets a partial weight."""
    fit = F.struct("start", "centre", "precision", F.col("log_det").alias("before"))
    fits_by_group = materialize(
        fits.groupBy("group").agg(F.collect_list(fit).alias("fits"))
    )
    joined = lookup(points, fits_by_group, ["group"], "inner").select(
        "*", F.inline("fits")
    )
    bucket = F.floor(F.log1p(_squared_distance(n_dims)) * _BANDS_PER_LOG_UNIT).alias(
        "band"
    )
    moments = joined.groupBy(*_FIT_KEYS, "before", bucket).agg(*_moments(n_dims))

    fit_window = Window.partitionBy(_FIT_KEYS)
    n_closer = F.sum("n").over(fit_window.orderBy("band")) - F.col("n")
    n_support = F.ceil(F.sum("n").over(fit_window) * support)
    weight = F.greatest(
        F.lit(0.0), F.least(F.lit(1.0), (n_support - n_closer) / F.col("n"))
    )
    return _estimate_from_moments(
        moments.withColumn("weight", weight), [*_FIT_KEYS, "before"], n_dims, support
    )


def _estimate_from_moments(
    moments: DataFrame, keys: list[str], n_dims: int, fraction: float
) -> DataFrame:
    """Estimate the mean, precision matrix and log determinant from weighted moments of the closest `fraction` of points."""
    consistency_factor = fraction / chi_square_cdf(
        chi_square_quantile(fraction, n_dims), n_dims + 2
    )
    weighted_sums = [
        F.expr(f"sum(double(weight) * {name}) AS {name}")
        for name in _moment_terms(n_dims)
    ]
    sums = moments.groupBy(keys).agg(F.sum("n").alias("n_points"), *weighted_sums)

    def scatter_sql(i: int, j: int) -> str:
        covariance = f"(s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n"
        return f"{consistency_factor}D * {covariance} + {_TICKS_PER_UNIT**2 * (i == j)}"

    # Sweeping every pivot of a symmetric matrix gives its negative inverse; the determinant is the product of the pivots.
    pivot = f"state.cells[k * {n_dims + 1}]"
    sweep_sql = f"""aggregate(
        sequence(0, {n_dims - 1}),
        struct(array({", ".join(scatter_sql(i, j) for i in range(n_dims) for j in range(n_dims))}) AS cells, 0D AS log_det),
        (state, k) -> struct(
            transform(state.cells, (value, cell) -> CASE
                WHEN cell = k * {n_dims + 1} THEN -1 / value
                WHEN k IN (cell div {n_dims}, cell % {n_dims}) THEN value / {pivot}
                ELSE value - state.cells[cell - cell % {n_dims} + k] * state.cells[k * {n_dims} + cell % {n_dims}] / {pivot}
            END) AS cells,
            state.log_det + ln({pivot}) AS log_det))"""
    mean_sql = f"array({', '.join(f's{i} / n' for i in range(n_dims))})"
    estimates = sums.selectExpr(
        *keys, "n_points", f"{mean_sql} AS centre", f"{sweep_sql} AS swept"
    )
    return estimates.selectExpr(
        "* EXCEPT (swept)",
        "transform(swept.cells, cell -> -cell) AS precision",
        "swept.log_det",
    )
