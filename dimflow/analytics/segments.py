"""Segment origin countries by arrival volume and air/sea mix using k-means.

Sampling initial centres from the rows would make the segments depend on how the facts are partitioned.
Instead, they are fitted on a fixed-size histogram and then refined on all countries.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.measures import fact_totals
from dimflow.scratch import materialize

FEATURES = ("air_share", "log_size")

HISTOGRAM_BINS = 48
SEED_TRIALS = 12
MAX_PASSES = 100
# Refinement has converged once at most this fraction of countries would change segment.
CONVERGENCE_TOLERANCE = 0.005
# Looser tolerance for the final iteration. Above it, the segments are too unreliable to return.
MAX_UNCONVERGED_SHARE = 0.05

_AXES = ("x", "y")


def country_profiles(facts: DataFrame) -> DataFrame:
    """Compute the air share and the log of the mean total for each country with any arrivals."""
    total = F.col("air_total") + F.col("sea_total")
    return (
        facts.groupBy("country_id")
        .agg(*fact_totals())
        .filter(total > 0)
        .select(
            "country_id",
            (F.col("air_total") / total).alias("air_share"),
            F.log10(total / F.col("n_facts")).alias("log_size"),
        )
    )


def segment_countries(facts: DataFrame, k: int) -> DataFrame:
    """Return each country's profile and `segment`, from 0 to `k` - 1. Both features are weighted equally."""
    points = _standardize(materialize(country_profiles(facts)))
    cells = points.groupBy("cell").agg(F.count("*"), *map(F.avg, _AXES)).collect()
    if not cells:
        return points.select("country_id", *FEATURES, F.lit(0).alias("segment"))

    histogram = _round_for_determinism([cell[1:] for cell in sorted(cells)])
    centres = _refine_centres(points, _seed(histogram[:, 1:], histogram[:, 0], k))
    return points.select(
        "country_id", *FEATURES, _nearest_centre(centres)["segment"].alias("segment")
    )


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return the country count and feature means for each segment."""
    means = [F.avg(name).alias(name) for name in FEATURES]
    return segmented.groupBy("segment").agg(F.count("*").alias("n_countries"), *means)


def _round_for_determinism(values) -> np.ndarray:
    """Round aggregated floats to float32 precision, since their last digits vary with summation order."""
    return np.array(values, dtype=np.float32).astype(float)


def _standardize(profiles: DataFrame) -> DataFrame:
    feature_stats = profiles.agg(
        *[F.array(F.min(n), F.max(n), F.stddev_pop(n)) for n in FEATURES]
    ).first()
    scaled_cols, bins = {}, []
    for name, axis, (low, high, stddev) in zip(FEATURES, _AXES, feature_stats):
        if low == high:
            scaled_cols[axis] = F.lit(0.0)
        else:
            scaled_cols[axis] = (F.col(name) - low) / float(
                _round_for_determinism(stddev)
            )
            bins.append(F.floor((F.col(name) - low) / (high - low) * HISTOGRAM_BINS))
    return profiles.withColumns({**scaled_cols, "cell": F.array(F.lit(0), *bins)})


def _seed(cells: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return initial centres from the lowest-cost of several weighted k-means++ runs on the histogram."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        seed_indices, scores = [], weights
        for _ in range(k):
            seed_indices.append(
                rng.choice(len(cells), p=scores / scores.sum())
                if scores.any()
                else seed_indices[0]
            )
            scores = weights * squared_distances(cells[seed_indices]).min(axis=1)
        centres, labels = cells[seed_indices], None
        for _ in range(MAX_PASSES):
            prev_labels = labels
            labels = squared_distances(centres).argmin(axis=1)
            if np.array_equal(prev_labels, labels):
                break
            for segment in np.unique(labels):
                centres[segment] = np.average(
                    cells, axis=0, weights=weights * (labels == segment)
                )
        return centres

    best = min(
        (run_kmeans() for _ in range(SEED_TRIALS)),
        key=lambda c: weights @ squared_distances(c).min(axis=1),
    )
    return best[np.lexsort(best.T)]


def _nearest_centre(centres: np.ndarray) -> Column:
    """Return a struct of the squared `distance` to the nearest centre and that centre's `segment`."""

    def build_candidate(segment: int, centre: np.ndarray) -> Column:
        deltas = [F.col(axis) - float(value) for axis, value in zip(_AXES, centre)]
        return F.struct(
            sum(d * d for d in deltas).alias("distance"),
            F.lit(segment).alias("segment"),
        )

    return F.array_min(
        F.array([build_candidate(*entry) for entry in enumerate(centres)])
    )


def _refine_centres(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on all points. Reseed an empty segment at the point farthest from its assigned centre."""
    prev_centres = None
    for passes_left in reversed(range(MAX_PASSES)):
        prev_segment = (
            F.lit(-1)
            if prev_centres is None
            else _nearest_centre(prev_centres)["segment"]
        )
        segment_stats = (
            points.select(
                *_AXES,
                _nearest_centre(centres).alias("nearest"),
                prev_segment.alias("was_in"),
            )
            .groupBy("nearest.segment")
            .agg(
                F.array(*map(F.avg, _AXES)).alias("mean"),
                F.max(F.array("nearest.distance", *_AXES)).alias("farthest"),
                F.count("*").alias("size"),
                F.count_if(F.col("was_in") != F.col("nearest.segment")).alias("moved"),
            )
            .collect()
        )
        reassigned_share = sum(row.moved for row in segment_stats) / sum(
            row.size for row in segment_stats
        )
        if reassigned_share <= (
            CONVERGENCE_TOLERANCE if passes_left else MAX_UNCONVERGED_SHARE
        ):
            return prev_centres

        prev_centres, centres = centres, centres.copy()
        for row in segment_stats:
            centres[row.segment] = _round_for_determinism(row.mean)
        empty_segments = set(range(len(centres))) - {
            row.segment for row in segment_stats
        }
        distance, *farthest_point = max(row.farthest for row in segment_stats)
        if empty_segments and not np.isclose(distance, 0):
            prev_centres, centres[min(empty_segments)] = None, farthest_point
    raise RuntimeError(
        f"After {MAX_PASSES} passes, {reassigned_share:.0%} of the countries are still nearer another centre."
    )
