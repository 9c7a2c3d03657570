"""Approximate aggregations. Each makes a single pass and shuffles only fixed-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.functions.measures import total_arrivals
from dimflow.operators.geography import with_geography
from dimflow.store import Store
from dimflow.tables import COUNTRY

# 2^14 buckets give a standard error of 0.8%.
HLL_PRECISION = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# The count error is at most 3.5 / TRACKED_COUNTRIES of the total row count.
TRACKED_COUNTRIES = 8192
MERGE_TASKS = 256


def distinct_countries(feed: DataFrame) -> DataFrame:
    """Return the exact feed row count and the approximate distinct country count per year and continent."""
    sketch = F.hll_sketch_agg(F.xxhash64("region", "country"), HLL_PRECISION)
    return (
        feed.dropna(subset=[*COUNTRY.path, "year"])
        .groupBy("year", "continent")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_estimate(sketch).alias("approx_countries"),
        )
    )


def arrival_quantiles(store: Store) -> DataFrame:
    """Return the approximate median and upper quantiles of total arrivals per year and continent."""
    quantiles = F.percentile_approx(
        total_arrivals(), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_geography(store, store.facts)
        .groupBy("year", "continent")
        .agg(
            F.count("*").alias("n_facts"),
            *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def frequent_countries(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every country with at least `share` of the feed rows with no null names, and none below 3/4 of that.

    Per-task frequent-item sketches are merged in two stages so that no single task receives them all.
    """
    cutoff = share * 0.75
    k = math.ceil(1 / cutoff)
    max_items_tracked = max(TRACKED_COUNTRIES, 16 * k)
    paths = feed.dropna(subset=COUNTRY.path).select(
        F.to_json(F.array(COUNTRY.path)).alias("path"),
        (F.spark_partition_id() % MERGE_TASKS).alias("merger"),
    )
    partial_sketches = paths.groupBy("merger").agg(
        F.expr(f"approx_top_k_accumulate(path, {max_items_tracked}) AS sketch"),
        F.count("*").alias("n_all"),
    )
    # Grouping by a constant keeps tasks without input from emitting an empty sketch, which cannot be merged.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("n_all").alias("n_all"),
    )
    top_k = merged.selectExpr("n_all", f"inline(approx_top_k_estimate(sketch, {k}))")

    names = F.from_json("item", "array<string>")
    return top_k.filter(F.col("count") >= F.col("n_all") * cutoff).select(
        *[names[i].alias(name) for i, name in enumerate(COUNTRY.path)],
        F.col("count").alias("approx_rows"),
        "n_all",
    )
