"""Exact arithmetic on arrival counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL = "(CAST(air AS BIGINT) + sea)"


def total_arrivals() -> Column:
    """Return air plus sea as a BIGINT, since the sum of two 32-bit measures can overflow."""
    return F.expr(TOTAL)


def rounded_mean(total: Column, count: Column) -> Column:
    """Compute the mean of non-negative integers from their sum and count, rounding half up. Null if the sum is null.

    Uses integer arithmetic because `avg` returns a double, which loses precision for large values.
    """
    return F.call_function("div", total, count) + (total % count * 2 >= count).cast(
        "long"
    )


def fact_totals() -> list[Column]:
    """Return the `n_facts`, `air_total` and `sea_total` aggregates, from which all report metrics are derived."""
    return [
        F.expr("count(*) AS n_facts"),
        F.expr("sum(air) AS air_total"),
        F.expr("sum(sea) AS sea_total"),
    ]


def sums(*columns: str) -> list[Column]:
    """Sum pre-aggregated columns, keeping their names. Empty or all-null input sums to 0."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]
