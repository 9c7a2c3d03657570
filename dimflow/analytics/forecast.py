"""Forecast a country's arrivals from its earlier years, with one linear model shared by all countries.

Totals are log-transformed so that small and large countries are comparable. The baseline is the
median of the last three totals, which is robust to a single unit error or placeholder value. The
model learns a correction from the lagged totals' deviations from it and the years since the last fact.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.measures import total_arrivals

LAGS = 5
# Larger log-scale deviations from the median are treated as data errors and clipped to this value.
MAX_DEVIATION = 0.7
MAX_GAP_YEARS = 10
RIDGE = 1.0

_FEATURES = ["intercept", "gap", *[f"deviation_{lag}" for lag in range(1, LAGS + 1)]]


def forecast_latest_year(facts: DataFrame) -> DataFrame:
    """Hold out the latest year, train on the earlier years, and forecast the held-out facts.

    Only countries with at least three earlier facts get a forecast.
    """
    (holdout_year,) = facts.agg(F.max("year")).first()
    examples = _build_lag_features(facts)
    weights = _fit_ridge(examples.filter(F.col("year") < holdout_year))

    correction = sum(
        F.col(name) * float(weight) for name, weight in zip(_FEATURES, weights)
    )
    predicted = F.greatest(F.expm1(F.col("median") + correction), F.lit(0.0))
    return examples.filter(F.col("year") == holdout_year).select(
        "country_id",
        "year",
        "actual_total",
        "last_total",
        predicted.alias("predicted_total"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the mean absolute log error per year for the model and for a naive last-value baseline."""

    def mean_abs_log_error(prediction_col: str) -> Column:
        return F.avg(F.abs(F.log1p(prediction_col) - F.log1p("actual_total")))

    return forecasts.groupBy("year").agg(
        F.count("*").alias("n_countries"),
        mean_abs_log_error("predicted_total").alias("model_error"),
        mean_abs_log_error("last_total").alias("last_total_error"),
    )


def _build_lag_features(facts: DataFrame) -> DataFrame:
    country_window = Window.partitionBy("country_id").orderBy("year")
    lagged = facts.select(
        "country_id", "year", total_arrivals().alias("actual_total")
    ).withColumns(
        {
            "last_total": F.lag("actual_total").over(country_window),
            "gap": F.least(
                F.col("year") - F.lag("year").over(country_window), F.lit(MAX_GAP_YEARS)
            ).cast("double"),
            **{
                f"log_{lag}": F.log1p(F.lag("actual_total", lag).over(country_window))
                for lag in range(1, LAGS + 1)
            },
        }
    )

    def clipped_deviation(value: Column) -> Column:
        deviation = F.coalesce(value - F.col("median"), F.lit(0.0))
        return F.greatest(
            F.least(deviation, F.lit(MAX_DEVIATION)), F.lit(-MAX_DEVIATION)
        )

    return (
        lagged.dropna(subset="log_3")
        .withColumn("median", F.sort_array(F.array("log_1", "log_2", "log_3"))[1])
        .withColumns(
            {
                f"deviation_{lag}": clipped_deviation(F.col(f"log_{lag}"))
                for lag in range(1, LAGS + 1)
            }
        )
        .withColumns(
            {
                "intercept": F.lit(1.0),
                "target": clipped_deviation(F.log1p("actual_total")),
            }
        )
    )


def _fit_ridge(examples: DataFrame) -> np.ndarray:
    """Fit ridge regression via the normal equations, using one aggregation. Empty input gives zero weights."""
    n_features = len(_FEATURES)
    moment_exprs = [
        f"coalesce(sum({a} * {b}), 0)"
        for a in _FEATURES
        for b in [*_FEATURES, "target"]
    ]
    moments = np.array(examples.selectExpr(*moment_exprs).first(), dtype=float).reshape(
        n_features, n_features + 1
    )
    return np.linalg.solve(
        moments[:, :n_features] + RIDGE * np.eye(n_features), moments[:, n_features]
    )
