"""Analytics on the stored facts and the feed: breakdowns, data quality checks, approximations and models."""

from pyspark.sql import DataFrame, SparkSession

from dimflow.analytics import breakdowns, forecast, history, names, segments, sketches
from dimflow.plans.workspace import new_warehouse
from dimflow.scratch import materialize
from dimflow.sources.inputs import read_store, read_table
from dimflow.store import Change
from dimflow.tables import COUNTRIES, FACTS, FEED, FORECAST_ERRORS, SEGMENTS


def region_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's yearly total, mean and share of the continent total."""
    return breakdowns.region_by_year(read_store(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` countries of origin by total arrivals per year and continent."""
    return breakdowns.top_countries(read_store(spark, data_dir), k)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fact's change from the previous calendar year, by transport mode and in total."""
    return history.year_over_year(read_table(spark, data_dir, FACTS))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year ranges in which a country has no facts and is therefore excluded from averages."""
    return history.reporting_gaps(read_table(spark, data_dir, FACTS))


def outlier_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each country's history, such as unit errors and placeholder values."""
    return history.outlier_facts(read_table(spark, data_dir, FACTS))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country names that differ only in case, whitespace or Unicode form, and report merge conflicts."""
    return names.name_variants(read_store(spark, data_dir))


def misspelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries within a region whose names are transitively linked by single-character edits."""
    return names.misspelling_groups(read_table(spark, data_dir, COUNTRIES))


def approx_distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct countries in the raw feed per year and continent."""
    return sketches.distinct_countries(read_table(spark, data_dir, FEED))


def approx_arrival_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of arrivals to show skew that the mean does not capture."""
    return sketches.arrival_quantiles(read_store(spark, data_dir))


def approx_frequent_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: catch-all countries that account for at least 1% of the feed."""
    return sketches.frequent_countries(read_table(spark, data_dir, FEED))


def forecast_arrivals(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Forecast the latest stored year from prior years and save the mean error at `location`."""
    forecasts = materialize(
        forecast.forecast_latest_year(read_table(spark, data_dir, FACTS))
    )
    new_warehouse(spark, location).commit(
        Change.replace({FORECAST_ERRORS: forecast.forecast_errors(forecasts)})
    )
    return forecasts


def cluster_countries(
    spark: SparkSession, data_dir: str, k: int = 4, location: str | None = None
) -> DataFrame:
    """Cluster countries by volume and transport mode mix. Save the centroids and cluster sizes at `location`."""
    segmented = segments.segment_countries(read_table(spark, data_dir, FACTS), k)
    new_warehouse(spark, location).commit(
        Change.replace({SEGMENTS: segments.segment_centres(segmented)})
    )
    return segmented
