"""Per-country time series analysis: year-over-year changes, reporting gaps and outliers.

A country has at most one fact per year, so window partitions by country stay small at any scale.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.measures import total_arrivals
from dimflow.operators.joins import lookup, materialize_if_large
from dimflow.tables import FACT_KEY


def year_over_year(facts: DataFrame) -> DataFrame:
    """Return each fact's change from the previous calendar year, or null if the country has no fact for that year."""
    country_window = Window.partitionBy("country_id").orderBy("year")

    def prior_year_value(name: str) -> Column:
        return F.when(
            F.lag("year").over(country_window) == F.col("year") - 1,
            F.lag(name).over(country_window).cast("long"),
        )

    lagged = facts.withColumns(
        {"last_air": prior_year_value("air"), "last_sea": prior_year_value("sea")}
    )
    last_total = F.col("last_air") + F.col("last_sea")
    return lagged.select(
        *FACT_KEY,
        total_arrivals().alias("total"),
        (F.col("air") - F.col("last_air")).alias("air_change"),
        (F.col("sea") - F.col("last_sea")).alias("sea_change"),
        F.try_divide(total_arrivals() - last_total, last_total).alias("growth"),
    )


def reporting_gaps(facts: DataFrame) -> DataFrame:
    """Return the ranges of consecutive reporting years that each country is missing after its first fact.

    A reporting year is one in which any country has a fact. Other years are not counted and do not end a gap.
    """
    # An unpartitioned window is safe here because its input has only one row per year.
    year_window = Window.orderBy("year")
    full_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    calendar = (
        facts.select("year")
        .distinct()
        .withColumns(
            {
                "index": F.row_number().over(year_window),
                "year_before": F.lag("year").over(year_window),
                "year_after": F.lead("year").over(year_window),
                "last_index": F.count("*").over(full_window),
                "last_year": F.max("year").over(full_window),
            }
        )
    )

    country_window = Window.partitionBy("country_id").orderBy("year")
    next_index = F.lead("index").over(country_window)
    gaps = lookup(
        facts.select(FACT_KEY), materialize_if_large(calendar), ["year"]
    ).select(
        "country_id",
        F.col("year_after").alias("from_year"),
        F.coalesce(F.lead("year_before").over(country_window), "last_year").alias(
            "to_year"
        ),
        (F.coalesce(next_index - 1, "last_index") - F.col("index")).alias("n_years"),
        next_index.isNull().alias("still_open"),
    )
    return gaps.filter("n_years > 0")


def outlier_facts(facts: DataFrame, factor: int = 10, min_facts: int = 5) -> DataFrame:
    """Return facts whose total is more than `factor` times above or below their country's exact median.

    Countries with fewer than `min_facts` facts, or with a median of 0, are skipped.
    """
    rank_window = Window.partitionBy("country_id").orderBy("total")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.col("total")
    median = F.col("median_total")
    is_median_row = F.abs(F.col("place") * 2 - F.col("n_facts") - 1) <= 1
    return (
        facts.select(*FACT_KEY, total_arrivals().alias("total"))
        .withColumns(
            {
                "place": F.row_number().over(rank_window),
                "n_facts": F.count("*").over(full_window),
            }
        )
        .withColumn(
            "median_total", F.avg(F.when(is_median_row, total)).over(full_window)
        )
        .filter((F.col("n_facts") >= min_facts) & (median > 0))
        .withColumn(
            "direction",
            F.when(total > median * factor, "high").when(
                total * factor < median, "low"
            ),
        )
        .dropna(subset="direction")
        .select(*FACT_KEY, "total", "median_total", "direction")
    )
