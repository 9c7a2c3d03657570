"""Queries for the consolidated report, as a table or text, and for its individual components."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow import jobs
from dimflow.functions.measures import total_arrivals
from dimflow.operators import layout, report, validation
from dimflow.plans.workspace import new_warehouse
from dimflow.scratch import materialize, new_location
from dimflow.sources.inputs import read_store, read_table
from dimflow.sources.report_text import write_report_text
from dimflow.tables import FEED

REPORT_YEARS = 2
EXTRACT_YEARS = 5
ALL_YEARS = 2147483647


def consolidated_report(
    spark: SparkSession, data_dir: str, n: int | None = REPORT_YEARS
) -> DataFrame:
    """Return totals and averages by continent and transport mode, with a footer, for the first `n` years."""
    return report.consolidated_report(read_store(spark, data_dir), n)


def report_lines(
    spark: SparkSession,
    data_dir: str,
    n: int | None = REPORT_YEARS,
    location: str | None = None,
) -> DataFrame:
    """Write the report for the first `n` years to a text file at `location` and return its numbered lines."""
    lines = materialize(layout.report_lines(read_store(spark, data_dir), n))
    write_report_text(lines, location or new_location(spark, "report"))
    return lines


def report_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report for all years, numbered in display order, with each year labeled on its first row."""
    return report.with_year_label(report_order(spark, data_dir))


def report_order(
    spark: SparkSession, data_dir: str, n: int | None = ALL_YEARS
) -> DataFrame:
    """Return the report rows with their sort position: by year, then section (continents, air, sea, footer)."""
    return report.with_report_position(consolidated_report(spark, data_dir, n))


def year_label(
    spark: SparkSession, data_dir: str, n: int | None = ALL_YEARS
) -> DataFrame:
    """Return the report rows with the display label for the year column."""
    return report.with_year_label(consolidated_report(spark, data_dir, n))


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the store's summary, refresh it incrementally with the accepted feed rows and return the changes."""
    store = read_store(spark, data_dir)
    warehouse = new_warehouse(spark)
    jobs.save_summary(warehouse, store)
    return jobs.refresh_summary(
        warehouse, validation.accepted_rows(store, read_table(spark, data_dir, FEED))
    )


def continent_by_year(
    spark: SparkSession, data_dir: str, n: int | None = ALL_YEARS
) -> DataFrame:
    """Return the total and rounded mean of air plus sea arrivals per year and continent."""
    store = read_store(spark, data_dir)
    summary = report.summarize(store, report.first_n_years(store, n))
    return report.with_total_and_average(summary).select(
        "year", "continent", "total", "average"
    )


def transport_by_year(
    spark: SparkSession, data_dir: str, n: int | None = ALL_YEARS
) -> DataFrame:
    """Return the total and average per transport mode (air, sea) for each year with facts."""
    metrics = _year_rows(spark, data_dir, n, F.col("section") != report.FOOTER_SECTION)
    return metrics.select("year", F.col("label").alias("mode"), "total", "average")


def year_footer(
    spark: SparkSession, data_dir: str, n: int | None = ALL_YEARS
) -> DataFrame:
    """Return each year's footer: the sum of the air and sea totals and the sum of their rounded means."""
    metrics = _year_rows(spark, data_dir, n, F.col("section") == report.FOOTER_SECTION)
    return metrics.select("year", "total", "average")


def transport_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transport mode's total and rounded mean per registered year; null for years without facts."""
    return report.transport_summaries(read_store(spark, data_dir))


def rounded_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's mean yearly arrivals, rounded as in the report."""
    return report.rounded_means(
        read_store(spark, data_dir).facts, ["country_id"], total_arrivals()
    )


def earliest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report start year and the earliest year that still has facts."""
    store = read_store(spark, data_dir)
    min_fact_year = store.facts.agg(F.min("year")).scalar()
    return report.earliest_year(store).withColumn(
        "first_year_with_facts", min_fact_year
    )


def first_n_years(
    spark: SparkSession, data_dir: str, n: int | None = EXTRACT_YEARS
) -> DataFrame:
    """Return the facts for the first `n` years with their totals and the report start year."""
    store = read_store(spark, data_dir)
    derived_columns = {
        "total": total_arrivals(),
        "first_year": report.earliest_year(store).scalar(),
    }
    return report.first_n_years(store, n).withColumns(derived_columns)


def filter_year(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return the facts for `year`, which defaults to the latest registered year."""
    store = read_store(spark, data_dir)
    return report.facts_for_year(
        store, store.years.agg(F.max("year")).scalar() if year is None else year
    )


def _year_rows(
    spark: SparkSession, data_dir: str, n: int | None, wanted: Column
) -> DataFrame:
    return report.year_metrics(
        report.first_n_years(read_store(spark, data_dir), n)
    ).filter(wanted)
