"""Queries that move, delete and restate stored data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow import jobs
from dimflow.functions.measures import sums, total_arrivals
from dimflow.operators import report
from dimflow.operators.geography import flat_view
from dimflow.operators.integrity import control_totals
from dimflow.operators.joins import materialize_if_large, union_all
from dimflow.plans.reports import REPORT_YEARS
from dimflow.plans.workspace import working_copy
from dimflow.sources.inputs import read_table
from dimflow.store import Store
from dimflow.tables import (
    CONTINENTS,
    COUNTRIES,
    DELETE_REQUESTS,
    DIRECT_FACTS,
    FACT_KEY,
    FACTS,
    FEED,
    MOVED_FACTS,
    REGIONS,
    YEAR_MOVES,
    YEARS,
)


def update_fact_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the year move log and return every fact with its original year and move count."""
    warehouse = working_copy(spark, data_dir, [YEARS, FACTS])
    jobs.apply_moves(warehouse, read_table(spark, data_dir, YEAR_MOVES))
    facts_df = warehouse.store.facts.join(
        MOVED_FACTS.conform(warehouse.store[MOVED_FACTS]), FACT_KEY, "left"
    )
    return facts_df.withColumn(
        "original_year", F.coalesce("original_year", "year")
    ).fillna({"n_moves": 0})


def move_whole_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the earliest year's facts to the year after the latest registered year, and return totals per year."""
    warehouse = working_copy(spark, data_dir, [YEARS, FACTS])
    (earliest_year,) = warehouse.store.facts.agg(F.min("year")).first()
    (target_year,) = warehouse.store.years.agg(F.max("year") + 1).first()
    jobs.move_facts(warehouse, F.col("year") == earliest_year, target_year)
    return report.with_fact_totals(warehouse.store.years, warehouse.store.facts, "year")


def delete_continents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested continents and return deleted and remaining row counts per table."""
    warehouse = working_copy(spark, data_dir)
    before_df = control_totals(warehouse.store).selectExpr(
        "relation", "n_rows AS rows_before"
    )
    jobs.purge(warehouse, read_table(spark, data_dir, DELETE_REQUESTS), [CONTINENTS])
    return before_df.join(control_totals(warehouse.store), "relation").selectExpr(
        "relation",
        "rows_before - n_rows AS rows_deleted",
        "n_rows AS rows_left",
        f"if(relation = '{FACTS.name}', coalesce(air_total, 0), NULL) AS air_left",
        f"if(relation = '{FACTS.name}', coalesce(sea_total, 0), NULL) AS sea_left",
    )


def delete_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested regions and count the remaining regions, countries and facts per continent."""
    warehouse = working_copy(spark, data_dir, [CONTINENTS, REGIONS, COUNTRIES, FACTS])
    jobs.purge(warehouse, read_table(spark, data_dir, DELETE_REQUESTS), [REGIONS])
    store = warehouse.store
    regions_df = store.regions.join(_region_totals(store), "region_id", "left")
    continent_totals_df = regions_df.groupBy("continent_id").agg(
        F.count("*").alias("n_regions"), *sums("n_countries", "n_facts", "total")
    )
    return store.continents.join(continent_totals_df, "continent_id", "left").fillna(0)


def delete_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested countries and count the deleted and remaining countries and facts per region."""
    warehouse = working_copy(spark, data_dir, [REGIONS, COUNTRIES, FACTS])
    before_df = _region_totals(warehouse.store).selectExpr(
        "region_id", "n_countries AS countries", "n_facts AS facts"
    )
    jobs.purge(warehouse, read_table(spark, data_dir, DELETE_REQUESTS), [COUNTRIES])
    store = warehouse.store
    regions_df = store.regions.join(before_df, "region_id", "left").join(
        _region_totals(store), "region_id", "left"
    )
    return regions_df.fillna(0).selectExpr(
        "region_id",
        "countries - n_countries AS countries_deleted",
        "facts - n_facts AS facts_deleted",
        "n_countries AS countries_left",
        "n_facts AS facts_left",
        "total AS total_left",
    )


def delete_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested years and summarize each country's remaining time series."""
    warehouse = working_copy(spark, data_dir, [COUNTRIES, YEARS, FACTS])
    before_df = warehouse.store.facts.select("country_id", F.lit(1).alias("was_stored"))
    jobs.purge(warehouse, read_table(spark, data_dir, DELETE_REQUESTS), [YEARS])
    store = warehouse.store
    combined_df = union_all(
        [store.facts, before_df, store.countries.select("country_id")]
    )
    return (
        combined_df.withColumn("total_left", total_arrivals())
        .groupBy("country_id")
        .agg(
            (F.count("was_stored") - F.count("year")).alias("facts_deleted"),
            F.count("year").alias("facts_left"),
            *sums("total_left"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def purge_and_report(
    spark: SparkSession, data_dir: str, n: int | None = REPORT_YEARS
) -> DataFrame:
    """Apply the delete requests at all four levels and return the consolidated report for the remaining data."""
    warehouse = working_copy(spark, data_dir)
    jobs.purge(warehouse, read_table(spark, data_dir, DELETE_REQUESTS))
    return report.consolidated_report(warehouse.store, n)


def restate_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the years listed in the delete requests from the feed, and compare summaries before and after."""
    warehouse = working_copy(spark, data_dir)
    years_df = materialize_if_large(
        read_table(spark, data_dir, DELETE_REQUESTS).select("year").dropna().distinct()
    )

    def summarize_years(store: Store) -> DataFrame:
        return report.summarize(store, store.facts_in_years_of(years_df))

    before_df = summarize_years(warehouse.store)
    jobs.restate_years(warehouse, years_df, read_table(spark, data_dir, FEED))
    comparison_df = report.compare_summaries(
        before_df, summarize_years(warehouse.store)
    )
    return comparison_df.drop("average_before", "average_after").fillna(0)


def maintenance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge, append the id-keyed rows and load the feed, then return totals by year and continent."""
    warehouse = working_copy(spark, data_dir)
    inputs = [
        read_table(spark, data_dir, table)
        for table in (DELETE_REQUESTS, DIRECT_FACTS, FEED)
    ]
    jobs.run_maintenance(warehouse, *inputs)
    summary_df = report.summarize(warehouse.store, warehouse.store.facts)
    return report.with_total_and_average(summary_df).select(
        "year", "continent", "n_facts", "total", "average"
    )


def replay_all_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all four statement types in submission order and return the resulting flat view."""
    warehouse = working_copy(spark, data_dir)
    inputs = [
        read_table(spark, data_dir, table)
        for table in (FEED, DIRECT_FACTS, YEAR_MOVES, DELETE_REQUESTS)
    ]
    jobs.replay_log(warehouse, *inputs)
    return flat_view(warehouse.store)


def _region_totals(store: Store) -> DataFrame:
    country_totals_df = report.with_fact_totals(
        store.countries, store.facts, "country_id"
    )
    return country_totals_df.groupBy("region_id").agg(
        F.count("*").alias("n_countries"),
        *sums("n_facts"),
        F.expr("sum(air_total + sea_total) AS total"),
    )
