"""Correct stored dimension members and facts, and insert members before their facts arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow import jobs
from dimflow.functions.measures import sums
from dimflow.operators import announcing, correcting, report
from dimflow.operators.geography import member_paths
from dimflow.operators.joins import lookup, materialize_if_large, union_all
from dimflow.plans.workspace import working_copy
from dimflow.sources.inputs import read_table
from dimflow.store import Store
from dimflow.tables import (
    CONTINENTS,
    COUNTRIES,
    COUNTRY,
    DIMENSIONS,
    DIRECT_FACTS,
    ENTRY_OUTCOMES,
    FACT_CORRECTIONS,
    FACT_KEY,
    FACTS,
    FEED,
    FLAT_KEY,
    MERGE_OUTCOMES,
    REGION,
    REGIONS,
    RENAME_OUTCOMES,
    REPARENT_OUTCOMES,
    YEARS,
    HierarchyLevel,
)

# Matches facts with the data providers' sentinel value for an unknown measure, or with zero arrivals.
PLACEHOLDER_FACT_CONDITION = "2147483647 IN (air, sea) OR (air = 0 AND sea = 0)"

_MEMBER_KEY = ["relation", "member_id"]


def merge_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge name variants into their canonical countries and return merge counts and totals per remaining country."""
    warehouse = working_copy(spark, data_dir, [COUNTRIES, FACTS])
    jobs.merge_variants(warehouse)
    store = warehouse.store
    surviving_id = F.expr("if(refused, country_id, keeper_id) AS country_id")
    merges = store[MERGE_OUTCOMES].select(surviving_id, "refused").groupBy("country_id")
    merges = merges.agg(
        (F.count("*") - 1).alias("n_merged"), F.max("refused").alias("refused")
    )
    countries_df = store.countries.join(merges, "country_id", "left").fillna(
        {"n_merged": 0, "refused": False}
    )
    return report.with_fact_totals(countries_df, store.facts, "country_id")


def rename_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename members to their latest spelling in the feed and return each member's outcome, old name and new name."""

    def select_names(store: Store, alias: str) -> DataFrame:
        return union_all(
            _select_members(level, store[level.table], f"{level.name} AS {alias}")
            for level in COUNTRY.lineage
        )

    warehouse = working_copy(spark, data_dir, [CONTINENTS, REGIONS, COUNTRIES])
    store_before = warehouse.store
    jobs.rename_members(
        warehouse,
        correcting.derive_rename_requests(
            store_before, read_table(spark, data_dir, FEED)
        ),
    )
    members_df = select_names(store_before, "old_name").join(
        select_names(warehouse.store, "name"), _MEMBER_KEY
    )
    outcomes_df = members_df.join(
        warehouse.store[RENAME_OUTCOMES].drop("name"), _MEMBER_KEY, "left"
    )
    return outcomes_df.fillna({"outcome": correcting.UNCHANGED}).select(
        *_MEMBER_KEY, "outcome", "old_name", "name", "row_id"
    )


def reparent_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign regions and countries to their latest parent in the feed and return their outcomes and fact counts."""
    warehouse = working_copy(spark, data_dir, [CONTINENTS, REGIONS, COUNTRIES])
    store_before = warehouse.store
    jobs.reparent_members(
        warehouse,
        correcting.derive_reparent_requests(
            store_before, read_table(spark, data_dir, FEED)
        ),
    )
    store = warehouse.store

    countries_df = report.with_fact_totals(
        member_paths(store, COUNTRY), read_table(spark, data_dir, FACTS), "country_id"
    )
    countries_df = materialize_if_large(
        countries_df.select("country_id", "region_id", "continent_id", "n_facts")
    )
    regions_df = store.regions.join(
        countries_df.groupBy("region_id").agg(*sums("n_facts")), "region_id", "left"
    )

    def compare_parents(level: HierarchyLevel, after_df: DataFrame) -> DataFrame:
        before_df = store_before[level.table].selectExpr(
            level.id, f"{level.parent.id} AS old_parent_id"
        )
        columns = [
            "old_parent_id",
            f"{level.parent.id} AS parent_id",
            "continent_id",
            "n_facts",
        ]
        return _select_members(level, after_df.join(before_df, level.id), *columns)

    members_df = compare_parents(REGION, regions_df).union(
        compare_parents(COUNTRY, countries_df)
    )
    outcomes_df = (
        store[REPARENT_OUTCOMES]
        .select(*_MEMBER_KEY, "outcome")
        .join(members_df, _MEMBER_KEY, "right")
    )
    return outcomes_df.fillna({"outcome": correcting.UNCHANGED, "n_facts": 0})


def correct_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply id-keyed rows as corrections and return every fact with its change and applied and rejected row counts."""
    warehouse = working_copy(spark, data_dir, [YEARS, FACTS])
    jobs.correct_facts(warehouse, read_table(spark, data_dir, DIRECT_FACTS))
    store = warehouse.store
    return store.facts.join(
        FACT_CORRECTIONS.conform(store[FACT_CORRECTIONS]), FACT_KEY, "left"
    ).fillna(0)


def delete_facts(
    spark: SparkSession, data_dir: str, condition: str = PLACEHOLDER_FACT_CONDITION
) -> DataFrame:
    """Delete the facts matching `condition` and compare aggregates by year and continent before and after."""
    warehouse = working_copy(spark, data_dir)
    before_df = report.summarize(warehouse.store, warehouse.store.facts)
    jobs.delete_where(warehouse, FACTS, F.expr(condition))
    comparison_df = report.compare_summaries(
        before_df, report.summarize(warehouse.store, warehouse.store.facts)
    )
    return comparison_df.fillna(0, ["facts_after", "total_after"]).selectExpr(
        "year",
        "continent",
        "facts_before - facts_after AS facts_deleted",
        "facts_after AS facts_left",
        "total_before - total_after AS total_deleted",
        "total_after AS total_left",
        "average_before",
        "average_after",
    )


def insert_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's members and years without facts, and return each entry's outcome and the report start year."""
    warehouse = working_copy(spark, data_dir, DIMENSIONS)
    jobs.insert_members(
        warehouse,
        announcing.extract_dimension_entries(read_table(spark, data_dir, FEED)),
    )
    store = warehouse.store
    member_dfs = [
        _select_members(level, member_paths(store, level), *level.path)
        for level in COUNTRY.lineage
    ]
    member_dfs.append(
        store.years.selectExpr(f"'{YEARS.name}' AS relation", "year AS member_id", "*")
    )
    return lookup(
        store[ENTRY_OUTCOMES],
        materialize_if_large(union_all(member_dfs)),
        ["relation", *FLAT_KEY],
    ).select(
        "relation",
        F.col("row_id").alias("first_row_id"),
        "outcome",
        "member_id",
        F.when(F.col("outcome") == announcing.INSERTED, F.col("is_leap")).alias(
            "is_leap"
        ),
        report.earliest_year(store).scalar().alias("report_start"),
    )


def _select_members(level: HierarchyLevel, df: DataFrame, *columns: str) -> DataFrame:
    return df.selectExpr(
        f"'{level.table.name}' AS relation", f"{level.id} AS member_id", *columns
    )
