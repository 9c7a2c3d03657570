"""Look up and register dimension members, one dimension at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators import dimensions, geography, validation
from dimflow.plans.workspace import read_with_new_flag, working_copy
from dimflow.sources.inputs import read_store, read_table
from dimflow.tables import (
    CONTINENT,
    COUNTRY,
    DIRECT_FACTS,
    FEED,
    REGION,
    YEARS,
    HierarchyLevel,
)


def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each feed row's continent, region and country surrogate keys, each scoped to its parent."""
    feed = read_table(spark, data_dir, FEED).select("row_id", *COUNTRY.path)
    resolved = geography.resolve_keys(read_store(spark, data_dir), feed)
    return resolved.select("row_id", *[level.id for level in COUNTRY.lineage])


def register_continents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's continents into their dimension and return each with the id of its first valid feed row."""
    first_rows = (
        _read_valid_feed(spark, data_dir)
        .groupBy("continent")
        .agg(F.min("row_id").alias("first_row_id"))
    )
    continents = _register_members(spark, data_dir, CONTINENT).join(
        first_rows, "continent", "left"
    )
    return continents.select("continent", "continent_id", "is_new", "first_row_id")


def register_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's regions into their dimension, creating any missing parents."""
    return _register_members(spark, data_dir, REGION).select(
        *REGION.path, "continent_id", "region_id", "is_new"
    )


def register_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's countries into their dimension, creating any missing parents."""
    return _register_members(spark, data_dir, COUNTRY).select(
        *COUNTRY.path, "region_id", "country_id", "is_new"
    )


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consecutive surrogate keys a load would assign to new countries, in feed order."""
    members = dimensions.new_members(
        read_store(spark, data_dir), _read_valid_feed(spark, data_dir)
    )
    return members[COUNTRY].select(*COUNTRY.path, "first_row_id", "country_id")


def register_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the years from valid id-keyed rows to the year dimension and return the dimension."""
    facts = validation.valid_facts(
        read_store(spark, data_dir), read_table(spark, data_dir, DIRECT_FACTS)
    )
    warehouse = working_copy(spark, data_dir, [YEARS])
    return read_with_new_flag(
        warehouse, YEARS, warehouse.run(dimensions.register_years, facts)
    )


def missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's unregistered years, flagging those that would change the report start year."""
    return validation.preview_new_years(
        read_store(spark, data_dir), read_table(spark, data_dir, FEED)
    )


def flag_leap_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct feed year with the leap year flag it would have in the year dimension."""
    return dimensions.flag_leap_years(
        read_table(spark, data_dir, FEED).select("year").distinct()
    )


def _read_valid_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.valid_rows(read_table(spark, data_dir, FEED))


def _register_members(
    spark: SparkSession, data_dir: str, level: HierarchyLevel
) -> DataFrame:
    warehouse = working_copy(
        spark, data_dir, [path_level.table for path_level in level.lineage]
    )
    write_id = warehouse.run(
        dimensions.register_members, _read_valid_feed(spark, data_dir), level
    )
    return geography.member_paths(
        warehouse.store, level, read_with_new_flag(warehouse, level.table, write_id)
    )
