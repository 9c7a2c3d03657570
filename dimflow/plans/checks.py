"""Read-only dry runs and audits that preview a statement's effects and validate its input."""

from pyspark.sql import DataFrame, SparkSession

from dimflow import errors
from dimflow.functions import rules
from dimflow.functions.measures import total_arrivals
from dimflow.operators import batches, deleting, integrity, validation
from dimflow.operators.parsing import parse_lines
from dimflow.sources.inputs import read_store, read_table
from dimflow.tables import (
    DELETE_REQUESTS,
    DIRECT_FACTS,
    FEED,
    FEED_LINES,
    FLAT_ROW_TYPES,
)


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's first error, in the loader's validation order, and its warning flag."""
    feed = read_table(spark, data_dir, FEED)
    accepted_df = validation.new_facts(read_store(spark, data_dir), feed)
    return validation.validate_rows(feed, accepted_df).select(
        "row_id", "error", "warned"
    )


def validate_direct_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each id-keyed row's first error and whether it is accepted only because it bypasses the flat rules."""
    facts_df = read_table(spark, data_dir, DIRECT_FACTS)
    first_valid_df = validation.first_valid_per_key(
        read_store(spark, data_dir), facts_df
    )
    return validation.validate_facts(facts_df, first_valid_df).select(
        "row_id", "error", "bypasses_flat_rules"
    )


def preflight_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each batch would pass an atomic load into the current store, and count its rejected rows."""
    return batches.preflight(
        read_store(spark, data_dir), read_table(spark, data_dir, FEED)
    )


def parse_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input CSV line's status (parsed, skipped or malformed) and any parsed values."""
    return parse_lines(read_table(spark, data_dir, FEED_LINES)).select(
        "line_id", "status", *FLAT_ROW_TYPES
    )


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rule violation for each feed row, so the data provider can fix them all at once."""
    return validation.rule_violations(read_table(spark, data_dir, FEED))


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows with a negative measure."""
    return _read_violating_rows(spark, data_dir, errors.NEGATIVE_MEASURE).select(
        "row_id", "air", "sea"
    )


def check_total_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows whose computed total overflows a 32-bit integer."""
    overflow_df = _read_violating_rows(spark, data_dir, errors.TOTAL_OVERFLOW)
    return overflow_df.select(
        "row_id", "air", "sea", total_arrivals().alias("computed_total")
    )


def check_positive_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows with a year below 1."""
    return _read_violating_rows(spark, data_dir, errors.NON_POSITIVE_YEAR).select(
        "row_id", "year"
    )


def check_air_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows with air arrivals before 1903, the year of the first powered flight."""
    return _read_violating_rows(spark, data_dir, errors.AIR_BEFORE_1903).select(
        "row_id", "year", "air"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows with nulls in required columns, listing those columns."""
    null_columns = rules.null_columns(rules.REQUIRED_FLAT_COLUMNS).alias("null_columns")
    return _read_violating_rows(spark, data_dir, errors.NULL_REQUIRED).select(
        "row_id", null_columns
    )


def reconcile_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed row's supplied total with the sum of its measures."""
    return validation.reconcile_totals(read_table(spark, data_dir, FEED))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that occur more than once across the store and the feed."""
    return validation.duplicate_flat_keys(
        read_store(spark, data_dir), read_table(spark, data_dir, FEED)
    )


def feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with revised measures that a standard load would reject as duplicates."""
    return validation.conflicting_rows(
        read_store(spark, data_dir), read_table(spark, data_dir, FEED)
    )


def purge_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the cascading impact of each requested delete."""
    return deleting.delete_impact(
        read_store(spark, data_dir), read_table(spark, data_dir, DELETE_REQUESTS)
    )


def unused_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension members with no associated facts."""
    return integrity.unused_members(read_store(spark, data_dir))


def _read_violating_rows(spark: SparkSession, data_dir: str, code: str) -> DataFrame:
    return validation.rows_violating(read_table(spark, data_dir, FEED), code)
