"""Validate incoming rows against row-level rules, each other and the store, without modifying the store.

For each key, a stored fact takes precedence; otherwise the earliest valid row is kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow import errors
from dimflow.files import DENSE_PARQUET
from dimflow.functions import rules
from dimflow.functions.measures import sums, total_arrivals
from dimflow.operators.dimensions import flag_leap_years
from dimflow.operators.geography import flat_view, with_country_id, with_geography
from dimflow.operators.joins import lookup, union_all
from dimflow.operators.matching import (
    prune_store_for_feed,
    prune_store_by_ids,
    first_per_key,
    match_by_id,
    match_by_name,
    match_facts,
    match_rows,
    deduplicate_facts,
)
from dimflow.scratch import materialize
from dimflow.store import Store
from dimflow.tables import (
    COUNTRY,
    FACT_KEY,
    FACTS,
    FLAT_KEY,
    FLAT_ROW_TYPES,
    REJECTED_ROWS,
)

_KEY_RULES: rules.Rules = {
    errors.DUPLICATE_KEY: "is_stored",
    errors.UNKNOWN_COUNTRY: "NOT is_known",
}


def valid_rows(feed: DataFrame) -> DataFrame:
    """Return the flat rows that pass all row-level rules."""
    return feed.filter(rules.passes_rules(rules.FLAT_RULES))


def rows_violating(feed: DataFrame, error_code: str) -> DataFrame:
    """Return the flat rows that violate the given rule, regardless of any other violations."""
    return feed.filter(rules.violates_any(rules.FLAT_RULES, error_code))


def rule_violations(feed: DataFrame) -> DataFrame:
    """Return one row per flat row and violated rule, listing the null columns for `NULL_REQUIRED`."""
    invalid_df = feed.filter(~rules.passes_rules(rules.FLAT_RULES))
    violations_df = invalid_df.withColumn(
        "rule", F.explode(rules.all_violations(rules.FLAT_RULES))
    )
    null_columns = F.when(
        F.col("rule") == errors.NULL_REQUIRED,
        rules.null_columns(rules.REQUIRED_FLAT_COLUMNS),
    )
    return violations_df.select("row_id", "rule", null_columns.alias("null_columns"))


def reconcile_totals(feed: DataFrame) -> DataFrame:
    """Compare each row's supplied total with the recomputed total."""
    return feed.select(
        "row_id",
        "total",
        total_arrivals().alias("computed_total"),
        (F.col("total") - total_arrivals()).alias("difference"),
        rules.total_mismatch().alias("total_mismatch"),
    )


def total_warnings(feed: DataFrame) -> DataFrame:
    """Return the rows that trigger a load warning. A mismatched total never rejects a row and is never stored."""
    return reconcile_totals(feed.filter(rules.total_warning()))


def new_facts(
    store: Store, feed: DataFrame, row_rules: rules.Rules = rules.FLAT_RULES
) -> DataFrame:
    """Return the flat rows a load would insert, with `country_id` for stored countries and the name path otherwise.

    A single aggregation over the incoming rows and stored keys finds each key's first row and whether the key exists.
    """
    valid_df = feed.filter(rules.passes_rules(row_rules)).select(
        "row_id", *FLAT_KEY, "air", "sea"
    )
    pruned_store = prune_store_for_feed(store, valid_df)
    names = {name: F.when(F.isnull("country_id"), F.col(name)) for name in COUNTRY.path}
    df = union_all(
        [
            with_country_id(pruned_store, valid_df).withColumns(names),
            pruned_store.facts.select(FACT_KEY),
        ]
    )
    deduplicated_df = first_per_key(
        df, ["country_id", *FLAT_KEY], F.expr("count(*) = count(row_id) AS is_free")
    )
    return deduplicated_df.filter("is_free").select(
        "row_id", *FLAT_KEY, "air", "sea", "country_id"
    )


def accepted_rows(store: Store, feed: DataFrame) -> DataFrame:
    """Return `new_facts` with the name path also populated for stored countries."""
    accepted_df = materialize(new_facts(store, feed))
    enriched_df = with_geography(store, accepted_df.drop(*COUNTRY.path)).select(
        accepted_df.columns
    )
    return enriched_df.union(accepted_df.filter("country_id IS NULL"))


def validate_rows(
    feed: DataFrame, accepted_df: DataFrame, row_rules: rules.Rules = rules.FLAT_RULES
) -> DataFrame:
    """Add each flat row's first `error` (null for rows in `accepted_df`) and a `warned` flag."""
    validated_df = feed.withColumns(
        {"error": rules.first_violation(row_rules), "warned": rules.total_warning()}
    )
    flagged_df = validated_df.join(
        accepted_df.select("row_id", F.lit(True).alias("is_accepted")), "row_id", "left"
    )
    duplicate_error = F.when(F.col("is_accepted").isNull(), errors.DUPLICATE_KEY)
    return flagged_df.withColumn("error", F.coalesce("error", duplicate_error)).select(
        validated_df.columns
    )


def split_rows(
    store: Store,
    feed: DataFrame,
    countries_df: DataFrame,
    row_rules: rules.Rules = rules.FLAT_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Split the feed into facts to insert, with their `row_id`, and rejected flat rows, with their first `error`.

    `countries_df` maps the name path of every valid row to its existing or newly assigned id.
    """
    df = feed.select("row_id", *FLAT_ROW_TYPES)
    valid_df = df.filter(rules.passes_rules(row_rules))
    invalid_df = df.filter(~rules.passes_rules(row_rules))
    # Only quarantined rows need the supplied total. Its difference from air + sea is usually 0, so it compresses well.
    valid_df = valid_df.withColumn("excess", F.col("total") - total_arrivals()).drop(
        "total"
    )
    matched_df = match_rows(
        valid_df,
        countries_df,
        store.facts.select(FACT_KEY),
        first_row_id=F.min("row_id"),
    )

    is_accepted = F.expr("row_id <=> first_row_id AND NOT is_stored")
    quarantine_cols = [
        F.when(~is_accepted, F.col(name)).alias(name)
        for name in (*COUNTRY.path, "excess")
    ]
    flagged_df = matched_df.select(
        "row_id",
        *FACTS.columns,
        "is_repeated",
        is_accepted.alias("wins"),
        *quarantine_cols,
    )
    validated_df = materialize(flagged_df, **DENSE_PARQUET).withColumn(
        "total", F.col("excess") + total_arrivals()
    )
    duplicates_df = REJECTED_ROWS.conform(
        validated_df.filter("NOT wins").withColumn("error", F.lit(errors.DUPLICATE_KEY))
    )
    return (
        deduplicate_facts(validated_df.filter("wins")).select("row_id", *FACTS.columns),
        invalid_df.withColumn("error", rules.first_violation(row_rules)).unionByName(
            duplicates_df
        ),
    )


def split_facts(store: Store, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split id-keyed rows into facts to insert and rejected rows, as `split_rows` does for flat rows."""
    pruned_store = prune_store_by_ids(
        store, df.filter(rules.passes_rules(rules.FACT_RULES))
    )
    df = df.select("row_id", *FACTS.columns)
    valid_df = df.filter(rules.passes_rules(rules.FACT_RULES))
    invalid_df = df.filter(~rules.passes_rules(rules.FACT_RULES))
    matched_df = match_facts(pruned_store, valid_df, first_row_id=F.min("row_id"))

    duplicate_error = F.when(
        F.col("row_id") != F.col("first_row_id"), errors.DUPLICATE_KEY
    )
    error = F.coalesce(rules.first_violation(_KEY_RULES), duplicate_error)
    validated_df = materialize(
        matched_df.select(*df.columns, "is_repeated", error.alias("error")),
        **DENSE_PARQUET,
    )
    rejected_df = validated_df.filter("error IS NOT NULL").drop("is_repeated")
    return (
        deduplicate_facts(validated_df.filter("error IS NULL")).select(df.columns),
        invalid_df.withColumn(
            "error", rules.first_violation(rules.FACT_RULES)
        ).unionByName(rejected_df),
    )


def valid_facts(store: Store, df: DataFrame) -> DataFrame:
    """Return the id-keyed rows that pass all row-level rules and reference a stored country."""
    valid_df = df.filter(rules.passes_rules(rules.FACT_RULES))
    return lookup(
        valid_df, store.countries.select("country_id"), ["country_id"], "left_semi"
    )


def first_valid_per_key(store: Store, df: DataFrame) -> DataFrame:
    """Return the first valid id-keyed row per key, with a `key_error` if the key exists or its country is unknown."""
    valid_df = df.filter(rules.passes_rules(rules.FACT_RULES))
    first_df = first_per_key(valid_df, FACT_KEY)
    key_error = rules.first_violation(_KEY_RULES)
    return match_by_id(prune_store_by_ids(store, valid_df), first_df).select(
        *first_df.columns, key_error.alias("key_error")
    )


def validate_facts(df: DataFrame, first_valid_df: DataFrame) -> DataFrame:
    """Add each id-keyed row's first `error`, and flag accepted rows that a flat load would reject."""
    keys_df = first_valid_df.select(
        *FACT_KEY, F.col("row_id").alias("first_row_id"), "key_error"
    )
    error = F.coalesce(
        rules.first_violation(rules.FACT_RULES),
        "key_error",
        F.when(F.col("row_id") != F.col("first_row_id"), errors.DUPLICATE_KEY),
    )
    violates_flat_rules = rules.violates_any(
        rules.FLAT_RULES, errors.AIR_BEFORE_1903, errors.TOTAL_OVERFLOW
    )
    validated_df = lookup(df, keys_df, FACT_KEY).select(
        *df.columns, error.alias("error")
    )
    return validated_df.withColumn(
        "bypasses_flat_rules", F.isnull("error") & violates_flat_rules
    )


def conflicting_rows(store: Store, feed: DataFrame) -> DataFrame:
    """Return valid rows that a load would reject as duplicates but whose measures differ from the retained record."""
    valid_df = valid_rows(feed).select("row_id", *FLAT_KEY, "air", "sea")
    retained_df = match_by_name(
        prune_store_for_feed(store, valid_df), first_per_key(valid_df, FLAT_KEY)
    ).select(
        *FLAT_KEY,
        F.when(~F.col("is_stored"), F.col("row_id")).alias("kept_row_id"),
        F.coalesce("stored_air", "air").cast("long").alias("kept_air"),
        F.coalesce("stored_sea", "sea").cast("long").alias("kept_sea"),
    )
    changes_df = lookup(valid_df, retained_df, FLAT_KEY, "inner").select(
        "row_id",
        "kept_row_id",
        (F.col("air") - F.col("kept_air")).alias("air_change"),
        (F.col("sea") - F.col("kept_sea")).alias("sea_change"),
    )
    return changes_df.filter("air_change != 0 OR sea_change != 0")


def duplicate_flat_keys(store: Store, feed: DataFrame) -> DataFrame:
    """Return duplicate keys across the stored facts and the feed, including invalid rows.

    `n_versions` counts a key's distinct measures: 1 means exact duplicates, more means a conflict.
    """
    stored_df = flat_view(prune_store_for_feed(store, feed)).select(
        *FLAT_KEY, "air", "sea"
    )
    incoming_df = feed.dropna(subset=FLAT_KEY).select(*FLAT_KEY, "air", "sea", "row_id")
    versions_df = (
        union_all([stored_df, incoming_df])
        .groupBy(*FLAT_KEY, "air", "sea")
        .agg(
            F.count_if(F.col("row_id").isNull()).alias("n_stored"),
            F.count("row_id").alias("n_feed"),
            F.min("row_id").alias("first_row_id"),
        )
    )
    key_counts_df = versions_df.groupBy(FLAT_KEY).agg(
        *sums("n_stored", "n_feed"),
        F.count("*").alias("n_versions"),
        F.min("first_row_id").alias("first_row_id"),
    )
    return key_counts_df.filter("n_stored + n_feed > 1")


def preview_new_years(store: Store, feed: DataFrame) -> DataFrame:
    """Return feed years missing from the year dimension, flagging those that would move every report's start year."""
    new_years_df = (
        feed.dropna(subset="year")
        .groupBy("year")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(rules.passes_rules(rules.FLAT_RULES)).alias("n_valid"),
        )
        .join(store.years, "year", "left_anti")
    )
    is_earlier = F.coalesce(
        F.col("year") < store.years.agg(F.min("year")).scalar(), F.lit(True)
    )
    return flag_leap_years(new_years_df).withColumn(
        "moves_report_start", (F.col("n_valid") > 0) & is_earlier
    )
