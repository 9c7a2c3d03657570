"""Insert continents, regions, countries and years that have no facts yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow import errors
from dimflow.functions import rules
from dimflow.operators.dimensions import register_members, register_years
from dimflow.operators.geography import resolve_paths
from dimflow.operators.joins import union_all
from dimflow.operators.numbering import with_row_id
from dimflow.scratch import materialize
from dimflow.store import Change, Store
from dimflow.tables import COUNTRY, ENTRY_OUTCOMES, YEARS, Table

INSERTED = "INSERTED"


def extract_dimension_entries(feed: DataFrame) -> DataFrame:
    """Extract one entry per dimension from flat rows, ignoring measures. Each entry keeps its first `row_id`."""
    first_row_id = F.min("row_id").alias("row_id")
    relation = F.explode(F.lit([level.table.name for level in COUNTRY.lineage]))
    paths = (
        feed.groupBy(COUNTRY.path).agg(first_row_id).withColumn("relation", relation)
    )
    years = (
        feed.groupBy("year").agg(first_row_id).withColumn("relation", F.lit(YEARS.name))
    )
    return materialize(union_all([paths, years]))


def insert_members(store: Store, entries: DataFrame) -> Change:
    """Insert the distinct `entries`, parents first, and log each outcome under the entry's first `row_id`.

    An entry has its dimension name in `relation`, plus a name path or a year. It is rejected if a key column is
    null, its year is out of range, it already exists, or its parent is neither stored nor inserted in the same
    call. A new earliest year becomes the start of every report, even though it has no facts.
    """
    entries = with_row_id(entries)

    def deduplicate_entries(table: Table, key: list[str]) -> DataFrame:
        table_entries = entries.filter(F.col("relation") == table.name)
        return table_entries.groupBy("relation", *key).agg(
            F.min("row_id").alias("row_id")
        )

    def validate(
        rows: DataFrame, key: list[str], rejection_rules: rules.Rules
    ) -> DataFrame:
        outcome_rules = {
            errors.NULL_REQUIRED: rules.any_null(key),
            **rejection_rules,
            INSERTED: "true",
        }
        return materialize(
            rows.withColumn("outcome", rules.first_violation(outcome_rules))
        )

    is_inserted = F.col("outcome") == INSERTED
    year_rules = {
        errors.YEAR_OUT_OF_RANGE: f"year NOT BETWEEN 1 AND {rules.MAX_YEAR}",
        errors.DUPLICATE_KEY: "is_leap IS NOT NULL",
    }
    outcomes = [
        validate(
            deduplicate_entries(YEARS, ["year"]).join(store.years, "year", "left"),
            ["year"],
            year_rules,
        )
    ]
    change = register_years(store, outcomes[0].filter(is_inserted))
    for level in COUNTRY.lineage:
        staged_store = store.after(change)
        member_rules = {errors.DUPLICATE_KEY: f"{level.id} IS NOT NULL"}
        if level.parent:
            member_rules[errors.UNKNOWN_PARENT] = f"{level.parent.id} IS NULL"
        outcomes.append(
            validate(
                resolve_paths(
                    staged_store, deduplicate_entries(level.table, level.path), level
                ),
                level.path,
                member_rules,
            )
        )
        new_members = register_members(
            staged_store, outcomes[-1].filter(is_inserted), level
        ).added[level.table]
        change = change.then(Change.append({level.table: materialize(new_members)}))
    return change.then(Change.append({ENTRY_OUTCOMES: union_all(outcomes)}))
