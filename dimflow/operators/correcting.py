"""Statements that correct stored data: member names and parents, duplicate countries, and fact measures.

Each request succeeds or fails individually. All are validated against the store as it was before the statement,
and each is logged with its outcome.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow import errors
from dimflow.analytics.names import normalize_name, variant_groups
from dimflow.functions import rules
from dimflow.operators.dimensions import max_assigned_ids
from dimflow.operators.geography import member_paths
from dimflow.operators.joins import lookup, materialize_if_large, union_all
from dimflow.operators.loading import merge_facts
from dimflow.operators.matching import prune_store_by_ids
from dimflow.operators.numbering import with_row_id
from dimflow.scratch import materialize
from dimflow.store import Change, Store, YearScope, follow
from dimflow.tables import (
    CONFLICTING_YEARS,
    COUNTRIES,
    COUNTRY,
    FACT_CORRECTIONS,
    FACT_KEY,
    LAST_IDS,
    MERGE_OUTCOMES,
    REGION,
    REJECTED_FACTS,
    RENAME_OUTCOMES,
    REPARENT_OUTCOMES,
    HierarchyLevel,
    Table,
)

UNCHANGED = "UNCHANGED"
RENAMED = "RENAMED"
MOVED = "MOVED"


def rename_members(store: Store, requests: DataFrame) -> Change:
    """Update the `name` of members identified by (relation, member_id). Ids, parents and facts are unchanged.

    Only a member's latest request applies. It is rejected if the name is null, is already used by a sibling, or
    is also requested by a sibling with a smaller id.
    """
    requests = with_row_id(requests)
    updates = [
        _update_members(store, level, requests, "name", RENAMED, RENAME_OUTCOMES)
        for level in COUNTRY.lineage
    ]
    return Change.of_all(updates)


def reparent_members(store: Store, requests: DataFrame) -> Change:
    """Move regions and countries identified by (relation, member_id), with their descendants, to a new `parent_id`.

    Only a member's latest request applies. It is rejected if the parent does not exist, already has a child with
    this name, or is also requested by a same-named member with a smaller id. Parents left without children are kept.
    """
    requests = with_row_id(requests)
    updates = [
        _update_members(store, level, requests, "parent_id", MOVED, REPARENT_OUTCOMES)
        for level in (REGION, COUNTRY)
    ]
    return Change.of_all(updates)


def derive_rename_requests(store: Store, feed: DataFrame) -> DataFrame:
    """Build rename requests from the latest feed row matching a member's normalized name and exact ancestor names."""

    def build_requests(level: HierarchyLevel, paths: DataFrame) -> DataFrame:
        join_keys = [*level.path[:-1], "plain"]
        normalized_name = normalize_name(F.col(level.name))
        level_paths = (
            paths.dropna(subset=level.path)
            .groupBy(level.path)
            .agg(F.max("row_id").alias("row_id"))
        )
        latest = level_paths.withColumn("plain", normalized_name).groupBy(join_keys)
        latest = materialize(
            latest.agg(
                F.max("row_id").alias("row_id"),
                F.max_by(level.name, "row_id").alias("name"),
            )
        )
        members = lookup(
            member_paths(store, level).withColumn("plain", normalized_name),
            latest,
            join_keys,
            "inner",
        )
        return members.select("row_id", F.col(level.id).alias("member_id"), "name")

    return _derive_requests(feed, COUNTRY.lineage, build_requests)


def derive_reparent_requests(store: Store, feed: DataFrame) -> DataFrame:
    """Build reparent requests from the latest feed row with each member's name. Unknown parents get a null id."""

    def build_requests(level: HierarchyLevel, paths: DataFrame) -> DataFrame:
        parent = level.parent
        latest = paths.groupBy(level.name).agg(
            F.max(F.struct("row_id", *parent.path)).alias("row")
        )
        parents = member_paths(store, parent).select(
            *parent.path, F.col(parent.id).alias("parent_id")
        )
        latest = materialize(
            lookup(
                latest.select(level.name, "row.*"),
                materialize_if_large(parents),
                parent.path,
            )
        )
        members = lookup(store[level.table], latest, [level.name], "inner")
        return members.select("row_id", F.col(level.id).alias("member_id"), "parent_id")

    return _derive_requests(feed, [REGION, COUNTRY], build_requests)


def merge_variants(store: Store) -> Change:
    """Merge countries in the same region whose names differ only in case, whitespace or Unicode form.

    The country with the smallest id is kept and takes over the others' facts, with years and measures unchanged.
    A group is skipped if two of its countries have a fact in the same year, and the conflicting years are logged.
    """
    variants = variant_groups(store.countries)
    facts = materialize(
        store.facts.join(variants, "country_id").select(*FACT_KEY, "keeper_id")
    )
    conflicts = materialize(
        facts.groupBy("keeper_id", "year")
        .agg(F.count("*").alias("n_facts"))
        .filter("n_facts > 1")
    )
    rejected_groups = materialize_if_large(
        conflicts.select("keeper_id", F.lit(True).alias("refused")).distinct()
    )
    outcomes = lookup(variants, rejected_groups, ["keeper_id"]).fillna(
        {"refused": False}
    )

    merged_ids = outcomes.filter("NOT refused AND country_id != keeper_id").select(
        "country_id"
    )
    key_mapping = facts.join(merged_ids, "country_id", "left_semi").withColumnRenamed(
        "keeper_id", "new_country_id"
    )
    scope = YearScope.of(key_mapping)
    replacements = {
        COUNTRIES: store.countries.join(merged_ids, "country_id", "left_anti"),
        LAST_IDS: max_assigned_ids(store, [COUNTRY]),
    }
    return (
        Change.replace(replacements)
        .then(
            store.replace_facts(
                scope, follow(store.facts_within(scope), key_mapping), key_mapping
            )
        )
        .then(Change.append({MERGE_OUTCOMES: outcomes, CONFLICTING_YEARS: conflicts}))
    )


def correct_facts(store: Store, corrections: DataFrame) -> Change:
    """Update `air` and `sea` of stored facts from id-keyed `corrections`, in `row_id` order. No facts are inserted.

    A row that matches no fact, or has a null or negative measure, is quarantined. Only years in which a measure
    actually changes are rewritten.
    """
    corrections = with_row_id(corrections)
    measure_rules = {
        code: rules.FACT_RULES[code]
        for code in (errors.NULL_REQUIRED, errors.NEGATIVE_MEASURE)
    }
    valid_row_id = F.when(rules.passes_rules(measure_rules), F.col("row_id"))
    latest_per_key = corrections.groupBy(FACT_KEY).agg(
        *[F.max_by(name, valid_row_id).alias(name) for name in ("air", "sea")],
        F.count(valid_row_id).alias("n_applied"),
        F.count_if(valid_row_id.isNull()).alias("n_refused"),
    )
    stored = prune_store_by_ids(store, corrections).facts.selectExpr(
        *FACT_KEY, "air AS stored_air", "sea AS stored_sea"
    )
    deltas = {
        f"{name}_change": F.expr(f"coalesce(bigint({name}) - stored_{name}, 0)")
        for name in ("air", "sea")
    }
    matched = materialize(latest_per_key.join(stored, FACT_KEY).withColumns(deltas))

    error = rules.first_violation(
        {errors.NO_SUCH_FACT: "n_applied IS NULL", **measure_rules}
    )
    validated = lookup(
        corrections, matched.select(*FACT_KEY, "n_applied"), FACT_KEY
    ).withColumn("error", error)
    changed = matched.filter("air_change != 0 OR sea_change != 0")
    logs = {
        FACT_CORRECTIONS: matched,
        REJECTED_FACTS: validated.filter("error IS NOT NULL"),
    }
    return merge_facts(store, changed, replacing=changed).then(Change.append(logs))


def _derive_requests(
    feed: DataFrame,
    levels: list[HierarchyLevel],
    build_requests: Callable[[HierarchyLevel, DataFrame], DataFrame],
) -> DataFrame:
    """Build requests for each level. The feed is scanned once and deduplicated to the latest row per name path."""
    paths = materialize(feed.groupBy(COUNTRY.path).agg(F.max("row_id").alias("row_id")))
    requests = (
        build_requests(level, paths).withColumn("relation", F.lit(level.table.name))
        for level in levels
    )
    return materialize(union_all(requests))


def _update_members(
    store: Store,
    level: HierarchyLevel,
    requests: DataFrame,
    value_col: str,
    success_outcome: str,
    log_table: Table,
) -> Change:
    """Set each member's name or parent to `value_col` of its latest request, if the natural key stays unique."""
    members = store[level.table]
    natural_key = list(level.table.natural_key)
    target_col = level.name if value_col == "name" else level.parent.id
    latest = requests.filter(F.col("relation") == level.table.name).groupBy(
        "relation", "member_id"
    )
    latest = latest.agg(
        F.max("row_id").alias("row_id"), F.max_by(value_col, "row_id").alias(value_col)
    )
    proposed = latest.join(
        members.withColumnRenamed(target_col, "present"),
        F.col("member_id") == F.col(level.id),
        "left",
    )
    proposed = materialize(proposed.withColumn(target_col, F.col(value_col)))

    first_requesters = proposed.groupBy(natural_key).agg(
        F.min(level.id).alias("first_asker")
    )
    key_owners = materialize_if_large(
        first_requesters.join(
            members.withColumnRenamed(level.id, "holder"), natural_key, "left"
        )
    )
    validated = lookup(proposed, key_owners, natural_key)
    value_rules = {errors.NULL_REQUIRED: "name IS NULL"}
    if value_col != "name":
        validated = lookup(
            validated,
            store[level.parent.table].selectExpr(target_col, "true AS is_known"),
            [target_col],
        )
        value_rules = {errors.UNKNOWN_PARENT: "is_known IS NULL"}
    outcome_rules = {
        errors.UNKNOWN_MEMBER: "present IS NULL",
        UNCHANGED: f"present = {target_col}",
        **value_rules,
        errors.DUPLICATE_NAME: "holder IS NOT NULL OR first_asker < member_id",
        success_outcome: "true",
    }
    validated = materialize(
        validated.withColumn("outcome", rules.first_violation(outcome_rules))
    )

    accepted = level.table.conform(
        validated.filter(F.col("outcome") == success_outcome)
    )
    updated = members.join(
        accepted.select(level.id), level.id, "left_anti"
    ).unionByName(accepted)
    return Change.replace({level.table: updated}).then(
        Change.append({log_table: validated})
    )
