"""Cascading deletes. Deletes cascade to children only: a parent or year left empty is retained."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.measures import sums, total_arrivals
from dimflow.operators.dimensions import max_assigned_ids
from dimflow.operators.geography import member_paths
from dimflow.operators.joins import lookup, materialize_if_large, union_all
from dimflow.store import Change, Store, YearScope, follow
from dimflow.tables import COUNTRY, DIMENSIONS, FACTS, LAST_IDS, YEARS, Table

Targets = Mapping[Table, DataFrame]


def requested_members(
    requests: DataFrame, dimensions: Iterable[Table] = DIMENSIONS
) -> Targets:
    """Return the keys to delete for each of `dimensions`. One request may target several members."""
    return {table: requests.select(*table.key) for table in dimensions}


def delete_where(store: Store, table: Table, condition: Column) -> Change:
    """Delete the rows of a store table for which `condition` is true, cascading to dependent rows."""
    if table is not FACTS:
        return delete_members(store, {table: store[table].filter(condition)})
    to_delete = store.facts.filter(condition)
    scope = YearScope.of(to_delete)
    return store.replace_facts(
        scope, store.facts_within(scope).filter(~condition.eqNullSafe(True)), to_delete
    )


def delete_members(store: Store, targets: Targets) -> Change:
    """Delete dimension members by key, cascading to their descendants and facts.

    Null, unknown, duplicate and nested keys have no additional effect. Deleting a year rewrites no facts, and
    deleting a country rewrites only the years in which it has facts.
    """
    keys = {table: df.select(*table.key).dropna() for table, df in targets.items()}
    year_change = _delete_years(store, keys[YEARS]) if YEARS in keys else Change()
    return year_change.then(_delete_geography(store.after(year_change), keys))


def _delete_years(store: Store, years: DataFrame) -> Change:
    scope = YearScope.named_by(years, store.years)
    if not scope.years:
        return Change()
    return Change.replace({YEARS: store.years.filter(~scope.covers_row())}).then(
        Change(cleared_years=scope.years)
    )


def _delete_geography(store: Store, keys: Targets) -> Change:
    deleted_ids = {}
    for level in COUNTRY.lineage:
        members = store[level.table]
        matches = (
            [members.join(keys[level.table], level.id, "left_semi")]
            if level.table in keys
            else []
        )
        if level.parent in deleted_ids:
            matches.append(
                lookup(
                    members, deleted_ids[level.parent], [level.parent.id], "left_semi"
                )
            )
        if (
            matches
            and not (
                ids := materialize_if_large(
                    union_all(matches).select(level.id).distinct()
                )
            ).isEmpty()
        ):
            deleted_ids[level] = ids
    if not deleted_ids:
        return Change()

    remaining = {
        level.table: store[level.table].join(ids, level.id, "left_anti")
        for level, ids in deleted_ids.items()
    }
    change = Change.replace(
        {**remaining, LAST_IDS: max_assigned_ids(store, list(deleted_ids))}
    )
    if COUNTRY not in deleted_ids:
        return change
    scope = YearScope.of(
        store.facts.join(deleted_ids[COUNTRY], "country_id", "left_semi")
    )
    return change.then(
        store.replace_facts(
            scope,
            follow(store.facts_within(scope), deleted_ids[COUNTRY]),
            deleted_ids[COUNTRY],
        )
    )


def delete_impact(store: Store, requests: DataFrame) -> DataFrame:
    """Report what a cascading delete of each requested member would remove on its own (dry run)."""
    level_keys = {**{level.name: level.id for level in COUNTRY.lineage}, "year": "year"}
    request_counts = (
        requests.select(
            "request_id",
            *[F.col(key).alias(level) for level, key in level_keys.items()],
        )
        .unpivot("request_id", list(level_keys), "level", "member_id")
        .dropna(subset="member_id")
        .groupBy("level", "member_id")
        .agg(F.count_distinct("request_id").alias("n_requests"))
    )
    metric_cols = ["n_regions", "n_countries", "n_facts", "total"]
    impact = union_all(
        [_geography_delete_impact(store), _year_delete_impact(store, requests)]
    )
    return (
        request_counts.join(
            impact.withColumn("found", F.lit(True)), ["level", "member_id"], "left"
        )
        .fillna({"found": False, **dict.fromkeys(metric_cols, 0)})
        .select("level", "member_id", "n_requests", "found", *metric_cols)
    )


def _fact_totals(facts: DataFrame, key: str) -> DataFrame:
    return facts.groupBy(key).agg(
        F.count("*").alias("n_facts"), F.sum(total_arrivals()).alias("total")
    )


def _year_delete_impact(store: Store, requests: DataFrame) -> DataFrame:
    years = store.years.join(
        _fact_totals(store.facts_in_years_of(requests), "year"), "year", "left"
    )
    return years.select(
        F.lit("year").alias("level"),
        F.col("year").alias("member_id"),
        "n_facts",
        "total",
    )


def _geography_delete_impact(store: Store) -> DataFrame:
    """Aggregate each member's metrics to its own level and every ancestor, scanning the facts once."""
    countries = (
        member_paths(store, COUNTRY)
        .join(_fact_totals(store.facts, "country_id"), "country_id", "left")
        .withColumn("n_countries", F.lit(1))
    )
    members = union_all(
        [countries, store.regions.withColumn("n_regions", F.lit(1)), store.continents]
    )
    metric_cols = ["n_regions", "n_countries", "n_facts", "total"]
    return (
        members.select(
            *metric_cols,
            *[F.col(level.id).alias(level.name) for level in COUNTRY.lineage],
        )
        .unpivot(metric_cols, COUNTRY.path, "level", "member_id")
        .dropna(subset="member_id")
        .groupBy("level", "member_id")
        .agg(*sums(*metric_cols))
    )
