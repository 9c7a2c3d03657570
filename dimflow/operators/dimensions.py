"""Get-or-create for dimension members. Stored members never change and ids are never reused."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.functions.years import is_leap_year
from dimflow.operators.geography import resolve_paths
from dimflow.operators.joins import lookup, materialize_if_large, union_all
from dimflow.operators.numbering import with_position
from dimflow.scratch import materialize
from dimflow.store import Change, Store
from dimflow.tables import COUNTRIES, COUNTRY, LAST_IDS, REGION, YEARS, HierarchyLevel


def flag_leap_years(years: DataFrame) -> DataFrame:
    return years.withColumn("is_leap", is_leap_year())


def unregistered_years(store: Store, rows: DataFrame) -> DataFrame:
    """Return the distinct years in `rows` that are missing from the year dimension."""
    return (
        rows.select("year").dropna().distinct().join(store.years, "year", "left_anti")
    )


def register_years(store: Store, facts: DataFrame) -> Change:
    """Insert each new year in `facts` with its leap year flag. Gaps between years are not filled."""
    return Change.append({YEARS: flag_leap_years(unregistered_years(store, facts))})


def max_assigned_ids(store: Store, levels: Sequence[HierarchyLevel]) -> DataFrame:
    """Return the highest id ever assigned at each of `levels`, including ids of deleted members."""
    return (
        _assigned_ids(store, levels)
        .groupBy("relation")
        .agg(F.max("last_id").alias("last_id"))
    )


def register_members(
    store: Store, rows: DataFrame, down_to: HierarchyLevel = COUNTRY
) -> Change:
    """Create any missing members referenced by valid flat `rows`, including their parents."""
    return _link_to_parents(new_members(store, rows, down_to))


def register_missing_countries(
    store: Store, rows: DataFrame
) -> tuple[Change, DataFrame]:
    """Create members for `rows` with a null `country_id`, and fill in the new ids."""
    unresolved = rows.filter("country_id IS NULL").drop("country_id")
    members = new_members(store, unresolved)
    resolved = unresolved.join(
        members[COUNTRY].select(*COUNTRY.path, "country_id"), COUNTRY.path
    )
    return _link_to_parents(members), rows.filter("country_id IS NOT NULL").unionByName(
        resolved
    )


def register_country_paths(
    store: Store, countries: DataFrame
) -> tuple[Change, DataFrame]:
    """Create members for `countries` with no resolved id, and return the change and every name path with its id.

    `countries` must have one row per path, with its first `row_id`, so only regions are grouped and looked up here.
    """
    unresolved = countries.filter("country_id IS NULL")
    regions = materialize(_resolve_distinct_paths(store, unresolved, REGION).distinct())
    missing = unresolved.selectExpr(
        f"'{COUNTRIES.name}' AS relation", *COUNTRY.path, "row_id AS first_row_id"
    )
    members = _assign_new_ids(
        store,
        union_all([missing, _find_missing_members(regions, REGION)]),
        COUNTRY.lineage,
    )
    new_countries = members.pop(COUNTRY)

    parents = union_all(
        [regions.filter("region_id IS NOT NULL"), members[REGION]]
    ).select(*REGION.path, "region_id")
    country_change = Change.append(
        {COUNTRIES: lookup(new_countries, materialize_if_large(parents), REGION.path)}
    )
    ids = union_all([countries.filter("country_id IS NOT NULL"), new_countries]).select(
        *COUNTRY.path, "country_id"
    )
    return _link_to_parents(members).then(country_change), ids


def new_members(
    store: Store, rows: DataFrame, down_to: HierarchyLevel = COUNTRY
) -> dict[HierarchyLevel, DataFrame]:
    """Return the name paths in `rows` missing from the store, per level, each with its `first_row_id` and new id.

    Ids continue from the level's last assigned id without gaps, in order of first occurrence,
    regardless of input partitioning. All levels are numbered in one pass.
    """
    return _assign_new_ids(
        store,
        _find_missing_members(_resolve_distinct_paths(store, rows, down_to), down_to),
        down_to.lineage,
    )


def _assign_new_ids(
    store: Store, missing: DataFrame, levels: Sequence[HierarchyLevel]
) -> dict[HierarchyLevel, DataFrame]:
    numbered = with_position(missing, ["relation", "first_row_id"])
    per_level = union_all(
        [numbered.select("relation", "position"), _assigned_ids(store, levels)]
    ).groupBy("relation")
    id_offsets = dict(
        per_level.agg(F.expr("coalesce(max(last_id), 0) + 1 - min(position)")).collect()
    )

    def assign_level_ids(level: HierarchyLevel) -> DataFrame:
        id_expr = f"position + {id_offsets.get(level.table.name) or 0} AS {level.id}"
        members = numbered.filter(f"relation = '{level.table.name}'")
        return members.selectExpr(
            *level.path, "first_row_id", id_expr, "stored_parent_id"
        )

    return {level: assign_level_ids(level) for level in levels}


def _assigned_ids(store: Store, levels: Sequence[HierarchyLevel]) -> DataFrame:
    def select_current_ids(level: HierarchyLevel) -> DataFrame:
        return store[level.table].selectExpr(
            f"'{level.table.name}' AS relation", f"{level.id} AS last_id"
        )

    return union_all([*map(select_current_ids, levels), store[LAST_IDS]])


def _resolve_distinct_paths(
    store: Store, rows: DataFrame, down_to: HierarchyLevel
) -> DataFrame:
    return resolve_paths(
        store,
        rows.groupBy(down_to.path).agg(F.min("row_id").alias("first_row_id")),
        down_to,
    )


def _find_missing_members(paths: DataFrame, down_to: HierarchyLevel) -> DataFrame:
    def build_candidate_struct(level: HierarchyLevel) -> str:
        fields = [
            f"'{level.table.name}' AS relation",
            *[
                name if name in level.path else f"NULL AS {name}"
                for name in down_to.path
            ],
            f"CAST({level.parent.id if level.parent else 'NULL'} AS BIGINT) AS stored_parent_id",
            f"{level.id} IS NULL AS is_missing",
        ]
        return f"struct({', '.join(fields)})"

    return (
        paths.selectExpr(
            "first_row_id",
            f"inline(array({', '.join(map(build_candidate_struct, down_to.lineage))}))",
        )
        .filter("is_missing")
        .groupBy("relation", *down_to.path, "stored_parent_id")
        .agg(F.min("first_row_id").alias("first_row_id"))
    )


def _link_to_parents(members: Mapping[HierarchyLevel, DataFrame]) -> Change:
    def with_parent_id(level: HierarchyLevel) -> DataFrame:
        if not (parent := level.parent):
            return members[level]
        rows = lookup(
            members[level], members[parent].select(*parent.path, parent.id), parent.path
        )
        return rows.withColumn(parent.id, F.coalesce("stored_parent_id", parent.id))

    return Change.append({level.table: with_parent_id(level) for level in members})
