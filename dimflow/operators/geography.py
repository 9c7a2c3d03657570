"""Resolve ids to names and names to ids in the continent, region and country hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.functions.measures import total_arrivals
from dimflow.operators.joins import fits_broadcast, lookup, prefilter_by_keys
from dimflow.scratch import materialize
from dimflow.store import Store
from dimflow.tables import COUNTRY, FLAT_VIEW, REGION, HierarchyLevel


def member_paths(
    store: Store, level: HierarchyLevel, members: DataFrame | None = None
) -> DataFrame:
    """Add ancestor ids and names to `members`, which defaults to the stored members of `level`."""
    members = store[level.table] if members is None else members
    if level.parent and not _fits_broadcast(store, level.parent):
        return lookup(
            members, member_paths(store, level.parent), [level.parent.id], "inner"
        )
    for ancestor in reversed(level.lineage[:-1]):
        members = members.join(F.broadcast(store[ancestor.table]), ancestor.id)
    return members


def with_geography(store: Store, facts: DataFrame) -> DataFrame:
    """Add the hierarchy ids and names for each row's `country_id`, shuffling `facts` at most once."""
    if _fits_broadcast(store, REGION):
        return member_paths(store, COUNTRY, facts.join(store.countries, "country_id"))
    return facts.join(member_paths(store, COUNTRY), "country_id")


def with_continent(store: Store, facts: DataFrame) -> DataFrame:
    """Add the `continent` for each row's `country_id`. Other geography columns may also be added.

    A country table too large to broadcast may still fit as bitmasks, one per continent and block of 64 ids, which
    avoids shuffling `facts`. Falls back to a regular join if the masks are also too large or collapse a duplicate id.
    """
    if fits_broadcast(facts) or fits_broadcast(store.countries):
        return with_geography(store, facts)
    block = F.shiftright("country_id", 6)
    bit = F.expr("shiftleft(1L, int(country_id & 63))")
    blocks = member_paths(store, COUNTRY).groupBy(block.alias("block"), "continent")
    masks = materialize(
        blocks.agg(F.bit_or(bit).alias("mask"), F.count("country_id").alias("n_ids"))
    )
    if not (
        fits_broadcast(masks) and masks.filter("bit_count(mask) != n_ids").isEmpty()
    ):
        return with_geography(store, facts)
    is_member = (block == F.col("block")) & (F.col("mask").bitwiseAND(bit) != 0)
    return facts.join(F.broadcast(masks), is_member).select(*facts.columns, "continent")


def flat_view(store: Store, facts: DataFrame | None = None) -> DataFrame:
    """Denormalize `facts` (the stored facts by default), replacing ids with names and adding the derived total.

    Extra columns that are not in the fact table schema are kept at the end.
    """
    facts = store.facts if facts is None else facts
    extra_cols = [
        name for name in facts.columns if name not in ("country_id", *FLAT_VIEW.columns)
    ]
    denormalized = with_geography(store, facts).withColumn("total", total_arrivals())
    return denormalized.select(*FLAT_VIEW.columns, *extra_cols)


def prune_store_by_names(
    store: Store, df: DataFrame, level: HierarchyLevel = COUNTRY
) -> Store:
    """Prune the dimensions down to `level`, keeping at least the members that flat rows in `df` can reference."""
    members = {
        lvl.table: prefilter_by_keys(store[lvl.table], df, lvl.name)
        for lvl in level.lineage
    }
    return store.with_tables(members)


def resolve_keys(store: Store, df: DataFrame) -> DataFrame:
    """Add the stored ids for each row's name path. An unknown name yields null ids at its level and below."""
    if _fits_broadcast(store, COUNTRY):
        return _resolve_by_level(store, df, COUNTRY)
    paths = resolve_paths(store, df.select(COUNTRY.path).distinct())
    return lookup(df, paths, COUNTRY.path)


def resolve_paths(
    store: Store, paths: DataFrame, level: HierarchyLevel = COUNTRY
) -> DataFrame:
    """Like `resolve_keys`, down to `level`, for input with one row per path."""
    store = prune_store_by_names(store, paths, level)
    if _fits_broadcast(store, level):
        return _resolve_by_level(store, paths, level)
    # Join on names to avoid skew: shuffling on the parent id would send all unknown parents to one task.
    paths = materialize(paths)
    for ancestor in level.lineage[:-1]:
        paths = lookup(paths, _ids_by_path(store, ancestor), ancestor.path)
    return paths.join(_ids_by_path(store, level), level.path, "left")


def with_country_id(store: Store, df: DataFrame) -> DataFrame:
    """Add only the stored `country_id` for each row's name path."""
    if _fits_broadcast(store, COUNTRY):
        return _resolve_by_level(store, df, COUNTRY).drop("continent_id", "region_id")
    return lookup(df, _ids_by_path(store, COUNTRY), COUNTRY.path)


def resolve_countries(store: Store, paths: DataFrame) -> DataFrame:
    """Like `with_country_id`, for input with one row per path."""
    return paths.join(_ids_by_path(store, COUNTRY), COUNTRY.path, "left")


def _fits_broadcast(store: Store, level: HierarchyLevel) -> bool:
    return all(fits_broadcast(store[lvl.table]) for lvl in level.lineage)


def _resolve_by_level(store: Store, df: DataFrame, level: HierarchyLevel) -> DataFrame:
    for lvl in level.lineage:
        df = df.join(F.broadcast(store[lvl.table]), list(lvl.table.natural_key), "left")
    return df


def _ids_by_path(store: Store, level: HierarchyLevel) -> DataFrame:
    return member_paths(store, level).select(*level.path, level.id)
