"""Load batches in order, each one atomically.

A batch fails if any of its rows is invalid, duplicates a key within the batch, or has a key that is already
stored or was loaded by an earlier committed batch. A failed batch loads nothing, so it never blocks a
later one. Only that last condition depends on order, and only for keys claimed by multiple batches,
so all other checks run on all batches at once. A claim is a batch's request to insert a given key.
"""

import math
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.errors import DUPLICATE_KEY
from dimflow.functions import rules
from dimflow.functions.measures import sums, total_arrivals
from dimflow.operators import validation
from dimflow.operators.components import connected_components
from dimflow.operators.dimensions import register_missing_countries, register_years
from dimflow.operators.joins import lookup, materialize_if_large, union_all
from dimflow.operators.matching import (
    prune_store_for_feed,
    first_per_key,
    match_by_name,
    match_rows,
    resolve_country_paths,
)
from dimflow.operators.numbering import with_position
from dimflow.scratch import materialize
from dimflow.store import Change, Store
from dimflow.tables import (
    BATCH_OUTCOMES,
    COUNTRY,
    FACT_KEY,
    FACTS,
    FLAT_KEY,
    TOTAL_WARNINGS,
)

MAX_SEQUENTIAL_CLAIMS = 100_000


def preflight(store: Store, feed: DataFrame) -> DataFrame:
    """Validate each batch independently against the store; report whether it would commit and how many rows fail."""
    row_counts = feed.groupBy("batch_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~rules.passes_rules(rules.FLAT_RULES)).alias("n_invalid"),
    )
    rows = validation.valid_rows(feed).select("row_id", "batch_id", *FLAT_KEY)
    keys = match_by_name(
        prune_store_for_feed(store, rows), rows.select(FLAT_KEY).distinct()
    )
    stored_keys = materialize(keys.filter("is_stored").select(*FLAT_KEY, "is_stored"))
    key_counts = (
        lookup(rows, stored_keys, FLAT_KEY)
        .groupBy("batch_id", *FLAT_KEY, "is_stored")
        .count()
    )
    outcomes = key_counts.select(
        "batch_id",
        F.when(F.col("is_stored"), F.col("count")).alias("n_stored"),
        F.when(F.col("is_stored").isNull(), 1).alias("n_loadable"),
        F.when(F.col("is_stored").isNull(), F.col("count") - 1).alias("n_repeated"),
    )
    return (
        union_all([row_counts, outcomes])
        .groupBy("batch_id")
        .agg(*sums("n_rows", "n_invalid", "n_stored", "n_loadable", "n_repeated"))
        .withColumn("would_commit", F.col("n_loadable") == F.col("n_rows"))
    )


def load_batches(store: Store, feed: DataFrame) -> Change:
    """Load the batches of `feed` in `batch_id` order, and log each batch's outcome and first error."""
    keyed_rows = materialize(_resolve_row_keys(store, feed))
    duplicates = keyed_rows.filter("key_id IS NOT NULL")
    claims = materialize(
        duplicates.groupBy("batch_id", "key_id", "is_contested").agg(
            F.min("row_id").alias("row_id")
        )
    )
    batch_errors = materialize(
        _first_error_per_batch(_find_failing_rows(feed, keyed_rows, claims))
    )
    conflicting_claims = claims.filter("is_contested")
    eligible_claims = lookup(
        conflicting_claims, batch_errors.select("batch_id"), ["batch_id"], "left_anti"
    )
    granted = resolve_key_conflicts(eligible_claims.select("batch_id", "key_id"))

    # Also check batches that already failed, because a key conflict may be their first error.
    key_owners = materialize(granted.withColumnRenamed("batch_id", "holder"))
    blocked = lookup(conflicting_claims, key_owners, ["key_id"], "inner").filter(
        "holder < batch_id"
    )
    batch_errors = _first_error_per_batch(
        union_all([batch_errors, blocked.withColumn("error", F.lit(DUPLICATE_KEY))])
    )
    outcomes = materialize(_summarize_batch_outcomes(feed, batch_errors))

    committed = outcomes.filter("committed").select("batch_id")
    loaded = materialize(
        lookup(keyed_rows.filter("NOT is_stored"), committed, ["batch_id"], "left_semi")
    )
    deduped = first_per_key(
        loaded.filter("key_id IS NOT NULL"), ["country_id", *FLAT_KEY]
    )
    accepted = loaded.filter("key_id IS NULL").select(deduped.columns).union(deduped)
    member_change, facts = register_missing_countries(store, accepted)
    appends = {
        FACTS: facts,
        BATCH_OUTCOMES: outcomes,
        TOTAL_WARNINGS: validation.total_warnings(feed),
    }
    return member_change.then(register_years(store, loaded)).then(
        Change.append(appends)
    )


def _resolve_row_keys(store: Store, feed: DataFrame) -> DataFrame:
    """Return the valid rows with `is_stored`, plus `country_id` for stored countries or the name path for new ones.

    `key_id` is set only for new keys that appear in multiple rows. `is_contested` is true if those rows
    belong to more than one batch.
    """
    rows = validation.valid_rows(feed).select(
        "row_id", "batch_id", *FLAT_KEY, "air", "sea"
    )
    pruned_store = prune_store_for_feed(store, rows)
    aggregates = {
        "first_row_id": F.min("row_id"),
        "first_batch": F.min("batch_id"),
        "last_batch": F.max("batch_id"),
    }
    return match_rows(
        rows,
        resolve_country_paths(pruned_store, rows),
        pruned_store.facts.select(FACT_KEY),
        **aggregates,
    ).select(
        "row_id",
        "batch_id",
        *FACTS.columns,
        *[
            F.when(F.isnull("country_id"), F.col(name)).alias(name)
            for name in COUNTRY.path
        ],
        "is_stored",
        F.expr("if(is_repeated AND NOT is_stored, first_row_id, NULL) AS key_id"),
        F.expr("first_batch < last_batch AS is_contested"),
    )


def _find_failing_rows(
    feed: DataFrame, keyed_rows: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return rows that fail regardless of other batches: invalid, already stored, or duplicates within a batch."""
    invalid = feed.filter(~rules.passes_rules(rules.FLAT_RULES)).withColumn(
        "error", rules.first_violation(rules.FLAT_RULES)
    )
    batch_duplicates = keyed_rows.filter("key_id IS NOT NULL").join(
        claims.select("row_id"), "row_id", "left_anti"
    )
    duplicates = (
        keyed_rows.filter("is_stored")
        .unionByName(batch_duplicates)
        .withColumn("error", F.lit(DUPLICATE_KEY))
    )
    return union_all(
        rows.select("batch_id", "row_id", "error") for rows in (invalid, duplicates)
    )


def _first_error_per_batch(errors: DataFrame) -> DataFrame:
    return errors.groupBy("batch_id").agg(
        F.min("row_id").alias("row_id"), F.min_by("error", "row_id").alias("error")
    )


def _summarize_batch_outcomes(feed: DataFrame, batch_errors: DataFrame) -> DataFrame:
    batch_totals = feed.groupBy("batch_id").agg(
        F.count("*").alias("n_rows"), F.sum(total_arrivals()).alias("total")
    )
    is_committed = F.count("error") == 0
    return (
        union_all([batch_totals, batch_errors])
        .groupBy("batch_id")
        .agg(
            *sums("n_rows"),
            is_committed.alias("committed"),
            F.min("row_id").alias("failed_row_id"),
            F.min("error").alias("error"),
            F.when(is_committed, F.sum("total")).otherwise(0).alias("loaded_total"),
        )
    )


def _fully_contained_batches(rows: DataFrame, subset: DataFrame) -> DataFrame:
    """Return the batches whose `rows` are all in `subset`, comparing row counts to avoid a join."""
    signed_counts = [
        df.select("batch_id", F.lit(sign).alias("n"))
        for df, sign in [(rows, 1), (subset, -1)]
    ]
    return (
        union_all(signed_counts)
        .groupBy("batch_id")
        .agg(*sums("n"))
        .filter("n = 0")
        .select("batch_id")
    )


def resolve_key_conflicts(
    claims: DataFrame, walk_size: int = MAX_SEQUENTIAL_CLAIMS
) -> DataFrame:
    """Return the (batch_id, key_id) `claims` of batches whose keys are all available when processed in order.

    A parallel pass accepts every batch that is the earliest for all of its keys and rejects those that conflict
    with it. This resolves most batches, including the many competing for a hot key, but only the head of a chain
    of overlapping batches. Once a pass no longer halves the pending claims, the rest are split into conflict
    sets that share no keys, and each set is scanned sequentially, in parallel with the others. A scan handles at
    most `walk_size` claims per set; the remainder returns to the parallel passes until all claims are resolved.
    """
    results = [claims.limit(0)]
    claims = materialize(claims)
    n_pending, n_previous = claims.count(), math.inf
    while n_pending:
        if n_pending <= n_previous / 2:
            granted = lookup(
                claims,
                materialize_if_large(_find_unblocked_batches(claims)),
                ["batch_id"],
                "left_semi",
            )
            n_previous = n_pending
        else:
            earliest_claims, claims = _split_conflict_sets(
                with_conflict_set(claims), walk_size
            )
            sorted_claims = earliest_claims.repartition(
                "conflict_set"
            ).sortWithinPartitions("conflict_set", "batch_id")
            granted = sorted_claims.mapInArrow(
                _grant_in_order, "batch_id bigint, key_id bigint"
            )
            n_previous = math.inf
        results.append(materialize(granted))
        resolved_batches = lookup(
            claims, results[-1].select("key_id"), ["key_id"], "left_semi"
        ).select("batch_id")
        claims = materialize(
            lookup(claims, resolved_batches.distinct(), ["batch_id"], "left_anti")
        )
        n_pending = claims.count()
    return union_all(results)


def with_conflict_set(claims: DataFrame) -> DataFrame:
    """Add `conflict_set` to each claim: the smallest batch id transitively connected to it by shared keys."""
    first_batches = materialize_if_large(
        claims.groupBy("key_id").agg(F.min("batch_id").alias("neighbour"))
    )
    edges = lookup(claims, first_batches, ["key_id"]).selectExpr(
        "0 AS block", "batch_id AS node", "neighbour"
    )
    components = materialize_if_large(
        connected_components(edges).toDF("batch_id", "conflict_set")
    )
    return lookup(claims, components, ["batch_id"]).withColumn(
        "conflict_set", F.coalesce("conflict_set", "batch_id")
    )


def _split_conflict_sets(claims: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Split `claims` into each conflict set's earliest complete batches, up to `size` claims per set, and the rest.

    No batch depends on a later one, so the first part can be resolved without the second.
    """
    numbered = with_position(claims, ["conflict_set", "batch_id", "key_id"])
    starts = materialize_if_large(
        numbered.groupBy("conflict_set").agg(F.min("position").alias("start"))
    )
    overflow = lookup(numbered, starts, ["conflict_set"]).filter(
        F.col("position") - F.col("start") >= size
    )
    deferred_batches = materialize(overflow.select("batch_id").distinct())
    return (
        lookup(numbered.drop("position"), deferred_batches, ["batch_id"], "left_anti"),
        lookup(
            numbered.select("batch_id", "key_id"),
            deferred_batches,
            ["batch_id"],
            "left_semi",
        ),
    )


def _find_unblocked_batches(claims: DataFrame) -> DataFrame:
    return _fully_contained_batches(
        claims, claims.groupBy("key_id").agg(F.min("batch_id").alias("batch_id"))
    )


def _grant_in_order(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream sorted claims and yield those granted, tracking only the granted keys of the current conflict set."""

    def iter_granted_claims() -> Iterator[dict]:
        claims = chain.from_iterable(part.to_pylist() for part in parts)
        for _, conflict_set in groupby(claims, itemgetter("conflict_set")):
            granted_keys = set()
            for batch_id, batch in groupby(conflict_set, itemgetter("batch_id")):
                if granted_keys.isdisjoint(
                    keys := [claim["key_id"] for claim in batch]
                ):
                    granted_keys.update(keys)
                    yield from ({"batch_id": batch_id, "key_id": key} for key in keys)

    granted = iter_granted_claims()
    while rows := list(islice(granted, 10_000)):
        yield pa.RecordBatch.from_pylist(rows)
