"""Rebuild a store from a log of interleaved flat batches, direct inserts, year moves and deletes.

Statements are ordered by `sent_at` (nulls first), then kind, then id; a batch uses the latest `sent_at` of
its rows. Each statement is atomic. Ids in the log refer to members that were stored before the
replay, since a producer cannot know the id of a member that the replay creates.

Statements are not executed one at a time. Deletes cannot fail, so their times are known up front: they split
each country into independent *lifetimes* and each year into independent intervals. This leaves one timeline
of inserts and moves per lifetime, which `timeline.replay_steps` resolves mostly with joins, using
extra passes only for lifetimes that depend on a batch that failed elsewhere.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.errors import DUPLICATE_KEY, NO_SUCH_FACT, UNKNOWN_COUNTRY
from dimflow.functions import bitsets, rules
from dimflow.operators import timeline
from dimflow.operators.deleting import delete_members, requested_members
from dimflow.operators.dimensions import register_missing_countries, register_years
from dimflow.operators.geography import member_paths, resolve_paths
from dimflow.operators.joins import lookup, materialize_if_large, union_all
from dimflow.operators.loading import merge_facts
from dimflow.operators.moving import validate_moves
from dimflow.operators.numbering import with_position
from dimflow.scratch import materialize
from dimflow.store import Change, Store
from dimflow.tables import COUNTRY, STATEMENT_OUTCOMES

DELETE = "delete"
DIRECT_INSERT = "direct_insert"
FLAT_BATCH = "flat_batch"
YEAR_MOVE = "year_move"

_STATEMENT_KEY = ["kind", "statement_id"]
_STEP_COLUMNS = ["seq", "year", "air", "sea"]
# A series groups the rows of one batch for one country within a block of years.
_SERIES_KEY = ["statement_id", *COUNTRY.path, "block"]

# A timeline covers a stored country (`member` is its id) or a new one (`member` is the first `row_id`
# that references it) until the statement `ends_at` deletes it.
_LIFETIME_KEY = ["is_stored", "member", "ends_at"]
_NEVER_DELETED = 2**63 - 1
_STEP_ERRORS = [UNKNOWN_COUNTRY, NO_SUCH_FACT, DUPLICATE_KEY]

BLOCK_STATEMENTS = 1_000_000


def replay(
    store: Store,
    feed: DataFrame,
    inserts: DataFrame,
    moves: DataFrame,
    deletes: DataFrame,
    chunk_size: int = timeline.CHUNK_STEPS,
) -> Change:
    """Return the net change from applying all statements chronologically, including a log of their outcomes."""
    feed = _statement_rows(
        feed, FLAT_BATCH, "batch_id", rules.first_violation(rules.FLAT_RULES)
    )
    inserts = _statement_rows(
        inserts, DIRECT_INSERT, "row_id", rules.first_violation(rules.FACT_RULES)
    )
    moves = _statement_rows(validate_moves(moves), YEAR_MOVE, "move_id", F.col("error"))
    deletes = _statement_rows(deletes.distinct(), DELETE, "request_id", F.lit(None))
    valid_rows = feed.filter("error IS NULL").withColumn(
        "block", bitsets.block_index("year")
    )
    series = materialize(_series(valid_rows))
    statements = union_all(
        [
            _validate_batches(feed, series),
            inserts,
            moves.withColumnRenamed("new_year", "year"),
            deletes,
        ]
    )
    statements = with_position(statements, ["sent_at", *_STATEMENT_KEY], "seq")

    valid_statements = statements.filter("error IS NULL")
    deletes = valid_statements.filter(F.col("kind") == DELETE)
    batches = valid_statements.filter(F.col("kind") == FLAT_BATCH).select(
        "statement_id", "seq"
    )
    series = materialize(
        lookup(
            series.select(*_SERIES_KEY, "row_id"),
            materialize_if_large(batches),
            ["statement_id"],
            "inner",
        )
    )
    paths = _resolve_paths_with_delete_times(store, series, deletes)
    steps_by_name = _steps_by_name(valid_rows, series, paths)
    steps_by_id = materialize(
        _steps_by_id(
            store,
            valid_statements.filter(F.col("kind").isin(DIRECT_INSERT, YEAR_MOVE)),
            deletes,
        )
    )

    steps = materialize(
        _mark_deleted_years(
            union_all([steps_by_name, steps_by_id.filter("error IS NULL")]).drop(
                "error"
            ),
            deletes,
        )
    )
    initial_facts = materialize(
        _mark_deleted_years(_initial_facts(store, steps), deletes)
    )
    steps, initial_facts = _split_years_at_deletes(steps, initial_facts, deletes)
    result = timeline.replay_steps(initial_facts, steps, _LIFETIME_KEY, chunk_size)

    outcomes = _statement_outcomes(
        statements, union_all([steps_by_id, result.steps]).filter("error IS NOT NULL")
    )
    return _compute_net_change(store, paths, deletes, initial_facts, result).then(
        Change.append({STATEMENT_OUTCOMES: outcomes})
    )


def _statement_rows(
    df: DataFrame, kind: str, statement_id: str, error: Column
) -> DataFrame:
    return df.withColumnRenamed(statement_id, "statement_id").withColumns(
        {"kind": F.lit(kind), "error": error}
    )


def _series(valid_rows: DataFrame) -> DataFrame:
    """Aggregate each series to its first `row_id`, latest `sent_at` and a `repeats` flag for duplicate years."""
    has_duplicate_year = F.count("*") > F.bit_count(bitsets.collect("year"))
    return valid_rows.groupBy(_SERIES_KEY).agg(
        F.min("row_id").alias("row_id"),
        F.max("sent_at").alias("sent_at"),
        has_duplicate_year.alias("repeats"),
    )


def _validate_batches(feed: DataFrame, series: DataFrame) -> DataFrame:
    """Return one row per batch with the error of its first invalid row, falling back to any duplicate key error."""
    first_error = F.min(
        F.when(F.col("error").isNotNull(), F.struct("row_id", "error"))
    )["error"]
    error = F.coalesce(first_error, F.when(F.bool_or("repeats"), DUPLICATE_KEY))
    by_batch = union_all([series, feed.filter("error IS NOT NULL")]).groupBy(
        "statement_id"
    )
    return by_batch.agg(
        F.lit(FLAT_BATCH).alias("kind"),
        F.max("sent_at").alias("sent_at"),
        error.alias("error"),
    )


def _statement_outcomes(statements: DataFrame, refused: DataFrame) -> DataFrame:
    """Return each statement with its `position` and `error`, falling back to the error of its `refused` steps."""
    failures = refused.groupBy(bitsets.block_index("seq")).agg(
        *[
            bitsets.collect("seq", f"error = '{code}'").alias(code)
            for code in _STEP_ERRORS
        ]
    )
    error = F.coalesce(
        "error", *[F.when(bitsets.contains(code, "seq"), code) for code in _STEP_ERRORS]
    )
    joined_df = statements.withColumn("block", bitsets.block_index("seq")).join(
        materialize_if_large(failures), "block", "left"
    )
    return joined_df.withColumns({"position": F.col("seq"), "error": error})


def _with_delete_times(members: DataFrame, deletes: DataFrame) -> DataFrame:
    """Add `delete_times`: the `seq` at which each row's stored continent, region and country are first deleted."""
    time_cols = []
    for level in COUNTRY.lineage:
        time_cols.append(f"{level.name}_deleted_at")
        first_deletes = (
            deletes.dropna(subset=level.id)
            .groupBy(level.id)
            .agg(F.min("seq").alias(time_cols[-1]))
        )
        members = lookup(members, materialize_if_large(first_deletes), [level.id])
    # A delete is a no-op if an ancestor was deleted first, so it cannot affect a member recreated with the same name.
    effective_times = [
        F.least(F.lit(_NEVER_DELETED), *time_cols[: depth + 1])
        for depth in range(len(time_cols))
    ]
    return members.withColumn(
        "delete_times", F.array(*effective_times, F.lit(_NEVER_DELETED))
    )


def _resolve_paths_with_delete_times(
    store: Store, flat_rows: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Return each distinct name path in `flat_rows` with its `first_row_id`, stored ids and their `delete_times`."""
    paths = flat_rows.groupBy(COUNTRY.path).agg(F.min("row_id").alias("first_row_id"))
    return materialize(_with_delete_times(resolve_paths(store, paths), deletes))


def _steps_by_name(
    flat_rows: DataFrame, series: DataFrame, paths: DataFrame
) -> DataFrame:
    """Map each flat row of `series` to an insert step in the lifetime that its name path resolves to at its `seq`."""
    is_stored = F.col("country_id").isNotNull() & (
        F.col("seq") < F.array_min("delete_times")
    )
    lifetimes = lookup(series.drop("row_id"), paths, COUNTRY.path).select(
        *_SERIES_KEY,
        is_stored.alias("is_stored"),
        F.when(is_stored, F.col("country_id"))
        .otherwise(F.col("first_row_id"))
        .alias("member"),
        F.array_min(
            F.filter("delete_times", lambda deleted_at: deleted_at > F.col("seq"))
        ).alias("ends_at"),
        "seq",
    )
    return lookup(
        flat_rows.select(*_SERIES_KEY, "year", "air", "sea"),
        lifetimes,
        _SERIES_KEY,
        "inner",
    ).select(*_LIFETIME_KEY, *_STEP_COLUMNS)


def _steps_by_id(store: Store, statements: DataFrame, deletes: DataFrame) -> DataFrame:
    """Map each insert or move to a step in its country's lifetime, with an `error` for unknown or deleted countries."""
    lifetimes = _with_delete_times(member_paths(store, COUNTRY), deletes)
    lifetimes = materialize_if_large(
        lifetimes.select("country_id", F.array_min("delete_times").alias("ends_at"))
    )
    is_country_missing = F.col("ends_at").isNull() | (F.col("ends_at") < F.col("seq"))
    error_code = F.when(F.col("kind") == YEAR_MOVE, NO_SUCH_FACT).otherwise(
        UNKNOWN_COUNTRY
    )
    return lookup(statements, lifetimes, ["country_id"]).select(
        F.lit(True).alias("is_stored"),
        F.col("country_id").alias("member"),
        "ends_at",
        "old_year",
        *_STEP_COLUMNS,
        F.when(is_country_missing, error_code).alias("error"),
    )


def _initial_facts(store: Store, steps: DataFrame) -> DataFrame:
    """Return the stored facts whose key is the source or target of any step."""
    referenced_keys = steps.filter("is_stored").select(
        *_LIFETIME_KEY, F.explode(F.array("old_year", "year")).alias("year")
    )
    facts = store.facts_in_years_of(referenced_keys)
    stored_facts = facts.selectExpr(
        "country_id AS member", "year", "year AS stored_year", "air", "sea", "0L AS seq"
    )
    return referenced_keys.distinct().join(stored_facts, ["member", "year"])


def _mark_deleted_years(df: DataFrame, deletes: DataFrame) -> DataFrame:
    """Add `meets_delete`: whether any statement deletes the row's `year`, or its `old_year` if it has one."""
    deleted_years = materialize_if_large(
        deletes.select("year", F.lit(True).alias("is_deleted")).dropna().distinct()
    )
    df = df.withColumn("meets_delete", F.lit(False))
    for year_col in (name for name in ("old_year", "year") if name in df.columns):
        df = lookup(df, deleted_years.withColumnRenamed("year", year_col), [year_col])
        df = df.withColumn(
            "meets_delete", F.coalesce("is_deleted", "meets_delete")
        ).drop("is_deleted")
    return df


def _split_years_at_deletes(
    steps: DataFrame, initial_facts: DataFrame, deletes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remap a year to `-s` if statement `s` is the next to delete it. Years with no later delete stay positive."""
    year_deletes = deletes.dropna(subset="year").select(
        "year", "seq", F.col("seq").alias("wiped_at")
    )
    affected_df = union_all([steps, initial_facts]).filter("meets_delete")
    year_refs = affected_df.select(
        "seq", F.explode(F.array_compact(F.array("old_year", "year"))).alias("year")
    ).distinct()

    # Find the next delete within each block of statements first, so no window partition spans all events for a year.
    events = union_all([year_refs, year_deletes]).withColumn(
        "block", F.expr(f"seq div {BLOCK_STATEMENTS}")
    )
    block_window = Window.partitionBy("year", "block").orderBy(F.desc("seq"))
    later_blocks_window = (
        Window.partitionBy("year")
        .orderBy(F.desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = events.groupBy("year", "block").agg(
        F.min(F.min("wiped_at")).over(later_blocks_window).alias("later")
    )
    intervals = lookup(
        events.withColumn("next", F.min("wiped_at").over(block_window)),
        blocks,
        ["year", "block"],
    )
    intervals = materialize(
        intervals.select("seq", "year", (-F.coalesce("next", "later")).alias("span"))
    )

    def remap_years(df: DataFrame, *year_cols: str) -> DataFrame:
        remapped_df = df.filter("meets_delete")
        for year_col in year_cols:
            remapped_df = lookup(
                remapped_df,
                intervals.withColumnRenamed("year", year_col),
                ["seq", year_col],
            )
            remapped_df = remapped_df.withColumn(
                year_col, F.coalesce("span", year_col)
            ).drop("span")
        return (
            df.filter("NOT meets_delete")
            .unionByName(materialize(remapped_df))
            .drop("meets_delete")
        )

    return remap_years(steps, "year", "old_year"), remap_years(
        initial_facts, "year"
    ).drop("seq")


def _compute_net_change(
    store: Store,
    paths: DataFrame,
    deletes: DataFrame,
    initial_facts: DataFrame,
    result: timeline.ReplayResult,
) -> Change:
    """Build a change that runs all deletes, then writes the results of applied steps that no later delete removes."""
    delete_change = delete_members(store, requested_members(deletes))
    store_after_deletes = store.after(delete_change)
    applied_steps = result.steps.filter("applied")
    is_never_deleted = F.col("ends_at") == _NEVER_DELETED

    # A new country is kept even if year deletes removed all of its facts.
    first_row_ids = (
        applied_steps.filter(is_never_deleted & ~F.col("is_stored"))
        .select(F.col("member").alias("row_id"))
        .distinct()
    )
    new_paths = (
        paths.select(F.col("first_row_id").alias("row_id"), *COUNTRY.path)
        .join(first_row_ids, "row_id")
        .distinct()
    )
    member_change, new_countries = register_missing_countries(
        store_after_deletes,
        materialize(new_paths).withColumn("country_id", F.lit(None)),
    )
    new_country_ids = new_countries.select(
        F.col("row_id").alias("member"), "country_id"
    )

    source_facts = initial_facts.withColumnRenamed("year", "old_year")
    moved_facts = materialize(
        result.journeys.drop("air", "sea").join(
            source_facts, [*_LIFETIME_KEY, "old_year"]
        )
    )
    final_facts = union_all(
        [moved_facts, result.journeys.filter("old_year IS NULL")]
    ).filter(is_never_deleted & (F.col("year") > 0))
    stored_country_facts = final_facts.filter("is_stored").withColumn(
        "country_id", F.col("member")
    )
    new_country_facts = final_facts.filter("NOT is_stored").join(
        new_country_ids, "member"
    )
    old_keys = moved_facts.selectExpr("member AS country_id", "stored_year AS year")
    fact_change = merge_facts(
        store_after_deletes,
        stored_country_facts.unionByName(new_country_facts),
        replacing=old_keys,
    )
    year_change = register_years(store_after_deletes, applied_steps.filter("year > 0"))
    return delete_change.then(member_change).then(year_change).then(fact_change)
