"""Replay ordered inserts and year moves, where each outcome depends on which years earlier steps left occupied.

Most steps share no key with another step and are resolved by a join against the stored keys. Only the
rest are replayed sequentially, in chunks of bounded size: one chunk for a short timeline, several for a long one.
Chunks are replayed in parallel, each optimistically assuming that its years match the stored state and that none
of its statements fails elsewhere. Only chunks whose assumptions prove wrong are replayed again, with
*hints* that supply the corrected state. Every two passes resolve at least the earliest pending statement, so the
iteration converges to exactly the sequential result. Realistic logs need only a few passes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.errors import DUPLICATE_KEY, NO_SUCH_FACT
from dimflow.functions import bitsets
from dimflow.functions.rules import first_violation
from dimflow.operators.joins import (
    fits_broadcast,
    lookup,
    materialize_if_large,
    union_all,
)
from dimflow.operators.numbering import with_position
from dimflow.scratch import materialize

CHUNK_STEPS = 100_000

# Values of `role`: a replay pass reads hints followed by steps, and emits steps and journeys (net moves per fact).
_HINT, _STEP, _JOURNEY = range(3)
# Each chunk summary or hint row records either a failed statement (`seq`) or whether a `year` holds a fact.
_STATE_COLUMNS = ["seq", "year", "is_filled"]
_FLAG_COLUMNS = ["shared", "filled"]


@dataclass(frozen=True)
class ReplayResult:
    """`steps` holds every step with its `error` (null if valid) and an `applied` flag.

    `journeys` holds the net move of each inserted or moved fact: one row copied from its first step,
    with its final `year` and total `n_moves`.
    """

    steps: DataFrame
    journeys: DataFrame


def replay_steps(
    stored_keys: DataFrame,
    steps: DataFrame,
    timeline_key: Sequence[str],
    chunk_size: int = CHUNK_STEPS,
) -> ReplayResult:
    """Replay `steps` in `seq` order on the timelines identified by the integer or boolean `timeline_key` columns.

    `stored_keys` lists the (timeline key, year) pairs that initially hold a fact. A step moves a fact from
    `old_year` to `year`, or inserts one if `old_year` is null. Steps with the same `seq` form one atomic statement,
    applied only if none of them has an error; they must not share a fact key. Years must be non-zero.
    """
    timeline_key = list(timeline_key)
    steps = materialize(_with_initial_state(stored_keys, steps, timeline_key))
    independent_steps = steps.filter("NOT is_linked").withColumn("chunk", F.lit(-1))
    dependent_steps = with_position(
        steps.filter("is_linked"), [*timeline_key, "seq", "year"], "chunk"
    )
    dependent_steps = dependent_steps.withColumn(
        "chunk", F.expr(f"(chunk - 1) div {chunk_size}")
    )
    replayed_df, failures = _replay_until_converged(
        dependent_steps,
        _summarize_chunks(independent_steps.filter("error IS NOT NULL"), timeline_key),
        timeline_key,
    )

    failures = materialize_if_large(
        failures.groupBy(bitsets.block_index("seq")).agg(
            bitsets.collect("seq").alias("fails")
        )
    )
    independent_steps = lookup(
        independent_steps.withColumn("block", bitsets.block_index("seq")),
        failures,
        ["block"],
    )
    independent_steps = independent_steps.withColumn(
        "applied", ~bitsets.contains("fails", "seq")
    )
    # Treat each chunk's net moves (at most one per year) as one statement, and replay those to merge across chunks.
    chunk_moves = replayed_df.filter(F.col("role") == _JOURNEY).withColumns(
        {
            "role": F.lit(_STEP),
            "seq": F.col("chunk"),
            "old_filled": F.lit(True),
            "is_filled": F.lit(False),
        }
    )
    temp_cols = [
        "role",
        "chunk",
        "is_linked",
        "old_filled",
        "is_filled",
        "block",
        "fails",
    ]
    net_moves = materialize(
        _walk_groups(chunk_moves, timeline_key).filter(F.col("role") == _JOURNEY)
    )
    return ReplayResult(
        steps=union_all(
            [independent_steps, replayed_df.filter(F.col("role") == _STEP)]
        ).drop(*temp_cols, "n_moves"),
        journeys=union_all([independent_steps.filter("applied"), net_moves]).drop(
            *temp_cols, "error"
        ),
    )


def _with_initial_state(
    stored_keys: DataFrame, steps: DataFrame, timeline_key: list[str]
) -> DataFrame:
    """Flag whether each step's years are initially occupied or shared with other steps, and add its initial `error`."""
    fact_key = [*timeline_key, "year"]
    affected_keys = _affected_years(steps, timeline_key)
    occupied_keys = stored_keys.select(*fact_key, F.lit(True).alias("is_filled"))
    if fits_broadcast(distinct_keys := affected_keys.distinct()):
        occupied_keys = occupied_keys.join(distinct_keys, fact_key, "left_semi")
    key_flags = (
        affected_keys.groupBy(fact_key)
        .agg(F.expr("count(*) > 1 AS is_shared"))
        .join(occupied_keys, fact_key, "left")
    )
    by_block = key_flags.filter("is_shared OR is_filled").groupBy(
        *timeline_key, bitsets.block_index("year")
    )
    flag_bitsets = materialize(
        by_block.agg(
            *[
                bitsets.collect("year", f"is_{flag}").alias(flag)
                for flag in _FLAG_COLUMNS
            ]
        )
    )

    def add_flags(rows: DataFrame, year_col: str, prefix: str) -> DataFrame:
        rows = lookup(
            rows.withColumn("block", bitsets.block_index(year_col)),
            flag_bitsets,
            [*timeline_key, "block"],
        )
        return rows.withColumns(
            {prefix + flag: bitsets.contains(flag, year_col) for flag in _FLAG_COLUMNS}
        ).drop("block", *_FLAG_COLUMNS)

    moves = materialize(
        add_flags(steps.filter("old_year IS NOT NULL"), "old_year", "old_")
    )
    steps = add_flags(
        union_all([steps.filter("old_year IS NULL"), moves]), "year", "is_"
    )
    steps = steps.fillna(False, ["old_shared", "old_filled"])
    return steps.withColumns(
        {
            "role": F.lit(_STEP),
            "is_linked": F.expr("old_shared OR is_shared"),
            "error": first_violation(
                {
                    NO_SUCH_FACT: "old_year != 0 AND NOT old_filled",
                    DUPLICATE_KEY: "is_filled",
                }
            ),
            "applied": F.lit(False),
            "n_moves": F.isnotnull("old_year").cast("long"),
        }
    ).drop("old_shared", "is_shared")


def _affected_years(steps: DataFrame, columns: list[str]) -> DataFrame:
    return steps.select(
        *columns, F.explode(F.array_compact(F.array("old_year", "year"))).alias("year")
    )


def _replay_until_converged(
    steps: DataFrame, summaries: DataFrame, timeline_key: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return each chunk's final replay output and the failed statements. Converged chunks are written only once."""
    chunk_key = [*timeline_key, "chunk"]
    timelines = steps.groupBy(timeline_key).agg(
        F.expr("min(chunk) < max(chunk) AS is_long")
    )
    long_timelines = materialize_if_large(
        timelines.filter("is_long").select(timeline_key)
    )
    pass_results = []
    pending_df = steps
    hints = summaries.limit(0)
    while True:
        pass_results.append(
            materialize(_walk_groups(pending_df, chunk_key)).withColumn(
                "walk", F.lit(len(pass_results))
            )
        )
        summaries = materialize(
            summaries.union(_summarize_chunks(pass_results[-1], timeline_key))
        )
        combined_hints = union_all(
            [
                hints,
                _propagate_chunk_state(
                    steps, summaries, timeline_key, long_timelines
                ).withColumn("holds", F.lit(True)),
            ]
        )
        hint_counts = materialize(
            combined_hints.groupBy(*chunk_key, *_STATE_COLUMNS).agg(
                F.expr("max(holds) holds"), F.expr("count(*) n")
            )
        )
        if hint_counts.filter("n = 1").isEmpty():
            break
        stale_chunks = materialize_if_large(
            hint_counts.filter("n = 1").select(chunk_key).distinct()
        )
        hints = hint_counts.filter("holds").drop("holds", "n")
        summaries = summaries.join(stale_chunks, chunk_key, "left_anti")
        pending_df = union_all([steps, hints.withColumn("role", F.lit(_HINT))]).join(
            stale_chunks, chunk_key, "left_semi"
        )

    replayed_df = union_all(pass_results)
    rerun_chunks = (
        replayed_df.filter("walk > 0")
        .groupBy(chunk_key)
        .agg(F.max("walk").alias("last_walk"))
    )
    replayed_df = (
        replayed_df.join(rerun_chunks, chunk_key, "left")
        .filter("walk = coalesce(last_walk, 0)")
        .drop("walk", "last_walk")
    )
    return replayed_df, summaries.select("seq").dropna()


def _summarize_chunks(replayed_df: DataFrame, timeline_key: list[str]) -> DataFrame:
    """Return each chunk's failed statements and the final state of the years it modifies, for use by other chunks."""
    chunk_key = [*timeline_key, "chunk"]
    steps = replayed_df.filter(F.col("role") == _STEP)
    writes = steps.filter("applied").selectExpr(
        *chunk_key, "seq", "stack(2, old_year, false, year, true) AS (year, fills)"
    )
    final_states = (
        writes.dropna(subset="year")
        .groupBy(*chunk_key, "year")
        .agg(F.max_by("fills", "seq").alias("is_filled"))
    )
    return union_all(
        [steps.filter("error IS NOT NULL").select(*chunk_key, "seq"), final_states]
    ).select(*chunk_key, *_STATE_COLUMNS)


def _propagate_chunk_state(
    steps: DataFrame,
    summaries: DataFrame,
    timeline_key: list[str],
    long_timelines: DataFrame,
) -> DataFrame:
    """Build each chunk's hints: the state of years modified by earlier chunks, and its statements that fail elsewhere.

    Only the timelines in `long_timelines` span multiple chunks.
    """
    chunk_key = [*timeline_key, "chunk"]
    years = union_all(
        [_affected_years(steps, chunk_key), summaries.dropna(subset="year")]
    )
    years = lookup(years, long_timelines, timeline_key, "left_semi")
    earlier_chunks_window = (
        Window.partitionBy(*timeline_key, "year")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_states = years.groupBy(*chunk_key, "year").agg(
        F.last(F.max("is_filled"), True).over(earlier_chunks_window).alias("is_filled")
    )

    chunk_id = F.struct(chunk_key)
    failures = (
        summaries.dropna(subset="seq")
        .groupBy("seq")
        .agg(F.min(chunk_id).alias("first"), F.max(chunk_id).alias("last"))
    )
    failed_statement_steps = steps.select(*chunk_key, "seq").join(failures, "seq")
    blocked_statements = (
        failed_statement_steps.filter(
            (F.col("first") != chunk_id) | (F.col("last") != chunk_id)
        )
        .select(*chunk_key, "seq")
        .distinct()
    )
    return union_all([initial_states.dropna(subset="is_filled"), blocked_statements])


def _walk_groups(rows: DataFrame, group: list[str]) -> DataFrame:
    rows = rows.repartition(*group).sortWithinPartitions(*group, "role", "seq")
    return rows.mapInArrow(partial(_replay_partition, group), rows.schema)


def _replay_partition(
    group: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replay sorted Arrow batches, buffering the last group of each because it may continue in the next batch."""
    buffered_batches = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered_batches, batch])
        last_group_start = _group_start_offsets(rows, group)[-1]
        if last_group_start:
            yield from _replay_groups(rows[:last_group_start], group).to_batches()
        buffered_batches = rows[last_group_start:].to_batches()
    if buffered_batches:
        yield from _replay_groups(
            pa.Table.from_batches(buffered_batches), group
        ).to_batches()


def _replay_groups(rows: pa.Table, group: list[str]) -> pa.Table:
    """Replay complete groups and return their steps with outcomes, followed by the net move of each fact."""
    input_cols = (
        "role",
        "seq",
        "old_year",
        "year",
        "old_filled",
        "is_filled",
        "n_moves",
    )
    role, seq, old_year, year, old_filled, is_filled, n_moves = (
        _to_int_array(rows, name).tolist() for name in input_cols
    )
    error = [None] * len(rows)
    applied = [False] * len(rows)
    # For each group, map the current year of every inserted or moved fact to its (first step, move count).
    facts_by_group = {start: {} for start in _group_start_offsets(rows, group)}

    for start, end in pairwise(
        [*_group_start_offsets(rows, [*group, "role", "seq"]), len(rows)]
    ):
        if start in facts_by_group:
            facts_by_year, occupancy, blocked_seqs = facts_by_group[start], {}, set()
        if role[start] == _HINT:
            occupancy.update(zip(year[start:end], is_filled[start:end]))
            blocked_seqs.update(
                seq[hint] for hint in range(start, end) if not year[hint]
            )
            continue

        step_indices, vacated_years = range(start, end), dict.fromkeys(
            old_year[start:end], False
        )
        for step in step_indices:
            if old_year[step] and not occupancy.get(old_year[step], old_filled[step]):
                error[step] = NO_SUCH_FACT
            elif (
                occupancy.get(year[step], is_filled[step])
                and year[step] not in vacated_years
            ):
                error[step] = DUPLICATE_KEY
        if any(error[start:end]) or seq[start] in blocked_seqs:
            continue

        occupancy.update(vacated_years)
        source_facts = [
            facts_by_year.pop(old_year[step], (step, 0)) for step in step_indices
        ]
        for step, (first_step, move_count) in zip(step_indices, source_facts):
            facts_by_year[year[step]] = (first_step, move_count + n_moves[step])
            occupancy[year[step]] = applied[step] = True

    final_states = [
        (*fact, final_year)
        for facts_by_year in facts_by_group.values()
        for final_year, fact in facts_by_year.items()
    ]
    first_steps, move_count, final_years = (
        np.array(final_states, dtype=np.int64).reshape(-1, 3).T
    )
    steps = _replace(rows, error=error, applied=applied).filter(np.equal(role, _STEP))
    net_moves = _replace(
        rows.take(first_steps),
        role=[_JOURNEY] * len(final_states),
        year=final_years,
        n_moves=move_count,
    )
    return pa.concat_tables([steps, net_moves])


def _to_int_array(rows: pa.Table, name: str) -> np.ndarray:
    """Convert a column to an integer array. Nulls become 0, which is never a valid year."""
    return rows[name].cast(pa.int64()).fill_null(0).to_numpy()


def _group_start_offsets(rows: pa.Table, columns: list[str]) -> list[int]:
    """Return the start offset of each run of consecutive rows with equal values in `columns`."""
    values = np.stack([_to_int_array(rows, name) for name in columns])
    return [
        0,
        *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(),
    ]


def _replace(rows: pa.Table, **columns: Sequence) -> pa.Table:
    return pa.table(
        {name: columns.get(name, rows[name]) for name in rows.column_names},
        schema=rows.schema,
    )
