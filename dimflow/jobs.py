"""Entry points that modify a warehouse. Each statement is committed atomically.

Jobs that make a single commit return its write id. Passing a `run_id` makes a job idempotent: if a run
with that id has already been committed, the job is skipped and returns None.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame

from dimflow.catalog import register_views
from dimflow.operators import (
    announcing,
    batches,
    correcting,
    deleting,
    layout,
    loading,
    moving,
    replay,
    report,
)
from dimflow.scratch import materialize
from dimflow.sources.report_text import write_report_text
from dimflow.sources.warehouse import Warehouse
from dimflow.store import Change, Store
from dimflow.tables import (
    DIMENSIONS,
    LAST_IDS,
    STORE_TABLES,
    STREAM_STATE_TABLES,
    SUMMARY,
    Table,
)


def install(warehouse: Warehouse) -> None:
    """Reset the warehouse to five empty tables and register their views."""
    save_store(warehouse, Store.empty(warehouse.spark))


def save_store(warehouse: Warehouse, store: Store) -> None:
    """Overwrite the entire warehouse, including logs, with `store` and register its views."""
    warehouse.reset(store.tables([*STORE_TABLES, LAST_IDS]))
    register_views(warehouse.store)


def compact(
    warehouse: Warehouse,
    tables: Iterable[Table] = (*STORE_TABLES, *STREAM_STATE_TABLES),
) -> str | None:
    """Compact `tables` into well-sized files after small loads have fragmented them across many directories.

    Pending revisions are merged into the fact table, keeping only the latest version of each fact.
    """

    def rewrite_tables(store: Store) -> Change:
        return Change.replace(
            {table: store[table] for table in tables if not store[table].isEmpty()}
        )

    return warehouse.run(rewrite_tables)


def load_feed(
    warehouse: Warehouse,
    feed: DataFrame,
    strict: bool = False,
    run_id: str | None = None,
    last_year: int | None = None,
) -> str | None:
    """Load flat rows. Invalid rows and rows after `last_year` are quarantined, or fail the load if `strict`."""
    return warehouse.run(loading.load_flat, feed, strict, last_year, run_id=run_id)


def load_batches(
    warehouse: Warehouse, feed: DataFrame, run_id: str | None = None
) -> str | None:
    """Load flat rows in batches, applying each batch atomically."""
    return warehouse.run(batches.load_batches, feed, run_id=run_id)


def load_csv(
    warehouse: Warehouse, lines: DataFrame, run_id: str | None = None
) -> str | None:
    """Load raw lines from incoming CSV files."""
    return warehouse.run(loading.load_csv, lines, run_id=run_id)


def upsert_feed(
    warehouse: Warehouse, feed: DataFrame, run_id: str | None = None
) -> str | None:
    """Upsert flat rows as revisions, keeping the latest row for each key."""
    return warehouse.run(loading.upsert_flat, feed, run_id=run_id)


def append_facts(
    warehouse: Warehouse,
    rows: DataFrame,
    strict: bool = False,
    run_id: str | None = None,
) -> str | None:
    """Append rows keyed by country id. Invalid rows are quarantined, or raise an error if `strict`."""
    return warehouse.run(loading.append_facts, rows, strict, run_id=run_id)


def restate_years(
    warehouse: Warehouse, years: DataFrame, feed: DataFrame, run_id: str | None = None
) -> str | None:
    """Replace all facts for `years` with the corresponding rows from `feed`."""
    return warehouse.run(loading.restate_years, years, feed, run_id=run_id)


def move_facts(
    warehouse: Warehouse,
    condition: Column,
    new_year: int | Column | None,
    run_id: str | None = None,
) -> str | None:
    """Atomically move facts matching `condition` to `new_year`, or raise `ConstraintViolation`."""
    return warehouse.run(moving.move_facts, condition, new_year, run_id=run_id)


def update_facts(
    warehouse: Warehouse,
    condition: Column,
    values: Mapping[str, int | Column | None],
    run_id: str | None = None,
) -> str | None:
    """Atomically update columns of facts matching `condition`, or raise `ConstraintViolation`."""
    return warehouse.run(moving.update_facts, condition, values, run_id=run_id)


def apply_moves(
    warehouse: Warehouse, moves: DataFrame, run_id: str | None = None
) -> str | None:
    """Apply a log of individual year moves in order."""
    return warehouse.run(moving.apply_moves, moves, run_id=run_id)


def correct_facts(
    warehouse: Warehouse, corrections: DataFrame, run_id: str | None = None
) -> str | None:
    """Update the measures of existing facts from id-keyed rows, quarantining invalid or unmatched rows."""
    return warehouse.run(correcting.correct_facts, corrections, run_id=run_id)


def rename_members(
    warehouse: Warehouse, requests: DataFrame, run_id: str | None = None
) -> str | None:
    """Rename members from (relation, member_id, name) rows, rejecting null names and names used by a sibling."""
    return warehouse.run(correcting.rename_members, requests, run_id=run_id)


def reparent_members(
    warehouse: Warehouse, requests: DataFrame, run_id: str | None = None
) -> str | None:
    """Reparent members from (relation, member_id, parent_id) rows, rejecting unknown parents and duplicate names."""
    return warehouse.run(correcting.reparent_members, requests, run_id=run_id)


def merge_variants(warehouse: Warehouse, run_id: str | None = None) -> str | None:
    """Merge countries whose names differ only in case, whitespace or Unicode form, unless their years conflict."""
    return warehouse.run(correcting.merge_variants, run_id=run_id)


def insert_members(
    warehouse: Warehouse, entries: DataFrame, run_id: str | None = None
) -> str | None:
    """Insert members and years without facts from (relation, continent, region, country, year) rows."""
    return warehouse.run(announcing.insert_members, entries, run_id=run_id)


def delete_where(
    warehouse: Warehouse, table: Table, condition: Column, run_id: str | None = None
) -> str | None:
    """Delete rows matching `condition` from one of the five tables, cascading to dependent rows."""
    return warehouse.run(deleting.delete_where, table, condition, run_id=run_id)


def purge(
    warehouse: Warehouse,
    requests: DataFrame,
    dimensions: Iterable[Table] = DIMENSIONS,
    run_id: str | None = None,
) -> str | None:
    """Delete the members of `dimensions` listed in `requests`, cascading to dependent rows."""
    return warehouse.run(
        deleting.delete_members,
        deleting.requested_members(requests, dimensions),
        run_id=run_id,
    )


def run_maintenance(
    warehouse: Warehouse,
    requests: DataFrame,
    facts: DataFrame,
    feed: DataFrame,
    run_id: str | None = None,
) -> str | None:
    """Purge `requests`, append `facts` and load `feed`, in that order, writing the fact table only once."""

    def plan_maintenance(store: Store) -> Change:
        change = deleting.delete_members(store, deleting.requested_members(requests))
        change = change.then(loading.append_facts(store.after(change), facts))
        return change.then(loading.load_flat(store.after(change), feed))

    return warehouse.run(plan_maintenance, run_id=run_id)


def replay_log(
    warehouse: Warehouse,
    feed: DataFrame,
    facts: DataFrame,
    moves: DataFrame,
    requests: DataFrame,
    run_id: str | None = None,
) -> str | None:
    """Replay flat batches, direct inserts, year moves and deletes in submission order."""
    return warehouse.run(replay.replay, feed, facts, moves, requests, run_id=run_id)


def load_and_report(
    warehouse: Warehouse, feed: DataFrame, n_years: int | None
) -> DataFrame:
    """Reset the warehouse, load `feed`, write the report for `n_years` years to `report_text` and return it."""
    install(warehouse)
    load_feed(warehouse, feed)
    report_rows = materialize(report.consolidated_report(warehouse.store, n_years))
    write_report_text(
        layout.render(report_rows, n_years), f"{warehouse.location}/report_text"
    )
    return report_rows


def save_summary(warehouse: Warehouse, store: Store) -> str:
    """Save a summary of all facts in `store`, so any report can be built without scanning the fact table."""
    return warehouse.commit(
        Change.replace({SUMMARY: report.summarize(store, store.facts)})
    )


def refresh_summary(
    warehouse: Warehouse, new_facts: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Merge newly loaded flat facts into the saved summary and return the changes."""

    def merge_summary(store: Store) -> Change:
        return Change.replace(
            {
                SUMMARY: report.merge_summaries(
                    store[SUMMARY], report.summarize_flat(new_facts)
                )
            }
        )

    previous_summary = warehouse.store[SUMMARY]
    warehouse.run(merge_summary, run_id=run_id)
    return report.summary_changes(previous_summary, warehouse.store[SUMMARY])
