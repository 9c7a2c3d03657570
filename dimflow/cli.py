"""Command-line interface: `python -m dimflow COMMAND --store LOCATION ...`."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow import jobs
from dimflow.errors import ConcurrentCommit, ConstraintViolation
from dimflow.functions.rules import MAX_YEAR
from dimflow.operators import integrity, layout, report
from dimflow.operators.geography import flat_view
from dimflow.session import get_session
from dimflow.sources.csv_export import write_export
from dimflow.sources.inputs import read_lines, read_store
from dimflow.sources.report_text import write_report_text
from dimflow.sources.warehouse import Warehouse
from dimflow.streaming import sinks
from dimflow.streaming.inbox import LandingZone
from dimflow.tables import (
    DELETE_REQUESTS,
    DIRECT_FACTS,
    FEED,
    MEMBER_ENTRIES,
    MEMBER_MOVES,
    MEMBER_RENAMES,
    STORE_TABLES,
    YEAR_MOVES,
    Table,
)

Options = argparse.Namespace
Handler = Callable[[Warehouse, Options], int | None]

_TABLES = {table.name: table for table in STORE_TABLES}

_STREAMS = {
    "feed": (FEED, sinks.ingest_feed),
    "facts": (DIRECT_FACTS, sinks.append_facts),
    "revisions": (DIRECT_FACTS, sinks.upsert_facts),
    "report": (FEED, sinks.maintain_report),
    "quality": (FEED, sinks.monitor_quality),
}

_OPTIONS = {
    "--store": dict(required=True, help="location of the warehouse"),
    "--tables": dict(
        required=True, help="folder with one <table>.parquet per store table"
    ),
    "--feed": dict(required=True, help="Parquet path of flat rows"),
    "--csv": dict(required=True, help="path of delivered CSV files"),
    "--facts": dict(required=True, help="Parquet path of rows that carry a country id"),
    "--moves": dict(required=True, help="Parquet path of year moves"),
    "--requests": dict(required=True, help="Parquet path of delete requests"),
    "--members": dict(
        required=True,
        help="Parquet path of rows that each name a dimension and one member",
    ),
    "--set": dict(
        required=True,
        nargs="+",
        metavar="COLUMN=SQL",
        help="new values, which may use the old ones",
    ),
    "--inbox": dict(required=True, help="folder in which Parquet deliveries arrive"),
    "--out": dict(required=True, help="location at which to publish"),
    "--table": dict(required=True, choices=_TABLES),
    "--where": dict(required=True, help="SQL condition that picks the rows"),
    "--year": dict(required=True, type=int),
    "--years": dict(required=True, type=int, nargs="+"),
    "--n": dict(
        type=int, default=2, help="number of calendar years to report on (default 2)"
    ),
    "--mode": dict(
        choices=["quarantine", "strict", "batches", "upsert"], default="quarantine"
    ),
    "--strict": dict(action="store_true", help="refuse all rows if any is bad"),
    "--kind": dict(required=True, choices=_STREAMS),
    "--follow": dict(
        action="store_true",
        help="keep running instead of stopping once the inbox is worked off",
    ),
    "--run-id": dict(help="skip the command if a run of this id has been committed"),
}

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _command(*options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[handler.__name__.replace("_", "-")] = (handler, ["--store", *options])
        return handler

    return register


def _read(warehouse: Warehouse, table: Table, path: str) -> DataFrame:
    """Read and cast the `table` columns present in the file. Missing ones are not null-filled, so jobs needing them fail."""
    df = warehouse.spark.read.parquet(path)
    return df.select(
        [
            F.col(name).cast(data_type)
            for name, data_type in table.types.items()
            if name in df.columns
        ]
    )


@_command()
def install(warehouse: Warehouse, _options: Options) -> None:
    """Overwrite the warehouse with five empty tables."""
    jobs.install(warehouse)


@_command("--tables")
def save(warehouse: Warehouse, options: Options) -> None:
    """Overwrite the warehouse with five existing tables."""
    jobs.save_store(warehouse, read_store(warehouse.spark, options.tables))


@_command("--feed", "--mode", "--run-id")
def load(warehouse: Warehouse, options: Options) -> None:
    """Load a denormalized feed row by row, all-or-nothing, batch by batch, or as an upsert."""
    feed = _read(warehouse, FEED, options.feed)
    if options.mode == "batches":
        jobs.load_batches(warehouse, feed, options.run_id)
    elif options.mode == "upsert":
        jobs.upsert_feed(warehouse, feed, options.run_id)
    else:
        jobs.load_feed(
            warehouse, feed, options.mode == "strict", options.run_id, MAX_YEAR
        )


@_command("--csv", "--run-id")
def load_csv(warehouse: Warehouse, options: Options) -> None:
    """Load delivered CSV files."""
    jobs.load_csv(warehouse, read_lines(warehouse.spark, options.csv), options.run_id)


@_command("--feed", "--n")
def load_and_report(warehouse: Warehouse, options: Options) -> None:
    """Install the warehouse, load the feed and write the report under the warehouse location."""
    jobs.load_and_report(warehouse, _read(warehouse, FEED, options.feed), options.n)


@_command("--facts", "--strict", "--run-id")
def append(warehouse: Warehouse, options: Options) -> None:
    """Append facts that already have a country id."""
    jobs.append_facts(
        warehouse,
        _read(warehouse, DIRECT_FACTS, options.facts),
        options.strict,
        options.run_id,
    )


@_command("--years", "--feed", "--run-id")
def restate(warehouse: Warehouse, options: Options) -> None:
    """Overwrite the given years with the feed's rows for those years."""
    years = warehouse.spark.range(1).select(
        F.explode(F.lit(options.years).cast("array<bigint>")).alias("year")
    )
    jobs.restate_years(
        warehouse, years, _read(warehouse, FEED, options.feed), options.run_id
    )


@_command("--where", "--year", "--run-id")
def move(warehouse: Warehouse, options: Options) -> None:
    """Atomically move the facts matching a condition to another year."""
    jobs.move_facts(warehouse, F.expr(options.where), options.year, options.run_id)


@_command("--moves", "--run-id")
def apply_moves(warehouse: Warehouse, options: Options) -> None:
    """Apply a log of individual year moves."""
    jobs.apply_moves(
        warehouse, _read(warehouse, YEAR_MOVES, options.moves), options.run_id
    )


@_command("--where", "--set", "--run-id")
def update(warehouse: Warehouse, options: Options) -> None:
    """Atomically update columns of the facts matching a condition."""
    values = {
        name.strip(): F.expr(value)
        for name, _, value in (pair.partition("=") for pair in options.set)
    }
    jobs.update_facts(warehouse, F.expr(options.where), values, options.run_id)


@_command("--facts", "--run-id")
def correct(warehouse: Warehouse, options: Options) -> None:
    """Correct the measures of stored facts."""
    jobs.correct_facts(
        warehouse, _read(warehouse, DIRECT_FACTS, options.facts), options.run_id
    )


@_command("--members", "--run-id")
def rename(warehouse: Warehouse, options: Options) -> None:
    """Rename dimension members from (relation, member_id, name) rows."""
    jobs.rename_members(
        warehouse, _read(warehouse, MEMBER_RENAMES, options.members), options.run_id
    )


@_command("--members", "--run-id")
def reparent(warehouse: Warehouse, options: Options) -> None:
    """Reparent regions and countries from (relation, member_id, parent_id) rows."""
    jobs.reparent_members(
        warehouse, _read(warehouse, MEMBER_MOVES, options.members), options.run_id
    )


@_command("--members", "--run-id")
def insert_members(warehouse: Warehouse, options: Options) -> None:
    """Insert dimension members and years without facts from (relation, continent, region, country, year) rows."""
    jobs.insert_members(
        warehouse, _read(warehouse, MEMBER_ENTRIES, options.members), options.run_id
    )


@_command("--run-id")
def merge_variants(warehouse: Warehouse, options: Options) -> None:
    """Merge countries whose names differ only in case, whitespace or Unicode normalization form."""
    jobs.merge_variants(warehouse, options.run_id)


@_command("--table", "--where", "--run-id")
def delete(warehouse: Warehouse, options: Options) -> None:
    """Delete a table's rows matching a condition, cascading to dependent rows."""
    jobs.delete_where(
        warehouse, _TABLES[options.table], F.expr(options.where), options.run_id
    )


@_command("--requests", "--run-id")
def purge(warehouse: Warehouse, options: Options) -> None:
    """Apply delete requests."""
    jobs.purge(
        warehouse,
        _read(warehouse, DELETE_REQUESTS, options.requests),
        run_id=options.run_id,
    )


@_command("--requests", "--facts", "--feed", "--run-id")
def maintain(warehouse: Warehouse, options: Options) -> None:
    """Purge, append and load, in that order and in one commit."""
    inputs = {
        DELETE_REQUESTS: options.requests,
        DIRECT_FACTS: options.facts,
        FEED: options.feed,
    }
    jobs.run_maintenance(
        warehouse,
        *[_read(warehouse, *entry) for entry in inputs.items()],
        options.run_id,
    )


@_command("--feed", "--facts", "--moves", "--requests", "--run-id")
def replay(warehouse: Warehouse, options: Options) -> None:
    """Replay batches, inserts, moves and deletes in submission order."""
    inputs = {
        FEED: options.feed,
        DIRECT_FACTS: options.facts,
        YEAR_MOVES: options.moves,
        DELETE_REQUESTS: options.requests,
    }
    jobs.replay_log(
        warehouse,
        *[_read(warehouse, *entry) for entry in inputs.items()],
        options.run_id,
    )


@_command("--kind", "--inbox", "--follow")
def stream(warehouse: Warehouse, options: Options) -> None:
    """Process the files in an inbox as a stream, resuming where the last run stopped."""
    table, sink = _STREAMS[options.kind]
    writer = sink(
        warehouse, LandingZone(warehouse.spark, options.inbox, table).stream()
    )
    if options.follow:
        writer.start().awaitTermination()
    else:
        sinks.run_available_now(writer)


@_command("--n")
def print_report(warehouse: Warehouse, options: Options) -> None:
    """Print the consolidated report."""
    for row in (
        layout.report_lines(warehouse.store, options.n)
        .orderBy("line_no")
        .toLocalIterator()
    ):
        print(row.line)


@_command("--n", "--out")
def write_report(warehouse: Warehouse, options: Options) -> None:
    """Publish the consolidated report as a text file, and print its folder."""
    print(
        write_report_text(layout.report_lines(warehouse.store, options.n), options.out)
    )


@_command("--year")
def transport(warehouse: Warehouse, options: Options) -> None:
    """Show one year's totals and averages by air and by sea."""
    report.transport_summary(warehouse.store, options.year).show()


@_command("--out")
def export(warehouse: Warehouse, options: Options) -> None:
    """Publish the flat view as CSV, and print its folder."""
    print(write_export(flat_view(warehouse.store), options.out))


@_command()
def audit(warehouse: Warehouse, _options: Options) -> int:
    """Count the rows that violate a constraint. The exit status is 1 if there are any."""
    violation_counts = integrity.audit(warehouse.store).orderBy("relation").toPandas()
    print(violation_counts.to_string(index=False))
    return int(violation_counts[list(integrity.VIOLATION_COLUMNS)].any(axis=None))


@_command()
def compact(warehouse: Warehouse, _options: Options) -> None:
    """Compact the five tables and the streaming state into appropriately sized files."""
    jobs.compact(warehouse)


@_command()
def stale(warehouse: Warehouse, _options: Options) -> None:
    """List the folders that the latest commit no longer uses."""
    for folder in warehouse.stale_folders():
        print(folder)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="dimflow", description="Load, maintain and report on tourist arrivals."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
    options = parser.parse_args(argv)

    warehouse = Warehouse(get_session(), options.store)
    if not warehouse.version and options.handler not in (
        install,
        save,
        load_and_report,
    ):
        print(
            f"There is no warehouse at {options.store}. Run install or save first.",
            file=sys.stderr,
        )
        return 1
    try:
        return options.handler(warehouse, options) or 0
    except (ConstraintViolation, ConcurrentCommit) as error:
        print(f"Nothing was changed. {error}", file=sys.stderr)
        return 1
