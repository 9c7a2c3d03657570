"""Run a predefined query: `python -m dimflow.plans QUERY --tables FOLDER [--out PATH]`."""

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame

from dimflow.plans import (
    changes,
    checks,
    corrections,
    insights,
    loads,
    members,
    reports,
    storage,
    streams,
)
from dimflow.session import get_session


def all_queries() -> Iterator[Callable[..., DataFrame]]:
    for module in (
        reports,
        loads,
        checks,
        members,
        changes,
        corrections,
        storage,
        streams,
        insights,
    ):
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                yield function


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m dimflow.plans", description="Run a ready-made query."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in all_queries():
        subparser = subparsers.add_parser(
            query.__name__,
            help=query.__doc__.splitlines()[0],
            description=query.__doc__,
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--tables", required=True, help="folder with one <table>.parquet per table"
        )
        subparser.add_argument(
            "--out",
            help="new Parquet path for the result; without it, the first rows are shown",
        )
    args = parser.parse_args(argv)

    result_df = args.query(get_session(), args.tables)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
