"""Helpers that move rows between Python, Spark, Parquet and DuckDB."""

import re
from collections import Counter, defaultdict
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dimflow import Store
from dimflow.operators.geography import flat_view, member_paths
from dimflow.tables import (
    COUNTRY,
    DELETE_REQUESTS,
    DIRECT_FACTS,
    FACTS,
    FEED,
    FEED_LINES,
    STORE_TABLES,
    YEAR_MOVES,
)

INPUT_TABLES = (
    *STORE_TABLES,
    FEED,
    FEED_LINES,
    DIRECT_FACTS,
    YEAR_MOVES,
    DELETE_REQUESTS,
)

SPARK_TYPE_NAMES = {"INTEGER": "int", "VARCHAR": "string"}


def _to_arrow_table(table, rows):
    """Build an Arrow table from tuples in column order, filling missing trailing values with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row)) for row in rows], to_arrow_schema(table.schema)
    )


def make_df(spark, table, rows):
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def make_feed(spark, *rows):
    """A feed of (country, total, air, sea, region, continent, year) rows, numbered from 1, in one batch."""
    return make_df(
        spark, FEED, [(row_id, 1, *row) for row_id, row in enumerate(rows, 1)]
    )


def make_store(spark, tables):
    return Store.of(
        spark,
        {
            table: make_df(spark, table, tables[table])
            for table in STORE_TABLES
            if table in tables
        },
    )


def write_tables(data_dir, tables):
    for table in INPUT_TABLES:
        pq.write_table(
            _to_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def read_tables(data_dir):
    def read_rows(table):
        columns = pq.read_table(
            f"{data_dir}/{table.name}.parquet", columns=table.columns
        ).columns
        return list(zip(*[column.to_pylist() for column in columns]))

    return {table: read_rows(table) for table in INPUT_TABLES}


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as tuples in ascending order, nulls first."""
    tuples = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def collect_log_rows(store, table):
    """Collect the sorted rows of a log table, excluding the write id."""
    return collect_sorted_rows(store[table], *table.columns)


def collect_store_tables(store):
    return {table: collect_sorted_rows(store[table]) for table in STORE_TABLES}


def collect_facts_by_name(store):
    rows = flat_view(store).collect()
    facts = {
        (row.continent, row.region, row.country, row.year): (row.air, row.sea)
        for row in rows
    }
    assert len(facts) == len(rows)
    return facts


def list_files_by_year(store, table=FACTS):
    files = defaultdict(set)
    for path in (
        path for path in store[table].inputFiles() if f"/{table.name}/" in path
    ):
        files[int(re.search(r"/year=(\d+)/", path)[1])].add(path)
    return dict(files)


def assert_store_integrity(store):
    """Assert that none of the five tables has nulls, duplicate keys or orphaned foreign keys."""
    tables = {table: store[table].collect() for table in STORE_TABLES}
    for table, rows in tables.items():
        assert not any(None in tuple(row) for row in rows), table
        for key in filter(None, [table.key, table.natural_key]):
            assert len({tuple(row[name] for name in key) for row in rows}) == len(
                rows
            ), (table, key)
        for parent in table.parents:
            (key,) = parent.key
            assert {row[key] for row in rows} <= {row[key] for row in tables[parent]}, (
                table,
                parent,
            )


def assert_same_state(store, model):
    """Assert that `store` passes integrity checks and matches the members, years and facts of a `SequentialStore`."""
    assert_store_integrity(store)
    assert collect_facts_by_name(store) == model.facts
    assert dict(collect_sorted_rows(store.years)) == model.years
    paths = {
        path
        for level in COUNTRY.lineage
        for path in collect_sorted_rows(member_paths(store, level), *level.path)
    }
    assert paths == model.members


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that `result_df` has the columns, types and rows DuckDB returns for `sql` on the tables in `data_dir`."""

    def to_multiset(rows):
        return Counter(
            tuple(f"{v:.10g}" if isinstance(v, float) else v for v in row)
            for row in rows
        )

    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.sql(
                f"CREATE VIEW {table.name} AS SELECT * FROM '{data_dir}/{table.name}.parquet'"
            )
        expected = connection.sql(sql)
        types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, types))
        assert to_multiset(result_df.collect()) == to_multiset(expected.fetchall())


def get_executed_plan(df):
    """Execute `df` and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
