"""Synthetic text, edge-case rows and DuckDB comparison helpers for the corpus tests."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = ["ka", "lo", "mi", "né", "su", "tor", "vin", "ßa", "re", "du", "pel", "ho"]

# Names of the operators' intermediate and output columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc variant _doc _variant _marks _fields data base start count row group component fingerprint score kept spans "
    "n_tokens token_ids toxic item_id coverage findings license host verdict payload record_id position a.b x`y"
).split()


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def table(spark, rows, schema="doc_id bigint, text string"):
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(3)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def read_sample_rows(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def to_multiset(rows):
    """Convert rows to a multiset for order-independent comparison. Rows may contain lists."""
    return Counter(repr(tuple(row)) for row in rows)


def assert_matches_sql(actual_df, sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert to_multiset(actual_df.collect()) == to_multiset(expected.fetchall())
