"""Shared text normalization and document key conventions for corpus operators.

Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. A document is identified
by its `doc_id` and text. Rows that match on both are the same document and get the same result. Documents
are ordered by `doc_id`, nulls last, with ties broken by a hash of the text.
"""

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["doc", "variant"]
LAST_ID = 2**63 - 1
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` references it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def document_key(id_column: str = "doc_id") -> list[Column]:
    """Return the non-null key columns `doc` and `variant`, which identify and order documents."""
    doc_id = F.col(id_column).cast("bigint")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return [
        F.coalesce(doc_id, F.lit(LAST_ID)).alias("doc"),
        F.xxhash64(doc_id.isNull(), text).alias("variant"),
    ]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `df` as a top-level column, replacing columns with the same name."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_documents(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join `docs` to `results`, which has one row per document key and takes precedence on column name conflicts."""
    key_aliases = {name: unique_column_name(docs, f"_{name}") for name in KEY}
    docs = docs.drop(*(name for name in results.columns if name not in KEY))
    join_conditions = [
        key == F.col(key_aliases[name]) for name, key in zip(KEY, document_key())
    ]
    return docs.join(
        results.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
