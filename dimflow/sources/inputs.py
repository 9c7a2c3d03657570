"""Readers for text files and for directories with one `<table>.parquet` per table, using declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.numbering import with_position
from dimflow.store import Store
from dimflow.tables import FEED_LINES, STORE_TABLES, Table


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")


def read_store(spark: SparkSession, data_dir: str) -> Store:
    """Read the dimension and fact tables in `data_dir` into a store with empty logs."""
    return Store(
        lambda table: (
            read_table(spark, data_dir, table)
            if table in STORE_TABLES
            else table.empty(spark)
        )
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path`, numbering lines by file name and then by position in the file."""
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )
    return FEED_LINES.conform(
        with_position(lines_df, ["file_name", "block", "place"], "line_id")
    )
