"""Join helpers that handle key skew and avoid shuffles when one side is small."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from dimflow.scratch import materialize

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 4
SALTS_PER_PARTITION = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` to get its actual size if the estimate exceeds the broadcast threshold.

    Size estimates after a filter or aggregation are far too high, and shuffling a large table to
    join a small result costs much more than materializing that result.
    """
    return df if fits_broadcast(df) else materialize(df)


def prefilter_by_keys(table: DataFrame, df: DataFrame, key_col: str) -> DataFrame:
    """Filter a large `table` to the `key_col` values in `df` if `df` is small; otherwise return it unchanged.

    An outer or anti join cannot broadcast its preserved side. Without this step, checking
    a small batch against a large table would shuffle the whole table.
    """
    if fits_broadcast(table) or not fits_broadcast(df):
        return table
    values = F.broadcast(df.select(key_col).distinct())
    return materialize(table.join(values, key_col, "left_semi").select(table.columns))


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = True,
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup `table` with few rows per key.

    A small table is broadcast. Otherwise the hot keys in a sample of `df` are salted: their rows are
    distributed across all shuffle partitions, and the matching table rows are replicated to each. Sampling
    affects only partitioning, never the result. `how` is "left", "inner", "left_semi" or "left_anti".
    The join is null-safe unless `nulls_match` is false, which lets Spark use its faster sort and
    hash table for a single integer key.
    """
    if fits_broadcast(table):
        return _join(df, F.broadcast(table), on, how, nulls_match)

    df = materialize(df) if _is_expensive_to_sample(df) else df
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Cast to bigint, since equal integers hash to the same value only if they have the same width.
    key_exprs = [
        (
            f"bigint({name})"
            if isinstance(df.schema[name].dataType, IntegralType)
            else name
        )
        for name in on
    ]
    key_hash = f"xxhash64({', '.join(key_exprs)})"
    if not (hot_hashes := hot_values(df.selectExpr(key_hash), partitions)):
        return _join(df, table, on, how, nulls_match)

    n_salts = F.expr(
        f"if({key_hash} IN ({', '.join(map(str, hot_hashes))}), {partitions * SALTS_PER_PARTITION}, 1)"
    )
    # Unlike a random salt, this one is stable across task retries, and it still spreads exact duplicates.
    salted = df.withColumn(
        "_salt", F.pmod(F.hash(*df.columns, F.spark_partition_id()), n_salts)
    )
    replicated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return _join(salted, replicated, [*on, "_salt"], how, nulls_match).drop("_salt")


def hot_values(values: DataFrame, partitions: int) -> list:
    """Sample a single column and return the values that would each fill at least a tenth of a partition.

    This yields at most ten values per partition.
    """
    counts = (
        values.toDF("value").sample(SAMPLE_FRACTION, seed=0).groupBy("value").count()
    )
    threshold = counts.agg(
        F.greatest(F.sum("count") / partitions / 10, F.lit(MIN_SAMPLED_ROWS))
    ).scalar()
    return [row.value for row in counts.where(F.col("count") >= threshold).collect()]


def _is_expensive_to_sample(df: DataFrame) -> bool:
    """Return whether sampling `df` would recompute more than a scan."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return bool(
        re.search(
            r"^[ :+-]*(Join|Aggregate|Window|\w*(Arrow|Pandas|Python))",
            plan,
            re.MULTILINE,
        )
    )


def _join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    right_aliases = {name: f"_right_{name}" for name in on}
    eq_op = "<=>" if nulls_match else "="
    join_condition = F.expr(
        " AND ".join(f"{name} {eq_op} {alias}" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )
