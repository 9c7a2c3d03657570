"""Assign row numbers at scale without shuffling all rows into a single partition."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.scratch import materialize


def with_row_id(df: DataFrame) -> DataFrame:
    """Ensure `df` has a unique `row_id` giving arrival order. If missing, generate it from the current row order."""
    if "row_id" in df.columns:
        return df
    return materialize(df.withColumn("row_id", F.monotonically_increasing_id()))


def with_position(
    df: DataFrame, order_cols: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add consecutive 1-based row numbers ordered by `order_cols`, which must be unique for deterministic results.

    Rows are range-partitioned, sorted and numbered within each partition, then offset so that numbering
    continues from the previous partition. Only one row of statistics per partition is collected. The partitions
    are materialized first because their boundaries are sampled and could change on recomputation.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_position = 1
    for partition_id, first_serial, n_rows in partition_stats:
        offsets[partition_id] = next_position - first_serial
        next_position += n_rows

    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_range")]
    return partitioned_df.withColumn(output_col, F.col("_serial") + offset).drop(
        "_range", "_serial"
    )
