"""Exact integer sets stored as one 64-bit bitmap row per block. Dense sets, such as years, need only a few rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def block_index(value_col: str) -> Column:
    """Return the `block` index of `value_col`, for use as a grouping or join key."""
    return F.expr(f"shiftright(bigint({value_col}), 6)").alias("block")


def collect(value_col: str, condition: str = "true") -> Column:
    """Aggregate a block's values into a bitmap, including only rows that match `condition`."""
    return F.expr(f"bit_or(if({condition}, shiftleft(1L, int({value_col} & 63)), 0L))")


def contains(bitmap_col: str, value_col: str) -> Column:
    """Check whether `value_col` is set in its block's bitmap. Returns false for a null bitmap."""
    return F.expr(f"(getbit({bitmap_col}, int({value_col} & 63)) = 1) IS TRUE")
