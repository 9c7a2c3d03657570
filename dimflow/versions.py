"""Fact versioning by event time (`sent_at`). Nulls sort first, and the highest `row_id` wins ties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.tables import FACT_KEY

_VERSION_ORDER_COLUMNS = ["sent_at", "row_id"]


def get_latest_versions(df: DataFrame) -> DataFrame:
    """Return the latest version for each fact key. The other columns break remaining ties, in column order."""
    other_cols = [
        name for name in df.columns if name not in (*FACT_KEY, *_VERSION_ORDER_COLUMNS)
    ]
    latest_df = df.groupBy(FACT_KEY).agg(
        F.max(F.struct(*_VERSION_ORDER_COLUMNS, *other_cols)).alias("latest")
    )
    return latest_df.select(*FACT_KEY, "latest.*").select(df.columns)


def apply_latest_revisions(facts_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Replace each fact's measures with those of its latest revision, if it has one."""
    measures_df = get_latest_versions(revisions_df).selectExpr(
        *FACT_KEY, "air AS new_air", "sea AS new_sea"
    )
    df = facts_df.join(measures_df, FACT_KEY, "left")
    return df.withColumns(
        {name: F.coalesce(f"new_{name}", name) for name in ("air", "sea")}
    ).select(facts_df.columns)
