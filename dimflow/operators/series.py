"""Match rows to facts by joining on country and then looking up the year in per-country arrays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SERIES_SUFFIX = "_series"


def collect_by_country(facts: DataFrame) -> DataFrame:
    """Return one row per `country_id`, collecting each remaining column into an array with one element per year."""
    value_cols = [name for name in facts.columns if name != "country_id"]
    # Facts are partitioned by year, so map-side aggregation has nothing to combine before the shuffle.
    series = (
        facts.repartition("country_id")
        .groupBy("country_id")
        .agg(F.collect_list(F.struct(value_cols)).alias("all"))
    )
    return series.select(
        "country_id",
        *[F.col("all")[name].alias(name + _SERIES_SUFFIX) for name in value_cols],
    )


def extract_year_values(df: DataFrame, prefix: str) -> DataFrame:
    """Replace each `collect_by_country` array with a prefixed column holding its value for the row's `year`, or null."""
    array_cols = [name for name in df.columns if name.endswith(_SERIES_SUFFIX)]
    year_index = F.expr(f"int(array_position(year{_SERIES_SUFFIX}, year)) - 1")
    return df.withColumns(
        {
            prefix + name.removesuffix(_SERIES_SUFFIX): F.get(name, year_index)
            for name in array_cols
        }
    ).drop(*array_cols)


def with_annotations(facts: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join `annotations`, which must be unique per fact key. Joining names afterwards needs no extra shuffle."""
    annotated_df = extract_year_values(
        facts.join(collect_by_country(annotations), "country_id", "left"), "noted_"
    )
    annotation_cols = [
        F.col(f"noted_{name}").alias(name)
        for name in annotations.columns
        if name not in facts.columns
    ]
    return annotated_df.select(*facts.columns, *annotation_cols)
