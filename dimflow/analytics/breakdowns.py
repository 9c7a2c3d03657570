"""Break down the report's continent totals by region and by top countries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.measures import fact_totals, total_arrivals
from dimflow.operators.geography import member_paths
from dimflow.operators.joins import lookup, materialize_if_large
from dimflow.operators.report import with_total_and_average
from dimflow.scratch import materialize
from dimflow.store import Store
from dimflow.tables import FACT_KEY, REGION

_GROUP_KEYS = ["year", "continent"]


def region_by_year(store: Store) -> DataFrame:
    """Return the totals, rounded mean and share of the continent total for each year and region."""
    totals = (
        store.facts.join(store.countries, "country_id")
        .groupBy("year", "region_id")
        .agg(*fact_totals())
    )
    with_names = totals.join(member_paths(store, REGION), "region_id").drop(
        "region_id", "continent_id"
    )
    region_totals = with_total_and_average(materialize(with_names))

    continent_totals = materialize_if_large(
        region_totals.groupBy(_GROUP_KEYS).agg(F.sum("total").alias("continent_total"))
    )
    share = F.try_divide("total", "continent_total").alias("continent_share")
    return lookup(region_totals, continent_totals, _GROUP_KEYS).select(
        *_GROUP_KEYS,
        "region",
        "n_facts",
        "air_total",
        "sea_total",
        "total",
        "average",
        share
    )


def top_countries(store: Store, k: int) -> DataFrame:
    """Return the top `k` countries by arrivals per year and continent, with their shares. Ties go to the lowest id.

    Spark also applies the rank limit before the shuffle, so no single task sorts a whole continent.
    Ranks and totals reuse the shuffle from the same join on ids; names are joined only to the top `k` rows.
    """
    group_keys = ["year", "continent_id"]
    geography = lookup(store.countries, store.regions, ["region_id"], "inner").select(
        "country_id", "continent_id"
    )
    facts = store.facts.select(*FACT_KEY, total_arrivals().alias("total")).join(
        materialize_if_large(geography), "country_id"
    )
    rank_window = Window.partitionBy(group_keys).orderBy(F.desc("total"), "country_id")
    top_k = facts.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= k
    )
    continent_totals = facts.groupBy(group_keys).agg(
        F.sum("total").alias("continent_total")
    )
    with_names = (
        top_k.join(continent_totals, group_keys)
        .join(store.continents, "continent_id")
        .join(store.countries, "country_id")
    )
    share = F.try_divide("total", "continent_total").alias("share")
    return with_names.select(
        *_GROUP_KEYS, "place", "country_id", "country", "total", share
    )
