"""Deduplicate incoming rows by key and match them against stored records.

Incoming data is heavily skewed toward a few keys. These hot keys are always resolved by aggregation, which
combines duplicates before the shuffle, and only the aggregated rows are joined to the store.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.operators import series
from dimflow.operators.geography import (
    prune_store_by_names,
    resolve_countries,
    with_country_id,
)
from dimflow.operators.joins import (
    fits_broadcast,
    hot_values,
    lookup,
    prefilter_by_keys,
)
from dimflow.scratch import materialize
from dimflow.store import Store, YearScope
from dimflow.tables import COUNTRIES, COUNTRY, FACT_KEY, FACTS, ID, REGION, Table


def first_per_key(df: DataFrame, key: Sequence[str], *aggregates: Column) -> DataFrame:
    """Return the `row_id` and measures of the earliest row for each key, plus any additional `aggregates`."""
    measures = [F.min_by(name, "row_id").alias(name) for name in ("air", "sea")]
    return df.groupBy(*key).agg(F.min("row_id").alias("row_id"), *measures, *aggregates)


def prune_store_for_feed(store: Store, feed: DataFrame) -> Store:
    """Prune `store` to the records that flat rows in `feed` can match, so load cost scales with the input size."""
    pruned_store = prune_store_by_names(store, feed)
    facts = store.facts_in_years_of(feed)
    if fits_broadcast(feed):
        feed_countries = pruned_store.countries.join(
            feed.select("country"), "country", "left_semi"
        )
        facts = prefilter_by_keys(facts, feed_countries, "country_id")
    return pruned_store.with_tables({FACTS: facts})


def prune_store_by_ids(
    store: Store, df: DataFrame, by_year: Sequence[Table] = (FACTS,)
) -> Store:
    """Like `prune_store_for_feed`, for id-keyed rows: prune countries by id, and `by_year` tables by id and year."""
    in_scope = YearScope.named_by(df, store.years).covers_row()
    tables = {
        COUNTRIES: store.countries,
        **{table: store[table].filter(in_scope) for table in by_year},
    }
    return store.with_tables(
        {
            table: prefilter_by_keys(stored, df, "country_id")
            for table, stored in tables.items()
        }
    )


def resolve_country_paths(store: Store, df: DataFrame) -> DataFrame:
    """Return each distinct name path of valid flat rows, with its first `row_id` and stored `country_id`, if any."""
    return materialize(
        resolve_countries(
            store, df.groupBy(COUNTRY.path).agg(F.min("row_id").alias("row_id"))
        )
    )


def match_rows(
    df: DataFrame, countries: DataFrame, facts: DataFrame, **aggregates: Column
) -> DataFrame:
    """Match the valid flat rows in `df` against each other and stored `facts`, shuffling them only once.

    `countries` maps the name path of every row to its `country_id`, which may be null. The result adds that id,
    `is_stored`, the fact's other columns as `stored_<name>`, and the `aggregates` over all rows with the same key,
    including `is_repeated`.

    Names make up most of a row's size, so they are replaced with a compact join key in `country` for the shuffle
    and then restored from `countries`.
    """
    countries = countries.select(*COUNTRY.path, "country_id")
    known = countries.filter("country_id IS NOT NULL").join(
        series.collect_by_country(facts), "country_id", "left"
    )
    countries = materialize(
        known.unionByName(
            countries.filter("country_id IS NULL"), allowMissingColumns=True
        )
    )
    join_key = _country_join_key(countries)

    def with_join_key(table: DataFrame) -> DataFrame:
        return table.withColumn("country", join_key).drop(*REGION.path)

    country_lookup = with_join_key(
        countries.withColumn("names", F.struct(*COUNTRY.path))
    )
    return (
        _match(with_join_key(df), [country_lookup], "country", aggregates)
        .drop("country")
        .select("*", "names.*")
        .drop("names")
    )


def match_facts(store: Store, df: DataFrame, **aggregates: Column) -> DataFrame:
    """Like `match_rows`, for valid id-keyed rows. Also adds `is_known`, indicating whether the country exists."""
    known = store.countries.selectExpr("country_id", "true AS is_known")
    stored = series.collect_by_country(store.facts.select(FACT_KEY))
    # Cast to the id type, since equal integers hash to the same value only if they have the same width.
    df = df.withColumn("country_id", F.col("country_id").cast(ID))
    return _match(df, [known, stored], "country_id", aggregates).fillna(
        False, ["is_known"]
    )


def _fingerprint() -> Column:
    return F.xxhash64(*COUNTRY.path)


def _country_join_key(countries: DataFrame) -> Column:
    """Return a unique join key for the name paths in `countries`: their hash, or the names if any hashes collide."""
    is_unique = countries.groupBy(_fingerprint()).count().filter("count > 1").isEmpty()
    return _fingerprint() if is_unique else F.struct(*COUNTRY.path)


def _match(
    df: DataFrame,
    tables: Sequence[DataFrame],
    country: str,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add `aggregates` per `country` and year to `df`, and join `tables`, which have one row per country.

    Rows are partitioned by country. To avoid skew, hot countries found by sampling are handled separately: their keys
    are aggregated and joined back instead. Sampling affects only how a row is processed, never the result.
    """
    key, aggregates = [country, "year"], {**aggregates, "n_rows": F.count("*")}

    def join_tables(keys: DataFrame, country_filter: Column) -> DataFrame:
        for table in tables:
            keys = keys.join(table.filter(country_filter), country, "left")
        flags = {
            "is_stored": F.isnotnull("stored_year"),
            "is_repeated": F.col("n_rows") > 1,
        }
        return (
            series.extract_year_values(keys, "stored_")
            .withColumns(flags)
            .drop("stored_year", "n_rows")
        )

    country_hash = f"xxhash64({country})"
    hot_hashes = hot_values(
        df.selectExpr(country_hash),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    is_hot = F.expr(
        f"{country_hash} IN ({', '.join(map(str, hot_hashes))})"
        if hot_hashes
        else "false"
    )

    window_cols = {
        name: agg.over(Window.partitionBy(key)) for name, agg in aggregates.items()
    }
    non_skewed = join_tables(
        df.filter(~is_hot).repartition(country).withColumns(window_cols), ~is_hot
    )
    if not hot_hashes:
        return non_skewed
    hot_keys = (
        df.filter(is_hot)
        .groupBy(key)
        .agg(*[agg.alias(name) for name, agg in aggregates.items()])
    )
    return non_skewed.unionByName(
        lookup(df.filter(is_hot), materialize(join_tables(hot_keys, is_hot)), key)
    )


def deduplicate_facts(matched: DataFrame) -> DataFrame:
    """Deduplicate the selected `matched` rows by fact key, even if a row arrived twice with the same `row_id`."""
    return matched.filter("NOT is_repeated").unionByName(
        matched.filter("is_repeated").dropDuplicates(FACT_KEY)
    )


def match_by_name(store: Store, keys: DataFrame) -> DataFrame:
    """Add `country_id`, `is_stored`, `stored_air` and `stored_sea` to rows that are unique by flat key."""
    stored = store.facts.withColumnsRenamed(
        {name: f"stored_{name}" for name in FACTS.columns}
    )
    # New countries have no id yet. Use a hash as a placeholder, since null keys would all go to one task.
    join_id = F.coalesce("country_id", F.xxhash64(*COUNTRY.path))
    join_condition = (join_id == F.col("stored_country_id")) & F.expr(
        "year = stored_year AND country_id IS NOT NULL"
    )
    return (
        with_country_id(store, keys)
        .join(stored, join_condition, "left")
        .withColumn("is_stored", F.isnotnull("stored_year"))
        .drop("stored_country_id", "stored_year")
    )


def match_by_id(store: Store, keys: DataFrame) -> DataFrame:
    """Add `is_stored` (fact exists) and `is_known` (country exists) to rows that are unique by fact key."""
    stored = store.facts.selectExpr(*FACT_KEY, "true AS is_stored")
    known = store.countries.selectExpr("country_id", "true AS is_known")
    flagged = keys.join(stored, FACT_KEY, "left").join(known, "country_id", "left")
    return flagged.fillna(False, ["is_stored", "is_known"])
