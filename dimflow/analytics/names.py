"""Find duplicate countries caused by exact name matching during loads."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.measures import sums
from dimflow.operators.components import connected_components
from dimflow.operators.joins import lookup, materialize_if_large, union_all
from dimflow.scratch import materialize
from dimflow.store import Store

_MAX_PIECE_LENGTH = 128


def normalize_name(name: Column) -> Column:
    """Normalize `name` to lowercase Unicode NFC, then collapse and trim spaces, tabs and no-break spaces."""

    @F.pandas_udf("string")
    def to_nfc_lower(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFC", text).lower(), na_action="ignore"
        )

    # Spark has no built-in Unicode normalization. ASCII needs none, so only non-ASCII names are sent to the UDF.
    is_ascii = F.octet_length(name) == F.length(name)
    normalized = F.coalesce(to_nfc_lower(F.when(~is_ascii, name)), F.lower(name))
    return F.trim(F.regexp_replace(normalized, "[ \t\N{NO-BREAK SPACE}]+", " "))


def variant_groups(countries: DataFrame) -> DataFrame:
    """Return countries that share a normalized name within a region, with the group's lowest id as `keeper_id`."""
    group_keys = ["region_id", "plain"]
    countries = materialize(
        countries.withColumn("plain", normalize_name(F.col("country")))
    )
    groups = countries.groupBy(group_keys).agg(
        F.min("country_id").alias("keeper_id"), F.count("*").alias("size")
    )
    variants = lookup(countries, groups.where("size > 1"), group_keys, "inner")
    return materialize(
        variants.select("country_id", "region_id", "country", "keeper_id")
    )


def name_variants(store: Store) -> DataFrame:
    """Return countries that share a normalized name within a region, with fact and merge conflict counts.

    `keeper_id` is the group's lowest id. `clashing_years` counts the years in which both this country
    and another one in its group have a fact.
    """
    variants = variant_groups(store.countries)
    facts = store.facts.join(variants, "country_id").select(
        "country_id", "keeper_id", "year"
    )
    year_counts = facts.groupBy("keeper_id", "year").agg(
        F.min("country_id").alias("country_id"), F.count("*").alias("n")
    )
    indicators = [
        facts.select("country_id", F.lit(1).alias("n_facts")),
        year_counts.where("n = 1").select("country_id", F.lit(1).alias("n_alone")),
    ]
    counts = (
        union_all(indicators).groupBy("country_id").agg(*sums("n_facts", "n_alone"))
    )
    counts = counts.selectExpr(
        "country_id", "n_facts", "n_facts - n_alone AS clashing_years"
    )
    return variants.join(counts, "country_id", "left").fillna(
        0, ["n_facts", "clashing_years"]
    )


def misspelling_groups(countries: DataFrame) -> DataFrame:
    """Cluster countries within a region whose names are transitively connected by single-character edits."""
    members = materialize(
        connected_components(build_typo_edges(countries)).toDF("country_id", "group_id")
    )
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return countries.join(lookup(members, sizes, ["group_id"]), "country_id")


def build_typo_edges(countries: DataFrame) -> DataFrame:
    """Build edges with the same connected components as the edit-distance-1 graph of each region's country names.

    A pattern is a name with a wildcard substituted for one character or inserted at one position. Two
    distinct names have edit distance 1 if and only if they share a pattern, so linking each to the pattern's
    lowest id finds every connection without pairwise comparison. A pattern matches at most one name per
    wildcard value. Hashes only prune unshared patterns; the remaining candidates are compared as strings.
    """
    # Deleting any character in a run of repeats gives the same name, so one pattern per run is enough to link to it.
    hash_window = Window.partitionBy("pattern_hash")
    is_needed = (F.sum("covered").over(hash_window) > 1) | (
        F.count_if(~F.col("continues_run")).over(hash_window) > 1
    )
    candidates = (
        _hashed_patterns(countries)
        .withColumn("is_needed", is_needed)
        .where("is_needed")
    )

    prefix, suffix = _prefix_and_suffix(F.col("country"), F.col("at"), F.col("covered"))
    pattern_window = Window.partitionBy("region_id", prefix, suffix)
    edges = candidates.join(countries, "country_id").select(
        F.col("region_id").alias("block"),
        F.col("country_id").alias("node"),
        F.min("country_id").over(pattern_window).alias("neighbour"),
        (
            F.min("country").over(pattern_window)
            != F.max("country").over(pattern_window)
        ).alias("names_differ"),
    )
    return edges.where("names_differ").drop("names_differ")


def _hashed_patterns(countries: DataFrame) -> DataFrame:
    """Return hashed candidate patterns, whose wildcard replaces `covered` characters at zero-based offset `at`.

    Patterns are generated per chunk, where a chunk is half a name, capped at `_MAX_PIECE_LENGTH`. Names that
    share a pattern are identical outside its chunk, so one hash per chunk prunes most patterns before they
    are generated and avoids hashing a very long name once per character.
    """
    name, covered, start, offset = map(F.col, ["country", "covered", "start", "offset"])
    n_positions = F.length(name) + 1 - covered
    chunk_length = F.least(F.ceil(n_positions / 2), F.lit(_MAX_PIECE_LENGTH)).cast(
        "int"
    )
    width = chunk_length - 1 + covered
    chunks = materialize(
        countries.withColumn("covered", F.explode(F.lit([0, 1])))
        .where(n_positions > 0)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), n_positions - 1, chunk_length))
        )
        .select(
            "country_id",
            "covered",
            "start",
            F.least(n_positions - start, chunk_length).alias("n_places"),
            name.substr(start + 1, width).alias("piece"),
            F.xxhash64(
                "region_id", n_positions, *_prefix_and_suffix(name, start, width)
            ).alias("outside"),
        )
    )
    shared_hashes = materialize_if_large(
        chunks.groupBy("outside").count().where("count > 1").select("outside")
    )
    return (
        lookup(chunks, shared_hashes, ["outside"], "left_semi")
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("n_places") - 1)))
        .select(
            "country_id",
            "covered",
            (start + offset).alias("at"),
            F.xxhash64(
                "outside", *_prefix_and_suffix(F.col("piece"), offset, covered)
            ).alias("pattern_hash"),
            F.expr(
                "covered = 1 AND offset > 0 AND substr(piece, offset, 1) = substr(piece, offset + 1, 1)"
            ).alias("continues_run"),
        )
    )


def _prefix_and_suffix(
    text: Column, start: Column, width: Column
) -> tuple[Column, Column]:
    """Return the substrings of `text` before and after the `width` characters at zero-based offset `start`."""
    return F.substr(text, F.lit(1), start), F.substr(text, start + width + 1)
