"""Tests for name matching. All names and misspellings are synthetic, except those in the sample tables."""

import itertools
import os
import random

from dimflow.analytics import names
from dimflow.operators.components import connected_components
from dimflow.plans import insights
from dimflow.tables import COUNTRIES, FACTS
from tests.support import (
    make_df,
    read_tables,
    collect_sorted_rows,
    session_settings,
    make_store,
)


def is_one_edit_apart(left, right):
    prefix_len = len(os.path.commonprefix([left, right]))
    return left != right and any(
        left[prefix_len + a :] == right[prefix_len + b :]
        for a, b in [(1, 1), (1, 0), (0, 1)]
    )


def reference_connected_components(pairs):
    components = {}
    for left, right in pairs:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return components


def reference_duplicate_groups(countries):
    matched_pairs = (
        (a, b)
        for a, b in itertools.combinations(countries, 2)
        if a[1] == b[1] and is_one_edit_apart(a[2], b[2])
    )
    groups = reference_connected_components(matched_pairs)
    return sorted(
        (*country, min(group)[0], len(group)) for country, group in groups.items()
    )


def test_misspelling_groups_match_reference_on_sample_data(spark, data_root):
    expected = reference_duplicate_groups(read_tables(data_root / "sf0.01")[COUNTRIES])
    assert (
        collect_sorted_rows(
            insights.misspelling_groups(spark, str(data_root / "sf0.01"))
        )
        == expected
    )


def test_single_edits_are_detected_at_any_position_and_name_length(spark):
    rng = random.Random(3)
    alphabet = "ab \N{LATIN SMALL LETTER E WITH ACUTE}\N{COMBINING ACUTE ACCENT}\N{EARTH GLOBE EUROPE-AFRICA}"

    def make_random_name(length):
        return "".join(rng.choices(alphabet, k=length))

    short_names = sorted({make_random_name(rng.randrange(3, 7)) for _ in range(300)})
    regions = [["", "x", "yz"], ["same", "same"], ["ab", "ba"], short_names]
    regions.append(["a" * 50_000, "a" * 50_001, "a" * 50_003])
    for length in (127, 128, 129, 256, 3000):
        for pos in (0, 126, 127, 128, length - 1, length):
            name = make_random_name(length)
            edits = [("x", 0), ("x", 1), ("", 1), ("xx", 1)]
            regions += [
                [name, name[:pos] + inserted + name[pos + n_deleted :]]
                for inserted, n_deleted in edits
            ]
    rows = [
        (region, name) for region, members in enumerate(regions) for name in members
    ]
    countries = [
        (key, *row) for key, row in zip(rng.sample(range(10_000), len(rows)), rows)
    ]
    result_df = names.misspelling_groups(make_df(spark, COUNTRIES, countries))
    assert collect_sorted_rows(result_df) == reference_duplicate_groups(countries)


def test_connected_components_merge_across_batches(spark):
    shuffled_nodes = random.Random(5).sample(range(1000, 2000), 400)
    pairs = [
        *itertools.pairwise(range(400)),
        *itertools.pairwise(shuffled_nodes),
        *[(2999, n) for n in range(2000, 2300)],
    ]
    edges = spark.createDataFrame(
        [(0, *pair) for pair in pairs], "block bigint, node bigint, neighbour bigint"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual = collect_sorted_rows(connected_components(edges, edges_per_merge=50))
    assert actual == sorted(
        (node, min(component))
        for node, component in reference_connected_components(pairs).items()
    )


def test_name_variants_normalize_case_whitespace_and_unicode_but_not_accents(spark):
    spellings = [
        "\N{LATIN CAPITAL LETTER E WITH ACUTE}ste Sur",
        "\te\N{COMBINING ACUTE ACCENT}STE\N{NO-BREAK SPACE} sur ",
        "Este Sur",
        "",
        " \t",
        "\N{KELVIN SIGN}",
        "k",
    ]
    countries = [(key, 1, name) for key, name in enumerate(spellings)] + [
        (9, 2, "Este Sur")
    ]
    facts = [
        (0, 2000, 1, 1),
        (0, 2001, 1, 1),
        (1, 2001, 1, 1),
        (2, 2000, 1, 1),
        (3, 2000, 1, 1),
    ]
    variants = names.name_variants(
        make_store(spark, {COUNTRIES: countries, FACTS: facts})
    )
    actual = collect_sorted_rows(
        variants, "country_id", "keeper_id", "n_facts", "clashing_years"
    )
    assert actual == [
        (0, 0, 2, 1),
        (1, 0, 1, 1),
        (3, 3, 1, 0),
        (4, 3, 0, 0),
        (5, 5, 0, 0),
        (6, 5, 0, 0),
    ]
