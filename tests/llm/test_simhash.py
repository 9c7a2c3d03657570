import random
import re
import string
from itertools import combinations

import pytest
import xxhash

from dimflow.llm import queries, simhash
from tests.llm.support import (
    to_multiset,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    ("max_distance", "cell_capacity"), [(0, 512), (2, 24), (3, 512)]
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, max_distance, cell_capacity
):
    rng = random.Random(max_distance)
    centers = [rng.getrandbits(64) for _ in range(60)]
    values = {
        (center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6))))
        - 2**63
        for center in centers * 4 + centers[:1] * 500
    }
    fingerprints_df = table(
        spark, [(value,) for value in values] * 2, "fingerprint bigint"
    )
    edges = simhash.link_fingerprints(
        fingerprints_df, max_distance, cell_capacity
    ).collect()
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(
        values, reference_near_duplicate_pairs(dict(zip(values, values)), max_distance)
    )
    assert len(edges) < len(values)


def test_large_near_duplicate_cluster_is_salted_and_remains_connected(
    spark, salted_keys
):
    values = [
        0,
        *(
            1 << first_bit | 1 << second_bit
            for first_bit, second_bit in combinations(range(63), 2)
        ),
    ]
    fingerprints_df = table(spark, zip([*values, -1]), "fingerprint bigint")
    assert reference_connected_components(
        values, simhash.link_fingerprints(fingerprints_df, cell_capacity=700).collect()
    )[0] == set(values)
    assert any("cell" in key for key in salted_keys)


@pytest.fixture(scope="module")
def odd_rows():
    long_text = generate_text(0, 40_000)
    short_docs = [
        (5, "Two\tWORDS"),
        (6, "two  words\n"),
        (7, "É"),
        (8, "é"),
        (9, "a\xa0b"),
        (None, "alone"),
        (None, "É"),
    ]
    return [
        (2, long_text),
        (1, long_text + " more"),
        (3, None),
        (4, " \n"),
        *short_docs,
        *[(10, generate_text(1, 9))] * 2,
        (10, generate_text(2, 9)),
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_assigns_fingerprint_and_component_to_edge_case_rows(spark, odd_rows):
    actual = simhash.near_duplicates(
        with_conflicting_columns(table(spark, odd_rows))
    ).collect()
    expected_components = [1, 1, 3, 3, 5, 5, 7, 8, 9, None, 7, 10, 10, 10]
    assert to_multiset(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual
    ) == to_multiset(
        (doc_id, reference_fingerprint(text), component)
        for (doc_id, text), component in zip(odd_rows, expected_components)
    )


def test_deduplication_keeps_one_row_per_cluster(spark, odd_rows):
    docs_df = with_conflicting_columns(table(spark, odd_rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(row[:1] for row in deduplicated_df.collect()) == to_multiset(
        zip([1, 3, 5, 7, 8, 9, None, 10, 10])
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicates(table(spark, [])).collect() == []


def test_sample_corpus_matches_all_pairs_comparison(spark, small_dir):
    docs = read_sample_rows(small_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    components = reference_connected_components(
        fingerprints, reference_near_duplicate_pairs(fingerprints, 2)
    )
    expected = [
        (doc_id, f"{value:016x}", min(components[doc_id]))
        for doc_id, value in fingerprints.items()
    ]
    assert to_multiset(
        queries.simhash_components(spark, small_dir).collect()
    ) == to_multiset(expected)
