"""All benchmark items in these tests are synthetic."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimflow.llm import decontamination, queries
from dimflow.llm.tiling import greedy_tiles
from dimflow.llm.words import split_words
from tests.llm.support import (
    to_multiset,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
TOKENS = st.lists(
    st.sampled_from([[1], [2], [3], [1, 2, 1, 3, 3, 2, 1, 1, 2]]), max_size=10
).map(lambda chunks: sum(chunks, []))


def reference_greedy_tiling(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(p, t):
        n = 0
        while (
            p + n < len(pattern) and t + n < len(text) and pattern[p + n] == text[t + n]
        ):
            n += 1
        return n

    while True:
        starts = product(range(len(pattern)), range(len(text)))
        p, t = max(starts, key=lambda start: match_length(*start), default=(0, 0))
        if (length := match_length(p, t)) < min_match:
            return tiles
        tiles.append((p, t, length))
        pattern[p : p + length], text[t : t + length] = [-1] * length, [-2] * length


@settings(max_examples=300, deadline=None, database=None)
@given(TOKENS, TOKENS, st.integers(1, 5))
def test_running_karp_rabin_matches_reference_greedy_tiling(pattern, text, min_match):
    tiles = greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_match
    )
    assert tiles == reference_greedy_tiling(pattern, text, min_match)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aÉé1 ,\n\0—«。語", "abcdefgh"])).map("".join),
        min_size=1,
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    expected = [
        (text_index, word)
        for text_index, text in enumerate(texts)
        for word in re.findall(r"\w+", text.lower())
    ]
    words = split_words(pa.array(["skipped", *texts])[1:])
    assert words.owners.tolist() == [text_index for text_index, _ in expected]
    pairs = set(zip(words.hashes().tolist(), (word for _, word in expected)))
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


@pytest.mark.usefixtures("no_broadcast")
def test_detects_reordered_and_partial_contamination_and_keeps_clean_documents(spark):
    item_text = make_numbered_words("w", 0, 20)
    boilerplate = "which of the following is true of"
    items = [
        (7, item_text),
        (9, item_text),
        (3, None),
        (4, "too short"),
        (None, make_numbered_words("n", 0, 5)),
        (5, boilerplate),
    ]
    items += [
        (
            100 + i,
            f"choose the one best answer to {make_numbered_words(f'q{i}x', 0, 10)}",
        )
        for i in range(12)
    ]
    items += [
        (200 + i, f"{boilerplate} {make_numbered_words(f'r{i}x', 0, 10)}")
        for i in range(12)
    ]
    cases = [
        (
            (1, f"{generate_text(0, 100_000)} {item_text}"),
            (1.0, 7, 1, [(0, 100_000, 20)]),
        ),
        (
            (
                2,
                f"{make_numbered_words('W', 12, 20)}, and so: {make_numbered_words('w', 0, 12)}",
            ),
            (1.0, 7, 1, [(0, 10, 12), (12, 0, 8)]),
        ),
        *[((3, make_numbered_words("w", 0, 12)), (0.6, 7, 1, [(0, 0, 12)]))] * 2,
        ((3, make_numbered_words("w", 0, 11)), None),
        (
            (
                4,
                f"{make_numbered_words('w', 0, 9)} gap {make_numbered_words('w', 8, 12)}",
            ),
            None,
        ),
        ((5, " ".join(reversed(item_text.split()))), None),
        (
            (None, f"{make_numbered_words('n', 0, 5)} {item_text}"),
            (1.0, 7, 2, [(0, 5, 20)]),
        ),
        (
            (6, f"choose the one best answer to {make_numbered_words('q2x', 0, 4)}"),
            (0.625, 102, 1, [(0, 0, 10)]),
        ),
        ((7, "choose the one best answer to too short"), None),
        ((8, boilerplate), (1.0, 5, 1, [(0, 0, 7)])),
        ((9, None), None),
        ((10, ""), None),
    ]
    docs_df = with_conflicting_columns(table(spark, [doc for doc, _ in cases]))
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    actual = decontamination.find_contamination(docs_df, benchmark_df).collect()
    expected = [
        (doc[0], match is not None, *(match or (0.0, None, 0, [])))
        for doc, match in cases
    ]
    assert to_multiset(
        (*row[:-1], [tuple(tile) for tile in row.tiles]) for row in actual
    ) == to_multiset(expected)

    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(row[:2] for row in clean_df.collect()) == to_multiset(
        doc for doc, match in cases if not match
    )


def test_skewed_seeds_are_salted_without_losing_matches(spark, salted_keys):
    items = [(1, make_numbered_words("w", 0, 8)), (2, make_numbered_words("w", 0, 10))]
    docs = [
        (doc_id, make_numbered_words("w", 0, 8 if doc_id % 3 else 4))
        for doc_id in range(1500)
    ]
    result_df = decontamination.find_contamination(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA)
    )
    assert to_multiset(result_df.select("doc_id", "n_items").collect()) == to_multiset(
        (doc_id, 2 * bool(doc_id % 3)) for doc_id, _ in docs
    )
    assert any("seed" in key for key in salted_keys)


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_empty_corpus_or_benchmark_reports_no_contamination(spark, docs, items):
    result_df = decontamination.find_contamination(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA)
    )
    assert [row.contaminated for row in result_df.collect()] == [False] * len(docs)


def test_flags_sample_documents_containing_benchmark_items(spark, medium_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text) for (text,) in read_sample_rows(medium_dir, "benchmark", "text")
    ]
    docs = [
        (doc_id, normalize(text))
        for doc_id, text in read_sample_rows(medium_dir, "documents", "doc_id", "text")
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    assert to_multiset(
        row[:2] for row in queries.benchmark_contamination(spark, medium_dir).collect()
    ) == to_multiset(expected)
