import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimflow.llm import bwt, queries, repeats
from tests.llm.support import (
    to_multiset,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)


def reference_remove_repeats(rows, window_size):
    """Return the removed spans and retained bytes for each distinct row, using a set of all earlier windows."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id, text] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def assert_matches_reference(result_df, rows, window_size):
    expected = reference_remove_repeats(rows, window_size)
    actual = result_df.collect()
    assert to_multiset((row.doc_id, row.text) for row in actual) == to_multiset(rows)
    for row in actual:
        assert ([tuple(span) for span in row.spans], row.kept) == expected[
            row.doc_id, row.text
        ]
        assert (
            row.n_bytes
            == len((row.text or "").encode())
            == row.n_removed + len(row.kept)
        )


BYTE_STRINGS = st.lists(
    st.sampled_from([b"a", b"b", b"\xff", b"abaababaabaab"]), max_size=8
).map(b"".join)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 60),
)
def test_bwt_merge_order_and_lcp_match_full_suffix_sort(shards, depth):
    transforms = [
        bwt.transform(np.frombuffer(b"\0".join(strings) + b"\0", np.uint8))
        for strings in shards
    ]
    strings = sum(shards, [])
    suffixes = [b""] * sum(map(len, transforms))
    rows = iter(bwt.locate(transforms, np.array([len(string) for string in strings])))
    for string in strings:
        for start in range(len(string)):
            suffixes[next(rows)] = string[start : start + depth]

    merged = bwt.merge(transforms, depth)
    sorted_suffixes = sorted(suffixes)
    assert [suffixes[row] for row in merged.interleave] == sorted_suffixes
    shard_by_row = np.repeat(
        np.arange(len(shards)), [len(transform) for transform in transforms]
    )
    assert sorted(merged.interleave, key=shard_by_row.__getitem__) == list(
        range(len(suffixes))
    )
    assert merged.common_prefix.tolist() == [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]


def test_edge_case_rows_match_brute_force_search(spark):
    passage = generate_text(0, 60)
    digits = "".join(map(str, range(100, 200)))
    rows = [
        (5, f"{generate_text(1, 30)} {passage}"),
        (-2, f"{passage} {generate_text(2, 30)}"),
        (6, passage + passage),
        *[(7, generate_text(3, 50))] * 2,
        (8, None),
        (9, ""),
        (None, generate_text(3, 50)),
        (10, digits[:100]),
        (11, digits[:99] + "x"),
        (12, "x" + digits[:100]),
        (13, digits[100:160]),
        (14, digits[160:220]),
        (15, digits[100:220]),
        (16, "a" * 101),
        (17, "\0\N{EARTH GLOBE EUROPE-AFRICA}" * 3000),
        (18, generate_text(4, 120_000) + passage),
        (19, digits[:100] + digits[100:200]),
    ]
    assert_matches_reference(
        repeats.find_repeats(with_conflicting_columns(table(spark, rows))), rows, 100
    )


@pytest.mark.usefixtures("no_broadcast")
def test_skewed_anchors_are_split_without_changing_result(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(["a", "b", "common"], k=rng.randrange(40))))
        for doc_id in range(150)
    ]
    assert_matches_reference(
        repeats.find_repeats(table(spark, rows), min_bytes=18, bucket_bytes=1500),
        rows,
        18,
    )


def test_passage_in_every_document_is_salted_and_kept_only_in_first(spark, salted_keys):
    rows = [
        (doc_id, f"{doc_id} {generate_text(0, 25)} {doc_id}") for doc_id in range(1500)
    ]
    assert_matches_reference(repeats.find_repeats(table(spark, rows)), rows, 100)
    assert any("anchor" in key for key in salted_keys)


def test_removal_respects_utf8_boundaries_and_drops_only_emptied_documents(spark):
    passage = generate_text(0, 40)
    # The two-byte characters on either side share one byte across documents, so the repeat includes that byte.
    rows = [
        (1, f"é{passage}é"),
        (2, f"©{passage}è"),
        (3, passage),
        (4, ""),
        (5, None),
        (6, "a"),
        (6, "b"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    deduplicated_df = repeats.remove_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(row[:2] for row in deduplicated_df.collect()) == to_multiset(
        [rows[0], (2, "©è"), *rows[3:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert repeats.find_repeats(table(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force_search(spark, small_dir):
    expected = reference_remove_repeats(
        read_sample_rows(small_dir, "documents", "doc_id", "text"), 100
    )
    assert to_multiset(
        queries.repeated_passages(spark, small_dir).collect()
    ) == to_multiset(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, retained_bytes) in expected.items()
    )
