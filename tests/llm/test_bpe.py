import base64
import hashlib
import os
import random
import unicodedata
from pathlib import Path

import pytest
import tiktoken

from dimflow.llm import bpe, queries
from tests.llm.support import (
    to_multiset,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE).read_bytes().splitlines()
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, expected_ids):
    rng = random.Random(0)
    assigned = [
        chr(code)
        for code in range(0x1FB00)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    ]
    edge_cases = [
        *" \t\n\r\x0b\x1c\x85\xa0\u2028\u3000\0'▁a1.",
        "'s",
        "'LL",
        "<unk>",
        "<|endoftext|>",
        "Ā",
        "e\u0301",
    ]
    texts = [
        None,
        "",
        "same",
        "same",
        " " * 300,
        "a" * 5000,
        generate_text(0, 150_000),
        " ".join(assigned),
        "".join(assigned),
    ]
    texts += ["".join(rng.choices(edge_cases, k=30)) for _ in range(200)]
    tokenizer = bpe.ByteBpe.from_rank_file()
    docs_df = with_conflicting_columns(table(spark, [(None, text) for text in texts]))

    rows = bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == expected_ids(row.text or "")
        assert (row.n_tokens, row.decoded) == (
            len(row.token_ids),
            (row.text or "").encode(),
        )


def test_pre_tokenization_matches_tiktoken_for_every_character(spark, expected_ids):
    # A contraction stays one pre-token only after a letter or a digit. Higher Unicode planes contain neither.
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    texts = [(offset, "'s".join(characters[offset::8]) + "'s") for offset in range(8)]
    for row in bpe.encode(
        table(spark, texts), bpe.ByteBpe.from_rank_file(), with_decoded=True
    ).collect():
        assert row.token_ids == expected_ids(row.text)
        assert row.decoded == row.text.encode()


def test_token_unreachable_by_merges_only_matches_whole_pre_token(spark):
    ranks = BYTE_RANKS | {b"abc": 300, b"aa": 256}
    encoded_df = bpe.encode(
        table(spark, [(1, "abc abcd aaa")]), bpe.ByteBpe(bpe.serialise_model(ranks))
    )
    assert (
        encoded_df.first().token_ids
        == make_tiktoken_encoder(ranks)("abc abcd aaa")
        == [300, *b" abcd ", 256, 97]
    )


def test_unknown_token_ids_decode_to_null(spark):
    id_sequences = [[104, 105], [], [195], None, [None], [-1], [256], [10**6]]
    df = table(
        spark, [(token_ids,) for token_ids in id_sequences], "token_ids array<int>"
    )
    decoded = bpe.decode(df, bpe.ByteBpe(bpe.serialise_model(BYTE_RANKS))).collect()
    assert to_multiset(decoded) == to_multiset(
        zip(id_sequences, [b"hi", b"", b"\xc3", *[None] * 5])
    )


def test_encode_replaces_invalid_utf8_and_handles_empty_input(spark):
    tokenizer = bpe.ByteBpe(bpe.serialise_model(BYTE_RANKS))
    # The invalid byte is synthetic test data.
    invalid_utf8_df = bpe.encode(
        spark.sql("SELECT string(X'61FF') AS text"), tokenizer, with_decoded=True
    )
    assert invalid_utf8_df.first().decoded == "a\N{REPLACEMENT CHARACTER}".encode()
    assert bpe.encode(table(spark, []), tokenizer).collect() == []


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, BYTE_RANKS | {b"ab": 5}, BYTE_RANKS | {b"ab": 2**24}]
)
def test_rejects_invalid_vocabulary(ranks):
    with pytest.raises(ValueError):
        bpe.serialise_model(ranks)


def test_sample_corpus_matches_tiktoken(spark, small_dir, expected_ids):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        joined = ",".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            hashlib.sha256(joined.encode()).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        build_expected_row(*row)
        for row in read_sample_rows(small_dir, "documents", "doc_id", "text")
    ]
    assert to_multiset(
        queries.byte_bpe_round_trip(spark, small_dir).collect()
    ) == to_multiset(expected)
