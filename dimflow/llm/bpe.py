"""Byte-level BPE using a SentencePiece model built directly from a rank file.

Each byte maps to one character, each token becomes a piece of those characters scored by its
negative rank, and normalisation is the identity. SentencePiece then applies the merges defined by
the rank file: the best-ranked adjacent pair first, with ties going to the leftmost pair.

Letter and digit classes are pinned to Unicode 16.0 to match tiktoken, even if `regex` supports a later version.
"""

import base64
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm import arrays
from dimflow.llm.corpus import text_or_empty, with_struct_fields

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenizer pattern used to build the vocabulary. Tokens never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16.0. The digits are on the last line.
_POST_UNICODE_16_RANGES = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee"
    "\U00011b0a\U00011db0-\U00011ddb\U00011df1\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff3"
    "\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191"
    "\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f"
    "\U00011de0-\U00011de9\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ff4-\U00016ff6"
)
# Check one broad range first, since it rejects most characters much faster than the full list.
_POST_UNICODE_16_PATTERN = re.compile(
    f"[\u0558-\U0010ffff](?<=[{_POST_UNICODE_16_RANGES}])"
)
_NONCHARACTER = "\uffff"

# U+0100 to U+01FF are all letters, so pieces never contain whitespace or control characters.
_BYTE_TO_CHARACTER = {byte: 0x100 + byte for byte in range(256)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

_MAX_CACHED_PRE_TOKENS = 300_000
_MAX_CACHED_LENGTH = 32


@dataclass(frozen=True)
class ByteBpe:
    """A serialised SentencePiece model and its split pattern. Piece ids equal token ids."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Load a file with one base64 token and rank per line. Defaults to the multilingual file in $TOKENIZER_DIR."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb"
        ) as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in filter(None, map(bytes.split, lines))
            }
        return cls(serialise_model(ranks), pattern)


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise `ranks` as a SentencePiece `ModelProto`, with placeholders for unused ranks and a final `<unk>`."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    tokens = {rank: token for token, rank in ranks.items()}
    if len(tokens) < len(ranks) or min(tokens) < 0 or max(tokens) >= 1 << 24:
        raise ValueError(
            "Ranks must be distinct and from 0 to 2**24 - 1, which a piece's score holds exactly."
        )

    normal, unknown, control, bpe = 1, 2, 3, 2
    pieces = [
        (
            (_to_characters(tokens[rank]), normal)
            if tokens.get(rank)
            else (f"<unused{rank}>", control)
        )
        for rank in range(max(tokens) + 1)
    ]
    entries = [
        _encode_field(
            1,
            _encode_field(1, piece.encode())
            + _encode_field(2, float(-rank))
            + _encode_field(3, kind),
        )
        for rank, (piece, kind) in enumerate([*pieces, ("<unk>", unknown)])
    ]
    trainer_spec = (
        _encode_field(3, bpe)
        + _encode_field(4, len(entries))
        + _encode_field(40, len(pieces))
    )
    # Disable the dummy prefix, extra whitespace removal and whitespace escaping.
    normaliser_spec = (
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    return b"".join(
        [*entries, _encode_field(2, trainer_spec), _encode_field(3, normaliser_spec)]
    )


def encode(
    docs: DataFrame, tokenizer: ByteBpe, with_decoded: bool = False
) -> DataFrame:
    """Tokenize `text` without truncation or special tokens, adding `token_ids` and `n_tokens` columns.

    `with_decoded` also adds the decoded bytes in the same pass. Null or empty text produces no tokens.
    Rows are processed independently, so ties and duplicates have no effect. Empty input yields empty output.
    Other columns are preserved unless they share a name with an output column.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer.model)
    pattern = tokenizer.pattern

    @F.arrow_udf(
        "token_ids array<int>, n_tokens bigint" + ", decoded binary" * with_decoded
    )
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        pre_tokenize = _make_pre_tokenizer(pattern)
        lookup_ids = _PreTokenCache(processor).__getitem__
        token_bytes = _token_bytes(processor) if with_decoded else None
        for texts in batches:
            for row_slice in arrays.text_slices(texts):
                packed = [
                    _concatenate(map(lookup_ids, pre_tokenize(text)))
                    for text in texts[row_slice].to_pylist()
                ]
                n_tokens = np.array([len(ids) // 4 for ids in packed], np.int64)
                ids = arrays.list_array(
                    np.frombuffer(b"".join(packed), "<i4"),
                    arrays.sizes_to_offsets(n_tokens),
                )
                decoded = {"decoded": _decode(ids, token_bytes)} if with_decoded else {}
                yield arrays.struct_array(token_ids=ids, n_tokens=n_tokens, **decoded)

    return with_struct_fields(docs, encode_texts(text_or_empty()))


def decode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. Null if the array is null or has a null or unknown id."""
    model = docs.sparkSession.sparkContext.broadcast(tokenizer.model)

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_bytes = _token_bytes(
            sentencepiece.SentencePieceProcessor(model_proto=model.value)
        )
        for ids in batches:
            sizes = pc.list_value_length(ids).fill_null(0).to_numpy() + 1
            for row_slice in arrays.bounded_ranges(sizes, arrays.SLICE_BYTES):
                yield _decode(ids[row_slice], token_bytes)

    return docs.withColumn("decoded", decode_ids("token_ids"))


def _make_pre_tokenizer(pattern: str) -> Callable[[str], Iterable[str]]:
    """Build a pre-tokenizer that matches `pattern`, treating characters added after Unicode 16.0 as unassigned."""
    compiled = regex.compile(pattern)

    def pre_tokenize(text: str) -> Iterable[str]:
        if text.isascii() or not _POST_UNICODE_16_PATTERN.search(text):
            return compiled.findall(text)
        masked = _POST_UNICODE_16_PATTERN.sub(_NONCHARACTER, text)
        return (
            text[match.start() : match.end()] for match in compiled.finditer(masked)
        )

    return pre_tokenize


class _PreTokenCache(dict):
    """A bounded cache mapping pre-tokens to packed token ids. Only short pre-tokens are cached."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        self.processor = processor
        self.unknown = processor.unk_id()

    def __missing__(self, pre_token: str) -> bytes:
        piece = _to_characters(pre_token.encode())
        # An in-vocabulary pre-token encodes as a single token, even if no merge sequence produces it.
        piece_id = self.processor.piece_to_id(piece)
        ids = self.processor.encode(piece) if piece_id == self.unknown else [piece_id]
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if len(self) >= _MAX_CACHED_PRE_TOKENS:
            self.clear()
        if len(piece) <= _MAX_CACHED_LENGTH:
            self[pre_token] = packed
        return packed


def _concatenate(parts: Iterator[bytes]) -> bytes:
    """Concatenate `parts` in chunks to limit memory use, since `b"".join` has 80 bytes of overhead per part."""
    return b"".join(iter(lambda: b"".join(islice(parts, 1 << 16)), b""))


def _to_characters(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def _token_bytes(processor: sentencepiece.SentencePieceProcessor) -> pa.Array:
    """Build a lookup table from token id to bytes. Placeholder pieces, including the last piece, map to null."""
    pieces = processor.id_to_piece(list(range(len(processor))))
    tokens = [
        (
            None
            if piece[0] == "<"
            else piece.translate(_CHARACTER_TO_BYTE).encode("latin-1")
        )
        for piece in pieces
    ]
    return pa.array(tokens, pa.binary())


def _decode(ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    unk_id = len(token_bytes) - 1
    tokens = token_bytes.take(
        np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
    )
    offsets = arrays.sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    return pc.if_else(
        ids.is_valid(), pc.binary_join(arrays.list_array(tokens, offsets), b""), None
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
