"""Vectorized tokenization of texts into lowercase words, each represented by a 64-bit hash."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dimflow.llm.arrays import (
    ODD_MULTIPLIER,
    sliding_uint64,
    expand_ranges,
    flatten_bytes,
    sizes_to_offsets,
    mix64,
)

_ASCII_WORD_MASK = np.array([bytes([byte]).isalnum() for byte in range(256)])
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """The byte span of each word in `data` and the index of its source text (`owners`), in input order."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = sliding_uint64(self.data)
        lengths = self.lengths
        hashes = mix64(
            windows[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        if len(long_words := np.flatnonzero(lengths > 8)):
            n_blocks = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, n_blocks)
            offsets = 8 * expand_ranges(np.ones_like(long_words), n_blocks)
            blocks = (
                windows[self.starts[word_idx] + offsets]
                & _PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
            )
            blocks = mix64(blocks + offsets.astype(np.uint64) * ODD_MULTIPLIER)
            hashes[long_words] += np.add.reduceat(
                blocks, sizes_to_offsets(n_blocks)[:-1]
            )
        return hashes


def split_words(texts: pa.Array) -> WordSpans:
    """Split `texts` into lowercase words: runs of letters, marks and digits in any script.

    Whitespace, punctuation, symbols and emoji are delimiters.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = np.insert(data, offsets, ord(" "))
    word_mask = _word_byte_mask(data)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts = boundaries[::2]
    n_words = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return WordSpans(
        data,
        starts,
        boundaries[1::2] - starts,
        np.repeat(np.arange(len(texts)), n_words),
    )


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the word bytes in valid UTF-8 `data`. Each distinct non-ASCII character is looked up once."""
    lead_offsets = np.flatnonzero(data >= 0xC2)
    sizes = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    encodings, inverse = np.unique(
        sliding_uint64(data)[lead_offsets] & _PREFIX_BYTE_MASKS[sizes],
        return_inverse=True,
    )
    characters = (
        encoding.to_bytes(4, "little").decode()[0] for encoding in encodings.tolist()
    )
    is_word_char = np.array(
        [unicodedata.category(character)[0] in "LMN" for character in characters], bool
    )

    word_mask = _ASCII_WORD_MASK.take(data)
    word_mask[expand_ranges(lead_offsets, sizes)] = np.repeat(
        is_word_char[inverse], sizes
    )
    return word_mask


def window_hashes(tokens: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash (mod 2**64) of each sliding window of `window_size` tokens, using prefix sums."""
    n_windows = len(tokens) - window_size + 1
    if n_windows <= 0:
        return tokens[:0]
    inverse = np.uint64(pow(int(ODD_MULTIPLIER), -1, 2**64))
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(
        tokens * np.cumprod(np.full(len(tokens), ODD_MULTIPLIER)), out=prefix_sums[1:]
    )
    return (prefix_sums[window_size:] - prefix_sums[:-window_size]) * np.cumprod(
        np.full(n_windows, inverse)
    )
