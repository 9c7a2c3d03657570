"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

The merge follows Holt and McMillan (2014). Computing longest common prefixes (LCPs) and skipping resolved rows
follow Egidi and Manzini (2017). Symbols are bytes. Zero is the string terminator and never matches.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from dimflow.llm.arrays import sizes_to_offsets, run_start_mask

_INDEX_BITS = 21
_SEED_SYMBOLS = 5
_GRAM_LENGTH = 8
_LAST_SYMBOL_MASK = np.uint64(0xFF)
MAX_SHARD_SYMBOLS = 1 << _INDEX_BITS


class MergedSuffixes(NamedTuple):
    """The merged suffix order across all shards.

    `interleave` maps each sorted position to a row index in the concatenated shard BWTs.
    `common_prefix` is the LCP array: the prefix length each suffix shares with the previous one.
    """

    interleave: np.ndarray
    common_prefix: np.ndarray

    def intervals(self, prefix_length: int) -> np.ndarray:
        """Return an interval id per row. Rows share an id exactly when their first `prefix_length` symbols match."""
        interval_ids = np.empty(len(self.interleave), np.int32)
        interval_ids[self.interleave] = np.cumsum(
            self.common_prefix < prefix_length, dtype=np.int32
        )
        return interval_ids


def transform(symbols: np.ndarray) -> np.ndarray:
    """Compute the BWT of one shard of zero-terminated strings: the symbol preceding each suffix, in suffix order."""
    if len(symbols) > MAX_SHARD_SYMBOLS:
        raise ValueError(f"A shard holds at most {MAX_SHARD_SYMBOLS} symbols.")
    bwt = np.empty_like(symbols)
    bwt[_rank_suffixes(symbols)] = np.roll(symbols, 1)
    return bwt


def merge(transforms: Sequence[np.ndarray], depth: int) -> MergedSuffixes:
    """Merge the rows of all `transforms` by their first `depth` symbols, without reading the original text.

    Rows sorted by k symbols form blocks with equal prefixes. A stable sort by the preceding symbols extends
    the order to longer prefixes while preserving row order within each shard. Each pass sorts by an 8-gram.
    Each row tracks the last gram of its sorted prefix, which determines where a block splits and the LCP
    at that boundary. A row in a singleton block always maps to the same position, so later passes
    skip it.
    """
    grams, successors = _leading_grams(transforms)
    interleave = np.argsort(grams, kind="stable")
    last_grams = grams.take(interleave)
    lcp = np.append(
        np.int32(0), _common_prefix_lengths(last_grams, np.arange(1, len(last_grams)))
    )

    sources = np.arange(len(grams))
    targets = np.flatnonzero(last_grams & _LAST_SYMBOL_MASK)
    rows = interleave.take(targets)
    next_rows = successors.take(rows)
    predecessors, bucket_keys = np.zeros((2, len(grams)), np.int64)
    predecessors[next_rows] = rows
    bucket_keys[next_rows] = np.cumsum(lcp.take(targets) < _GRAM_LENGTH) << 32

    for sorted_depth in range(_GRAM_LENGTH, depth, _GRAM_LENGTH):
        unresolved = _tied_rows_mask(lcp.take(sources) < sorted_depth)
        rows = interleave.take(sources)
        # Rows without a full preceding gram have no predecessor, so they sort first and are dropped.
        order = (
            np.sort(bucket_keys.take(rows) | np.arange(len(rows)))[
                len(rows) - len(targets) :
            ]
            & 0xFFFFFFFF
        )
        interleave[targets] = predecessors.take(rows.take(order))
        last_grams[targets] = reordered_grams = last_grams.take(sources.take(order))

        tied = np.flatnonzero(lcp.take(targets) == sorted_depth)
        lcp[targets.take(tied)] = sorted_depth + _common_prefix_lengths(
            reordered_grams, tied
        )
        sources = sources.compress(unresolved)
        targets = targets.compress(unresolved.take(order))
    return MergedSuffixes(interleave, np.minimum(lcp, depth))


def locate(transforms: Sequence[np.ndarray], lengths: np.ndarray) -> np.ndarray:
    """Return the BWT row for each text position, given the string `lengths`, by LF-mapping from each string's end."""
    successors = _successor_rows(transforms)
    lf_mapping = np.empty_like(successors)
    lf_mapping[successors] = np.arange(len(successors))
    rows = np.flatnonzero(np.concatenate(transforms).take(successors) == 0)
    offsets = sizes_to_offsets(lengths)

    suffix_rows = np.empty(offsets[-1], np.int64)
    starts = offsets[:-1]
    positions = offsets[1:]
    while (active := positions > starts).any():
        rows = lf_mapping.take(rows[active])
        starts = starts[active]
        positions = positions[active] - 1
        suffix_rows[positions] = rows
    return suffix_rows


def _successor_rows(transforms: Sequence[np.ndarray]) -> np.ndarray:
    """Map each row to the row of the suffix starting one symbol later (the inverse LF mapping)."""
    offsets = sizes_to_offsets([len(shard) for shard in transforms])
    return np.concatenate(
        [
            offset + np.argsort(shard, kind="stable")
            for offset, shard in zip(offsets, transforms)
        ]
    )


def _leading_grams(transforms: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's zero-padded leading 8-gram and the row of the suffix that follows it."""
    successors = _successor_rows(transforms)
    grams = np.concatenate(transforms).take(successors).astype(np.uint64)
    terminator_rows = np.flatnonzero(grams == 0)
    successors[terminator_rows] = terminator_rows
    for bits in (8, 16, 32):
        grams = grams << np.uint64(bits) | grams.take(successors)
        successors = successors.take(successors)
    return grams, successors


def _common_prefix_lengths(grams: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the LCP length between each gram at `indices` and the previous gram."""
    gram = grams.take(indices)
    diff_bits = gram ^ grams.take(indices - 1)
    for shift in (1, 2, 4, 8, 16, 32):
        diff_bits |= diff_bits >> np.uint64(shift)
    padding = np.bitwise_count(~gram & (gram - np.uint64(1))) >> 3
    return np.minimum(
        (64 - np.bitwise_count(diff_bits)) >> 3, _GRAM_LENGTH - padding
    ).astype(np.int32)


def _rank_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Rank suffixes by prefix doubling, re-sorting only ties. Equal suffixes keep the order of their strings."""
    n = len(symbols)
    padded = np.concatenate([symbols, np.zeros(_SEED_SYMBOLS, np.uint8)])
    keys = np.zeros(n, np.int64)
    unterminated = np.ones(n, bool)
    for shift in range(_SEED_SYMBOLS):
        column = padded[shift : shift + n] * unterminated
        keys <<= 8
        keys |= column
        unterminated = column != 0

    ranks = np.empty(n, np.int64)
    depth = _SEED_SYMBOLS
    positions = suffixes = np.arange(n)
    while len(suffixes):
        packed = keys << _INDEX_BITS | suffixes
        packed.sort()
        suffixes = packed & (MAX_SHARD_SYMBOLS - 1)
        is_block_start = run_start_mask(packed >> _INDEX_BITS) | ~unterminated.take(
            suffixes
        )
        ranks[suffixes] = np.maximum.accumulate(positions * is_block_start)
        tied = np.flatnonzero(_tied_rows_mask(is_block_start))
        positions = positions.take(tied)
        suffixes = suffixes.take(tied)
        keys = ranks.take(suffixes) << _INDEX_BITS | ranks.take(suffixes + depth)
        depth *= 2
    return ranks


def _tied_rows_mask(is_block_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in blocks of two or more, given a mask of block starts."""
    return ~(is_block_start & np.append(is_block_start[1:], True))
