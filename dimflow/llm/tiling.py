"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from dimflow.llm.arrays import sizes_to_offsets
from dimflow.llm.words import window_hashes

FIRST_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Return tiles by repeatedly marking the longest unmarked match, at any position, down to length `min_match`.

    Ties are broken by the earliest start in the pattern, then in the text.
    Each scan finds all maximal matches of at least the current search length, which is then halved.
    """
    pattern_marked = np.zeros(len(pattern), bool)
    text_marked = np.zeros(len(text), bool)
    tiles = []
    search_length = max(FIRST_SEARCH_LENGTH, min_match)
    while np.count_nonzero(~pattern_marked) >= min_match:
        queue = _maximal_matches(
            pattern, text, pattern_marked, text_marked, search_length
        )
        heapq.heapify(queue)
        while queue:
            negative_length, p, t = heapq.heappop(queue)
            length = -negative_length
            occluded = pattern_marked[p : p + length] | text_marked[t : t + length]
            if not occluded.any():
                pattern_marked[p : p + length] = text_marked[t : t + length] = True
                tiles.append(Tile(p, t, length))
                continue
            for start, stop in (
                np.flatnonzero(np.diff(occluded, prepend=True, append=True))
                .reshape(-1, 2)
                .tolist()
            ):
                if stop - start >= search_length:
                    heapq.heappush(queue, (start - stop, p + start, t + start))
        if search_length == min_match:
            break
        search_length = max(search_length // 2, min_match)
    return tiles


def _maximal_matches(
    pattern: np.ndarray,
    text: np.ndarray,
    pattern_marked: np.ndarray,
    text_marked: np.ndarray,
    search_length: int,
) -> list[tuple[int, int, int]]:
    """Return (-length, pattern start, text start) for each maximal unmarked match of at least `search_length`."""
    starts_by_hash = defaultdict(list)
    for p, window_hash in _unmarked_windows(pattern, pattern_marked, search_length):
        starts_by_hash[window_hash].append(p)

    matches, end_by_diagonal = [], {}
    for t, window_hash in _unmarked_windows(text, text_marked, search_length):
        for p in starts_by_hash.get(window_hash, ()):
            if t < end_by_diagonal.get(t - p, 0):
                continue
            max_length = min(len(pattern) - p, len(text) - t)
            p_span = slice(p, p + max_length)
            t_span = slice(t, t + max_length)
            length = int(
                np.append(
                    (pattern[p_span] != text[t_span])
                    | pattern_marked[p_span]
                    | text_marked[t_span],
                    True,
                ).argmax()
            )
            end_by_diagonal[t - p] = t + length
            if length >= search_length:
                matches.append((-length, p, t))
    return matches


def _unmarked_windows(tokens: np.ndarray, marked: np.ndarray, length: int) -> zip:
    marked_prefix_sums = sizes_to_offsets(marked)
    starts = np.flatnonzero(marked_prefix_sums[length:] == marked_prefix_sums[:-length])
    return zip(starts.tolist(), window_hashes(tokens, length)[starts].tolist())
