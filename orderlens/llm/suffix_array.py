"""Find long substrings shared across token streams using a suffix array."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from orderlens.llm.words import run_indices


def build_suffix_array(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by their first `depth` symbols using prefix doubling (Manber and Myers).

    Returns the suffix start positions in sorted order, and a mask of the suffixes that begin a new
    interval: those whose longest common prefix with the previous suffix is shorter than `depth`.
    """
    keys, prefix_length = symbols, 1
    while True:
        suffix_array = np.argsort(keys)
        sorted_keys = keys[suffix_array]
        is_interval_start = np.ones(len(keys), bool)
        is_interval_start[1:] = sorted_keys[1:] != sorted_keys[:-1]
        if prefix_length >= depth:
            return suffix_array, is_interval_start
        ranks = np.empty(len(keys), np.int64)
        ranks[suffix_array] = np.cumsum(is_interval_start)
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * (len(ranks) + 1)
        keys[:-step] += ranks[step:]
        prefix_length += step


def find_distinct_substrings(
    tokens: np.ndarray, lengths: np.ndarray, width: int, weights: Sequence[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a start offset and weighted stream counts for each distinct `width`-token substring.

    `tokens` holds the concatenated token hashes of streams with the given `lengths`. Each array in
    `weights` has one value per stream and is summed over the distinct streams that contain the
    substring. Longer substrings need no separate search, since those of length `width` cover them.
    """
    num_streams = len(lengths)
    ends = np.cumsum(lengths)
    # End each stream with a unique separator so that matches cannot cross stream boundaries.
    text = np.insert(tokens, ends, np.arange(num_streams, dtype=tokens.dtype))
    suffix_array, is_interval_start = build_suffix_array(text, width)
    stream_ids = run_indices(lengths + 1)[suffix_array]

    packed_pairs = np.sort((np.cumsum(is_interval_start) - 1) << 32 | stream_ids)
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
    pair_intervals = packed_pairs >> 32
    pair_streams = packed_pairs & 0xFFFFFFFF
    starts = (suffix_array - stream_ids)[is_interval_start]
    in_bounds = starts + width <= ends[stream_ids[is_interval_start]]
    return starts[in_bounds], [
        np.bincount(pair_intervals, weight[pair_streams])[in_bounds]
        for weight in weights
    ]
