"""Vectorised BagMinHash (Ertl, KDD 2018) signatures of weighted sets for a batch of texts.

Each text is a multiset of word shingles weighted by count, so integer levels discretise the
weights exactly. Each level of a shingle, from 1 to its weight, has a rate-1 Poisson process whose
points are assigned to random signature slots, and each slot keeps its earliest point. Two bags
match in a slot when that point comes from a shared level. This happens with probability
sum(min) / sum(max), their weighted Jaccard similarity.

Levels are the leaves of a binary tree whose nodes represent their merged processes. A node is
split only if its first point is within the time horizon, so most levels are never visited.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from orderlens.llm.words import GOLDEN_GAMMA, WordBatch, run_indices, run_offsets, mix64

# Margin added to the expected time to fill all slots, in per-slot mean inter-arrival times. About
# 5% of bags still have an empty slot at this horizon and are retried with the horizon doubled.
HORIZON_MARGIN = 3.0
# When few processes remain active, generate several points per process in each iteration.
POINTS_PER_STEP = 1 << 13
MAX_STRIDE = 256


@dataclass(frozen=True)
class ShingleBags:
    """Distinct shingles per text in a batch, with their text index (`owner`) and count."""

    owner: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], shingle_words: int) -> ShingleBags:
        """Shingle each text in full. A text of 1 to `shingle_words` words yields one shingle."""
        words = WordBatch.split(texts)
        totals = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        is_start = run_offsets(words.counts) < np.repeat(totals, words.counts)
        shingles = words.windows(shingle_words)[is_start]
        bag_idx = run_indices(totals)
        for text_shingles in np.split(shingles, np.cumsum(totals)[:-1]):
            text_shingles.sort()
        is_new = np.ones(len(shingles), bool)
        is_new[1:] = (shingles[1:] != shingles[:-1]) | (bag_idx[1:] != bag_idx[:-1])
        starts = np.flatnonzero(is_new)
        return cls(
            bag_idx[starts],
            shingles[starts],
            np.diff(starts, append=len(shingles)),
            totals,
        )

    def occurrences(self) -> np.ndarray:
        """Return a hash for each (shingle, occurrence number) pair, grouped by text.

        The hashes shared by two texts represent their multiset intersection.
        """
        occurrence_idx = run_offsets(self.weight).astype(np.uint64)
        return np.repeat(self.shingle, self.weight) + occurrence_idx * GOLDEN_GAMMA


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Return one row per bag with the hash of each slot's earliest point, or zeros if empty."""
    signatures = np.zeros(len(bags.totals) * num_slots, np.uint64)
    min_arrival = np.full(len(signatures), np.inf)
    horizon = (
        num_slots * (math.log(num_slots) + HORIZON_MARGIN) / np.maximum(bags.totals, 1)
    )
    has_empty_slots = bags.totals > 0
    while has_empty_slots.any():
        mask = has_empty_slots[bags.owner]
        bag_idx = bags.owner[mask]
        idx, seed, time = _find_levels_before_horizon(
            bags.shingle[mask], bags.weight[mask], horizon[bag_idx]
        )
        for point_bag_idx, arrival, hashes in _generate_points(
            bag_idx[idx], seed, time, horizon
        ):
            slot = point_bag_idx * num_slots + (
                (hashes.view(np.int64) & 0xFFFFFF) * num_slots >> 24
            )
            np.minimum.at(min_arrival, slot, arrival)
            earliest_idx = np.flatnonzero(min_arrival[slot] == arrival)
            signatures[slot[earliest_idx]] = hashes[earliest_idx]
        has_empty_slots &= np.isinf(min_arrival).reshape(-1, num_slots).any(axis=1)
        horizon *= 2
    return signatures.reshape(-1, num_slots)


def compute_lsh_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into LSH bands and hash each band together with its index."""
    buckets = np.arange(num_bands, dtype=np.uint64)
    for hashes in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        buckets = mix64(buckets + hashes)
    return buckets.view(np.int64)


def _find_levels_before_horizon(
    shingle: np.ndarray, weight: np.ndarray, horizon: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shingle index, seed and first arrival of levels with a point within the horizon.

    Root nodes cover the levels (0, 1], (1, 2], (2, 4] and so on. When a node is split, a random
    child inherits its first point. Poisson processes are memoryless, so the sibling's process
    restarts from that time.
    """
    idx = np.empty(0, np.int64)
    low = np.empty(0, np.int64)
    time = np.empty(0)

    def hash_nodes(indices: np.ndarray, lows: np.ndarray, width: int) -> np.ndarray:
        return mix64(
            shingle[indices] + (2 * lows + width).astype(np.uint64) * GOLDEN_GAMMA
        )

    for power in reversed(range(int(weight.max()).bit_length())):
        width = 1 << power
        random_bit = hash_nodes(idx, low, 2 * width).view(np.int64) & 1
        child_low = low + width * random_bit
        sibling_low = low + width * (1 - random_bit)
        sibling_time = (
            time + _sample_exponential(hash_nodes(idx, sibling_low, width)) / width
        )
        nodes = [(idx, child_low, time), (idx, sibling_low, sibling_time)]
        for root_low in (width,) if width > 1 else (1, 0):
            active = np.flatnonzero(weight > root_low)
            lows = np.full(len(active), root_low)
            nodes.append(
                (
                    active,
                    lows,
                    _sample_exponential(hash_nodes(active, lows, width)) / width,
                )
            )
        idx, low, time = map(np.concatenate, zip(*nodes))
        in_bounds = np.flatnonzero((low < weight[idx]) & (time <= horizon[idx]))
        idx = idx[in_bounds]
        low = low[in_bounds]
        time = time[in_bounds]
    return idx, hash_nodes(idx, low, 1), time


def _generate_points(
    bag_idx: np.ndarray, seed: np.ndarray, time: np.ndarray, horizon: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Simulate each level's process to its horizon, yielding bag indices, times and hashes."""
    while len(seed):
        stride = min(max(POINTS_PER_STEP // len(seed), 1), MAX_STRIDE)
        states = (
            seed + np.arange(1, stride + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        hashes, max_time = mix64(states), horizon[bag_idx]
        if stride == 1:
            yield bag_idx, time, hashes[0]
            time = time + _sample_exponential(hashes[0])
        else:
            times = np.cumsum(np.vstack([time, _sample_exponential(hashes)]), axis=0)
            step, level = np.nonzero(times[:-1] <= max_time)
            yield bag_idx[level], times[step, level], hashes[step, level]
            time = times[-1]
        active = np.flatnonzero(time <= max_time)
        bag_idx = bag_idx[active]
        seed = states[-1][active]
        time = time[active]


def _sample_exponential(bits: np.ndarray) -> np.ndarray:
    """Sample Exp(1) waiting times from the upper 40 bits, leaving the rest for other uses."""
    return -np.log(((bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40)
