"""Exact similarity verification of near-duplicate candidates within a single task."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa

from orderlens.llm.bag_minhash import ShingleBags
from orderlens.llm.words import run_indices, to_utf8_bytes

LINK_SCHEMA = "node long, root long"


def link_near_duplicates(
    tile: pa.Table, threshold: float, shingle_words: int
) -> pa.Table:
    """Merge clusters linked by texts that share an LSH bucket and meet the similarity threshold.

    `tile` has the columns ``text``, ``buckets``, ``root`` (the current cluster id) and ``side``.
    Pairs are compared by weighted Jaccard similarity, skipping those in the same cluster or with
    the same non-null side. The result maps each reassigned cluster id to the smallest id in its
    merged cluster, so it never has more rows than the input, however many pairs match.
    """
    bags = ShingleBags.of(to_utf8_bytes(tile["text"]), shingle_words)
    _, codes, doc_freq = np.unique(
        bags.occurrences(), return_inverse=True, return_counts=True
    )
    doc_codes = np.split(codes.astype(np.int32), np.cumsum(bags.totals)[:-1])
    shared_counts = np.bincount(
        run_indices(bags.totals), doc_freq[codes] > 1, len(bags.totals)
    )
    can_match = (shared_counts > 0) & (
        shared_counts / np.maximum(bags.totals, 1) >= threshold
    )
    in_doc = np.zeros(len(doc_freq), bool)

    def compute_weighted_jaccard(doc_idx: int, candidates: np.ndarray) -> np.ndarray:
        sizes = bags.totals[candidates]
        in_doc[doc_codes[doc_idx]] = True
        is_shared = in_doc.take(
            np.concatenate([doc_codes[idx] for idx in candidates.tolist()])
        )
        in_doc[doc_codes[doc_idx]] = False
        intersection = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return intersection / (bags.totals[doc_idx] + sizes - intersection)

    initial_roots = tile["root"].to_numpy()
    roots = initial_roots.copy()
    bucket_docs: dict[tuple, list[int]] = defaultdict(list)
    bucket_lists = tile["buckets"].to_pylist()
    sides = tile["side"].to_pylist()
    for doc_idx in np.flatnonzero(can_match).tolist():
        buckets, side = bucket_lists[doc_idx], sides[doc_idx]
        other_side = None if side is None else not side
        collisions = set().union(
            *(bucket_docs.get((bucket, other_side), ()) for bucket in buckets)
        )
        candidates = np.fromiter(collisions, np.int64, len(collisions))
        candidates = candidates[roots[candidates] != roots[doc_idx]]
        if len(candidates):
            matches = candidates[
                compute_weighted_jaccard(doc_idx, candidates) >= threshold
            ]
            if len(matches):
                roots_to_merge = np.append(roots[matches], roots[doc_idx])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        for bucket in buckets:
            bucket_docs[bucket, side].append(doc_idx)

    is_reassigned = roots != initial_roots
    nodes, first_idx = np.unique(initial_roots[is_reassigned], return_index=True)
    return pa.table({"node": nodes, "root": roots[is_reassigned][first_idx]})
