"""Test near-duplicate clusters against an all-pairs search, and MinHash signature statistics."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from orderlens.llm import near_duplicates
from orderlens.llm.bag_minhash import ShingleBags, compute_signatures
from orderlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from orderlens.llm.words import run_indices, mix64
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_extra_columns,
    words,
)


def brute_force_duplicate_classes(texts):
    def count_shingles(text):
        tokens = (text or "").encode().lower().split()
        return Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))

    bags, roots = list(map(count_shingles, texts)), list(range(len(texts)))
    for (left_id, left), (right_id, right) in itertools.combinations(
        enumerate(bags), 2
    ):
        smaller, larger = sorted((left, right), key=len)
        overlap = (smaller & larger).total()
        if overlap and 5 * overlap >= 4 * (left.total() + right.total() - overlap):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = [min_root if root == max_root else root for root in roots]
    return list(enumerate(roots))


def apply_random_edits(original_words, seed, num_edits):
    rng = random.Random(seed)
    edited_words = list(original_words)
    for replacement in words(("edit", seed), num_edits):
        edited_words[rng.randrange(len(edited_words))] = replacement
    return edited_words


def make_weighted_bags(*weights):
    counts = np.array(list(map(len, weights)))
    shingles = np.concatenate(
        [mix64(np.arange(1, n + 1, dtype=np.uint64)) for n in counts]
    )
    totals = np.array(list(map(sum, weights)))
    return ShingleBags(run_indices(counts), shingles, np.concatenate(weights), totals)


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1], [2]),
        ([3], [7]),
        ([1] * 40, [1] * 50),
        ([1000, 3, 1], [600, 9, 200]),
        ([5, 6, 7, 8, 9], [9, 8, 7, 6, 5]),
        ([1_000_000], [700_001]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    pairs = list(itertools.zip_longest(left, right, fillvalue=0))
    similarity = sum(map(min, pairs)) / sum(map(max, pairs))
    left_signature, right_signature = compute_signatures(
        make_weighted_bags(left, right), 10_000
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity, abs=0.02
    )


def test_signatures_are_independent_of_batching():
    texts = [
        text.encode()
        for text in [
            generate_prose(1),
            "two words",
            "la " * 500,
            "",
            generate_prose(2, 9000),
        ]
    ]
    unbatched = [
        compute_signatures(ShingleBags.of([text], 5), 160)[0] for text in texts
    ]
    assert np.array_equal(compute_signatures(ShingleBags.of(texts, 5), 160), unbatched)


@pytest.mark.parametrize("block_shingles", [300_000, 1500])
def test_clusters_match_brute_force(spark, monkeypatch, block_shingles):
    """Pairs in `variants` fall on both sides of the threshold; only adjacent `chain` texts match."""
    monkeypatch.setattr(near_duplicates, "CHEAP_VISITS", 2)
    variants = [
        apply_random_edits(words("cloud", 120), seed, 1 + seed % 5)
        for seed in range(150)
    ]
    chain = [words("chain", 400)[start : start + 100] for start in range(0, 300, 8)]
    at_threshold = [words("line", count) for count in (44, 54)]
    below_threshold = [words("below", count) for count in (43, 53)]
    same_shingle_set = [words("refrain", 6) * repeats for repeats in (5, 6, 12)]
    texts = [
        " ".join(tokens)
        for tokens in [
            *variants,
            *chain,
            *at_threshold,
            *below_threshold,
            *same_shingle_set,
        ]
    ]
    texts += [
        generate_prose(1),
        generate_prose(1).replace(" ", "\n "),
        generate_prose(2),
        "WORD",
        "word two",
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    config = SimilarityConfig(block_shingles=block_shingles)
    docs_df = table(spark, "documents", [*enumerate(texts), (None, generate_prose(1))])
    clusters_df = cluster_near_duplicates(docs_df, config)
    expected = brute_force_duplicate_classes(texts)
    assert_same_rows(
        clusters_df, [*expected, (None, dict(expected)[texts.index(generate_prose(1))])]
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of texts in each block and tile that is compared."""
    original_compare = near_duplicates._compare
    sizes = []

    def compare_spy(candidates_df, *args):
        sizes.extend(
            row["count"] for row in candidates_df.groupBy("tile").count().collect()
        )
        return original_compare(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    return sizes


def test_finds_all_duplicates_with_linear_work_despite_shared_passage(
    spark, tile_sizes
):
    """All texts share three quarters of their words, so they collide in the same LSH buckets."""
    texts = [
        f"{generate_prose('passage', 90)} {generate_prose(n // 2, 30)} {n}"
        for n in range(3000)
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_shingles=20_000)
    )
    assert_same_rows(clusters_df, [(n, n - n % 2) for n in range(3000)])
    assert sum(tile_sizes) < 3 * 3000


def test_links_large_cluster_in_small_blocks_without_tiling(spark, tile_sizes):
    docs_df = documents(
        spark, [f"{generate_prose('hot', 100)} {n}" for n in range(3000)]
    )
    clusters_df = cluster_near_duplicates(
        docs_df, SimilarityConfig(block_shingles=60_000)
    )
    assert_same_rows(clusters_df.groupBy("class_id").count(), [(0, 3000)])
    assert max(tile_sizes) < 300 and sum(tile_sizes) < 3700


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_prose(1)
    rows = [
        (9, text),
        (-4, f"{text} more"),
        (-4, f"{text} more"),
        (None, text),
        (2, None),
        (3, ""),
    ]
    docs_df = with_extra_columns(
        table(spark, "documents", rows), "node", "class_id", "a.b"
    )
    docs_df = docs_df.select("node", "text", "class_id", "doc_id", "`a.b`")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "node", "class_id"),
        [(doc_id, "mine", "mine") for doc_id in (-4, 2)],
    )


def test_skewed_id_does_not_link_unrelated_texts_or_inflate_blocks(spark, tile_sizes):
    """ID 7 has 2,000 identical rows and 300 unrelated texts with near-duplicates under other IDs."""
    texts = {100 + n: generate_prose(n) for n in range(300)}
    duplicates = [(7, f"{text} more") for text in texts.values()] + [
        (7, texts[100])
    ] * 2000
    originals = [(-key, text) for key, text in texts.items()] + [
        (7, generate_prose("a")),
        (None, generate_prose("b")),
    ]
    assert_same_rows(
        drop_near_duplicates(table(spark, "documents", duplicates + originals)),
        originals,
    )
    assert max(tile_sizes) == 2


def test_supports_string_ids(spark):
    docs_df = documents(
        spark, [generate_prose(1), f"{generate_prose(1)} more", generate_prose(2)]
    )
    string_id_df = docs_df.selectExpr("concat('page-', doc_id) AS name", "text")
    assert_same_rows(
        cluster_near_duplicates(string_id_df, id_col="name"),
        [("page-0", "page-0"), ("page-1", "page-0"), ("page-2", "page-2")],
    )
