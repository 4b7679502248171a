"""Test pairs, frequent itemsets and PageRank against brute force across large-basket thresholds."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from orderlens.operators import baskets
from orderlens.operators.copurchase import copurchase_rank
from tests.comparison import assert_same_rows
from tests.samples import make_df

_random = random.Random(5)
BASKETS = [
    sorted(_random.sample(range(8, 22), _random.choice([1, 2, 3, 5, 9])))
    for _ in range(40)
]
BASKETS += [[50], [51, 52]]


@pytest.fixture(scope="module")
def details(spark):
    lines = [
        (order_id, product_id)
        for order_id, basket in enumerate(BASKETS)
        for product_id in basket
    ]
    duplicates = lines[::7] + [(40, 50)] * 9
    return make_df(spark, "order_details", [*lines, *duplicates, (None, 8), (0, None)])


def count_itemsets(size):
    return Counter(
        itemset for basket in BASKETS for itemset in combinations(basket, size)
    )


@pytest.mark.parametrize(
    ("small_lines", "min_orders"), [(100, 4), (4, 4), (1, 4), (4, 1)]
)
def test_product_pairs_match_brute_force(details, small_lines, min_orders):
    item_counts = count_itemsets(1)
    expected = [
        (
            a,
            b,
            n,
            item_counts[a,],
            item_counts[b,],
            n * len(BASKETS) / (item_counts[a,] * item_counts[b,]),
        )
        for (a, b), n in count_itemsets(2).items()
        if n >= min_orders
    ]
    assert_same_rows(baskets.product_pairs(details, min_orders, small_lines), expected)


@pytest.mark.parametrize("small_lines", [100, 4])
def test_frequent_itemsets_match_brute_force(details, small_lines):
    expected = [
        (",".join(map(str, products)), size, n)
        for size in range(2, 10)
        for products, n in count_itemsets(size).items()
        if n >= 4
    ]
    assert max(size for _, size, _ in expected) >= 4
    assert_same_rows(baskets.frequent_product_sets(details, 4, small_lines), expected)


@pytest.mark.parametrize("small_lines", [100, 4, 1])
def test_pagerank_matches_brute_force(details, small_lines):
    graph = defaultdict(dict)
    for (a, b), weight in count_itemsets(2).items():
        graph[a][b] = graph[b][a] = weight
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(3):
        contribs = {node: scores[node] / sum(graph[node].values()) for node in graph}
        inflow = {
            node: sum(contribs[neighbour] * w for neighbour, w in graph[node].items())
            for node in graph
        }
        scores = {node: 0.15 / len(graph) + 0.85 * inflow[node] for node in graph}
    assert_same_rows(
        copurchase_rank(details, iterations=3, small_lines=small_lines),
        [(node, len(graph[node]), scores[node]) for node in graph],
    )


def test_counts_large_baskets_without_materializing_pairs(spark):
    """The two large baskets would expand to 2.5 billion pairs in total."""
    large_df = spark.range(100_000).selectExpr(
        "id % 2 AS order_id", "id div 2 AS product_id"
    )
    small_df = spark.range(6).selectExpr(
        "10 + id div 2 AS order_id", "id % 2 AS product_id"
    )
    details_df = large_df.union(small_df)
    assert_same_rows(baskets.product_pairs(details_df), [(0, 1, 5, 5, 5, 1.0)])
    ranks_df = copurchase_rank(details_df, iterations=1)
    assert_same_rows(ranks_df.groupBy("neighbours").count(), [(49_999, 50_000)])
