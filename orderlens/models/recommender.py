"""Recommend products a customer has not bought yet, based on co-purchases.

This is an item-based model. Every product has a list of its co-purchased products, ranked by
affinity. A customer's seeds are the products they have ordered, weighted by order count, and a
candidate's score is its maximum weighted affinity across the seeds' lists. A fallback list, which
applies to every customer and scores below all other lists, ranks all products by buyer count.

The result is identical to scoring every entry of every list, but uses threshold pruning. The first
entry of each list sets the customer's initial threshold (``bar``): the score of their n-th best
candidate. A list is scanned further only while its next entry could still beat that threshold. Most
scans therefore terminate early, and long lists are ranked only as deep as a customer may need.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
)

from orderlens.operators.baskets import (
    PAIR_COLUMNS,
    Baskets,
    basket_lines,
    symmetrize_pairs,
)
from orderlens.plans.joins import (
    broadcast_if_small,
    join_null_safe,
    prefilter_by_keys,
    union_all,
)
from orderlens.plans.lineage import checkpoint, spool
from orderlens.plans.ranking import top_k_per_group, with_position

# Smoothing term added to a product's order count to shrink the affinities of rare products.
PRIOR_ORDERS = 10
# Popularity penalty: affinity is divided by the candidate's order count raised to this power.
BEST_SELLER_DISCOUNT = 0.25
# Lists are scanned in blocks that grow by this factor. Does not affect results.
BLOCK_GROWTH = 16
# Approximate number of rows a task can group and sort in memory. Does not affect results.
ROWS_PER_TASK = 1_000_000

# Relative tolerance, well above the floating-point error of dividing a score by its weight.
_ROUNDING_MARGIN = 1e-9
_CANDIDATE_KEYS = ["customer_id", "product_id"]
_ENTRY_KEYS = ["source", "product_id"]


def build_purchase_log(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Return the distinct ``order_id``, ``product_id`` and ``customer_id`` of all purchases."""
    order_customers = headers.select("order_id", "customer_id").dropna().distinct()
    # Grouping by the join key deduplicates lines in the shuffle that the join already requires.
    products = collect_set("product_id").alias("products")
    baskets = (
        basket_lines(details)
        .groupBy("order_id")
        .agg(products)
        .join(order_customers, "order_id")
    )
    return baskets.select(
        "order_id", explode("products").alias("product_id"), "customer_id"
    )


def recommend(
    purchases: DataFrame, n: int = 5, block_growth: int = BLOCK_GROWTH
) -> DataFrame:
    """Return each customer's top `n` unpurchased products, given `build_purchase_log` output."""
    purchases = spool(purchases)
    tasks = _estimate_num_partitions(purchases)
    owned = _group_in_ranges(purchases, _CANDIDATE_KEYS, tasks).agg(
        count("*").alias("weight")
    )
    owned = spool(owned.sortWithinPartitions(*_CANDIDATE_KEYS))
    affinity_lists = _AffinityLists.of(purchases, owned)
    fallback_seeds = owned.select("customer_id", lit(1).alias("weight")).distinct()
    seeds = union_all([owned.withColumnRenamed("product_id", "source"), fallback_seeds])
    seeds = seeds.withColumn("bar", lit(None))

    position = col("position")
    block_end = block_growth
    entries = affinity_lists.heads(block_end + 1)
    first_entries = broadcast_if_small(entries.filter(position == 1).drop("position"))
    top_n = _best_new(_generate_candidates(seeds, first_entries), owned, n, tasks)
    seeds = _filter_active_readers(
        seeds, entries.filter(position == 2), top_n, n, break_ties=False
    )
    candidates = _generate_candidates(
        seeds, entries.filter(position.between(2, block_end))
    )
    top_n = _best_new(union_all([candidates, top_n]), owned, n, tasks)
    seeds = _filter_active_readers(
        seeds, entries.filter(position == block_end + 1), top_n, n
    )

    # Few customers need more than the first block, so set the rest aside to avoid reshuffling them.
    finalized: list[DataFrame] = []
    while not seeds.isEmpty():
        if not finalized:
            entries = affinity_lists.within_reach(seeds)
        active_customers = broadcast_if_small(seeds.select("customer_id").distinct())
        finalized.append(
            join_null_safe(top_n, active_customers, ["customer_id"], "left_anti")
        )
        active_top_n = join_null_safe(
            top_n, active_customers, ["customer_id"], "left_semi"
        )
        active_owned = join_null_safe(
            owned, active_customers, ["customer_id"], "left_semi"
        )

        block_start = block_end + 1
        block_end = block_end * block_growth
        candidates = _generate_candidates(
            seeds, entries.filter(position.between(block_start, block_end))
        )
        top_n = _best_new(union_all([candidates, active_top_n]), active_owned, n, tasks)
        seeds = _filter_active_readers(
            seeds, entries.filter(position == block_end + 1), top_n, n
        )
    return union_all([*finalized, top_n]).select(
        "customer_id", "position", "product_id"
    )


@dataclass(frozen=True)
class _AffinityLists:
    """Ranked lists whose entries have a ``source``, ``product_id``, ``affinity`` and ``position``.

    `pairs` has one row per order and product pair. `own_orders` has each product's order count,
    including the prior. `best_sellers` is the fallback list, which has no source: its affinities
    are negative and increase with buyer count.
    """

    pairs: DataFrame
    own_orders: DataFrame
    best_sellers: DataFrame

    @classmethod
    def of(cls, purchases: DataFrame, owned: DataFrame) -> _AffinityLists:
        baskets = Baskets.of(purchases.select("order_id", "product_id"))
        order_counts = (
            baskets.members().groupBy("product_id").agg(count("*") + PRIOR_ORDERS)
        )
        return cls(
            baskets.pairs(min_orders=1),
            broadcast_if_small(order_counts),
            checkpoint(
                owned.groupBy("product_id").agg((-1 / count("*")).alias("affinity"))
            ),
        )

    def heads(self, length: int) -> DataFrame:
        """Return the first `length` entries of every list."""
        entries = self._entries(
            symmetrize_pairs(
                _count_shared_orders(self.pairs, PAIR_COLUMNS), *_ENTRY_KEYS
            )
        )
        return spool(
            top_k_per_group(entries, ["source"], _ranking_order("affinity"), length)
        )

    def within_reach(self, seeds: DataFrame) -> DataFrame:
        """Return the lists for `seeds`, pruned to entries that could meet a customer's threshold."""
        required_affinity = coalesce(col("bar") / col("weight"), lit(-math.inf))
        cutoff = F.min(
            required_affinity - F.abs(required_affinity) * _ROUNDING_MARGIN
        ).alias("floor")
        cutoffs = checkpoint(seeds.groupBy("source").agg(cutoff))
        seed_pairs = prefilter_by_keys(
            symmetrize_pairs(self.pairs, *_ENTRY_KEYS), cutoffs, "source"
        )
        entries = self._entries(_count_shared_orders(seed_pairs, _ENTRY_KEYS))
        entries = join_null_safe(
            entries, broadcast_if_small(cutoffs, cutoffs.count()), ["source"]
        )
        eligible = entries.filter(col("affinity") >= col("floor")).drop("floor")
        return with_position(eligible, _ranking_order("affinity"), ["source"])

    def _entries(self, pairs: DataFrame) -> DataFrame:
        # Join on source last, so each list stays in one partition even if these joins shuffle.
        for join_key in ("product_id", "source"):
            pairs = join_null_safe(
                pairs, self.own_orders.toDF(join_key, f"{join_key}_orders"), [join_key]
            )
        popularity_penalty = F.pow("product_id_orders", BEST_SELLER_DISCOUNT)
        affinity = col("orders") / col("source_orders") / popularity_penalty
        return union_all(
            [pairs.select(*_ENTRY_KEYS, affinity.alias("affinity")), self.best_sellers]
        )


def _count_shared_orders(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _group_in_ranges(pairs, keys, _estimate_num_partitions(pairs)).agg(
        count("*").alias("orders")
    )


def _filter_active_readers(
    seeds: DataFrame,
    next_entries: DataFrame,
    top_n: DataFrame,
    n: int,
    break_ties: bool = True,
) -> DataFrame:
    """Return the seeds whose next entry could enter the top `n`, with the updated ``bar``.

    An entry that ties with the threshold is compared by product id if `break_ties`, else kept.
    """
    tiebreak_cols = ["product_id"] if break_ties else []
    next_entries = broadcast_if_small(
        next_entries.select("source", "affinity", *tiebreak_cols)
    )
    thresholds = top_n.filter(col("position") == n).select(
        "customer_id", "score", *tiebreak_cols
    )
    thresholds = thresholds.withColumnsRenamed({"score": "bar", "product_id": "bar_id"})
    joined = join_null_safe(seeds.drop("bar"), next_entries, ["source"])
    joined = join_null_safe(joined, thresholds, ["customer_id"], "left")
    wins_tie = col("product_id") < col("bar_id") if break_ties else lit(True)
    beats_threshold = (_score() > col("bar")) | ((_score() == col("bar")) & wins_tie)
    active_seeds = joined.filter(coalesce(beats_threshold, lit(True)))
    return spool(active_seeds.select("customer_id", "source", "weight", "bar"))


def _generate_candidates(seeds: DataFrame, block: DataFrame) -> DataFrame:
    """Score the entries of `block` for each seed and keep those that meet its threshold."""
    joined = join_null_safe(seeds, block, ["source"])
    candidates = joined.filter(coalesce(_score() >= col("bar"), lit(True)))
    return candidates.select(*_CANDIDATE_KEYS, _score().alias("score"))


def _best_new(offers: DataFrame, owned: DataFrame, n: int, tasks: int) -> DataFrame:
    """Return each customer's top `n` distinct candidates, excluding products already purchased."""
    # An infinite score is a sentinel for a purchased product and overrides any candidate score.
    combined = union_all(
        [offers, owned.select(*_CANDIDATE_KEYS, lit(math.inf).alias("score"))]
    )
    scored = _group_in_ranges(combined, _CANDIDATE_KEYS, tasks).agg(
        F.max("score").alias("score")
    )
    unpurchased = scored.filter(col("score") < math.inf)
    return spool(
        top_k_per_group(unpurchased, ["customer_id"], _ranking_order("score"), n)
    )


def _group_in_ranges(df: DataFrame, keys: Sequence[str], tasks: int) -> GroupedData:
    """Range-partition and group, colocating rows by first key unless they fill several partitions.

    A subsequent top-k by that key can then discard most rows before its shuffle.
    """
    return df.repartitionByRange(tasks, *keys).groupBy(*keys)


def _estimate_num_partitions(df: DataFrame) -> int:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(df.count() / ROWS_PER_TASK))


def _score() -> Column:
    return col("weight") * col("affinity")


def _ranking_order(score_col: str) -> list[Column]:
    return [desc(score_col), asc("product_id")]
