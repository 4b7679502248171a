"""Market basket analysis. An order's *basket* is its set of distinct product ids.

Counts are exact for baskets of every size, but a very large basket is not expanded into its pairs:
it is only probed for candidate pairs generated from smaller baskets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    inline,
    posexplode,
    size,
    sort_array,
    struct,
)

from orderlens.plans.joins import (
    broadcast_if_small,
    join_null_safe,
    salted_self_join,
    union_all,
)
from orderlens.plans.lineage import checkpoint, spool
from orderlens.plans.ranking import top_k_per_group

# Maximum line count for a basket to be collected into a single row. Does not affect results.
SMALL_BASKET_LINES = 1000

PAIR_COLUMNS = ("product_a", "product_b")


def basket_lines(details: DataFrame) -> DataFrame:
    """Select ``order_id`` and ``product_id``, dropping lines where either is null."""
    return details.select("order_id", "product_id").dropna()


def drop_rare_products(lines: DataFrame, min_orders: int) -> DataFrame:
    """Drop products with fewer than `min_orders` lines, which cannot be in a frequent itemset."""
    counts = lines.groupBy("product_id").count()
    frequent_products = counts.filter(col("count") >= min_orders).select("product_id")
    return join_null_safe(
        lines, broadcast_if_small(frequent_products), ["product_id"], "left_semi"
    )


def symmetrize_pairs(pairs: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Emit each pair in both directions, as `source_col` and `target_col`."""
    directions = (
        struct(col(src).alias(source_col), col(dst).alias(target_col))
        for src, dst in (PAIR_COLUMNS, reversed(PAIR_COLUMNS))
    )
    return pairs.select(inline(array(*directions)), "*").drop(*PAIR_COLUMNS)


@dataclass(frozen=True)
class Baskets:
    """Baskets split by size and processed independently for each value of the `scope` columns.

    `small` has one row per basket with its sorted ``products``. `large` has one row per basket and
    ``product_id`` with the basket's line count (``lines``), and is None if no basket is large.
    """

    small: DataFrame
    large: DataFrame | None
    scope: Sequence[str]
    small_lines: int

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        scope: Sequence[str] = (),
        small_lines: int = SMALL_BASKET_LINES,
    ) -> Baskets:
        """Group the output of `basket_lines` into baskets."""
        basket_keys = [*scope, "order_id"]
        sizes = lines.groupBy(*basket_keys).agg(count("*").alias("lines"))
        oversized = checkpoint(sizes.filter(col("lines") > small_lines))
        large = None
        if num_oversized := oversized.count():
            oversized = broadcast_if_small(oversized, num_oversized)
            large = checkpoint(join_null_safe(lines, oversized, basket_keys).distinct())
            lines = join_null_safe(lines, oversized, basket_keys, "left_anti")
        return cls(_collect_baskets(lines, basket_keys), large, scope, small_lines)

    def of_parts(self, lines: DataFrame) -> Baskets:
        """Build baskets that are subsets of these, skipping the size check if all are small."""
        if self.large is None:
            return replace(
                self, small=_collect_baskets(lines, [*self.scope, "order_id"])
            )
        return self.of(spool(lines), self.scope, self.small_lines)

    def members(self) -> DataFrame:
        """Return one row per basket and product."""
        basket_keys = [*self.scope, "order_id"]
        small = self.small.select(*basket_keys, explode("products").alias("product_id"))
        return (
            small if self.large is None else small.unionByName(self.large.drop("lines"))
        )

    def small_basket_pairs(self) -> DataFrame:
        """Return one row per small basket and product pair, with the lower id first."""
        exploded = self.small.select(
            "*", posexplode("products").alias("index", "product_a")
        )
        remaining_products = F.slice("products", col("index") + 2, size("products"))
        return exploded.select(
            *self.scope,
            "order_id",
            "product_a",
            explode(remaining_products).alias("product_b"),
        )

    def pairs(self, min_orders: int) -> DataFrame:
        """Return one row per basket and pair, complete for pairs in at least `min_orders` baskets.

        Uses prefix filtering: the smallest basket containing such a pair cannot be among the
        ``min_orders - 1`` largest of either product, so candidate generation can skip those.
        """
        if self.large is None:
            return self.small_basket_pairs()
        basket_keys = [*self.scope, "order_id"]
        product_keys = [*self.scope, "product_id"]
        largest_first = [desc("lines"), desc("order_id")]
        probe_only = top_k_per_group(
            self.large, product_keys, largest_first, min_orders - 1
        )
        probe_only = checkpoint(probe_only.select(*basket_keys, "product_id"))
        to_expand = self.large.join(
            probe_only, [*basket_keys, "product_id"], "left_anti"
        )
        large_pairs = (
            salted_self_join(to_expand, basket_keys, "product_id", self.small_lines)
            .filter(col("left") < col("right"))
            .withColumnsRenamed({"left": "product_a", "right": "product_b"})
        )
        generated_pairs = self.small_basket_pairs().unionByName(checkpoint(large_pairs))
        return generated_pairs.unionByName(self._probe(generated_pairs, probe_only))

    def frequent_pairs(self, min_orders: int) -> DataFrame:
        """Return pairs in at least `min_orders` baskets, with their exact count of ``orders``."""
        return _filter_by_min_support(self.pairs(min_orders), min_orders)

    def _probe(self, generated_pairs: DataFrame, probe_only: DataFrame) -> DataFrame:
        """Look up candidate pairs in the large baskets that were skipped for either product."""
        scope = list(self.scope)
        large_basket_products = broadcast_if_small(
            self.large.select(*scope, "product_id").distinct()
        )
        candidates = generated_pairs.select(*scope, *PAIR_COLUMNS)
        for side in PAIR_COLUMNS:
            candidates = candidates.join(
                large_basket_products.toDF(*scope, side), [*scope, side], "left_semi"
            )
        candidates = checkpoint(candidates.distinct())

        def probe_by(probe_col: str, other_col: str) -> DataFrame:
            probe_baskets = probe_only.withColumnRenamed("product_id", probe_col)
            basket_items = self.large.withColumnRenamed("product_id", other_col)
            candidate_baskets = candidates.join(probe_baskets, [*scope, probe_col])
            return candidate_baskets.join(
                basket_items, [*scope, "order_id", other_col], "left_semi"
            )

        return (
            probe_by(*PAIR_COLUMNS)
            .unionByName(probe_by(*reversed(PAIR_COLUMNS)))
            .distinct()
        )


def product_pairs(
    details: DataFrame, min_orders: int = 5, small_lines: int = SMALL_BASKET_LINES
) -> DataFrame:
    """Return the product pairs in at least `min_orders` baskets, with their ``lift``."""
    lines = basket_lines(details)
    baskets = Baskets.of(drop_rare_products(lines, min_orders), small_lines=small_lines)
    pairs = baskets.frequent_pairs(min_orders).withColumnRenamed(
        "orders", "pair_orders"
    )
    order_counts = baskets.members().groupBy("product_id").count()
    pairs = join_null_safe(
        pairs, order_counts.toDF("product_a", "orders_a"), ["product_a"]
    )
    pairs = join_null_safe(
        pairs, order_counts.toDF("product_b", "orders_b"), ["product_b"]
    )
    observed = (
        col("pair_orders").cast("double") * lines.select("order_id").distinct().count()
    )
    expected = col("orders_a").cast("double") * col("orders_b")
    return pairs.withColumn("lift", observed / expected)


def frequent_product_sets(
    details: DataFrame, min_orders: int = 20, small_lines: int = SMALL_BASKET_LINES
) -> DataFrame:
    """Find all itemsets of two or more products that occur in at least `min_orders` baskets.

    Itemsets grow by one product per pass. A frequent itemset is a frequent pair among the baskets
    containing its other products (its ``prefix``), so each pass keeps only rows of frequent pairs.
    """
    lines = drop_rare_products(basket_lines(details), min_orders)
    empty_prefix = array().cast(f"array<{dict(lines.dtypes)['product_id']}>")
    baskets = Baskets.of(
        lines.withColumn("prefix", empty_prefix), ["prefix"], small_lines
    )
    itemset_keys = ["prefix", *PAIR_COLUMNS]
    levels = []
    while True:
        occurrences = baskets.pairs(min_orders)
        frequent = checkpoint(_filter_by_min_support(occurrences, min_orders))
        levels.append(frequent)
        num_frequent = frequent.count()
        set_size = len(levels) + 1
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if num_frequent <= set_size:
            break
        lines = occurrences.join(
            broadcast_if_small(frequent, num_frequent), itemset_keys, "left_semi"
        ).select(
            array_append("prefix", col("product_a")).alias("prefix"),
            "order_id",
            col("product_b").alias("product_id"),
        )
        baskets = baskets.of_parts(lines)
    products = concat("prefix", array(*PAIR_COLUMNS))
    return union_all(levels).select(
        array_join(products.cast("array<string>"), ",").alias("product_ids"),
        size(products).cast("bigint").alias("set_size"),
        "orders",
    )


def _collect_baskets(lines: DataFrame, basket_keys: Sequence[str]) -> DataFrame:
    products = sort_array(collect_set("product_id")).alias("products")
    return spool(lines.groupBy(*basket_keys).agg(products))


def _filter_by_min_support(occurrences: DataFrame, min_orders: int) -> DataFrame:
    pairs = occurrences.drop("order_id")
    counts = pairs.groupBy(*pairs.columns).agg(count("*").alias("orders"))
    return counts.filter(col("orders") >= min_orders)
