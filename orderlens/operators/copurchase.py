"""PageRank over the product co-purchase graph, with edges weighted by shared order count.

Small baskets are expanded into explicit edges. A large basket is kept as a hub (a hyperedge): each
member receives the sum of the other members' contributions, which is equivalent to connecting all
its pairs but has a cost linear in the basket size.

Edges are materialized once, bucketed by source, so each iteration shuffles only the scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from orderlens.operators.baskets import (
    PAIR_COLUMNS,
    SMALL_BASKET_LINES,
    Baskets,
    basket_lines,
    symmetrize_pairs,
)
from orderlens.plans.joins import (
    broadcast_if_small,
    join_null_safe,
    salted_self_join,
    union_all,
)
from orderlens.plans.lineage import checkpoint, checkpoint_bucketed, spool

# To limit skew, a product's edges are salted across buckets in slices of about this size.
EDGES_PER_SLICE = 100_000


def copurchase_rank(
    details: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
    small_lines: int = SMALL_BASKET_LINES,
    links_per_slice: int = EDGES_PER_SLICE,
) -> DataFrame:
    """Return each connected product's number of ``neighbours`` and weighted PageRank ``score``."""
    baskets = Baskets.of(basket_lines(details), small_lines=small_lines)
    links, hubs = _build_edges(baskets), baskets.large
    products = checkpoint(_compute_product_degrees(links, hubs, small_lines))
    num_products = products.count()
    uniform_score = 1 / max(num_products, 1)

    num_slices = ceil(col("neighbours") / links_per_slice).alias("slices")
    links = _partition_edges(links, products.select("product_id", num_slices))

    ranks = products.withColumn("score", lit(uniform_score))
    for _ in range(iterations):
        flow = (col("score") / col("weight")).alias("flow")
        contributions = _inflow(
            links, hubs, ranks.select("product_id", num_slices, flow)
        )
        score = (1 - damping) * uniform_score + damping * F.sum("flow")
        ranks = checkpoint(
            union_all([contributions, products])
            .groupBy("product_id")
            .agg(
                F.max("neighbours").alias("neighbours"),
                F.max("weight").alias("weight"),
                score.alias("score"),
            )
        )
    return ranks.drop("weight")


def _build_edges(baskets: Baskets) -> DataFrame:
    """Build edges in both directions for each pair, with its small-basket count as ``weight``."""
    pairs = (
        baskets.small_basket_pairs()
        .groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("weight"))
    )
    return symmetrize_pairs(spool(pairs), "product_id", "neighbour")


def _partition_edges(links: DataFrame, slice_counts: DataFrame) -> DataFrame:
    hot_keys = broadcast_if_small(slice_counts.filter(col("slices") > 1))
    salt = pmod(xxhash64("neighbour"), coalesce("slices", lit(1)))
    salted_links = join_null_safe(links, hot_keys, ["product_id"], "left").withColumn(
        "slice", salt
    )
    return checkpoint_bucketed(salted_links.drop("slices"), "product_id", "slice")


def _inflow(links: DataFrame, hubs: DataFrame | None, outflow: DataFrame) -> DataFrame:
    """Return each product's incoming contributions (``flow``), given `outflow` per unit weight."""
    salts = explode(sequence(lit(0), col("slices") - 1))
    replicated_outflow = outflow.withColumn("slice", salts)
    link_contributions = links.join(replicated_outflow, ["product_id", "slice"]).select(
        col("neighbour").alias("product_id"),
        (col("weight") * col("flow")).alias("flow"),
    )
    if hubs is None:
        return link_contributions
    member_outflow = hubs.join(outflow, "product_id")
    hub_totals = member_outflow.groupBy("order_id").agg(F.sum("flow").alias("pool"))
    hub_contributions = join_null_safe(member_outflow, hub_totals, ["order_id"]).select(
        "product_id", (col("pool") - col("flow")).alias("flow")
    )
    return link_contributions.unionByName(hub_contributions)


def _compute_product_degrees(
    links: DataFrame, hubs: DataFrame | None, slice_size: int
) -> DataFrame:
    """Compute each product's number of distinct ``neighbours`` and total edge ``weight``."""
    if hubs is None:
        partial_degrees = links.withColumn("neighbours", lit(1))
    else:
        hub_weights = hubs.groupBy("order_id").agg((count("*") - 1).alias("weight"))
        member_weights = join_null_safe(hubs, hub_weights, ["order_id"])
        partial_degrees = union_all(
            [
                links,
                member_weights,
                _count_neighbours_with_hubs(links, hubs, slice_size),
            ]
        )
    return (
        partial_degrees.groupBy("product_id")
        .agg(F.sum("neighbours").alias("neighbours"), F.sum("weight").alias("weight"))
        .filter(col("weight") > 0)
    )


def _count_neighbours_with_hubs(
    links: DataFrame, hubs: DataFrame, slice_size: int
) -> DataFrame:
    """Return partial counts that sum to each product's number of distinct ``neighbours``.

    Products in exactly the same hubs form a group (``circle``) and share their hub neighbours, so
    the self-join runs on groups instead of products. A group's key is a 128-bit digest of its hubs.
    """
    digest = struct(*(bit_xor(xxhash64(lit(seed), "order_id")) for seed in (1, 2)))
    product_groups = checkpoint(hubs.groupBy("product_id").agg(digest.alias("circle")))
    hub_groups = join_null_safe(hubs, product_groups, ["product_id"]).select(
        "order_id", "circle"
    )
    adjacent_groups = salted_self_join(
        hub_groups.distinct(), ["order_id"], "circle", slice_size
    )
    adjacent_groups = checkpoint(
        adjacent_groups.select("left", "right").distinct().toDF("circle", "other")
    )

    group_sizes = (
        product_groups.groupBy("circle").count().withColumnRenamed("circle", "other")
    )
    count_excluding_self = (F.sum("count") - 1).alias("neighbours")
    group_degrees = (
        adjacent_groups.join(group_sizes, "other")
        .groupBy("circle")
        .agg(count_excluding_self)
    )
    hub_neighbours = join_null_safe(product_groups, group_degrees, ["circle"]).select(
        "product_id", "neighbours"
    )
    link_only_neighbours = (
        links.join(product_groups, "product_id", "left")
        .join(product_groups.toDF("neighbour", "other"), "neighbour", "left")
        .join(adjacent_groups, ["circle", "other"], "left_anti")
        .select("product_id", lit(1).alias("neighbours"))
    )
    return hub_neighbours.unionByName(link_only_neighbours)
