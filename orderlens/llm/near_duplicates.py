"""Cluster near-duplicate documents.

BagMinHash signatures are split into LSH bands. Texts that share a bucket are candidates, verified
by the exact overlap of their shingle bags. A cluster is a connected component of the verified
links. Candidate pairs are never shuffled:

1. Texts with identical bags are deduplicated into one node.
2. Candidates are grouped into *blocks* of bounded size, and one member of each bucket, its leader,
   is replicated to the blocks of all other members. Comparing within blocks resolves small groups,
   and links a large group through its leaders in linear time.
3. A bucket that still spans several clusters and blocks is resolved exactly, in *tiles* of two
   blocks. A large cluster gets dedicated blocks, which are never compared with each other. Texts
   that share too few shingles with all other clusters combined are pruned first, which empties a
   bucket caused by a common passage in linear time. Only a large group of texts that all fall just
   below the threshold costs more.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderlens.llm.bag_minhash import (
    ShingleBags,
    compute_lsh_buckets,
    compute_signatures,
)
from orderlens.llm.bag_overlap import LINK_SCHEMA, link_near_duplicates
from orderlens.llm.batches import to_list_array, map_texts, matrix_to_list_array
from orderlens.llm.expressions import get_shuffle_partitions, unique_column_name
from orderlens.llm.row_numbers import with_row_numbers
from orderlens.llm.words import to_utf8_bytes
from orderlens.plans.components import connected_components
from orderlens.plans.joins import broadcast_if_small, join_null_safe, prefilter_by_keys
from orderlens.plans.lineage import checkpoint, spool

# Fixed per-text overhead when sizing blocks, which bounds the number of tiny texts in a block.
TEXT_OVERHEAD_SHINGLES = 200
# Counting a text's shared shingles is cheaper than replicating it to more than this many blocks.
# This threshold does not affect the result.
CHEAP_VISITS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair exactly at a threshold of 0.8 shares no bucket with probability 3e-6, and one at 0.85
    with 7e-9. `block_shingles` controls task size and has no effect on the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 5
    block_shingles: int = 300_000


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id with its ``class_id``, the smallest id in its cluster.

    Words are split on whitespace, and ASCII case is ignored. A text shorter than a shingle only
    matches texts with the same words. All texts without words, including nulls, are duplicates of
    each other. Each row is clustered by its own text, whether its id is unique, duplicated or null;
    a cluster whose ids are all null has a null ``class_id``.

    The threshold is inclusive. Texts are never truncated, other columns are ignored, and an empty
    input returns no rows.
    """
    df = with_row_numbers(
        docs.select(id_col, text_col).toDF("id", "text"), "id", "node"
    )
    return (
        _with_cluster_representative(df, similarity)
        .select("id", "first.id")
        .toDF(id_col, "class_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, with all its columns.

    The row with the smallest id is kept, with nulls ordered last. A hash of the text breaks ties.
    """
    node_col = unique_column_name(docs, "node")
    numbered = with_row_numbers(docs, id_col, node_col)
    df = numbered.select(id_col, text_col, node_col).toDF("id", "text", "node")
    duplicates = _with_cluster_representative(df, similarity).filter(
        col("node") != col("first.node")
    )
    duplicate_nodes = broadcast_if_small(duplicates.select(col("node").alias(node_col)))
    return numbered.join(duplicate_nodes, node_col, "left_anti").drop(node_col)


def _with_cluster_representative(
    df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``id``, unique ``node`` and cluster representative (``first``)."""
    sketch = _compute_sketch(col("text"), similarity).alias("sketch")
    sketched = df.select("node", "id", F.hash("text").alias("tie"), sketch)
    sketches = spool(sketched.select("node", "id", "tie", "sketch.*"))

    duplicates = sketches.groupBy("digest").agg(
        F.min("node").alias("root"), _differs("node")
    )
    duplicates = duplicates.filter("node_differs").drop("node_differs")
    nodes = join_null_safe(sketches, duplicates, ["digest"], "left").drop("digest")
    nodes = spool(nodes.withColumn("root", coalesce("root", "node")))
    members = _find_shared_buckets(nodes.filter("node = root AND size > 0"))

    clusters = nodes.select("node", "id", "tie", "root")
    for merges in _link_candidates(df.select("node", "text"), members, similarity):
        clusters = _relabel_roots(clusters, merges)

    sort_key = struct(col("id").isNull().alias("is_nameless"), "id", "tie", "node")
    representatives = clusters.groupBy("root").agg(
        F.min(sort_key).alias("first"), _differs("node")
    )
    joined = join_null_safe(
        clusters, representatives.filter("node_differs"), ["root"], "left"
    )
    return joined.select("id", "node", coalesce("first", sort_key).alias("first"))


def _compute_sketch(text: Column, similarity: SimilarityConfig) -> Column:
    def sketch_bags(texts: pa.Array) -> pa.Array:
        bags = ShingleBags.of(to_utf8_bytes(texts), similarity.shingle_words)
        shingles_per_text = np.split(bags.occurrences(), np.cumsum(bags.totals)[:-1])
        signatures = compute_signatures(
            bags, similarity.bands * similarity.rows_per_band
        )
        fields = {
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingles_per_text)),
            "size": pa.array(bags.totals),
            "buckets": matrix_to_list_array(
                compute_lsh_buckets(signatures, similarity.bands)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return map_texts(
        sketch_bags, "struct<digest:binary,size:long,buckets:array<long>>", text
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's smallest node and leader."""
    entries = nodes.select("node", "size", explode("buckets").alias("bucket"))
    # XOR gives each bucket its own node ordering, so a group's buckets get different leaders.
    sort_key = col("node").bitwiseXOR(col("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("smallest"),
        F.min(sort_key).bitwiseXOR(col("bucket")).alias("leader"),
        _differs("node"),
    )
    shared_buckets = buckets.filter("node_differs").drop("node_differs")
    return spool(join_null_safe(entries, shared_buckets, ["bucket"]))


def _link_candidates(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> list[DataFrame]:
    """Return the cluster merges, as (node, root), from the block pass and then the tile pass."""
    nodes = members.groupBy("node").agg(
        F.min("smallest").alias("party"),
        F.max("size").alias("size"),
        collect_set("bucket").alias("buckets"),
        collect_set("leader").alias("leaders"),
    )
    node_blocks = _split_into_blocks(nodes, similarity)
    candidate_texts = prefilter_by_keys(texts, node_blocks, "node").select(
        "node", make_valid_utf8("text").alias("text")
    )
    candidates = spool(
        candidate_texts.join(node_blocks.select("node", "buckets"), "node")
    )

    node_and_leaders = explode(array_append("leaders", col("node"))).alias("node")
    assignments = node_blocks.select(
        node_and_leaders, col("block").alias("tile")
    ).distinct()
    assignments = assignments.withColumns(
        {"root": col("node"), "side": lit(None).cast("boolean")}
    )
    block_merges = _compare(assignments, candidates, similarity)

    clustered = _relabel_roots(
        node_blocks.withColumn("root", col("node")), block_merges
    )
    entries = clustered.select(
        "node", "root", "size", "block", explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("root").alias("smallest"), _differs("root"), _differs("block")
    )
    unresolved_buckets = buckets.filter("root_differs AND block_differs").select(
        "bucket", "smallest"
    )
    unresolved = checkpoint(
        join_null_safe(entries.drop("block"), unresolved_buckets, ["bucket"])
    )
    if unresolved.isEmpty():
        return [block_merges]
    groups = _assign_comparison_groups(unresolved, similarity)
    if not groups.filter(col("blocks") > CHEAP_VISITS).isEmpty():
        texts = candidates.join(groups.select("node", "root"), "node")
        groups = _assign_comparison_groups(
            _prune_candidates(unresolved, texts, similarity), similarity
        )
    return [block_merges, _compare(_replicate_to_tiles(groups), candidates, similarity)]


def _prune_candidates(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop nodes whose cluster shares too few shingles with other clusters to reach the threshold.

    The bound assumes the best case, in which a single text contains all the shared shingles.
    """

    def extract_shingles(batch: pa.Array) -> pa.Array:
        bags = ShingleBags.of(to_utf8_bytes(batch), similarity.shingle_words)
        return to_list_array(bags.occurrences().view(np.int64), bags.totals)

    shingles = map_texts(extract_shingles, "array<long>", col("text")).alias("shingles")
    cluster_shingles = texts.select("root", shingles).select(
        "root", explode("shingles").alias("shingle")
    )
    cluster_shingles = spool(cluster_shingles.distinct())
    shingle_roots = cluster_shingles.groupBy("shingle").agg(
        F.min("root").alias("root"), _differs("root")
    )
    exclusive = shingle_roots.filter("NOT root_differs").select(
        "root", lit(-1).alias("count")
    )
    count_deltas = exclusive.union(cluster_shingles.select("root", lit(1)))
    shared_counts = count_deltas.groupBy("root").agg(F.sum("count").alias("shared"))
    can_match = col("shared") / col("size") >= similarity.threshold
    return checkpoint(
        join_null_safe(unresolved, shared_counts, ["root"]).filter(can_match)
    )


def _assign_comparison_groups(
    unresolved: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Reassign nodes to blocks, isolating each large cluster and grouping the rest by bucket."""
    nodes = unresolved.groupBy("node", "root", "size").agg(
        F.min("smallest").alias("smallest"), collect_list("bucket").alias("buckets")
    )
    is_large = (
        F.sum(col("size") + TEXT_OVERHEAD_SHINGLES) > similarity.block_shingles / 2
    )
    large_clusters = (
        nodes.groupBy("root").agg(is_large.alias("is_large")).filter("is_large")
    )
    group_key = when(col("is_large"), xxhash64("root")).otherwise(col("smallest"))
    nodes = join_null_safe(nodes, large_clusters, ["root"], "left").withColumn(
        "party", group_key
    )
    return _split_into_blocks(nodes, similarity)


def _replicate_to_tiles(groups: DataFrame) -> DataFrame:
    """Replicate each node to one tile per block of every group it must still be compared with."""
    entries = groups.withColumn("bucket", explode("buckets"))
    bucket_groups = entries.groupBy("bucket", "party", "blocks").agg(
        F.min("root").alias("lowest"), F.max("root").alias("highest")
    )
    other_groups = bucket_groups.toDF(
        "bucket", "other", "other_blocks", "other_lowest", "other_highest"
    )
    spans_clusters = least("lowest", "other_lowest") < greatest(
        "highest", "other_highest"
    )
    group_pairs = join_null_safe(bucket_groups, other_groups, ["bucket"]).filter(
        spans_clusters
    )

    node_targets = join_null_safe(
        entries.drop("blocks"), group_pairs, ["bucket", "party"]
    )
    node_targets = node_targets.select(
        "node", "root", "block", "other", "other_blocks"
    ).distinct()
    salts = explode(sequence(lit(0), col("other_blocks") - 1))
    block = col("block")
    other_block = xxhash64("other", "number")
    return node_targets.withColumn("number", salts).select(
        "node",
        "root",
        xxhash64(least(block, other_block), greatest(block, other_block)).alias("tile"),
        when(block != other_block, block < other_block).alias("side"),
    )


def _split_into_blocks(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Hash-partition each group (``party``) into as many ``blocks`` as its total size requires."""
    total_size = F.sum(col("size") + TEXT_OVERHEAD_SHINGLES)
    block_counts = nodes.groupBy("party").agg(
        ceil(total_size / similarity.block_shingles).alias("blocks")
    )
    joined = join_null_safe(nodes, block_counts.filter("blocks > 1"), ["party"], "left")
    salt = pmod(xxhash64("node"), col("blocks"))
    return checkpoint(
        joined.fillna(1, "blocks").withColumn("block", xxhash64("party", salt))
    )


def _compare(
    visits: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def find_links(tile: pa.Table) -> pa.Table:
        return link_near_duplicates(
            tile, similarity.threshold, similarity.shingle_words
        )

    # A tile's compute cost is disproportionate to its bytes, so AQE must not coalesce partitions.
    tiles = visits.join(candidates, "node").repartition(
        get_shuffle_partitions(visits), "tile"
    )
    return connected_components(
        tiles.groupBy("tile").applyInArrow(find_links, LINK_SCHEMA)
    )


def _relabel_roots(df: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each row's ``root`` with the root it was merged into, if any."""
    joined = df.join(merges.toDF("root", "merged"), "root", "left")
    return joined.withColumn("root", coalesce("merged", "root")).drop("merged")


def _differs(name: str) -> Column:
    return (F.min(name) != F.max(name)).alias(f"{name}_differs")
