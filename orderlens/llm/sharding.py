"""Split a corpus into shards of equal byte size using histogram sort.

Each row has a 63-bit sort key: a hash of its text followed by a hash of its id. Probes (candidate
splitters) divide the key space into bins, and one aggregation over the keys and sizes computes the
exact byte size of each bin. A bin is refined if it contains a target shard boundary too far from
its edges, or more than one task's share of the rows. Once all splitters are within the tolerance,
the rows are shuffled once. If rows with duplicate id and text create a hot key, all rows with that
text are salted with a row number.

The histogram also gives each bin's row offset, so slots are numbered per bin and no task has to
hold an entire shard. Only the bins are collected to the driver; their count depends on the number
of shards and tasks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from orderlens.llm.expressions import (
    long_array,
    range_index,
    get_shuffle_partitions,
    unique_column_name,
)
from orderlens.llm.row_numbers import spool_numbered
from orderlens.plans.lineage import spool

SHARDS = 40
TOLERANCE = 0.002
ROW_OVERHEAD_BYTES = 16
PROBES_PER_BIN = 16

KEY_BITS = 63
ID_BITS = 23


class Bin(NamedTuple):
    """Statistics for the rows between two adjacent probes."""

    low: int
    high: int
    rows: int
    size: int
    largest_row: int

    @property
    def is_one_text(self) -> bool:
        return self.low >> ID_BITS == self.high >> ID_BITS

    def probes(self) -> set[int]:
        """Return keys that split the bin by text hash, or by id hash if it has only one text."""
        return _evenly_spaced_probes(
            self.low, self.high, PROBES_PER_BIN, 0 if self.is_one_text else ID_BITS
        )


class Histogram(NamedTuple):
    """The final bins and the starting bin index of each shard after the first.

    `piles` are the hot-key bins: they need further splitting but contain only one key.
    """

    bins: list[Bin]
    splitters: list[int]
    piles: list[Bin]


def shard_documents(
    docs: DataFrame,
    shards: int = SHARDS,
    tolerance: float = TOLERANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, replacing any existing ones.

    The size is the text's UTF-8 byte length (0 for null) plus 16. Slots are consecutive from 0
    within each shard, and rows are returned in that order. A shard's size deviates from the mean by
    at most the fraction `tolerance` or the size of the largest row, whichever is greater; with very
    few rows, shards may be empty. Identical texts are adjacent and are split across shards only
    when needed for balance. The same applies to rows with duplicate id and text, each of which gets
    its own slot.

    Null ids are treated like any other id. Individual texts are never split, other columns pass
    through, and empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    key_col, bin_col, partition_col = (
        unique_column_name(docs, name) for name in ("key", "place", "task")
    )
    text = coalesce(col(text_col), lit(""))
    size = octet_length(text).cast("long") + ROW_OVERHEAD_BYTES
    keyed = docs.withColumns({key_col: _sort_key(text, col(id_col)), "size": size})

    num_partitions = get_shuffle_partitions(docs)

    def build_histogram(df: DataFrame) -> Histogram:
        sizes = spool(df.select(col(key_col).alias("key"), "size"))
        return _find_splitters(sizes, shards, tolerance, max(shards, num_partitions))

    bins, splitters, hot_bins = build_histogram(keyed)
    if hot_bins:
        keyed = _salt_hot_keys(keyed, key_col, hot_bins)
        bins, splitters, _ = build_histogram(keyed)

    bin_offsets = [0, *accumulate(bin_.rows for bin_ in bins)]
    shard_ids = [bisect_right(splitters, index) for index in range(len(bins))]
    shard_offsets = [bin_offsets[index] for index in [0, *splitters]]
    slot_offsets = [
        bin_offsets[index] - shard_offsets[shard]
        for index, shard in enumerate(shard_ids)
    ]

    lower_bounds = [bin_.low for bin_ in bins[1:]]
    binned = keyed.withColumn(
        bin_col, range_index(col(key_col), long_array(lower_bounds), len(lower_bounds))
    )
    partition_ids = [
        offset * num_partitions // bin_offsets[-1] for offset in bin_offsets[:-1]
    ]
    binned = binned.withColumn(
        partition_col, get(long_array(partition_ids), col(bin_col)).cast("int")
    )
    index_in_bin = (
        row_number().over(
            Window.partitionBy(partition_col, bin_col).orderBy(key_col, id_col)
        )
        - 1
    )
    shard_columns = {
        "shard": get(long_array(shard_ids), col(bin_col)).cast("int"),
        "slot": get(long_array(slot_offsets), col(bin_col)) + index_in_bin,
    }
    return (
        binned.repartitionById(num_partitions, partition_col)
        .withColumns(shard_columns)
        .drop(key_col, bin_col, partition_col)
    )


def write_shards(docs: DataFrame, output_dir: str, **options) -> None:
    """Write `shard_documents` output to a new directory as Parquet, partitioned by ``shard``."""
    sharded = shard_documents(docs, **options).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(output_dir)


def _sort_key(text: Column, row_id: Column) -> Column:
    text_hash = shiftrightunsigned(xxhash64(text), 64 - KEY_BITS + ID_BITS)
    return shiftleft(text_hash, ID_BITS) + _id_hash(row_id)


def _id_hash(row_id: Column) -> Column:
    return shiftrightunsigned(xxhash64(row_id), 64 - ID_BITS)


def _salt_hot_keys(
    keyed: DataFrame, key_col: str, hot_bins: Sequence[Bin]
) -> DataFrame:
    """Salt rows that share a hot bin's text by hashing a unique row number instead of the id."""
    text_hash = shiftright(key_col, ID_BITS)
    is_hot = text_hash.isin([bin_.low >> ID_BITS for bin_ in hot_bins])
    salt_col = unique_column_name(keyed, "number")
    numbered = spool_numbered(keyed.filter(is_hot), salt_col)
    salted = numbered.withColumn(
        key_col, shiftleft(text_hash, ID_BITS) + _id_hash(col(salt_col))
    )
    return keyed.filter(~is_hot).union(salted.drop(salt_col))


def _find_splitters(
    sizes: DataFrame, shards: int, tolerance: float, num_ranges: int
) -> Histogram:
    probes = _evenly_spaced_probes(
        0, (1 << KEY_BITS) - 1, num_ranges * PROBES_PER_BIN, ID_BITS
    )
    while bins := _count_bins(sizes, sorted(probes)):
        byte_offsets = [0, *accumulate(bin_.size for bin_ in bins)]
        allowed_error = tolerance * byte_offsets[-1] / shards / 2
        unavoidable_error = max(bin_.largest_row for bin_ in bins) / 2
        max_bin_rows = max(sum(bin_.rows for bin_ in bins) / num_ranges, PROBES_PER_BIN)
        splitters, bins_to_split = [], [
            bin_ for bin_ in bins if bin_.rows > max_bin_rows
        ]
        for shard in range(1, shards):
            target = byte_offsets[-1] * shard / shards
            index = bisect_right(byte_offsets, target) - 1
            error, nearest = min(
                (abs(byte_offsets[edge] - target), edge) for edge in (index, index + 1)
            )
            splitters.append(nearest)
            if error > allowed_error and (
                error > unavoidable_error or not bins[index].is_one_text
            ):
                bins_to_split.append(bins[index])
        new_probes = {probe for bin_ in bins_to_split for probe in bin_.probes()}
        if not new_probes:
            return Histogram(bins, splitters, bins_to_split)
        probes |= new_probes
    return Histogram([], [], [])


def _evenly_spaced_probes(low: int, high: int, count: int, zero_bits: int) -> set[int]:
    """Return up to `count` keys in ``(low, high]`` whose lowest `zero_bits` bits are zero."""
    first, last = low >> zero_bits, high >> zero_bits
    steps = {last - (last - first) * step // count for step in range(count)}
    return {step << zero_bits for step in steps if step > first}


def _count_bins(sizes: DataFrame, probes: Sequence[int]) -> list[Bin]:
    bin_index = range_index(col("key"), long_array(probes), len(probes)).alias("place")
    aggregates = [
        F.min("key"),
        F.max("key"),
        F.count("*"),
        F.sum("size"),
        F.max("size"),
    ]
    bin_stats = (
        sizes.select(bin_index, "key", "size")
        .groupBy("place")
        .agg(*aggregates)
        .drop("place")
    )
    return sorted(Bin(*row) for row in bin_stats.collect())
