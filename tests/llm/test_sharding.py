"""Test that sharding produces balanced shards with contiguous slots in a single shuffle."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from orderlens.llm.sharding import shard_documents, write_shards
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_extra_columns


@pytest.fixture(scope="module")
def skewed(spark):
    """Return documents where a third share one text and the rest form pairs of varying length."""
    text_expr = "if(id % 3 = 0, repeat('h', 300), concat(id div 3, repeat('x', id div 3 % 500)))"
    return spark.range(30_000, numPartitions=5).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )


def assert_contiguous_slots(pdf):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in pdf.groupby("shard").slot
    )


def test_splits_hot_text_across_shards_but_not_small_groups(skewed):
    pdf = shard_documents(skewed, shards=12, tolerance=0.004).toPandas()
    shard_sizes = pdf.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(12)) and len(pdf) == 30_000
    assert (shard_sizes / shard_sizes.mean() - 1).abs().max() <= 0.004
    assert (pdf.groupby("text").shard.nunique() > 1).sum() == 1
    assert_contiguous_slots(pdf)


def test_splits_heavily_duplicated_row_across_shards(skewed):
    hot_id = when(col("doc_id") % 3 > 0, col("doc_id")).when(col("doc_id") % 2 == 0, 0)
    sharded_df = shard_documents(
        skewed.withColumn("doc_id", hot_id), shards=12, tolerance=0.004
    )
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    pdf = sharded_df.withColumn("task", spark_partition_id()).toPandas()
    shard_sizes = pdf.groupby("shard")["size"].sum()
    assert (
        len(pdf) == 30_000
        and pdf.doc_id.isna().sum() == (pdf.doc_id == 0).sum() == 5000
    )
    assert (
        len(shard_sizes) == 12
        and (shard_sizes / shard_sizes.mean() - 1).abs().max() <= 0.004
    )
    assert pdf.task.value_counts().max() < 2 * 30_000 / 8
    assert_contiguous_slots(pdf)


def test_shuffles_once_and_is_independent_of_input_partitioning(skewed):
    sharded_df = shard_documents(skewed, shards=3).select("doc_id", "shard", "slot")
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    rows_per_task = (
        sharded_df.withColumn("task", spark_partition_id())
        .toPandas()
        .task.value_counts()
    )
    assert len(rows_per_task) == 8 and rows_per_task.max() < 2 * 30_000 / 8
    resharded_df = shard_documents(skewed.repartition(2), shards=3)
    assert_same_rows(sharded_df, resharded_df.select(*sharded_df.columns))


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, None),
        (50, "twice"),
        (50, "twice"),
    ]
    docs_df = with_extra_columns(
        table(spark, "documents", rows), "key", "Place", "slot"
    )
    sharded_df = shard_documents(docs_df)
    assert_same_rows(
        sharded_df.select("doc_id", "size", "key", "Place"),
        [
            (doc_id, len((text or "").encode()) + 16, "mine", "mine")
            for doc_id, text in rows
        ],
    )
    assignments_pdf = sharded_df.select("shard", "slot").toPandas()
    assert assignments_pdf.shard.between(0, 39).all()
    assert_contiguous_slots(assignments_pdf)


def test_writes_output_partitioned_by_shard(spark, skewed, tmp_path):
    write_shards(skewed, str(tmp_path / "out"), shards=2)
    assert sorted(path.name for path in tmp_path.glob("out/shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select(*skewed.columns), skewed
    )


def test_rejects_zero_shards(skewed):
    with pytest.raises(ValueError, match="at least one"):
        shard_documents(skewed, shards=0)
