"""Tests that distributed ranking matches Spark's single-task window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_first,
    explode,
    lit,
    ntile,
    row_number,
    sequence,
)

from orderlens.plans import ranking
from orderlens.plans.joins import BROADCAST_BYTES_SETTING
from tests.comparison import assert_same_rows


@pytest.fixture
def rows(spark, settings):
    """Build a DataFrame with many ties, nulls, one skewed group and several small groups."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return spark.range(1003, numPartitions=5).selectExpr(
        "nullif(concat('name ', hash(id)), concat('name ', hash(7L))) AS name",
        "CASE WHEN id < 20 THEN int(sqrt(id)) WHEN id % 4 > 0 THEN 99 END AS market",
        "nullif(id % 3, 2) AS few_values",
        "CAST(hash(id) % 50 / 4 AS DECIMAL(10, 2)) AS spend",
    )


@pytest.mark.parametrize("by", [[], ["market"]])
def test_with_tiles_matches_ntile(rows, by):
    orderings = {"a": ("few_values", desc_nulls_first), "b": ("spend", asc_nulls_last)}
    expected = {
        name: ntile(5).over(
            Window.partitionBy(*by).orderBy(sort_fn(column), asc_nulls_last("name"))
        )
        for name, (column, sort_fn) in orderings.items()
    }
    assert_same_rows(
        ranking.with_tiles(rows, orderings, "name", 5, by), rows.withColumns(expected)
    )


@pytest.mark.parametrize("tiles", [1, 4, 5])
def test_tile_number_matches_ntile_for_small_groups(spark, tiles):
    df = spark.range(1, 70).select("id", explode(sequence(lit(1), "id")).alias("place"))
    assert_same_rows(
        df.withColumn("tile", ranking.tile_number(col("place"), col("id"), tiles)),
        df.withColumn(
            "tile", ntile(tiles).over(Window.partitionBy("id").orderBy("place"))
        ),
    )


@pytest.mark.parametrize("broadcast_bytes", ["1000", "0"])
def test_with_position_matches_row_number(rows, settings, broadcast_bytes):
    settings(
        {
            BROADCAST_BYTES_SETTING: broadcast_bytes,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    order_by = [desc("spend"), asc_nulls_last("name")]
    window = Window.partitionBy("market")
    assert_same_rows(
        ranking.with_position(rows, order_by, ["market"]).select(
            "name", "position", "group_size"
        ),
        rows.select(
            "name", row_number().over(window.orderBy(order_by)), count("*").over(window)
        ),
    )


def test_running_total_matches_window_sum(rows):
    order_by = [desc("spend"), asc_nulls_last("name")]
    window = Window.orderBy(order_by)
    assert_same_rows(
        ranking.with_running_total(rows, order_by, "spend"),
        rows.select("*", row_number().over(window), F.sum("spend").over(window)),
    )


def test_weighted_median_respects_weights(spark):
    df = spark.sql(
        "FROM VALUES ('a', 1, 1), ('a', 2, 1), ('a', 9, 5), ('b', 3, 1) t(g, x, w)"
    )
    assert_same_rows(ranking.weighted_median(df, ["g"], "x", "w"), [("a", 9), ("b", 3)])
