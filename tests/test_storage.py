"""Tests for stored tables, path handling and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from orderlens.plans.lineage import checkpoint, new_scratch_path, get_shared_dir
from orderlens.plans.literals import create_literal_df
from orderlens.sources import stored_table
from orderlens.sources.paths import child_path, matching
from orderlens.sources.stored_table import KeyedTable, StoredTable
from orderlens.sources.tables import read_table, read_tables
from tests.comparison import assert_same_rows


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, "key string, value int")


def test_replace_and_append(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path), "things")
    table.replace(rows(("a", 1)))
    table.replace(rows(("b", 2)))
    table.append(rows(("b", 2)))
    assert_same_rows(read_table(spark, str(tmp_path), "things"), [("b", 2), ("b", 2)])
    assert_same_rows(table.read(version=1), [("a", 1)])
    assert [folder[-13:] for folder in table.superseded_folders()] == ["00000001/full"]
    assert list(read_tables(spark, str(tmp_path))) == ["things"]


def test_append_is_idempotent_per_batch_id(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path), "things")
    for batch_id in (0, 0, 1, 1):
        table.append(rows(("a", batch_id)), batch_id)
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])


def test_failed_write_preserves_last_committed_version(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path), "things")
    table.replace(rows(("a", 1)))
    with pytest.raises(PySparkException, match="disk on fire"):
        table.replace(
            table.read().withColumn("value", raise_error("disk on fire").cast("int")), 5
        )
    assert_same_rows(table.read(), [("a", 1)])
    table.replace(rows(("b", 2)), 5)
    assert_same_rows(table.read(), [("b", 2)])


def test_upserts_replace_by_key_across_compaction(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "things", ["key"], max_deltas=2)
    table.replace(rows(("a", 0), ("a", 0), ("b", 0), ("b", 0), (None, 0)))
    for value, key in enumerate(["a", None, "a", "c"], start=1):
        table.upsert(rows((key, value)))
    assert_same_rows(table.read(), [("a", 3), ("b", 0), ("b", 0), (None, 2), ("c", 4)])
    assert [commit.tier for commit in table.live_commits()] == [0, 2]
    assert_same_rows(table.upserted(after=2, up_to=5), [(None, 2), ("a", 3)])


def test_avoids_listing_or_reading_full_commit_history(
    spark, rows, tmp_path, monkeypatch
):
    table = StoredTable(spark, str(tmp_path), "things", max_deltas=3)
    listed_paths = []
    for batch_id in range(15):
        table.append(rows(("a", batch_id)), batch_id)

    def matching_spy(session, pattern):
        listed_paths.extend(matches := matching(session, pattern))
        return matches

    monkeypatch.setattr(stored_table, "matching", matching_spy)
    table.append(rows(("a", 15)), 15)
    assert len(listed_paths) <= 4 and len(table.live_commits()) == 4
    reopened = StoredTable(spark, str(tmp_path), "things")
    assert reopened.last_batch() == 15
    assert_same_rows(reopened.read(), [("a", batch_id) for batch_id in range(16)])
    assert_same_rows(reopened.read_batch(4), [("a", batch_id) for batch_id in range(5)])


def test_read_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "things")


@pytest.mark.parametrize("name", ["..", ".", "../up", "/root", "a/b", "*", "_hidden"])
def test_child_path_prevents_path_traversal(name):
    path = Path(child_path("/data", name))
    assert path.parent == Path("/data") and path.name[0] not in "._*"


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        set(checkpoint_dir.rglob("part-*")) - files_before
        and checkpointed_df.count() == 3
    )
    assert Path(new_scratch_path(spark, "output")).parent == checkpoint_dir


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
