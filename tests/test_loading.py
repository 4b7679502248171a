"""The loading, validation and publishing jobs. The malformed lines are synthetic test data."""

from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from orderlens.jobs.files_to_reports import load_and_report
from orderlens.jobs.load import (
    LoadError,
    load_tables,
    load_typed_orders,
    read_quarantined_lines,
)
from orderlens.jobs.recover import load_with_repairs
from orderlens.jobs.validate import validate_orders
from orderlens.model import SchemaError
from orderlens.operators.rfm import rfm_base
from orderlens.sources.csv_lines import CsvFolder
from orderlens.sources.database import URL_SETTING, URL_VARIABLE, Database
from orderlens.sources.exports import ExportFolder
from orderlens.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.samples import make_csv_source_lines, make_df


def make_source_lines_df(spark, **folders):
    rows = [
        row
        for name, lines in folders.items()
        for row in make_csv_source_lines(name, f"{name}.csv", lines)
    ]
    return make_df(spark, "source_lines", rows)


def test_load_overwrites_tables_but_keeps_existing_table_when_source_fails(
    spark, tmp_path
):
    def load(**folders):
        open_folder = partial(CsvFolder.open, make_source_lines_df(spark, **folders))
        return load_tables(
            spark, {"left": "a", "right": "b"}, open_folder, str(tmp_path)
        )

    load(a=["id", "1", "9,9"], b=["id", "2"])
    outcomes = load(a=["code", "x", "y", "too,many"])
    assert_same_rows(
        outcomes.drop("error"),
        [("left", "loaded", 2, 1), ("right", "failed", None, None)],
    )
    left_df = read_table(spark, str(tmp_path), "left")
    assert left_df.dtypes == [("code", "string")]
    assert_same_rows(left_df, [("x",), ("y",)])
    assert_same_rows(read_table(spark, str(tmp_path), "right"), [(2,)])
    rejected_df = read_quarantined_lines(spark, str(tmp_path), "left")
    assert_same_rows(rejected_df, [("a.csv", 4, "a", 1, 2, "too,many")])


def test_failed_table_write_preserves_existing_quarantine(spark, tmp_path, monkeypatch):
    def load_and_get_rejected_line(*lines):
        open_folder = partial(
            CsvFolder.open, make_source_lines_df(spark, a=["id", *lines])
        )
        load_tables(spark, {"things": "a"}, open_folder, str(tmp_path))
        return read_quarantined_lines(spark, str(tmp_path), "things").first().line_text

    assert load_and_get_rejected_line("1", "first,load") == "first,load"
    with monkeypatch.context() as patch:
        failing_df = spark.range(1).selectExpr("int(raise_error('disk on fire')) AS id")
        patch.setattr(CsvFolder, "typed_rows", lambda *_: failing_df)
        assert load_and_get_rejected_line("2", "failed,load") == "first,load"
    assert load_and_get_rejected_line("3", "third,load") == "third,load"


def test_repaired_lines_are_loaded_once_and_not_quarantined(spark, tmp_path):
    lines = make_source_lines_df(
        spark, firms=["id,address", "1,Elm St", "2,Oak St, 9", "3,Ash St,9"]
    )
    for _ in range(2):
        load_with_repairs(lines, str(tmp_path))
    assert_same_rows(
        read_table(spark, str(tmp_path), "firms"), [(1, "Elm St"), (2, "Oak St, 9")]
    )
    assert_same_rows(
        read_quarantined_lines(spark, str(tmp_path), "firms").select("line_no"), [(4,)]
    )


def test_no_report_is_written_when_required_source_fails(spark, tmp_path):
    manifest = {
        name: name for name in ["customers", "products", "orders", "order_details"]
    }
    open_folder = partial(
        CsvFolder.open,
        make_source_lines_df(spark, customers=["customerID,companyName"]),
    )
    reports_dir = tmp_path / "reports"
    with pytest.raises(LoadError, match="orders: No file with a header"):
        load_and_report(
            spark, manifest, open_folder, str(tmp_path), ExportFolder(str(reports_dir))
        )
    assert not reports_dir.exists()


def test_order_files_must_have_required_columns(spark, tmp_path):
    lines = make_source_lines_df(
        spark, orders=["orderID,customerID,orderDate,shipCountry"]
    )
    with pytest.raises(SchemaError, match="requiredDate, shippedDate"):
        load_typed_orders(lines, "orders", str(tmp_path))


def test_validation_keeps_every_row_exactly_once(spark, example, tmp_path):
    folder = ExportFolder(str(tmp_path))
    for _ in range(2):
        validate_orders(example, folder)
    quarantine_df = folder.read_parquet(spark, "order_headers_quarantine")
    assert_same_rows(
        quarantine_df.select("order_id", "outcome"), [(108, "shipped_before_ordered")]
    )
    combined_df = folder.read_parquet(spark, "order_headers_valid").union(
        quarantine_df.drop("outcome")
    )
    assert_same_rows(combined_df, example.order_headers)


@pytest.fixture
def database(spark, settings, tmp_path):
    settings({URL_SETTING: f"jdbc:derby:memory:{tmp_path.name};create=true"})
    return Database.from_config(spark)


def test_table_is_rewritten_when_task_retry_duplicates_rows(
    example, database, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(writer, url, table, mode):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode)
        original_jdbc(writer, url, table, "append")

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database.replace_table("products", example.products)
    assert_same_rows(database.read_table("products"), example.products)


def test_database_url_must_be_configured(spark, monkeypatch):
    monkeypatch.delenv(URL_VARIABLE, raising=False)
    with pytest.raises(ValueError, match=URL_SETTING):
        Database.from_config(spark)
    monkeypatch.setenv(URL_VARIABLE, "jdbc:example:made-up")
    assert Database.from_config(spark).url == "jdbc:example:made-up"
