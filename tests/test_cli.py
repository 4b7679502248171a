"""Test the CLI end to end, from CSV files on disk to reports. All input files are synthetic."""

import pytest

from orderlens import cli
from tests.samples import read_exported_lines

FILES = {
    "customers": 'customerID,companyName\n007,"Alder, Ltd"\n7,Birch\n8,Cedar, Inc\n',
    "products": "productID,productName\n1,Bolt\n",
    "orders": (
        "orderID,customerID,orderDate,requiredDate,shippedDate,shipCountry\n"
        "1,007,2024-01-01 00:00:00.000,soon,2024-01-04 00:00:00.000,Aland\n"
        "2,8,2024-01-11,2024-01-20,NULL,Aland\n"
    ),
    "order_details": (
        "orderID,productID,unitPrice,quantity,discount\n"
        "1,1,2.01,1,0.5\n1,1,3,1000000000000,0\n2,1,4,2,0\n"
    ),
}


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def run(*args):
    return cli.main([str(arg) for arg in args])


def write_manifest(data_dir, table_names):
    for name in FILES.keys() & table_names:
        (data_dir / f"{name}.csv").write_text(FILES[name])
    manifest = data_dir / "manifest.csv"
    manifest.write_text(
        "target_table,folder\n"
        + "".join(f"{n},{data_dir / n}.csv\n" for n in table_names)
    )
    return manifest


def test_run_generates_reports_from_csv_files(tmp_path):
    manifest = write_manifest(tmp_path, [*FILES, "carriers"])
    output_dir = tmp_path / "out"
    assert (
        run(
            "run",
            "--manifest",
            manifest,
            "--tables",
            tmp_path / "tables",
            "--output",
            output_dir,
        )
        == 0
    )
    segments = read_exported_lines(
        output_dir / "rfm_customer_segments.csv", has_header=True
    )
    assert segments[1:] == ['"Alder, Ltd",10,1,1.01,1,1,1,Hibernating']
    parse_failures = read_exported_lines(
        output_dir / "unreadable_values.csv", has_header=True
    )
    assert [line for line in parse_failures[1:] if not line.endswith(",0")] == [
        "order_details,quantity,1",
        "orders,requiredDate,1",
    ]
    assert len(list(output_dir.iterdir())) == 10


def test_load_reports_missing_source_and_other_tables_are_queryable(tmp_path, capsys):
    manifest = write_manifest(tmp_path, ["products", "carriers"])
    tables_dir = tmp_path / "tables"
    assert run("load", "--manifest", manifest, "--tables", tables_dir) == 1
    assert "failed" in capsys.readouterr().out
    assert run("sql", "--input", tables_dir, "SELECT productName FROM products") == 0
    assert "Bolt" in capsys.readouterr().out


def test_named_query_writes_export_and_saves_result(spark, example_dir, tmp_path):
    options = [
        "--input",
        example_dir,
        "--output",
        tmp_path,
        "--save",
        tmp_path / "result",
    ]
    assert run("query", "shipping_delays_report", *options) == 0
    assert (tmp_path / "shipping_delays_by_country.csv").is_file()
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4


def test_report_fails_without_input(tmp_path):
    with pytest.raises(SystemExit):
        run("report", "--output", tmp_path)
    with pytest.raises(FileNotFoundError):
        run("report", "--input", tmp_path / "nowhere", "--output", tmp_path)
