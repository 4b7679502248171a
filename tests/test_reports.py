"""Tests for the output files written by the report jobs."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from orderlens import read_order_book
from orderlens.jobs.report_run import run_reports
from orderlens.queries import exploration, risk, segmentation
from orderlens.reports.rosters import render_markdown_roster
from orderlens.sources.exports import ExportFolder
from tests import samples
from tests.samples import read_exported_lines


@pytest.fixture(scope="module")
def reports(spark, example, messy_dir, tmp_path_factory):
    """Write the example reports, overwriting those of another dataset, and return the directory."""
    out_dir = tmp_path_factory.mktemp("reports") / "not yet there"
    for book in (read_order_book(spark, messy_dir), example):
        run_reports(book, ExportFolder(str(out_dir)))
    return out_dir


def test_small_reports_are_written_as_single_files(reports):
    assert {path.name for path in reports.iterdir() if path.is_file()} == {
        "executive_risk_summary.md",
        "shipping_delays_by_country.csv",
        "top_products_revenue.csv",
    }


def test_single_file_export_raises_and_preserves_existing_directory(spark, tmp_path):
    (tmp_path / "ids.csv").mkdir()
    (tmp_path / "ids.csv" / "mine.txt").write_text("kept")
    with pytest.raises(Py4JJavaError, match="ids.csv"):
        ExportFolder(str(tmp_path), single_file=True).write_csv("ids", spark.range(1))
    assert (tmp_path / "ids.csv" / "mine.txt").read_text() == "kept"


def test_name_with_newlines_and_pipes_round_trips(spark, tmp_path):
    name = 'Al "der" |\r\n| 5% |\n# Ltd'
    tables = samples.WORKED_EXAMPLE | {
        "customers": [(1, name)],
        "products": [(3, name)],
    }
    data_dir = samples.write_tables(tmp_path / "book", tables)
    entries = [
        row.entry for row in risk.report_files_publish(spark, data_dir).collect()
    ]
    assert [entry for entry in entries if entry and "Ltd" in entry] == [
        name,
        f"| {name} | $700.00 | 100.00% |",
        f"| {name} | $71.01 | 100.00% |",
    ]


def test_segment_dataset(reports):
    assert read_exported_lines(
        reports / "rfm_customer_segments.csv", has_header=True
    ) == [
        "companyName,recency,frequency,monetary,r_score,f_score,m_score,segment",
        "Birch,71,2,300.00,1,3,4,At Risk / Can't Lose",
        "Douglas,50,1,0.00,1,1,1,Hibernating",
        "Érable,50,1,30.00,2,2,2,Hibernating",
        "Fir,16,2,150.00,3,4,3,Loyal Customers",
        "Alder,3,3,800.00,4,5,5,Champions",
        "Cedar,1,1,1.01,5,1,1,New Customers",
    ]


def test_product_dataset(reports):
    assert read_exported_lines(
        reports / "top_products_revenue.csv", has_header=True
    ) == [
        "Product Name,Total Revenue",
        "Bolt,1100",
        "Gear,480",
        "Nut,71.005",
    ]


def test_shipping_dataset(reports):
    assert read_exported_lines(
        reports / "shipping_delays_by_country.csv", has_header=True
    ) == [
        "Ship Country,Total Orders,Avg Days to Ship,Late Shipments",
        "BB,3,5.33,0",
        "AA,2,5.00,1",
        "CC,3,2.67,0",
        ",1,-1.00,0",
    ]


def test_markdown_roster(reports):
    lines = read_exported_lines(reports / "customer_roster_report.md")
    assert lines[:2] == ["# Active Customer Roster Report", ""]
    assert lines[12:18] == [
        "## Segment: HIBERNATING (2 Companies)",
        "| Company Name | Lifetime Spend | RFM Score |",
        "| :--- | :--- | :--- |",
        "| Érable | $30.00 | R:2 F:2 M:2 |",
        "| Douglas | $0.00 | R:1 F:1 M:1 |",
        "",
    ]


def test_risk_briefing(reports):
    lines = read_exported_lines(reports / "executive_risk_summary.md")
    assert [line for line in lines if line.startswith(("#", "-", "|"))] == [
        "# Revenue and Fulfilment Risk Briefing",
        "## 1. Concentration",
        "- **Customer Account HHI:** 4591.15 — HIGH CONCENTRATION",
        "- **Product Inventory HHI:** 5302.78 — HIGH CONCENTRATION",
        "## 2. Exposure",
        "### Accounts",
        "| Account | Spend | Share |",
        "| :--- | :--- | :--- |",
        "| Alder | $800.00 | 62.45% |",
        "| Birch | $300.00 | 23.42% |",
        "| Fir | $150.00 | 11.71% |",
        "### Products",
        "| Product | Net Revenue | Share |",
        "| :--- | :--- | :--- |",
        "| Bolt | $1,100.00 | 66.63% |",
        "| Gear | $480.00 | 29.07% |",
        "## 3. Fulfilment",
        "| Country | Shipped Orders | Late Orders | Late Rate |",
        "| :--- | :--- | :--- | :--- |",
        "| AA | 2 | 1 | 50.00% |",
    ]
    assert not any(line.startswith("All clear") for line in lines)


def test_chart_datasets(spark, reports):
    counts = {
        path.stem: spark.read.parquet(str(path)).count()
        for path in reports.glob("*.parquet")
    }
    assert counts == {
        "customer_segmentation_map": 6,
        "segment_behavior_profiles": 15,
        "top_products_chart": 3,
        "shipping_latency_delays": 4,
    }


@pytest.mark.parametrize("single_file", [False, True])
def test_large_roster_preserves_sort_order(spark, settings, tmp_path, single_file):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    segments = spark.range(2000).selectExpr(
        "string(id) AS company_name",
        "decimal(id) AS monetary",
        "1 AS r_score",
        "1 AS f_score",
        "1 AS m_score",
        "'Hibernating' AS segment",
    )
    folder = ExportFolder(str(tmp_path), single_file)
    assert folder.write_document("roster.md", render_markdown_roster(segments)) == 2000
    account_lines = read_exported_lines(tmp_path / "roster.md")[5:-1]
    assert [int(line.split("|")[1]) for line in account_lines] == list(
        range(1999, -1, -1)
    )
    assert (tmp_path / "roster.md").is_file() == single_file
    assert single_file or len(list(tmp_path.glob("roster.md/part-*"))) > 1


def test_text_roster(spark, example_dir, tmp_path):
    segmentation.segment_roster_text(spark, example_dir, str(tmp_path))
    assert read_exported_lines(tmp_path / "segment_roster.txt")[:7] == [
        "-" * 60,
        "📦 SEGMENT: AT RISK / CAN'T LOSE (1 Companies)",
        "-" * 60,
        f"• {'Birch':<40} | Spend: $300.00 | (R:1 F:3 M:4)",
        "",
        "-" * 60,
        "📦 SEGMENT: CHAMPIONS (1 Companies)",
    ]


def test_exploration_report_lists_tables_and_findings(spark, example_dir, tmp_path):
    exploration.exploration_findings(spark, example_dir, str(tmp_path))
    lines = read_exported_lines(tmp_path / "exploration_report.md")
    assert (
        "| order_details | 12 | order_id, product_id, unit_price, quantity, discount |"
        in lines
    )
    assert "| Its lead over the runner-up | Bolt | 620.00 |" in lines
    assert "| Its main product (% of its spend) | Bolt | 75.00 |" in lines
