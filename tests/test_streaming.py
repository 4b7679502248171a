"""Every streaming job reaches the batch result over several batches, a crash and a restart."""

import pytest
from pyspark.errors import StreamingQueryException

from orderlens.model import (
    ORDER_DETAILS_SCHEMA,
    ORDER_HEADERS_SCHEMA,
    ORDER_UPDATES_SCHEMA,
)
from orderlens.plans.key_ranges import build_key_range_filter
from orderlens.queries import streams
from orderlens.queries.support import cast_decimals_to_double, load_sql
from orderlens.sources.tables import stream_table
from orderlens.streaming.account_metrics import AccountMetrics
from orderlens.streaming.file_ingest import FileIngest, watch_folders
from orderlens.streaming.monitors import ProductRevenue, WeeklyLateRates
from orderlens.streaming.order_feed import OrderUpserts, OverdueOrders
from tests import samples
from tests.comparison import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.messy_tables import generate_messy_tables
from tests.samples import header, append_table_file, removal, update


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.mark.parametrize(
    ("query", "job", "streamed"),
    [
        (streams.stream_order_upserts, OrderUpserts, ["order_updates"]),
        (streams.stream_overdue_orders, OverdueOrders, ["order_updates"]),
        (streams.stream_product_revenue, ProductRevenue, ["order_details"]),
        (streams.stream_weekly_late_rates, WeeklyLateRates, ["order_headers"]),
        (
            streams.stream_account_metrics,
            AccountMetrics,
            ["order_headers", "order_details"],
        ),
        (streams.stream_file_ingest, FileIngest, ["source_lines"]),
    ],
)
def test_a_replayed_batch_is_neither_lost_nor_doubled(
    spark, tmp_path, monkeypatch, query, job, streamed
):
    tables = generate_messy_tables(seed=2)
    data = tmp_path / "data"
    state = str(tmp_path / "state")
    tables["source_lines"].sort(key=lambda line: line[1])
    for name in tables.keys() - streamed:
        append_table_file(data, name, tables[name])

    def run_after_landing(third):
        for name in streamed:
            size = len(tables[name])
            append_table_file(
                data, name, tables[name][size * third // 3 : size * (third + 1) // 3]
            )
        return query(spark, str(data), state)

    run_after_landing(0)
    store = job.store
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patch.setattr(job, "store", lambda *arguments: samples.stop(store(*arguments)))
        run_after_landing(1)
    assert_matches_sql(run_after_landing(2), load_sql(query.__name__), data)


def test_the_clock_alone_lists_an_order_and_a_shipment_withdraws_it(spark, tmp_path):
    job = OverdueOrders(spark, str(tmp_path / "state"))

    def overdue_after(*updates):
        append_table_file(tmp_path, "order_updates", updates)
        feed = stream_table(spark, str(tmp_path), "order_updates", ORDER_UPDATES_SCHEMA)
        return dict(job.catch_up(feed).select("order_id", "days_overdue").collect())

    assert overdue_after(update(1, "2024-01-10", header(1, due="2024-01-10"))) == {}
    assert overdue_after(removal(2, "2024-01-12", 99)) == {1: 2}
    shipped = header(1, due="2024-01-10", shipped="2024-01-11")
    assert overdue_after(update(3, "2024-01-11", shipped)) == {}
    assert job.open_orders.read().isEmpty()


def test_lines_and_headers_wait_for_each_other(spark, tmp_path):
    job = AccountMetrics(
        spark, str(tmp_path / "state"), samples.make_df(spark, "customers", [(1, "A")])
    )

    def metrics_after(order, line):
        append_table_file(tmp_path, "order_headers", [order])
        append_table_file(tmp_path, "order_details", [line])
        headers = stream_table(
            spark, str(tmp_path), "order_headers", ORDER_HEADERS_SCHEMA
        )
        details = stream_table(
            spark, str(tmp_path), "order_details", ORDER_DETAILS_SCHEMA
        )
        return cast_decimals_to_double(job.catch_up(headers, details))

    assert_same_rows(
        metrics_after(header(1, 1, "2024-01-01"), (2, 1, "0.003", 1, 0)), []
    )
    both = metrics_after(header(2, 1, "2020-01-01"), (1, 1, "0.003", 1, 0))
    assert_same_rows(both, [("A", 0, 2, 0.01)])


def test_a_batch_with_a_late_line_reads_a_bounded_part_of_the_history(spark, tmp_path):
    job = AccountMetrics(
        spark, str(tmp_path), samples.make_df(spark, "customers", [(1, "A")])
    )
    job.held.max_deltas = 2
    files = []
    for batch in range(6):
        orders = range(1000 * batch, 1000 * batch + 50)
        headers = [header(order, 1, f"2024-01-0{6 - batch}") for order in orders]
        lines = [(order, 1, 1, 1, 0) for order in [*orders, 7]]
        rows = job.plan(
            samples.make_df(spark, "order_headers", headers),
            samples.make_df(spark, "order_details", lines),
        )
        if batch:
            nearby = job.held.read().filter(build_key_range_filter(rows, "order_id"))
            assert "PushedFilters: [Or(" in get_physical_plan(nearby)
            assert {row.order_id for row in nearby.collect()} == {7}
            files.append(len(nearby.inputFiles()))
        job.store(rows, batch)
    assert files[-1] <= 4 and len(job.held.live_commits()) == 3
    assert_same_rows(cast_decimals_to_double(job.result()), [("A", 0, 300, 306.0)])


def test_files_are_loaded_once_as_they_land(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def ingest(file_name, text):
        (inbox / file_name).write_text(text)
        job = FileIngest(spark, str(tmp_path / "state"), {str(inbox): ["id", "name"]})
        job.catch_up(watch_folders(spark, [str(inbox)]))
        return job

    ingest("monday.csv", "id,name\n1,Alder\n2\n")
    job = ingest("tuesday.csv", "id,name\n\n3,Birch, Ltd\n1,Alder\n")
    assert_same_rows(
        job.table(str(inbox)).read(),
        [
            ("monday.csv", "1", "Alder"),
            ("monday.csv", "2", None),
            ("tuesday.csv", "1", "Alder"),
        ],
    )
    assert_same_rows(
        job.quarantine.read().select("file_name", "line_no"), [("tuesday.csv", 3)]
    )


def test_state_is_in_rocksdb_and_split_by_core_by_default(spark, example_dir, tmp_path):
    spark.conf.unset("spark.sql.shuffle.partitions")
    streams.stream_weekly_late_rates(spark, example_dir, str(tmp_path))
    partitions = list(tmp_path.glob("progress/state/0/[0-9]*"))
    assert len(partitions) == spark.sparkContext.defaultParallelism
    assert all((partition / "1.changelog").exists() for partition in partitions)
    assert spark.conf.get("spark.sql.shuffle.partitions", None) is None
