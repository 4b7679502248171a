"""Tests that every exact (non-approximate) query matches its reference SQL."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from orderlens.jobs.load import LoadError
from orderlens.plans.lineage import new_scratch_path
from orderlens.queries import estimates, predictions
from orderlens.queries.catalog import discover_queries
from orderlens.queries.support import load_sql
from tests.comparison import assert_matches_sql, get_physical_plan

QUERIES = discover_queries()
APPROXIMATE_MODULES = (estimates.__name__, predictions.__name__)
EXACT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ not in APPROXIMATE_MODULES
]
# Together, these queries read every generated table.
END_TO_END_QUERIES = ["files_to_reports", "rfm_segments", "order_updates_merge"]
CASES = [
    *(("messy_dir", name) for name in EXACT_QUERIES),
    *(("small_dir", name) for name in END_TO_END_QUERIES),
    *(("empty_dir", name) for name in QUERIES if name != "files_to_reports"),
]


def assert_plan_scales(df):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
    )


def check(spark, name, data_dir, is_repeated):
    """Validate a query's result and physical plan.

    If `is_repeated`, a query that writes output runs twice into the same directory to check
    idempotency.
    """
    query = QUERIES[name]
    has_out_dir = "out_dir" in inspect.signature(query).parameters
    options = (
        {"out_dir": new_scratch_path(spark, name)}
        if has_out_dir and is_repeated
        else {}
    )
    for _ in range(2 if options else 1):
        result = query(spark, data_dir, **options)
        if name in EXACT_QUERIES:
            sql = load_sql("category_revenue" if name == "stored_table_sql" else name)
            assert_matches_sql(result, sql, data_dir)
        else:
            assert result.collect() == []
    assert_plan_scales(result)


@pytest.fixture(scope="module")
def intermediate_plans_are_checked(spark):
    """Check the plan at every checkpoint and write, since these truncate the result's lineage."""
    dataframe_class = type(spark.range(0))
    checkpoint = dataframe_class.checkpoint

    def with_plan_check(action):
        return lambda df: assert_plan_scales(df) or action(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_class, "checkpoint", with_plan_check(checkpoint))
        patch.setattr(
            dataframe_class, "write", property(with_plan_check(DataFrameWriter))
        )
        yield


@pytest.fixture(scope="module")
def checks(request, spark, intermediate_plans_are_checked):
    """Run the selected cases concurrently, since each one mostly waits for query planning."""
    tests = [
        item
        for item in request.session.items
        if item.originalname == "test_query_result"
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (dataset, name): pool.submit(
            check,
            spark.newSession(),
            name,
            request.getfixturevalue(dataset),
            dataset == "messy_dir",
        )
        for dataset, name in (item.callspec.params.values() for item in tests)
    }
    pool.shutdown(cancel_futures=True)


def test_files_to_reports_raises_on_missing_sources(spark, empty_dir):
    with pytest.raises(LoadError, match="orders: not in the manifest"):
        QUERIES["files_to_reports"](spark, empty_dir)
