"""Check that each built-in query with reference SQL returns the same rows and types as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallywatch.queries.catalog import discover_queries
from tests.support import assert_matches_sql, get_executed_plan

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
# Queries whose result on empty tables differs from that of a plain aggregation.
EMPTY_SENSITIVE = [
    "app_summary_text",
    "daily_app_report",
    "daily_slice_report",
    "detector_parameter_sweep",
    "detector_tuning",
    "feed_alerts",
    "messenger_adoption",
    "new_users_text",
    "slice_report_audit",
    "slice_report_catch_up",
    "user_feed_activity_merge",
    "weekly_feed_report",
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)
CASES = [
    *((name, "sample_dir") for name in STATEMENTS),
    *((name, "awkward_dir") for name in STATEMENTS),
    *((name, "empty_dir") for name in EMPTY_SENSITIVE),
]


def compare(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, STATEMENTS[name], data_dir)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_executed_plan(result)
    ]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases in a thread pool, because one small query leaves most cores idle."""
    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    executor = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): executor.submit(
            compare, spark, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, tables", CASES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
