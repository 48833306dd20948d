from unittest import mock

import pytest

from tallywatch.operators.audience import top_daily_users
from tallywatch.session import overridden
from tallywatch.sources.tables import InputTables
from tallywatch.storage import materialize
from tests.support import (
    assert_rows_equal,
    day,
    make_event,
    make_feed_df,
    make_messages_df,
    get_executed_plan,
)


def get_sort_row_counts(node, under_sort=False):
    """Yield the input row count of each Sort node in an executed plan."""
    if under_sort and node.metrics().contains("numOutputRows"):
        yield node.metrics().apply("numOutputRows").value()
        under_sort = False
    for i in range(node.children().size()):
        yield from get_sort_row_counts(
            node.children().apply(i), under_sort or node.nodeName() == "Sort"
        )


@pytest.mark.parametrize("k", [1, 10])
def test_sort_input_stays_small_when_most_users_tie(spark, k):
    feed_df = make_feed_df(
        spark, [make_event(user_id, "01-30") for user_id in [*range(4999), 777]]
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": False}):
        top_df = top_daily_users(feed_df, make_messages_df(spark), k)
        expected = enumerate([(777, 2), *((user_id, 1) for user_id in range(k - 1))], 1)
        assert_rows_equal(
            top_df,
            [
                (day("01-30"), "views", rank, user_id, views, views / 5000)
                for rank, (user_id, views) in expected
            ],
        )
    assert max(get_sort_row_counts(top_df._jdf.queryExecution().executedPlan())) < 100


def test_each_event_table_is_scanned_once_across_all_steps(spark, awkward_dir):
    with mock.patch(
        "tallywatch.operators.audience.materialize", wraps=materialize
    ) as materialize_spy:
        top_df = top_daily_users(*InputTables(spark, awkward_dir).events)
    counts_df, *downstream_dfs = [
        *(call.args[0] for call in materialize_spy.call_args_list),
        top_df,
    ]
    assert (
        get_executed_plan(counts_df).count("FileScan") == 2
        and get_executed_plan(counts_df).count("Exchange") == 1
    )
    assert not [
        file for df in downstream_dfs for file in df.inputFiles() if awkward_dir in file
    ]
