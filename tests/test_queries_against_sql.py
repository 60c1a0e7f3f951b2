"""Tests that each query with reference SQL matches DuckDB running that SQL over the same files."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tripdemand.plans import demand, streams
from tripdemand.plans.catalog import discover_queries, get_reference_sql

CASES = [
    pytest.param(tables, query, marks=marks)
    for tables, marks in (
        ("awkward_tables", ()),
        ("empty_tables", ()),
        ("standard_tables", pytest.mark.slow),
    )
    for query in discover_queries().values()
    if get_reference_sql(query)
    and (tables, query) != ("empty_tables", demand.publish_event_messages)
]


def compare(spark, query, folder):
    assert_matches_sql(query(spark, folder), get_reference_sql(query), folder)


@pytest.fixture(scope="class")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently because each leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (tables, query): pool.submit(
            compare, spark, query, request.getfixturevalue(tables)
        )
        for tables, query in (
            (case["tables"], case["query"]) for case in selected_cases
        )
    }
    pool.shutdown(cancel_futures=True)


class TestEveryQuery:
    @pytest.mark.parametrize(("tables", "query"), CASES)
    def test_matches_reference_sql(self, comparisons, tables, query):
        comparisons[tables, query].result()


def test_publish_raises_on_empty_table(spark, empty_tables):
    with pytest.raises(ValueError, match="no complete pickup event"):
        demand.publish_event_messages(spark, empty_tables)


@pytest.mark.parametrize(
    "query", [demand.build_demand_features, streams.stream_lag_features]
)
def test_results_are_independent_of_initial_session_time_zone(
    spark, awkward_tables, query
):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    compare(spark, query, awkward_tables)
