"""Check that each query with reference SQL matches the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from milepost.queries.catalog import all_queries, sql_of
from tests.support import ORDERED_QUERIES, assert_matches_sql, settings

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if sql_of(query)
}


def check(spark, name, data_dir):
    query = QUERIES_WITH_SQL[name]
    assert_matches_sql(
        query(spark, data_dir), sql_of(query), data_dir, ordered=name in ORDERED_QUERIES
    )


@pytest.fixture(
    scope="module", params=["medium_dir", "odd_dir", "awkward_dir", "empty_dir"]
)
def finished_checks(spark, request):
    """Check the selected queries on one dataset concurrently, since no single query uses all cores."""
    data_dir = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(check, spark, name, data_dir)
            for name in sorted(selected_names)
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(finished_checks, name):
    finished_checks[name].result()


@pytest.mark.parametrize(
    "name", [*ORDERED_QUERIES, "state_concentration", "category_indexes"]
)
def test_order_and_ranks_are_correct_with_many_shuffle_partitions(
    spark, awkward_dir, name
):
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 13}
    ):
        check(spark, name, awkward_dir)
