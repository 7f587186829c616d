"""Tests that query results do not depend on executor-local state."""

import time

import pytest
from milepost.queries.catalog import all_queries, sql_of
from tests.support import assert_matches_sql, simulate_executor_loss


@pytest.mark.parametrize(
    "name", ["attach_state_lookup", "state_concentration", "top_cities"]
)
def test_intermediate_results_survive_executor_loss(spark, awkward_dir, name):
    query = all_queries()[name]
    result_df = query(spark, awkward_dir)
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, sql_of(query), awkward_dir)
