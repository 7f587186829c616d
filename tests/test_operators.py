"""Tests for the operators, using plain Python reference implementations or small examples."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id

from milepost.operators import joins
from milepost.operators.counts import (
    AggregatedCounts,
    count_by,
    rank_all_groups,
    top_k_groups,
)
from milepost.operators.joins import TILE, Lookup, fits_broadcast, split_into_tiles
from milepost.operators.modes import compute_group_modes, tied_modes
from milepost.operators.sql_chain import run_sql_chain
from tests.support import assert_same_rows, get_physical_plan, collect_rows, settings

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.shuffle.partitions": 16,
}


@pytest.fixture
def cities(spark):
    return spark.createDataFrame(
        [
            ("A", "x"),
            ("A", "x"),
            ("A", "y"),
            ("B", "q"),
            ("B", "p"),
            ("C", None),
            (None, "z"),
        ],
        "state string, city string",
    )


def test_preaggregated_counts_match_raw_record_counts(cities):
    aggregated_counts = AggregatedCounts(count_by(cities, ["state", "city"]))
    assert_same_rows(
        collect_rows(count_by(aggregated_counts, ["state"])),
        collect_rows(count_by(cities, ["state"])),
    )


def test_top_k_groups_breaks_ties_by_key_with_nulls_last(cities):
    top_df = top_k_groups(count_by(cities, ["state"]), ["state"], 3)
    assert collect_rows(top_df) == [(1, "A", 3), (2, "B", 2), (3, "C", 1)]


def test_mode_breaks_ties_by_lowest_value(cities):
    assert_same_rows(
        collect_rows(compute_group_modes(cities, ["city"], ["state"])),
        [("A", "x"), ("B", "p"), (None, "z")],
    )


def test_tied_modes_lists_every_tie(cities):
    modes_df = tied_modes(cities, ["city"], ["state"])
    assert_same_rows(
        collect_rows(modes_df, "state", "city", "accident_count"),
        [("A", "x", 2), ("B", "p", 1), ("B", "q", 1)],
    )


def test_ranks_and_running_counts_continue_across_range_partitions(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ppq"), f"k{i}", rng.randint(1, 5)) for i in range(900)]
    counts_df = spark.createDataFrame(
        rows, "part string, key string, accident_count long"
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        actual = collect_rows(rank_all_groups(counts_df, ["key"], by=["part"]))

    expected = []
    for group_key in "pq":
        group_rows = [row for row in rows if row[0] == group_key]
        sorted_rows = sorted(group_rows, key=lambda row: (-row[2], row[1]))
        running_counts = accumulate(count for _, _, count in sorted_rows)
        expected += [
            (*row, rank, next(running_counts))
            for rank, row in enumerate(sorted_rows, 1)
        ]
    assert_same_rows(actual, expected)


def test_fits_broadcast_measures_bytes_not_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10_000)
    assert fits_broadcast(spark.range(100).withColumn("text", lit("short")))
    assert not fits_broadcast(
        spark.range(1).withColumn("text", repeat(lit("long"), 5_000))
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_large_lookup_join_avoids_skew_from_hot_and_null_keys(spark):
    def get_state(record_id):
        return [0, None, record_id][record_id % 3]

    records_df = spark.createDataFrame(
        [(n, get_state(n)) for n in range(30_000)], "id int, state int"
    )
    lookup_df = spark.range(15_000).select(
        col("id").alias("state"), (-col("id")).alias("value")
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        joined_df = Lookup.measure(lookup_df, ["state"]).attach(records_df)
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        rows = joined_df.withColumn("task", spark_partition_id()).collect()

    value_by_state = dict(collect_rows(lookup_df))
    expected = [(n, value_by_state.get(get_state(n))) for n in range(30_000)]
    assert sorted((row.id, row.value) for row in rows) == expected
    assert max(Counter(row.task for row in rows).values()) < 1.2 * 30_000 / 16


def test_tiled_join_matches_hot_key_pairs_once_with_bounded_tile_size(spark):
    left_df = spark.range(300).selectExpr("id", "if(id < 200, 0, id) AS key")
    right_df = spark.range(150, 400).selectExpr("id", "if(id < 250, 0, id) AS key")
    left_tiles_df, right_tiles_df = split_into_tiles(
        left_df, right_df, ["key"], "id", block_rows=20
    )
    joined_rows = left_tiles_df.join(
        right_tiles_df.withColumnRenamed("id", "other"), ["key", *TILE]
    ).collect()
    assert (
        len(joined_rows)
        == len({(row.id, row.other) for row in joined_rows})
        == 200 * 100 + 50
    )
    assert max(Counter(row[:3] for row in joined_rows).values()) < 3 * 20 * 20


def test_sql_chain_reads_input_tables_and_earlier_results(spark, cities):
    results = run_sql_chain(
        spark,
        {"raw cities": cities},
        {
            "known": "SELECT * FROM `raw cities` WHERE city RLIKE '^[a-y]{1}$';",
            "counts": """
                WITH sized AS (SELECT state, count(*) AS n FROM known GROUP BY state)
                SELECT * FROM sized ORDER BY n -- smallest first""",
        },
    )
    assert results["known"].count() == 5
    assert collect_rows(results["counts"]) == [("B", 2), ("A", 3)]


def test_sql_chain_does_not_modify_session_temp_views(spark, cities):
    spark.range(1).createTempView("places")
    try:
        tables_before = spark.catalog.listTables()
        result_df = run_sql_chain(
            spark, {"places": cities}, {"all": "SELECT * FROM places"}
        )["all"]
        assert (result_df.count(), spark.table("places").count()) == (7, 1)
        assert spark.catalog.listTables() == tables_before
    finally:
        spark.catalog.dropTempView("places")
