"""Tests for shared helpers: prefix scans, span hashing, sampling and connected components."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from milepost.llm.blocks import CodePointBuffer, SpanHasher
from milepost.llm.columns import exclusive_scan
from milepost.llm.components import connected_components
from milepost.llm.sampling import (
    sample_distinct_per_group,
    sample_labelled_examples,
    sample_lowest_hashes,
)
from milepost.sources.tables import create_small_table
from tests.llm.corpora import reference_connected_components
from tests.support import collect_rows


def test_exclusive_scan_accumulates_across_chunks(spark):
    arrays = [list(range(1, size + 1)) for size in (0, 1, 255, 256, 257, 1000)]
    df = create_small_table(spark, list(zip(arrays)), "values array<int>")
    actual = collect_rows(
        df.select(exclusive_scan(col("values"), lambda acc, x: acc + x))
    )
    assert actual == [(list(accumulate(values, initial=0))[:-1],) for values in arrays]


def test_word_hash_is_independent_of_position_and_block():
    def hash_words(*texts):
        buffer = CodePointBuffer(texts)
        return SpanHasher(buffer.codes)(*buffer.words()).tolist()

    first, second, third, repeated = hash_words("ab ba", "ab\0 ab")
    assert [first] == [repeated] == hash_words("ab")
    assert len({first, second, third}) == 3


@pytest.mark.parametrize(("rows", "size"), [(50_000, 300), (5, 9), (0, 0)])
def test_sample_lowest_hashes_matches_sort_and_limit(spark, rows, size):
    df, hash_col = spark.range(rows), xxhash64("id")
    assert collect_rows(sample_lowest_hashes(df, hash_col, size)) == collect_rows(
        df.orderBy(hash_col).limit(size)
    )


def test_distinct_sample_is_unaffected_by_duplicates_and_partitioning(spark):
    df = spark.range(9_000).selectExpr(
        "id % 2 AS half", "if(id < 8000, 0, id) AS value"
    )
    first, second = (
        sorted(
            collect_rows(
                sample_distinct_per_group(input_df, 30, per="half"), "half", "value"
            )
        )
        for input_df in (df, df.repartition(5))
    )
    assert first == second and len(set(first)) == 60


def test_labelled_sample_has_one_row_per_id_up_to_size_limit(spark):
    examples = [(1, "b"), (1, "a"), (2, "c"), (3, "d"), (None, "e")]
    examples = create_small_table(spark, examples, "doc_id long, example string")
    labels = create_small_table(
        spark, [(1, 0), (1, 1), (2, 0), (3, None)], "doc_id long, label int"
    )
    assert sorted(collect_rows(sample_labelled_examples(examples, labels, 9))) == [
        (1, 1, "a"),
        (2, 0, "c"),
    ]
    assert sample_labelled_examples(examples, labels, 1).count() == 1


@pytest.mark.parametrize("links_per_task", [1_000_000, 150])
def test_connected_components_on_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(4)
    chain = rng.sample(range(-100, 0), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, leaf) for leaf in range(1_000, 1_200)),
        *((rng.randrange(150), rng.randrange(150)) for _ in range(100)),
        (np.iinfo(np.int64).min, np.iinfo(np.int64).max),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_table(spark, edges, "a long, b long"), links_per_task
    )
    assert sorted(collect_rows(actual)) == sorted(
        row for row in expected.items() if row[0] != row[1]
    )
