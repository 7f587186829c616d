"""Test source mixing against a reference budget allocation and per-source hash ordering."""

import random
from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import expr

from milepost.llm import queries
from milepost.llm.mixing import SourceMix, weight_round_robin, weight_by_name
from milepost.sources.tables import create_small_table
from tests.llm.corpora import words_of
from tests.support import collect_rows

SOURCE_SIZES = {
    "hot": 6_000,
    "a": 300,
    "B": 40,
    "": 900,
    "\U0001f697": 700,
    "～": 5,
    None: 500,
}


def reference_targets(sizes, share):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets, budget = (
        dict(zip(sources, cycle([5, 2, 1]))),
        {},
        share * sum(sizes.values()),
    )
    while True:
        allocations = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name in allocations if allocations[name] > 2 * sizes[name]]
        if not over_cap:
            return targets | allocations
        for name in over_cap:
            targets[name], budget = 2 * sizes[name], budget - 2 * sizes[name]
            del weights[name]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [
        ("w\t" * rng.randrange(9), name)
        for name, n in SOURCE_SIZES.items()
        for _ in range(n)
    ]
    rows_with_ids = [
        (doc_id, *row) for doc_id, row in enumerate([*rows, (None, "mute")])
    ]
    return create_small_table(
        spark, rows_with_ids, "doc_id long, text string, source string"
    )


@pytest.fixture(scope="module")
def mixes(docs):
    shares = [0.2, 1.5, 3.0]
    hashed_df = docs.withColumn(
        "hash", expr("shiftrightunsigned(xxhash64(0, doc_id, text), 4)")
    )
    plans = SourceMix.plan_nested(docs, weight_round_robin([5, 2, 1]), shares)
    return {
        share: sorted(plan.assign(hashed_df).collect())
        for share, plan in zip(shares, plans)
    }


def test_each_source_samples_hash_ordered_prefix_closest_to_target(mixes):
    for share, rows in mixes.items():
        sizes = Counter()
        for row in rows:
            sizes[row.source] += len(words_of(row.text))
        for source, target in reference_targets(sizes, share).items():
            source_rows = sorted(
                (row for row in rows if row.source == source), key=lambda row: row.hash
            )
            assert {row.source_size for row in source_rows} == {sizes[source]}
            assert source_rows[0].target == pytest.approx(target)
            copies = [row.copies for row in source_rows]
            assert (
                copies == sorted(copies, reverse=True) and copies[0] - copies[-1] <= 1
            )
            prefix_sums = accumulate((row.size for row in source_rows * 2), initial=0)
            error = abs(sum(row.size * row.copies for row in source_rows) - target)
            assert error == pytest.approx(
                min(abs(word_count - target) for word_count in prefix_sums)
            )


def test_smaller_mix_is_subset_of_larger_mix(mixes):
    for small, medium, large in zip(*mixes.values()):
        assert small.copies <= medium.copies <= large.copies <= 2


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_take_replicates_rows_as_planned_without_broadcast(docs):
    mix = SourceMix.plan(
        docs, weight_by_name({"B": 10, None: 1}), share=0.04, max_epochs=3
    )
    planned_rows = mix.assign(docs).where("copies > 0").collect()
    assert {(row.source, row.copies) for row in planned_rows} == {("B", 3), (None, 1)}
    assert Counter(collect_rows(mix.take(docs))) == {
        row[:3]: row.copies for row in planned_rows
    }


def test_source_mix_query_meets_all_targets(spark, medium_dir):
    docs = queries.read_documents(spark, medium_dir)
    rows = queries.source_mix(spark, medium_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and all(
        row.size == len(words_of(row.text)) for row in rows
    )
    for source, target in reference_targets(
        {r.source: r.source_size for r in rows}, 1.5
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
