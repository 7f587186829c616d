"""Test threshold-scaled (FracMinHash) sketches against exact shingle sets."""

import pytest
from pyspark.sql.functions import col

from milepost.llm.fingerprints import (
    serialize_sketch,
    containment,
    estimate_containment,
    merge_sketches,
    estimate_jaccard,
    sketch,
    with_sketches,
)
from milepost.sources.tables import create_small_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, words_of
from tests.support import collect_rows


def shingles(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def compare(spark, pairs, **sketch_kwargs):
    df = create_small_table(spark, pairs, "one string, other string")
    sketches_df = df.select(
        *(sketch(name, **sketch_kwargs).alias(name) for name in df.columns)
    )
    left, right = map(col, df.columns)
    return collect_rows(
        sketches_df.select(estimate_jaccard(left, right), containment(left, right))
    )


def test_sketch_contains_all_hashes_below_threshold(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 3_000), "again and " * 50]
    sketches_df = documents(spark, texts).select(
        sketch("text", scale=1), sketch("text", scale=8)
    )
    for text, (unscaled, scaled) in zip(texts, sketches_df.collect()):
        assert len(unscaled.hashes) == len(shingles(text))
        assert scaled.hashes == sorted(h for h in unscaled.hashes if h < 2**60)


@pytest.mark.parametrize(("scale", "error"), [(1, 1e-12), (8, 0.05)])
def test_estimates_match_exact_values_within_tolerance(spark, scale, error):
    words = prose(1, 12_000).split()
    pairs = [
        (" ".join(words[:6_000]), " ".join(words[offset : offset + 6_000]))
        for offset in (0, 900, 6_000)
    ]
    for pair, actual in zip(pairs, compare(spark, pairs, scale=scale)):
        left, right = map(shingles, pair)
        expected = len(left & right) / len(left | right), len(left & right) / len(left)
        assert actual == pytest.approx(expected, abs=error)


def test_containment_detects_short_text_in_much_longer_text(spark):
    short_text = prose(1, 200)
    ((jaccard_score, containment_score),) = compare(
        spark, [(short_text, f"{prose(2, 200_000)} {short_text}")]
    )
    assert containment_score == 1 and jaccard_score < 0.01


def test_empty_sketches_match_only_when_words_are_identical(spark):
    pairs = [(None, " "), ("one", "one\n"), ("one", "two"), ("", "one")]
    assert compare(spark, pairs, scale=2**40) == [(1, 1), (1, 1), (0, 0), (0, 0)]
    texts = [None, "", "one", "two", prose(1), prose(1)]
    serialized = collect_rows(
        documents(spark, texts).select(serialize_sketch(sketch("text")))
    )
    assert list(map(serialized.index, serialized)) == [0, 0, 2, 3, 4, 4]


def test_merges_document_sketches_into_corpus_sketch(spark):
    texts = [prose(seed, 1_000) for seed in range(3)]
    corpus_df = with_sketches(documents(spark, [*texts[:2], texts[0], None]))
    merged_df = merge_sketches(corpus_df)
    expected_hashes = {
        h for (hashes,) in collect_rows(corpus_df, "sketch.hashes") for h in hashes
    }
    assert sorted(collect_rows(merged_df)) == sorted(zip(expected_hashes))

    queries_df = with_sketches(
        documents(spark, [texts[1], f"{texts[0]} {texts[2]}", texts[2], None])
    )
    actual = dict(collect_rows(estimate_containment(queries_df, merged_df)))
    assert actual == {0: 1, 1: pytest.approx(0.5, abs=0.1), 2: 0, 3: None}
