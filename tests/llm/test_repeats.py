"""Test the sparse suffix array against a brute-force word n-gram index."""

import random
from collections import defaultdict
from itertools import groupby

import pytest

from milepost.llm import queries
from milepost.llm.repeats import cut_repeated_passages, find_repeated_passages
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, words_of
from tests.support import assert_same_rows, collect_rows, settings


def reference_passages(texts_by_id, min_words):
    ngram_index = defaultdict(list)
    covered = defaultdict(set)
    for doc_id, words in zip(texts_by_id, map(words_of, texts_by_id.values())):
        for start in range(len(words) - min_words + 1):
            ngram_index[" ".join(words[start : start + min_words])].append(
                (doc_id, start)
            )
    for occurrences in ngram_index.values():
        min_doc_id = min(occurrences)[0]
        max_doc_id = max(occurrences)[0]
        for doc_id, start in occurrences if min_doc_id < max_doc_id else []:
            covered[doc_id, doc_id > min_doc_id].update(range(start, start + min_words))
    passages = []
    for (doc_id, is_copy), words in covered.items():
        for _, run in groupby(
            enumerate(sorted(words)), key=lambda pair: pair[1] - pair[0]
        ):
            offsets = [offset for _, offset in run]
            passages.append((doc_id, offsets[0], offsets[-1] + 1, is_copy))
    return passages


def make_overlapping_texts():
    """Build texts from overlapping slices of a few sources. About a third share one passage."""
    rng = random.Random(5)
    sources = [prose(1, 300).split(), rng.choices("ab", k=300), ["la", "di"] * 30]

    def sample_fragment():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return " ".join(source[start : start + rng.randint(1, 30)])

    texts = [" ".join(sample_fragment() for _ in range(4)) for _ in range(60)]
    skewed_texts = [
        f"{prose(seed, 9)} {prose(2, 20)}\n{prose(seed + 50, 9)}"
        for seed in range(10, 40)
    ]
    return [*texts, *skewed_texts, *texts[:3], *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    ("seed_words", "batch_rows"), [(5, 10_000), (5, 7), (1, 50), (12, 50)]
)
def test_passages_match_reference_for_any_seed_length_and_batch_size(
    spark, seed_words, batch_rows
):
    texts = make_overlapping_texts()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        actual = collect_rows(
            find_repeated_passages(documents(spark, texts), 12, seed_words)
        )
    assert_same_rows(actual, reference_passages(dict(enumerate(texts)), 12))


def test_first_occurrence_spanning_multiple_batches_is_reported_in_full(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = collect_rows(
            find_repeated_passages(documents(spark, ["om " * 80, "om " * 12]), 12, 5)
        )
    assert sorted(actual) == [(0, 0, 80, False), (1, 0, 12, True)]


def test_default_minimum_passage_length_is_fifty_words(spark):
    long, short = prose(1, 50), prose(2, 49)
    texts = [
        f"{prose(3, 100_000)} A {long} B {short}",
        f"C {short} D {long} E",
        f"{prose(4)} " * 3,
    ]
    passages_df = find_repeated_passages(documents(spark, texts))
    assert sorted(collect_rows(passages_df)) == [
        (0, 100_001, 100_051, False),
        (1, 51, 101, True),
    ]


def test_deduplication_keeps_first_occurrence_with_null_and_duplicate_ids(spark):
    shared_text = prose(1, 60, "east")
    same_id_text = prose(2, 60)
    rows = [
        (2, f"x\t{shared_text}\n y"),
        (1, f"{shared_text} z"),
        (None, shared_text),
        (3, same_id_text),
        (3, same_id_text),
    ]
    ids, texts = zip(*rows, (4, None))
    deduped_df = cut_repeated_passages(documents(spark, texts, ids))
    assert_same_rows(
        collect_rows(deduped_df),
        [(2, "x\ty"), rows[1], (None, ""), *rows[3:], (4, None)],
    )


def test_repeated_passages_query_matches_reference(spark, medium_dir):
    texts = dict(
        collect_rows(queries.read_documents(spark, medium_dir), "doc_id", "text")
    )
    actual = collect_rows(queries.repeated_passages(spark, medium_dir))
    assert_same_rows(actual, reference_passages(texts, 50))
