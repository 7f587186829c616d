"""Test the pipeline on a corpus with known data quality issues. The email address is synthetic."""

import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from milepost.llm import queries
from milepost.sources.tables import create_small_table, write_table
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_low_quality_text, prose, words_of
from tests.support import assert_same_rows, simulate_executor_loss, collect_rows

GOOD_DOCS = {doc_id: prose(doc_id) for doc_id in range(150)}
GOOD_DOCS |= {150: f"{prose(150)} write to ada@mail.test", 151: prose(151, 30_000)}
DUPLICATE_DOCS = {
    200: GOOD_DOCS[0],
    201: GOOD_DOCS[0].replace(" ", "  ", 1),
    202: f"{GOOD_DOCS[151]} end",
}
LOW_QUALITY_DOCS = {doc_id: make_low_quality_text(doc_id) for doc_id in range(300, 360)}


def write_corpus(spark, folder, rows):
    label_rows = [
        (row[0], int(row[0] not in LOW_QUALITY_DOCS), 0) for row in rows if row[1]
    ]
    docs = create_small_table(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS score", "'x' AS copies"
    )
    write_table(docs, f"{folder}/documents.parquet")
    labels_df = create_small_table(
        spark, label_rows, "doc_id long, quality int, toxic int"
    )
    write_table(labels_df, f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    texts = GOOD_DOCS | DUPLICATE_DOCS | LOW_QUALITY_DOCS
    rows = [
        (n, text, "north", ["a", "b", None][n % 3], len(text))
        for n, text in texts.items()
    ]
    edge_case_rows = [
        rows[5],
        (None,) * 5,
        (400, "", None, "a", 0),
        (None, GOOD_DOCS[1], None, None, None),
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows + edge_case_rows)


@pytest.fixture(scope="module")
def after(spark, data_dir):
    """Return each stage's output rows, keyed by stage name."""
    docs = queries.read_documents(spark, data_dir)
    results = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = write_table(stage(spark, docs, data_dir), f"{data_dir}/{name}")
        results[name] = docs.collect()
    return results


def test_removes_low_quality_docs_then_duplicates(after):
    assert {row.doc_id for row in after["quality"] if row.text} == {
        *GOOD_DOCS,
        *DUPLICATE_DOCS,
        None,
    }
    assert sorted(row.doc_id for row in after["near_duplicates"] if row.text) == list(
        GOOD_DOCS
    )


def test_only_personal_data_is_masked(after):
    masked = GOOD_DOCS | {150: GOOD_DOCS[150].replace("ada@mail.test", "[EMAIL]")}
    actual = {
        row.doc_id: (row.text, row.n_chars)
        for row in after["personal_data"]
        if row.text
    }
    assert actual == {doc_id: (text, len(text)) for doc_id, text in masked.items()}


def test_source_mix_upsamples_to_at_most_two_copies(after):
    input_counts = Counter(after["personal_data"])
    mixed_counts = Counter(after["source_mix"])
    assert set(mixed_counts) <= set(input_counts) and max(mixed_counts.values()) == 2
    word_totals = [
        sum(len(words_of(row.text)) for row in rows.elements())
        for rows in (input_counts, mixed_counts)
    ]
    assert abs(word_totals[1] - 1.5 * word_totals[0]) <= 30_000 / 2 + 100


def test_every_mixed_row_is_tokenized(after):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    expected = [
        (row.doc_id, tokenizer.encode(row.text or "").ids)
        for row in after["source_mix"]
    ]
    assert_same_rows([(row.doc_id, row.token_ids) for row in after["tokens"]], expected)


def test_output_is_unchanged_by_repeated_executor_loss(spark, data_dir, after):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(corpus_pipeline.run, spark, data_dir)
        while not future.done():
            time.sleep(2)
            simulate_executor_loss(spark)
    assert_same_rows(collect_rows(future.result()), map(tuple, after["tokens"]))


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, []), f"{tmp_path}/out"
    )
    assert result.count() == 0 and {"doc_id", "token_ids", "n_tokens"} <= set(
        result.columns
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, data_dir, small_dir, tmp_path, monkeypatch
):
    calls = []

    def make_filter_stage(condition):
        def stage(spark, docs, sf_dir):
            calls.append(condition)
            if len(calls) == 2:
                raise InterruptedError
            return docs.where(condition)

        return stage

    conditions = ["doc_id < 4", "doc_id > 0", "doc_id != 2"]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*zip("abc", map(make_filter_stage, conditions))]
    )
    folders = {"output": f"{tmp_path}/out", "work_dir": f"{tmp_path}/work"}
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, **folders)
    with pytest.raises(ValueError, match="another source"):
        corpus_pipeline.run(spark, small_dir, **folders)
    result = corpus_pipeline.run(spark, data_dir, **folders)
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, data_dir, folders["output"])
    assert sorted(collect_rows(result, "doc_id")) == [(1,), (3,)]
    assert calls == [*conditions[:2], *conditions[1:]]
