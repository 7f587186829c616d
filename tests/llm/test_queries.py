"""Evaluate the model-based queries on held-out documents and verify the token digests."""

import hashlib
import os
import zlib

import pytest
from pyspark.sql.functions import col, crc32, lit, when
from tokenizers import Tokenizer

from milepost.llm import queries
from tests.support import assert_same_rows, collect_rows

CLASSIFIERS = [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")]


def fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def collect_with_labels(spark, query, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    return query(spark, data_dir).join(labels_df, "doc_id", "left").collect()


@pytest.mark.parametrize(("classifier", "least"), list(zip(CLASSIFIERS, [0.98, 0.8])))
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, large_dir, classifier, least
):
    query, label = classifier
    rows = collect_with_labels(spark, query, large_dir)
    assert len(rows) == queries.read_documents(spark, large_dir).count()
    assert all(
        row.held_out == (fold(row.doc_id, 5) == 0) and 0 <= row.score <= 1
        for row in rows
    )
    for class_id, min_recall in enumerate([0.98, least]):
        correct = [
            row.predicted == class_id
            for row in rows
            if row.held_out and row[label] == class_id
        ]
        assert sum(correct) >= min_recall * len(correct) > 0


@pytest.mark.parametrize(("query", "label"), CLASSIFIERS)
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, small_dir, tmp_path, query, label
):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    flipped_df = labels_df.withColumn(
        label, when(is_held_out, 1 - col(label)).otherwise(col(label))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    dummy_metadata = {"lang": lit("x"), "source": lit("x"), "n_chars": lit(0)}
    docs = queries.read_documents(spark, small_dir).withColumns(dummy_metadata)
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        collect_rows(query(spark, str(tmp_path))), collect_rows(query(spark, small_dir))
    )


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    docs = queries.read_documents(spark, medium_dir)
    rows = queries.document_languages(spark, medium_dir).join(docs, "doc_id").collect()
    assert all(row.held_out == (fold(row.doc_id, 4) == 2) for row in rows)
    correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == docs.count() and sum(correct) >= 0.98 * len(correct)


def test_token_digests_match_tokenizers_library(spark, small_dir):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    expected = []
    for doc_id, text in collect_rows(
        queries.read_documents(spark, small_dir), "doc_id", "text"
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(collect_rows(queries.token_digests(spark, small_dir)), expected)


def test_near_duplicate_query_returns_one_row_per_embedding(spark, small_dir):
    components_df = queries.near_duplicate_embeddings(spark, small_dir)
    expected_dtypes = {
        "vec_id": "bigint",
        "n_links": "bigint",
        "component_id": "bigint",
        "kept": "boolean",
    }
    assert components_df.dtypes == list(expected_dtypes.items())
    assert (
        components_df.count()
        == spark.read.parquet(f"{small_dir}/embeddings.parquet").count()
    )
