"""Predefined queries over a data directory with ``documents``, ``labels`` and ``embeddings``.

Each query applies one operator to a whole table. The classifiers train on a subset of the documents
and flag the rest as ``held_out``, so accuracy can be evaluated from the result.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from milepost.llm import embedding_dedup, pii, quality, repeats, simhash, toxicity
from milepost.llm.bpe import BpeCodec
from milepost.llm.columns import hex_digits, sanitize_text
from milepost.llm.language import LanguageIdentifier
from milepost.llm.mixing import SourceMix, weight_round_robin
from milepost.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def fit_quality_classifier(
    spark: SparkSession, data_dir: str
) -> quality.QualityClassifier:
    """Fit a quality classifier on the labelled documents, using text length as metadata."""
    docs = read_documents(spark, data_dir)
    labels = _read_training_labels(spark, data_dir, "quality")
    length_bucket = quality.magnitude_bucket(length(sanitize_text("text")))
    return quality.QualityClassifier.fit(docs, labels, metadata=[length_bucket])


def plan_source_mix(docs: DataFrame) -> SourceMix:
    """Plan a mix of 1.5x the corpus with round-robin source weights 5, 2, 1 and up to 2 epochs."""
    return SourceMix.plan(docs, weight_round_robin([5, 2, 1]), share=1.5, max_epochs=2)


def compile_codec(docs: DataFrame, tokenizer_dir: str | None = None) -> BpeCodec:
    """Compile the end-of-word BPE tokenizer for ``docs``, by default from ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BpeCodec.compile(docs, os.path.join(resolved_dir, TOKENIZER_FILE))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and whether it meets the quality threshold."""
    docs = read_documents(spark, data_dir)
    return _select_predictions(
        fit_quality_classifier(spark, data_dir).score(docs), quality.MIN_QUALITY_SCORE
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data as ``kind:start:end``, with counts and a digest of the four
    kinds that need no context."""

    def filter_spans(recogniser: pii.Recogniser) -> Column:
        return F.filter("spans", lambda span: span["kind"] == recogniser.kind)

    def format_spans(recognisers: tuple[pii.Recogniser, ...]) -> Column:
        spans = concat(*map(filter_spans, recognisers))
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    base_recognisers = pii.BASE_RECOGNISERS
    return pii.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(r)).cast("long").alias(f"n_{r.kind}")
            for r in base_recognisers
        ),
        sha2(format_spans(base_recognisers), 256).alias("base_sha256"),
        format_spans(pii.RECOGNISERS).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it would be flagged."""
    docs = read_documents(spark, data_dir)
    scorer = toxicity.ToxicityScorer.fit(
        docs, _read_training_labels(spark, data_dir, "toxic")
    )
    return _select_predictions(scorer.score(docs), toxicity.TOXICITY_THRESHOLD)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, training on 75% of the documents."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    predictions = LanguageIdentifier.fit(docs.where(~col("held_out"))).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's near duplicates, its group, and whether it represents the group."""
    return embedding_dedup.group_near_duplicate_vectors(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = read_documents(spark, data_dir)
    sampled_words = (col("size") * col("copies")).alias("taken")
    assignments = plan_source_mix(docs).assign(docs)
    return assignments.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    codec = compile_codec(docs)
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return codec.decode(codec.encode(docs)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash, and the smallest id in its group of near duplicates."""
    groups = simhash.group_by_simhash(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", hex_digits(col("fingerprint")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every span of at least 50 words that a document shares with another."""
    return repeats.find_repeated_passages(read_documents(spark, data_dir))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` maps to the given fold. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.where(~_in_fold(0, of=5)).select(
        "doc_id", col(label_column).alias("label")
    )


def _select_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", predicted
    )
