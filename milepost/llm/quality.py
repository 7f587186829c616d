"""Classify document quality with a factorisation machine.

Features are hashed words, structural statistics and optional metadata columns. The model learns
pairwise interactions: many symbols may be acceptable in a short text but not in a long one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, lit, log2, signum, struct, xxhash64

from milepost.llm.blocks import (
    CodePointBuffer,
    SpanHasher,
    find_true_runs,
    mix64,
    make_text_udf,
)
from milepost.llm.factorisation import (
    SPARSE_ROW,
    FactorisationMachine,
    SparseRows,
    TrainingSettings,
)
from milepost.llm.sampling import sample_labelled_examples
from milepost.sources.tables import create_small_table, write_table

SAMPLE_ROWS = 20_000
MIN_QUALITY_SCORE = 0.3

_WORD_HASH_BITS = 15
_NUM_METADATA_FEATURES = 1024
_NUM_STATISTICS = 13
_BINS_PER_STATISTIC = 8
_STRUCTURE_FEATURE_OFFSET = 2**_WORD_HASH_BITS + _NUM_METADATA_FEATURES
_NUM_FEATURES = _STRUCTURE_FEATURE_OFFSET + _NUM_STATISTICS * _BINS_PER_STATISTIC + 1
_MODEL_SCHEMA = "parameters binary, metadata_columns int"


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted factorisation machine (about 1 MB) and the metadata columns it uses."""

    machine: FactorisationMachine
    metadata: Sequence[str | Column] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str | Column] = (),
        sample_rows: int = SAMPLE_ROWS,
        training: TrainingSettings = TrainingSettings(),
    ) -> Self:
        """Train on up to ``sample_rows`` documents labelled 1 (high quality) or 0.

        ``labels`` has ``doc_id`` and ``label``; nulls in either are ignored, and ids are
        deduplicated. With no labelled documents, every score is 0.5. ``metadata`` columns are
        categorical, with null as its own category; bin numeric columns with ``magnitude_bucket``.
        """
        example = struct(
            col("text").alias("text"), _encode_metadata(metadata).alias("tags")
        )
        examples = docs.select("doc_id", example.alias("example"))
        features_udf = make_text_udf(
            lambda *block: features(*block).to_arrow(), SPARSE_ROW
        )
        training_rows = sample_labelled_examples(examples, labels, sample_rows).select(
            "doc_id", "label", features_udf("example.text", "example.tags").alias("row")
        )
        return cls(
            FactorisationMachine.fit(training_rows, _NUM_FEATURES, training),
            tuple(metadata),
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, metadata: Sequence[str | Column] = ()
    ) -> Self:
        """Load a classifier written by ``save``. ``metadata`` must match that used in training."""
        parameters, num_columns = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        if num_columns != len(metadata):
            raise ValueError(
                f"The classifier in {path} reads {num_columns} metadata columns"
            )
        model = FactorisationMachine(
            np.frombuffer(parameters, np.float32).reshape(_NUM_FEATURES, -1)
        )
        return cls(model, tuple(metadata))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        row = self.machine.parameters.astype(np.float32).tobytes(), len(self.metadata)
        write_table(create_small_table(spark, [row], _MODEL_SCHEMA), path)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of high quality. Null and empty texts are also scored."""
        return docs.withColumn("score", self._score())

    def keep_good(
        self, docs: DataFrame, min_score: float = MIN_QUALITY_SCORE
    ) -> DataFrame:
        """Filter to rows scoring at least ``min_score``, leaving the columns unchanged."""
        return docs.where(self._score() >= min_score)

    def _score(self) -> Column:
        model = self.machine

        def score_batch(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
            return pa.array(model.probabilities(features(texts, metadata_hashes)))

        return make_text_udf(score_batch, "double")(
            "text", _encode_metadata(self.metadata)
        )


def magnitude_bucket(value: Column) -> Column:
    """Bucket a number by sign and log2 magnitude for use as a categorical feature."""
    return signum(value) * ceil(log2(F.abs(value.cast("double")) + 1))


def features(texts: pa.Array, metadata_hashes: pa.Array) -> SparseRows:
    """Build sparse feature vectors from a batch of texts and their metadata hashes.

    Word features have unit L2 norm. Statistics are thermometer-encoded so that the model can learn
    non-linear effects anywhere in their range. The last feature is a constant bias term of 1.
    """
    num_texts = len(texts)
    characters = CodePointBuffer(texts.to_pylist())
    hasher = SpanHasher(characters.codes)
    starts, ends = characters.words()
    text_ids = characters.text_at(starts)
    hashes = hasher(starts, ends)
    word_text_ids, word_features, term_counts = _count_hashes_per_text(
        text_ids, hashes, _WORD_HASH_BITS
    )
    word_values = np.sqrt(
        term_counts / characters.count_per_text(starts)[word_text_ids]
    )

    statistics = np.column_stack(
        [
            *_character_ratios(characters),
            *_word_statistics(num_texts, text_ids, hashes, ends - starts),
            *_line_statistics(characters, hasher),
        ]
    )
    bin_values = (
        np.clip(
            np.sqrt(statistics)[:, :, None] * _BINS_PER_STATISTIC
            - np.arange(_BINS_PER_STATISTIC),
            0,
            1,
        )
        - 0.5
    )
    metadata_features = (
        2**_WORD_HASH_BITS
        + metadata_hashes.flatten().to_numpy().reshape(num_texts, -1)
        % _NUM_METADATA_FEATURES
    )
    fixed_features = np.column_stack(
        [
            metadata_features,
            np.tile(
                np.arange(_STRUCTURE_FEATURE_OFFSET, _NUM_FEATURES), (num_texts, 1)
            ),
        ]
    )
    fixed_values = np.column_stack(
        [
            np.ones(metadata_features.shape),
            bin_values.reshape(num_texts, -1),
            np.ones(num_texts),
        ]
    )
    word_feature_counts = np.bincount(word_text_ids, minlength=num_texts)
    insert_positions = word_feature_counts.cumsum().repeat(fixed_features.shape[1])
    return SparseRows(
        word_feature_counts + fixed_features.shape[1],
        np.insert(word_features, insert_positions, fixed_features.ravel()),
        np.insert(word_values, insert_positions, fixed_values.ravel()),
    )


def _encode_metadata(metadata: Sequence[str | Column]) -> Column:
    hashes = (xxhash64(lit(i), column) for i, column in enumerate(metadata))
    return array(*hashes).cast("array<long>")


def _count_hashes_per_text(
    text_ids: np.ndarray, hashes: np.ndarray, prefix_bits: int = 40
) -> tuple[np.ndarray, ...]:
    """Group by text and hash prefix, returning arrays of text indices, prefixes and counts."""
    prefixes = (hashes >> (64 - prefix_bits)).view(np.int64)
    keys, counts = np.unique(text_ids << prefix_bits | prefixes, return_counts=True)
    return keys >> prefix_bits, keys & (2**prefix_bits - 1), counts


def _saturate(values: np.ndarray, midpoint: float) -> np.ndarray:
    return values / (values + midpoint)


def _duplicate_ratio(
    num_texts: int, text_ids: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    group_text_ids, _, counts = _count_hashes_per_text(text_ids, hashes)
    totals = np.bincount(text_ids, minlength=num_texts).clip(1)
    return np.bincount(group_text_ids, counts - 1, num_texts) / totals


def _character_ratios(characters: CodePointBuffer) -> list[np.ndarray]:
    """Compute per-text ratios of uppercase letters, digits, punctuation and other symbols."""
    is_punctuation = characters.among(".,;:?")
    is_alnum_or_space = characters.passing(
        lambda chars: np.strings.isalnum(chars) | np.strings.isspace(chars)
    )
    is_upper, is_digit = map(
        characters.passing, (np.strings.isupper, np.strings.isdigit)
    )
    lengths = np.diff(characters.offsets)
    return [
        characters.count_per_text(np.flatnonzero(mask)) / lengths
        for mask in (
            is_upper,
            is_digit,
            is_punctuation,
            ~(is_alnum_or_space | is_punctuation),
        )
    ]


def _word_statistics(
    num_texts: int, text_ids: np.ndarray, hashes: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Compute word count, length and repetition statistics per text, each scaled to [0, 1]."""
    word_counts = np.bincount(text_ids, minlength=num_texts)
    has_prev = np.diff(text_ids, prepend=-1) == 0
    prev_hashes = np.roll(hashes, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, num_texts) / word_counts.clip(1)

    return [
        _saturate(word_counts, 200),
        _saturate(mean_per_text(lengths), 10),
        mean_per_text(lengths <= 3),
        mean_per_text(lengths > 20),
        mean_per_text(has_prev & (hashes == prev_hashes)),
        _duplicate_ratio(num_texts, text_ids, hashes),
        _duplicate_ratio(
            num_texts, text_ids[has_prev], (hashes + mix64(prev_hashes))[has_prev]
        ),
    ]


def _line_statistics(
    characters: CodePointBuffer, hasher: SpanHasher
) -> list[np.ndarray]:
    """Compute mean line length and duplicate line ratio per text, each scaled to [0, 1]."""
    starts, ends = find_true_runs(~characters.among("\n"))
    line_counts = characters.count_per_text(starts)
    return [
        _saturate((np.diff(characters.offsets) - 1) / line_counts.clip(1), 200),
        _duplicate_ratio(
            len(line_counts), characters.text_at(starts), hasher(starts, ends)
        ),
    ]
