"""Encode and decode a corpus with a pretrained BPE tokenizer.

Spark counts words across the corpus, and the most frequent ones are compiled with their token IDs
into a compact automaton. Tasks memory-map this lexicon for lookups and run BPE merges only on words
it lacks. The lexicon is purely a cache and never affects results, so it works for any other corpus.
"""

import io
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    desc,
    get,
    length,
    make_valid_utf8,
    octet_length,
    transform,
    unhex,
)

from milepost.functions.arrays import array_literal
from milepost.llm.blocks import (
    iter_block_slices,
    interleave,
    to_list_array,
    sizes_to_offsets,
    make_text_udf,
)
from milepost.llm.columns import sanitize_text
from milepost.llm.lexicon import MAX_WORD_BYTES, Lexicon, compile_lexicon
from milepost.llm.vocabulary import Vocabulary
from milepost.sources import files
from milepost.sources.workspace import unique_path, materialize

LEXICON_WORDS = 100_000

# Each distinct word is looked up once per block, so larger blocks mean fewer lookups.
_BLOCK_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class BpeCodec:
    """A BPE codec backed by a vocabulary and a lexicon distributed through ``SparkFiles``."""

    vocabulary: Vocabulary
    lexicon_file: str

    @classmethod
    def compile(
        cls, docs: DataFrame, tokenizer_path: str, lexicon_words: int = LEXICON_WORDS
    ) -> Self:
        """Compile the ``lexicon_words`` most frequent words in ``text``, breaking ties by word.

        ``tokenizer_path`` is a ``tokenizer.json`` on the machine that submits the job.
        """
        vocabulary = Vocabulary(tokenizer_path)
        counts_df = materialize(
            docs.select(sanitize_text("text").alias("text"))
            .mapInArrow(partial(_count_words, vocabulary), "word string, count long")
            .where(octet_length("word") <= MAX_WORD_BYTES)
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
            .where("count > 1")
        )
        top_words = (
            _select_top_words(counts_df, lexicon_words)
            .toArrow()["word"]
            .combine_chunks()
        )
        entries = dict(
            zip(top_words.to_pylist(), vocabulary.merge(top_words).to_pylist())
        )
        entries |= {
            token: [token_id] for token, token_id in vocabulary.special_ids.items()
        }
        return cls(
            vocabulary, _distribute_lexicon(docs.sparkSession, compile_lexicon(entries))
        )

    def ids(self, text: str | Column) -> Column:
        """Encode text as token IDs without adding special tokens. Null yields an empty array."""
        return make_text_udf(self._encode_block, "array<int>", _BLOCK_BYTES)(text)

    def text(self, token_ids: str | Column) -> Column:
        """Decode token IDs to text, including special tokens.

        If the tokenizer file defines no decoder, tokens are joined with spaces. A null array is
        treated as empty, and null or unknown IDs are skipped.
        """
        id_to_token = array_literal(self.vocabulary.spellings())
        tokens = transform(
            coalesce(token_ids, array()), lambda token_id: get(id_to_token, token_id)
        )
        if self.vocabulary.decodes_to_bytes:
            return make_valid_utf8(unhex(array_join(tokens, "")).cast("string"))
        return array_join(tokens, " ")

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add a ``token_ids`` column by encoding ``text``."""
        return docs.withColumn("token_ids", self.ids("text"))

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add a ``decoded`` column by decoding ``token_ids``."""
        return encoded_df.withColumn("decoded", self.text("token_ids"))

    def _encode_block(self, texts: pa.Array) -> pa.Array:
        lexicon = Lexicon(np.load(SparkFiles.get(self.lexicon_file), mmap_mode="r"))
        words = _pretokenize(self.vocabulary, texts)
        dict_encoded = words.flatten().dictionary_encode()
        is_cached, cached_ids = lexicon.look_up(dict_encoded.dictionary)
        uncached_ids = self.vocabulary.merge(dict_encoded.dictionary.filter(~is_cached))
        token_ids = interleave(is_cached, cached_ids, uncached_ids).take(
            dict_encoded.indices
        )
        offsets = sizes_to_offsets(pc.list_value_length(token_ids).to_numpy())[
            words.offsets.to_numpy()
        ]
        return to_list_array(np.diff(offsets), token_ids.flatten())


def _pretokenize(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    return pa.concat_arrays(
        [vocabulary.words(texts[block]) for block in iter_block_slices(texts)]
    )


def _count_words(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_block_slices(batch["text"], _BLOCK_BYTES):
            word_counts = (
                _pretokenize(vocabulary, batch["text"][block]).flatten().value_counts()
            )
            yield pa.record_batch(word_counts.flatten(), ["word", "count"])


def _select_top_words(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent words.

    A log2 histogram of the counts gives a cutoff, so tasks drop rare words instead of emitting them.
    """
    histogram = counts_df.groupBy(length(F.bin("count"))).count().collect()
    min_count = cumulative_words = 0
    for bit_length, num_words in sorted(histogram, reverse=True):
        min_count = 2 ** (bit_length - 1)
        cumulative_words = cumulative_words + num_words
        if cumulative_words >= limit:
            break
    return (
        counts_df.where(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(limit)
    )


def _distribute_lexicon(spark: SparkSession, compiled_lexicon: np.ndarray) -> str:
    """Write the lexicon to the shared directory and register it with ``addFile``.

    All executors, including ones added later, can fetch it by the returned file name.
    """
    path = f"{unique_path(spark, 'lexicon')}.npy"
    buffer = io.BytesIO()
    np.save(buffer, compiled_lexicon)
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addFile(path)
    return posixpath.basename(path)
