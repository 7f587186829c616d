"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Text is greedily parsed from left to right into the longest phrases found in a language's sample.
A closer language yields fewer, longer phrases. Each phrase costs the bits needed to encode an
offset into the sample, so a larger sample has no advantage from its size alone.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, regexp_extract_all

from milepost.llm.blocks import (
    CodePointBuffer,
    iter_block_slices,
    sizes_to_offsets,
    make_text_udf,
)
from milepost.llm.columns import sanitize_text
from milepost.llm.sampling import sample_distinct_per_group
from milepost.llm.suffix_automaton import PADDING, SuffixAutomaton
from milepost.sources.tables import create_small_table, write_table

UNDETERMINED = "und"

PASSAGE_CHARACTERS = 256
PASSAGES_PER_LANGUAGE = 400
MAX_TOTAL_PASSAGES = 8_000

# Text is split into lanes of this length for vectorized parsing. Phrases cannot span lanes.
LANE_BYTES = 512

_LENGTH_BITS = 8
_BLOCK_BYTES = 8 * 1024 * 1024
_MODEL_SCHEMA = "lang string, phrase_bits double, arcs binary"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with a suffix automaton and a per-phrase cost in bits for each language."""

    languages: list[str]
    automata: list[SuffixAutomaton]
    phrase_bits: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        passages_per_language: int = PASSAGES_PER_LANGUAGE,
        max_total_passages: int = MAX_TOTAL_PASSAGES,
    ) -> Self:
        """Fit on distinct passages sampled from across the ``text`` of each non-null ``lang``.

        Each language is capped at ``passages_per_language`` or an equal share of
        ``max_total_passages``, whichever is smaller. This bounds the model size, which is about 30
        bytes per sampled byte. Raises ``ValueError`` if there are more languages than
        ``max_total_passages``, since some would get no training data.
        """
        labelled_df = docs.where(col("lang").isNotNull())
        num_languages = labelled_df.select("lang").distinct().count()
        if num_languages > max_total_passages:
            raise ValueError(
                f"{num_languages} languages need more than {max_total_passages} passages"
            )
        text_chunks = regexp_extract_all(
            sanitize_text("text"), lit(f"(?s).{{1,{PASSAGE_CHARACTERS}}}"), 0
        )
        passages = labelled_df.select(
            col("lang").cast("string"), explode(text_chunks).alias("passage")
        )
        sample_size = min(
            passages_per_language, max_total_passages // max(num_languages, 1)
        )
        return cls._of(
            sample_distinct_per_group(
                passages.where(col("passage").rlike(r"\p{L}")), sample_size, per="lang"
            )
            .groupBy("lang")
            .applyInArrow(_build_language_model, _MODEL_SCHEMA)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls._of(spark.read.schema(_MODEL_SCHEMA).parquet(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory as a table with one row per language."""
        arcs = [automaton.arcs.tobytes() for automaton in self.automata]
        rows = list(zip(self.languages, self.phrase_bits, arcs))
        write_table(create_small_table(spark, rows, _MODEL_SCHEMA), path)

    @classmethod
    def _of(cls, model_df: DataFrame) -> Self:
        rows = sorted(model_df.collect())
        return cls(
            [row.lang for row in rows],
            [
                SuffixAutomaton(np.frombuffer(row.arcs, np.int32).reshape(-1, 3))
                for row in rows
            ],
            np.array([row.phrase_bits for row in rows]),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and a ``score`` in [0, 1] based on its margin over other languages.

        Ties are broken alphabetically. Text that is null or has no letters gets ``und`` with a
        score of 0, as does all text if the model has no languages.
        """
        predict_udf = make_text_udf(
            self._guess, "struct<lang: string, score: double>", _BLOCK_BYTES
        )
        predictions_df = docs.withColumn("lang_pred", predict_udf("text"))
        prediction = col("lang_pred")
        return predictions_df.withColumns(
            {"lang_pred": prediction["lang"], "score": prediction["score"]}
        )

    def _guess(self, texts: pa.Array) -> pa.Array:
        normalized = [
            text
            for block in iter_block_slices(texts)
            for text in normalize_texts(texts[block])
        ]
        best_idx = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        valid_idx = np.flatnonzero(
            [bool(text and self.languages) for text in normalized]
        )
        if len(valid_idx):
            lanes, offsets = pack_into_lanes([normalized[i] for i in valid_idx])
            phrase_counts = [
                np.add.reduceat(automaton.count_phrases(lanes), offsets)
                for automaton in self.automata
            ]
            cost_bits = np.column_stack(phrase_counts) * self.phrase_bits
            excess_phrases = (
                cost_bits - cost_bits.min(axis=1, keepdims=True)
            ) / self.phrase_bits.mean()
            best_idx[valid_idx] = cost_bits.argmin(axis=1)
            scores[valid_idx] = 1 / np.exp(-excess_phrases).sum(axis=1)
        labels = pa.array([UNDETERMINED, *self.languages]).take(best_idx + 1)
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Normalize each text to lowercase alphabetic words in UTF-8, each followed by one space."""
    characters = CodePointBuffer(pc.utf8_lower(texts).to_pylist())
    is_letter = characters.passing(np.strings.isalpha)
    code_points = np.where(is_letter, characters.codes, ord(" ")).astype(np.uint32)
    keep_idx = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    delimited = np.insert(
        code_points[keep_idx], characters.count_per_text(keep_idx).cumsum(), ord("\n")
    )
    return delimited.tobytes().decode("utf-32-le").encode().split(b"\n")[:-1]


def pack_into_lanes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return non-empty texts as padded columns of ``LANE_BYTES``, and each text's column offset."""
    lane_counts = [-(-len(text) // LANE_BYTES) for text in texts]
    padded = (
        text.ljust(n * LANE_BYTES, bytes([PADDING]))
        for text, n in zip(texts, lane_counts)
    )
    lanes = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, LANE_BYTES)
    return np.ascontiguousarray(lanes.T), sizes_to_offsets(lane_counts)[:-1]


def _build_language_model(sample: pa.Table) -> pa.Table:
    text = b"\n".join(
        normalize_texts(sample.sort_by("draw")["passage"].combine_chunks())
    )
    arcs = SuffixAutomaton.build(text).arcs
    phrase_bits = np.log2(len(text) + 1) + _LENGTH_BITS
    return pa.table(
        {
            "lang": sample["lang"][:1],
            "phrase_bits": [phrase_bits],
            "arcs": [arcs.tobytes()],
        }
    )
