"""Mix sources to target weights using built-in Spark functions, without sorting documents.

Each source's target is met by full epochs over the source, plus the documents whose hash is below
a threshold. The threshold comes from a histogram of word counts by source and hash bucket, in which
only the boundary bucket is refined. Text is never shuffled, and large sources are pre-aggregated
within each task. All budgets use the same hash, so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from milepost.llm.columns import WORD, sanitize_text
from milepost.llm.skew import attach
from milepost.operators.counts import COUNT_COLUMN, rank_all_groups
from milepost.sources.workspace import materialize

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``, one row per source.
WeightFn = Callable[[DataFrame], DataFrame]

_HASH_BITS = 60
_BUCKET_BITS = 12


def weight_by_name(weights: Mapping[str | None, float]) -> WeightFn:
    """Weight sources by name, with ``None`` for the null source. Unlisted sources get weight 0."""
    cases = [
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def weight_round_robin(weights: Sequence[float]) -> WeightFn:
    """Assign weights round-robin to sources in code point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = rank_all_groups(sources.withColumn(COUNT_COLUMN, lit(1)), ["source"])
        weight = lit([float(w) for w in weights])[(col("rank_no") - 1) % len(weights)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class SourceMix:
    """Sampling plan for one budget: each source's ``target``, ``epochs`` and hash ``threshold``."""

    quotas: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weight_fn: WeightFn,
        share: float = 1.0,
        max_epochs: int = 2,
        seed: int = 0,
    ) -> Self:
        """Allocate ``share`` times the total word count of ``docs`` across sources by weight.

        Each target is capped at ``max_epochs`` times the source size, and the excess is
        redistributed by weight. Documents are never split, so a source can miss its target by up to
        half a document. Rows with the same ``doc_id`` and ``text`` count separately but are sampled
        together. Null is treated as a regular source.
        """
        return cls.plan_nested(docs, weight_fn, [share], max_epochs, seed)[0]

    @classmethod
    def plan_nested(
        cls,
        docs: DataFrame,
        weight_fn: WeightFn,
        shares: Sequence[float],
        max_epochs: int = 2,
        seed: int = 0,
    ) -> list[Self]:
        """Build one ``plan`` per budget, scanning the text only once."""
        doc_sizes = materialize(
            docs.select("source", *_keys(seed), word_count("text").alias("size"))
        )
        source_sizes = doc_sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
        sources = materialize(weight_fn(materialize(source_sizes)))
        targets = reduce(
            DataFrame.union,
            (
                _targets(sources, share, max_epochs).withColumn(
                    "budget", lit(budget_id)
                )
                for budget_id, share in enumerate(shares)
            ),
        )
        quotas = targets.join(
            _compute_hash_thresholds(doc_sizes, targets),
            ["budget", "source_key"],
            "left",
        )
        columns = ["source_key", "source_size", "target", "epochs", "threshold"]
        return [
            cls(quotas.where(col("budget") == budget_id).select(columns), seed)
            for budget_id in range(len(shares))
        ]

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add each row's word count (``size``), its source's ``source_size`` and ``target``, and
        the number of ``copies`` in the mix. Sources with no words get zero copies."""
        added_cols = ["size", "source_size", "target", "copies"]
        rows = self._with_copies(docs.drop(*added_cols)).withColumn(
            "size", word_count("row.text")
        )
        return rows.select("row.*", *added_cols)

    def take(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, with each row repeated ``copies`` times and columns unchanged."""
        repeated = explode(array_repeat("row", col("copies"))).alias("row")
        return self._with_copies(docs).select(repeated).select("row.*")

    def _with_copies(self, docs: DataFrame) -> DataFrame:
        rows = docs.select(*_keys(self.seed), struct("*").alias("row"))
        extra_copy = (col("hash") < coalesce("threshold", lit(0))).cast("int")
        copies = coalesce("epochs", lit(0)) + extra_copy
        return attach(rows, self.quotas, ["source_key"], "hash").withColumn(
            "copies", copies
        )


def word_count(text: str | Column) -> Column:
    """Count words delimited by ASCII whitespace. Null text counts as 0."""
    return regexp_count(sanitize_text(text), lit(WORD)).cast("long")


def _keys(seed: int) -> list[Column]:
    """Return columns for a non-null source join key and a seeded document hash."""
    source_key = coalesce(concat(lit(":"), col("source").cast("string")), lit(""))
    doc_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _HASH_BITS
    )
    return [source_key.alias("source_key"), doc_hash.alias("hash")]


def _targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Compute targets by water-filling: raise words per unit weight until uncapped sources fill the budget."""
    size = col("source_size")
    weight = col("weight")
    cap = (size * max_epochs).cast("double")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining = F.sum(size) * share - F.sum(when(is_capped, cap).otherwise(0))
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = least(weight * level, cap)
    epochs = floor(target / greatest(size, lit(1))).cast("int")
    return sources.select(
        "source_key", size, target.alias("target"), epochs.alias("epochs")
    )


def _compute_hash_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold per budget and source that covers the words left after full epochs."""
    quota_keys = ["budget", "source_key"]
    remaining, words = col("wanted"), col("words")
    partial_epoch_words = col("target") - col("epochs") * col("source_size")
    pending = targets.select(
        *quota_keys, lit(0).alias("within"), partial_epoch_words.alias("wanted")
    )
    resolved = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        rows = doc_sizes.withColumn("within", shiftright("hash", shift + _BUCKET_BITS))
        histogram = (
            attach(
                rows,
                pending.where(remaining > 0),
                ["source_key", "within"],
                "hash",
                "inner",
            )
            .groupBy(*quota_keys, remaining, shiftright("hash", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                F.min("hash").alias("first"),
                F.max("hash").alias("last"),
            )
        )
        preceding_words = (
            F.sum(words).over(Window.partitionBy(quota_keys).orderBy("bucket")) - words
        )
        boundary = materialize(
            histogram.withColumn("wanted", remaining - preceding_words).where(
                (remaining > 0) & (remaining <= words)
            )
        )
        threshold = col("first") + (2 * remaining >= words).cast("long")
        resolved.append(
            boundary.where("first = last").select(
                *quota_keys, threshold.alias("threshold")
            )
        )
        pending = boundary.where("first < last").select(
            *quota_keys, col("bucket").alias("within"), remaining
        )
        if not pending.count():
            break
    return reduce(DataFrame.union, resolved)
