"""Find and remove long passages repeated across documents, using a sparse suffix array.

Spark sorts the suffixes that start at minimisers in two passes: first all suffixes by seed hash,
then those sharing a seed with another document by their remaining words. Adjacent suffixes are
compared and their matches extended left and right. Both sorts use balanced range partitions, so
even a passage shared by a third of all documents does not cause skew.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from milepost.llm.blocks import CodePointBuffer, make_text_udf
from milepost.llm.columns import NULL_ID_SENTINEL, fill_null_id, sanitize_text
from milepost.llm.sparse_suffixes import (
    MATCH_SCHEMA,
    SUFFIX_SCHEMA,
    SparseSuffixes,
    shared_seeds,
)
from milepost.sources.workspace import materialize

MIN_WORDS = 50
SEED_WORDS = 20


def find_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``start_word``, ``end_word`` and ``is_copy`` for each repeated span.

    A span is a union of windows of ``min_words`` words that also occur in another document. It is
    a copy if they occur in a document with a smaller id, and the original otherwise; copies and
    originals may overlap. Words are split on ASCII whitespace, and offsets are zero-based and
    end-exclusive. ``seed_words`` does not affect the result: shorter seeds produce fewer suffixes
    but more ties among them.

    Null texts, empty texts and texts shorter than ``min_words`` produce no rows. Rows with the same
    ``doc_id`` and ``text`` count as one document. Different texts with the same id are ordered by
    hash, and null ids sort last.
    """
    return _find_repeated_spans(docs, min_words, seed_words).select(
        nullif("id", lit(NULL_ID_SENTINEL)).alias("doc_id"),
        col("start").alias("start_word"),
        col("end").alias("end_word"),
        "is_copy",
    )


def cut_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Remove the copies found by ``find_repeated_passages``, including their trailing whitespace.

    All rows are kept, even if ``text`` becomes empty. Other texts, including nulls, are unchanged.
    """
    duplicate_spans = _find_repeated_spans(docs, min_words, seed_words).where("is_copy")
    sorted_spans = sort_array(collect_list(array("start", "end"))).alias("spans")
    spans_by_doc = materialize(duplicate_spans.groupBy("doc").agg(sorted_spans))
    keyed_rows = docs.select(_document_hash(), struct("*").alias("row"))
    deduplicated_text = make_text_udf(_cut, "string")("row.text", "spans")
    text = when(col("spans").isNull(), col("row.text")).otherwise(deduplicated_text)
    joined = keyed_rows.join(spans_by_doc.hint("shuffle_hash"), "doc", "left")
    return joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _document_hash() -> Column:
    return xxhash64("doc_id", "text").alias("doc")


def _find_repeated_spans(docs: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    if not 0 < seed_words <= min_words:
        raise ValueError("seed_words must lie between 1 and min_words")
    matcher = SparseSuffixes(min_words, seed_words)
    texts = docs.select(
        fill_null_id("doc_id").alias("id"),
        _document_hash(),
        sanitize_text("text").alias("text"),
    )
    seeds = make_text_udf(matcher.seeds, "array<long>")("text").alias("seeds")
    minimisers = materialize(texts.select("doc", seeds)).select(
        "doc", posexplode("seeds").alias("number", "seed")
    )
    candidates = minimisers.orderBy("seed", "doc", "number").mapInArrow(
        shared_seeds, minimisers.schema
    )
    candidates_by_doc = materialize(
        candidates.groupBy("doc").agg(collect_set("number").alias("wanted"))
    )
    suffixes = texts.join(candidates_by_doc.hint("shuffle_hash"), "doc").mapInArrow(
        matcher.suffixes, SUFFIX_SCHEMA
    )
    sorted_suffixes = suffixes.orderBy("seed", "right", "doc", "position")
    return _merge_overlaps(
        _resolve_pending_windows(
            materialize(sorted_suffixes.mapInArrow(matcher.compare, MATCH_SCHEMA))
        )
    )


def _resolve_pending_windows(matches: DataFrame) -> DataFrame:
    """Resolve windows that may match across batches. Each batch emits only its earliest document
    per window, so after aggregating spans by document a window has at most one row per batch.
    """
    spans = collect_set(struct("start", "end")).alias("places")
    pending = (
        matches.where("window IS NOT NULL")
        .groupBy("window", "id", "doc")
        .agg(spans, F.max("is_shared").alias("is_shared"))
    )
    doc_key = struct("id", "doc")
    window_spec = Window.partitionBy("window")
    min_doc_key = F.min(doc_key).over(window_spec)
    max_doc_key = F.max(doc_key).over(window_spec)
    resolved = pending.withColumns(
        {
            "is_copy": doc_key > min_doc_key,
            "is_shared": col("is_shared") | (max_doc_key > min_doc_key),
        }
    ).select("*", inline("places"))
    all_matches = matches.where("window IS NULL").unionByName(resolved.drop("places"))
    return (
        all_matches.where("is_shared")
        .select("id", "doc", "is_copy", "start", "end")
        .distinct()
    )


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    partition_keys = ["id", "doc", "is_copy"]
    window_spec = Window.partitionBy(partition_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn("opens", col("start") > prev_max_end)
    return (
        flagged_spans.withColumn("stretch", count_if("opens").over(window_spec))
        .groupBy(*partition_keys, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_spans(text: str, word_spans: list[list[int]] | None) -> str | None:
        if word_spans is None:
            return None
        word_starts = [*CodePointBuffer([text]).words()[0], len(text)]
        bounds = [
            0,
            *(word_starts[word_idx] for span in word_spans for word_idx in span),
            len(text),
        ]
        return "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))

    return pa.array(
        map(remove_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
    )
