"""Document fingerprints as FracMinHash sketches, using built-in Spark functions.

A sketch retains every shingle hash in the lowest ``1 / scale`` of the hash range (Irber et al.,
2022). Its size grows with the document, and whether a shingle is retained depends only on its hash.
The sketch of a corpus is therefore the union of its document sketches. Unlike fixed-size sketches,
these can estimate the containment of a short document in a much longer one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from milepost.llm.columns import evaluate_once, hex_digits, sanitize_text, words
from milepost.llm.skew import attach

SHINGLE_WORDS = 5
SCALE = 8


def sketch(
    text: str | Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """Return the retained shingle ``hashes`` in ascending order and a ``digest`` of all words.

    Text is split on ASCII whitespace, and text shorter than a shingle counts as one shingle.
    The digest distinguishes texts too short to retain any hash, including null or empty text.
    """

    def build_sketch(word_hashes: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(F.slice(word_hashes, start, shingle_words)), 1
            )

        num_words = size(word_hashes)
        starts = sequence(lit(1), greatest(num_words - shingle_words + 1, lit(1)))
        max_hash = when(num_words > 0, 2**63 // scale - 1).otherwise(-1)
        retained_hashes = F.filter(
            transform(starts, hash_shingle), lambda x: x <= max_hash
        )
        hashes = sort_array(array_distinct(retained_hashes))
        return struct(hashes.alias("hashes"), xxhash64(word_hashes).alias("digest"))

    return evaluate_once(
        transform(words(sanitize_text(text)), lambda word: xxhash64(word)), build_sketch
    )


def with_sketches(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> DataFrame:
    """Add a ``sketch`` column computed from ``text``."""
    return docs.withColumn("sketch", sketch("text", shingle_words, scale))


def serialize_sketch(sketch_col: Column) -> Column:
    """Serialize a sketch as 16 hex digits per hash, or as ``=`` plus the digest if it is empty."""
    hashes = array_join(transform(sketch_col["hashes"], hex_digits), "")
    digest = concat(lit("="), hex_digits(sketch_col["digest"]))
    return when(size(sketch_col["hashes"]) > 0, hashes).otherwise(digest)


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

    If ``query`` has no hashes, return 1 if both texts have the same word sequence and 0 otherwise.
    """
    intersection_size = size(array_intersect(query["hashes"], reference["hashes"]))
    return coalesce(
        try_divide(intersection_size, size(query["hashes"])),
        _digest_similarity(query, reference),
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate shingle Jaccard similarity, comparing digests if both sketches are empty."""
    union_size = size(array_union(left["hashes"], right["hashes"]))
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    return coalesce(
        try_divide(intersection_size, union_size), _digest_similarity(left, right)
    )


def merge_sketches(sketches_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Union the ``sketch`` column within each group, returning one row per ``hash``.

    Storing hashes as rows keeps a merged sketch of any size distributed across the cluster. Two
    results can be merged with ``union`` and ``distinct``.
    """
    return sketches_df.select(
        *group_cols, explode("sketch.hashes").alias("hash")
    ).distinct()


def estimate_containment(sketches_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Estimate the fraction of each document's shingles that occur in a merged sketch.

    Rows are aggregated by ``doc_id``. ``containment`` is null for documents with no hashes.
    """
    doc_hashes = sketches_df.select(
        "doc_id", explode_outer("sketch.hashes").alias("hash")
    )
    reference_hashes = reference_df.select("hash", lit(True).alias("known")).distinct()
    return (
        attach(doc_hashes, reference_hashes, ["hash"], "doc_id")
        .groupBy("doc_id")
        .agg(try_divide(count("known"), count("hash")).alias("containment"))
    )


def _digest_similarity(left: Column, right: Column) -> Column:
    return (left["digest"] == right["digest"]).cast("double")
