"""Near-duplicate document detection with SimHash (Charikar, 2002).

Each bit of a 64-bit fingerprint is a majority vote over the text's shingle hashes, so similar texts
have a small Hamming distance. Only distinct fingerprints are searched, so any number of exact
duplicates collapses to a single row.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, xxhash64

from milepost.llm.blocks import make_text_udf
from milepost.llm.components import assign_component_ids
from milepost.llm.pigeonhole import FINGERPRINT_BITS, find_hamming_neighbours
from milepost.llm.representatives import deduplicate_by_group
from milepost.llm.skew import attach
from milepost.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_VOTE_BATCH_SIZE = 2**16 - 1


def simhash(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of a text as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half the shingles, counting duplicates. A text shorter than a shingle
    is treated as one shingle, and a text without words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = map(
            partial(_compute_fingerprint, shingle_words),
            texts.cast(pa.binary()).to_pylist(),
        )
        return pa.array(np.frombuffer(b"".join(fingerprints), np.int64))

    return make_text_udf(compute_fingerprints, "long")(text)


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each ``doc_id``, ``text`` row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts are matched like any other. Rows
    with a null or duplicate id are grouped by their own text; a group with only null ids has a null
    ``component_id``.
    """
    memberships = _assign_groups(docs, shingle_words, max_distance)
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    return memberships.select("doc_id", col("node").alias("fingerprint"), component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``group_by_simhash`` group, preserving all columns.

    The row with the smallest id is kept, with null ids sorting last. Ties on id are broken by
    content hash, so exact duplicate rows are kept only once.
    """
    memberships = _assign_groups(docs, shingle_words, max_distance)
    return deduplicate_by_group(docs, "doc_id", xxhash64("text"), memberships)


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's fingerprint as ``node``, with its ``root`` and ``component_id`` (both null
    for singletons)."""
    fingerprint = simhash("text", shingle_words).alias("node")
    fingerprinted_docs = materialize(
        docs.select("doc_id", xxhash64("text").alias("digest"), fingerprint)
    )
    nodes = materialize(
        fingerprinted_docs.groupBy("node").agg(
            count("*").alias("copies"), F.min("doc_id").alias("first_id")
        )
    )
    edges = find_hamming_neighbours(
        nodes.select(col("node").alias("fingerprint")), max_distance
    )
    components = assign_component_ids(nodes, edges).select(
        "node", "root", "component_id"
    )
    return attach(fingerprinted_docs, components, ["node"], "doc_id")


def _compute_fingerprint(shingle_words: int, text: bytes) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingle_count = len(words) - shingle_size + 1
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for _ in range(0, shingle_count, _VOTE_BATCH_SIZE):
        batch = np.fromiter(islice(hashes, _VOTE_BATCH_SIZE), np.uint64)
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > shingle_count).tobytes()
