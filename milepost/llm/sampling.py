"""Size-bounded samples for model fitting. Sampling is hash-based, so reruns are deterministic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64


def sample_lowest_hashes(
    df: DataFrame, row_hash: Column, sample_size: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest ``row_hash``, a 64-bit hash unique per row.

    With only a limit, every task would emit ``sample_size`` rows. Prefiltering to the part of the
    hash range that holds the lowest values cuts this to about twice that across all tasks.
    """
    row_count = max(df.count(), 1)
    hash_threshold = (2**64 - 1) * min(
        2 * sample_size + 100, row_count
    ) // row_count - 2**63
    return df.where(row_hash <= hash_threshold).orderBy(row_hash).limit(sample_size)


def sample_distinct_per_group(df: DataFrame, sample_size: int, per: str) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows for each ``per`` value, adding a ``draw`` hash.

    Rows are hashed into ``sample_size`` buckets and the lowest hash in each bucket is selected,
    which avoids ranking a skewed group in a single task. The caller must bound the cardinality of
    ``per``, because the selected hashes are broadcast.
    """
    hashed_rows = df.withColumn("draw", xxhash64(*df.columns))
    selected_hashes = hashed_rows.groupBy(per, pmod("draw", lit(sample_size))).agg(
        F.min("draw").alias("draw")
    )
    return hashed_rows.join(
        broadcast(selected_hashes.select("draw")), "draw", "left_semi"
    ).distinct()


def sample_labelled_examples(
    examples: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows of ``doc_id``, ``example`` and ``label``, one per id.

    ``examples`` has ``doc_id`` and ``example``, and only its sampled rows are shuffled. ``labels``
    has ``doc_id`` and ``label``. Null ids and null labels are dropped, and an id with multiple
    labels takes the maximum.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).dropna()
    binary_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("label") > 0).cast("int").alias("label")
    )
    sampled_labels = sample_lowest_hashes(
        binary_labels, xxhash64("doc_id"), sample_size
    )
    return (
        examples.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("example").alias("example"))
    )
