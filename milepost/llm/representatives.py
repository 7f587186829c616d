"""Keeping one row of each group of near duplicates, also where ids are null or repeated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, xxhash64

from milepost.llm.columns import fill_null_id
from milepost.llm.skew import attach
from milepost.sources.workspace import materialize

_ROW_KEY_COLUMNS = ["id", "digest"]


def deduplicate_by_group(
    df: DataFrame, id_column: str, digest: Column, memberships: DataFrame
) -> DataFrame:
    """Deduplicate ``df`` to one row per group, preserving its columns.

    ``memberships`` has one row per input row: its id, its ``digest``, and its group's ``root``,
    which is null for singletons. The row with the smallest id is kept, with null ids sorting last.
    Ties on id are broken by hash, so exact duplicate rows are kept only once.
    """
    group_members = memberships.where(col("root").isNotNull())
    key_counts = materialize(
        group_members.groupBy(
            "root", fill_null_id(id_column).alias("id"), "digest"
        ).count()
    )
    representatives = key_counts.groupBy("root").agg(
        F.min(struct(*_ROW_KEY_COLUMNS, "count")).alias("first")
    )
    representatives = materialize(representatives.select("first.*"))
    keys_to_drop = key_counts.join(
        representatives.where("count = 1"), _ROW_KEY_COLUMNS, "left_anti"
    ).drop("root")

    keyed_rows = df.select(
        fill_null_id(id_column).alias("id"),
        digest.alias("digest"),
        struct("*").alias("row"),
    )
    deduplicated = (
        attach(keyed_rows, keys_to_drop, _ROW_KEY_COLUMNS, "digest")
        .where("count IS NULL")
        .select("row")
    )
    tied_keys = representatives.where("count > 1")
    if tied_keys.count():
        min_hash_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        tied_rows = attach(keyed_rows, tied_keys, _ROW_KEY_COLUMNS, "digest", "inner")
        deduplicated = deduplicated.union(
            tied_rows.groupBy(*_ROW_KEY_COLUMNS).agg(min_hash_row).select("row")
        )
    return deduplicated.select("row.*")
