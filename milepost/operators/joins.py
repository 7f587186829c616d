"""Joins that avoid shuffling the large side when the other side is small enough to broadcast."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from milepost.operators.counts import COUNT_COLUMN, count_by, grand_total
from milepost.sources.workspace import materialize

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# A salted join splits each key into buckets of at most 1 / SALTED_PIECES of all records.
SALTED_PIECES = 10_000

# A stream's key frequencies are not known in advance, so every key gets this many salts.
STREAM_SALTS = 64

TILE = ["left_block", "right_block"]

_BYTES_PER_FIELD = 16


def estimate_size_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size of a table with a flat schema. This scans its string columns."""
    string_columns = [name for name, dtype in table.dtypes if dtype == "string"]
    row_bytes = octet_length(concat_ws("", *string_columns)) + _BYTES_PER_FIELD * len(
        table.columns
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a flat table fits the broadcast limit. It should be stored or materialized."""
    return estimate_size_bytes(table) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table fits the limit, or a sort-merge join hint otherwise."""
    return broadcast(table) if fits_broadcast(table) else table.hint("merge")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_salted(
    records: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
) -> DataFrame:
    """Perform a left or inner shuffle join, salting hot keys to avoid skew.

    A hot key gets salts in proportion to its share of the records. Each record's salt is a hash of
    its ``spread_by`` column, and only the lookup rows of hot keys are replicated, once per salt.
    There are fewer than ``SALTED_PIECES`` hot keys, which bounds the broadcast table of hot keys.
    """
    key_hash = xxhash64(
        *(col(name).cast(records.schema[name].dataType) for name in keys)
    )
    key_counts_df = count_by(records, [key_hash.alias("_key")])
    required_salts = ceil(
        col(COUNT_COLUMN) * SALTED_PIECES / grand_total(key_counts_df)
    )
    hot_keys_df = materialize(
        key_counts_df.select("_key", required_salts.alias("_salts")).where(
            col("_salts") > 1
        )
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_key", key_hash).join(
            broadcast(hot_keys_df), "_key", "left"
        )
        return joined_df.select(*df.columns, salt.alias("_salt"))

    salted_df = add_salt(records, pmod(xxhash64(spread_by), num_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_stream_salted(
    stream_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a stream as in ``join_salted``, deriving the salt from a hash of the whole row."""
    salted_df = stream_df.withColumn("_salt", pmod(F.hash("*"), lit(STREAM_SALTS)))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(STREAM_SALTS - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per join key, for many-to-one joins. Null keys never match."""

    rows: DataFrame
    keys: Sequence[str]
    is_small: bool

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Build a lookup from stored or materialized rows, choosing the join strategy by size."""
        return cls(rows, keys, fits_broadcast(rows))

    def attach(
        self, records: DataFrame, how: str = "left", spread_by: str = "id"
    ) -> DataFrame:
        """Add the lookup's columns to the records, with a left or an inner join.

        A small lookup is broadcast, and a large one is joined on salted keys.
        """
        if self.is_small:
            return records.join(broadcast(self.rows), list(self.keys), how)
        if records.isStreaming:
            return join_stream_salted(records, self.rows, self.keys, how)
        return join_salted(records, self.rows, self.keys, how, spread_by)


def split_into_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Add the ``TILE`` columns to two tables for pairwise comparison within each join key.

    On each side, a key's rows are split into blocks of about ``block_rows``. A tile pairs one left
    block with one right block, so every left/right row pair for a key appears in exactly one tile.
    """
    tagged_keys_df = left.select(*keys, lit(0).alias("side")).union(
        right.select(*keys, lit(1))
    )
    count_columns = [f"{block_column}s" for block_column in TILE]
    block_counts_df = tagged_keys_df.groupBy(*keys).agg(
        *(
            ceil(count_if(col("side") == side) / block_rows).alias(name)
            for side, name in enumerate(count_columns)
        )
    )
    hot_key_lookup = Lookup.measure(
        materialize(block_counts_df.where(greatest(*count_columns) > 1)), keys
    )

    def assign_tiles(
        df: DataFrame, block_column: str, other_block_column: str
    ) -> DataFrame:
        num_blocks, num_other_blocks = (
            greatest(f"{name}s", lit(1)) for name in (block_column, other_block_column)
        )
        return hot_key_lookup.attach(df, "left", spread_by).select(
            *df.columns,
            pmod(xxhash64(spread_by), num_blocks).alias(block_column),
            explode(sequence(lit(0).cast("long"), num_other_blocks - 1)).alias(
                other_block_column
            ),
        )

    return assign_tiles(left, *TILE), assign_tiles(right, *reversed(TILE))
