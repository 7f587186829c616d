"""Shared column expressions for text and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    transform,
    zip_with,
)

WORD = r"[^\x20\x09-\x0D]+"

NULL_ID_SENTINEL = 2**63 - 1

_CHUNK_SIZE = 256


def sanitize_text(column: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(column, lit("")))


def words(text: Column) -> Column:
    """Tokenize text on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def fill_null_id(id_column: str) -> Column:
    """Cast an ID to long and replace null with the maximum value, for use as a sort or join key."""
    return coalesce(col(id_column).cast("long"), lit(NULL_ID_SENTINEL))


def hex_digits(number: Column) -> Column:
    """Format a 64-bit integer as an unsigned, 16-digit lowercase hex string."""
    return lower(lpad(F.hex(number), 16, "0"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return transform(array(value), lambda x: func(x))[0]


def chunks(values: Column) -> Column:
    """Split an array into chunks. An empty array yields one empty chunk."""
    starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_CHUNK_SIZE))
    return transform(starts, lambda start: F.slice(values, start, _CHUNK_SIZE))


def exclusive_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an exclusive prefix scan of integers with an associative ``merge``, starting at 0.

    Appending to an array copies it, so the scan runs in chunks to stay fast on long arrays.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_merged(acc: Column, x: Column) -> Column:
            return concat(acc, array(merge(element_at(acc, -1), x)))

        return aggregate(items, array(initial), append_merged)

    def scan_chunks(chunked: Column) -> Column:
        totals = transform(chunked, lambda chunk: aggregate(chunk, lit(0), merge))
        prefixes = F.slice(scan(totals, lit(0)), 1, size(chunked))
        return zip_with(
            chunked,
            prefixes,
            lambda chunk, prefix: F.slice(scan(chunk, prefix), 1, size(chunk)),
        )

    return flatten(evaluate_once(evaluate_once(values, chunks), scan_chunks))
