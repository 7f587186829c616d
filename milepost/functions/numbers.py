"""Percentages and hash buckets that are deterministic across clusters."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, conv, lit, md5, substring


def percent_to_one_decimal(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to one decimal place."""
    return _divide_half_up(part * 1000, total) / 10


def whole_percent(part: Column, total: Column) -> Column:
    """Round the percentage half up to one decimal, then to a whole number: 22.49 -> 22.5 -> 23."""
    return _divide_half_up(_divide_half_up(part * 1000, total), lit(10)).cast("double")


def hash_bucket(key_col: str, seed: int, num_buckets: int) -> Column:
    """Return the first 8 hex digits of the MD5 of ``<seed>:<key>``, modulo ``num_buckets``."""
    digest = md5(concat(lit(f"{seed}:"), key_col))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") % num_buckets


def _divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide and round half up using integers, since a float can fall just below an exact half."""
    return call_function("div", dividend * 2 + divisor, divisor * 2)
