"""Array literal helpers for column expressions."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, from_json, lit, when


def array_literal(values: Iterable[str | int], element_type: str = "string") -> Column:
    """Build an array literal from JSON, since ``lit`` makes several JVM calls per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def index_in_values(
    col_name: str, values: Sequence[str | int], element_type: str = "string"
) -> Column:
    """Return the 0-based index of the column's value in ``values``, or ``len(values)`` if absent."""
    position = array_position(array_literal(values, element_type), col(col_name))
    return when(position > 0, position - 1).otherwise(len(values))
