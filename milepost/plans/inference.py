"""Schema inference for CSV files that have a header but no declared schema.

A numeric column that is inferred as string contains at least one malformed value.
"""

import itertools
import re
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from milepost.functions.arrays import array_literal
from milepost.functions.csv_fields import (
    SPACE_SEPARATED_TIME_FORMAT,
    is_valid_for_type,
    split_fields,
)
from milepost.operators.summaries import summarize_columns
from milepost.plans.ingest import RESERVED_NAMES, FileLayout, LoadedFiles, load_files
from milepost.schema import column_name
from milepost.sources import files
from milepost.sources.lines import read_first_line, read_lines
from milepost.sources.tables import create_small_table, write_table

# Candidate types, narrowest first. The first three widen in order (int, bigint, double); any other
# mix of types falls back to `string`.
_CANDIDATE_TYPES = ("int", "bigint", "double", "timestamp", "boolean", "string")
_INT, _BIGINT, _DOUBLE, _TIMESTAMP, _BOOLEAN, _STRING = range(len(_CANDIDATE_TYPES))


def infer_field_types(spark: SparkSession, source: str) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values of each header field.

    The header comes from the first file in name order. All lines of all files are used, except
    first lines, repeated headers, and lines whose field count differs from the header's.
    """
    return _infer_types(spark, source, read_first_line(spark, source))


def load_inferred(
    spark: SparkSession, source: str, output: str
) -> tuple[LoadedFiles, DataFrame]:
    """Load CSV files with an arbitrary header, using the types from ``infer_field_types``.

    In the new directory ``output``, writes the lines to ``loaded``, and each field's inferred type
    and stored ``column_name`` to ``schema``. Returns both.
    """
    files.require_absent(spark, output)
    header = read_first_line(spark, source)
    fields = sorted(_infer_types(spark, source, header).collect())
    names = list(_unique_column_names(field.header_name for field in fields))
    type_names = (
        field.inferred_type.replace("timestamp", "timestamp_ntz") for field in fields
    )
    schema = StructType(
        list(map(StructField, names, map(DataType.fromDDL, type_names)))
    )
    layout = FileLayout(
        schema, has_header=True, times=SPACE_SEPARATED_TIME_FORMAT, known_header=header
    )
    loaded = load_files(spark, source, f"{output}/loaded", layout)
    schema_df = create_small_table(
        spark,
        [(*field, name) for field, name in zip(fields, names)],
        "field_no int, header_name string, inferred_type string, column_name string",
    )
    return loaded, write_table(schema_df.coalesce(1), f"{output}/schema")


def describe_inferred(loaded: LoadedFiles, schema_df: DataFrame) -> DataFrame:
    """Profile each field from ``load_inferred``: row count, null count and type-specific stats."""
    column_types = dict(zip(loaded.layout.schema.names, loaded.layout.type_names))
    numeric_types = ("int", "bigint", "double")

    def build_measure(
        template: str, result_type: str, *input_types: str
    ) -> Callable[[str], Column]:
        def aggregate(name: str) -> Column:
            return expr(
                template.format(name)
                if column_types.get(name) in input_types
                else "NULL"
            )

        return lambda name: aggregate(name).cast(result_type)

    # If there are no fields, summarize `file_name` so that the result still has the right schema.
    summary_df = summarize_columns(
        loaded.records(),
        list(column_types) or ["file_name"],
        row_count=lambda _: count("*"),
        null_count=lambda name: count_if(isnull(name)),
        min_number=build_measure("min(`{}`)", "double", *numeric_types),
        max_number=build_measure("max(`{}`)", "double", *numeric_types),
        min_time=build_measure("min(`{}`)", "timestamp_ntz", "timestamp_ntz"),
        max_time=build_measure("max(`{}`)", "timestamp_ntz", "timestamp_ntz"),
        true_count=build_measure("sum(int(`{}`))", "long", "boolean"),
        max_length=build_measure("max(length(`{}`))", "int", "string"),
    )
    return (
        schema_df.join(summary_df, "column_name")
        .drop("column_name")
        .orderBy("field_no")
    )


def _infer_types(
    spark: SparkSession, source: str, header_line: str | None
) -> DataFrame:
    header = lit(header_line).cast("string")
    header_df = spark.range(1, numPartitions=1).select(posexplode(split_fields(header)))
    field_count = header_df.count()

    lines_df = read_lines(spark.read, source).where(
        ~col("is_first") & (col("raw_text") != header)
    )
    values_df = lines_df.select(split_fields(col("raw_text")).alias("fields")).select(
        posexplode(when(array_size("fields") == field_count, col("fields")))
    )
    value_types_df = values_df.where(col("col") != "").select(
        "pos", _narrowest_type_index(col("col")).alias("kind")
    )
    min_type, max_type = F.min("kind"), F.max("kind")
    common_types_df = value_types_df.groupBy("pos").agg(
        when((min_type == max_type) | (max_type <= _DOUBLE), max_type).alias("kind")
    )
    return header_df.join(common_types_df, "pos", "left").select(
        (col("pos") + 1).alias("field_no"),
        col("col").alias("header_name"),
        get(array_literal(_CANDIDATE_TYPES), coalesce("kind", lit(_STRING))).alias(
            "inferred_type"
        ),
    )


def _unique_column_names(headers: Iterable[str]) -> Iterator[str]:
    """Yield a normalized name per header, with a numeric suffix if it is duplicate or reserved."""
    used_names = set(RESERVED_NAMES)
    for field_no, header in enumerate(headers, 1):
        base = re.sub(r"\W", "_", column_name(header).casefold()) or f"field_{field_no}"
        candidates = itertools.chain(
            [base], (f"{base}_{suffix}" for suffix in itertools.count(2))
        )
        name = next(
            candidate for candidate in candidates if candidate not in used_names
        )
        used_names.add(name)
        yield name


def _narrowest_type_index(value: Column) -> Column:
    """Return the index in ``_CANDIDATE_TYPES`` of the first type that the value is valid for."""
    boolean_or_string = when(is_valid_for_type(value, "boolean"), _BOOLEAN).otherwise(
        _STRING
    )
    integral_type = when(is_valid_for_type(value, "int"), _INT).otherwise(_BIGINT)
    numeric_type = when(is_valid_for_type(value, "bigint"), integral_type).otherwise(
        _DOUBLE
    )
    # Fast path: most fields start with a letter and can skip the numeric and timestamp checks.
    return (
        when(F.ascii(value) > ord("9"), boolean_or_string)
        .when(is_valid_for_type(value, "double"), numeric_type)
        .when(is_valid_for_type(value, "timestamp_ntz"), _TIMESTAMP)
        .otherwise(_STRING)
    )
