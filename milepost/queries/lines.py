"""Queries over raw CSV files stored as a table with one row per line."""

from pyspark.sql import DataFrame, SparkSession

from milepost.plans.ingest import RAW_FILES, FileLayout, get_rejected_lines
from milepost.sources.tables import table_path, write_table
from milepost.sources.workspace import unique_path

_FIELD_PATTERN = '(?:[^",]|"[^"]*")*'
_QUOTED_FIELD_PATTERN = '"([^"]|"")*"'

# Splits a line into unquoted fields, or returns null if a quote is unclosed.
FIELDS_SQL = f"""
    CASE WHEN regexp_full_match(raw_text || ',', '(({_FIELD_PATTERN}),)+') THEN [
        if(regexp_full_match(field, '{_QUOTED_FIELD_PATTERN}'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(raw_text || ',', '({_FIELD_PATTERN}),', 1)
    ] END"""


def typed_value_sql(field: str, type_name: str, has_header: bool = True) -> str:
    """Build SQL that casts a field to the given Spark type, or to null if empty or invalid."""
    if type_name == "string":
        return f"nullif({field}, '')"
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    timestamp_pattern = (
        f"{date_pattern} {time_pattern}"
        if has_header
        else rf"{date_pattern}T{time_pattern}\.\d\d\d"
    )
    pattern, sql_type = {
        "int": (r"[+-]?\d+", "INT"),
        "bigint": (r"[+-]?\d+", "BIGINT"),
        "double": (r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", "DOUBLE"),
        "boolean": ("(?i)true|false", "BOOLEAN"),
        "timestamp_ntz": (timestamp_pattern, "TIMESTAMP"),
    }[type_name]
    value = f"try_cast({field} AS {sql_type})"
    in_range = f"isfinite({value})" if type_name == "double" else "true"
    return f"if(regexp_full_match({field}, '{pattern}') AND {in_range}, {value}, NULL)"


def validated_lines_sql(table: str, layout: FileLayout) -> str:
    """Build SQL that parses non-empty data lines into typed fields and any rejection ``reason``."""
    indexed_fields = list(enumerate(layout.schema, 1))
    typed_columns = ", ".join(
        f"{typed_value_sql(f'fields[{index}]', field.dataType.simpleString(), layout.has_header)}"
        f" AS {field.name}"
        for index, field in indexed_fields
    )
    bad_column_cases = " ".join(
        f"WHEN {field.name} IS NULL AND fields[{index}] <> '' THEN '{field.name}'"
        for index, field in indexed_fields
    )
    return f"""
        WITH cut AS (
            SELECT *, {FIELDS_SQL} AS fields FROM {table}
            WHERE raw_text <> '' AND NOT ({layout.has_header} AND line_no = 1)),
        typed AS (
            SELECT *, length(fields) IS DISTINCT FROM {len(indexed_fields)} AS is_misshapen, {typed_columns}
            FROM cut),
        blamed AS (
            SELECT *, CASE WHEN is_misshapen THEN NULL {bad_column_cases} END AS bad_column FROM typed)
        SELECT *,
            CASE WHEN is_misshapen THEN 'bad_shape' WHEN bad_column NOTNULL THEN 'bad_value' END
                AS reason
        FROM blamed"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw lines that cannot be loaded, with their location and rejection reason."""
    lines_df = spark.read.parquet(table_path(data_dir, "accident_lines"))
    return write_table(
        get_rejected_lines(lines_df, RAW_FILES), unique_path(spark, "quarantine")
    )


REJECTED_LINES_SQL = f"""
    SELECT line_id, file_name, line_no, reason, bad_column, raw_text
    FROM ({validated_lines_sql("accident_lines", RAW_FILES)}) WHERE reason IS NOT NULL"""
