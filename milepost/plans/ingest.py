"""Ingestion of CSV files that may contain malformed records.

Each line is one record. A line is accepted if it is valid UTF-8, its quotes are closed and it has
exactly the declared fields, each empty or valid for its type. Any other line is quarantined with a
reason and never fails the job. Files are read and parsed once, and a single write stores all lines.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    expr,
    from_csv,
    get,
    inline,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StringType, StructType

from milepost.functions.arrays import array_literal
from milepost.functions.csv_fields import (
    ISO_TIME_FORMAT,
    SPACE_SEPARATED_TIME_FORMAT,
    TimeFormat,
    is_valid_for_type,
    prevalidate_line,
    split_fields,
)
from milepost.schema import ACCIDENT_SCHEMA, EXPORT_SCHEMA
from milepost.sources.csv_tables import DIALECT
from milepost.sources.lines import POSITION_COLUMNS, read_lines, with_line_numbers
from milepost.sources.tables import write_table

log = logging.getLogger(__name__)

# Values of `status`, the partition column of the output.
ACCEPTED = "accepted"
SET_ASIDE = "set_aside"

# Values of `reason`. Headers and empty lines are only skipped; the others mark malformed lines.
HEADER = "header"
EMPTY = "empty"
BAD_ENCODING = "bad_encoding"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"

# Metadata columns stored for every line, alongside its typed fields.
_LINE_COLUMNS = {
    **POSITION_COLUMNS,
    "status": "string",
    "reason": "string",
    "bad_column": "string",
    "raw_text": "string",
}

_UNPARSED = "_unparsed"

RESERVED_NAMES = frozenset([*_LINE_COLUMNS, _UNPARSED])


@dataclass(frozen=True)
class FileLayout:
    """A CSV layout: the schema, whether line 1 is a header, and the timestamp format.

    Any later line that equals ``known_header`` is also skipped as a header.
    """

    schema: StructType
    has_header: bool
    times: TimeFormat
    known_header: str | None = None

    def __post_init__(self) -> None:
        if conflicts := RESERVED_NAMES.intersection(self.schema.names):
            raise ValueError(
                f"Rename these fields, as loading uses their names: {sorted(conflicts)}"
            )

    @property
    def type_names(self) -> list[str]:
        """The Spark SQL type name of each field."""
        return [field.dataType.simpleString() for field in self.schema]


RAW_FILES = FileLayout(
    ACCIDENT_SCHEMA, has_header=True, times=SPACE_SEPARATED_TIME_FORMAT
)
ARCHIVE_FILES = FileLayout(EXPORT_SCHEMA, has_header=False, times=ISO_TIME_FORMAT)


def validate_lines(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse and validate lines that have ``raw_text`` and ``is_first`` columns.

    Returns the other input columns, ``status``, ``reason``, the first invalid field as
    ``bad_column``, and the layout's typed fields. ``raw_text`` is null for accepted lines.
    """
    passthrough_columns = [
        name for name in lines_df.columns if name not in ("raw_text", "is_first")
    ]
    text = col("raw_text")
    is_header = (col("is_first") & layout.has_header) | text.eqNullSafe(
        layout.known_header
    )
    is_valid = (
        isnotnull("_record") & isnull(f"_record.{_UNPARSED}") & ~_has_overflow(layout)
    )
    reason = (
        when(is_header, HEADER)
        # In a single-column file, an empty line is a record with a null value.
        .when((text == "") & (len(layout.schema) != 1), EMPTY)
        .when(~is_valid_utf8(text), BAD_ENCODING)
        .when(is_valid, None)
        .when(array_size(split_fields(text)) == len(layout.schema), BAD_VALUE)
        .otherwise(BAD_SHAPE)
    )
    parsed_df = (
        lines_df.withColumn(
            "_regular", prevalidate_line(text, layout.type_names, layout.times)
        )
        .withColumn("_record", _parse(col("_regular"), layout))
        .withColumn("reason", reason)
    )
    return parsed_df.select(
        *passthrough_columns,
        when(isnull("reason"), ACCEPTED).otherwise(SET_ASIDE).alias("status"),
        "reason",
        when(col("reason") == BAD_VALUE, _first_invalid_column(text, layout)).alias(
            "bad_column"
        ),
        when(isnotnull("reason"), make_valid_utf8(text)).alias("raw_text"),
        "_record.*",
    ).drop(_UNPARSED)


def is_rejected() -> Column:
    """Return a predicate matching lines that validation rejected, not accepted or skipped."""
    return col("reason").isin(BAD_ENCODING, BAD_SHAPE, BAD_VALUE)


def get_rejected_lines(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Return the rejected lines with ``reason`` and ``bad_column``. Requires ``line_no``."""
    validated_df = validate_lines(
        lines_df.withColumn("is_first", col("line_no") == 1), layout
    )
    columns = [
        *(name for name in lines_df.columns if name != "raw_text"),
        "reason",
        "bad_column",
    ]
    # Avoid a filter: predicate pushdown would make Spark parse each line several times.
    return validated_df.select(
        inline(when(is_rejected(), array(struct(*columns, "raw_text"))))
    )


@dataclass(frozen=True)
class LoadedFiles:
    """Ingestion output: typed records in ``status=accepted``, the rest in ``status=set_aside``."""

    spark: SparkSession
    path: str
    layout: FileLayout = RAW_FILES

    def records(self) -> DataFrame:
        """Return the typed records, with the source ``file_name`` as the first column."""
        return self._with_status(ACCEPTED).select(
            "file_name", *self.layout.schema.names
        )

    def rejected(self) -> DataFrame:
        """Return the malformed lines with their location, rejection reason and raw text."""
        rejected_df = self._with_status(SET_ASIDE).where(is_rejected())
        return with_line_numbers(rejected_df, self._lines()).select(
            "file_name", "file_path", "line_no", "reason", "bad_column", "raw_text"
        )

    def counts_by_file(self) -> DataFrame:
        """Count ``accepted_rows`` and ``rejected_rows`` for every file that has either."""
        is_accepted = col("status") == ACCEPTED
        return (
            self._lines()
            .where(is_accepted | is_rejected())
            .groupBy("file_name")
            .agg(
                count_if(is_accepted).alias("accepted_rows"),
                count_if(is_rejected()).alias("rejected_rows"),
            )
        )

    def unexpected_headers(self) -> DataFrame:
        """Return the files whose ``header`` does not match the schema's column names and order."""
        names = transform(split_fields(col("raw_text")), _column_name)
        matches_schema = names.eqNullSafe(array_literal(self.layout.schema.names))
        is_known_header = col("raw_text").eqNullSafe(self.layout.known_header)
        return (
            self._with_status(SET_ASIDE)
            .where((col("reason") == HEADER) & ~matches_schema & ~is_known_header)
            .select("file_name", col("raw_text").alias("header"))
        )

    def _with_status(self, status: str) -> DataFrame:
        return self._lines().where(col("status") == status)

    def _lines(self) -> DataFrame:
        metadata_ddl = ", ".join(map(" ".join, _LINE_COLUMNS.items()))
        schema = StructType([*StructType.fromDDL(metadata_ddl), *self.layout.schema])
        return self.spark.read.schema(schema).parquet(self.path)


def load_files(
    spark: SparkSession, source: str, target: str, layout: FileLayout = RAW_FILES
) -> LoadedFiles:
    """Load the CSV files under ``source`` into the new directory ``target``.

    Fields are mapped by position, so a header that does not match the schema logs a warning.
    """
    write_table(
        validate_lines(read_lines(spark.read, source), layout), target, ["status"]
    )
    loaded = LoadedFiles(spark, target, layout)
    if layout.has_header:
        count, example = (
            loaded.unexpected_headers().agg(F.count("*"), F.min("file_name")).first()
        )
        if count:
            log.warning(
                "%d header(s) differ from the declared columns, as in %s",
                count,
                example,
            )
    return loaded


def _parse(line: Column, layout: FileLayout) -> Column:
    """Parse a prevalidated line into a struct of typed fields. Returns null for a null line."""
    options = {
        **DIALECT,
        "timestampNTZFormat": layout.times.pattern,
        "columnNameOfCorruptRecord": _UNPARSED,
    }
    schema_ddl = StructType([*layout.schema]).add(_UNPARSED, StringType()).toDDL()
    # On null input, Spark's generated code for from_csv can parse the previous line again.
    return when(isnotnull(line), from_csv(line, schema_ddl, options))


def _has_overflow(layout: FileLayout) -> Column:
    """Check whether any double field of the parsed record overflowed to infinity."""
    column_types = zip(layout.schema.names, layout.type_names)
    abs_exprs = "".join(
        f", abs(_record.`{name}`)" for name, dtype in column_types if dtype == "double"
    )
    return expr(f"greatest(0, 0{abs_exprs})") == math.inf


def _first_invalid_column(line: Column, layout: FileLayout) -> Column:
    """Return the name of the first field invalid for its type. Only runs on malformed lines."""

    def is_invalid(value: Column, field_type: Column) -> Column:
        type_checks = [
            when(
                field_type == type_name,
                ~is_valid_for_type(value, type_name, layout.times),
            )
            for type_name in dict.fromkeys(layout.type_names)
        ]
        return (value != "") & coalesce(*type_checks, lit(False))

    invalid_flags = zip_with(
        split_fields(line), array_literal(layout.type_names), is_invalid
    )
    index = array_position(invalid_flags, True).cast("int") - 1
    return get(array_literal(layout.schema.names), index)


def _column_name(header: Column) -> Column:
    """Normalize a header like ``milepost.schema.column_name``, as a Column expression."""
    normalized = replace(lower(header), lit("%"), lit("pct"))
    return regexp_replace(normalized, r"\((\w+)\)", "_$1")
