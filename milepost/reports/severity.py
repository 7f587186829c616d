"""Accident reports by severity and road feature."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when

from milepost.functions.numbers import percent_to_one_decimal
from milepost.operators.counts import (
    COUNT_COLUMN,
    Countable,
    count_by,
    count_where,
    grand_total,
    descending_order,
)
from milepost.operators.summaries import summarize_columns
from milepost.schema import HIGHEST_SEVERITY, ROAD_FLAGS, SEVERITY_LEVELS


def is_severe() -> Column:
    """Check whether an accident has the highest severity."""
    return col("severity") == HIGHEST_SEVERITY


def severity_level_counts(accidents: Countable) -> dict[str, Column]:
    """Build one count aggregate per severity level, named ``severity_1`` to ``severity_4``."""
    return {
        f"severity_{level}": count_where(accidents, col("severity") == level)
        for level in SEVERITY_LEVELS
    }


def count_by_severity(accidents: Countable) -> DataFrame:
    """Count accidents per severity."""
    return count_by(accidents, ["severity"])


def share_by_severity(accidents: Countable) -> DataFrame:
    """Return each severity's percentage of accidents to one decimal place, in descending order."""
    counts = count_by_severity(accidents)
    shares = counts.withColumn(
        "percentage", percent_to_one_decimal(col(COUNT_COLUMN), grand_total(counts))
    )
    return shares.orderBy(descending_order(["severity"], "percentage"))


def count_by_tmc(accidents: Countable) -> DataFrame:
    """Count accidents per Traffic Message Channel (TMC) code."""
    return count_by(accidents, ["tmc"])


def road_factor_counts(accidents: DataFrame) -> DataFrame:
    """Count accidents near each road feature. A record can match several features, or none."""
    return summarize_columns(
        accidents, ROAD_FLAGS, label="factor", accident_count=count_if
    )


def road_factor_severity(accidents: DataFrame) -> DataFrame:
    """Return the accident count and mean severity with and without each road feature.

    Accidents with a null severity are excluded.
    """

    def severity_if(flag: str, value: bool) -> Column:
        return when(col(flag) == value, col("severity"))

    return summarize_columns(
        accidents,
        ROAD_FLAGS,
        label="factor",
        count_with=lambda flag: count(severity_if(flag, True)),
        mean_severity_with=lambda flag: avg(severity_if(flag, True)),
        count_without=lambda flag: count(severity_if(flag, False)),
        mean_severity_without=lambda flag: avg(severity_if(flag, False)),
    )
