"""Running user-supplied SQL against named DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_sql_chain(
    spark: SparkSession, tables: Mapping[str, DataFrame], statements: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Run named queries in order, and return their results under the same names.

    Each query can reference ``tables`` and earlier results. These names are scoped to the chain,
    so no session views are created or replaced. The results are lazy, and Spark optimises across
    the statements.
    """
    results: dict[str, DataFrame] = {}
    for name, statement in statements.items():
        results[name] = _run_sql_with_tables(spark, statement, {**tables, **results})
    return results


def _run_sql_with_tables(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    if not tables:
        return spark.sql(statement)
    placeholders = {f"table_{i}": df for i, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"`{_escape_braces(name.replace('`', '``'))}` AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, placeholders)
    )
    query = _escape_braces(statement.rstrip().rstrip(";"))
    return spark.sql(f"WITH {ctes} (\n{query}\n)", **placeholders)


def _escape_braces(text: str) -> str:
    """Escape braces in user input so ``spark.sql`` does not treat them as placeholders."""
    return text.replace("{", "{{").replace("}", "}}")
