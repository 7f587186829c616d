"""Incremental updates of the cleaned table as new and corrected records are delivered.

Most imputation depends only on the record itself, but five columns are filled with their per-state
mode, which a delivery can change. The store therefore keeps the raw values of those five columns
along with their value counts. A refresh updates the counts and writes only the changed records.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import LongType, StructField, StructType

from milepost.cleaning import (
    DEFAULT_FILL_VALUES,
    STATE_MODE_FILL_COLUMNS,
    FillValues,
    clean,
)
from milepost.operators.counts import COUNT_COLUMN, AggregatedCounts, count_by
from milepost.operators.impute import fill_from_lookup, build_mode_lookup
from milepost.operators.joins import Lookup, broadcast_if_small
from milepost.operators.modes import value_counts
from milepost.operators.revisions import RevisedTable
from milepost.plans.upkeep import latest_deliveries
from milepost.schema import (
    ACCIDENT_SCHEMA,
    CLEAN_COLUMNS,
    DELIVERY_ORDER,
    FEED_SCHEMA,
    require_columns,
)
from milepost.sources.workspace import materialize, staged

_RAW_COLUMN_NAMES = {name: f"delivered_{name}" for name in STATE_MODE_FILL_COLUMNS}
_VERSION_COLUMNS = (*DELIVERY_ORDER, "refresh_no")
_STORE_SCHEMA = StructType(
    [
        *(FEED_SCHEMA[name] for name in (*CLEAN_COLUMNS, *DELIVERY_ORDER)),
        *(
            StructField(raw_name, FEED_SCHEMA[name].dataType)
            for name, raw_name in _RAW_COLUMN_NAMES.items()
        ),
        StructField("refresh_no", LongType()),
    ]
)
_COUNT_KEYS = ("state", *STATE_MODE_FILL_COLUMNS)
_COUNTS_SCHEMA = StructType(
    [
        *(ACCIDENT_SCHEMA[name] for name in _COUNT_KEYS),
        StructField(COUNT_COLUMN, LongType()),
    ]
)


class CleanedStore:
    """The persisted cleaned table, always equal to a full recompute from the latest raw records.

    Applying deliveries is idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = RevisedTable(spark, path, _STORE_SCHEMA, "id", _VERSION_COLUMNS)

    def create(self, accidents: DataFrame) -> None:
        """Initialize the table from raw records with unique ids. Any delivery supersedes them."""
        counts_df = materialize(_value_counts(accidents))
        self._table.create(
            _clean_records(accidents, _build_mode_lookup(counts_df)), summary=counts_df
        )

    def refresh(self, deliveries: DataFrame) -> DataFrame:
        """Upsert deliveries and re-impute existing records wherever a state's mode has changed.

        Returns the ``id`` and ``change_kind`` of each cleaned record that changed: ``added``,
        ``revised`` by a delivery, or ``refilled``. An interrupted refresh changes nothing.
        """
        with self._supersessions(deliveries) as (upserts_df, replaced_df):
            old_counts_df = self._table.read_summary(_COUNTS_SCHEMA)
            retractions_df = _value_counts(_restore_raw_values(replaced_df)).withColumn(
                COUNT_COLUMN, -col(COUNT_COLUMN)
            )
            partial_counts = AggregatedCounts(
                old_counts_df.union(retractions_df).union(_value_counts(upserts_df))
            )
            counts_df = materialize(
                count_by(partial_counts, _COUNT_KEYS).where(col(COUNT_COLUMN) > 0)
            )
            modes = _build_mode_lookup(counts_df)

            affected_df = self._refilled(_build_mode_lookup(old_counts_df), modes)
            with (
                staged(_clean_records(upserts_df, modes)) as revised_df,
                staged(
                    affected_df.join(upserts_df.select("id"), "id", "left_anti")
                ) as refilled_df,
            ):
                changes_df = revised_df.unionByName(
                    refilled_df, allowMissingColumns=True
                )
                refresh_no = lit(self._table.writes()).cast("long")
                self._table.merge(
                    changes_df.withColumn("refresh_no", refresh_no), summary=counts_df
                )
                return materialize(
                    _classify_changes(revised_df, replaced_df, refilled_df)
                )

    def read(self) -> DataFrame:
        """Read the cleaned accidents as of the last completed refresh."""
        return self._table.read().select(*CLEAN_COLUMNS)

    def read_described(self, changes_df: DataFrame) -> DataFrame:
        """Read the cleaned accidents with a refresh's ``change_kind`` (default ``unchanged``)."""
        annotated_df = self._table.read_with(changes_df).select(
            *CLEAN_COLUMNS, "change_kind"
        )
        return annotated_df.fillna("unchanged", "change_kind")

    @contextmanager
    def _supersessions(
        self, deliveries: DataFrame
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the deliveries newer than the stored version, and the stored rows they replace."""
        with (
            staged(
                latest_deliveries(require_columns(deliveries, FEED_SCHEMA))
            ) as latest_df,
            staged(self._table.read_matching(latest_df)) as stored_df,
        ):
            version = struct(*DELIVERY_ORDER)
            versions_df = stored_df.select("id", version.alias("known"))
            stale_ids = materialize(
                latest_df.join(versions_df, "id")
                .where(version <= versions_df.known)
                .select("id")
            )
            stale_ids = broadcast_if_small(stale_ids)
            yield latest_df.join(stale_ids, "id", "left_anti"), stored_df.join(
                stale_ids, "id", "left_anti"
            )

    def _refilled(self, old_modes: Lookup, new_modes: Lookup) -> DataFrame:
        """Re-impute stored rows and return those that changed. The table scan is skipped if no
        state's modes have changed."""
        mode_diff_df = old_modes.rows.exceptAll(new_modes.rows).union(
            new_modes.rows.exceptAll(old_modes.rows)
        )
        changed_states = materialize(mode_diff_df.select("state").distinct())
        stored_df = self._table.read().where(lit(not changed_states.isEmpty()))
        location = struct(*STATE_MODE_FILL_COLUMNS)
        affected_df = Lookup.measure(changed_states, ["state"]).attach(
            stored_df, "inner"
        )
        filled_df = fill_from_lookup(
            _restore_raw_values(affected_df.withColumn("before", location)), new_modes
        )
        return filled_df.where(~location.eqNullSafe(col("before"))).drop("before")


def _classify_changes(
    revised_df: DataFrame, replaced_df: DataFrame, refilled_df: DataFrame
) -> DataFrame:
    record = struct(*CLEAN_COLUMNS)
    joined_df = revised_df.join(
        replaced_df.select("id", record.alias("before")), "id", "left"
    )
    change_kind = (
        when(isnull("before"), "added").otherwise("revised").alias("change_kind")
    )
    changed_df = joined_df.where(~record.eqNullSafe(col("before"))).select(
        "id", change_kind
    )
    return changed_df.union(refilled_df.select("id", lit("refilled")))


def _value_counts(df: DataFrame) -> DataFrame:
    return value_counts(
        df.where(isnotnull("state")), STATE_MODE_FILL_COLUMNS, ["state"]
    )


def _build_mode_lookup(counts_df: DataFrame) -> Lookup:
    return build_mode_lookup(
        AggregatedCounts(counts_df), STATE_MODE_FILL_COLUMNS, ["state"]
    )


def _clean_records(df: DataFrame, modes: Lookup) -> DataFrame:
    raw_columns = {raw_name: col(name) for name, raw_name in _RAW_COLUMN_NAMES.items()}
    return clean(df.withColumns(raw_columns), FillValues(DEFAULT_FILL_VALUES, modes))


def _restore_raw_values(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: col(raw_name) for name, raw_name in _RAW_COLUMN_NAMES.items()}
    )
