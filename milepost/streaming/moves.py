"""Compute per-group count deltas as streaming revisions move accidents between groups.

The state store holds the latest version and group of each id. Python call overhead far exceeds the
cost of processing one id, so state is sharded by id hash. A micro-batch reads only the shards that
contain its ids.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from milepost.operators.counts import COUNT_COLUMN

STATE_SHARDS = 4_096

_VERSION_COLUMNS = ["received", "delivery_id", "group"]
_VERSION_SCHEMA = "received long, delivery_id long, group string"
_SHARD_STATE_SCHEMA = (
    "id array<string>, received array<long>, delivery array<long>, group array<string>"
)


def compute_group_deltas(
    feed: DataFrame, keys: Sequence[str], shards: int = STATE_SHARDS
) -> DataFrame:
    """Return count deltas by ``keys``: +1 for the group of an accident's latest delivery and -1
    for its previous group. Stale and duplicate deliveries are ignored.

    Each shard is read and written in full, so size ``shards`` for at most tens of thousands of
    ids per shard. The shard count must not change when a job restarts.
    """
    since_epoch = col("received_at") - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    versions = feed.select(
        "id",
        (since_epoch.cast("decimal(19, 6)") * 1_000_000).cast("long").alias("received"),
        "delivery_id",
        to_json(struct(*keys)).alias("group"),
    )
    deltas = (
        versions.mapInPandas(_keep_latest_locally, f"id string, {_VERSION_SCHEMA}")
        .withColumn("shard", pmod(xxhash64("id"), lit(shards)))
        .groupBy("shard")
        .applyInPandasWithState(
            _update_shard_state,
            "group string, step long",
            _SHARD_STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    group = from_json("group", feed.select(*keys).schema).alias("group")
    return deltas.select(group, col("step").alias(COUNT_COLUMN)).select(
        "group.*", COUNT_COLUMN
    )


def _keep_latest_locally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest delivery per id in each batch, to limit shuffle skew from hot ids."""
    return (
        batch.sort_values(_VERSION_COLUMNS[:2]).drop_duplicates("id", keep="last")
        for batch in batches
    )


def _update_shard_state(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Apply a micro-batch's deliveries to one shard's state and emit the net delta per group."""
    ids, *version_columns = state.getOption or ([], [], [], [])
    latest_by_id = dict(zip(ids, zip(*version_columns)))
    deltas = Counter()
    for batch in batches:
        incoming_versions = zip(*(batch[name].tolist() for name in _VERSION_COLUMNS))
        for accident_id, version in zip(batch["id"].tolist(), incoming_versions):
            previous_version = latest_by_id.get(accident_id)
            if previous_version is None or version > previous_version:
                latest_by_id[accident_id] = version
                deltas[version[-1]] += 1
                if previous_version:
                    deltas[previous_version[-1]] -= 1
    if deltas:
        state.update((list(latest_by_id), *map(list, zip(*latest_by_id.values()))))
        yield pd.DataFrame({"group": list(deltas), "step": list(deltas.values())})
