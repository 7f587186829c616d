"""Distributed connected components for graphs of any size.

Each task first contracts its partition of the edges into stars. Components that span partitions
are then merged by alternating large-star and small-star steps (Kiveris et al., 2014).
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
)

from milepost.llm.skew import attach
from milepost.sources.tables import write_table
from milepost.sources.workspace import materialize, scratch_folder

LINKS_PER_TASK = 1_000_000


def connected_components(
    input_edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has two long columns. Edges are repartitioned evenly regardless of their nodes.
    Every step is checkpointed to shared storage, so losing an executor only repeats one step.
    """
    with scratch_folder(input_edges.sparkSession) as checkpoint_dir:
        paths = (f"{checkpoint_dir}/{step}" for step in itertools.count())
        edges = write_table(_orient_edges(input_edges), next(paths))
        while True:
            partitioned = edges.repartition(
                max(1, math.ceil(edges.count() / edges_per_task))
            )
            edges = write_table(
                partitioned.mapInArrow(_compute_local_components, edges.schema),
                next(paths),
            )
            if _is_star_forest(edges):
                return materialize(edges)
            edges = write_table(_large_star(edges), next(paths))
            edges = write_table(_small_star(edges), next(paths))


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` to the nodes, dropping components that represent a single row.

    ``nodes`` has a unique ``node``, the number of rows it represents (``copies``) and their
    minimum ID (``first_id``). The component ID is the minimum ID across all rows in the component.
    """
    with_roots = attach(nodes, connected_components(edges), ["node"], "node")
    with_roots = with_roots.withColumn("root", coalesce("root", "node"))
    components = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("rows")
    )
    multi_row_components = components.where(col("rows") > 1).drop("rows")
    return attach(with_roots, multi_row_components, ["root"], "node", "inner")


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Find, in memory, the smallest node connected to each node from 0 to ``num_nodes - 1``."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parent


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    oriented = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    return oriented.where(col("node") != col("root"))


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if endpoints:
        nodes, node_idx = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *node_idx.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _is_star_forest(edges: DataFrame) -> bool:
    roles = edges.select("node", lit(False).alias("is_root")).union(
        edges.select("root", lit(True))
    )
    star_count = count_if(~col("is_root")) + F.max("is_root").cast("int")
    return (
        roles.groupBy("node")
        .agg(star_count.alias("places"))
        .where("places > 1")
        .count()
        == 0
    )


def _with_min_neighbour(edges: DataFrame, join_key: str, spread_by: str) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF(join_key, "lowest")
    return attach(edges, min_neighbours, [join_key], spread_by)


def _large_star(edges: DataFrame) -> DataFrame:
    joined = _with_min_neighbour(edges, "root", spread_by="node")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = _with_min_neighbour(edges, "node", spread_by="root")
    return _orient_edges(
        joined.select(explode(array("node", "root")), "lowest")
    ).distinct()
