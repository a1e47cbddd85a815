"""Compute connected components of an arbitrary graph by repeated contraction.

Each task runs union-find on its own edges and labels each local component with a random member node. A node seen by
several tasks produces edges between its labels, and those edges form the next, much smaller graph.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tillcast.llm.arrays import mix64
from tillcast.operators.lookups import salted_join
from tillcast.operators.staging import pin
from tillcast.session import TASK_ROWS


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. On entry and exit, ``roots`` maps every element to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _label_local_components(edges: pa.Table, level: int) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["left"].to_numpy(), edges["right"].to_numpy()])
    _, first_indices, local_ids = np.unique(
        mix64(mix64(endpoints) + np.uint64(level)),
        return_index=True,
        return_inverse=True,
    )
    roots = np.arange(len(first_indices))
    union_sets(roots, *np.split(local_ids, 2))
    return pa.record_batch(
        {"node": endpoints[first_indices], "name": endpoints[first_indices[roots]]}
    )


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Map each ``node`` in ``edges`` to a ``component``, identified by an arbitrary member node.

    ``edges`` must have ``left`` and ``right`` columns of type long.
    """
    edges, rows_per_task = pin(edges.select("left", "right")), TASK_ROWS.of(
        edges.sparkSession
    )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= rows_per_task:
                yield _label_local_components(pa.Table.from_batches(buffer), level)
                buffer = []
        if buffer:
            yield _label_local_components(pa.Table.from_batches(buffer), level)

    num_partitions = max(math.ceil(edges.count() / rows_per_task), 1)
    labels = edges.coalesce(num_partitions).mapInArrow(
        label_partition, "node long, name long"
    )
    if num_partitions == 1:
        return pin(labels.withColumnRenamed("name", "component"))

    # A node has one row per task that saw it, regardless of its degree.
    labels = pin(labels)
    min_labels = pin(labels.groupBy("node").agg(F.min("name").alias("chosen")))
    label_edges = (
        labels.join(min_labels, "node")
        .filter("name <> chosen")
        .select("chosen", "name")
        .distinct()
    )
    label_components = connected_components(
        label_edges.toDF("left", "right"), level + 1
    ).withColumnRenamed("node", "chosen")
    component = coalesce("component", "chosen").alias("component")
    return salted_join(min_labels, label_components, ["chosen"], "left").select(
        "node", component
    )


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum of ``value_col`` over each node's connected component, including itself.

    ``nodes`` must be materialized and have one row per ``node``.
    """
    connected_nodes = pin(
        nodes.select("node", value_col).join(connected_components(edges), "node")
    )
    minima = connected_nodes.groupBy("component").agg(
        F.min(value_col).alias(output_col), count("*").alias("members")
    )
    node_minima = salted_join(
        connected_nodes, minima, ["component"], key_count="members"
    ).select("node", output_col)
    return nodes.join(node_minima, "node", "left").withColumn(
        output_col, coalesce(output_col, value_col)
    )
