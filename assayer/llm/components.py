"""Distributed connected components, computed without collecting edges to the driver."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct

from assayer.functions.joins import salted_join
from assayer.sources.scratch import checkpointed

_STAR_EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return (node, root) for each non-root node, where root is the smallest node in its component.

    `edges` must have two non-null integer columns and is read twice. Each task contracts its
    partition into star graphs. While stars from different partitions overlap, pointer jumping moves
    each node to its root's root, and multiple roots of the same node are merged. Roots are always
    salted when used as a shuffle key, so components can be arbitrarily large.
    """
    n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    stars = checkpointed(
        edges.repartition(n_tasks).mapInArrow(_contract_edges, _STAR_EDGE_SCHEMA)
    )
    while n_tasks > 1:
        parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "higher")
        joined = checkpointed(salted_join(stars, parents, ["root"], "left"))
        if not joined.agg(
            count("higher") + count("node") - count_distinct("node")
        ).first()[0]:
            break
        relabeled = joined.select("node", coalesce("higher", "root")).repartition(
            n_tasks, "node"
        )
        stars = checkpointed(relabeled.mapInArrow(_contract_edges, _STAR_EDGE_SCHEMA))
    return stars


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch[0].to_numpy(), batch[1].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, (left, right) = np.unique(
        np.hstack(endpoints, dtype=np.int64), return_inverse=True
    )
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    is_leaf = root != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})
