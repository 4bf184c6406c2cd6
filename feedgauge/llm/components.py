"""Connected components over a distributed edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from feedgauge.llm.corpus import checkpoint_and_release_shuffles

LINKS_AT_ONCE = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node, given edges as two columns of long node ids.

    A root is the smallest node in its component. Each task contracts its edges into stars around
    the smallest reachable node, then pointer jumping links each node to its root's root, until
    only stars remain. Edges are partitioned by their larger endpoint to avoid skew on high-degree
    nodes. The number of iterations is logarithmic in the length of the longest path.
    """
    node_cols = edges_df.columns
    edges_df = edges_df.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    while True:
        partitioned_df = (
            edges_df.distinct().repartition("node").sortWithinPartitions("node", "root")
        )
        stars_df = checkpoint_and_release_shuffles(
            partitioned_df.mapInArrow(
                _contract_partition, "node long, root long"
            ).distinct()
        )
        occurrences_df = stars_df.select("node").union(
            stars_df.select("root").distinct()
        )
        if not occurrences_df.groupBy("node").count().filter(col("count") > 1).count():
            return stars_df
        # Checkpoint this side so adaptive query execution can split skewed roots in the join.
        parents_df = checkpoint_and_release_shuffles(
            stars_df.groupBy("node").agg(F.min("root")).toDF("root", "above")
        )
        joined_df = stars_df.join(parents_df, "root", "left")
        edges_df = joined_df.select("node", coalesce("above", "root").alias("root"))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(np.column_stack([batch["node"], batch["root"]]))
        if sum(map(len, buffer)) >= LINKS_AT_ONCE:
            yield _contract_edges(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _contract_edges(np.concatenate(buffer))


def _contract_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[non_roots], "root": nodes[parent[non_roots]]})
