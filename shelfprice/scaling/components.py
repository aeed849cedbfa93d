"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never grows,
and the number of iterations scales with the logarithm of a component's size, not with its diameter.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.workspace import materialize

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edge_list: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return (`node`, `root`) for the graph whose edges are the two columns of `edge_list`.

    The root is the smallest node in the component and has no row of its own.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    ).filter("node <> root")
    edges = materialize(edges)
    # Paths are compressed per chunk, so small partitions would cost extra iterations. The edge count never grows.
    num_partitions = max(1, math.ceil(edges.count() / chunk_size))
    while True:
        contracted = (
            edges.distinct()
            .coalesce(num_partitions)
            .mapInArrow(
                partial(_contract_partition, chunk_size=chunk_size), edges.schema
            )
        )
        edges = materialize(contracted)
        if num_partitions == 1 or _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    child_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    edges_with_min = lookup_join(edges, _find_min_neighbours(edges), ["node"])
    return edges_with_min.select(
        child_node.alias("node"), F.col("lowest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either is a root or points to exactly one root."""
    node_occurrences = edges.select("node").union(edges.select("root").distinct())
    return node_occurrences.groupBy("node").count().filter("count > 1").isEmpty()


def _contract_partition(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Compress paths within bounded chunks of a partition's edges to reduce the number of iterations."""
    chunk, edge_count = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            chunk.append(batch.slice(start, chunk_size))
            edge_count += chunk[-1].num_rows
            if edge_count >= chunk_size:
                yield _contract_to_stars(pa.concat_batches(chunk))
                chunk, edge_count = [], 0
    if chunk:
        yield _contract_to_stars(pa.concat_batches(chunk))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Replace each connected component of `edges` with a star rooted at its smallest node."""
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    left, right = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(leaves), nodes.take(roots[leaves])], schema=edges.schema
    )
