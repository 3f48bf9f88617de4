"""Connected components for graphs of any size and diameter.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), which never increase the edge count and shorten long paths geometrically.
Between iterations, each task also contracts the edges in its partition, in bounded chunks.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from emberlog.operators.joins import lookup_join
from emberlog.plans.lineage import materialize
from emberlog.plans.shipping import ship_library
from emberlog.plans.skew import get_slice_rows

_ARROW_BATCHES_PER_CONTRACTION = 100
_SLICES_PER_TASK = 30


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected edge list with two columns of the same type.

    The result maps each `node` to `root`, the smallest node in its component. Roots and isolated
    nodes have no row of their own.
    """
    contracted = _contract(_orient_edges(edges))
    while not _is_star_forest(contracted):
        contracted = _contract(_small_star(materialize(_large_star(contracted))))
    return contracted


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from its larger endpoint `node` to its smaller `root`, dropping self-loops and duplicates."""
    endpoints = edges.columns
    directed = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    return directed.filter(col("node") != col("root")).distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    smallest = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, smallest, ["root"], "left")
    return _orient_edges(
        joined.select("node", coalesce("smallest", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smallest = _smallest_neighbours(edges)
    neighbours = lookup_join(edges, smallest, ["node"]).select("root", "smallest")
    return _orient_edges(neighbours.union(smallest))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter((col("points") == 1) & (col("edges") > 1)).isEmpty()


def _contract(edges: DataFrame) -> DataFrame:
    """Contract edges per partition, coalescing first because fuller partitions need fewer iterations."""
    ship_library()
    materialized = materialize(edges)
    coalesced = materialized.coalesce(
        1
        + materialized.count()
        // (_SLICES_PER_TASK * get_slice_rows(edges.sparkSession))
    )
    return materialize(coalesced.mapInArrow(_contract_batches, edges.schema))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _ARROW_BATCHES_PER_CONTRACTION)):
        yield _to_star_forest(pa.concat_batches(chunk))


def _to_star_forest(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Rewrite a batch of edges so that each non-root node points to the smallest node in its component."""
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    endpoints = np.array(
        [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
    )
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    star_edges = pa.record_batch({"node": nodes, "root": nodes.take(roots)})
    return star_edges.filter(roots != np.arange(len(nodes)))
