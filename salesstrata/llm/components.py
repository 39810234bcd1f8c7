"""Connected components of an edge table, with every step a join or an aggregation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstrata.llm.storage import stored


def smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the edges and the smallest node it is connected with over them."""
    nodes, number = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = number[: len(a)], number[len(a) :]
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(further := root[root], root):
            root = further
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
    return nodes, nodes[root]


def contracted(batches):
    """The edges of one partition as stars, which takes no more rows than it has nodes."""
    pairs = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches]
    if pairs:
        nodes, smallest = smallest_linked(*(np.concatenate(side) for side in zip(*pairs)))
        moved = nodes != smallest
        yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(smallest[moved])], names=["a", "b"])


def settled(edges: DataFrame) -> bool:
    """Whether every node is either the centre of a star or has one edge, to a centre."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("upward")).unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("upward")))
    nodes = ends.groupBy("node").agg(F.sum("upward").alias("upward"), F.count("*").alias("edges"))
    return nodes.where("upward > 0 AND edges > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node each node is linked with, over any number of edges: (node, component).

    edges: a, b (long). Every partition first replaces its own edges by stars. Then two contractions
    alternate until only stars are left: every node hands its larger neighbours, then its smaller
    ones, to its smallest neighbour. Nodes without an edge to another node are not in the result.
    """
    edges = stored(edges.where("a != b").mapInArrow(contracted, "a long, b long").distinct())
    while not settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.unionByName(smallest.select("a", F.col("least").alias("b"))).where("a != b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
