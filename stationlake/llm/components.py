"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.joins import broadcast_if_small
from stationlake.session import checkpoint_dir, cut_lineage


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the session's checkpoint folder and read it back.

    Spark then knows its size from its files. A checkpoint keeps the size that was
    estimated from its inputs', which multiply with every join until, in a loop,
    the numbers take longer to multiply than the data to read."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge's first end with the smallest node it is joined to.

    Written out first, so that a join with it can broadcast it where it is small
    and Spark can split the edges of a node that has very many of them where not."""
    return broadcast_if_small(cut_lineage(edges.groupBy("a").agg(F.min("b").alias("low"))))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    low = _nearest(edges)
    moved = edges.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """The component of each node of an undirected graph.

    ``edges`` has two whole-number columns ``a`` and ``b``; repeated edges,
    loops and either direction are allowed, rows with a null are ignored. The
    result has one row for each node that has an edge to another one: ``node``
    and ``root``, the smallest node of its component.

    Large stars and small stars take turns until nothing changes, each turn
    with sums by key and joins only, so a node with very many edges is combined
    before the shuffle and no task holds a component. Each turn's edges are
    written to the session's checkpoint folder.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state or not seen[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = seen
        edges = stored(_small_star(_large_star(edges)).distinct())
