"""Intermediate tables in the shared job folder, and connected components over them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from logtally.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared job folder and read it back.

    The written table cuts the lineage: a lost executor costs the tasks it ran, not the
    steps before them, and several readers share one computation.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of (node, parent) links by one link from each node to its smallest one."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = parent[up]
                x = up
            return x

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        links = [(x, r) for x in parent if (r := root(x)) != x]
        yield pa.record_batch([pa.array([x for x, _ in links], pa.int64()),
                               pa.array([r for _, r in links], pa.int64())], names=["node", "parent"])


def connected_components(links: DataFrame) -> DataFrame:
    """Group the ends of ``links`` (two bigint columns) into components.

    Returns (node, component_id) for every node but the smallest of its component, which
    is the component_id. Each batch of links is first reduced by union-find; then every
    node keeps its smallest neighbour as parent, hands its other neighbours to that
    parent, and follows its parent's parent, until all point at their root. No step
    gathers a component, so one component may hold any share of the nodes.
    """
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    pairs = (links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
             .mapInArrow(union_find, "node bigint, parent bigint"))
    edges = stored(pairs.withColumn("moved", F.lit(True)), "links")
    while not edges.where("moved").isEmpty():
        nearest = edges.groupBy("node").agg(F.min("parent").alias("parent"))
        above = nearest.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        raised = (nearest.join(above, "parent", "left")
                  .select("node", F.coalesce("grandparent", "parent").alias("parent"),
                          F.col("grandparent").isNotNull().alias("moved")))
        handed = (edges.select("node", F.col("parent").alias("other")).join(nearest, "node")
                  .where(F.col("other") != F.col("parent"))
                  .select(F.col("other").alias("node"), "parent", F.lit(True).alias("moved")))
        edges = stored(raised.unionByName(handed).groupBy("node", "parent").agg(F.max("moved").alias("moved")),
                       "links")
    return edges.select("node", F.col("parent").alias("component_id"))
