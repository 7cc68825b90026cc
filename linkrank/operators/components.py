"""Connected components of an undirected graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank import session

#: Links for one task to hold.  A few links are not spread over all shuffle
#: partitions, where each round would leave a small file for every task.
LINKS_PER_TASK = 1 << 20


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each node of ``edges`` can reach: columns node and component.

    Edges go both ways; repeated edges and self-loops change nothing, and nodes
    that only have self-loops are left out.  Each round links every node's
    neighbours to the smallest of them (first the larger neighbours, then the
    smaller ones), which halves long paths, and is checkpointed.  Only minima
    are gathered per node, so a hub does not fill a task.
    """
    session.checkpoint_dir(edges.sparkSession)
    ends = F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi")
    edges = edges.where(F.col(a) != F.col(b)).select(*ends).distinct().checkpoint()
    before = _signature(edges)
    while before[0]:
        tasks = max(edges.sparkSession.sparkContext.defaultParallelism, before[0] // LINKS_PER_TASK + 1)
        edges = edges.coalesce(tasks)
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).coalesce(tasks).distinct().coalesce(tasks)
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").select(F.explode(F.array(F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
        edges = small.select("e.hi", "e.lo").where("hi <> lo").coalesce(tasks).distinct().coalesce(tasks).checkpoint()
        after = _signature(edges)
        if after == before:
            break
        before = after
    stars = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return stars.union(edges.select("lo", "lo").distinct())
