"""Structural graph operators over an edge frame ``src, dst`` (a multiset).

Every operator is a declarative aggregation, so Spark computes partial
aggregates before each shuffle: a hub source or a hot target is combined
map-side and never sends its raw edges to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def vertex_set(edges: DataFrame) -> DataFrame:
    """Every distinct node that is a source or a target: ``node``."""
    return (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
    )


def vertex_count(edges: DataFrame) -> DataFrame:
    """Exact number of distinct endpoints: one row ``n``."""
    return vertex_set(edges).agg(F.count(F.lit(1)).alias("n"))


def approx_vertex_count(edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the endpoint count: one row ``n_estimate``."""
    return (
        edges.select(F.explode(F.array("src", "dst")).alias("node"))
        .agg(F.approx_count_distinct("node", rsd).alias("n_estimate"))
    )


def edge_pairs(edges: DataFrame) -> DataFrame:
    """Distinct ``src, dst`` pairs with their number of ``copies``."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Out-links per source with multiplicity: ``node, out_degree``."""
    return edges.groupBy(F.col("src").alias("node")).agg(
        F.count(F.lit(1)).alias("out_degree")
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Both degrees of every endpoint in one shuffle: ``node, out_degree, in_degree``."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    ).select("e.*")
    return ends.groupBy("node").agg(
        F.sum("o").cast("bigint").alias("out_degree"),
        F.sum("i").cast("bigint").alias("in_degree"),
    )


def in_degrees(edges: DataFrame) -> DataFrame:
    """In-links per endpoint with multiplicity, 0 for pure sources: ``node, in_degree``."""
    return degrees(edges).select("node", "in_degree")


def degree_distribution(edges: DataFrame) -> DataFrame:
    """How many nodes have each degree: ``direction, degree, nodes``."""
    d = degrees(edges)
    both = d.select(
        F.explode(
            F.array(
                F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
                F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
            )
        ).alias("x")
    ).select("x.*")
    return both.groupBy("direction", "degree").agg(F.count(F.lit(1)).alias("nodes"))


def dangling_nodes(edges: DataFrame) -> DataFrame:
    """Targets that are never a source, with their in-degree: ``node, in_degree``."""
    d = degrees(edges)
    return d.filter(F.col("out_degree") == 0).select("node", "in_degree")


def adjacency_lists(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Targets per source, repeats kept, sorted by code point: ``keys..., node, links``.

    Repeated edges are counted before the shuffle, so a hub's row is built
    from its distinct targets and expanded only at the end.
    """
    pairs = edges.groupBy(*keys, "src", "dst").agg(F.count(F.lit(1)).alias("copies"))
    grouped = pairs.groupBy(*keys, F.col("src").alias("node")).agg(
        F.sort_array(F.collect_list(F.struct("dst", "copies"))).alias("targets")
    )
    return grouped.select(
        *keys,
        "node",
        F.flatten(
            F.transform("targets", lambda t: F.array_repeat(t["dst"], t["copies"].cast("int")))
        ).alias("links"),
    )


def duplicate_edges(edges: DataFrame) -> DataFrame:
    """Pairs listed on two or more lines: ``src, dst, copies``."""
    return edge_pairs(edges).filter(F.col("copies") >= 2)


def graph_profile(edges: DataFrame) -> DataFrame:
    """One row: edges, distinct_edges, nodes, self_loops, dangling, no_in_links."""
    pairs = edge_pairs(edges)
    pair_stats = pairs.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("edges"),
        F.count(F.lit(1)).alias("distinct_edges"),
        F.coalesce(
            F.sum(F.when(F.col("src") == F.col("dst"), F.col("copies"))), F.lit(0)
        ).cast("bigint").alias("self_loops"),
    )
    node_stats = degrees(pairs.select("src", "dst")).agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count(F.when(F.col("out_degree") == 0, 1)).alias("dangling"),
        F.count(F.when(F.col("in_degree") == 0, 1)).alias("no_in_links"),
    )
    # Both sides are single-row global aggregates; the join key is constant.
    return pair_stats.withColumn("_one", F.lit(1)).join(
        F.broadcast(node_stats.withColumn("_one", F.lit(1))), on="_one"
    ).drop("_one")


def top_out_degree_nodes(edges: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` largest sources: ``pos, node, out_degree, distinct_targets``."""
    per_source = edge_pairs(edges).groupBy(F.col("src").alias("node")).agg(
        F.sum("copies").cast("bigint").alias("out_degree"),
        F.count(F.lit(1)).alias("distinct_targets"),
    )
    top = per_source.orderBy(F.col("out_degree").desc(), F.col("node").asc()).limit(limit)
    order = Window.orderBy(F.col("out_degree").desc(), F.col("node").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("pos"),
        "node",
        "out_degree",
        "distinct_targets",
    )


def approx_top_targets(edges: DataFrame, support: float = 0.005) -> DataFrame:
    """Hot targets: ``node, in_degree_estimate``.

    One aggregation pass with map-side partial counts, so the reported count
    is exact; targets below ``support`` of all edges are left out.  The edge
    total is a single scalar.
    """
    counts = edges.groupBy(F.col("dst").alias("node")).agg(
        F.count(F.lit(1)).alias("in_degree_estimate")
    )
    total = edges.count()
    return counts.filter(F.col("in_degree_estimate") >= F.lit(support * total))
