"""Rank operators over snapshot rows ``keys..., node, rank, links``.

``keys`` identifies a snapshot (for example run and iteration), so one job
updates every snapshot at once.  These are the building blocks of one update
in the snapshot (array) form; :mod:`linkrank.plans.pagerank` runs the same
recurrence on an edge table for long loops.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import narrow
from linkrank.operators.graph import vertex_count
from linkrank.operators.joins import lookup_join
from linkrank.plans.pagerank import SINK, clamp_damping


def empty_links() -> Column:
    return F.array().cast("array<string>")


def initial_ranks(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """``d / N`` for every node with an out-edge: ``node, rank``.

    ``N`` counts all distinct endpoints, target-only nodes included.
    """
    d = clamp_damping(damping)
    n = vertex_count(edges).first()[0]
    sources = edges.select(F.col("src").alias("node")).distinct()
    # Without edges there are no sources, so the rank value is never used.
    return sources.select("node", F.lit(d / n if n else 0.0).alias("rank"))


def rank_shares(state: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One share per link occurrence, worth ``rank / len(links)``: ``keys..., node, share``."""
    linked = state.filter(F.size("links") > 0)
    return linked.select(
        *keys,
        F.explode("links").alias("node"),
        (F.col("rank") / F.size("links")).alias("share"),
    )


def dangling_shares(state: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The whole rank of each link-less row goes to the sink: ``keys..., origin, node, share``."""
    return state.filter(F.size("links") == 0).select(
        *keys,
        F.col("node").alias("origin"),
        F.lit(SINK).alias("node"),
        F.col("rank").alias("share"),
    )


def all_shares(state: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Link shares and sink shares together: ``keys..., node, share``."""
    return rank_shares(state, keys).unionByName(
        dangling_shares(state, keys).drop("origin")
    )


def inbound_sum(shares: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum of shares per receiving node: ``keys..., node, inbound``."""
    return shares.groupBy(*keys, "node").agg(F.sum("share").alias("inbound"))


def attach_links(inbound: DataFrame, state: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Full outer join of received sums with each node's own links.

    ``keys..., node, inbound, links``: 0 when nothing was received, ``[]`` for
    nodes without a line.
    """
    joined = inbound.join(state.select(*keys, "node", "links"), on=[*keys, "node"], how="full")
    return joined.select(
        *keys,
        "node",
        F.coalesce(F.col("inbound"), F.lit(0.0)).alias("inbound"),
        F.coalesce(F.col("links"), empty_links()).alias("links"),
    )


def apply_damping(frame: DataFrame, damping: float | Column = 0.85) -> DataFrame:
    """Replace ``inbound`` by ``rank = d * inbound + (1 - d)``; other columns stay."""
    d = F.lit(clamp_damping(damping)) if not isinstance(damping, Column) else damping
    cols = [c for c in frame.columns if c != "inbound"]
    out = frame.withColumn("rank", d * F.col("inbound") + (F.lit(1.0) - d))
    return out.select(*[c for c in cols if c != "rank"], "rank")


def pagerank_step(
    state: DataFrame,
    damping: float = 0.85,
    keys: Sequence[str] = (),
    dampings: DataFrame | None = None,
) -> DataFrame:
    """One synchronous update of snapshot rows: ``keys..., node, rank, links``.

    Every row and every receiver gets ``d * received + (1 - d)``; new nodes
    have no links.  ``dampings`` (``keys..., d``) gives each snapshot its own
    damping instead of the scalar.
    """
    inbound = inbound_sum(all_shares(state, keys), keys)
    attached = attach_links(inbound, state, keys)
    if dampings is not None:
        attached = lookup_join(attached, dampings.select(*keys, "d"), on=keys)
        out = apply_damping(attached, F.col("d")).drop("d")
    else:
        out = apply_damping(attached, damping)
    return out.select(*keys, "node", "rank", "links")


def narrow_ranks(state: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., rank, node`` with the rank rounded to 32 bits and widened back."""
    return state.select(*keys, narrow(F.col("rank")).alias("rank"), "node")


def order_by_rank(ranks: DataFrame, *tie_breakers: str) -> DataFrame:
    """Global ascending sort on rank, then node (NaN sorts last)."""
    return ranks.orderBy(F.col("rank").asc(), F.col("node").asc(), *tie_breakers)
