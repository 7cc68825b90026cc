"""The iterative damped ranking, for one graph or many graphs at once.

Recurrence, for an edge multiset with ``N`` distinct endpoints, damping ``d``
and ``K`` updates:

* iteration 0 gives ``d / N`` to every node with an out-edge;
* an update sends ``rank / out_degree`` along every edge (repeats count); a
  ranked node without out-edges, and the sink ``''``, send their whole rank to
  the sink;
* the new rank of every node that was ranked before or receives a share is
  ``d * received + (1 - d)``.

So target-only nodes get their first rank in update 1 and the sink appears in
update 2.  Ranks stay doubles; only reports narrow them to 32-bit floats.

Plan shape
----------
The static part of the graph is built once and persisted as a ``links``
table ``(graph keys, src, b, dst, w)`` with ``w = copies / out_degree``.
Besides the real edges it holds, per graph, one edge from each dangling node
to the sink, a sink self-edge, and a zero-weight self-edge for every node.
The zero-weight edge keeps every ranked node ranked, so one update is a single
join of the rank state with ``links`` followed by one ``groupBy().sum()``
(with map-side partial sums), and the state is read once per update: the
logical plan grows linearly with the number of updates.

Two physical strategies, chosen from the exact node count:

* up to ``broadcast_nodes`` nodes the rank state is broadcast and ``links``
  is never shuffled inside the loop;
* above that, ``links`` is hash-partitioned by ``(keys, src, b)`` where ``b``
  splits the out-edges of hub nodes (more than ``hub_edges`` distinct
  targets) into several buckets.  The rank state is replicated once per
  bucket and shuffled (a node-sized exchange), so no task ever holds all the
  edges of a hub.

Many graphs (crawl folders, sites, runs) are ranked in the same jobs by adding
their key columns; each keeps its own ``N``, sink, damping and update count.
Lineage is cut with reliable checkpoints every ``checkpoint_every`` updates.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank import session
from linkrank.functions.text import narrow
from linkrank.operators.joins import BROADCAST_BYTES, lookup_join, row_bytes
from linkrank.sources.edge_lines import check_edges

SINK = ""
DEFAULT_DAMPING = 0.85
DEFAULT_ITERATIONS = 2
HUB_EDGES = 1 << 16
BROADCAST_NODES = 1_000_000
BROADCAST_GRAPHS = 1_000_000
CHECKPOINT_EVERY = 5

# Static tables cached by the latest prepared graph.  Preparing a new graph
# releases the previous ones, so a long session holds one graph's tables;
# results built on released tables stay correct and are recomputed if reused.
_LIVE: list[DataFrame] = []


def keep_cached(df: DataFrame) -> DataFrame:
    """Persist ``df`` until the next graph is prepared."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    _LIVE.append(cached)
    return cached


def release_cached_graphs() -> None:
    """Unpersist the static tables of previously prepared graphs."""
    while _LIVE:
        _LIVE.pop().unpersist()


def clamp_damping(damping: float | None) -> float:
    """Default 0.85, clamped to [0, 1]; NaN is refused."""
    if damping is None:
        return DEFAULT_DAMPING
    damping = float(damping)
    if math.isnan(damping):
        raise ValueError("damping must be a number, not NaN")
    return min(max(damping, 0.0), 1.0)


def clamp_iterations(iterations: int | None) -> int:
    """Default 2, at least 1."""
    if iterations is None:
        return DEFAULT_ITERATIONS
    return max(int(iterations), 1)


def damping_column(c):
    """Column form of :func:`clamp_damping`; NaN stays NaN for the caller to refuse."""
    d = F.coalesce(c.cast("double"), F.lit(DEFAULT_DAMPING))
    return F.when(F.isnan(d), d).otherwise(F.least(F.greatest(d, F.lit(0.0)), F.lit(1.0)))


def iterations_column(c):
    """Column form of :func:`clamp_iterations`."""
    return F.greatest(F.coalesce(c.cast("int"), F.lit(DEFAULT_ITERATIONS)), F.lit(1))


@dataclass
class RankGraph:
    """A graph (or a set of keyed graphs) prepared for ranking."""

    keys: list[str]
    links: DataFrame
    nodes: DataFrame
    hubs: DataFrame
    initial: DataFrame
    node_count: int
    broadcast: bool
    per_graph_iterations: bool
    max_iterations: int
    damping: float | None  # None if graphs have their own
    checkpoint_every: int = CHECKPOINT_EVERY
    _cached: list[DataFrame] = field(default_factory=list)

    def step(self, state: DataFrame, k: int) -> DataFrame:
        """Update ``k`` (1-based) applied to ``state``.

        The state is read once.  With per-graph update counts, graphs already
        past their count keep their rank: only their zero-weight self-link
        share survives the join, carrying the old rank through unchanged.
        """
        keys = self.keys
        # With parameters per graph, each damping of a graph is a ranking of its own.
        ranking = [*keys, "d"] if self.per_graph_iterations else keys
        senders = state.select(*keys, F.col("node").alias("src"), "rank", "d", "k_max")
        if self.broadcast:
            sent = self.links.join(F.broadcast(senders), on=[*keys, "src"])
        else:
            # Only hubs have more than one bucket.
            fanned = senders.join(self.hubs, on=[*keys, "src"], how="left")
            buckets = F.when(F.col("nb").isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col("nb") - 1)
            )
            fanned = fanned.withColumn("b", F.explode(buckets)).drop("nb")
            sent = fanned.join(self.links, on=[*keys, "src", "b"])
        active = F.col("k_max") >= k
        own = F.col("w") == 0
        if self.per_graph_iterations:
            sent = sent.filter(active | own)
        shares = sent.select(
            *keys,
            F.col("dst").alias("node"),
            F.when(own, F.lit(0.0)).otherwise(F.col("rank") * F.col("w")).alias("share"),
            F.when(own, F.col("rank")).alias("own"),
            "d",
            "k_max",
        )
        constant = [F.max(c).alias(c) for c in ("d", "k_max") if c not in ranking] if self.damping is None else []
        agg = shares.groupBy(*ranking, "node").agg(F.sum("share").alias("received"), F.max("own").alias("own"), *constant)
        if self.damping is not None:
            agg = agg.withColumns({"d": F.lit(self.damping), "k_max": F.lit(self.max_iterations)})
        updated = F.col("d") * F.col("received") + (F.lit(1.0) - F.col("d"))
        if self.per_graph_iterations:
            agg = agg.filter(active | F.col("own").isNotNull())
            rank = F.when(active, updated).otherwise(F.col("own"))
        else:
            rank = updated
        return agg.select(*keys, "node", rank.alias("rank"), "d", "k_max")

    def _cut(self, state: DataFrame, k: int) -> DataFrame:
        # Each update reads the state once, so the plan grows linearly; it is
        # cut with a reliable checkpoint every few updates.
        every = self.checkpoint_every
        if every and k % every == 0 and k < self.max_iterations:
            session.checkpoint_dir(state.sparkSession)
            return state.checkpoint(eager=True)
        return state

    def history(self, iterations: int | None = None, *, keep: bool = False, drop_finished: bool = False) -> list[DataFrame]:
        """States for iterations 0..K: ``keys, node, rank, d, k_max``.

        With ``keep`` every state is cached and materialised as it is made,
        for callers that read all of them (deltas, histories, snapshots).
        ``drop_finished`` leaves rankings out of the states after their own count.
        """
        total = self.max_iterations if iterations is None else iterations
        state = self._materialise(self.initial) if keep else self.initial
        states = [state]
        for k in range(1, total + 1):
            state = self.step(state.where(F.col("k_max") >= k) if drop_finished else state, k)
            state = self._materialise(state) if keep else self._cut(state, k)
            states.append(state)
        return states

    def _materialise(self, state: DataFrame) -> DataFrame:
        # A reliable checkpoint replaces the lineage by a scan of the written
        # state, so later plans stay small and survive executor loss.
        session.checkpoint_dir(state.sparkSession)
        return state.checkpoint(eager=True)

    def ranks(self, iterations: int | None = None) -> DataFrame:
        """Final state after the (per-graph) update count."""
        return self.history(iterations)[-1]

    def release(self) -> None:
        """Drop the cached static tables once results are materialised."""
        for df in [self.links, self.nodes, *self._cached]:
            df.unpersist()
        self._cached.clear()


def _graph_table(nodes: DataFrame, keys: list[str]) -> DataFrame:
    return nodes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("out_degree").isNull()).alias("has_dangling"),
    )


def _join_graph_info(df: DataFrame, info: DataFrame, keys: list[str], small: bool) -> DataFrame:
    """Attach per-graph values; the graph table is broadcast when its row count allows."""
    return df.join(F.broadcast(info) if small else info, on=keys)


def _with_source_degrees(pairs: DataFrame, nodes: DataFrame, keys: Sequence[str], hubs: int) -> DataFrame:
    """Add each pair's ``out_degree`` and ``nb`` of its source.

    The few hubs are joined first, by broadcast, so that the shuffle by source
    only moves edges of nodes with a bounded number of targets.
    """
    on = [*keys, "src"]
    sources = nodes.where("out_degree is not null").select(*keys, F.col("node").alias("src"), "out_degree", "nb")
    if not hubs:
        return pairs.join(sources, on)
    hub = lookup_join(pairs, sources.where("nb > 1"), on)
    others = lookup_join(pairs, sources.where("nb > 1").select(*on), on, "left_anti")
    return hub.unionByName(others.join(sources.where("nb = 1"), on))


def prepare(
    edges: DataFrame,
    *,
    keys: Sequence[str] = (),
    damping: float | None = DEFAULT_DAMPING,
    iterations: int | None = DEFAULT_ITERATIONS,
    params: DataFrame | None = None,
    initial: DataFrame | None = None,
    extra_nodes: DataFrame | None = None,
    hub_edges: int = HUB_EDGES,
    broadcast_nodes: int = BROADCAST_NODES,
    checkpoint_every: int = CHECKPOINT_EVERY,
) -> RankGraph:
    """Build the static tables and the iteration-0 state.

    ``edges`` has ``keys..., src, dst``.  Per-graph parameters come either
    from the scalars ``damping``/``iterations`` (clamped) or from ``params``
    with ``keys..., d, k_max`` (already clamped, NaN removed); a graph with several
    dampings is ranked for each of them, over the same links.  ``initial``
    (``keys..., node, rank``) replaces the ``d / N`` start, e.g. to resume
    from a snapshot; ``extra_nodes`` (``keys..., node``) adds nodes without
    out-edges that no edge mentions.
    """
    keys = list(keys)
    release_cached_graphs()
    # Distinct pairs with their copy count feed every static table: computed
    # once (one shuffle of the edges, with map-side partial counts) and kept.
    pairs = keep_cached(edges.groupBy(*keys, "src", "dst").agg(F.count(F.lit(1)).alias("copies")))
    degrees = pairs.groupBy(*keys, "src").agg(
        F.sum("copies").alias("out_degree"), F.count(F.lit(1)).alias("targets")
    )
    endpoints = pairs.select(*keys, F.col("src").alias("node")).union(
        pairs.select(*keys, F.col("dst").alias("node"))
    )
    if extra_nodes is not None:
        endpoints = endpoints.union(extra_nodes.select(*keys, "node"))
    nodes = (
        endpoints.distinct()
        .join(degrees.withColumnRenamed("src", "node"), on=[*keys, "node"], how="left")
        .withColumn(
            "nb",
            F.when(F.col("targets").isNull(), F.lit(1)).otherwise(
                F.greatest(F.lit(1), F.ceil(F.col("targets") / F.lit(hub_edges)).cast("int"))
            ),
        )
    )
    nodes = keep_cached(nodes)
    node_count, hubs, node_bytes = nodes.agg(F.count(F.lit(1)), F.count(F.when(F.col("nb") > 1, 1)), F.sum(row_bytes(nodes))).first()
    graphs = _graph_table(nodes, keys)
    sink_nodes = graphs.filter("has_dangling").select(
        *keys, F.lit(SINK).alias("node"), F.lit(None).cast("bigint").alias("out_degree"),
        F.lit(None).cast("bigint").alias("targets"), F.lit(1).alias("nb"),
    )
    if initial is not None:
        # A resumed snapshot may already hold the sink: do not add it twice.
        sink_nodes = sink_nodes.join(nodes.select(*keys, "node"), on=[*keys, "node"], how="left_anti")
    all_nodes = nodes.unionByName(sink_nodes)

    if params is None:
        d = clamp_damping(damping)
        k_max = clamp_iterations(iterations)
        per_graph = False
        graph_info = graphs.select(*keys, "n", F.lit(d).alias("d"), F.lit(k_max).alias("k_max"))
    else:
        per_graph = True
        graph_info = graphs.join(params.select(*keys, "d", "k_max"), on=keys)
        k_max = graph_info.agg(F.max("k_max")).first()[0] or 0
    rankings = graph_info.count() if keys else 1
    small = rankings <= BROADCAST_GRAPHS
    # A state has a row for each node and damping of its graph.
    copies = 1 if params is None else max(1, params.groupBy(*keys).count().agg(F.max("count")).first()[0] or 1)
    broadcast = node_count * copies <= broadcast_nodes and (node_bytes or 0) * copies <= BROADCAST_BYTES

    real = _with_source_degrees(pairs, nodes, keys, hubs).select(
        *keys,
        "src",
        F.when(F.col("nb") == 1, F.lit(0)).otherwise(F.pmod(F.xxhash64("dst"), F.col("nb")).cast("int")).alias("b"),
        "dst",
        (F.col("copies") / F.col("out_degree")).alias("w"),
    )
    to_sink = all_nodes.filter(F.col("out_degree").isNull()).select(
        *keys, F.col("node").alias("src"), F.lit(0).alias("b"),
        F.lit(SINK).alias("dst"), F.lit(1.0).alias("w"),
    )
    keep = all_nodes.select(
        *keys, F.col("node").alias("src"), F.lit(0).alias("b"),
        F.col("node").alias("dst"), F.lit(0.0).alias("w"),
    )
    links = real.unionByName(to_sink).unionByName(keep)
    if not broadcast:
        links = links.repartition(*keys, "src", "b")
    links = keep_cached(links)

    hub_buckets = nodes.where("nb > 1").select(*keys, F.col("node").alias("src"), "nb")
    sources = nodes.filter(F.col("out_degree").isNotNull()).select(*keys, "node")
    if not keys and params is None:
        # One graph: N is the exact node count, so d / N is a literal.
        start_rank = initial.select("node", "rank") if initial is not None else sources.select(
            "node", F.lit(d / node_count if node_count else 0.0).alias("rank")
        )
        start = start_rank.select("node", "rank", F.lit(d).alias("d"), F.lit(k_max).alias("k_max"))
    elif initial is None:
        start = _join_graph_info(sources, graph_info, keys, small).select(
            *keys, "node", (F.col("d") / F.col("n")).alias("rank"), "d", "k_max"
        )
    else:
        start = _join_graph_info(
            initial.select(*keys, "node", "rank"), graph_info.drop("n"), keys, small
        ).select(*keys, "node", "rank", "d", "k_max")

    return RankGraph(
        keys=keys,
        links=links,
        nodes=all_nodes,
        hubs=F.broadcast(hub_buckets) if hubs <= BROADCAST_GRAPHS else hub_buckets,
        initial=start,
        node_count=node_count,
        broadcast=broadcast,
        per_graph_iterations=per_graph,
        max_iterations=int(k_max),
        damping=d if params is None else None,
        checkpoint_every=checkpoint_every,
    )


def final_ranks(state: DataFrame, keys: Sequence[str] = (), *, keep_sink: bool = True) -> DataFrame:
    """``keys..., node, rank`` from a state, optionally without the sink."""
    out = state.select(*keys, "node", "rank")
    if not keep_sink:
        out = out.filter(F.col("node") != SINK)
    return out


def pagerank(
    edges: DataFrame,
    damping: float | None = DEFAULT_DAMPING,
    iterations: int | None = DEFAULT_ITERATIONS,
    keep_sink: bool = True,
    *,
    keys: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Rank ``edges`` (``keys..., src, dst``): ``keys..., node, rank`` (doubles).

    The job fails if an edge has a null or empty id.
    """
    graph = prepare(check_edges(edges), keys=keys, damping=damping, iterations=iterations, **options)
    return final_ranks(graph.ranks(), keys, keep_sink=keep_sink)


def narrowed_ranking(ranks: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., node, rank`` with the rank narrowed to 32-bit precision."""
    return ranks.select(*keys, "node", narrow(F.col("rank")).alias("rank"))


def rank_history(
    edges: DataFrame,
    damping: float | None = DEFAULT_DAMPING,
    iterations: int | None = DEFAULT_ITERATIONS,
    *,
    keys: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Every node's rank at every iteration 0..K: ``keys..., iteration, node, rank``."""
    graph = prepare(check_edges(edges), keys=keys, damping=damping, iterations=iterations, **options)
    states = graph.history(keep=True)
    out = None
    for k, state in enumerate(states):
        part = state.select(*keys, F.lit(k).alias("iteration"), "node", "rank")
        out = part if out is None else out.unionByName(part)
    return out


def rank_until_converged(
    edges: DataFrame,
    damping: float | None = DEFAULT_DAMPING,
    *,
    tolerance: float = 2e-7,
    max_iterations: int = 500,
    check_every: int = 10,
    **options,
) -> tuple[DataFrame, int]:
    """Update until the largest relative change drops below ``tolerance``.

    Returns the final ``node, rank`` and the number of updates run; warns if
    ranks still change after ``max_iterations``.  Updates run ``check_every`` at a
    time.  Most of what is then left to change shrinks by the same factor in each
    update, so the last two changes show where it leads, and the next updates go on
    from there.  Ranks only count as stable after an update that hardly changed them.
    """
    graph = prepare(check_edges(edges), damping=damping, iterations=max_iterations, checkpoint_every=0, **options)
    session.checkpoint_dir(edges.sparkSession)
    state = graph.initial.checkpoint(eager=True)
    used = 0
    while used < max_iterations:
        stride = min(check_every, max_iterations - used)
        recent = [state]
        for k in range(used + 1, used + stride + 1):
            state = graph.step(state, k)
            if k > used + stride - 3:
                state = state.checkpoint(eager=True)
            recent = [*recent[-2:], state]
        used += stride
        now, last, earlier = F.col("n.rank"), F.coalesce("o.rank", F.lit(0.0)), F.coalesce("p.rank", F.lit(0.0))
        states = state.alias("n").join(recent[-2].alias("o"), "node", "left").join(recent[0].alias("p"), "node", "left")
        part = lambda c: c / F.greatest(F.abs(now), F.lit(1e-300))
        new, old = part(now - last), part(last - earlier)
        change, both, cross = states.agg(F.max(F.abs(new)), F.sum((old - new) * (old - new)), F.sum(new * (new - old))).first()
        if change is None or (change <= tolerance and used >= 2):
            break
        if len(recent) == 3 and both and used < max_iterations:
            # The mix of the last two states whose changes cancel out best.
            weight = F.lit(cross / both)
            state = states.select("node", (now + weight * (last - now)).alias("rank"), "n.d", "n.k_max")
    else:
        warnings.warn(f"ranks still change by {change:.1e} after {used} updates", stacklevel=2)
    return state.select("node", "rank"), used
