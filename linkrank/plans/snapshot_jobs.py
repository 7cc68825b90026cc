"""Jobs over the snapshot lines left by earlier runs (``rank_snapshots``).

A snapshot is identified by ``(run, iteration)``; every job handles all
snapshots of all runs in the same Spark jobs, keyed by those two columns.
Per-run settings come from ``rank_runs`` through a size-checked lookup join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import session
from linkrank.functions import text
from linkrank.functions.text import narrow
from linkrank.operators import rank as rank_ops
from linkrank.operators.joins import lookup_join
from linkrank.operators.order import positions_within, with_positions
from linkrank.plans import pagerank as pr
from linkrank.sources import snapshots as snap

SNAPSHOT = ("run", "iteration")


def finite(c: str):
    """True for a number that is neither NaN nor infinite."""
    return ~(F.isnan(c) | F.col(c).isin(float("inf"), float("-inf")))


def snapshot_lines(spark: SparkSession, root: str) -> DataFrame:
    return session.load_table(spark, root, "rank_snapshots")


def runs_table(spark: SparkSession, root: str) -> DataFrame:
    return session.load_table(spark, root, "rank_runs")


def run_dampings(spark: SparkSession, root: str) -> DataFrame:
    """``run, d``: the run's damping (default 0.85, clamped); NaN runs left out."""
    runs = runs_table(spark, root).select("run", pr.damping_column(F.col("damping")).alias("d"))
    return runs.filter(~F.isnan("d"))


def states(spark: SparkSession, root: str) -> DataFrame:
    """Readable snapshot rows: ``run, iteration, node, rank, links``."""
    return snap.readable_state(snapshot_lines(spark, root), keep=SNAPSHOT)


def complete_states(spark: SparkSession, root: str) -> DataFrame:
    """Rows of snapshots whose every line is readable."""
    lines = snapshot_lines(spark, root)
    complete = snap.snapshot_completeness(lines, SNAPSHOT).filter("complete").select(*SNAPSHOT)
    return lookup_join(snap.readable_state(lines, keep=SNAPSHOT), complete, on=list(SNAPSHOT))


def read_state(spark: SparkSession, root: str) -> DataFrame:
    return states(spark, root)


def validate_snapshot_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = snapshot_lines(spark, root)
    return snap.validate_state_lines(lines, keep=(*SNAPSHOT, "path")).select(
        "run", "iteration", "path", "value", "reason"
    )


def write_state(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows rendered back to ``node TAB rank TAB links`` text."""
    return snap.state_lines(states(spark, root), keep=SNAPSHOT)


def narrow_ranks(spark: SparkSession, root: str) -> DataFrame:
    return rank_ops.narrow_ranks(states(spark, root), SNAPSHOT)


def rank_shares(spark: SparkSession, root: str) -> DataFrame:
    return rank_ops.rank_shares(states(spark, root), SNAPSHOT)


def dangling_shares(spark: SparkSession, root: str) -> DataFrame:
    return rank_ops.dangling_shares(states(spark, root), SNAPSHOT)


def inbound_sum(spark: SparkSession, root: str) -> DataFrame:
    return rank_ops.inbound_sum(rank_ops.all_shares(states(spark, root), SNAPSHOT), SNAPSHOT)


def attach_links(spark: SparkSession, root: str) -> DataFrame:
    st = states(spark, root)
    inbound = rank_ops.inbound_sum(rank_ops.all_shares(st, SNAPSHOT), SNAPSHOT)
    return rank_ops.attach_links(inbound, st, SNAPSHOT)


def apply_damping(spark: SparkSession, root: str) -> DataFrame:
    """Received sums turned into ranks with each run's own damping."""
    inbound = inbound_sum(spark, root)
    with_d = lookup_join(inbound, run_dampings(spark, root), on=["run"])
    return rank_ops.apply_damping(with_d, F.col("d")).select("run", "iteration", "node", "rank")


def rank_update_step(spark: SparkSession, root: str) -> DataFrame:
    """One update of every snapshot with damping 0.85; the iteration advances by one."""
    new = rank_ops.pagerank_step(states(spark, root), 0.85, SNAPSHOT)
    return new.select(
        "run", (F.col("iteration") + 1).alias("iteration"), "node", "rank", "links"
    )


def update_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The next snapshot of every complete snapshot, with the run's damping."""
    st = complete_states(spark, root)
    st = lookup_join(st, run_dampings(spark, root).select("run"), on=["run"], how="left_semi")
    dampings = lookup_join(st.select(*SNAPSHOT).distinct(), run_dampings(spark, root), on=["run"])
    new = rank_ops.pagerank_step(st, keys=SNAPSHOT, dampings=dampings)
    return new.select(
        "run", (F.col("iteration") + 1).alias("iteration"), "node", "rank", "links"
    )


def skipped_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots an update refuses: a cut or unparsable line, or a NaN damping."""
    lines = snapshot_lines(spark, root)
    comp = snap.snapshot_completeness(lines, SNAPSHOT)
    runs = runs_table(spark, root).select("run", pr.damping_column(F.col("damping")).alias("d"))
    joined = lookup_join(comp, runs, on=["run"], how="left")
    return joined.select(
        "run",
        "iteration",
        F.when(~F.col("complete"), F.lit("unreadable_line"))
        .when(F.isnan("d"), F.lit("nan_damping"))
        .alias("reason"),
    ).filter(F.col("reason").isNotNull())


def order_by_rank(spark: SparkSession, root: str) -> DataFrame:
    """All snapshot lines in one global order of narrowed rank, node, run, iteration."""
    ranks = rank_ops.narrow_ranks(states(spark, root), SNAPSHOT)
    order = [F.col("rank").asc(), F.col("node").asc(), F.col("run").asc(), F.col("iteration").asc()]
    return with_positions(ranks, order).select("pos", "rank", "node", "run", "iteration")


def latest_iteration_rows(st: DataFrame) -> DataFrame:
    """Rows of each run's highest iteration among ``st``."""
    last = st.groupBy("run").agg(F.max("iteration").alias("iteration"))
    return lookup_join(st, last, on=["run", "iteration"], how="left_semi")


def final_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Per run, its latest usable snapshot as ``run, iteration, rank, node`` (narrowed)."""
    last = latest_iteration_rows(complete_states(spark, root))
    return last.select("run", "iteration", narrow(F.col("rank")).alias("rank"), "node")


def write_final_rankings(rankings: DataFrame, out_root: str) -> None:
    """Write each run's ranking as ``rank TAB node`` text under ``run=<run>/``.

    Rows are range-partitioned by ``(run, rank, node)``, so inside every run
    folder the part files read in name order give the lines in order.
    """
    lines = rankings.select(
        "run",
        "rank",
        "node",
        F.concat(text.java_double_text(F.col("rank")), F.lit("\t"), F.col("node")).alias("value"),
    )
    (
        lines.repartitionByRange("run", "rank", "node")
        .sortWithinPartitions("run", "rank", "node")
        .select("value", "run")
        .write.mode("errorifexists")
        .partitionBy("run")
        .text(out_root)
    )


def order_final_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Third job: write every run's final ranking and return its rows in order."""
    ranks = final_rankings(spark, root).persist()
    write_final_rankings(ranks, session.work_root(spark) + "/results")
    return ranks.orderBy("run", "rank", "node")


def write_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Each run's highest iteration as ordered ``rank TAB node`` lines with positions."""
    last = latest_iteration_rows(states(spark, root))
    ranks = last.select("run", narrow(F.col("rank")).alias("rank"), "node")
    lines = ranks.select(
        "run",
        "rank",
        "node",
        F.concat(text.java_double_text(F.col("rank")), F.lit("\t"), F.col("node")).alias("value"),
    )
    pos = positions_within(lines, "run", [F.col("rank").asc(), F.col("node").asc()])
    return pos.select("run", "pos", "value")


def snapshot_rank_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: rows, rank total, the sink's rank, dangling and non-finite lines."""
    st = states(spark, root)
    finite = ~(F.isnan("rank") | F.col("rank").isin(float("inf"), float("-inf")))
    return st.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("rank").alias("total"),
        F.first(F.when(F.col("node") == pr.SINK, F.col("rank")), ignorenulls=True).alias("sink_rank"),
        F.count(F.when(F.size("links") == 0, 1)).alias("dangling"),
        F.count(F.when(~finite, 1)).alias("non_finite"),
    )


def snapshot_law_check(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive snapshots of a run against ``sum_k = d * sum_(k-1) + (1 - d) * rows_k``."""
    totals = snapshot_rank_totals(spark, root).select("run", "iteration", "rows", "total")
    prev = totals.select(
        "run",
        (F.col("iteration") + 1).alias("iteration"),
        F.col("total").alias("prev_total"),
    )
    both = totals.join(prev, on=["run", "iteration"])
    with_d = lookup_join(both, run_dampings(spark, root), on=["run"])
    expected = F.col("d") * F.col("prev_total") + (F.lit(1.0) - F.col("d")) * F.col("rows")
    out = with_d.withColumn("expected", expected).withColumn(
        "deviation", F.col("total") - F.col("expected")
    )
    consistent = (
        finite("total")
        & finite("prev_total")
        & (F.abs("deviation") <= F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs("expected")))
    )
    return out.select(
        "run",
        F.col("iteration").cast("int").alias("iteration"),
        "rows",
        "total",
        "expected",
        "deviation",
        F.coalesce(consistent, F.lit(False)).alias("consistent"),
    ).filter(F.col("iteration") >= 1)


def latest_snapshot_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run: last iteration written, last complete one and whether it finished."""
    comp = snap.snapshot_completeness(snapshot_lines(spark, root), SNAPSHOT)
    per_run = comp.groupBy("run").agg(
        F.max("iteration").alias("last_written"),
        F.max(F.when(F.col("complete"), F.col("iteration"))).alias("last_complete"),
    )
    targets = runs_table(spark, root).select(
        "run", pr.iterations_column(F.col("iterations")).alias("target")
    )
    joined = lookup_join(per_run, targets, on=["run"], how="left")
    return joined.select(
        "run",
        F.col("last_written").cast("int").alias("last_written"),
        F.col("last_complete").cast("int").alias("last_complete"),
        F.col("target").cast("int").alias("target"),
        F.coalesce(F.col("last_complete") >= F.col("target"), F.lit(False)).alias("finished"),
    )
