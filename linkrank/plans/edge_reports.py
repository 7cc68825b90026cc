"""Jobs over the raw edge-list lines table (``edge_lines``).

Each job takes a session and the folder that holds the tables, and returns a
DataFrame.  They share one parser (:mod:`linkrank.sources.edge_lines`), so a
line is judged the same way by every report and by the ranking itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank import session
from linkrank.functions import text
from linkrank.functions.unicode import folded
from linkrank.operators import graph
from linkrank.operators import rank as rank_ops
from linkrank.operators.components import connected_components
from linkrank.operators.joins import lookup_join
from linkrank.sources import edge_lines as el

DAY_MICROS = 86_400_000_000


def lines_table(spark: SparkSession, root: str) -> DataFrame:
    return session.load_table(spark, root, "edge_lines")


def edge_table(spark: SparkSession, root: str, *, reject_commas: bool = False) -> DataFrame:
    """The valid edge multiset ``src, dst`` of the lines table."""
    return el.edges_of_lines(lines_table(spark, root), reject_commas=reject_commas)


def read_edge_list(spark: SparkSession, root: str) -> DataFrame:
    """One ``src, dst`` row per valid line."""
    return edge_table(spark, root)


def drop_comments(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines without comment lines (first character '#')."""
    return el.drop_comments(lines_table(spark, root))


def split_edges(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty, non-comment raw values split at the tab; invalid rows dropped."""
    lines = lines_table(spark, root).filter(
        (F.col("value") != "") & ~F.col("value").startswith("#")
    )
    return el.split_edges(lines.select("path", "line_no", "value"), on_malformed="drop")


def vertex_set(spark: SparkSession, root: str) -> DataFrame:
    return graph.vertex_set(edge_table(spark, root))


def vertex_count(spark: SparkSession, root: str) -> DataFrame:
    return graph.vertex_count(edge_table(spark, root))


def approx_vertex_count(spark: SparkSession, root: str) -> DataFrame:
    return graph.approx_vertex_count(edge_table(spark, root))


def out_degrees(spark: SparkSession, root: str) -> DataFrame:
    return graph.out_degrees(edge_table(spark, root))


def in_degrees(spark: SparkSession, root: str) -> DataFrame:
    return graph.in_degrees(edge_table(spark, root))


def degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    return graph.degree_distribution(edge_table(spark, root))


def dangling_nodes(spark: SparkSession, root: str) -> DataFrame:
    return graph.dangling_nodes(edge_table(spark, root))


def adjacency_lists(spark: SparkSession, root: str) -> DataFrame:
    return graph.adjacency_lists(edge_table(spark, root))


def duplicate_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.duplicate_edges(edge_table(spark, root))


def top_out_degree_nodes(spark: SparkSession, root: str) -> DataFrame:
    return graph.top_out_degree_nodes(edge_table(spark, root), 20)


def approx_top_targets(spark: SparkSession, root: str) -> DataFrame:
    return graph.approx_top_targets(edge_table(spark, root))


def initial_ranks(spark: SparkSession, root: str) -> DataFrame:
    return rank_ops.initial_ranks(edge_table(spark, root), 0.85)


def graph_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row of graph counts plus the number of malformed lines."""
    classified = el.classify_lines(lines_table(spark, root))
    edges = classified.filter(F.col("kind") == "valid").select("src", "dst")
    malformed = classified.agg(
        F.count(F.when(F.col("kind").isin(*el.MALFORMED_KINDS), 1)).alias("malformed")
    ).withColumn("_one", F.lit(1))
    profile = graph.graph_profile(edges).withColumn("_one", F.lit(1))
    # Two single-row aggregates side by side.
    return profile.join(F.broadcast(malformed), on="_one").select(
        "edges", "distinct_edges", "nodes", "self_loops", "dangling", "no_in_links", "malformed"
    )


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every malformed line with the first reason it cannot be an edge."""
    return el.malformed_lines(lines_table(spark, root))


def unwritable_target_ids(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines whose ids hold a comma, which snapshot text cannot carry."""
    valid = el.valid_edge_lines(lines_table(spark, root))
    return valid.filter(F.contains("src", F.lit(",")) | F.contains("dst", F.lit(","))).select(
        "path", "line_no", "src", "dst", F.size(F.split("dst", ",", -1)).cast("int").alias("parts")
    )


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per file: line kinds and delivery problems (copies, CRLF, byte-order mark)."""
    lines = lines_table(spark, root)
    per_line = lines.groupBy("path", "line_no").agg(
        F.first("value").alias("value"),
        F.max("landed").alias("landed"),
        F.count(F.lit(1)).alias("copies"),
    )
    kinds = el.classify_lines(per_line, skip_hidden=False, deduplicate=False)
    per_file = kinds.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("kind") == "comment", 1)).alias("comments"),
        F.count(F.when(F.col("kind") == "blank", 1)).alias("blank"),
        F.count(F.when(F.col("kind") == "valid", 1)).alias("valid"),
        F.count(F.when(F.col("kind").isin(*el.MALFORMED_KINDS), 1)).alias("malformed"),
        F.max("landed").alias("landed"),
        F.max(F.col("copies") > 1).alias("redelivered"),
        F.max(F.col("value").endswith("\r")).alias("crlf"),
        F.max((F.col("line_no") == 1) & F.col("value").startswith(text.BOM)).alias("bom"),
    )
    return per_file.select(
        "path",
        text.is_hidden_file(F.col("path")).alias("skipped"),
        "lines",
        "comments",
        "blank",
        "valid",
        "malformed",
        "landed",
        text.crawl_folder_date(F.col("path")).alias("folder_date"),
        "redelivered",
        "crlf",
        F.coalesce(F.col("bom"), F.lit(False)).alias("bom"),
    )


def late_files(spark: SparkSession, root: str) -> DataFrame:
    """Files that landed more than 48 hours after their crawl folder's midnight."""
    files = lines_table(spark, root).groupBy("path").agg(F.max("landed").alias("landed"))
    folder_date = text.crawl_folder_date(F.col("path"))
    delay_micros = F.unix_micros(F.col("landed")) - F.unix_date(F.col("folder_date")).cast(
        "bigint"
    ) * F.lit(DAY_MICROS)
    return (
        files.withColumn("folder_date", folder_date)
        .withColumn("delay_hours", delay_micros.cast("double") / F.lit(3_600_000_000.0))
        .filter(F.col("delay_hours") > 48.0)
        .select("path", "folder_date", "landed", "delay_hours")
    )


def near_duplicate_node_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids that become equal after NFKC, case folding and trimming."""
    nodes = graph.vertex_set(edge_table(spark, root))
    with_fold = nodes.withColumn("folded", folded(F.col("node")))
    groups = with_fold.groupBy("folded").agg(F.count(F.lit(1)).alias("group_size"))
    shared = groups.filter(F.col("group_size") > 1)
    return with_fold.join(shared, on="folded").select("folded", "node", "group_size")


def ingest_edge_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the lines into an edge table with provenance, idempotently."""
    from linkrank.plans import ingest

    table = session.work_root(spark) + "/edge_table"
    ingest.ingest_edge_lines(lines_table(spark, root), table)
    return ingest.read_edge_table(spark, table)


def top_by(df: DataFrame, order, limit: int) -> DataFrame:
    """First ``limit`` rows in ``order`` with a 1-based ``pos``."""
    top = df.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), "*")


def graph_components(spark: SparkSession, root: str) -> DataFrame:
    """The separate islands of the graph: ``node, component, nodes``.

    A component is named after its smallest node and comes with its size.
    """
    pairs = edge_table(spark, root).distinct().persist()
    joined = connected_components(pairs, "src", "dst")
    alone = graph.vertex_set(pairs).join(joined.select("node"), "node", "left_anti").select("node", F.col("node").alias("component"))
    members = joined.unionByName(alone)
    return lookup_join(members, members.groupBy("component").agg(F.count(F.lit(1)).alias("nodes")), ["component"]).select("node", "component", "nodes")
