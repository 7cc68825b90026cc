"""Rank snapshots (``node TAB rank TAB link1,link2,...``) and rankings.

A snapshot is the set of lines written for one iteration of one run.  Lines
are parsed at their first two tabs: the node (``''`` is the sink), the rank as
Java double text (``Infinity``, ``NaN`` and E-notation allowed) and the links,
split at commas, with empty text meaning no links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import text

STATE_COLUMNS = ("node", "rank", "links")


def parse_state_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``node, rank_text, links_text, rank, links, reason`` to a lines frame.

    ``reason`` is null for a readable line, else ``missing_field`` (fewer
    than two tabs) or ``bad_rank`` (not Java double text).
    """
    parts = F.split(F.col(value), "\t", 3)
    has_fields = F.size(parts) >= 3
    rank_text = F.when(has_fields, F.get(parts, 1))
    links_text = F.when(has_fields, F.get(parts, 2))
    rank = text.java_double(rank_text)
    return (
        lines.withColumn("node", F.when(has_fields, F.get(parts, 0)))
        .withColumn("rank_text", rank_text)
        .withColumn("links_text", links_text)
        .withColumn("rank", rank)
        .withColumn(
            "links",
            F.when(
                has_fields,
                F.when(links_text == "", F.array().cast("array<string>")).otherwise(
                    F.split(links_text, ",", -1)
                ),
            ),
        )
        .withColumn(
            "reason",
            F.when(~has_fields, F.lit("missing_field")).when(
                F.col("rank").isNull(), F.lit("bad_rank")
            ),
        )
    )


def readable_state(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readable lines only: ``keep..., node, rank, links``."""
    return (
        parse_state_lines(lines)
        .filter(F.col("reason").isNull())
        .select(*keep, *STATE_COLUMNS)
    )


def validate_state_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines that cannot be read back, with the first reason that applies.

    Beyond unreadable lines, ``non_finite_rank`` flags Infinity and NaN and
    ``empty_link`` an empty element in a non-empty link list.
    """
    parsed = parse_state_lines(lines)
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.isnan("rank") | F.col("rank").isin(float("inf"), float("-inf")), F.lit("non_finite_rank"))
        .when(
            (F.col("links_text") != "") & F.exists("links", lambda x: x == ""),
            F.lit("empty_link"),
        )
    )
    return (
        parsed.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*keep, "value", "reason")
    )


def snapshot_completeness(lines: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Per snapshot ``keys...``: ``complete`` when every line is readable."""
    parsed = parse_state_lines(lines)
    return parsed.groupBy(*keys).agg(
        F.bool_and(F.col("reason").isNull()).alias("complete"),
        F.count(F.lit(1)).alias("lines"),
    )


def read_state(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Load snapshot text files: (``path, node, rank, links``, dropped lines).

    The second frame lists unreadable lines with their path and reason.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("value")
    )
    parsed = parse_state_lines(raw)
    good = parsed.filter(F.col("reason").isNull()).select("path", *STATE_COLUMNS)
    dropped = parsed.filter(F.col("reason").isNotNull()).select("path", "value", "reason")
    return good, dropped


def state_lines(state: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Render ``node, rank, links`` as ``keep..., node, value`` text lines.

    A node or link holding a comma, tab or line break cannot be written in
    this format and makes the job fail.
    """
    bad = F.col("node").rlike("[,\t\r\n]") | F.exists(
        F.coalesce(F.col("links"), F.array().cast("array<string>")),
        lambda x: x.rlike("[,\t\r\n]"),
    )
    value = F.concat(
        F.col("node"),
        F.lit("\t"),
        text.java_double_text(F.col("rank")),
        F.lit("\t"),
        F.array_join(F.coalesce(F.col("links"), F.array().cast("array<string>")), ","),
    )
    return state.select(
        *keep,
        "node",
        F.when(
            bad,
            F.raise_error(F.concat(F.lit("id cannot be written as snapshot text: "), F.col("node"))),
        )
        .otherwise(value)
        .alias("value"),
    )


def write_state(state: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a snapshot as text files under ``path``."""
    state_lines(state).select("value").write.mode(mode).text(path)


def ranking_lines(ranking: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``rank TAB node`` text for a ``keep..., rank, node`` frame."""
    return ranking.select(
        *keep,
        F.concat(text.java_double_text(F.col("rank")), F.lit("\t"), F.col("node")).alias("value"),
        "rank",
        "node",
    )


def write_ranking(
    ranking: DataFrame, path: str, *, single_file: bool = False, mode: str = "errorifexists"
) -> None:
    """Write ``rank TAB node`` lines in ascending order, without a header.

    The global sort range-partitions the rows, so part files read in name
    order give the lines in order.  ``single_file`` first brings the sorted
    rows into one partition, which only suits small results.
    """
    lines = ranking_lines(ranking)
    if single_file:
        out = lines.repartition(1).sortWithinPartitions("rank", "node")
    else:
        out = lines.orderBy("rank", "node")
    out.select("value").write.mode(mode).text(path)
