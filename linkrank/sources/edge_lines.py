"""Edge-list input: raw lines to a typed, validated multiset of edges.

A lines frame has the columns ``path, line_no, value, landed`` -- one row per
line of an input file.  It comes either from the ``edge_lines`` table, where
re-delivered files show up as repeated ``(path, line_no)`` rows, or from
:func:`read_edge_lines`, which reads a folder tree of text files.

Rules applied to every line:

* files whose name starts with ``_`` or ``.`` are temporary and skipped;
* each ``(path, line_no)`` counts once (re-delivered copies are identical);
* a byte-order mark at the start of line 1 and one trailing CR are removed;
* empty lines and lines starting with ``#`` are skipped;
* a valid line is exactly two non-empty tab-separated fields.  Ids are kept as
  exact text: ``1``, ``01`` and ``1 `` are three nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank import session
from linkrank.functions import text
from linkrank.operators.joins import lookup_join

LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("landed", T.TimestampType()),
    ]
)

EDGE_SCHEMA = T.StructType(
    [T.StructField("src", T.StringType()), T.StructField("dst", T.StringType())]
)

MALFORMED_KINDS = ("no_tab", "extra_field", "empty_id", "comma_id")


def read_edge_lines(spark: SparkSession, path: str, *, numbered: bool = True) -> DataFrame:
    """Read a folder tree (or one file) of edge-list text files as lines.

    Lines end at LF, CR LF or a lone CR.  Compressed files (``.gz``, ``.bz2`` ...)
    are decoded by extension, and Spark's file listing already skips names
    starting with ``_`` or ``.``.

    ``line_no`` counts every line of its file from 1.  Large plain files are read
    in several blocks at once, so the lines are checkpointed as read and numbered
    from the line counts of the blocks before theirs.  Without ``numbered`` that
    step is left out and ``line_no`` is null.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("path"),
        "value",
        F.col("_metadata.file_modification_time").alias("landed"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    if not numbered:
        return raw.select("path", F.lit(None).cast("bigint").alias("line_no"), "value", "landed")
    session.checkpoint_dir(spark)
    read = raw.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    blocks = read.groupBy("path", "block").agg(F.count(F.lit(1)).alias("lines"), F.min("row").alias("first_row"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first_lines = blocks.select("path", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first_row") + 1).alias("shift"))
    lines = lookup_join(read, first_lines, ["path", "block"]).withColumn("line_no", F.col("row") + F.col("shift"))
    # Reading takes one mark off the start of a file; the line rules expect to do that.
    second_mark = (F.col("line_no") == 1) & F.col("value").startswith(text.BOM)
    value = F.when(second_mark, F.concat(F.lit(text.BOM), "value")).otherwise(F.col("value"))
    return lines.select("path", "line_no", value.alias("value"), "landed")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Keep each ``(path, line_no)`` once; rows without a line number all stay.

    Copies of a line are identical rows, so a distinct over the row (a hash
    aggregate with map-side combining) removes them.
    """
    numbered = lines.filter(F.col("line_no").isNotNull()).distinct()
    unnumbered = lines.filter(F.col("line_no").isNull())
    return numbered.unionByName(unnumbered)


def classify_lines(
    lines: DataFrame,
    *,
    skip_hidden: bool = True,
    deduplicate: bool = True,
    reject_commas: bool = False,
) -> DataFrame:
    """Tag each line with its kind and, for valid lines, its two ids.

    Adds ``kind`` and ``src``/``dst``.  ``kind`` is one of ``blank``,
    ``comment``, ``no_tab``, ``extra_field``, ``empty_id``, ``comma_id``
    (only with ``reject_commas``: an id the snapshot text format cannot hold)
    or ``valid``.
    """
    if skip_hidden:
        lines = lines.filter(~text.is_hidden_file(F.col("path")))
    if deduplicate:
        lines = distinct_lines(lines)
    value, line_no = F.col("value"), F.col("line_no")
    out = lines.withColumn("kind", text.raw_line_kind(value, line_no))
    is_valid = F.col("kind") == "valid"
    out = out.withColumn("src", F.when(is_valid, text.raw_source(value, line_no))).withColumn(
        "dst", F.when(is_valid, text.raw_target(value))
    )
    if reject_commas:
        has_comma = F.contains(F.col("src"), F.lit(",")) | F.contains(F.col("dst"), F.lit(","))
        comma = is_valid & has_comma
        out = (
            out.withColumn("kind", F.when(comma, F.lit("comma_id")).otherwise(F.col("kind")))
            .withColumn("src", F.when(~comma, F.col("src")))
            .withColumn("dst", F.when(~comma, F.col("dst")))
        )
    return out


def valid_edge_lines(lines: DataFrame, *, reject_commas: bool = False) -> DataFrame:
    """Valid lines with provenance: ``src, dst, path, line_no, landed``."""
    return (
        classify_lines(lines, reject_commas=reject_commas)
        .filter(F.col("kind") == "valid")
        .select("src", "dst", "path", "line_no", "landed")
    )


def edges_of_lines(lines: DataFrame, *, reject_commas: bool = False) -> DataFrame:
    """The directed edge multiset ``src, dst`` of a lines frame."""
    return valid_edge_lines(lines, reject_commas=reject_commas).select("src", "dst")


def malformed_lines(lines: DataFrame, *, reject_commas: bool = False) -> DataFrame:
    """Lines that are neither blank, comments nor valid edges, with a reason."""
    return (
        classify_lines(lines, reject_commas=reject_commas)
        .filter(F.col("kind").isin(*MALFORMED_KINDS))
        .select("path", "line_no", "value", F.col("kind").alias("reason"))
    )


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line that is neither blank nor a comment: ``path, line_no, src, dst, reason``.

    ``reason`` is null for an edge; for other lines it says why there are no ids.
    """
    kind = F.col("kind")
    return classify_lines(lines).filter(~kind.isin("blank", "comment")).select(
        "path", "line_no", "src", "dst", F.when(kind != "valid", kind).alias("reason")
    )


def drop_comments(lines: DataFrame) -> DataFrame:
    """Remove lines whose very first character is '#'; nothing else changes."""
    return lines.filter(~F.col("value").startswith("#"))


def split_edges(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Split raw line values at the tab into ``src`` and ``dst``.

    The value is used exactly as stored.  A value is valid when it holds
    exactly one tab with non-empty text on both sides.  ``on_malformed='drop'``
    drops the other rows; ``'fail'`` makes the job raise on the first one.
    """
    if on_malformed not in ("fail", "drop"):
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    parts = F.split(F.col("value"), "\t", -1)
    ok = (F.size(parts) == 2) & (F.get(parts, 0) != "") & (F.get(parts, 1) != "")
    keep = [c for c in lines.columns if c != "value"]
    if on_malformed == "fail":
        # In the filter, so that no plan can prune the check away.
        ok = ok | F.raise_error(F.concat(F.lit("malformed edge line: "), F.col("value"))).cast("boolean")
    checked = lines.filter(ok)
    return checked.select(
        *keep, F.get(parts, 0).alias("src"), F.get(parts, 1).alias("dst")
    )


def read_edge_list(spark: SparkSession, path: str, *, reject_commas: bool = False) -> DataFrame:
    """Load edge-list files (a folder tree, compressed or not) as ``src, dst``."""
    return edges_of_lines(read_edge_lines(spark, path, numbered=False), reject_commas=reject_commas)


def check_edges(edges: DataFrame) -> DataFrame:
    """Refuse null or empty ids in an edge frame given by a caller."""
    bad = (F.coalesce("src", F.lit("")) == "") | (F.coalesce("dst", F.lit("")) == "")
    return edges.filter(~bad | F.raise_error(F.lit("edge ids must be non-empty text")).cast("boolean"))
