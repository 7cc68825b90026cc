"""Load edge-list lines into a typed edge table, exactly once per line.

Valid edges and quarantined lines go to one Parquet dataset partitioned by
``status`` (``edge`` or ``malformed``).  A later load skips the lines (path and
line number) that are already recorded.  So loading files again adds nothing, a
file that arrives in parts is recorded whole, and a load that stopped halfway
is completed by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources import edge_lines as el

#: Up to so many files of a load are named in the filter on the table.
LISTED_FILES = 1000


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def unrecorded_lines(lines: DataFrame, table_path: str) -> DataFrame:
    """The lines that the table does not hold yet.

    The scan of the table is limited to the files of ``lines`` when they are few.
    Lines without a number count as recorded once their file is.
    """
    spark = lines.sparkSession
    if not path_exists(spark, table_path) or not (written := spark.read.parquet(table_path)).columns:
        return lines
    paths = [r[0] for r in lines.select("path").distinct().limit(LISTED_FILES + 1).collect()]
    if len(paths) <= LISTED_FILES:
        written = written.where(F.col("path").isin(paths))
    known = written.select(F.col("path").alias("_path"), F.col("line_no").alias("_line")).distinct()
    same = (F.col("path") == F.col("_path")) & F.col("line_no").eqNullSafe(F.col("_line"))
    return lines.join(known, same, "left_anti")


def ingest_records(lines: DataFrame, *, reject_commas: bool = False) -> DataFrame:
    """One row per valid or malformed line, tagged with ``status``."""
    classified = el.classify_lines(lines, reject_commas=reject_commas)
    kept = classified.filter(F.col("kind").isin("valid", *el.MALFORMED_KINDS))
    return kept.select(
        "src",
        "dst",
        "path",
        "line_no",
        "landed",
        F.when(F.col("kind") == "valid", F.lit(None).cast("string"))
        .otherwise(F.col("value"))
        .alias("value"),
        F.when(F.col("kind") == "valid", F.lit(None).cast("string"))
        .otherwise(F.col("kind"))
        .alias("reason"),
        F.when(F.col("kind") == "valid", F.lit("edge")).otherwise(F.lit("malformed")).alias("status"),
    )


def ingest_edge_lines(
    lines: DataFrame, table_path: str, *, reject_commas: bool = False
) -> None:
    """Append the lines not yet recorded in ``table_path``."""
    records = ingest_records(unrecorded_lines(lines, table_path), reject_commas=reject_commas)
    records.write.mode("append").partitionBy("status").parquet(table_path)


def read_edge_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The edges of an ingested table: ``src, dst, path, line_no, landed``."""
    return (
        spark.read.parquet(table_path)
        .filter(F.col("status") == "edge")
        .select("src", "dst", "path", "line_no", "landed")
    )


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """The quarantined lines: ``path, line_no, value, reason``."""
    return (
        spark.read.parquet(table_path)
        .filter(F.col("status") == "malformed")
        .select("path", "line_no", "value", "reason")
    )
