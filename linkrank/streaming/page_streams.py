"""Streaming jobs over crawled page links as they are ingested.

Files of ``page_links`` rows land in ingestion order.  A row repeating a
``link_id`` already taken in is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.plans.page_jobs import merge_current_links
from linkrank.streaming import common

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def link_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    return common.file_stream(spark, landing, common.PAGE_LINK_SCHEMA, files_per_batch)


def stream_current_links(
    spark: SparkSession,
    landing: str,
    state_root: str,
    files_per_batch: int = 1,
    state_partitions: int | None = None,
) -> DataFrame:
    """Upsert arriving links so each page keeps the links of its latest fetch.

    Every batch writes a new version of the current-links table from the
    previous version and the batch; progress is in the checkpoint, so a
    restart continues from the last committed version.
    """
    table = f"{state_root}/current_links"

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = common.latest_version(spark, table, before=batch_id)
        fresh = batch.filter(F.col("src").isNotNull())
        merged = merge_current_links(previous, fresh)
        common.write_version(merged, table, batch_id)

    with common.shuffle_partitions(spark, state_partitions):
        common.run_until_caught_up(
            link_stream(spark, landing, files_per_batch), f"{state_root}/_checkpoint", handle
        )
    current = common.latest_version(spark, table)
    if current is None:
        return spark.createDataFrame([], "link_id long, src string, dst string, crawled timestamp")
    return current.select("link_id", "src", "dst", "crawled")


def stream_site_daily_links(
    spark: SparkSession,
    landing: str,
    state_root: str,
    files_per_batch: int = 1,
    state_partitions: int | None = None,
) -> DataFrame:
    """Accepted and late rows per site and crawl day, with a one-day watermark.

    Rows are taken in ingestion order (ties by ``link_id``); the watermark a
    row meets is the largest ``crawled`` of the rows before it minus 24 hours,
    carried from batch to batch in a one-row table.
    """
    seen_root = f"{state_root}/seen_ids"
    marks_root = f"{state_root}/max_crawled"
    rows_root = f"{state_root}/rows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["link_id"])
        seen = common.read_batches(spark, seen_root)
        if seen is not None:
            rows = rows.join(seen.filter(F.col("batch") < batch_id).drop("batch"), on="link_id", how="left_anti")
        prior = common.latest_version(spark, marks_root, before=batch_id)
        carried = prior.first()[0] if prior is not None else None
        micros = F.unix_micros("crawled")
        # The largest time before a row: of its own hour so far, and of the hours before it.
        earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("hour", F.coalesce(F.floor(F.unix_micros("ingested") / HOUR_MICROS), F.lit(0))).persist()
        hours = rows.groupBy("hour").agg(F.max(micros).alias("most")).select("hour", F.max("most").over(earlier.orderBy("hour")).alias("before"))
        rows = rows.join(F.broadcast(hours), "hour")
        in_hour = F.max(micros).over(earlier.partitionBy("hour").orderBy("ingested", "link_id"))
        seen_max = F.greatest(in_hour, F.col("before"), F.lit(carried).cast("bigint"))
        decided = rows.withColumn(
            "late", F.coalesce(micros < seen_max - F.lit(DAY_MICROS), F.lit(False))
        ).withColumn("day", F.date_from_unix_date(F.floor(micros / F.lit(DAY_MICROS)).cast("int")))
        decided = decided.persist()
        common.append_batch(decided.select("link_id"), seen_root, batch_id)
        common.append_batch(decided.select("link_id", "site", "day", "late"), rows_root, batch_id)
        new_max = decided.agg(F.max(micros)).first()[0]
        known = [v for v in (carried, new_max) if v is not None]
        common.write_version(
            spark.createDataFrame([(max(known) if known else None,)], "max_crawled long"),
            marks_root,
            batch_id,
        )
        decided.unpersist()

    with common.shuffle_partitions(spark, state_partitions):
        common.run_until_caught_up(
            link_stream(spark, landing, files_per_batch), f"{state_root}/_checkpoint", handle
        )
    taken = common.read_batches(spark, rows_root)
    if taken is None:
        return spark.createDataFrame([], "site string, day date, links long, late long")
    per_day = taken.dropDuplicates(["link_id"]).groupBy("site", "day").agg(
        F.count(F.when(~F.col("late"), 1)).alias("links"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
    )
    return per_day.filter(F.col("links") > 0)
