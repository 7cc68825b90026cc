"""Remove passages of several lines that repeat across documents.

A chunk is a run of whole lines with at least ``CHUNK_WORDS`` words.  Rolling
hashes over the lines' hashes name the chunk that starts at each line, and of
all chunks within the next ``PASSAGE_WORDS`` words the one with the smallest
hash is kept.  That choice depends on nothing around these words, so it is the
same wherever a passage stands, and every longer passage holds a kept chunk.

Where a kept chunk occurs more than once, the copy in the smallest document id
stays.  The others are followed line by line to both ends of what they have in
common with it, compared with its bytes, and removed.  So a repeated passage
goes whole, and where its lines first stood in several documents, each part that
stays has at most ``PASSAGE_WORDS`` words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank import session
from linkrank.llm.hashing import INVERSE, byte_texts, mixed, powers

#: Least words in a chunk.
CHUNK_WORDS = 30
#: Every repeated passage with more words is found.  A single line is a chunk only if it has more.
PASSAGE_WORDS = 50


def line_ranges(text: bytes) -> list[tuple[int, int]]:
    """Byte ranges of the lines that are not blank."""
    ranges, at = [], 0
    for line in text.split(b"\n"):
        if line.strip():
            ranges.append((at, at + len(line)))
        at += len(line) + 1
    return ranges


def chosen_chunks(text: bytes) -> list[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """Per kept chunk: its first line, number of lines, hash, and the hashes of the lines before it (nearest first) and from it on."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    words = np.array([len(line.split()) for line in lines], np.int64)
    if words.sum() <= PASSAGE_WORDS:
        return []
    n, total = len(lines), np.concatenate([[0], np.cumsum(words)])
    own = np.arange(n)
    reach = np.searchsorted(total, total[:-1] + PASSAGE_WORDS, "right")  # n + 1 if too few words follow
    stop = np.searchsorted(total, total[:-1] + CHUNK_WORDS)
    stop = np.where(words > PASSAGE_WORDS, own + 1, np.maximum(stop, own + 2))

    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, n)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(n), dtype=np.uint64)])
    rolled = mixed((sums[np.minimum(stop, n)] - sums[:-1]) * powers(n, INVERSE))

    start = np.flatnonzero(reach <= n)
    best = start.copy()
    for step in range(1, int((reach[start] - start).max())):
        other = np.minimum(start + step, n - 1)
        better = (start + step < n) & (stop[other] <= reach[start]) & (rolled[other] < rolled[best])
        best[better] = other[better]

    found, signed = [], hashes.view(np.int64)
    for at in np.unique(best).tolist():
        before = np.searchsorted(total, total[at] - PASSAGE_WORDS)
        after = max(stop[at], min(reach[at + 1], n) if at + 1 < n else n)
        found.append((at, int(stop[at]) - at, int(rolled[at : at + 1].view(np.int64)[0]), signed[before:at][::-1], signed[at:after]))
    return found


def chunks(docs: DataFrame) -> DataFrame:
    """The kept chunks of all texts; ``version`` tells texts with the same id apart."""

    def read(batches):
        for batch in batches:
            for small in range(0, len(batch), 512):
                part = batch.slice(small, 512)
                found = [(i, *chunk) for i, text in enumerate(byte_texts(part["text"])) for chunk in chosen_chunks(text)]
                if found:
                    row, line, n, key, before, after = zip(*found)
                    ids = part.select(["doc_id", "version"]).take(pa.array(row))
                    lists = [pa.array(list(x), pa.list_(pa.int64())) for x in (before, after)]
                    yield pa.RecordBatch.from_arrays([*ids.columns, pa.array(line, pa.int32()), pa.array(n, pa.int32()), pa.array(key, pa.int64()), *lists], ["doc_id", "version", "line", "n", "chunk", "before", "after"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(read, f"doc_id {kind}, version long, line int, n int, chunk long, before array<long>, after array<long>")


def _equal_items(a: Column, b: Column) -> Column:
    """How many first items two arrays share."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Ranges of lines (start, stop) that equal those ``shift`` lines earlier in text ``first_id``, ``first_version``.

    Within one text a chunk that overlaps its first copy stays.
    """
    found = chunks(docs)
    first = F.min(F.struct("doc_id", "version", "line", "before", "after")).alias("first")
    repeated = found.groupBy("chunk").agg(F.count(F.lit(1)).alias("copies"), first).where("copies > 1").select("chunk", "first")
    same = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
    room = F.when(same, F.col("shift") - F.col("n")).otherwise(2**31 - 1)
    met = found.join(repeated, "chunk").withColumn("shift", F.col("line") - F.col("first.line"))
    met = met.withColumns({"onward": _equal_items(F.col("after"), F.col("first.after")), "room": room}).where("room >= 0 and onward >= n")
    back = F.least(_equal_items(F.col("before"), F.col("first.before")), "room")
    texts = ["doc_id", "version", "first_id", "first_version", "shift"]
    ranges = met.select(
        "doc_id", "version", F.col("first.doc_id").alias("first_id"), F.col("first.version").alias("first_version"), "shift",
        (F.col("line") - back).alias("start"), (F.col("line") + F.col("onward")).alias("stop"),
    )
    # Ranges of neighbouring chunks overlap; those that touch become one.
    order = Window.partitionBy(*texts).orderBy("start", "stop")
    apart = F.col("start") > F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    joined = ranges.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("range", F.sum("apart").over(order))
    return joined.groupBy(*texts, "range").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("range")


def _with_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add column ``ranges`` to the rows, an array of what ``ranges`` has besides doc_id and version."""
    columns = [c for c in ranges.columns if c not in ("doc_id", "version")]
    grouped = ranges.groupBy("doc_id", "version").agg(F.collect_set(F.struct(*columns)).alias("ranges"))
    return rows.join(grouped, ["doc_id", "version"], "left")


def first_copies(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The bytes of the lines that stay, for every range in ``found``: doc_id, version, start, stop, lines."""

    def batch(whole, ranges):
        rows = []
        for text, wanted in zip(byte_texts(whole.field("text")), ranges.to_pylist()):
            lines = [text[a:b] for a, b in line_ranges(text)] if wanted else []
            rows.append([r | {"lines": b"\n".join(lines[r["start"] : r["stop"]])} for r in wanted or []])
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("lines", pa.binary())])))

    first = [(F.col(c) - F.col("shift")).alias(c) for c in ("start", "stop")]
    wanted = found.select(F.col("first_id").alias("doc_id"), F.col("first_version").alias("version"), *first).distinct()
    read = F.arrow_udf(batch, "array<struct<start:int,stop:int,lines:binary>>", F.ArrowUDFType.SCALAR)
    return _with_ranges(rows, wanted).select("doc_id", "version", F.inline(read("whole", "ranges")))


def without_lines(whole: Column, ranges: Column) -> Column:
    """Struct of what is left of a row's text and the number of words removed; only lines equal to ``lines`` go."""

    def cut(text: bytes, ranges: list[dict]) -> tuple[bytes, int]:
        lines, out, at, removed = line_ranges(text), [], 0, 0
        for r in sorted(ranges, key=lambda r: (r["start"], r["stop"])):
            own = lines[r["start"] : r["stop"]]
            if own[-1][1] > at and b"\n".join(text[a:b] for a, b in own) == r["lines"]:
                start, end = max(own[0][0], at), own[-1][1]
                out.append(text[at:start])
                at, removed = end + (text[end : end + 1] == b"\n"), removed + len(text[start:end].split())
        return b"".join([*out, text[at:]]), removed

    def batch(whole, ranges):
        texts = whole.field("text").cast("binary").to_pylist()
        rows = [(None, 0) if t is None else cut(t, r) if r else (t, 0) for t, r in zip(texts, ranges.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.binary()).cast("string"), pa.array([r[1] for r in rows], pa.int64())], ["text", "words"])

    return F.arrow_udf(batch, "struct<text:string,words:long>", F.ArrowUDFType.SCALAR)(whole, ranges)


def remove_repeated_passages(docs: DataFrame, removed: str = "removed_words") -> DataFrame:
    """Documents without repeated passages, and how many words each lost in column ``removed``.

    All rows and other columns stay, whatever their names.  Null and empty texts
    stay as they are, and so do rows without an id, which count as no one's copy.
    Equal rows are one document and are cut alike; different texts with the same
    id are different documents.
    """
    session.checkpoint_dir(docs.sparkSession)
    version = F.xxhash64("text").alias("version")
    found = repeated_lines(docs.where("doc_id is not null").select("doc_id", version, "text")).checkpoint()
    # Both uses of ``rows`` join whole rows, and null-safe keys let no filter into one of
    # them alone, so Spark shuffles the texts once for the two.
    rows = docs.select("doc_id", version, F.struct(*[c for c in docs.columns if c not in ("doc_id", removed)]).alias("whole"))
    copies = found.withColumns({"first_start": F.col("start") - F.col("shift"), "first_stop": F.col("stop") - F.col("shift")})
    kept = first_copies(rows, found).toDF("kept_id", "kept_version", "kept_start", "kept_stop", "lines")
    same = [F.col(f"first_{c}").eqNullSafe(F.col(f"kept_{c}")) for c in ("id", "version", "start", "stop")]
    ranges = copies.join(kept, same).select("doc_id", "version", "start", "stop", "lines")
    cut = _with_ranges(rows, ranges).withColumn("cut", without_lines(F.col("whole"), F.col("ranges")))
    source = {"doc_id": F.col("doc_id"), "text": F.col("cut")["text"].alias("text")}
    columns = [source.get(c, F.col("whole")[c].alias(c)) for c in docs.columns if c != removed]
    return cut.select(*columns, F.col("cut")["words"].alias(removed))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text after repeated passages are removed, with the number of words removed."""
    return remove_repeated_passages(session.load_table(spark, folder, "documents").select("doc_id", "text"))
