"""Find passages of benchmark items in documents.

An item is searched for by its windows: every run of ``WINDOW`` consecutive
words, or all its words if it has fewer.  This is a prefix-filtered set join.
The word shingles of a window are ordered by how often they occur in the
documents; as a whole window must be contained, its rarest shingle alone is
the prefix that a document must share.  Where that shingle occurs, its place in
the window says where the window would begin and end; if that lies within the
document, the words themselves are compared.

Items are joined in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.hashing import NON_ALNUM, WordHasher, byte_texts, shingles
from linkrank.session import load_table

WINDOW = 10
SHINGLE = 3
BLOCK_BYTES = 8_000_000
SPANS = "struct<n_words:long,spans:array<struct<item_id:string,start:int,end:int>>>"


def item_windows(items: list[tuple[str, bytes]]) -> dict[bytes, tuple[np.ndarray, set[str]]]:
    """Word hashes and item ids of each different window, keyed by its lower-cased words."""
    hasher, out = WordHasher(NON_ALNUM), {}
    for item, text in items:
        starts, ends, hashes = hasher(text)
        lower = text.lower()
        words = [lower[a:b] for a, b in zip(starts, ends)]
        for i in range(max(1, len(words) - WINDOW + 1) if words else 0):
            out.setdefault(b" ".join(words[i : i + WINDOW]), (hashes[i : i + WINDOW], set()))[1].add(item)
    return out


def shingle_counts(docs: DataFrame, wanted: dict[int, np.ndarray]) -> dict[int, int]:
    """How often each wanted shingle hash (sorted, by shingle width) occurs in all documents."""

    def count(batches):
        hasher = WordHasher(NON_ALNUM)
        totals = {w: np.zeros(len(keys) + 1, np.int64) for w, keys in wanted.items()}
        for batch in batches:
            for text in byte_texts(batch["text"]):
                words = hasher(text)[2]
                for w, keys in wanted.items():
                    if len(words) >= w:
                        found = shingles(words, w)
                        at = np.searchsorted(keys, found)
                        at[keys[np.minimum(at, len(keys) - 1)] != found] = len(keys)
                        totals[w] += np.bincount(at, minlength=len(keys) + 1)
        for w, keys in wanted.items():
            seen = np.flatnonzero(totals[w][:-1])
            yield pa.RecordBatch.from_pydict({"shingle": keys[seen].view(np.int64), "n": totals[w][seen]})

    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    return dict(zip(counted["shingle"].to_numpy().view(np.uint64).tolist(), counted["n"].to_pylist()))


def prefixes(docs: DataFrame, windows: dict[bytes, tuple[np.ndarray, set[str]]]) -> dict[int, dict[int, list]]:
    """By shingle width and hash: the windows whose rarest shingle it is, with its place in them."""
    parts = {key: shingles(hashes, SHINGLE) for key, (hashes, _) in windows.items()}
    by_width: dict[int, list] = {}
    for key, own in parts.items():
        by_width.setdefault(min(SHINGLE, len(windows[key][0])), []).append(own)
    counts = shingle_counts(docs, {w: np.unique(np.concatenate(own)) for w, own in by_width.items()})
    out: dict[int, dict[int, list]] = {}
    for key, own in parts.items():
        hashes, items = windows[key]
        rarest = min(range(len(own)), key=lambda i: (counts.get(int(own[i]), 0), int(own[i])))
        if counts.get(int(own[rarest]), 0):
            out.setdefault(min(SHINGLE, len(hashes)), {}).setdefault(int(own[rarest]), []).append((rarest, len(hashes), key, sorted(items)))
    return out


def passage_spans(text: Column, keys: dict[int, dict[int, list]]) -> Column:
    """Number of words of a text and the word spans that are windows of items."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(keys)
    state = []

    def spans(text: bytes) -> dict:
        hasher, tables = state[0]
        starts, ends, words = hasher(text)
        found: dict[str, list[list[int]]] = {}
        for width, (sorted_keys, windows) in tables.items():
            if len(words) < width:
                continue
            own = shingles(words, width)
            at = np.minimum(np.searchsorted(sorted_keys, own), len(sorted_keys) - 1)
            for p in np.flatnonzero(sorted_keys[at] == own).tolist():
                for place, length, key, items in windows[int(own[p])]:
                    a, b = p - place, p - place + length
                    if a < 0 or b > len(words) or b" ".join(text[s:e].lower() for s, e in zip(starts[a:b], ends[a:b])) != key:
                        continue
                    for item in items:
                        found.setdefault(item, []).append([a, b])
        out = []
        for item, hits in found.items():
            merged: list[list[int]] = []
            for a, b in sorted(hits):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(b, merged[-1][1])
                else:
                    merged.append([a, b])
            out += [{"item_id": item, "start": a, "end": b} for a, b in merged]
        return {"n_words": len(words), "spans": out}

    def batch(texts):
        if not state:
            state.append((WordHasher(NON_ALNUM), {w: (np.sort(np.fromiter(t, np.uint64, len(t))), t) for w, t in shared.value.items()}))
        span = pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array([spans(t) for t in byte_texts(texts)], pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span))]))

    return F.arrow_udf(batch, SPANS, F.ArrowUDFType.SCALAR)(text)


def with_passages(docs: DataFrame, benchmark: DataFrame, name: str = "passages") -> DataFrame:
    """Add struct ``name`` to documents: n_words, and spans (item_id, start, end in words) of item passages.

    Null texts have no words; items without words match nothing; an item id is
    returned as text, null as empty text.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        windows = item_windows(list(zip(part["item_id"].to_pylist(), byte_texts(part["text"].combine_chunks()))))
        found.append(passage_spans(F.col("text"), prefixes(docs, windows) if windows else {}))
    if len(found) == 1:
        return docs.withColumn(name, found[0])
    parts = [f"{name}_{i}" for i in range(blocks)]
    joined = F.struct(F.col(parts[0])["n_words"].alias("n_words"), F.concat(*[F.col(p)["spans"] for p in parts]).alias("spans"))
    return docs.withColumns(dict(zip(parts, found))).withColumn(name, joined).drop(*parts)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside item passages, and the items they come from."""
    docs = with_passages(load_table(spark, folder, "documents").select("doc_id", "text"), load_table(spark, folder, "benchmark"))
    spans = F.col("passages")["spans"]
    hit = F.size(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["end"] - 1)))))
    items = F.array_sort(F.array_distinct(spans["item_id"]))
    return docs.select(
        "doc_id",
        F.col("passages")["n_words"].alias("n_words"),
        hit.cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size(spans) > 0).alias("contaminated"),
    )
