"""Exact ranked search of texts for the words of many queries.

Texts are read once into postings: which query terms each holds, and how often.
They are then searched term at a time, rarest first.  A text gets an accumulator when
a term finds it; once the terms left can't lift a new text to the k-th best partial
score, no more are made, and those that exist are completed exactly.  Tasks search
their own texts and keep k per query, and Spark merges these.

Queries are taken in blocks of a bounded number of terms, each with a pass of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.hashing import NON_ALNUM, byte_texts
from linkrank.session import load_table, work_root

#: Texts returned for each query.
TOP = 50
#: Terms of the queries that are searched in one pass, and so held by each task.
BLOCK_TERMS = 500_000
#: Groups that the tasks' results for a query are cut down in before they meet.
MERGE_GROUPS = 64

_PLAIN = bytes(0x20 if b in NON_ALNUM else b + 0x20 if 0x41 <= b <= 0x5A else b for b in range(256))
_NO_ID = np.iinfo(np.int64).min


def terms(text: bytes) -> list[bytes]:
    """Runs of digits, ASCII letters (in lower case) and characters outside ASCII."""
    return text.translate(_PLAIN).split()


def query_blocks(queries: DataFrame, most_terms: int = BLOCK_TERMS) -> Iterator[list[tuple]]:
    """Blocks of (item_id, distinct terms), read from Spark one after the other."""
    block, size = [], 0
    for row in queries.select("item_id", "text").toLocalIterator():
        found = sorted(set(terms((row["text"] or "").encode())))
        if block and size + len(found) > most_terms:
            yield block
            block, size = [], 0
        block.append((row["item_id"], found))
        size += len(found)
    if block:
        yield block


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per text: doc_id, n (all its terms) and which terms of the vocabulary it holds how often."""

    def read(batches):
        for batch in batches:
            sizes, held, counts, ends = [], [], [], [0]
            for text in byte_texts(batch["text"]):
                words = terms(text)
                numbers = np.fromiter((n for n in map(vocabulary.get, words) if n is not None), np.int32)
                numbers, times = np.unique(numbers, return_counts=True)
                sizes.append(len(words))
                held.append(numbers)
                counts.append(times)
                ends.append(ends[-1] + len(numbers))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *x]).astype(np.int32))) for x in (held, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, n long, terms array<int>, times array<int>")


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores and their ids; of equal scores, those with the smaller ids."""
    first = np.lexsort((ids, -scores))[:k]
    return scores[first], ids[first]


class PostingLists:
    """What each term adds to the score of each text of one batch, by term."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids = batch["doc_id"].fill_null(int(_NO_ID)).to_numpy()
        length = 50 + 50 * batch["n"].to_numpy() * n_docs // max(1, n_terms)
        held, times = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        text = np.repeat(np.arange(len(batch)), batch["terms"].value_lengths().to_numpy())
        adds = weights[held] * (10**9 * times // (1000 * times + 20 * length[text]))
        order = np.argsort(held, kind="stable")
        self.text, self.adds = text[order], adds[order]
        self.ends = np.searchsorted(held[order], np.arange(len(weights) + 1))
        full = np.flatnonzero(np.diff(self.ends))
        self.most = np.zeros(len(weights), np.int64)
        if len(full):
            self.most[full] = np.maximum.reduceat(self.adds, self.ends[full])

    def search(self, query: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of texts that may be among the k best; none below ``least`` is needed."""
        query = query[self.most[query] > 0]
        left = np.append(np.cumsum(self.most[query][::-1])[::-1], 0)
        totals, made, growing = np.zeros(len(self.ids), np.int64), np.zeros(len(self.ids), bool), True
        for place, term in enumerate(query):
            if growing and left[place] < least:
                growing = False
            part = slice(self.ends[term], self.ends[term + 1])
            text, adds = self.text[part], self.adds[part]
            if growing:
                made[text] = True
                totals[text] += adds
                if left[place + 1] < totals.max() and np.count_nonzero(made) >= k:
                    least = max(least, int(np.partition(totals, -k)[-k]))
            else:
                old = made[text]
                totals[text[old]] += adds[old]
        found = made & (totals >= max(1, least))
        return totals[found], self.ids[found]


def _search_block(docs: DataFrame, block: list[tuple], k: int, item_type: str) -> DataFrame:
    vocabulary = {term: n for n, term in enumerate(sorted({t for _, found in block for t in found}))}
    folder = f"{work_root(docs.sparkSession)}/postings"
    postings(docs, vocabulary).write.parquet(folder)
    held = docs.sparkSession.read.parquet(folder)
    n_docs, n_terms = held.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    in_docs = np.zeros(len(vocabulary), np.int64)
    for term, n in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        in_docs[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in in_docs.tolist()], np.int64)
    numbers = [np.array([vocabulary[t] for t in found], np.int64) for _, found in block]
    queries = [n[np.argsort(in_docs[n], kind="stable")] for n in numbers]
    items = [item for item, _ in block]

    def search(batches):
        kept = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for batch in batches:
            lists = PostingLists(batch, weights, n_docs, n_terms)
            for q, query in enumerate(queries):
                scores, ids = kept[q]
                more = lists.search(query, k, int(scores[-1]) if len(scores) == k else 0)
                if len(more[0]):
                    kept[q] = best(np.concatenate([scores, more[0]]), np.concatenate([ids, more[1]]), k)
        for q, (scores, ids) in enumerate(kept):
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([q] * len(ids), pa.int32()), pa.array([items[q]] * len(ids)).cast(item_arrow), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)],
                    ["query", "item_id", "doc_id", "score"],
                )

    item_arrow = pa.string() if item_type == "string" else pa.int64()
    found = held.mapInArrow(search, f"query int, item_id {item_type}, doc_id long, score long")
    order = F.desc("score"), F.asc("doc_id")
    some = Window.partitionBy("query", "group").orderBy(*order)
    every = Window.partitionBy("query").orderBy(*order)
    fewer = found.withColumn("group", F.spark_partition_id() % MERGE_GROUPS).withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= k)
    return fewer.withColumn("rank", F.row_number().over(every)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = TOP, most_terms: int = BLOCK_TERMS) -> DataFrame:
    """The k best texts of ``docs`` (doc_id, text) for each row of ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score.  A rare term counts more, a
    repeated one ever less, and long texts a little less; only scores above 0 are
    returned, and equal ones rank by doc_id.  Null and empty texts are never found
    and, as queries, find nothing.  Queries that share an id are ranked apart; so are
    rows that repeat a document.  Document ids are whole numbers or null, item ids
    whole numbers or text.
    """
    item_type = "string" if queries.schema["item_id"].dataType.typeName() == "string" else "long"
    found = docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    for block in query_blocks(queries, most_terms):
        found = found.unionByName(_search_block(docs, block, k, item_type))
    return found


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that resemble each benchmark item most in their words."""
    return search(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
