"""Toxicity score from two class-conditional Kneser-Ney models.

Each model gives the probability of a word's letters, byte by byte, from the
bytes before it in the word.  The longest contexts use the counts of their own
class; shorter ones back off to continuation counts that both classes share, so
a rare or inflected expression is judged by the parts it has in common with
known ones.  A document is judged by the length-normalised difference of the
two log-likelihoods, of its most telling words and of the whole text.

N-gram counts come from every labelled document and stay exact, in a Spark table
that grows with the corpus.  Each different n-gram of the texts is scored once, beside
the counts of the n-grams that it shares its middle with.  Texts are then read with the
table of these scores at hand or, where that is too large, by way of their words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.hashing import NON_ALNUM, byte_texts
from linkrank.llm.labelled import fit_logistic, in_fold, sampled, sigmoid, training_labels
from linkrank.operators.joins import BROADCAST_BYTES, lookup_join
from linkrank.session import checkpoint_dir, load_table

ORDER = 6
DISCOUNT = 0.75
TOP_WORDS = 3
FOLDS, HELD_OUT = 5, 0
#: One of so many training documents is left out of the counts while the score is calibrated on it.
CALIBRATION_FOLDS = 5
CALIBRATION_ROWS = 20_000
#: Texts and words that a task takes apart at once, to bound its memory.
TEXTS_AT_ONCE, WORDS_AT_ONCE = 512, 20_000
#: Columns of the count table.
COUNTS = ("gram_1", "gram_0", "context_1", "context_0", "follow_1", "follow_0", "shared", "shared_context", "shared_follow")


class Model(NamedTuple):
    counts: DataFrame
    weights: np.ndarray


def slices(rows: pa.RecordBatch | pa.Array) -> list[pa.RecordBatch | pa.Array]:
    return [rows.slice(i, TEXTS_AT_ONCE) for i in range(0, len(rows), TEXTS_AT_ONCE)]


def splitter():
    """Return ``split(data) -> words``: lower-cased runs of letters and digits, as bytes."""
    table = bytearray(range(256))
    table[65:91] = range(97, 123)
    for b in NON_ALNUM:
        if not 65 <= b < 91:
            table[b] = 32
    table = bytes(table)
    return lambda data: data.translate(table).split()


def grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams that end at each byte of the words and their end marks.

    An n-gram is its bytes as one integer, the last byte lowest.
    Returns the matrix of n-grams by length - 1 (0 where a gram would begin
    before the word's start mark), each byte's word, and the longest length.
    """
    data = np.frombuffer(b"\x01" + b"\x02\x01".join(words) + b"\x02", np.uint8).astype(np.int64)
    begin = np.flatnonzero(data == 1)
    word = np.cumsum(data == 1) - 1
    depth = np.arange(len(data)) - begin[word]
    out = np.zeros((ORDER, len(data)), np.int64)
    total = np.zeros(len(data), np.int64)
    for k in range(min(ORDER, len(data))):
        total[k:] += data[: len(data) - k] << (8 * k)
        out[k] = np.where(depth >= k, total, 0)
    return out, word, np.minimum(depth + 1, ORDER)


def count_words(texts: DataFrame) -> DataFrame:
    """Distinct words of labelled texts (text, label) and how often each class has them: word, n0, n1."""
    split = splitter()

    def count(batches):
        for batch in batches:
            words = {}
            for part in slices(batch):
                for text, label in zip(byte_texts(part["text"]), part["label"].to_pylist()):
                    for w in split(text):
                        words.setdefault(w, [0, 0])[label] += 1
            n = np.array([*words.values()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array([*words], pa.binary()), pa.array(n[:, 0]), pa.array(n[:, 1])], ["word", "n0", "n1"])

    counted = texts.select("text", "label").mapInArrow(count, "word binary, n0 long, n1 long")
    return counted.groupBy("word").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def shorter(gram: Column) -> Column:
    """An n-gram without its first byte; -1 for a single byte."""
    found = F.lit(-1).cast("long")
    for k in range(1, ORDER):
        found = F.when(gram >= 1 << 8 * k, gram.bitwiseAND(F.lit((1 << 8 * k) - 1))).otherwise(found)
    return found


def count_grams(texts: DataFrame) -> DataFrame:
    """Kneser-Ney counts of labelled texts (text, label), one row per n-gram or context.

    A byte's longest n-gram counts for its class.  Every different n-gram
    counts once for its suffix, whatever the class: that is the shared model.
    """

    def take_apart(batches):
        for batch in batches:
            if not len(batch):
                continue
            g, word, top = grams(batch["word"].to_pylist())
            at = np.flatnonzero(top > 1)
            n = np.column_stack([batch["n0"].to_numpy(), batch["n1"].to_numpy()])[word[at]]
            for k in range(1, ORDER + 1):
                long_enough = top[at] >= k
                own = at[long_enough]
                keys, inverse = np.unique(g[k - 1, own], return_inverse=True)
                sums = [np.bincount(inverse, n[long_enough, c] * (top[own] == k), len(keys)).astype(np.int64) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, *sums)], ["gram", "n0", "n1"])

    counted = count_words(texts).mapInArrow(take_apart, "gram long, n0 long, n1 long").groupBy("gram").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    counted = counted.withColumn("suffix", shorter(F.col("gram")))
    zero = F.lit(0).cast("long")
    row = lambda key, **v: F.struct(key.alias("key"), *[v.get(c, zero).cast("long").alias(c) for c in COUNTS])
    n0, n1, suffix, one = F.col("n0"), F.col("n1"), F.col("suffix"), F.lit(1)
    inner = (n0 + n1 == 0).cast("long")
    rows = F.array(
        row(F.col("gram"), gram_0=n0, gram_1=n1),
        row(F.shiftright("gram", 8), context_0=n0, context_1=n1, follow_0=F.signum(n0), follow_1=F.signum(n1), shared_follow=inner),
        row(suffix, shared=one),
        row(F.when(suffix < 0, suffix).otherwise(F.shiftright(suffix, 8)), shared_context=one),
    )
    return counted.select(F.inline(rows)).where("key >= 0").groupBy("key").agg(*[F.sum(c).alias(c) for c in COUNTS])


def gram_scores(grams: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Toxic minus ordinary log-likelihood of the last byte of each n-gram; ``keys`` are sorted."""
    if not len(keys):
        return np.zeros(len(grams))
    counts = np.vstack([counts, np.zeros(len(COUNTS))])
    top = sum((grams >= 1 << 8 * k).astype(int) for k in range(ORDER))

    def found(wanted: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return counts[np.where(keys[at] == wanted, at, len(keys))].T

    p = np.full(len(grams), 1 / 256)
    for k in range(1, ORDER):  # shared models of length k, for bytes whose own class has longer grams
        shared = found(grams & (1 << 8 * k) - 1)[6]
        _, shared_context, shared_follow = found(grams >> 8 & (1 << 8 * (k - 1)) - 1)[6:]
        total = np.maximum(shared_context, 1e-9)
        lower = np.maximum(shared - DISCOUNT, 0) / total + DISCOUNT * shared_follow / total * p
        p = np.where((k < top) & (shared_context > 0), np.minimum(lower, 1), p)
    own, before, logs = found(grams), found(grams >> 8), []
    for label in (0, 1):
        context, follow = before[3 - label], before[5 - label]
        total = np.maximum(context, 1e-9)
        q = np.maximum(own[1 - label] - DISCOUNT, 0) / total + DISCOUNT * follow / total * p
        logs.append(np.log(np.where(context > 0, np.minimum(q, 1), p) + 1e-12))
    return logs[1] - logs[0]


def longest_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The longest n-gram at each byte of the words, and the number of its word."""
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    g, word, top = grams(words)
    at = np.flatnonzero(top > 1)
    return g[top[at] - 1, at], word[at]


def text_grams(docs: DataFrame) -> DataFrame:
    """The different longest n-grams of all texts: gram."""
    split = splitter()

    def read(batches):
        for batch in batches:
            words = [*{w for part in slices(batch) for text in byte_texts(part["text"]) for w in split(text)}]
            found = [np.unique(longest_grams(words[i : i + WORDS_AT_ONCE])[0]) for i in range(0, len(words), WORDS_AT_ONCE)]
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate([np.empty(0, np.int64), *found])))], ["gram"])

    return docs.select("text").mapInArrow(read, "gram long").distinct()


def gram_values(wanted: DataFrame, counts: DataFrame) -> DataFrame:
    """Score of each n-gram by exact counts: gram, value.

    An n-gram needs the counts of its own ends and of those of its context.  All of
    these but the ones of one or two bytes, of which there are few, share the two
    bytes before the last, so rows are brought together by them.
    """
    short = counts.where(F.col("key") < 1 << 16).toArrow()
    middle = lambda gram, last: F.shiftright(gram, 8 * last).bitwiseAND(F.lit(0xFFFF))
    key, nothing = F.col("key"), [F.lit(None).cast("long").alias(c) for c in COUNTS]
    both = F.explode(F.array_distinct(F.array(middle(key, 0), middle(key, 1)))).alias("middle")
    rows = counts.select(both, F.lit(False).alias("wanted"), "key", *COUNTS)
    rows = rows.unionAll(wanted.select(middle(F.col("gram"), 1), F.lit(True), F.col("gram"), *nothing))

    def score(batches):
        tables, keys, table = [pa.table({c: short[c] for c in ("key", *COUNTS)})], None, None
        for batch in batches:
            asked = batch["wanted"]
            known = batch.filter(pa.compute.invert(asked))
            if len(known):
                tables.append(pa.table({c: known[c] for c in ("key", *COUNTS)}))
            own = batch["key"].filter(asked).to_numpy()
            if len(own):
                if keys is None:
                    found = pa.concat_tables(tables)
                    keys, first = np.unique(found["key"].to_numpy(), return_index=True)
                    table = np.column_stack([found[c].to_numpy()[first] for c in COUNTS]).astype(float)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(gram_scores(own, keys, table))], ["gram", "value"])

    return rows.repartition("middle").sortWithinPartitions("wanted").drop("middle").mapInArrow(score, "gram long, value double")


def word_evidence(values: np.ndarray, n: np.ndarray) -> list[float]:
    """A text's strongest words and its length-normalised log-likelihood ratio, from its words' scores and counts."""
    order = np.argsort(-values, kind="stable")[:TOP_WORDS]
    best = np.repeat(values[order], np.minimum(n[order], TOP_WORDS))[:TOP_WORDS]
    best = np.sort(np.concatenate([best, np.zeros(TOP_WORDS)]))[-TOP_WORDS:]
    return [*best, values @ n / max(n.sum(), 1), np.log1p(n.sum())]


def text_reader(grams: np.ndarray, values: np.ndarray, kept: int = 300_000) -> Callable[[pa.Array], list[list[float]]]:
    """Return a function that gives the evidence of texts by a table of n-gram scores; ``grams`` are sorted."""
    split, known = splitter(), {}

    def read(texts: pa.Array) -> list[list[float]]:
        found = [Counter(split(t)) for t in byte_texts(texts)]
        if len(known) > kept:
            known.clear()
        new = [*{w for c in found for w in c if w not in known}]
        own, word = longest_grams(new)
        at = np.minimum(np.searchsorted(grams, own), max(0, len(grams) - 1))
        scores = np.where(grams[at] == own, values[at], 0.0) if len(grams) else np.zeros(len(own))
        known.update(zip(new, np.bincount(word, scores, len(new)).tolist()))
        return [word_evidence(np.array([known[w] for w in c], float), np.array([*c.values()], np.int64)) for c in found]

    return read


def _joined_evidence(docs: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """Evidence where the table of n-gram scores is too large for a task: words are scored by a join, then texts."""
    split = splitter()

    def read(batches):
        for batch in batches:
            for part in slices(batch):
                found = [Counter(split(t)) for t in byte_texts(part["text"])]
                row = np.repeat(np.arange(len(part)), [len(c) for c in found])
                words, n = [w for c in found for w in c], [k for c in found for k in c.values()]
                yield pa.RecordBatch.from_arrays([part["content"].take(pa.array(row)), pa.array(words, pa.binary()), pa.array(n, pa.int64())], ["content", "word", "n"])

    def take_apart(batches):
        for batch in batches:
            own, word = longest_grams(batch["word"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["word"].take(pa.array(word)), pa.array(own)], ["word", "gram"])

    def judge(words):
        return pa.array([word_evidence(*(own.values.field(c).to_numpy() for c in ("value", "n"))) for own in words], pa.list_(pa.float64()))

    content = F.sha2(F.coalesce("text", F.lit("")), 256)
    words = docs.select(content.alias("content"), "text").distinct().mapInArrow(read, "content string, word binary, n long")
    scores = words.select("word").distinct().mapInArrow(take_apart, "word binary, gram long").join(values, "gram").groupBy("word").agg(F.sum("value").alias("value"))
    texts = words.join(scores, "word").groupBy("content").agg(F.collect_list(F.struct("value", "n")).alias("words"))
    found = texts.select("content", F.arrow_udf(judge, "array<double>", F.ArrowUDFType.SCALAR)("words").alias("found"))
    joined = docs.alias("docs").join(found, content == F.col("content"), "left")
    return joined.select("docs.*", F.coalesce("found", F.array(*[F.lit(0.0)] * (TOP_WORDS + 2))).alias(name))


def with_evidence(docs: DataFrame, counts: DataFrame, name: str = "x", most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add the strongest words' and the text's normalised log-likelihood ratios to each row."""
    values = gram_values(text_grams(docs), counts).checkpoint()
    if values.count() * 16 > most_bytes:
        return _joined_evidence(docs, values, name)
    table = values.sort("gram").toArrow()
    own, scores = (table[c].to_numpy() for c in ("gram", "value"))

    def read(batches):
        reader = text_reader(own, scores)
        for texts in batches:
            yield pa.array([x for part in slices(texts) for x in reader(part)], pa.list_(pa.float64()))

    return docs.withColumn(name, F.arrow_udf(read, "array<double>", F.ArrowUDFType.SCALAR_ITER)("text"))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Calibrate the score on a part kept out of the counts, then count the n-grams of all labelled documents."""
    checkpoint_dir(docs.sparkSession)
    calibrating = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_FOLDS)) == 0
    # Texts stay where they are unless there are very many labels.
    labelled = lambda some: lookup_join(docs.select("doc_id", "text"), some, ["doc_id"]).select("text", "label")
    others = count_grams(labelled(labels.where(~calibrating))).checkpoint()
    held = labelled(sampled(labels.where(calibrating), CALIBRATION_ROWS)).checkpoint()
    known = with_evidence(held, others).select("x", "label").toArrow()
    x = np.array(known["x"].to_pylist(), float).reshape(-1, TOP_WORDS + 2)
    weights = fit_logistic(x, known["label"].to_numpy().astype(float))
    return Model(count_grams(labelled(labels)).checkpoint(), weights)


def with_toxicity(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """Add the probability that a text is toxic, from 0 to 1.

    Every row is kept and scored by its text alone: null and empty texts too, and
    with a model that has seen no labels.  A column called ``name`` is replaced.
    """
    weights = model.weights

    def batch(x):
        x = np.array(x.to_pylist(), float).reshape(-1, TOP_WORDS + 2)
        return pa.array(sigmoid(np.column_stack([x, np.ones(len(x))]) @ weights))

    probability = F.arrow_udf(batch, "double", F.ArrowUDFType.SCALAR)
    return with_evidence(docs, model.counts, name).withColumn(name, probability(name))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out fold's labels."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, training_labels(load_table(spark, folder, "labels"), "toxic", FOLDS, HELD_OUT))
    scored = with_toxicity(docs, model).select("doc_id", in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
