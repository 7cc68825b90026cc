"""Held-out accuracy of the learned scores on small made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm import quality_model, toxicity
from linkrank.llm.labelled import training_labels


def corpus(spark, marked):
    """400 made-up documents, every fourth altered by ``marked``, and labels for most of them."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice(["ba", "ne", "ti", "ro", "su", "la"]) for _ in range(rng.randrange(1, 5)))
    rows = []
    for i in range(400):
        text = [word() for _ in range(rng.randrange(20, 120))]
        rows.append((i, " ".join(marked(text, rng) if i % 4 == 0 else text), int(i % 4 == 0)))
    rows += [(1000, None, 0), (1001, "", 0), (1002, "?!", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(2)


def accuracy(scored, folds, fold):
    held = scored.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold).where("label is not null").collect()
    assert len(held) > 30 and all(0 <= r.score <= 1 for r in scored.collect())
    return sum((r.score >= 0.5) == r.label for r in held) / len(held)


def test_quality_scores_of_held_out_documents(spark):
    rows = corpus(spark, lambda text, rng: [w + "%%" for w in text])
    model = quality_model.train(rows, training_labels(rows, "label", 4, 2))
    assert accuracy(rows.withColumn("score", quality_model.quality_score(F.col("text"), model)), 4, 2) > 0.95


def test_toxicity_finds_inflected_words(spark):
    # "grolk" is a made-up insult whose endings vary.
    insult = lambda text, rng: [*text[:5], *(f"grolk{rng.choice('aeiou')}{rng.choice('nrst')}" for _ in range(3)), *text[5:]]
    rows = corpus(spark, insult)
    model = toxicity.train(rows, training_labels(rows, "label", 5, 0))
    assert accuracy(toxicity.with_toxicity(rows, model), 5, 0) > 0.9


def test_grams_of_the_shortest_word():
    hashes, word, longest = toxicity.grams([b"a"])
    assert longest.tolist() == [1, 2, 3] and word.tolist() == [0, 0, 0] and not hashes[3:].any()


def test_models_without_labels_still_score(spark):
    rows = corpus(spark, lambda text, rng: text)
    none = training_labels(rows.where("false"), "label", 4, 2)
    quality = rows.select(quality_model.quality_score(F.col("text"), quality_model.train(rows, none)).alias("s"))
    toxic = toxicity.with_toxicity(rows, toxicity.train(rows, none), "s").select("s")
    scores = [r.s for r in quality.union(toxic).collect()]
    assert len(scores) == 2 * rows.count() and all(0 <= s <= 1 for s in scores)


def test_toxicity_keeps_repeated_rows_and_scores_them_alike_either_way(spark):
    rows = spark.createDataFrame(
        [(1, "bad grolk here", 0.5), (1, "fine words here", 0.5), (None, "bad grolk", 0.5), (2, None, 0.5), (3, "", 0.5), (4, "bad grolk here", 0.5), (5, "xyz " * 3000, 0.5)],
        "doc_id long, text string, score double",
    )
    labels = spark.createDataFrame([(4, 1), (5, 0)], "doc_id long, label int")
    model = toxicity.train(rows, labels)
    found = toxicity.with_toxicity(rows, model).collect()
    assert len(found) == 7 and {r.score for r in found if r.text == "bad grolk here"}.__len__() == 1
    by_table, by_join = (toxicity.with_evidence(rows, model.counts, "x", most).collect() for most in (1 << 20, 0))
    assert sorted((str(r.doc_id), r.text or "", *(round(v, 9) for v in r.x)) for r in by_table) == sorted((str(r.doc_id), r.text or "", *(round(v, 9) for v in r.x)) for r in by_join)


def test_gram_scores_by_table_equal_all_counts_at_hand(spark):
    rows = corpus(spark, lambda text, rng: text)
    counts = toxicity.train(rows, rows.where("label is not null").select("doc_id", "label")).counts
    wanted = toxicity.text_grams(rows)
    table = counts.sort("key").toArrow()
    own = sorted(r.gram for r in wanted.collect())
    scores = toxicity.gram_scores(np.array(own), table["key"].to_numpy(), np.column_stack([table[c].to_numpy() for c in toxicity.COUNTS]).astype(float))
    found = {r.gram: r.value for r in toxicity.gram_values(wanted, counts).collect()}
    assert [found[g] for g in own] == pytest.approx(scores.tolist(), abs=1e-9)


def test_different_grams_have_different_keys():
    grams, _, longest = toxicity.grams([b"abcdef"])
    assert [int(grams[n - 1, i]).to_bytes(n, "big") for i, n in enumerate(longest)] == [b"\x01abcdef\x02"[max(0, i - 5) : i + 1] for i in range(8)]


def test_toxicity_counts_every_labelled_text_exactly(spark):
    # Made-up words, each in one text only.
    rows = spark.createDataFrame([(i, f"q{i:04d}", i % 2) for i in range(200)], "doc_id long, text string, label int")
    counts = {r.key: r for r in toxicity.train(rows, rows.select("doc_id", "label")).counts.collect()}
    for i in range(200):
        whole = int.from_bytes(b"\x01q%04d" % i, "big")
        assert (counts[whole].gram_0, counts[whole].gram_1) == (1 - i % 2, i % 2)
