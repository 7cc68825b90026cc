"""Ranked search against scoring every text, and token counts against the tokenizer's own."""

import math
import os
import random
import re
from collections import Counter

import pytest

from linkrank.llm import lexical_search, token_counts

ODD = [None, "", " \n ", "...", "ÄÖ x\x00y Z9", "a" * 4000, "word " * 5000]


def texts(rng, n):
    return [" ".join(f"w{int(rng.paretovariate(0.6)) % 500}" for _ in range(rng.randrange(1, 80))) for _ in range(n)]


def ranked(docs, queries, k):
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(i, Counter(split(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    for item, text in queries:
        scores = []
        for i, c in counts:
            length = 50 + 50 * c.total() * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * length)) for t in {*split(text)} if t in c)
            scores += [(-score, i)] if score > 0 else []
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("k, most_terms, batch", [(5, 500_000, 10_000), (3, 30, 7)])
def test_search_equals_scoring_every_text(spark, documents, k, most_terms, batch):
    rng = random.Random(k)
    own = ODD + texts(rng, 300)
    own += own[20:40]
    queries = [(str(n), t) for n, t in enumerate(texts(rng, 25) + [None, "", "!?", "unknown", own[30], "W1 w1 w2"])]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch)
    try:
        rows = lexical_search.search(documents(own), spark.createDataFrame(queries, "item_id string, text string"), k, most_terms).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(map(tuple, rows)) == sorted(ranked([*enumerate(own, 1)], queries, k))


def test_search_in_and_for_nothing(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert lexical_search.search(documents(["a"]), none).collect() == []
    assert lexical_search.search(documents([]), spark.createDataFrame([(1, "a")], none.schema)).collect() == []


@pytest.fixture
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_tokenizers(spark, documents, model, tmp_path):
    from sentencepiece import SentencePieceProcessor

    own = ODD + ["a  b \n c ", " a", "a▁b", "a b", "▁", " ", "</s> <s>[INST]", "日本語 é \U0001f600\U0001f600", "x y\tz", *texts(random.Random(2), 30)]
    own += own[:9]
    encode, cache = SentencePieceProcessor(model_file=model).encode, str(tmp_path / "counts")
    rows = token_counts.token_counts(documents(own), cache).collect()
    want = {i: (len((t or "").encode()), len(encode(t or ""))) for i, t in enumerate(own, 1)}
    assert len(rows) == len(own) and {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == want


def test_only_new_texts_are_tokenised(spark, documents, tmp_path):
    cache = str(tmp_path / "counts")
    stored = lambda: spark.read.parquet(cache).count()
    count = lambda texts: [r.n_tokens for r in token_counts.token_counts(documents(texts), cache).orderBy("doc_id").collect()]
    first = count(["one", "one", "two words", None, ""])
    assert stored() == 3 and first[3:] == [0, 0]
    assert count(["two words", "one"]) == [first[2], first[0]] and stored() == 3
    assert count(["one", "something else"])[0] == first[0] and stored() == 4


def test_repeated_and_null_ids_are_kept(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c"), (None, "d"), (None, "e f g")], "doc_id long, text string")
    rows = token_counts.token_counts(docs, str(tmp_path / "counts")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes) for r in rows) == [(0, 1), (0, 5), (1, 1), (1, 3), (1, 3)]
    assert token_counts.token_counts(docs.limit(0), str(tmp_path / "none")).collect() == []
