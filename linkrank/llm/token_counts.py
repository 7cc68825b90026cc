"""Token counts of texts, kept in a table so that no text is tokenised twice.

The table has a row per digest of a tokenizer and digest of a text.  Counting joins
the digests of all texts with it, tokenises one text of each digest that is missing,
and appends the new counts.  Only texts that are tokenised leave the table scan.
"""

from __future__ import annotations

import hashlib
import os
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import session
from linkrank.operators.joins import lookup_join
from linkrank.plans.ingest import path_exists

TOKENIZER_FILE = "piece_bpe_32k.model"
#: Longest text, in tokens, that a model reads at once.
CONTEXT = 4096
#: Setting that names the folder of the counts; without it each run starts a new one.
CACHE_SETTING = "spark.linkrank.tokenCounts"
#: Word counts that a worker keeps.
KEPT_WORDS = 200_000
SPACE_MARK = "▁"


def tokenizer_path() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def tokenizer_digest(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def normalised(text: Column) -> Column:
    """Null as empty, and the mark that the tokenizer writes for a space as a space."""
    return F.translate(F.coalesce(text, F.lit("")), SPACE_MARK, " ")


def token_counter(path: str, kept: int = KEPT_WORDS):
    """Return ``count(text)`` for normalised texts.

    Where no piece of the vocabulary holds the start of a space after another
    character, and text is not rewritten first, each word with the spaces before it
    is tokenised on its own, so its count can be reused.
    """
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    encoder, model = SentencePieceProcessor(model_file=path), sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules, user_defined = model.normalizer_spec, model.SentencePiece.USER_DEFINED
    apart = (
        rules.name == "identity" and rules.add_dummy_prefix and not rules.remove_extra_whitespaces and model.trainer_spec.byte_fallback
        and not any(p.type == user_defined or re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", p.piece) for p in model.pieces)
    )
    if not apart:
        return lambda text: len(encoder.encode(text))
    word_start = re.compile("(?<=[^ ]) ")

    class Known(dict):
        def __missing__(self, word: str) -> int:
            if len(self) >= kept:
                self.clear()
            self[word] = n = len(encoder.encode(word)) if word else 1
            return n

    known = Known()
    return lambda text: sum(map(known.__getitem__, word_start.split(text))) if text else 0


def _encoded(texts: DataFrame, path: str) -> DataFrame:
    """Counts of texts: content and n_tokens."""

    def count(batches):
        tokens = token_counter(path)
        for batch in batches:
            counts = [tokens(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["content"], pa.array(counts, pa.int64())], ["content", "n_tokens"])

    return texts.select("content", "text").mapInArrow(count, "content binary, n_tokens long")


def _stored(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    if not path_exists(spark, cache):
        return spark.createDataFrame([], "content binary, n_tokens long")
    rows = spark.read.schema("content binary, n_tokens long, tokenizer string").parquet(cache)
    return rows.where(F.col("tokenizer") == tokenizer).select("content", "n_tokens").distinct()


def token_counts(docs: DataFrame, cache: str, path: str | None = None) -> DataFrame:
    """doc_id, n_bytes and n_tokens of each row's text; ``cache`` is the folder of kept counts.

    A null text counts as empty: no bytes, no tokens.  Each row of ``docs`` gives one
    row, repeated and null ids included; other columns are ignored.
    """
    spark, path = docs.sparkSession, path or tokenizer_path()
    session.checkpoint_dir(spark)
    tokenizer = tokenizer_digest(path)
    # The place tells copies of a text apart; copies with equal places are tokenised twice, to the same count.
    text = normalised(F.col("text"))
    marks = F.unhex(F.sha2(text, 256)).alias("content"), F.xxhash64("doc_id").alias("place")
    keys = docs.select("doc_id", *marks, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")).checkpoint()
    known = _stored(spark, cache, tokenizer)
    missing = keys.groupBy("content").agg(F.min("place").alias("place")).join(known, "content", "left_anti")
    places = keys.select("content", "place").distinct().join(missing.withColumn("wanted", F.lit(True)), ["content", "place"], "left").checkpoint()
    wanted, others = places.where("wanted").drop("wanted"), places.where("wanted is null").drop("wanted")
    if not wanted.isEmpty():
        few = wanted.count() <= others.count()
        texts = lookup_join(docs.select(text.alias("text"), *marks), wanted if few else others, ["content", "place"], "left_semi" if few else "left_anti")
        _encoded(texts, path).distinct().withColumn("tokenizer", F.lit(tokenizer)).write.mode("append").partitionBy("tokenizer").parquet(cache)
    return lookup_join(keys, _stored(spark, cache, tokenizer), ["content"]).select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one reading."""
    cache = spark.conf.get(CACHE_SETTING, None) or f"{session.work_root(spark)}/token-counts"
    counts = token_counts(session.load_table(spark, folder, "documents"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT)
