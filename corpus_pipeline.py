"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder) that returns a DataFrame; its
result is written as Parquet and read again as the next stage's documents.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import decontamination, jaccard_join, line_dedup, packing, quality_model
from linkrank.llm.labelled import training_labels
from linkrank.session import load_table, work_root

#: Near copies share so many percent of their shingles of so many words.
COPY_SHINGLE, COPY_PERCENT = 5, 80


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    labels = training_labels(load_table(spark, folder, "labels"), "quality", quality_model.FOLDS, quality_model.HELD_OUT)
    model = quality_model.train(docs, labels)
    return docs.where(quality_model.quality_score(F.col("text"), model) >= quality_model.KEEP_SCORE)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut repeated passages out of texts, and drop documents that held nothing else."""
    cut = line_dedup.remove_repeated_passages(docs, "_removed")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.where((F.col("_removed") == 0) | F.col("text").rlike(r"\S")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = jaccard_join.similar_documents(docs, COPY_SHINGLE, COPY_PERCENT)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.with_passages(docs, load_table(spark, folder, "benchmark"), "_passages")
    return found.where(F.size(F.col("_passages")["spans"]) == 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack what is left; one row per piece with its token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; results between stages go to a new work folder."""
    docs, root = load_table(spark, folder, "documents"), work_root(spark)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
