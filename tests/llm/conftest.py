import os

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts; other columns clash with names that operators use inside."""

    def build(texts, first=1):
        rows = [(first + i, t, "x", 7) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, words string, n int")

    return build


@pytest.fixture(scope="session")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
