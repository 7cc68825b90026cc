"""Pack tokenised documents into training sequences of a fixed capacity.

Documents are tokenised with a public byte-level vocabulary and end with one
separator id.  Packing is online best fit in bounded space: each task keeps at
most ``OPEN_SEQUENCES`` sequences open, found through a bitset with one bit per
amount of free space, and closes the fullest one when it needs room.  Pieces
come longest first, which leaves small ones to fill the gaps.
"""

from __future__ import annotations

import base64
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linkrank.session import load_table

CAPACITY = 2048
OPEN_SEQUENCES = 1 << 16
DOCS_PER_TASK = 100_000
#: Rows that a task turns into one batch of results, to bound its memory.
SLICE_ROWS = 512
#: Ranks of the byte-level vocabulary, and the pattern that splits text for it.
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The one control string of the vocabulary; it has an id of its own wherever it stands in a text.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256


def tokenizer_path() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class KnownPieces(dict):
    """Ids of a space and the piece after it, for up to ``kept`` pieces.

    Nothing in it refers back to it, so a worker gets its memory back, and that of the
    vocabulary, as soon as a task ends.
    """

    def __init__(self, ids_of, kept: int):
        self.ids_of, self.kept = ids_of, kept

    def __missing__(self, piece: str) -> bytes:
        if len(self) > self.kept:
            self.clear()
        self[piece] = ids = array("I", self.ids_of(" " + piece)).tobytes()
        return ids


def text_encoder(path: str, kept: int = 100_000):
    """Return ``encode(text) -> ids`` as little-endian 32-bit integers in bytes.

    No token spans the start of a single space between two characters that are
    not white space, so texts are cut there and the ids of known pieces reused.
    """
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    ids_of = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    between = re.compile(r" (?<=\S )(?=\S)")
    other_space = re.compile(r"[^\S \n]")  # a text without it or two spaces in a row is cut the same, but faster, at every space
    end_of_text = array("I", [END_OF_TEXT_ID]).tobytes()

    known = KnownPieces(ids_of, kept)

    def encode_plain(text: str) -> bytes:
        apart = "  " in text or " \n" in text or "\n " in text or other_space.search(text)
        head, *rest = between.split(text) if apart else text.split(" ")
        return array("I", ids_of(head)).tobytes() + b"".join(map(known.__getitem__, rest))

    def encode(text: str) -> bytes:
        return end_of_text.join(map(encode_plain, text.split(END_OF_TEXT)))

    return encode


def tokenized(docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """Ids of all texts in pieces of at most ``capacity``: doc_id, piece, start, length and ids.

    Each text's ids end with separator id 0.  Only longer texts are cut, and
    then all pieces but the first are full.  A null text counts as empty.
    """

    def cut(batches):
        encode = text_encoder(path)
        for batch in batches:
            for small in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(small, SLICE_ROWS)
                rows = []
                for row, text in enumerate(part["text"].to_pylist()):
                    ids = encode(text or "") + b"\0\0\0\0"
                    n = len(ids) // 4
                    ends = range(n - (n - 1) // capacity * capacity, n + 1, capacity)
                    rows += [(row, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip([0, *ends[:-1]], ends))]
                row, piece, start, length, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(capacity: int = CAPACITY, most_open: int = OPEN_SEQUENCES):
    """Return ``place(length) -> (sequence, offset)``, sequences numbered from 0."""
    free_bits, count, sequences = 0, 0, 0
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def take(free: int) -> int:
        nonlocal free_bits, count
        sequence = by_free[free].pop()
        count -= 1
        if not by_free[free]:
            free_bits ^= 1 << free
        return sequence

    def place(length: int) -> tuple[int, int]:
        nonlocal free_bits, count, sequences
        fitting = free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = take(free)
        else:
            if count >= most_open:
                take((free_bits & -free_bits).bit_length() - 1)
            free, sequence = capacity, sequences
            sequences += 1
        left = free - length
        if left:
            by_free[left].append(sequence)
            free_bits |= 1 << left
            count += 1
        return sequence, capacity - free

    return place


def pack(pieces: DataFrame, tasks: int, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, piece, length, any more columns).

    Pieces are spread by hash over ``tasks`` tasks that pack on their own, so
    each task leaves at most a few sequences partly filled.
    """

    def assign(batches):
        place, first = best_fit(capacity), TaskContext.get().partitionId() << 40
        for batch in (b.slice(i, SLICE_ROWS) for b in batches for i in range(0, len(b), SLICE_ROWS)):
            at = np.array([place(n) for n in batch["length"].to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at[:, 0] + first), pa.array(at[:, 1])], [*batch.schema.names, "sequence_id", "offset"])

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    spread = pieces.repartition(tasks, "doc_id", "piece").sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    return spread.mapInArrow(assign, schema)


def packing_tasks(docs: DataFrame) -> int:
    return max(1, -(-docs.count() // DOCS_PER_TASK))


def pack_documents(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise and pack documents; each row is a piece with its ids and place in a sequence."""
    return pack(tokenized(docs, path or tokenizer_path(), capacity), packing_tasks(docs), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids."""
    docs = load_table(spark, folder, "documents")
    pieces = tokenized(docs, tokenizer_path()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces, packing_tasks(docs))
