"""Format conversations as prefix trees: turns that conversations share are written once.

Conversations are sorted by their turns, so those with equal first turns are
neighbours, and written depth first into blocks.  A block holds each shared turn
once; a tree too large for one block goes on in the next, which repeats only the
turns above its first new one.  Every written turn carries its position in its
own conversation and the intervals of the block, its ancestors, that it may
attend to.  Positions and intervals count characters of the block's text.

In the text, control marks delimit the turns.  Where a turn's own text holds a
control mark, or one that common chat templates use, a backslash inside it makes
it ordinary text; reading back takes one backslash away again.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
CONTROL = re.compile(r"([<\[])(\\*)(/?s>|\|[A-Za-z_]+\|>|/?INST\]|</?SYS>>)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|\|[A-Za-z_]+\|>|/?INST\]|</?SYS>>)")
BLOCK_CHARS = 200_000
BLOCK_CONVERSATIONS = 1_000
LEARNED_ROLE = "assistant"

BLOCK_SCHEMA = (
    "text string, "
    "turns array<struct<start:int,end:int,position:int,learn_start:int,learn_end:int,attends:array<struct<start:int,end:int>>>>, "
    "conversations array<struct<conv_id:long,turns:array<int>>>"
)


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def turn_text(role: str, text: str) -> str:
    return f"{ROLE}{escape(role)}{TEXT}{escape(text)}{END}"


class Written(NamedTuple):
    """A turn in a block; ``attends`` ends with the turn's own interval."""

    start: int
    end: int
    position: int
    learn_start: int
    learn_end: int
    attends: list[tuple[int, int]]


class Block:
    """Text of one block, built conversation by conversation in sorted order."""

    def __init__(self):
        self.parts, self.size, self.turns, self.conversations = [], 0, [], []
        self.path: list[tuple[tuple[str, str], int]] = []  # the last conversation's turns and their numbers

    def add(self, conv_id: int, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            above = self.turns[self.path[-1][1]] if self.path else None
            written = turn_text(role, text)
            start, end = self.size, self.size + len(written)
            learn = (end - len(END) - len(escape(text)), end - len(END)) if role == LEARNED_ROLE else (start, start)
            attends = list(above.attends) if above else []
            if attends and attends[-1][1] == start:
                attends[-1] = (attends[-1][0], end)
            else:
                attends.append((start, end))
            self.path.append(((role, text), len(self.turns)))
            self.turns.append(Written(start, end, above.position + above.end - above.start if above else 0, *learn, attends))
            self.parts.append(written)
            self.size = end
        self.conversations.append({"conv_id": conv_id, "turns": [i for _, i in self.path]})

    def row(self) -> dict:
        interval = lambda a: {"start": a[0], "end": a[1]}
        turns = [t._asdict() | {"attends": [interval(a) for a in t.attends]} for t in self.turns]
        return {"text": "".join(self.parts), "turns": turns, "conversations": self.conversations}


def format_conversations(turns: DataFrame) -> DataFrame:
    """Blocks of formatted text from rows of conv_id, turn, role and text.

    Null roles and texts count as empty.  Rows with the same turn number are all
    kept, ordered by role and text.  Each conversation is in exactly one block.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    keyed = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    spread = keyed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("conv_id", "turns")

    def write(batches):
        block = Block()
        for batch in batches:
            for conv_id, own in zip(batch["conv_id"].to_pylist(), batch["turns"].to_pylist()):
                if block.size >= BLOCK_CHARS or len(block.conversations) >= BLOCK_CONVERSATIONS:
                    yield record(block)
                    block = Block()
                block.add(conv_id, [(t["role"], t["text"]) for t in own])
        if block.conversations:
            yield record(block)

    interval = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    turn = pa.struct([*[(c, pa.int32()) for c in ("start", "end", "position", "learn_start", "learn_end")], ("attends", pa.list_(interval))])
    conversation = pa.struct([("conv_id", pa.int64()), ("turns", pa.list_(pa.int32()))])
    schema = pa.schema([("text", pa.string()), ("turns", pa.list_(turn)), ("conversations", pa.list_(conversation))])

    def record(block: Block) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([block.row()], schema)

    return spread.mapInArrow(write, BLOCK_SCHEMA)


def read_conversations(blocks: DataFrame) -> DataFrame:
    """Conversations read back from formatted blocks.

    One row each: conv_id, turns (role, text), learned (the text under the loss
    mask, unescaped) and formatted_chars.
    """

    def read(batches):
        for batch in batches:
            for block in batch.to_pylist():
                text, rows = block["text"], []
                for conversation in block["conversations"]:
                    own = [block["turns"][i] for i in conversation["turns"]]
                    whole = "".join(text[t["start"] : t["end"]] for t in own)
                    pairs = [part.removeprefix(ROLE).split(TEXT) for part in whole.split(END)[:-1]]
                    rows.append({
                        "conv_id": conversation["conv_id"],
                        "turns": [{"role": unescape(r), "text": unescape(t)} for r, t in pairs],
                        "learned": "".join(unescape(text[t["learn_start"] : t["learn_end"]]) for t in own),
                        "formatted_chars": len(whole),
                    })
                yield pa.RecordBatch.from_pylist(rows, schema)

    pair = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(pair)), ("learned", pa.string()), ("formatted_chars", pa.int64())])
    return blocks.mapInArrow(read, "conv_id long, turns array<struct<role:string,text:string>>, learned string, formatted_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return digests of what was read."""
    lines: Column = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_conversations(format_conversations(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
