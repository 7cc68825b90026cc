"""Joins against lookup tables whose size is checked before broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

BROADCAST_BYTES = 64 << 20
ROW_BYTES = 32


def row_bytes(df: DataFrame) -> Column:
    """Approximate size of a row in memory: a fixed part and the lengths of its texts."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, (StringType, BinaryType))]
    return sum(texts, F.lit(ROW_BYTES + 8 * len(df.columns)).cast("long"))


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join ``facts`` with a per-key ``lookup`` table.

    The lookup side is broadcast only when its measured size is at most
    ``max_broadcast_bytes``; otherwise a shuffle join is used and adaptive
    execution splits keys that hold a large share of ``facts``.
    """
    size = lookup.agg(F.sum(row_bytes(lookup))).first()[0] or 0
    return facts.join(F.broadcast(lookup) if size <= max_broadcast_bytes else lookup, on=list(on), how=how)
