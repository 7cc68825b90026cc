"""Assign documents to shards by a weighted hash tree.

The tree has regions, racks and shards.  At each level every child draws a
hash of the document id, scaled by the child's weight, and the best draw wins
(weighted rendezvous hashing).  A changed weight moves documents only into or
out of the subtree it belongs to; a shard added as a subtree of its own takes
documents only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.session import load_table

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]
SLOT_BUCKETS = 1024


def even_tree(shards: int, regions: int = 2, racks: int = 2) -> Tree:
    """Shards 0.. with weight 1, dealt evenly over ``regions`` of ``racks`` racks."""
    tree: Tree = {}
    for s in range(shards):
        place = s * regions * racks // shards
        tree.setdefault(f"region{place // racks}", {}).setdefault(f"rack{place}", {})[s] = 1.0
    return tree


def with_new_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own."""
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _draw(key: Column, name: str, weight: float) -> Column:
    """Exponential draw with rate ``weight``: the smallest of several wins in proportion to weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(uniform) / F.lit(weight)


def shard_of(key: Column, tree: Tree, path: str = "") -> Column:
    """The shard of a key: descend the tree, at each level to the child with the smallest draw."""
    children = [(name, node) for name, node in tree.items() if _weight(node) > 0]
    places = [shard_of(key, node, f"{path}/{name}") if isinstance(node, dict) else F.lit(int(name)) for name, node in children]
    if len(children) == 1:
        return places[0]
    draws = F.array(*[F.struct(_draw(key, f"{path}/{name}", _weight(node)).alias("draw"), F.lit(i).alias("i")) for i, (name, node) in enumerate(children)])
    return F.get(F.array(*places), F.array_min(draws)["i"])


def with_slots(df: DataFrame, shard: str, order: list[str], buckets: int = SLOT_BUCKETS) -> DataFrame:
    """Add ``slot``, numbering the rows of each shard from 0 without gaps.

    Rows are numbered inside hash buckets of a shard, and each bucket starts
    where the one before it ends, so no task needs a whole shard.  The table of
    bucket sizes has at most ``shards * buckets`` rows.
    """
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = df.groupBy(shard, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(shard, "_bucket").orderBy(*order)) - 1
    return (
        df.withColumn("_place", place)
        .join(F.broadcast(starts), [shard, "_bucket"])
        .withColumn("slot", F.col("_start") + F.col("_place"))
        .drop("_bucket", "_n", "_start", "_place")
    )


def shard_table(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Shard, slot and size of every document, and its shard once one more is added.

    The id alone decides the shard, so changed or null texts never move a
    document; a null text has size 1.
    """
    tree = even_tree(shards)
    text = F.coalesce("text", F.lit(""))
    docs = load_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), with_new_shard(tree, shards)).alias("grown_shard"),
    )
    placed = with_slots(docs, "shard", ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
