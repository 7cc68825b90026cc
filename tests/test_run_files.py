"""Files that ranking runs leave, read back from disk, and the operators of one update on rows worked out by hand."""

import datetime as dt
import glob
import math

import pytest
from pyspark.sql import functions as F

from linkrank.operators import rank as ops
from linkrank.sources import edge_lines as el


def day(n):
    return dt.datetime(2026, 10, n)


@pytest.fixture
def tables(spark, tmp_path):
    folder = tmp_path / "tables"
    edges = ["A\tB", "A\tC", "B\tC", "C\tA", "C\tD", "no tab", "E,x\tA"]
    lines = [("in/crawl-1/a", n, v, day(1)) for n, v in enumerate(edges, 1)] + [("in/crawl-2/a", 1, "P\tQ", day(1))]
    runs = [
        ("first", "in/crawl-1/", "out/one", None, None, None, False, day(1)),
        ("blocked", "in/crawl-1/", "out/one", 0.5, 1, True, False, day(2)),
        ("nan", "in/crawl-1/", "out/nan", math.nan, 1, True, True, day(3)),
        ("half", "in/crawl-1/", "out/half", 0.5, 1, True, False, day(4)),
        ("other", "in/crawl-2/", "out/other", 0.85, 3, False, False, day(5)),
        ("replaced", "in/crawl-2/", "out/two", 0.85, 3, True, False, day(6)),
        ("replacing", "in/crawl-2/", "out/two", 0.85, 1, True, True, day(7)),
        ("stopped", "in/crawl-9/", "out/stopped", 0.5, 3, True, False, day(8)),
        ("done", "in/crawl-9/", "out/done", 0.5, 1, True, False, day(9)),
    ]
    snapshots = [("stopped", 0, "X\t0.5\tY"), ("stopped", 1, "X\t0.5\t"), ("stopped", 1, "Y\t1.0\tX,X"), ("stopped", 2, "X\t0.7"), ("done", 0, "X\t1.0\t"), ("done", 1, "X\t1.0\t")]
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    save(lines, "path string, line_no long, value string, landed timestamp", "edge_lines")
    save(runs, "run string, in_path string, out_path string, damping double, iterations int, keep_sink boolean, overwrite boolean, submitted timestamp", "rank_runs")
    save([(r, k, f"out/{r}/iter{k:02d}/part-r-00000", v) for r, k, v in snapshots], "run string, iteration int, path string, value string", "rank_snapshots")
    return str(folder)


def files(root):
    """Lines of each folder below ``root``, in the order of the part files' names."""
    found = {}
    for part in sorted(glob.glob(f"{root}/*/*/part-*")):
        with open(part) as lines:
            found.setdefault("/".join(part.split("/")[-3:-1]), []).extend(lines.read().splitlines())
    return found


@pytest.fixture
def state(spark):
    """Two snapshots; in the first, B is linked to twice by A, and C and the sink have no links."""
    rows = [(1, "A", 0.6, ["B", "B", "C"]), (1, "B", 0.5, ["A"]), (1, "C", 0.25, []), (1, "", 0.125, []), (2, "A", 1.0, ["A"])]
    return spark.createDataFrame(rows, "k int, node string, rank double, links array<string>")


def rows(frame):
    return sorted(tuple(round(v, 12) if isinstance(v, float) else tuple(v) if isinstance(v, list) else v for v in r) for r in frame.collect())


def test_shares_and_sums(state):
    assert rows(ops.rank_shares(state, ["k"])) == [(1, "A", 0.5), (1, "B", 0.2), (1, "B", 0.2), (1, "C", 0.2), (2, "A", 1.0)]
    assert rows(ops.dangling_shares(state, ["k"])) == [(1, "", "", 0.125), (1, "C", "", 0.25)]
    assert rows(ops.inbound_sum(ops.all_shares(state, ["k"]), ["k"])) == [(1, "", 0.375), (1, "A", 0.5), (1, "B", 0.4), (1, "C", 0.2), (2, "A", 1.0)]


def test_links_are_attached_and_ranks_damped(spark, state):
    inbound = spark.createDataFrame([(1, "A", 0.5), (1, "D", 0.25)], "k int, node string, inbound double")
    attached = ops.attach_links(inbound, state.where("k = 1"), ["k"])
    assert rows(attached) == [(1, "", 0.0, ()), (1, "A", 0.5, ("B", "B", "C")), (1, "B", 0.0, ("A",)), (1, "C", 0.0, ()), (1, "D", 0.25, ())]
    assert rows(ops.apply_damping(inbound, 0.5)) == [(1, "A", 0.75), (1, "D", 0.625)]
    assert rows(ops.apply_damping(inbound, 7.0)) == [(1, "A", 0.5), (1, "D", 0.25)]


def test_one_update_and_its_order(spark, state):
    new = ops.pagerank_step(state, 0.5, ["k"])
    assert rows(new) == [(1, "", 0.6875, ()), (1, "A", 0.75, ("B", "B", "C")), (1, "B", 0.7, ("A",)), (1, "C", 0.6, ()), (2, "A", 1.0, ("A",))]
    own = ops.pagerank_step(state, keys=["k"], dampings=spark.createDataFrame([(1, 0.0), (2, 0.5)], "k int, d double"))
    assert {r.rank for r in own.where("k = 1").collect()} == {1.0}
    ranks = spark.createDataFrame([(0.15, "b"), (math.nan, "n"), (0.15, "a"), (-1.0, "z"), (math.inf, "i")], "rank double, node string")
    narrowed = ops.narrow_ranks(ranks.withColumn("links", F.array()))
    assert [r.node for r in ops.order_by_rank(narrowed).collect()] == ["z", "a", "b", "i", "n"]
    assert narrowed.where("node = 'a'").first().rank == 0.15000000596046448


def test_only_a_first_character_makes_a_comment(spark):
    values = ["#", "# x\ty", " #x", "a\t#b", "", "﻿#x"]
    kept = el.drop_comments(spark.createDataFrame([(v,) for v in values], "value string")).collect()
    assert [r.value for r in kept] == values[2:]
