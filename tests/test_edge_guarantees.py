"""Input checks, exact ingest and streams that must not lose lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkrank.operators.components import connected_components
from linkrank.operators.joins import lookup_join
from linkrank.plans import ingest, pagerank
from linkrank.sources import edge_lines

SCHEMA = "path string, line_no long, value string, landed timestamp"


def lines(spark, *rows):
    return spark.createDataFrame([(f"in/crawl-{day}/a", n, v, dt.datetime.fromisoformat(landed)) for day, n, v, landed in rows], SCHEMA)


@pytest.mark.parametrize("action", ["count", "collect"])
def test_bad_line_fails_every_action(spark, action):
    bad = lines(spark, ("2026-10-05", 1, "a\tb", "2026-10-05"), ("2026-10-05", 2, "no tab", "2026-10-05"))
    with pytest.raises(Exception, match="malformed edge line"):
        getattr(edge_lines.split_edges(bad), action)()
    assert edge_lines.split_edges(bad, "drop").count() == 1


@pytest.mark.parametrize("edge", [("a", None), ("", "b"), (None, "b"), ("a", "")])
def test_ranking_refuses_missing_ids(spark, edge):
    with pytest.raises(Exception, match="non-empty"):
        pagerank.pagerank(spark.createDataFrame([("a", "b"), edge], "src string, dst string")).count()


@pytest.mark.parametrize("job", [pagerank.rank_history, pagerank.rank_until_converged])
def test_every_ranking_refuses_missing_ids(spark, job):
    with pytest.raises(Exception, match="non-empty"):
        job(spark.createDataFrame([("a", "b"), (None, "b")], "src string, dst string"))


def test_file_in_parts_and_repeated_load(spark, tmp_path):
    table = str(tmp_path / "table")
    first = lines(spark, ("2026-10-05", 1, "a\tb", "2026-10-05"))
    rest = lines(spark, ("2026-10-05", 2, "c\td", "2026-10-06"), ("2026-10-05", 3, "bad", "2026-10-06"))
    for part in (first, rest, first.union(rest), rest):
        ingest.ingest_edge_lines(part, table)
    assert sorted(r.line_no for r in ingest.read_edge_table(spark, table).collect()) == [1, 2]
    assert [r.line_no for r in ingest.read_quarantine(spark, table).collect()] == [3]


def test_long_ids_are_not_broadcast(spark):
    lookup = spark.range(50).select(F.repeat(F.col("id").cast("string"), 1000).alias("k"))
    plan = lambda limit: lookup_join(lookup, lookup, ["k"], max_broadcast_bytes=limit)._jdf.queryExecution().analyzed().toString()
    assert "strategy=broadcast" in plan(1 << 20) and "strategy=broadcast" not in plan(10_000)


def test_hub_edges_are_ranked_alike(spark):
    edges = spark.range(300).select(F.lit("hub").alias("src"), F.concat(F.lit("n"), "id").alias("dst"))
    edges = edges.union(spark.range(40).select(F.concat(F.lit("n"), "id"), F.lit("hub")))
    plain, split = ({r.node: round(r.rank, 12) for r in pagerank.pagerank(edges, hub_edges=h).collect()} for h in (1 << 16, 20))
    assert plain == split and len(plain) == 302


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}
