"""Components, sources of rank, segment rankings and files on disk, against small rows worked out apart."""

import gzip
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from linkrank.plans import edge_reports, page_jobs
from linkrank.sources import edge_lines as el

EDGES = [("A", "B"), ("A", "C"), ("A", "C"), ("B", "C"), ("C", "A"), ("C", "D"), ("E", "A"), ("X", "X"), ("Y", "Z")]


def edge_table(spark, folder, edges):
    lines = [("in/crawl-2026-10-01/a", n, f"{a}\t{b}", None) for n, (a, b) in enumerate(edges, 1)]
    spark.createDataFrame(lines, "path string, line_no long, value string, landed timestamp").write.parquet(f"{folder}/edge_lines.parquet")
    return str(folder)


def test_islands_are_named_after_their_smallest_node(spark, tmp_path):
    rows = edge_reports.graph_components(spark, edge_table(spark, tmp_path, EDGES)).collect()
    assert {r.node: (r.component, r.nodes) for r in rows} == {**dict.fromkeys("ABCDE", ("A", 5)), "X": ("X", 1), "Y": ("Y", 2), "Z": ("Y", 2)}


def dense_ranks(bought, segment, damping=0.85):
    """The solution for one segment by plain iteration over nested dictionaries."""
    links = defaultdict(lambda: defaultdict(int))
    for customer, part, _ in bought:
        links["c", customer]["p", part] += 1
        links["p", part]["c", customer] += 1
    start = {("c", c) for c, _, s in bought if s == segment}
    ranks = dict.fromkeys(links, 0.0)
    for _ in range(300):
        new = {n: (1 - damping) * (n in start) for n in links}
        for n, to in links.items():
            for m, copies in to.items():
                new[m] += damping * ranks[n] * copies / sum(to.values())
        ranks = new
    return {(segment, p): r for (kind, p), r in ranks.items() if kind == "p"}


def test_frontier_shows_pages_never_fetched(spark, tmp_path):
    links = [
        (1, "http://A.example", "p/1", 1), (1, "http://A.example", "p/1", 1), (2, "http://a.example/", "../q#top", 2), (3, " http://a.example/ ", "mailto:me@b.invalid", 2),
        (4, "http://a.example/q", None, 3), (5, "http://a.example/q", " ", 3), (6, None, "/x", 9), (7, "http://a.example/q", "/old", 1), (8, "ftp://f.example/", "http://a.example/", 1),
    ]
    rows = spark.createDataFrame(links, "link_id long, src string, dst string, t int").withColumn("crawled", F.timestamp_seconds("t")).drop("t")
    rows.write.parquet(f"{tmp_path}/page_links.parquet")
    found = page_jobs.crawl_frontier_ranking(spark, str(tmp_path)).select("page", F.round("rank", 6), F.unix_timestamp("last_crawled")).collect()
    # One edge remains, from the start page to /q: N = 2.
    assert sorted(map(tuple, found)) == [("http://a.example/", 0.15, 2), ("http://a.example/q", 0.2775, 3)]


def test_lines_on_disk_keep_their_numbers(spark, tmp_path):
    folder = tmp_path / "in" / "crawl 2026-10-01"
    folder.mkdir(parents=True)
    mark = "﻿"  # byte-order mark
    # Made-up lines with all three line ends; most files are read in many blocks.
    texts = {
        "long.tsv": mark + "# head\r\n" + "".join(f"a{n}\tb{n}" + ("\r\n" if n % 3 else "\n" if n % 2 else "\r") for n in range(4000)) + f"{mark}a\tb\nbad",
        "marks.tsv": mark + mark + "a\tb\n\n#x\n\tb\na\tb\tc",
        "packed.tsv.gz": mark + "a\tb\n" * 50,
        "_partial.tsv": "x\ty\n",
        "empty.tsv": "",
    }
    for name, text in texts.items():
        (folder / name).write_bytes(gzip.compress(text.encode()) if name.endswith("gz") else text.encode())
    want = set()
    for name, text in texts.items():
        for n, line in enumerate(text.removeprefix(mark).replace("\r\n", "\n").replace("\r", "\n").split("\n"), 1):
            parts = line.split("\t")
            if line and line[0] != "#" and name[0] != "_":
                good = len(parts) == 2 and all(parts)
                want.add((name, n, *(parts if good else (None, None)), None if good else ["no_tab", "empty_id", "extra_field"][len(parts) - 1]))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 3000)
    try:
        lines = el.read_edge_lines(spark, str(tmp_path / "in"))
        rows = el.parsed_lines(lines).withColumn("path", F.substring_index("path", "/", -1)).collect()
    finally:
        spark.conf.set(setting, before)
    assert len(rows) == len(want) and set(map(tuple, rows)) == want
