"""Line rules, snapshot text, file output order and the file-to-file pipeline."""

import glob
import gzip
import math
import os

import pytest
from pyspark.sql import functions as F
from linkrank.sources import edge_lines as el
from linkrank.sources import snapshots as snap

BOM = "\ufeff"  # byte-order mark


def lines(spark, rows):
    return spark.createDataFrame(
        [(p, n, v, None) for p, n, v in rows], "path string, line_no long, value string, landed timestamp"
    )


def kinds(spark, rows):
    out = el.classify_lines(lines(spark, rows)).collect()
    return {(r["path"], r["line_no"]): (r["kind"], r["src"], r["dst"]) for r in out}


def test_line_rules(spark):
    rows = [
        ("in/f.tsv", 1, BOM + "# header"),
        ("in/f.tsv", 2, ""),
        ("in/f.tsv", 3, "A\t#x"),
        ("in/f.tsv", 4, " #z\tB"),
        ("in/f.tsv", 5, "1\t01"),
        ("in/f.tsv", 6, '"q"\tB\r'),
        ("in/f.tsv", 7, "A B"),
        ("in/f.tsv", 8, "A\tB\t5"),
        ("in/f.tsv", 9, "A\t"),
        ("in/f.tsv", 10, "\tB"),
        ("in/f.tsv", 11, "A\t\r"),
        ("in/f.tsv", 12, "   "),
        ("in/g.tsv", 1, BOM + "x\ty"),
        ("in/g.tsv", 2, BOM + "x\ty"),
        ("in/_tmp.tsv", 1, "T\tU"),
    ]
    k = kinds(spark, rows)
    assert k[("in/f.tsv", 1)][0] == "comment"
    assert k[("in/f.tsv", 2)][0] == "blank"
    assert k[("in/f.tsv", 3)] == ("valid", "A", "#x")
    assert k[("in/f.tsv", 4)] == ("valid", " #z", "B")
    assert k[("in/f.tsv", 5)] == ("valid", "1", "01")
    assert k[("in/f.tsv", 6)] == ("valid", '"q"', "B")
    assert k[("in/f.tsv", 7)][0] == "no_tab"
    assert k[("in/f.tsv", 8)][0] == "extra_field"
    assert k[("in/f.tsv", 9)][0] == "empty_id"
    assert k[("in/f.tsv", 10)][0] == "empty_id"
    assert k[("in/f.tsv", 11)][0] == "empty_id"
    assert k[("in/f.tsv", 12)][0] == "no_tab"
    assert k[("in/g.tsv", 1)] == ("valid", "x", "y")
    # Only line 1 loses its byte-order mark.
    assert k[("in/g.tsv", 2)] == ("valid", BOM + "x", "y")
    assert ("in/_tmp.tsv", 1) not in k


def test_copies_of_a_line_count_once_but_repeated_edges_stay(spark):
    rows = [("in/f.tsv", 1, "A\tB"), ("in/f.tsv", 1, "A\tB"), ("in/f.tsv", 2, "A\tB")]
    assert el.edges_of_lines(lines(spark, rows)).count() == 2


def test_split_edges_fail_and_drop(spark):
    df = lines(spark, [("f", 1, "A\tB"), ("f", 2, "A B")]).select("path", "line_no", "value")
    assert el.split_edges(df, on_malformed="drop").count() == 1
    with pytest.raises(Exception):
        el.split_edges(df, on_malformed="fail").collect()


def test_comma_ids_are_quarantined_when_asked(spark):
    df = lines(spark, [("f", 1, "A\tx,y"), ("f", 2, "A\tB")])
    assert el.edges_of_lines(df).count() == 2
    assert el.edges_of_lines(df, reject_commas=True).count() == 1
    bad = el.malformed_lines(df, reject_commas=True).collect()
    assert [r["reason"] for r in bad] == ["comma_id"]


def test_reads_a_folder_of_plain_and_compressed_files(spark, tmp_path):
    d = tmp_path / "in" / "crawl-2026-10-01"
    d.mkdir(parents=True)
    (d / "a.tsv").write_text("# made-up edge list\nA\tB\r\nB\tC\r\n")
    with gzip.open(d / "b.tsv.gz", "wt") as f:
        f.write("C\tA\n")
    (d / "_partial.tsv").write_text("X\tY\n")
    got = sorted(tuple(r) for r in el.read_edge_list(spark, str(tmp_path / "in")).collect())
    assert got == [("A", "B"), ("B", "C"), ("C", "A")]


def test_snapshot_text_round_trip(spark):
    text_lines = ["A\t0.15000000000000002\tB,C", "B\t3.6E-5\t", "\t0.9\t", "C\tInfinity\tA,A"]
    df = spark.createDataFrame([(v,) for v in text_lines], "value string")
    state = snap.readable_state(df)
    rows = {r["node"]: r for r in state.collect()}
    assert rows["B"]["links"] == [] and rows[""]["rank"] == 0.9
    assert rows["C"]["links"] == ["A", "A"] and math.isinf(rows["C"]["rank"])
    back = sorted(r["value"] for r in snap.state_lines(state).collect())
    assert back == sorted(text_lines)


def test_snapshot_validation_reasons(spark):
    vals = ["A\t0.1", "A\tx\tB", "A\tNaN\tB", "A\t0.1\tB,,C", "A\t0.1\tB"]
    df = spark.createDataFrame([(v,) for v in vals], "value string")
    reasons = [r["reason"] for r in snap.validate_state_lines(df).orderBy("value").collect()]
    assert sorted(reasons) == sorted(["missing_field", "bad_rank", "non_finite_rank", "empty_link"])


def test_writing_an_unwritable_id_fails(spark, tmp_path):
    state = spark.createDataFrame([("A", 0.1, ["x,y"])], "node string, rank double, links array<string>")
    with pytest.raises(Exception):
        snap.write_state(state, str(tmp_path / "s"))


def read_in_name_order(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f) as fh:
            out.extend(line.rstrip("\n") for line in fh)
    return out


def test_ranking_files_are_in_order(spark, tmp_path):
    rows = [(float(i % 97) / 7.0, f"n{i}") for i in range(2000)]
    ranking = spark.createDataFrame(rows, "rank double, node string").repartition(8)
    snap.write_ranking(ranking, str(tmp_path / "r"))
    got = read_in_name_order(str(tmp_path / "r"))
    want = [f"{r}\t{n}" for r, n in sorted(rows)]
    assert [g.split("\t")[1] for g in got] == [w.split("\t")[1] for w in want]
