"""The damped ranking on small graphs built here, with exact expected ranks."""

import math

import pytest
from hypothesis import given, settings, strategies as st

from linkrank.plans import pagerank as pr

# Expected ranks from the recurrence evaluated by hand (iterations 0 to 3).
MIXED = [("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("C", "D"), ("E", "A")]
MIXED_RANKS = {
    0: {"A": 0.17, "B": 0.17, "C": 0.17, "E": 0.17},
    1: {"A": 0.36675, "B": 0.22225, "C": 0.36675, "D": 0.22225, "E": 0.15},
    2: {"A": 0.43336875, "B": 0.30586875, "C": 0.49478125, "D": 0.30586875, "E": 0.15, "": 0.3389125},
    3: {"A": 0.48778203125, "B": 0.33418171875, "C": 0.59417015625, "D": 0.36028203125,
        "E": 0.15, "": 0.6980640625},
}
SINGLE_RANKS = {0: {"A": 0.425}, 1: {"A": 0.15, "B": 0.51125},
                2: {"A": 0.15, "B": 0.2775, "": 0.5845625},
                3: {"A": 0.15, "B": 0.2775, "": 0.882753125}}
MULTI = [("A", "B"), ("A", "B"), ("A", "C"), ("B", "B"), ("B", "A"), ("C", "A")]
MULTI_3 = {"A": 0.6653464409722, "B": 0.7144300057870, "C": 0.2998548032407}


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def history_dict(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["iteration"], {})[r["node"]] = r["rank"]
    return out


def assert_close(got, want, tol=1e-12):
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=0, abs_tol=tol), (k, got[k], v)


OPTIONS = [
    {},
    {"broadcast_nodes": 0},
    {"broadcast_nodes": 0, "hub_edges": 1},
]


@pytest.mark.parametrize("options", OPTIONS, ids=["broadcast", "shuffle", "salted"])
def test_mixed_graph_history(spark, options):
    got = history_dict(pr.rank_history(edges(spark, MIXED), 0.85, 3, **options))
    for k, want in MIXED_RANKS.items():
        assert_close(got[k], want)


def test_single_edge_makes_the_sink(spark):
    got = history_dict(pr.rank_history(edges(spark, [("A", "B")]), 0.85, 3))
    for k, want in SINGLE_RANKS.items():
        assert_close(got[k], want)


def test_duplicates_and_self_loops_count(spark):
    ranks = {r["node"]: r["rank"] for r in pr.pagerank(edges(spark, MULTI), 0.85, 3).collect()}
    assert_close(ranks, MULTI_3, tol=1e-12)


@pytest.mark.parametrize(
    "d,want",
    [
        (0.0, {"A": 1, "B": 1, "C": 1, "D": 1, "E": 1, "": 1}),
        (0.5, {"A": 0.89375, "B": 0.64375, "C": 0.90625, "D": 0.64375, "E": 0.5, "": 0.7625}),
        (1.0, {"A": 0.15, "B": 0.15, "C": 0.25, "D": 0.15, "E": 0, "": 0.1}),
    ],
)
def test_other_dampings(spark, d, want):
    ranks = {r["node"]: r["rank"] for r in pr.pagerank(edges(spark, MIXED), d, 2).collect()}
    assert_close(ranks, want)


def test_parameters_are_clamped_and_nan_refused():
    assert pr.clamp_damping(-1) == 0.0 and pr.clamp_damping(2) == 1.0
    assert pr.clamp_damping(None) == 0.85
    assert pr.clamp_iterations(0) == 1 and pr.clamp_iterations(-3) == 1
    with pytest.raises(ValueError):
        pr.clamp_damping(float("nan"))


def test_empty_graph_gives_no_rows(spark):
    assert pr.pagerank(edges(spark, []), 0.85, 2).count() == 0


def test_keyed_graphs_rank_independently(spark):
    keyed = spark.createDataFrame(
        [("g1", s, d) for s, d in MIXED] + [("g2", "A", "B")], "g string, src string, dst string"
    )
    ranks = pr.pagerank(keyed, 0.85, 3, keys=["g"]).collect()
    g1 = {r["node"]: r["rank"] for r in ranks if r["g"] == "g1"}
    g2 = {r["node"]: r["rank"] for r in ranks if r["g"] == "g2"}
    assert_close(g1, MIXED_RANKS[3])
    assert_close(g2, SINGLE_RANKS[3])


def test_hub_graph_all_leaves_tie(spark):
    # A hub linked both ways with many leaves; the salted plan splits its edges.
    n = 20_000
    pairs = [("0", str(i)) for i in range(1, n + 1)] + [(str(i), "0") for i in range(1, n + 1)]
    df = edges(spark, pairs).repartition(8)
    ranks = pr.pagerank(df, 0.85, 2, broadcast_nodes=0, hub_edges=1000)
    leaves = ranks.filter("node <> '0'").select("rank").distinct().count()
    assert leaves == 1
    assert ranks.count() == n + 1


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from("abcdef"), st.sampled_from("abcdefg")), min_size=1, max_size=25
    )
)
def test_sum_law_and_floor(spark, pairs):
    hist = history_dict(pr.rank_history(edges(spark, pairs), 0.85, 3))
    for k in range(1, 4):
        total = sum(hist[k].values())
        expected = 0.85 * sum(hist[k - 1].values()) + 0.15 * len(hist[k])
        assert math.isclose(total, expected, rel_tol=1e-9)
        assert min(hist[k].values()) >= 0.15 - 1e-12
    dangling = {d for _, d in pairs} - {s for s, _ in pairs}
    assert ("" in hist[2]) == bool(dangling)
    assert "" not in hist[1]


def test_converged_ranks_are_a_fixed_point(spark):
    ranks, used = pr.rank_until_converged(edges(spark, MIXED), 0.85, tolerance=1e-12)
    r = {row["node"]: row["rank"] for row in ranks.collect()}
    assert used > 2
    # r* = d * received(r*) + (1 - d), checked by one more update by hand.
    out = {"A": 2, "B": 1, "C": 2, "E": 1}
    links = {"A": ["B", "C"], "B": ["C"], "C": ["A", "D"], "E": ["A"]}
    recv = {n: 0.0 for n in r}
    for s, targets in links.items():
        for t in targets:
            recv[t] += r[s] / out[s]
    recv[""] += r["D"] + r[""]
    for n in r:
        assert math.isclose(r[n], 0.85 * recv[n] + 0.15, rel_tol=1e-9)


def test_ranks_settle_before_the_damping_alone_would_let_them(spark):
    ranks, used = pr.rank_until_converged(edges(spark, [("A", "A"), ("B", "A")]), 0.85)
    r = {row["node"]: row["rank"] for row in ranks.collect()}
    assert used <= 50  # each update leaves 0.85 of what is missing, which takes 90
    assert math.isclose(r["A"], 0.85 * (r["A"] + r["B"]) + 0.15, rel_tol=1e-6)


def test_an_update_of_a_large_graph_reads_no_node_table(spark):
    star = edges(spark, [("h", f"t{i}") for i in range(9)] + [("t1", "h"), ("t2", "t1"), ("t2", "t1")])
    want = {r.node: r.rank for r in pr.pagerank(star, iterations=3).collect()}
    large = pr.prepare(star, iterations=3, hub_edges=2, broadcast_nodes=0)
    large.nodes = None
    assert_close({r.node: r.rank for r in large.ranks().collect()}, want)
