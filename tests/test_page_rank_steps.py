"""Tests for the shuffle behavior of PageRank iterations."""

from termtally.operators import graphs
from termtally.session import local_table
from tests import brute_force
from tests.support import assert_same_rows, recorded_plans, collect_sorted_rows


def test_iterations_do_not_join_or_shuffle_edges(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_EDGES_PER_SHARD", 10)
    forward_edges = [("hub", f"n{n}", n + 1) for n in range(12)] + [("n1", "n2", 3)]
    edges = forward_edges + [(dst, src, weight) for src, dst, weight in forward_edges]
    edges_df = local_table(spark, edges, "src string, dst string, weight long")
    with recorded_plans() as plans:
        actual = collect_sorted_rows(graphs.page_rank(edges_df, steps=2, damping=0.85))
    assert_same_rows(actual, brute_force.page_rank(edges, steps=2))
    [iteration_plan] = [plan for plan in plans if "InMemoryTableScan" in plan]
    assert "Join" not in iteration_plan and "ENSURE_REQUIREMENTS" not in iteration_plan
