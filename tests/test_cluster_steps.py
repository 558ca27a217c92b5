"""Tests for the shuffle behavior of clustering iterations."""

import re

from termtally.analysis.clusters import cluster_files
from termtally.session import local_table, temporary_settings
from tests.support import NO_BROADCAST_CONF, recorded_plans, collect_sorted_rows


def test_iterations_do_not_shuffle_vectors_or_centroids(spark):
    counts = [(f"file{n}", f"word{n % 2}-{m}", 1) for n in range(12) for m in range(3)]
    counts_df = local_table(spark, counts, "file_name string, word string, cnt long")
    with temporary_settings(spark, NO_BROADCAST_CONF), recorded_plans() as plans:
        assert (
            len(
                collect_sorted_rows(cluster_files(counts_df, clusters=2, tolerance=1.0))
            )
            == 12
        )
    iteration_plans = "".join(plan for plan in plans if "cluster_0" in plan)
    assert "InMemoryTableScan" in iteration_plans
    assert not re.search(r"Exchange.*word#.*ENSURE_REQUIREMENTS", iteration_plans)
