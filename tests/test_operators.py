"""Tests comparing skew-tolerant operators with plain Python on data with one hot key."""

import random
from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from termtally.operators import graphs
from termtally.operators.joins import join_lookup
from termtally.operators.ordering import (
    add_row_numbers,
    add_running_sums,
    with_preceding_items,
)
from termtally.operators.ranking import top_k
from termtally.session import local_table, temporary_settings
from tests import brute_force
from tests.support import (
    NO_COALESCE_CONF,
    NO_BROADCAST_CONF,
    assert_same_rows,
    collect_sorted_rows,
)

GROUP_SIZES = {None: 40, "hot": 1500, "one": 1, "two": 2}
SKEWED_ROWS = [
    (key, position, position % 7)
    for key, size in GROUP_SIZES.items()
    for position in range(size)
]
GROUPED_ROWS = [
    list(group) for _, group in groupby(SKEWED_ROWS, key=lambda row: row[0])
]


@pytest.fixture
def skewed(spark):
    shuffled_rows = random.Random(1).sample(SKEWED_ROWS, len(SKEWED_ROWS))
    return local_table(spark, shuffled_rows, "key string, place long, value long")


def test_add_row_numbers(skewed, either_join):
    numbered_df = add_row_numbers(skewed, ["key"], ["place"], "n", total="size")
    assert collect_sorted_rows(numbered_df) == [
        (*row, row[1] + 1, GROUP_SIZES[row[0]]) for row in SKEWED_ROWS
    ]


def test_add_running_sums(skewed, either_join):
    totals = [
        total for group in GROUPED_ROWS for total in accumulate(row[2] for row in group)
    ]
    actual_df = add_running_sums(skewed, ["key"], ["place"], {"total": "value"})
    assert collect_sorted_rows(actual_df) == [
        (*row, total) for row, total in zip(SKEWED_ROWS, totals)
    ]


@pytest.mark.parametrize("n_rows", [6, 1500], ids=["one row per slice", "long slices"])
def test_preceding_items_span_slice_boundaries(skewed, either_join, n_rows):
    hot_key_df = skewed.filter((F.col("key") == "hot") & (F.col("place") < n_rows))
    items_df = hot_key_df.withColumn("own", F.array("place"))
    actual_df = with_preceding_items(items_df, ["key"], ["place"], "own", 3, "x")
    expected = [
        (position, list(range(max(0, position - 3), position)))
        for position in range(n_rows)
    ]
    assert collect_sorted_rows(actual_df.select("place", "x")) == expected


@pytest.mark.parametrize("k", [1, 100, 1001, 50_000])
@pytest.mark.parametrize("by", [["key"], []])
def test_top_k_is_exact_for_every_k(spark, skewed, k, by):
    expected = {
        (key, position, rank)
        for group in (GROUPED_ROWS if by else [SKEWED_ROWS])
        for rank, (key, position, _) in enumerate(
            sorted(group, key=lambda row: (-row[2], row[1])), 1
        )
        if rank <= k
    }
    with temporary_settings(spark, NO_COALESCE_CONF):
        actual = collect_sorted_rows(
            top_k(skewed, k, by, [F.desc("value"), "place", "key"])[
                "key", "place", "rnk"
            ]
        )
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_standard_join(spark, skewed, either_join, how):
    lookup_rows = [("hot", 1), ("hot", 2), ("one", 3), (None, 4), ("absent", 5)]
    lookup_df = local_table(spark, lookup_rows, "key string, extra long")
    assert collect_sorted_rows(
        join_lookup(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_hot_key_with_identical_rows_is_spread_across_partitions(spark):
    facts_df = spark.range(64_000, numPartitions=32).select(
        F.least("id", F.lit(100)).alias("key")
    )
    lookup_df = spark.range(1000).toDF("key")
    conf = NO_COALESCE_CONF | NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "32"}
    with temporary_settings(spark, conf):
        partition_sizes = collect_sorted_rows(
            join_lookup(facts_df, lookup_df, ["key"])
            .groupBy(F.spark_partition_id())
            .count()
        )
    assert sum(size for _, size in partition_sizes) == 64_000
    assert max(size for _, size in partition_sizes) < 64_000 / 5


def test_connected_components_of_long_chains_and_hubs(spark):
    nodes = random.Random(2).sample(range(10_000), 700)
    edges = [*pairwise(nodes[:200]), *((nodes[200], node) for node in nodes[201:600])]
    edges += [*zip(nodes[600::2], nodes[601::2]), edges[0], edges[0][::-1]]
    actual_df = graphs.connected_components(
        local_table(spark, edges, "src long, dst long")
    )
    components = brute_force.connected_components(edges)
    assert collect_sorted_rows(actual_df) == sorted(
        (node, min(component)) for node, component in components.items()
    )


def test_page_rank_with_sharded_hub(spark, either_join, monkeypatch):
    monkeypatch.setattr(graphs, "_EDGES_PER_SHARD", 10)
    forward_edges = [("hub", f"n{n}", n + 1) for n in range(50)] + [
        ("n1", "n2", 3),
        ("x", "y", 1),
    ]
    edges = forward_edges + [(dst, src, weight) for src, dst, weight in forward_edges]
    edges_df = local_table(spark, edges, "src string, dst string, weight long")
    actual_df = graphs.page_rank(edges_df, steps=6, damping=0.85)
    assert_same_rows(
        collect_sorted_rows(actual_df), brute_force.page_rank(edges, steps=6)
    )


@pytest.fixture
def uneven_vectors():
    """Return skewed sparse vectors: one is fully dense, and a few features occur in most."""
    rng = np.random.default_rng(4)
    nonzero_mask = rng.random((120, 900)) < 3 / np.arange(1, 901)
    nonzero_mask[0] = True
    return rng.random(nonzero_mask.shape) * nonzero_mask
