"""Test SimHash grouping and the trie join against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from termtally.llm import hamming_trie, queries
from termtally.llm.hamming_trie import find_close_pairs
from termtally.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from termtally.session import local_table
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    generate_text,
    runs,
    split_on_whitespace,
)
from tests.support import collect_sorted_rows


def fingerprint(text):
    words = split_on_whitespace(text)
    ngrams = runs(words, min(3, len(words))) if words else []
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(ngram).encode(), 42) for ngram in ngrams], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def find_pairs_within_distance(values, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def make_clustered_values(seed, size):
    """Generate distinct values around three centres, with most bit flips in 12 fixed positions."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bits = [*range(64), *list(range(0, 48, 4)) * 9]
    flips = (set(rng.choices(bits, k=rng.randint(0, 7))) for _ in range(size))
    return sorted(
        {
            rng.choice(centres) ^ sum(1 << bit for bit in flipped_bits)
            for flipped_bits in flips
        }
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_trie_join_finds_each_close_pair_once_per_trie(monkeypatch, distance):
    monkeypatch.setattr(hamming_trie, "_PAIRS_PER_STEP", 200)
    tries = [make_clustered_values(1, 300), [5], make_clustered_values(2, 100)]
    values = np.array([value for trie in tries for value in trie], np.uint64)
    pair_batches = find_close_pairs(values, np.cumsum([0, *map(len, tries)]), distance)
    pairs = [
        pair
        for batch in pair_batches
        for pair in zip(*(values[indices].tolist() for indices in batch))
    ]
    assert sorted(pairs) == sorted(
        pair for trie in tries for pair in find_pairs_within_distance(trie, distance)
    )


def test_splitting_large_tries_preserves_connected_components(spark):
    values = make_clustered_values(3, 900)
    signed_rows = [
        (value,) for value in np.array(values, np.uint64).view(np.int64).tolist()
    ]
    edges = collect_sorted_rows(
        find_spanning_edges(
            local_table(spark, signed_rows, "fingerprint long"), trie_size=100
        )
    )
    unsigned_edges = [(src % 2**64, dst % 2**64) for src, dst in edges]
    assert find_connected_components(
        values, unsigned_edges
    ) == find_connected_components(values, find_pairs_within_distance(values))


def test_query_matches_brute_force(spark, folder, sample_docs):
    words = generate_text(1, 400).split()
    shifted_docs = [
        (2000 + n, " ".join(words[n:] + generate_text(2, n).split()))
        for n in range(0, 120, 2)
    ]
    docs = sample_docs[:300] + shifted_docs + EDGE_CASE_DOCS
    fingerprints = [fingerprint(text) for _, text in docs]
    roots = find_connected_components(
        set(fingerprints), find_pairs_within_distance(set(fingerprints))
    )
    assert any((value ^ root).bit_count() > 3 for value, root in roots.items())
    min_id_by_root = {}
    for (doc_id, _), value in zip(docs, fingerprints):
        if doc_id is not None:
            min_id_by_root[roots[value]] = min(
                doc_id, min_id_by_root.get(roots[value], doc_id)
            )
    expected = [
        (doc[0], f"{value:016x}", min_id_by_root.get(roots[value]))
        for doc, value in zip(docs, fingerprints)
    ]
    assert collect_sorted_rows(
        queries.near_duplicates(spark, folder(documents=docs))
    ) == sort_rows(expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark, either_join):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    third_text = generate_text(3, 50)
    duplicate_docs = [(doc_id, text) for doc_id in range(10, 200)]
    docs = [
        (None, text),
        (5, text + " more"),
        *duplicate_docs,
        (7, other_text),
        (7, other_text),
        (None, third_text),
    ]
    docs_df = documents(spark, [*docs, (7, generate_text(4, 9)), (8, None), (9, " ")])
    deduplicated_df = drop_near_duplicates(docs_df, near_duplicate_groups(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (None, third_text),
        (5, text + " more"),
        (7, other_text),
        (7, generate_text(4, 9)),
        (8, None),
    ]
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        expected
    )
