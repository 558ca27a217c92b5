"""Groups near-duplicate documents by SimHash fingerprints (Charikar, 2002; Manku et al., 2007)."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from termtally.llm.blocks import (
    Batches,
    Columns,
    map_batches,
    apply_text_udf,
    split_words,
    utf8_bytes,
)
from termtally.llm.documents import (
    DOC_KEY,
    join_findings,
    select_keyed_texts,
    unique_column_name,
    exclude_documents,
)
from termtally.llm.hamming_trie import label_components
from termtally.operators.graphs import connected_components
from termtally.operators.joins import join_lookup
from termtally.storage import pin, pin_result
from termtally.validation import require_positive

_BITS = 64
_SEED = 42
_BLOCK_BYTES = 1 << 18
_MAX_DISTANCE = 8
_TRIE_KEY = ("mask", "root")
_VALUES_PER_STEP = 1 << 15


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id, text_hash, fingerprint`` for every row; `fingerprint` is a signed long.

    Text is split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in more
    than half of the XXH64 hashes of the text's shingles, so a tie gives 0. A text with fewer than
    `shingle_words` words is a single shingle. Null text or text with no words has fingerprint 0.
    """
    require_positive("shingle_words", shingle_words)

    def compute_simhash(texts: pa.Array) -> Columns:
        return {"fingerprint": _majority_bits(*_hash_shingles(texts, shingle_words))}

    result = apply_text_udf(
        docs.sparkSession, compute_simhash, "fingerprint long", _BLOCK_BYTES
    )
    return select_keyed_texts(docs).select(
        *DOC_KEY, result["fingerprint"].alias("fingerprint")
    )


@pin_result
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    trie_size: int = 2048,
) -> DataFrame:
    """Return ``doc_id, text_hash, fingerprint, group, component_id`` for every row.

    Documents are connected if their fingerprints (see `compute_fingerprints`) are within Hamming
    distance `max_distance`. `group` is the minimum fingerprint and `component_id` the minimum id
    in the connected component; the latter is null only if all its ids are null. Exact duplicates
    share a fingerprint and only distinct fingerprints are compared, so large groups of exact
    duplicates do not skew the similarity join.

    Args:
        trie_size: Maximum fingerprints per trie. Affects performance but never the result.
    """
    fingerprints = pin(compute_fingerprints(docs, shingle_words))
    distinct = pin(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    edges = find_spanning_edges(distinct.select("fingerprint"), max_distance, trie_size)
    components = connected_components(edges).toDF("fingerprint", "group")
    connected = pin(distinct.join(components, "fingerprint"))
    canonical_ids = connected.groupBy("group").agg(F.min("least_id").alias("leader"))
    with_canonical_id = join_lookup(
        connected.drop("least_id"), canonical_ids, ["group"]
    )
    groups = distinct.join(with_canonical_id, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("group", "fingerprint").alias("group"),
        F.coalesce("leader", "least_id").alias("component_id"),
    )
    return join_lookup(fingerprints, groups, ["fingerprint"])


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the group's minimum id is kept. Ties are broken by text hash, and any remaining
    ties are broken arbitrarily.
    """
    key_counts = pin(
        groups.groupBy(*DOC_KEY, "group").agg(F.count("*").alias("copies"))
    )
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), *DOC_KEY)
    canonical_keys = key_counts.groupBy("group").agg(F.min(sort_key).alias("leader"))
    flagged = join_lookup(key_counts, canonical_keys, ["group"]).withColumn(
        "leads", sort_key == F.col("leader")
    )
    duplicate_keys = pin(
        flagged.filter("copies > 1 or not leads").select(*DOC_KEY, "leads")
    )
    unique_docs = exclude_documents(docs, duplicate_keys)
    repeated_canonical_keys = duplicate_keys.filter("leads")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    temp_column = unique_column_name(docs, "leader")
    deduplicated = join_findings(
        docs, repeated_canonical_keys, temp_column, "inner"
    ).dropDuplicates([temp_column])
    return unique_docs.union(deduplicated.drop(temp_column))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 3, trie_size: int = 2048
) -> DataFrame:
    """Return ``src, dst`` edges spanning the near-duplicate groups of distinct `fingerprint` values.

    Each task self-joins its tries and connects every fingerprint to the representative of its
    local component. This gives the same connected components as emitting every matching pair, but
    the output size stays linear even when nearly all pairs match.
    """
    require_positive("trie_size", trie_size)
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be 0 to {_MAX_DISTANCE}, got {max_distance}"
        )

    def self_join_tries(batches: Batches) -> Batches:
        for values, offsets in _iter_complete_tries(batches):
            representatives = values[
                label_components(values.view(np.uint64), offsets, max_distance)
            ]
            has_edge = values != representatives
            yield pa.record_batch(
                {"src": values[has_edge], "dst": representatives[has_edge]}
            )

    unsigned_order = [F.col("fingerprint") < 0, "fingerprint"]
    tries = _partition_into_tries(
        fingerprints, max_distance + 1, trie_size
    ).repartition(*_TRIE_KEY)
    sorted_tries = tries.sortWithinPartitions(*_TRIE_KEY, *unsigned_order)
    return map_batches(sorted_tries, self_join_tries, "src long, dst long")


def _partition_into_tries(
    fingerprints: DataFrame, n_bands: int, trie_size: int
) -> DataFrame:
    """Return ``mask, root, fingerprint`` such that every matching pair shares a size-bounded trie.

    With one more band of bits than the maximum Hamming distance, a matching pair must agree on at
    least one whole band (pigeonhole principle), so each value of each band gets its own trie.
    Oversized tries are split the same way on their unmasked bits, which also preserves every pair.
    """
    pending = fingerprints.withColumn("mask", F.lit(0).cast("long"))
    finished = []
    masks = F.array(
        *(
            F.lit(_strided_bit_mask(band, n_bands)).cast("long")
            for band in range(n_bands)
        )
    )
    while True:
        assignments = pending.withColumn("mask", F.explode(masks)).select(
            "mask",
            F.col("fingerprint").bitwiseAND(F.col("mask")).alias("root"),
            "fingerprint",
        )
        sizes = assignments.groupBy(*_TRIE_KEY).count()
        oversized = sizes.filter(F.col("count") > trie_size)
        splits = pin(
            oversized.select(
                *_TRIE_KEY, _refine_mask(F.col("mask"), n_bands).alias("finer")
            )
        )
        if splits.isEmpty():
            return reduce(DataFrame.union, finished, assignments)
        with_splits = pin(join_lookup(assignments, splits, _TRIE_KEY, "left"))
        masks = F.col("finer")
        finished.append(with_splits.filter(masks.isNull()).drop("finer"))
        pending = with_splits.filter(masks.isNotNull())


def _strided_bit_mask(start: int, step: int) -> int:
    mask = sum(1 << bit for bit in range(start, _BITS, step))
    return mask - (1 << _BITS) if mask >> (_BITS - 1) else mask


def _refine_mask(mask: Column, n_bands: int) -> Column:
    """Return one extended mask per band of unmasked bits, or null if too few bits remain."""
    bits = F.array(
        *(F.lit(_strided_bit_mask(bit, _BITS)).cast("long") for bit in range(_BITS))
    )
    unmasked_bits = F.filter(bits, lambda bit: bit.bitwiseAND(mask) == 0)

    def extend_mask(band: Column) -> Column:
        band_bits = F.filter(unmasked_bits, lambda _, i: i % n_bands == band)
        return F.aggregate(band_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.when(
        F.size(unmasked_bits) >= n_bands,
        F.transform(F.lit(list(range(n_bands))), extend_mask),
    )


def _iter_complete_tries(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted rows on trie boundaries, yielding the fingerprints and trie offsets."""
    rows = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([rows, [column.to_numpy() for column in batch.columns]])
        if rows.shape[1] >= _VALUES_PER_STEP:
            # Keep the last trie buffered because it may continue in the next batch.
            starts = _trie_starts(rows)
            yield rows[2, : starts[-1]], starts
            rows = rows[:, starts[-1] :]
    if rows.size:
        yield rows[2], np.append(_trie_starts(rows), rows.shape[1])


def _trie_starts(rows: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)))


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes of all texts and the shingle count per text."""
    words, text_indices = split_words(pc.ascii_lower(texts.cast(pa.string())))
    # With one space after every word, each shingle is a contiguous slice of this buffer.
    data, offsets = utf8_bytes(pc.binary_join_element_wise(words, "", " "))
    n_words = np.bincount(text_indices, minlength=len(texts))
    shingle_ends = (
        np.arange(len(words)) + np.minimum(n_words, shingle_words)[text_indices]
    )
    in_bounds = shingle_ends <= np.cumsum(n_words)[text_indices]
    buffer = data.tobytes()
    spans = zip(
        offsets[:-1][in_bounds].data, (offsets[shingle_ends[in_bounds]] - 1).data
    )
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[start:end], _SEED) for start, end in spans), np.uint64
    )
    return hashes, np.bincount(text_indices[in_bounds], minlength=len(texts))


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each hash segment, given segment lengths `counts`."""
    ends = np.cumsum(counts)
    # With one byte per bit, a 64-bit addition updates eight counters, each holding up to 255.
    lanes = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    chunk_starts = np.union1d(np.arange(0, len(hashes), 255), ends[ends < len(hashes)])
    bit_counts = np.zeros((len(counts), _BITS), np.int64)
    segment_indices = np.searchsorted(ends, chunk_starts, "right")
    np.add.at(
        bit_counts, segment_indices, np.add.reduceat(lanes, chunk_starts).view(np.uint8)
    )
    return np.packbits(2 * bit_counts > counts[:, None], axis=1).view(np.int64).ravel()
