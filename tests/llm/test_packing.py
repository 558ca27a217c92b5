"""Test tokenization and sequence packing against the raw tokenizer and a best-fit reference."""

import math
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termtally.llm import queries, tokenizing
from termtally.llm.packing import (
    BestFitSettings,
    split_into_pieces,
    assemble_sequences,
    pack_pieces,
)
from termtally.llm.tokenizing import DEFAULT_TOKENIZER, TextEncoder
from tests.llm.corpus import EDGE_CASE_DOCS, documents, sort_rows, generate_text


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode_without_special_tokens(texts, name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def test_query_packs_every_token_once_into_nearly_full_sequences(
    spark, folder, sample_docs
):
    docs = sample_docs[:400] + EDGE_CASE_DOCS
    packed_rows = queries.packed_sequences(spark, folder(documents=docs)).collect()
    expected = []
    for (doc_id, _), ids in zip(
        docs, encode_without_special_tokens(text for _, text in docs)
    ):
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = np.array(ids[start : start + 4096], "<u4")
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    assert sort_rows([tuple(row)[:5] for row in packed_rows]) == sort_rows(expected)

    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) <= 1.02 * math.ceil(
        sum(sequence_lengths.values()) / 4096
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_word_caching_and_eviction_preserve_token_ids(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 2000)
    encoder = TextEncoder.load(spark, tokenizer_path(name))
    rng = random.Random(1)
    fragments = [*"abJAZ \n\t'sd.,!1éÉΣİßñ̌́  \x1c\x00日😀", "<|endoftext|>", "'re"]
    for _ in range(8):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(200)
        ]
        ids, counts = encoder.encode(pa.array(texts), 1)
        actual = [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ]
        assert actual == encode_without_special_tokens(texts, name)


def test_documents_round_trip_through_sequences_across_shards(spark):
    docs = [(doc_id, generate_text(doc_id, doc_id % 30)) for doc_id in range(120)]
    best_fit = BestFitSettings(max_tokens=64, max_documents=3, max_attention=2500)
    pieces_df = split_into_pieces(
        documents(spark, docs), best_fit.max_tokens
    ).selectExpr("*", "1 AS shard")
    packed_df = pack_pieces(pieces_df, best_fit, pieces_per_shard=40)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    restored_tokens = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.piece):
        ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")
        restored_tokens[row.doc_id] += ids[
            row.offset : row.offset + row.length
        ].tolist()
    assert [
        restored_tokens[doc_id] for doc_id, _ in docs
    ] == encode_without_special_tokens(text for _, text in docs)
    for sequence in sequences.values():
        lengths = np.diff([*sequence.offsets, len(sequence.ids) // 4])
        assert lengths.sum() <= 64 and len(lengths) <= 3
        assert (lengths**2).sum() <= 2500 or len(lengths) == 1


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=40), st.sampled_from(["norm", "dot"]))
def test_placement_matches_reference_best_fit(lengths, rule):
    best_fit = BestFitSettings(16, 4, 128, (1.0, 0.5, 0.25), rule)
    loads, expected = [], []
    for length in lengths:
        demand = np.array([length, 1, length**2]) / best_fit.capacity
        scores = {
            bin_index: ((1 - load - demand) ** 2 if rule == "norm" else -load * demand)
            @ best_fit.weights
            for bin_index, load in enumerate(loads)
            if (load + demand <= 1).all()
        }
        best_bin = min(scores, key=scores.get, default=len(loads))
        loads += [np.zeros(3)] * (best_bin == len(loads))
        expected.append((best_bin, loads[best_bin][0] * 16))
        loads[best_bin] = loads[best_bin] + demand
    assert list(zip(*best_fit.place(np.array(lengths, np.int64)))) == expected


def test_placement_enforces_each_capacity_limit():
    lengths = np.array([4, 4, 1, 1])
    assert BestFitSettings(10).place(lengths)[0].tolist() == [0, 0, 0, 0]
    assert BestFitSettings(9).place(lengths)[0].tolist() == [0, 0, 0, 1]
    assert BestFitSettings(10, max_documents=2).place(lengths)[0].tolist() == [
        0,
        0,
        1,
        1,
    ]
    assert BestFitSettings(10, max_attention=17).place(lengths)[0].tolist() == [
        0,
        1,
        0,
        1,
    ]


def test_rejects_oversized_pieces_and_invalid_settings():
    with pytest.raises(ValueError, match="1 to 4 tokens"):
        BestFitSettings(4).place(np.array([5]))
    with pytest.raises(ValueError, match="max_documents"):
        BestFitSettings(max_documents=0)
