"""Sequence packing for tokenized documents, using best-fit decreasing vector bin packing.

Each training sequence has three capacity limits: tokens, documents and attention cost (the sum of
squared piece lengths). Pieces are processed in descending length order, and each is assigned to the
best-fitting sequence that satisfies all three limits (Panigrahy et al., 2011; Ding et al., 2024).
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termtally.llm.blocks import Batches, map_batches, iter_text_blocks
from termtally.llm.documents import unique_column_name, text_or_empty
from termtally.llm.tokenizing import BLOCK_BYTES, TextEncoder
from termtally.shipping import ship_library
from termtally.storage import pin
from termtally.validation import require_positive

_ID_BYTES = 4


@dataclass(frozen=True)
class BestFitSettings:
    """Sequence capacity limits and the heuristic for assigning pieces to sequences.

    Attributes:
        max_tokens: Maximum number of tokens per sequence.
        max_documents: Maximum number of pieces per sequence.
        max_attention: Maximum sum of squared piece lengths. Defaults to ``max_tokens**2``.
            A piece that exceeds this limit on its own is placed in a separate sequence.
        weights: Weights for tokens, documents and attention cost, each normalized by its capacity.
        rule: ``norm`` minimizes the weighted norm of the residual capacities; ``dot`` maximizes
            the weighted dot product of the piece's demand and the sequence's load.
    """

    max_tokens: int = 4096
    max_documents: int = 512
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        for name, capacity in zip(
            ("max_tokens", "max_documents", "max_attention"), self.capacity
        ):
            require_positive(name, capacity)
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"rule must be 'norm' or 'dot', got {self.rule!r}")

    @property
    def capacity(self) -> tuple[int, int, int]:
        """The token, document and attention cost capacities of an empty sequence."""
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return self.max_tokens, self.max_documents, attention

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign pieces in input order and return their sequence indices and token offsets.

        Ties are broken in favor of the earliest sequence.
        """
        if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= self.max_tokens:
            raise ValueError(f"Pieces must have 1 to {self.max_tokens} tokens")
        capacity = np.array(self.capacity)[:, None]
        residual = np.repeat(capacity, len(lengths), axis=1)
        assignments, offsets = np.empty((2, len(lengths)), np.int64)
        n_open = 0
        for i, length in enumerate(lengths.tolist()):
            demand = np.array([[length], [1], [length**2]])
            candidates = np.flatnonzero((residual[:, :n_open] >= demand).all(axis=0))
            if len(candidates):
                costs = self._misfit(
                    residual.take(candidates, axis=1) / capacity, demand / capacity
                )
                sequence_index = candidates[costs.argmin()]
            else:
                sequence_index, n_open = n_open, n_open + 1
            assignments[i], offsets[i] = (
                sequence_index,
                self.max_tokens - residual[0, sequence_index],
            )
            residual[:, sequence_index] -= demand[:, 0]
        return assignments, offsets

    def _misfit(self, residual: np.ndarray, demand: np.ndarray) -> np.ndarray:
        terms = (
            (residual - demand) ** 2
            if self.rule == "norm"
            else -demand * (1 - residual)
        )
        return np.dot(self.weights, terms)


def split_into_pieces(
    docs: DataFrame,
    max_tokens: int = 4096,
    tokenizer: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize documents and split those longer than `max_tokens`, without a shuffle.

    Returns ``doc_id, piece, start, length, ids``, with token IDs encoded as little-endian uint32.
    `end_id` is appended to each document, so a null or empty text yields a single-token piece.
    Duplicate rows produce duplicate pieces. `tokenizer` is a path passed to `TextEncoder.load`.
    """
    require_positive("max_tokens", max_tokens)
    encoder = TextEncoder.load(docs.sparkSession, tokenizer)

    def tokenize_and_split(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            yield _split_block(
                block["doc_id"], *encoder.encode(block["text"], end_id), max_tokens
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    settings: BestFitSettings = BestFitSettings(),
    pieces_per_shard: int = 4096,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, overwriting those columns if present.

    Pieces are hash-partitioned into shards that are packed independently, so each shard has a
    similar length distribution regardless of input order or skew. The sharding overhead is less
    than one sequence per shard. All columns are shuffled; drop `ids` first to compute a packing
    plan without shuffling tokens. Pieces of equal length are ordered by `doc_id` and `piece`.
    """
    require_positive("pieces_per_shard", pieces_per_shard)
    ship_library(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    row_id_column = unique_column_name(pieces, "shard")
    # Materialize the row IDs so they stay stable across task retries.
    indexed_pieces = pin(
        pieces.withColumn(row_id_column, F.monotonically_increasing_id())
    )
    n_shards = max(1, math.ceil(indexed_pieces.count() / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending") for name in ("doc_id", "piece", row_id_column)
        ]
        # Reorder only the lengths to avoid copying the token data.
        order = pc.sort_indices(
            shard, [("length", "descending"), *tiebreakers]
        ).to_numpy()
        assignments, offsets = settings.place(shard["length"].to_numpy()[order])
        # Use the row ID of each sequence's first piece as its sequence ID.
        sequence_ids = shard[row_id_column].to_numpy()[order[offsets == 0]]
        inverse_order = np.argsort(order)
        packed = shard.drop_columns(row_id_column).append_column(
            "sequence_id", [sequence_ids[assignments[inverse_order]]]
        )
        return packed.append_column("offset", [offsets[inverse_order]])

    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return indexed_pieces.groupBy(
        F.pmod(F.xxhash64(row_id_column), F.lit(n_shards))
    ).applyInArrow(pack_shard, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into unpadded sequences: ``sequence_id, doc_ids, offsets, ids``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def _split_block(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-token_counts // max_tokens)
    doc_indices = np.repeat(np.arange(len(token_counts)), n_pieces)
    piece_indices = (
        np.arange(len(doc_indices)) - (np.cumsum(n_pieces) - n_pieces)[doc_indices]
    )
    starts = piece_indices * max_tokens
    lengths = np.minimum(token_counts[doc_indices] - starts, max_tokens)
    byte_offsets = np.append(0, np.cumsum(lengths)) * _ID_BYTES
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    encoded_ids = pa.Array.from_buffers(
        pa.large_binary(), len(doc_indices), buffers
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        starts,
        lengths,
        encoded_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
