"""Runs NumPy code on blocks of text inside Spark tasks, with memory bounded by the block size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from termtally.llm.documents import text_or_empty
from termtally.shipping import ship_library

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, np.ndarray | pa.Array | list]

# Fixed per-row overhead, so that a block of empty texts is also bounded in size.
_ROW_BYTES = 64


def compute_block_bounds(
    texts: pa.Array, block_bytes: int
) -> Iterable[tuple[int, int]]:
    """Return the (start, end) bounds of blocks of about `block_bytes`; texts are never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(end_offsets // block_bytes)) + 1
    return pairwise([0, *split_points.tolist(), len(texts)]) if len(texts) else ()


def release_memory() -> None:
    """Release unused Arrow memory to the OS; reused workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_blocks(batches: Batches, block_bytes: int) -> Batches:
    """Split record batches with a `text` column into blocks of about `block_bytes`."""
    for batch in batches:
        for start, end in compute_block_bounds(batch["text"], block_bytes):
            yield batch[start:end]
        release_memory()


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Columns],
    schema: str,
    block_bytes: int,
) -> Column:
    """Apply `func` to blocks of the `text` column as an Arrow UDF and return a struct column."""
    ship_library(spark)
    fields = list(to_arrow_type(StructType.fromDDL(schema)))

    def apply(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_batches:
            for start, end in compute_block_bounds(texts, block_bytes):
                result = func(texts[start:end])
                arrays = [pa.array(result[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            release_memory()

    return F.arrow_udf(apply, schema)(text_or_empty())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this library to the executors and apply `func` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def sum_over_partitions(
    df: DataFrame, func: Callable[[Batches], np.ndarray | None]
) -> np.ndarray | None:
    """Sum the 1-D vectors that `func` returns per partition, or return None if there are none.

    Uses tree aggregation, so no single process receives a vector from every task.
    """

    def serialize_vector(batches: Batches) -> Batches:
        if (vector := func(batches)) is not None:
            yield pa.record_batch({"vector": [vector.astype(np.float64).tobytes()]})

    vectors = map_batches(df, serialize_vector, "vector binary").rdd.map(
        lambda row: np.frombuffer(row[0])
    )
    total = vectors.treeAggregate(0.0, add, add, depth=3)
    return total if isinstance(total, np.ndarray) else None


def average_partition_weights(
    df: DataFrame, train_fn: Callable[[Batches], tuple[np.ndarray, int]]
) -> np.ndarray | None:
    """Run `train_fn` on each partition and average the model weights, weighted by example count."""

    def train_and_scale(batches: Batches) -> np.ndarray | None:
        weights, n_examples = train_fn(batches)
        return (
            np.append(weights.astype(np.float64), 1.0) * n_examples
            if n_examples
            else None
        )

    total = sum_over_partitions(df, train_and_scale)
    return None if total is None else (total[:-1] / total[-1]).astype(np.float32)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace; return the words and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.not_equal(pc.binary_length(words), 0)
    text_indices = pc.list_parent_indices(word_lists)
    if is_word.false_count:
        words = words.filter(is_word)
        text_indices = text_indices.filter(is_word)
    return words, text_indices.to_numpy()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of the text boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def code_points(texts: pa.Array, padding: str) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text on both sides; return the concatenated code points and the padded lengths."""
    padded = [
        padding + raw.decode(errors="replace") + padding for raw in _as_bytes(texts)
    ]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return codes, np.fromiter(map(len, padded), np.int64, len(padded))


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes, which Spark accepts but Arrow's Unicode functions reject."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [raw.decode(errors="replace") for raw in _as_bytes(texts)], texts.type
        )
    return texts


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def dictionary_encode(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the values; return their zero-based indices and the distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
