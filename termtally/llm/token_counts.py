"""Finds document boundaries in flat, unindexed token files and counts tokens per document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtally.functions.names import is_hidden
from termtally.llm.blocks import Batches, map_batches
from termtally.session import task_count_for_size
from termtally.sources.folders import list_files, open_folder
from termtally.storage import pin
from termtally.validation import require_positive

_BLOCKS_PER_TASK = 16


def count_tokens(
    spark: SparkSession,
    folder: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 21,
    blocks_per_section: int = 1024,
) -> DataFrame:
    """Return ``file_path, doc_index, start, n_tokens, terminated`` for every document.

    Each file is a raw array of token ids of the given numpy `dtype`. Each document ends with
    `separator`, which is excluded from `n_tokens`. `start` is the token offset within the file.
    Files are read once, in blocks distributed across tasks, so one huge file is no slower than
    many small ones. A prefix scan then finds the start offset of each block's first document.

    Consecutive separators produce an empty document. Tokens after a file's last separator form
    a document with `terminated` set to false. Empty files have no documents, names that start
    with ``_`` or ``.`` are skipped, and a file that ends with a truncated id raises an error.
    """
    require_positive("block_tokens", block_tokens)
    require_positive("blocks_per_section", blocks_per_section)
    if not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max:
        raise ValueError(f"The separator {separator} is not a value of {dtype}")
    files = list_files(spark, folder).filter(~is_hidden(F.col("file_path")))
    blocks = _split_into_blocks(
        files, np.dtype(dtype).itemsize, block_tokens, blocks_per_section
    )
    scanned = pin(_find_separators(blocks, folder, separator, np.dtype(dtype)))
    return _extract_documents(
        scanned.join(_prefix_scan(scanned), ["file_path", "block_start"])
    )


def _split_into_blocks(
    files: DataFrame, bytes_per_token: int, block_tokens: int, blocks_per_section: int
) -> DataFrame:
    """Return ``file_path, section, block_start, block_end, file_end`` per block, repartitioned."""
    truncation_error = F.raise_error(
        F.concat(F.lit("Ends inside a token id: "), "file_path")
    )
    token_count = F.when(
        F.col("n_bytes") % bytes_per_token == 0,
        F.expr(f"n_bytes div {bytes_per_token}"),
    )
    sized_files = files.filter("n_bytes > 0").withColumn(
        "file_end", token_count.otherwise(truncation_error)
    )
    block_starts = F.sequence(F.lit(0), F.col("file_end") - 1, F.lit(block_tokens))
    blocks = sized_files.withColumn("block_start", F.explode(block_starts)).select(
        "file_path",
        F.expr(f"block_start div {block_tokens * blocks_per_section}").alias("section"),
        "block_start",
        F.least(F.col("block_start") + block_tokens, "file_end").alias("block_end"),
        "file_end",
    )
    return blocks.repartition(
        task_count_for_size(files.sparkSession, blocks.count(), _BLOCKS_PER_TASK)
    )


def _find_separators(
    blocks: DataFrame, folder: str, separator: int, dtype: np.dtype
) -> DataFrame:
    """Add an `ends` column with the file-level token offsets of each block's separators."""
    file_system, root = open_folder(blocks.sparkSession, folder)

    def scan_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                start = block["block_start"]
                n_tokens = block["block_end"] - block["block_start"]
                with file_system.open_input_file(
                    f"{root}/{block['file_path']}"
                ) as file:
                    data = file.read_at(
                        n_tokens * dtype.itemsize, start * dtype.itemsize
                    )
                ends = start + np.flatnonzero(
                    np.frombuffer(data, dtype, n_tokens) == separator
                )
                yield batch[i : i + 1].append_column("ends", pa.array([ends]))

    return map_batches(
        blocks, scan_blocks, blocks.withColumn("ends", F.array("block_end")).schema
    )


def _prefix_scan(blocks: DataFrame) -> DataFrame:
    """Return the number of separators before each block in its file, and the last one's offset.

    The scan runs in two stages, within each section and then across a file's section totals, so
    no single task has to sort all the blocks of a file.
    """
    block_stats = blocks.select(
        "file_path",
        "section",
        "block_start",
        F.size("ends").alias("n_ends"),
        F.array_max("ends").alias("last_end"),
    )
    section_stats = block_stats.groupBy("file_path", "section").agg(
        F.sum("n_ends").alias("n_ends"), F.max("last_end").alias("last_end")
    )
    block_prefixes = _aggregate_preceding_rows(
        block_stats, ["file_path", "section"], "block_start", "inside"
    )
    section_prefixes = _aggregate_preceding_rows(
        section_stats, ["file_path"], "section", "outside"
    )
    return block_prefixes.join(section_prefixes, ["file_path", "section"]).select(
        "file_path",
        "block_start",
        (F.col("n_inside") + F.col("n_outside")).alias("n_before"),
        F.greatest("last_inside", "last_outside", F.lit(-1)).alias("end_before"),
    )


def _aggregate_preceding_rows(
    df: DataFrame, keys: list[str], order_col: str, suffix: str
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.select(
        *keys,
        order_col,
        F.coalesce(F.sum("n_ends").over(window), F.lit(0)).alias(f"n_{suffix}"),
        F.max("last_end").over(window).alias(f"last_{suffix}"),
    )


def _extract_documents(blocks: DataFrame) -> DataFrame:
    """Return the documents that end in each block, including an unterminated one at end of file."""
    file_end = F.col("file_end")
    last_end = F.greatest(F.array_max("ends"), "end_before")
    is_unterminated = (F.col("block_end") == file_end) & (last_end < file_end - 1)
    ends = F.when(is_unterminated, F.array_append("ends", file_end)).otherwise(
        F.col("ends")
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("end_before")), 1, F.size("ends")
    )
    spans = F.arrays_zip(previous_ends.alias("previous"), F.col("ends"))
    start = F.col("span.previous") + 1
    end = F.col("span.ends")
    return (
        blocks.withColumn("ends", ends)
        .select(
            "file_path",
            "file_end",
            "n_before",
            F.posexplode(spans).alias("number", "span"),
        )
        .select(
            "file_path",
            (F.col("n_before") + F.col("number")).alias("doc_index"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (end < file_end).alias("terminated"),
        )
    )
