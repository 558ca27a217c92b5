"""Exports for downstream tools: cleaned text, sorted counts, inverted index and term matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.functions.text import scrub
from termtally.operators.counting import word_totals
from termtally.operators.joins import join_lookup
from termtally.operators.ordering import add_row_numbers
from termtally.operators.ranking import frequency_order, sort_globally
from termtally.rules import Rules
from termtally.session import task_count
from termtally.storage import require_new_paths, save_table
from termtally.validation import require_positive

# Spark numbers part files with five digits, so more files than this would not sort by name.
_MAX_ORDERED_FILES = 100_000


def export_scrubbed(lines: DataFrame, rules: Rules, path: str) -> DataFrame:
    """Save the rows with `line` replaced by `clean_line`, lowercased and scrubbed."""
    rules.validate(lines.sparkSession)
    line = F.col("line")
    clean_line = F.when(line == "", line).otherwise(
        scrub(F.lower(line), rules.patterns)
    )
    return save_table(lines.withColumn("clean_line", clean_line).drop("line"), path)


def export_sorted(count_table: DataFrame, path: str) -> DataFrame:
    """Save globally sorted counts with row number `pos`; part file names follow the sort order."""
    num_files = min(task_count(count_table.sparkSession), _MAX_ORDERED_FILES)
    return save_table(sort_globally(count_table, num_files), path)


def export_index(
    file_counts: DataFrame, path: str, block_size: int = 1000
) -> DataFrame:
    """Save an inverted index as ``word, block_no, n_files, file_names, cnts``.

    Posting lists are sorted by file name and split into blocks to bound the row size.
    """
    require_positive("block_size", block_size)
    postings = add_row_numbers(
        file_counts, ["word"], ["file_name"], "place", total="n_files"
    )
    block_no = F.ceil(F.col("place") / block_size).alias("block_no")
    blocks = postings.groupBy("word", block_no, "n_files").agg(
        F.sort_array(F.collect_list(F.struct("file_name", "cnt"))).alias("block")
    )
    array_columns = {"file_names": F.col("block.file_name"), "cnts": F.col("block.cnt")}
    return save_table(blocks.withColumns(array_columns).drop("block"), path)


def assign_word_ids(file_counts: DataFrame, min_files: int = 2) -> DataFrame:
    """Assign a zero-based `word_id` to words in at least `min_files` files, most frequent first."""
    vocabulary = word_totals(file_counts).filter(F.col("n_files") >= min_files)
    numbered = add_row_numbers(vocabulary, [], frequency_order(), "word_id")
    return numbered.select((F.col("word_id") - 1).alias("word_id"), *vocabulary.columns)


def export_matrix_blocks(
    file_counts: DataFrame, path: str, block_words: int = 65_536
) -> DataFrame:
    """Save the ``vocabulary`` and ``blocks`` tables in a new directory and return the blocks.

    Each ``file_name, block_no, word_ids, cnts, other_cnt`` row holds a file's counts for
    `block_words` consecutive word IDs, which bounds the row size regardless of file size. Block 0
    also stores the number of out-of-vocabulary occurrences in `other_cnt`.
    """
    require_positive("block_words", block_words)
    require_new_paths(file_counts.sparkSession, path)
    vocabulary = save_table(assign_word_ids(file_counts), f"{path}/vocabulary")
    cells = join_lookup(
        file_counts, vocabulary.select("word", "word_id"), ["word"], "left"
    )
    in_vocabulary = F.col("word_id").isNotNull()
    block_no = F.expr(f"coalesce(word_id div {block_words}, 0)").alias("block_no")
    entries = F.sort_array(
        F.collect_list(F.when(in_vocabulary, F.struct("word_id", "cnt")))
    )
    blocks = cells.groupBy("file_name", block_no).agg(
        entries["word_id"].alias("word_ids"),
        entries["cnt"].alias("cnts"),
        F.sum(F.when(in_vocabulary, 0).otherwise(F.col("cnt"))).alias("other_cnt"),
    )
    return save_table(blocks, f"{path}/blocks")


def export_matrix(
    file_counts: DataFrame, file_names: DataFrame, path: str
) -> DataFrame:
    """Run `export_matrix_blocks`, then save and return a sparse document-term ``matrix``.

    Each file in `file_names`, including files with no words, gets one
    ``file_name, word_ids, cnts, other_cnt`` row built by concatenating its saved blocks. Row size
    grows with the file's vocabulary, so consumers should prefer the blocks where possible.
    """
    blocks = export_matrix_blocks(file_counts, path)
    block = F.when(
        F.col("block_no").isNotNull(), F.struct("block_no", "word_ids", "cnts")
    )
    sorted_blocks = F.sort_array(F.collect_list(block))
    matrix = (
        blocks.unionByName(file_names, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.flatten(sorted_blocks["word_ids"]).alias("word_ids"),
            F.flatten(sorted_blocks["cnts"]).alias("cnts"),
            F.coalesce(F.sum("other_cnt"), F.lit(0)).alias("other_cnt"),
        )
    )
    return save_table(matrix, f"{path}/matrix")
