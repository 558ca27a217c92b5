"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT [--state DIR]

Each stage is a function of ``(spark, docs, sf_dir)``, where `sf_dir` is the directory containing
``documents.parquet`` and ``benchmark.parquet``. Every stage except the last preserves the input
columns, regardless of their names. Null text is treated as empty, a null id is a valid id, long
texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.fingerprints import require_same_settings
from termtally.llm.decontamination import drop_contaminated, find_passages
from termtally.llm.documents import WHITESPACE_DELIMITED_WORD, unique_column_name
from termtally.llm.line_dedup import remove_repeated_lines
from termtally.llm.packing import split_into_pieces, assemble_sequences, pack_pieces
from termtally.llm.quality_rules import drop_low_quality
from termtally.llm.queries import build_quality_rules, table
from termtally.llm.simhash import drop_near_duplicates, near_duplicate_groups
from termtally.session import build_session
from termtally.sources.batches import BatchLog
from termtally.storage import (
    pin_result,
    read_table,
    require_new_paths,
    temporary_pins,
    to_uri,
)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    If `sf_dir` has ``labels.parquet`` with a `toxic` column, extra toxic terms are learned from it.
    """
    return drop_low_quality(docs, build_quality_rules(docs, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated three-line spans and drop documents left without words as a result.

    Rows with the same id and text get the same edits; the next stage deduplicates them.
    """
    spans_col = unique_column_name(docs, "removed")
    deduped = remove_repeated_lines(docs, spans_column=spans_col)
    return deduped.filter(
        (F.size(spans_col) == 0) | F.col("text").rlike(WHITESPACE_DELIMITED_WORD)
    ).drop(spans_col)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the row with the lowest id in each group of SimHash near duplicates."""
    return drop_near_duplicates(
        docs, near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages."""
    windows = find_passages(docs, table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs, windows.filter("verbatim"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token `ids` and its position in a 4,096-token sequence."""
    return pack_pieces(split_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet in the shared checkpoint directory."""
    docs = table(spark, sf_dir)
    for _, stage in STAGES:
        docs = pin_result(stage)(spark, docs, sf_dir)
    return docs


def resume(spark: SparkSession, sf_dir: str, state_dir: str) -> DataFrame:
    """Like `run`, but checkpoint each stage in `state_dir` and skip completed stages.

    A stage is committed only once it is fully written, so an application failure loses at most
    one stage. A state directory created with a different input path or stage list is rejected;
    changes to the input rows or to a stage's code are not detected.
    """
    docs = table(spark, sf_dir)
    batch_log = BatchLog(spark, state_dir)
    require_same_settings(
        spark, state_dir, to_uri(spark, sf_dir), [name for name, _ in STAGES]
    )
    for name, stage in STAGES:
        if (batch := batch_log.find(name)) is None:
            with batch_log.writing(name) as batch, temporary_pins():
                stage(spark, docs, sf_dir).write.parquet(
                    batch_log.location(batch, name)
                )
        docs = read_table(spark, batch_log.location(batch, name))
    return docs


def main() -> None:
    """Run the pipeline and save one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    parser.add_argument(
        "--state", help="a folder for the stages; give the same one to go on"
    )
    args, spark = parser.parse_args(), build_session()
    require_new_paths(spark, args.output)
    if args.state:
        pieces = resume(spark, args.tables, args.state)
    else:
        pieces = run(spark, args.tables)
    assemble_sequences(pieces).write.parquet(args.output)


if __name__ == "__main__":
    main()
