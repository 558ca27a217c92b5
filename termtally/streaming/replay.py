"""Replay a stored table through a streaming job in chronological order."""

from contextlib import AbstractContextManager
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.session import task_count, task_count_for_size, temporary_settings
from termtally.sources.folders import unpack_files
from termtally.sources.text_files import stream_lines
from termtally.storage import estimate_size_bytes
from termtally.streaming.job import StreamJob
from termtally.validation import require_positive

DEFAULT_DELIVERIES = 3

_BYTES_PER_STATE_PARTITION = 32 << 20


def split_by_time(
    df: DataFrame, column: str, n: int = DEFAULT_DELIVERIES
) -> list[DataFrame]:
    """Split a DataFrame into `n` ranges of similar row count by a non-null timestamp column."""
    require_positive("n", n)
    timestamp = F.col(column)
    quantiles = [i / n for i in range(1, n)]
    bounds = (
        quantiles
        and df.agg(F.percentile_approx(F.unix_micros(timestamp), quantiles)).first()[0]
    )
    bound_conditions = [
        timestamp >= F.timestamp_micros(F.lit(bound)) for bound in bounds or []
    ]
    ranges = pairwise([F.lit(True), *bound_conditions, F.lit(False)])
    return [
        df.filter(at_or_after_start & ~at_or_after_end)
        for at_or_after_start, at_or_after_end in ranges
    ]


def replay_rows(
    job: StreamJob, df: DataFrame, input_dir: str, n: int = DEFAULT_DELIVERIES
) -> None:
    """Write rows to `input_dir` in batches by `arrived_at`, running the job after each batch."""
    with _state_partition_settings(df):
        for batch_df in split_by_time(df, "arrived_at", n):
            batch_df.write.mode("append").parquet(input_dir)
            job.catch_up(job.spark.readStream.schema(df.schema).parquet(input_dir))


def replay_files(
    job: StreamJob, files_df: DataFrame, input_dir: str, n: int = DEFAULT_DELIVERIES
) -> None:
    """Unpack files to `input_dir` in batches by `modified_at`, running the job after each batch."""
    with _state_partition_settings(files_df):
        for batch_df in split_by_time(files_df, "modified_at", n):
            unpack_files(batch_df, input_dir)
            job.catch_up(stream_lines(job.spark, input_dir))


def _state_partition_settings(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily size the shuffle partition count to the input.

    A stream keeps its initial partition count, and each partition adds overhead to every batch.
    """
    spark = df.sparkSession
    n_partitions = task_count_for_size(
        spark, estimate_size_bytes(df), _BYTES_PER_STATE_PARTITION
    )
    settings = {
        "spark.sql.shuffle.partitions": str(min(n_partitions, task_count(spark)))
    }
    return temporary_settings(spark, settings)
