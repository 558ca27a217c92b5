"""SparkSession creation and configuration helpers."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state holds a count for every word and may not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Iterative and streaming jobs plan many similar queries; these three reduce per-query overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource sizing are left to ``spark-submit``."""
    options = {**_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("termtally").config(map=options).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def task_count(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def task_count_for_size(
    spark: SparkSession, total_size: int, size_per_task: int
) -> int:
    """Return a size-based partition count that is at least the default parallelism.

    Use this where adaptive query execution cannot adjust the partitioning later.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / size_per_task)
    )


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file listing parallelism to avoid one task per small directory."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            task_count(spark)
        )
    }


def file_per_task_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that prevent a scan from packing multiple files into one task."""
    return {
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        )
    }


def local_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative means never."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
