"""Hadoop file system helpers and materialization of intermediate tables in shared storage."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, wraps
from typing import ParamSpec
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termtally.session import temporary_settings

P = ParamSpec("P")

GLOB_METACHARACTER = re.compile(r"[*?\[\]{}\\]")

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_pin_scope: ContextVar[ExitStack | None] = ContextVar("pin_scope", default=None)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return GLOB_METACHARACTER.sub(r"\\\g<0>", path)


def has_glob_match(spark: SparkSession, glob: str) -> bool:
    """Return whether a glob matches any file or folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, glob)
    return bool(file_system.globStatus(hadoop_path))


def glob_matches(spark: SparkSession, glob: str, folder: str) -> list[str]:
    """List the paths matching a glob, relative to the ancestor `folder`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, glob)
    root = (
        file_system.makeQualified(_resolve_hadoop_path(spark, folder)[1])
        .toString()
        .rstrip("/")
    )
    return [
        path[len(root) + 1 :]
        for path in _entry_paths(spark, file_system.globStatus(hadoop_path))
    ]


def require_input(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` unless the path exists or matches as a glob."""
    if not (exists(spark, path) or has_glob_match(spark, path)):
        raise FileNotFoundError(f"Input does not exist: {path}")


def require_folder(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` unless the path is an existing folder."""
    if not is_folder(spark, path):
        raise FileNotFoundError(f"No such folder: {path}")


def require_new_paths(spark: SparkSession, *paths: str) -> None:
    """Raise `FileExistsError` if any output path already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"Output already exists: {path}")


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI of a path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    paths = _entry_paths(spark, file_system.listStatus(hadoop_path))
    return sorted(path.rpartition("/")[2] for path in paths)


def _entry_paths(spark: SparkSession, statuses: JavaObject) -> list[str]:
    # Joining the paths inside the JVM saves several Py4J calls per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\0")
    return joined.split("\0") if joined else []


def read_small_file(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Return the content of a settings file, raising `ValueError` if it exceeds `max_bytes`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.isFile(hadoop_path):
        raise FileNotFoundError(f"No such file: {path}")
    if file_system.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} is larger than {max_bytes} bytes")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a settings or marker file; an existing file is never overwritten."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Name an unused folder that every executor can reach, under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_mode_root()
    return f"{root.rstrip('/')}/termtally-{purpose}-{uuid4().hex}"


@cache
def _local_mode_root() -> str:
    return tempfile.mkdtemp(prefix="termtally-")


def pin(rows: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table in shared storage and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also gives
    downstream steps column pruning and accurate size statistics. The table is deleted when the
    enclosing `temporary_pins` block exits, or otherwise when the application ends. Nothing else
    in shared storage is deleted.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "pinned")
    rows.write.parquet(path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if scope := _pin_scope.get():
        scope.callback(file_system.delete, hadoop_path, True)
    else:
        file_system.deleteOnExit(hadoop_path)
    return read_table(spark, path, schema or rows.schema)


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint rows to shared storage; unlike `pin`, this keeps partitions and their order."""
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(new_work_dir(spark, "checkpoints"))
    return rows.checkpoint()


@contextmanager
def temporary_pins() -> Iterator[None]:
    """Delete the tables pinned inside a block or decorated function when it exits.

    Wrap work whose results no longer depend on those tables, such as one micro-batch, so that
    a long-running application does not fill up shared storage.
    """
    with ExitStack() as scope:
        scope.callback(_pin_scope.reset, _pin_scope.set(scope))
        yield


def pin_result(compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to pin its result and delete its intermediate pinned tables."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_context = copy_context()
        with temporary_pins():
            return outer_context.run(pin, compute(*args, **kwargs))

    return wrapper


def rolling_pin() -> Callable[[DataFrame], DataFrame]:
    """Return a `pin` function for loop state, for use inside `temporary_pins` or `pin_result`.

    Each call writes its table, then deletes the table from the previous call. It also cleans up
    the shuffle files, which Spark would otherwise keep until garbage collection, so disk usage
    does not grow with the number of iterations.
    """
    latest_scope = _pin_scope.get().enter_context(ExitStack())

    def replace_pin(rows: DataFrame) -> DataFrame:
        pin_context = copy_context()
        pin_context.run(_pin_scope.set, latest_scope)
        with latest_scope.pop_all(), temporary_settings(
            rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS
        ):
            return pin_context.run(pin, rows)

    return replace_pin


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    spark = rows.sparkSession
    require_new_paths(spark, path)
    rows.write.parquet(path)
    return read_table(spark, path, rows.schema)


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the Parquet table at `path`, treating glob metacharacters literally."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No such table: {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(escape_glob(path))


def is_materialized(rows: DataFrame) -> bool:
    """Return whether the plan is a plain table scan, so materializing it again gains nothing."""
    return rows._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate: for a scan, bytes on disk scaled by the selected columns."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
