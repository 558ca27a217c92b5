"""Makes this library importable in the Python workers of a running application."""

import io
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from termtally.storage import new_work_dir, to_uri, write_small_file

_PACKAGE = Path(__file__).resolve().parent

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors once per SparkContext, so they need not install it.

    The archive is written to the shared work directory, so executors that start later can also
    fetch it. This is a no-op if the library was itself loaded from an archive via ``--py-files``.
    """
    context = spark.sparkContext
    if context in _shipped_contexts or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_work_dir(spark, 'library')}.zip"
    write_small_file(spark, path, buffer.getvalue())
    context.addPyFile(to_uri(spark, path))
    _shipped_contexts.add(context)
