"""Disk usage tracking for a local Spark session's temporary files."""

from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession

from termtally.storage import new_work_dir


class DiskUsageTracker:
    """Measures shuffle files and materialized tables written since the tracker was created."""

    def __init__(self, spark: SparkSession):
        block_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        work_root = Path(new_work_dir(spark, "unused").removeprefix("file:")).parent
        self._patterns = {Path(folder): "*/shuffle_*.data" for folder in block_dirs}
        self._patterns[work_root] = "termtally-pinned-*/*.parquet"
        self._earlier = self._files()

    def bytes_held(self) -> int:
        """Return the total size in bytes of the new files that still exist."""
        total = 0
        for file in self._files() - self._earlier:
            with suppress(FileNotFoundError):
                total += file.stat().st_size
        return total

    def _files(self) -> set[Path]:
        return {
            file
            for folder, glob in self._patterns.items()
            for file in folder.glob(glob)
        }
