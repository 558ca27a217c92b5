"""Fingerprints for detecting changed settings between runs of an incremental job."""

import hashlib
import json

from pyspark.sql import SparkSession

from termtally.storage import list_names, write_small_file


def fingerprint(*values: object) -> str:
    """Return a short hash of plain values that is stable across processes."""
    return hashlib.sha256(json.dumps(values, default=str).encode()).hexdigest()[:16]


def require_same_settings(spark: SparkSession, path: str, *settings: object) -> None:
    """Record the settings fingerprint for `path` on first use, and raise if it later differs."""
    settings_dir = f"{path}/_settings"
    current = fingerprint(*settings)
    recorded = list_names(spark, settings_dir)
    if not recorded:
        write_small_file(spark, f"{settings_dir}/{current}")
    elif recorded != [current]:
        raise ValueError(
            f"{path} was built with other rules or settings; use a new path"
        )
