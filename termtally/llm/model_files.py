"""Model persistence, so that a model can be fitted once and reused in later jobs.

Model files contain only plain arrays and JSON, so loading one cannot execute arbitrary code.
"""

import io
import json
from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from termtally.storage import read_small_file, write_small_file

_MODEL_FILE_NAME = "model.npz"
# Increment whenever feature hashing or the weight layout changes.
_FORMAT_VERSION = 1
_MAX_BYTES = 1 << 30


def write_model(
    spark: SparkSession,
    folder: str,
    kind: str,
    facts: Mapping[str, Any],
    **arrays: np.ndarray,
) -> None:
    """Save a model's metadata (`facts`) and arrays. An existing model is never overwritten."""
    buffer = io.BytesIO()
    manifest = json.dumps({"kind": kind, "version": _FORMAT_VERSION, "facts": facts})
    np.savez_compressed(buffer, description=manifest, **arrays)
    if buffer.tell() > _MAX_BYTES:
        raise ValueError(f"The model is larger than {_MAX_BYTES} bytes")
    write_small_file(spark, f"{folder}/{_MODEL_FILE_NAME}", buffer.getvalue())


def read_model(
    spark: SparkSession, folder: str, kind: str
) -> tuple[dict[str, Any], dict[str, np.ndarray]]:
    """Load the metadata and arrays saved by `write_model`, validating kind and format version."""
    content = read_small_file(spark, f"{folder}/{_MODEL_FILE_NAME}", _MAX_BYTES)
    arrays = dict(np.load(io.BytesIO(content), allow_pickle=False))
    manifest = json.loads(arrays.pop("description").item())
    if (manifest["kind"], manifest["version"]) != (kind, _FORMAT_VERSION):
        raise ValueError(
            f"{folder} holds {manifest['kind']}, version {manifest['version']};"
            f" expected {kind}, version {_FORMAT_VERSION}"
        )
    return manifest["facts"], arrays
