"""Input table fixtures for the built-in queries."""

from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import Doc

_SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}


@pytest.fixture
def folder(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a function that writes rows as Parquet tables; omitted tables are written empty."""

    def write_tables(**tables: Sequence[tuple]) -> str:
        root = tmp_path_factory.mktemp("tables")
        for name, schema in _SCHEMAS.items():
            records = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
            pq.write_table(
                pa.Table.from_pylist(records, schema), root / f"{name}.parquet"
            )
        return str(root)

    return write_tables


@pytest.fixture(scope="session")
def sample_docs(sample_dir: str) -> list[Doc]:
    table = pq.read_table(Path(sample_dir, "documents.parquet"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
