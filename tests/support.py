"""Helpers for comparing Spark results with DuckDB and with plain Python."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from termtally.session import local_table
from termtally.sources.tables import SCHEMAS

# Spark configs that force small test tables onto the execution paths used at scale.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Substrings that identify physical plan operators that run Python.
PYTHON_OPERATOR_KEYWORDS = ["Python", "Pandas", "Arrow"]

_captured_plans: ContextVar[list[str] | None] = ContextVar("plans", default=None)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return arrow_to_sorted_rows(df.toArrow())


def make_lines_df(
    spark: SparkSession, *lines: str | None, file_name: str = "f"
) -> DataFrame:
    """Create a DataFrame of lines for a single file, numbered from 1."""
    rows = [
        (line_no, file_name, line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    return local_table(
        spark, rows, "line_id long, file_name string, line_no long, line string"
    )


def write_files(directory: Path, contents: dict[str, str | bytes]) -> str:
    """Write files under a directory and return the directory path."""
    for name, content in contents.items():
        path = directory / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(directory)


def report_texts(directory: Path | str) -> dict[str, list[str]]:
    """Map the relative path of each report file, without its suffix, to its lines."""
    return {
        str(file.relative_to(directory).with_suffix("")): file.read_text().splitlines()
        for file in Path(directory).rglob("*.txt")
    }


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Map every file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the plan of each DataFrame this thread writes, materializes or collects."""
    plans = []
    token = _captured_plans.set(plans)
    try:
        yield plans
    finally:
        _captured_plans.reset(token)


def wrap_with_plan_recording(action: Callable) -> Callable:
    """Wrap a DataFrame or DataFrameWriter method so that `recorded_plans` captures its plan."""

    def wrapper(
        instance: DataFrame | DataFrameWriter, *args: object, **kwargs: object
    ) -> object:
        if (plans := _captured_plans.get()) is not None:
            plans.append(
                get_physical_plan(
                    instance._df if isinstance(instance, DataFrameWriter) else instance
                )
            )
        return action(instance, *args, **kwargs)

    return wrapper


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB result, within float tolerance."""
    with connect_duckdb(data_dir) as connection:
        assert_same_table(actual_df.toArrow(), connection.sql(sql).to_arrow_table())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables are equal within float tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(arrow_to_sorted_rows(actual), arrow_to_sorted_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists of rows are equal within float tolerance."""
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _get_column_types(table: pa.Table) -> list[str]:
    return [str(getattr(dtype, "value_type", dtype)) for dtype in table.schema.types]


def arrow_to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return an Arrow table's rows as tuples, sorted with nulls first."""
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
