"""Readers for counts saved as count tables or packed records.

A *packed record* has the columns ``run_id, count_key, cnt``. Its key is ``word------file name``,
or ``word------all`` for the word's total count in the run.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.operators.counting import (
    CORPUS_SCOPE,
    CORPUS_NAME,
    GROUP_SCOPE,
    LIST_KEY,
    list_key_columns,
)
from termtally.storage import read_table

# Delimiter between the word and the file name in a packed key.
KEY_SEPARATOR = "------"

_STRING_TYPES = {"string"}
_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_COUNT_TABLE_TYPES = {
    "scope": _STRING_TYPES,
    "grp": _STRING_TYPES,
    "word": _STRING_TYPES,
    "cnt": _INTEGER_TYPES,
}
_PACKED_RECORD_TYPES = {
    "run_id": _INTEGER_TYPES,
    "count_key": _STRING_TYPES,
    "cnt": _INTEGER_TYPES,
}


def read_saved_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet in either schema as a count table, with a rejection `reason` on invalid rows."""
    df = read_table(spark, path)
    if _matches_schema(df, _PACKED_RECORD_TYPES):
        return unpack_records(df)
    if _matches_schema(df, _COUNT_TABLE_TYPES):
        return _with_rejection_reason(
            df, F.col("scope").isin(GROUP_SCOPE, CORPUS_SCOPE)
        )
    raise ValueError(
        f"{path} has the schema {df.schema.simpleString()}; expected the columns"
        f" {list(_COUNT_TABLE_TYPES)} or {list(_PACKED_RECORD_TYPES)}, with integer counts"
    )


def _matches_schema(df: DataFrame, expected_types: dict[str, set[str]]) -> bool:
    actual_types = dict(df.dtypes)
    return all(
        actual_types.get(name) in allowed for name, allowed in expected_types.items()
    )


def unpack_records(records: DataFrame) -> DataFrame:
    """Deduplicate packed records and parse their keys with `split_keys`."""
    return split_keys(records.select(*_PACKED_RECORD_TYPES).distinct())


def split_keys(records: DataFrame) -> DataFrame:
    """Add ``scope, grp, word, reason`` to packed records.

    Words can end in hyphens, so keys are split at the rightmost separator. `reason` is null for a
    valid record, else the first that applies: ``bad_key``, ``null_count`` or ``count_below_one``.
    """
    key = F.col("count_key")
    file_name = F.when(
        key.contains(KEY_SEPARATOR), F.substring_index(key, KEY_SEPARATOR, -1)
    )
    word = F.left(key, F.length(key) - F.length(file_name) - len(KEY_SEPARATOR)).alias(
        "word"
    )
    unpacked = records.select(
        "*", *list_key_columns(file_name == CORPUS_NAME, file_name), word
    )
    return _with_rejection_reason(unpacked, F.col("grp") != "")


def _with_rejection_reason(counts: DataFrame, has_list_key: Column) -> DataFrame:
    is_valid_key = F.coalesce(has_list_key & (F.col("word") != ""), F.lit(False))
    reason = (
        F.when(~is_valid_key, "bad_key")
        .when(F.col("cnt").isNull(), "null_count")
        .when(F.col("cnt") < 1, "count_below_one")
    )
    return counts.withColumns({"cnt": F.col("cnt").cast("long"), "reason": reason})


def valid_file_records(records: DataFrame) -> DataFrame:
    """Unpack the valid per-file records, excluding run totals."""
    valid = unpack_records(records).filter(
        F.col("reason").isNull() & (F.col("scope") == GROUP_SCOPE)
    )
    return valid.select("run_id", *LIST_KEY, "word", "cnt")
