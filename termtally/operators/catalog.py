"""Enriches lines with metadata from the file catalog."""

from pyspark.sql import DataFrame

from termtally.operators.joins import join_lookup


def join_catalog(lines: DataFrame, catalog: DataFrame, *columns: str) -> DataFrame:
    """Left join catalog columns on exact `file_name`; they are null for unmatched files."""
    return join_lookup(
        lines, catalog.select("file_name", *columns), ["file_name"], "left"
    )


def join_catalog_non_null(
    lines: DataFrame, catalog: DataFrame, column: str
) -> DataFrame:
    """Inner join one catalog column, keeping only the lines for which it is not null."""
    return join_lookup(
        lines, catalog.select("file_name", column).dropna(), ["file_name"]
    )
