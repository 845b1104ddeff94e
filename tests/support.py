"""Test helpers for building input table directories and comparing results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from scoreframe.sources.schemas import SCHEMAS


def to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Convert rows to Arrow using the input table's schema; missing columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))


class Tables:
    """A directory of Parquet input tables that can be read without Spark."""

    def __init__(self, data_dir: Path):
        self.dir = str(data_dir)

    @classmethod
    def write(cls, data_dir: Path, **rows: list[dict]) -> Tables:
        """Write every input table as Parquet; unspecified tables are written empty."""
        data_dir.mkdir(parents=True, exist_ok=True)
        for table in SCHEMAS:
            arrow_table = to_arrow_table(table, rows.get(table, []))
            pq.write_table(
                arrow_table, data_dir / f"{table}.parquet", row_group_size=500
            )
        return cls(data_dir)

    def arrow(self, table: str) -> pa.Table:
        return pq.read_table(f"{self.dir}/{table}.parquet")

    def rows(self, table: str) -> list[dict]:
        return self.arrow(table).to_pylist()

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.read_parquet(f"{self.dir}/{table}.parquet").create_view(
                    table
                )
            return pa.table(connection.sql(query))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in value and type, ignoring order and allowing a float tolerance."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    mismatches = [
        (got, wanted)
        for got, wanted in zip(actual, expected)
        if not _values_match(got, wanted)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (got, wanted): {mismatches[:3]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, tables: Tables, query: str) -> None:
    """Assert that a job's columns, types and rows match the result of a DuckDB query."""
    expected = tables.sql(query)
    assert result_df.columns == expected.column_names
    nullable_schema = to_arrow_schema(result_df.schema.toNullable())
    assert nullable_schema.types == expected.schema.types
    assert_same_rows(result_df, zip(*expected.to_pydict().values()))


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_reprs, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got, wanted) -> bool:
    if type(got) is not type(wanted):
        return False
    if isinstance(got, tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
