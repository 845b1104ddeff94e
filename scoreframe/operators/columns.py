"""Helpers for adding, nullifying, updating and casting DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.types import StructField


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator for ``select`` that explodes each input row into one row per record."""
    return inline(array(*[struct(*named(record)) for record in records]))


def ensure_columns(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Add missing ``fields`` as null columns and cast existing ones to the expected type."""
    current_types = {field.name.lower(): field.dataType for field in df.schema}
    updates = {
        field.name: (
            col(field.name) if field.name in current_types else lit(None)
        ).cast(field.dataType)
        for field in fields
        if current_types.get(field.name) != field.dataType
    }
    return df.withColumns(updates) if updates else df


def nullify_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Set the columns to null, keeping their types."""
    return df.withColumns(
        {name: lit(None).cast(df.schema[name].dataType) for name in column_names}
    )


def update_columns_where(
    df: DataFrame, updates: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Apply each ``column: (condition, value)`` update to matching rows, even if the value is null.

    Column types are preserved, and non-matching rows keep their original values.
    """
    return df.withColumns(
        {
            name: when(condition, value.cast(df.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, (condition, value) in updates.items()
        }
    )
