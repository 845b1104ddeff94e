"""Helpers for array columns that hold the parsed elements of a page."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    get,
    lit,
    transform,
    try_element_at,
)


def find_first(items: Column, condition: Callable[[Column], Column]) -> Column:
    """Return the first element that matches the condition, or null if none does."""
    return get(F.filter(items, condition), 0)


def find_last(items: Column, condition: Callable[[Column], Column]) -> Column:
    """Return the last element that matches the condition, or null if none does."""
    return try_element_at(F.filter(items, condition), lit(-1))


def index_of(items: Column, value: Column | str) -> Column:
    """Return the value's first zero-based index, or -1 if absent (``get`` returns null for -1)."""
    return (array_position(items, value) - 1).cast("int")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    Spark re-evaluates an expression referenced in a lambda for every array element. Binding it
    keeps the cost of processing a page linear in the page size.
    """
    return transform(array(value), func)[0]
