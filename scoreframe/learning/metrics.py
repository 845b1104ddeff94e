"""Search simple formulas of up to two input columns for metrics that predict success."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import combinations, permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    from_json,
    get,
    inline,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from scoreframe.functions.statistics import partial_correlation


class Formula(NamedTuple):
    """A metric: ``inputs[left]`` alone, or combined with ``inputs[right]`` using ``*`` or ``/``."""

    metric: str
    left: int
    operator: str
    right: int


def generate_formulas(inputs: Sequence[str]) -> list[Formula]:
    """Generate a formula for each input column and for every pairwise product and ratio."""
    indices = range(len(inputs))
    pairs = [(i, "*", j) for i, j in combinations(indices, 2)]
    pairs += [(i, "/", j) for i, j in permutations(indices, 2)]
    return [Formula(inputs[i], i, "", i) for i in indices] + [
        Formula(f"{inputs[i]} {operator} {inputs[j]}", i, operator, j)
        for i, operator, j in pairs
    ]


def compute_metrics(
    df: DataFrame, inputs: Sequence[str], formulas: Sequence[Formula]
) -> DataFrame:
    """Explode each row by formula, adding ``metric`` and ``value``. Drop undefined values."""
    formula_array = from_json(
        lit(json.dumps([formula._asdict() for formula in formulas])),
        "array<struct<metric string, left int, operator string, right int>>",
    )
    left = get("_inputs", col("left"))
    right = get("_inputs", col("right"))
    operator = col("operator")
    value = when(operator == "*", left * right).when(
        operator == "/", try_divide(left, right)
    )
    return (
        df.withColumn("_inputs", array(*inputs))
        .select("*", inline(formula_array))
        .select(*df.columns, "metric", value.otherwise(left).alias("value"))
        .dropna(subset="value")
    )


def evaluate_metrics(metrics_df: DataFrame, is_train: Column) -> DataFrame:
    """Correlate each metric with success on training and holdout rows, controlling for draft pick.

    The best of hundreds of formulas scores well by chance alone; the holdout correlation shows how
    well it generalises. ``mean`` and ``deviation`` are computed on the training rows.
    """
    value = col("value")
    pick = col("pick")
    success = col("successful").cast("int")
    partial_corr = partial_correlation(value, success, pick)
    split_stats_df = metrics_df.groupBy("metric", is_train.alias("learning")).agg(
        partial_corr.alias("correlation"),
        avg(value).alias("mean"),
        stddev_pop(value).alias("deviation"),
    )

    def get_split_stat(train: bool, stat_col: str) -> Column:
        return F.round(F.max(when(col("learning") == train, col(stat_col))), 9)

    return split_stats_df.groupBy("metric").agg(
        get_split_stat(True, "correlation").alias("learned_correlation"),
        get_split_stat(False, "correlation").alias("held_out_correlation"),
        get_split_stat(True, "mean").alias("mean"),
        get_split_stat(True, "deviation").alias("deviation"),
    )
