"""Ridge regression of an outcome on two categorical factors with additive effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide, when

from scoreframe.functions.numbers import zero_if_null
from scoreframe.operators.columns import explode_records
from scoreframe.operators.keyed import lookup
from scoreframe.sources.workspace import materialize

# Convergence tolerance for changes in the effects, relative to the largest absolute mean outcome.
_TOLERANCE = 1e-11


def fit_additive_effects(
    df: DataFrame, factors: tuple[str, str], outcome: str, penalty: float
) -> DataFrame:
    """Return one row per factor level: ``kind``, ``name``, ``entries``, ``raw`` and ``adjusted``.

    ``raw`` is the level's mean outcome and ``adjusted`` is the overall mean plus its effect. The
    effects minimise the squared error plus an L2 term weighted by ``penalty``. The input is scanned
    once; all later steps use one count and one sum per pair of levels.
    """
    sums = F.sum("entries").alias("entries"), F.sum("total").alias("total")
    cells_df = df.groupBy(*factors).agg(
        count("*").alias("entries"), F.sum(outcome).alias("total")
    )
    cells_df = materialize(cells_df)
    factor_levels = explode_records(
        {"kind": lit(factor), "name": col(factor)} for factor in factors
    )
    levels_df = (
        cells_df.select("entries", "total", factor_levels)
        .groupBy("kind", "name")
        .agg(*sums)
    )

    overall_mean = zero_if_null(try_divide(F.sum("total"), F.sum("entries")))
    max_abs_mean = zero_if_null(F.max(F.abs(col("total") / col("entries"))))
    mean, scale = cells_df.agg(overall_mean, max_abs_mean).first()
    centred_df = cells_df.withColumn("total", col("total") - col("entries") * mean)
    effects_df = _solve_by_backfitting(centred_df, factors, penalty, _TOLERANCE * scale)
    return levels_df.join(effects_df, ["kind", "name"]).select(
        "kind",
        "name",
        "entries",
        (col("total") / col("entries")).alias("raw"),
        (col("effect") + mean).alias("adjusted"),
    )


def _solve_by_backfitting(
    cells_df: DataFrame, factors: tuple[str, str], penalty: float, tolerance: float
) -> DataFrame:
    """Alternately fit each factor to the other's residuals until the effects converge."""

    def fit_factor(
        factor: str, fixed_factor: str, fixed_effects_df: DataFrame
    ) -> DataFrame:
        residual_sum = F.sum(col("total") - col("entries") * col("effect"))
        effect = residual_sum / (F.sum("entries") + penalty)
        return (
            lookup(cells_df, fixed_effects_df, [fixed_factor])
            .groupBy(factor)
            .agg(effect.alias("effect"))
        )

    def to_long_format(effects_df: DataFrame, factor: str) -> DataFrame:
        return effects_df.withColumnRenamed(factor, "name").withColumn(
            "kind", lit(factor)
        )

    first, second = factors
    effect = col("effect")
    is_first = col("kind") == first
    # At the optimum both factors' effects have the same sum. Backfitting alone converges slowly,
    # because shifting a constant from one factor to the other leaves predictions unchanged.
    imbalance = zero_if_null(avg(when(is_first, effect).otherwise(-effect)))
    max_change = zero_if_null(F.max(F.abs(effect - col("before"))))
    fixed_effects_df = cells_df.select(second, lit(0.0).alias("effect")).distinct()
    while True:
        first_effects_df = fit_factor(first, second, fixed_effects_df)
        second_effects_df = fit_factor(second, first, first_effects_df).join(
            fixed_effects_df.toDF(second, "before"), second
        )
        effects_df = materialize(
            to_long_format(first_effects_df, first).unionByName(
                to_long_format(second_effects_df, second), True
            )
        )
        shift, change = effects_df.agg(imbalance, max_change).first()
        if max(abs(shift), change) <= tolerance:
            return effects_df.drop("before")
        fixed_effects_df = (
            effects_df.filter(~is_first)
            .select("name", effect + shift)
            .toDF(second, "effect")
        )
