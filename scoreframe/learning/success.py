"""Predict a drafted receiver's probability of success from features known on draft day.

The model is a table with one log-odds ``weight`` per ``kind`` and ``name``: the intercept, each
numeric feature (centred on its ``centre``), and each college and team. It is human-readable, can be
stored like any other table, and can score later draft classes with ``with_probability``.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    stddev_pop,
    try_divide,
    var_pop,
)

from scoreframe.functions.numbers import zero_if_null, total
from scoreframe.operators.keyed import lookup
from scoreframe.sources.schemas import TRAIT_COLUMNS

INTERCEPT = "intercept"
FEATURE = "feature"
CATEGORICAL_FACTORS = ("college", "team")

_FEATURES = {
    "pick": "pick",
    "log_pick": "ln(CASE WHEN pick < 1 THEN 1 ELSE pick END)",
    **{name: name for name in TRAIT_COLUMNS},
    "college_rec_per_game": "try_divide(college_rec, college_games)",
    "college_yds_per_game": "try_divide(college_yds, college_games)",
    "college_td_per_game": "try_divide(college_td, college_games)",
}

# Prior standard deviation of the log-odds effect of one college, one team, or one standard
# deviation of a trait. The pick features get a prior several times wider.
_PRIOR_EFFECT = 0.3
_PRIOR_SCALE_FACTORS = {"pick": 4, "log_pick": 4}

# Round weights and probabilities to mask differences caused by floating-point summation order.
_WEIGHT_DECIMALS = 9
_PROBABILITY_DECIMALS = 6


class _ModelTerm(NamedTuple):
    kind: str
    name: str
    centre: float
    weight: float


def fit_success_model(labelled: DataFrame) -> DataFrame:
    """Fit a ridge logistic regression on pick and traits, then add college and team effects.

    Each effect is estimated from the regression residuals of the group's players, and is shrunk
    toward zero for small groups.
    """
    training = labelled.withColumn("label", col("successful").cast("bigint"))
    terms = _fit_feature_weights(training)
    expected = col("expected")
    fisher_info = F.sum(expected * (1 - expected))
    effect = F.sum(col("label") - expected) / (fisher_info + _PRIOR_EFFECT**-2)
    category_weights = (
        training.withColumn("expected", _sigmoid(total(map(_weighted_feature, terms))))
        .unpivot(["label", "expected"], list(CATEGORICAL_FACTORS), "kind", "name")
        .dropna()
        .groupBy("kind", "name")
        .agg(F.round(effect, _WEIGHT_DECIMALS).alias("weight"))
    )
    records = pa.Table.from_pylist([term._asdict() for term in terms])
    feature_weights = labelled.sparkSession.createDataFrame(records).coalesce(1)
    return feature_weights.unionByName(category_weights, allowMissingColumns=True)


def with_probability(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of success. Missing values are treated as average."""
    # The collect is bounded: one row per entry of _FEATURES, plus the intercept.
    terms = model.filter(col("kind").isin(INTERCEPT, FEATURE)).collect()
    log_odds = total(map(_weighted_feature, sorted(terms)))
    scored = df
    for kind in CATEGORICAL_FACTORS:
        weights = model.filter(col("kind") == kind)
        weights = weights.select(
            col("name").alias(kind), col("weight").alias(f"_{kind}")
        )
        scored = lookup(scored, weights, [kind])
        log_odds += zero_if_null(f"_{kind}")
    probability = F.round(_sigmoid(log_odds), _PROBABILITY_DECIMALS)
    return scored.select(*df.columns, probability.alias("probability"))


def _fit_feature_weights(df: DataFrame) -> list[dict]:
    # One null-feature row per label keeps the fit defined for empty or single-class input.
    dummy_rows = df.sparkSession.range(2, numPartitions=1).toDF("label")
    features = [expr(sql).alias(name) for name, sql in _FEATURES.items()]
    df = (
        df.select("label", *features)
        .unionByName(dummy_rows, allowMissingColumns=True)
        .persist()
    )
    try:
        fisher_info, centres, stddevs = df.agg(
            count("*") * var_pop("label"),
            array(
                *[
                    F.round(zero_if_null(avg(name)), _WEIGHT_DECIMALS)
                    for name in _FEATURES
                ]
            ),
            array(*map(stddev_pop, _FEATURES)),
        ).first()
        scales = [
            _ModelTerm(
                FEATURE, name, centre, _PRIOR_SCALE_FACTORS.get(name, 1) / (stddev or 1)
            )
            for name, centre, stddev in zip(_FEATURES, centres, stddevs)
        ]
        vector = array_to_vector(array(*map(_weighted_feature, scales)))
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=_PRIOR_EFFECT**-2 / fisher_info, tol=1e-3
        )
        model = regression.fit(df.select("label", vector.alias("features")))
    finally:
        df.unpersist()
    return [
        scale._replace(weight=round(scale.weight * coefficient, _WEIGHT_DECIMALS))
        for scale, coefficient in zip(
            [_ModelTerm(INTERCEPT, INTERCEPT, 0.0, 1.0), *scales],
            [model.intercept, *model.coefficients.tolist()],
        )
    ]


def _weighted_feature(term: _ModelTerm) -> Column:
    if term.kind == INTERCEPT:
        return lit(term.weight)
    return zero_if_null(expr(_FEATURES[term.name]) - term.centre) * term.weight


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def area_under_roc(df: DataFrame, scores: dict[str, Column]) -> DataFrame:
    """Compute the ROC AUC of each named score against ``successful``; ties count as half.

    Scores must have bounded cardinality, like picks or rounded probabilities, because the window
    runs over their distinct values. Null scores rank lowest.
    """
    successful = col("successful")
    counts_by_score = (
        df.select(
            successful, *[score.cast("double").alias(n) for n, score in scores.items()]
        )
        .unpivot("successful", list(scores), "ranking", "score")
        .groupBy("ranking", "score")
        .agg(count_if(successful).alias("hits"), count_if(~successful).alias("misses"))
    )
    cumulative_window = Window.partitionBy("ranking").orderBy("score")
    negatives_below = F.sum("misses").over(cumulative_window) - col("misses") / 2
    n_pairs = F.sum("hits").cast("double") * F.sum("misses")
    return (
        counts_by_score.withColumn("wins", col("hits") * negatives_below)
        .groupBy("ranking")
        .agg(
            F.sum("hits").alias("successes"),
            F.sum("misses").alias("others"),
            try_divide(F.sum("wins"), n_pairs).alias("area_under_roc"),
        )
    )
