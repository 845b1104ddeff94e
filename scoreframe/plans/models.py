"""Models fit on past draft classes: predictions, clusters, college/team effects and comparables."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    isnotnull,
    lit,
    min_by,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from scoreframe.functions.numbers import to_decimal, number, zero_if_null
from scoreframe.functions.scorecards import PERFORMANCE_TERMS
from scoreframe.learning import metrics
from scoreframe.learning.clusters import assign_clusters
from scoreframe.learning.effects import fit_additive_effects
from scoreframe.learning.neighbours import find_nearest_neighbours
from scoreframe.learning.success import (
    area_under_roc,
    fit_success_model,
    with_probability,
)
from scoreframe.operators.columns import named
from scoreframe.operators.keyed import lookup, top_per_key
from scoreframe.operators.sheets import (
    CAPTURE,
    kept_rows,
    numbers,
    only_sheets,
    per_player,
)
from scoreframe.operators.working_table import (
    WorkingTable,
    read_careers,
    read_prospects,
)
from scoreframe.sources.formats import CSV
from scoreframe.sources.inputs import read_table
from scoreframe.sources.outputs import OutputFolder
from scoreframe.sources.schemas import CURRENT_CLASS, RATE_COLUMNS, TRAIT_COLUMNS
from scoreframe.sources.workspace import materialize

# Temporal train/test split: the last draft class (inclusive) in each set.
LAST_TRAIN_CLASS = 2019
LAST_TEST_CLASS = 2022

# Forecast horizon in seasons, followed by the last debut season (inclusive) in the training and
# test sets.
FORECAST_SEASONS = 3
LAST_TRAIN_DEBUT = 2018
LAST_TEST_DEBUT = 2021

FIRST_SEASON_FEATURES = ("g", "rec", "rec_yds", "rec_td", "av")


def current_class_success_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    careers: str | None = None,
    current_class: int = CURRENT_CLASS,
) -> DataFrame:
    """Train a success model on all earlier classes and score the training and current entries.

    Writes ``success_model``, for scoring later classes, and ``current_class_predictions``.
    """
    year = col("draft_year")
    split = when(year == current_class, "current")
    split = split.when((year < current_class) & isnotnull("successful"), "train")
    source_table = WorkingTable.find(spark, data_dir, careers, out_dir)
    prospects = read_prospects(spark, data_dir, source_table.location)
    entries = materialize(prospects.withColumn("role", split).dropna(subset="role"))
    model = fit_success_model(entries.filter(col("role") == "train"))

    output = OutputFolder(spark, out_dir)
    saved_model = output.table("success_model").publish(
        model, complete=source_table.complete
    )
    predictions = with_probability(entries, saved_model)
    current_df = predictions.filter(col("role") == "current").drop("role", "successful")
    output.table("current_class_predictions").publish(
        current_df, CSV, complete=source_table.complete
    )
    return predictions.select("entry_id", "role", "probability")


def success_model_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    careers: str | None = None,
) -> DataFrame:
    """Backtest the success model by training on older classes and scoring newer labelled ones.

    Writes ``backtest_quality``: the ROC AUC of the model and of a pick-only baseline.
    """
    year = col("draft_year")
    source_table = WorkingTable.find(spark, data_dir, careers, out_dir)
    labelled = read_prospects(spark, data_dir, source_table.location).dropna(
        subset="successful"
    )
    model = materialize(fit_success_model(labelled.filter(year <= LAST_TRAIN_CLASS)))
    test_df = labelled.filter(year.between(LAST_TRAIN_CLASS + 1, LAST_TEST_CLASS))
    predictions = with_probability(test_df, model)
    score_columns = {"model": col("probability"), "pick": -col("pick").cast("bigint")}
    auc_df = area_under_roc(predictions, score_columns)
    OutputFolder(spark, out_dir).table("backtest_quality").publish(
        auc_df, CSV, complete=source_table.complete
    )
    return predictions.select("entry_id", "draft_year", "successful", "probability")


def career_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a player's AV over the next three years by ridge regression on the first season."""
    players = _build_first_season_features(read_table(spark, data_dir, "season_rows"))
    forecast = _with_forecast(players, players)
    return forecast.select(
        "player_id", "first_season", "role", "actual_av", "predicted_av"
    )


def rookie_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the current class's AV from the rookie feed, training on past first seasons."""
    historical_df = _build_first_season_features(
        read_table(spark, data_dir, "season_rows")
    )
    rookies = _build_first_season_features(read_table(spark, data_dir, "rookie_rows"))
    forecast = _with_forecast(rookies, historical_df)
    return forecast.select(
        "player_id", "first_season", *FIRST_SEASON_FEATURES, "predicted_av"
    )


def _build_first_season_features(feed: DataFrame) -> DataFrame:
    """Build each player's first-season ``features``, labelled with subsequent AV where known."""
    season = col("season")
    debut = col("first_season")
    horizon_av = when(
        season.between(debut + 1, debut + FORECAST_SEASONS), to_decimal("av")
    )
    feature_aggs = {
        n: zero_if_null(F.max(when(season == debut, col(n))))
        for n in FIRST_SEASON_FEATURES
    }
    split = when(debut <= LAST_TRAIN_DEBUT, "train").when(
        debut <= LAST_TEST_DEBUT, "test"
    )
    actual_av = when(
        debut <= LAST_TEST_DEBUT, zero_if_null(F.sum(horizon_av).cast("bigint"))
    )
    players = materialize(
        only_sheets(kept_rows(feed, numbers(*FIRST_SEASON_FEATURES)), feed)
        .withColumn("first_season", F.min("season").over(Window.partitionBy(*CAPTURE)))
        .groupBy(*CAPTURE, "first_season")
        .agg(
            split.otherwise("open").alias("role"),
            actual_av.alias("actual_av"),
            *named(feature_aggs),
        )
    )
    return VectorAssembler(
        inputCols=list(feature_aggs), outputCol="features"
    ).transform(players)


def _with_forecast(players: DataFrame, historical_df: DataFrame) -> DataFrame:
    train_df = historical_df.filter(col("role") == "train")
    if train_df.isEmpty():
        predictions = players.withColumn("prediction", lit(0.0))
    else:
        regression = LinearRegression(
            labelCol="actual_av", solver="normal", regParam=0.1
        )
        predictions = regression.fit(train_df).transform(players)
    return predictions.withColumn("predicted_av", F.round("prediction", 6))


def receiver_archetypes(
    spark: SparkSession, data_dir: str, *, careers: str | None = None, types: int = 5
) -> DataFrame:
    """Cluster careers on three per-game rates, numbering clusters by ascending yards per game."""
    units = {term.metric: term.unit for term in PERFORMANCE_TERMS.values()}
    scaled_rates = {name: number(name) / units[name] for name in RATE_COLUMNS}
    points = (
        read_careers(spark, data_dir, careers)
        .select("entry_id", *named(scaled_rates))
        .dropna()
    )
    return assign_clusters(
        points, RATE_COLUMNS, types, order_by="yards_per_game"
    ).select("entry_id", col("cluster").alias("archetype"), "distance")


def college_team_effects(
    spark: SparkSession,
    data_dir: str,
    *,
    careers: str | None = None,
    penalty: float = 10.0,
) -> DataFrame:
    """Estimate the additive effects of college and drafting team on career AV.

    ``penalty`` is the regularization strength. It acts like adding that many average careers to
    every college and team, shrinking noisy small-sample estimates toward the mean.
    """
    careers_df = read_careers(spark, data_dir, careers)
    train_df = careers_df.select(
        "college", "team", number("career_av").alias("av")
    ).dropna()
    effects = fit_additive_effects(train_df, ("college", "team"), "av", penalty)
    return effects.withColumnsRenamed({"raw": "raw_av", "adjusted": "adjusted_av"})


def prospect_comparables(
    spark: SparkSession,
    data_dir: str,
    *,
    careers: str | None = None,
    matches: int = 5,
    current_class: int = CURRENT_CLASS,
) -> DataFrame:
    """Find each current prospect's nearest neighbours among past receivers, with their outcomes.

    Distance uses all nine traits, each scaled by its standard deviation among past receivers.
    """
    year = col("draft_year")
    prospects = materialize(
        read_prospects(spark, data_dir, careers).dropna(subset=list(TRAIT_COLUMNS))
    )
    historical_df = prospects.filter((year < current_class) & isnotnull("successful"))
    stddevs = historical_df.agg(
        *[when(F.min(n) < F.max(n), stddev_pop(n)) for n in TRAIT_COLUMNS]
    ).first()
    scaled_traits = [
        col(name) / stddev if stddev else lit(0.0)
        for name, stddev in zip(TRAIT_COLUMNS, stddevs)
    ]
    point_columns = col("entry_id").alias("id"), array(*scaled_traits).alias("point")

    current_df = prospects.filter(year == current_class)
    neighbours = find_nearest_neighbours(
        current_df.select(*point_columns), historical_df.select(*point_columns), matches
    )
    outcomes = historical_df.select(col("entry_id").alias("match_id"), "successful")
    return lookup(neighbours, outcomes, ["match_id"]).select(
        col("id").alias("entry_id"),
        "place",
        col("match_id").alias("match_entry_id"),
        "distance",
        col("successful").alias("match_successful"),
    )


def hidden_metric_discovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    careers: str | None = None,
    best: int = 5,
    current_class: int = CURRENT_CLASS,
) -> DataFrame:
    """Find metrics that predict success beyond the draft pick and apply them to the current class.

    Candidates are the traits, the first-season stats and all their products and ratios. They are
    ranked on the training classes only, separately for each ``known_at`` stage (draft day or first
    season), and written to ``metric_ranking``. Returns one row per current entry and top-``best``
    metric that can be computed for it. ``signal`` is the metric's z-score, with the sign adjusted
    so that higher means more likely to succeed.
    """
    feed = read_table(spark, data_dir, "season_rows")
    debut_aggs = {
        f"first_{name}": min_by(name, "season") for name in FIRST_SEASON_FEATURES
    }
    debut_stats = per_player(
        kept_rows(feed, numbers(*FIRST_SEASON_FEATURES)), feed, *named(debut_aggs)
    )
    source_table = WorkingTable.find(spark, data_dir, careers, out_dir)
    prospects = read_prospects(spark, data_dir, source_table.location)
    entries = materialize(lookup(prospects, debut_stats, ["player_id"]))

    year = col("draft_year")
    feature_columns = [*TRAIT_COLUMNS, *debut_aggs]
    candidates = metrics.generate_formulas(feature_columns)
    historical_df = entries.filter(year < current_class).dropna(
        subset=["pick", "successful"]
    )
    metric_scores = metrics.evaluate_metrics(
        metrics.compute_metrics(historical_df, feature_columns, candidates),
        year <= LAST_TRAIN_CLASS,
    )
    known_at = when(col("metric").contains("first_"), "first season").otherwise(
        "draft day"
    )
    metric_scores = metric_scores.dropna(subset="learned_correlation").withColumn(
        "known_at", known_at
    )
    sort_order = [desc(F.abs("learned_correlation")), "metric"]
    ranking = top_per_key(metric_scores, ["known_at"], sort_order, len(candidates))
    ranking_table = OutputFolder(spark, out_dir).table("metric_ranking")
    ranking = ranking_table.publish(ranking, CSV, complete=source_table.complete)

    top_metrics = ranking.filter(col("place") <= best)
    # Safe to collect: at most `best` rows for each of the two stages, regardless of input size.
    top_metric_names = {row.metric for row in top_metrics.collect()}
    top_formulas = [
        formula for formula in candidates if formula.metric in top_metric_names
    ]
    z_score = try_divide(col("value") - col("mean"), "deviation")
    signal = signum("learned_correlation") * z_score
    current_df = metrics.compute_metrics(
        entries.filter(year == current_class), feature_columns, top_formulas
    )
    return current_df.join(broadcast(top_metrics), "metric").select(
        "entry_id",
        "known_at",
        "place",
        "metric",
        "value",
        signal.alias("signal"),
        "learned_correlation",
        "held_out_correlation",
    )
