"""Analysis jobs for saved careers: success labels, success rates, and predictors of success."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from scoreframe.functions.numbers import DECIMAL_TYPE, count_true, number
from scoreframe.functions.scorecards import (
    AV_THRESHOLD,
    CAREER_LABEL,
    FINAL_LABEL,
    PRO_BOWL_THRESHOLD,
    STRICT_LABEL,
    estimated_seasons,
)
from scoreframe.functions.statistics import correlation, partial_correlation
from scoreframe.operators.columns import explode_records
from scoreframe.operators.keyed import lookup
from scoreframe.operators.ordering import with_preceding_sums
from scoreframe.operators.working_table import read_careers, read_prospects
from scoreframe.sources.schemas import CURRENT_CLASS, RATE_COLUMNS, TRAIT_COLUMNS

PICKS_PER_BAND = 32

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 10_000


def label_agreement(
    spark: SparkSession, data_dir: str, *, careers: str | None = None
) -> DataFrame:
    """Count careers for each combination of the saved, strict and career labels.

    The working table does not track 1000-yard seasons, so that career label threshold is never met.
    """
    derived_metrics = {
        "estimated_seasons": estimated_seasons(number("games_played")),
        "yard_seasons": lit(0),
    }

    def get_metric(metric: str) -> Column:
        return derived_metrics[metric] if metric in derived_metrics else number(metric)

    counts = (
        read_careers(spark, data_dir, careers)
        .groupBy(
            coalesce(col("successful").cast("string"), lit("unknown")).alias(
                "saved_label"
            ),
            STRICT_LABEL.holds(get_metric).alias("strict_label"),
            CAREER_LABEL.holds(get_metric).alias("career_label"),
        )
        .agg(F.count("*").alias("entries"))
    )
    # There are at most 12 combinations, so collecting them into one row is safe.
    summary = counts.agg(
        collect_list(struct("*")).alias("rows"), F.sum("entries").alias("total")
    )
    counts_with_total = summary.select(inline("rows"), "total")
    return counts_with_total.withColumn("share", col("entries") / col("total")).drop(
        "total"
    )


def label_threshold_sweep(
    spark: SparkSession, data_dir: str, *, careers: str | None = None
) -> DataFrame:
    """Compute precision and recall for each combination of final and strict per-game thresholds.

    The ground truth, ``proven``, is based on AV or Pro Bowls, which the per-game thresholds ignore.
    """
    threshold_names = ("rec_mark", "yards_mark", "td_mark")
    threshold_pairs = [
        (float(final.at_least), float(strict.at_least))
        for final, strict in zip(FINAL_LABEL.marks, STRICT_LABEL.marks)
    ]
    careers = (
        read_careers(spark, data_dir, careers)
        .select(
            *[number(name).alias(name) for name in RATE_COLUMNS],
            (AV_THRESHOLD.met(number) | PRO_BOWL_THRESHOLD.met(number)).alias("proven"),
        )
        .dropna()
    )
    # Only the highest threshold each rate meets matters, so careers reduce to at most 54 buckets.
    bucketed_rates = [
        when(col(name) >= high, high).when(col(name) >= low, low).alias(name)
        for name, (low, high) in zip(RATE_COLUMNS, threshold_pairs)
    ]
    bucket_counts = careers.groupBy(*bucketed_rates, "proven").count()
    summary = bucket_counts.agg(collect_list(struct("*")).alias("kinds"))

    rules = [
        {
            name: lit(value)
            for name, value in zip((*threshold_names, "min_hits"), values)
        }
        for values in product(*threshold_pairs, range(1, len(RATE_COLUMNS) + 1))
    ]

    def count_careers(predicate) -> Column:
        counts = F.filter("kinds", predicate)["count"]
        return aggregate(counts, lit(0).cast("bigint"), lambda acc, count: acc + count)

    def passes_rule(bucket: Column) -> Column:
        hits = count_true(
            bucket[rate] >= col(threshold)
            for rate, threshold in zip(RATE_COLUMNS, threshold_names)
        )
        return hits >= col("min_hits")

    passed_count = count_careers(passes_rule)
    proven_count = count_careers(lambda bucket: bucket["proven"])
    true_positives = count_careers(
        lambda bucket: passes_rule(bucket) & bucket["proven"]
    )
    return summary.select("kinds", explode_records(rules)).select(
        *threshold_names,
        "min_hits",
        passed_count.alias("passed"),
        true_positives.alias("passed_proven"),
        try_divide(true_positives, passed_count).alias("rule_precision"),
        try_divide(true_positives, proven_count).alias("rule_recall"),
    )


def success_rate_breakdown(
    spark: SparkSession, data_dir: str, *, careers: str | None = None
) -> DataFrame:
    """Compute success rate and mean AV overall and by draft class, college, team and pick band."""
    dimensions = {
        "draft_year": col("draft_year"),
        "college": col("college"),
        "team": col("team"),
        "pick_band": ceil(col("pick") / PICKS_PER_BAND),
        "all": lit("all"),
    }
    groups = [
        {
            "dimension": lit(name),
            "group_value": coalesce(value.cast("string"), lit("(none)")),
        }
        for name, value in dimensions.items()
    ]
    labelled_count = F.count("successful")
    success_count = count_if("successful")
    return (
        read_careers(spark, data_dir, careers)
        .withColumn("av", number("career_av"))
        .select("successful", "av", explode_records(groups))
        .groupBy("dimension", "group_value")
        .agg(
            F.count("*").alias("entries"),
            labelled_count.alias("labelled"),
            success_count.alias("successes"),
            try_divide(success_count, labelled_count).alias("success_rate"),
            avg("av").alias("mean_av"),
        )
    )


def value_over_draft_slot(
    spark: SparkSession, data_dir: str, *, careers: str | None = None, reach: int = 10
) -> DataFrame:
    """Compare each career's AV with the mean of same-year peers drafted within ``reach`` picks.

    A range window over totals pre-aggregated by year and pick avoids a pairwise self-join.
    """
    slot_keys = ["draft_year", "pick"]
    careers = (
        read_careers(spark, data_dir, careers)
        .select(
            "entry_id",
            "draft_year",
            col("pick").cast("bigint"),
            number("career_av").alias("av"),
        )
        .dropna()
    )
    player_av = col("av").cast(DECIMAL_TYPE)
    slot_totals = careers.groupBy(*slot_keys).agg(
        F.count("*").alias("rows"), F.sum(player_av).alias("total")
    )
    pick_window = (
        Window.partitionBy("draft_year").orderBy("pick").rangeBetween(-reach, reach)
    )
    window_totals = slot_totals.withColumns(
        {name: F.sum(name).over(pick_window) for name in ("rows", "total")}
    )

    peer_count = col("rows") - 1
    expected_av = try_divide((col("total") - player_av).cast("double"), peer_count)
    return lookup(careers, window_totals, slot_keys).select(
        "entry_id",
        col("av").alias("career_av"),
        peer_count.alias("peers"),
        expected_av.alias("expected_av"),
        (col("av") - expected_av).alias("surplus_av"),
    )


def approx_figure_quantiles(
    spark: SparkSession, data_dir: str, *, careers: str | None = None
) -> DataFrame:
    """Estimate the p50, p90 and p99 of each scored stat per draft class."""
    stat_columns = ["career_av", "games_played", *RATE_COLUMNS]
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "value", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        read_careers(spark, data_dir, careers)
        .unpivot("draft_year", stat_columns, "figure", "text")
        .withColumn("value", number("text"))
        .groupBy("draft_year", "figure")
        .agg(
            F.count("value").alias("n"),
            *[quantiles[i].alias(n) for i, n in enumerate(probabilities)],
        )
        .filter(col("n") > 0)
    )


def trait_correlations(
    spark: SparkSession, data_dir: str, *, careers: str | None = None
) -> DataFrame:
    """Correlate each trait with success, with and without controlling for draft pick."""
    trait = col("measure")
    pick = col("pick")
    success = col("successful").cast("int")
    trait_stats = (
        read_prospects(spark, data_dir, careers)
        .unpivot(["pick", "successful"], list(TRAIT_COLUMNS), "trait", "measure")
        .dropna()
        .groupBy("trait")
        .agg(
            F.count("*").alias("entries"),
            avg(when(success == 1, trait)).alias("mean_successful"),
            avg(when(success == 0, trait)).alias("mean_other"),
            correlation(trait, success).alias("correlation"),
            partial_correlation(trait, success, pick).alias("beyond_pick"),
        )
    )
    all_traits = spark.range(1, numPartitions=1).select(
        explode(lit(list(TRAIT_COLUMNS))).alias("trait")
    )
    return all_traits.join(trait_stats, "trait", "left").fillna({"entries": 0})


def current_class_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    careers: str | None = None,
    current_class: int = CURRENT_CLASS,
) -> DataFrame:
    """Compute each current prospect's percentile rank per trait among past successful receivers.

    Ties count as half.
    """
    year = col("draft_year")
    measure_keys = ["trait", "measure"]
    is_current = year == current_class
    is_baseline = (year < current_class) & col("successful")
    measures = (
        read_prospects(spark, data_dir, careers)
        .filter(is_current | is_baseline)
        .unpivot(["entry_id", "draft_year"], list(TRAIT_COLUMNS), *measure_keys)
        .dropna()
    )
    value_counts = measures.groupBy(*measure_keys).agg(
        count_if(~is_current).alias("equal")
    )
    ranked = with_preceding_sums(
        value_counts, ["trait"], ["measure"], {"below": col("equal")}
    )
    baseline_sizes = ranked.groupBy("trait").agg(F.sum("equal").alias("compared_with"))
    percentile = try_divide(100 * (col("below") + col("equal") / 2), "compared_with")
    percentile_lookup = lookup(ranked, baseline_sizes, ["trait"]).withColumn(
        "percentile", percentile
    )
    ranked_prospects = lookup(
        measures.filter(is_current), percentile_lookup, measure_keys
    )
    return ranked_prospects.select(
        "entry_id", *measure_keys, "compared_with", "percentile"
    )
