"""Validate models and approximate aggregates against brute-force results and held-out data."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from scoreframe.learning.clusters import assign_clusters
from scoreframe.learning.effects import fit_additive_effects
from scoreframe.learning.neighbours import find_nearest_neighbours
from scoreframe.learning.success import with_probability
from scoreframe.operators.working_table import read_prospects
from scoreframe.plans import analysis, crawl_log, models
from scoreframe.plans.seasons_sql import SHEETS_CTE
from scoreframe.sources.outputs import OutputFolder
from scoreframe.sources.schemas import RATE_COLUMNS, TRAIT_COLUMNS
from tests.brute_force.enrichment import kind
from tests.brute_force.values import sum_or_default, number
from tests.odd_rows import entry, season
from tests.support import Tables, assert_same_rows


@pytest.fixture(scope="module")
def large(data_root):
    return Tables(data_root / "sf0.1")


def careers_by_id(tables):
    traits = {row["entry_id"]: row for row in tables.rows("prospects")}
    return {
        r["entry_id"]: r | traits.get(r["entry_id"], {})
        for r in tables.rows("saved_careers")
    }


def area_under_roc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores, dtype=float)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def compute_auc_scores(rows, careers):
    """Return the ROC AUC of the predicted probabilities and of the draft-pick baseline."""
    scored_careers = [careers[row.entry_id] for row in rows]
    labels = [career["successful"] for career in scored_careers]
    pick_scores = [
        -(2**40 if career["pick"] is None else career["pick"])
        for career in scored_careers
    ]
    return area_under_roc(labels, [row.probability for row in rows]), area_under_roc(
        labels, pick_scores
    )


def test_success_model_is_calibrated_and_can_be_reloaded(spark, tables, tmp_path):
    careers = careers_by_id(tables)
    rows = models.current_class_success_model(spark, tables.dir, tmp_path).collect()
    roles = {key: "current" for key, c in careers.items() if c["draft_year"] == 2025}
    train_careers = {
        k: c
        for k, c in careers.items()
        if c["draft_year"] < 2025 and c["successful"] is not None
    }
    assert_same_rows(
        [row[:2] for row in rows],
        (roles | dict.fromkeys(train_careers, "train")).items(),
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    if len(train_careers) > 300:
        train_rows = [row for row in rows if row.role == "train"]
        model_auc, baseline_auc = compute_auc_scores(train_rows, careers)
        assert model_auc > baseline_auc
        success_rate = np.mean(
            [career["successful"] for career in train_careers.values()]
        )
        assert np.mean([row.probability for row in train_rows]) == pytest.approx(
            success_rate, abs=0.01
        )

    output = OutputFolder(spark, tmp_path)
    current_class_df = read_prospects(spark, tables.dir).filter("draft_year = 2025")
    rescored_df = with_probability(
        current_class_df, output.table("success_model").read()
    )
    for scored_df in (rescored_df, output.table("current_class_predictions").read()):
        expected = [
            (row.entry_id, row.probability) for row in rows if row.role == "current"
        ]
        assert_same_rows(scored_df.select("entry_id", "probability"), expected)


def test_backtest_beats_pick_baseline_without_target_leakage(spark, large, tmp_path):
    careers = careers_by_id(large)
    rows = models.success_model_backtest(spark, large.dir, tmp_path).collect()
    model_auc, baseline_auc = compute_auc_scores(rows, careers)
    assert model_auc > baseline_auc + 0.02
    report_df = OutputFolder(spark, tmp_path).table("backtest_quality").read()
    expected = [("model", float(model_auc)), ("pick", float(baseline_auc))]
    assert_same_rows(report_df.select("ranking", "area_under_roc"), expected)

    flipped_labels = {row.entry_id: {"successful": not row.successful} for row in rows}
    saved_careers = [
        career | {"career_av": "1"} | flipped_labels.get(key, {})
        for key, career in careers.items()
    ]
    altered_inputs = Tables.write(
        tmp_path / "in",
        saved_careers=saved_careers[::-1],
        prospects=large.rows("prospects"),
    )
    rerun_df = models.success_model_backtest(spark, altered_inputs.dir).select(
        "entry_id", "probability"
    )
    assert_same_rows(rerun_df, [(row.entry_id, row.probability) for row in rows])


def test_forecast_covers_all_players_and_matches_linear_baseline_on_holdout(
    spark, tables
):
    careers = defaultdict(dict)
    for row in tables.sql(f"{SHEETS_CTE} SELECT * FROM kept").to_pylist():
        careers[row["player_id"]][int(row["season"])] = number(row["av"])
    expected = []
    for player_id, av_by_season in careers.items():
        first_season = min(av_by_season)
        role = (
            "train"
            if first_season <= 2018
            else "test" if first_season <= 2021 else "open"
        )
        actual = sum_or_default(
            (av_by_season.get(first_season + offset) for offset in (1, 2, 3)), 0
        )
        expected.append(
            (player_id, first_season, role, None if role == "open" else actual)
        )
    rows = models.career_value_forecast(spark, tables.dir).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert np.isfinite([row.predicted_av for row in rows]).all()

    def get_split_columns(role):
        split_rows = [row for row in rows if row.role == role]
        values = [
            (careers[r.player_id][r.first_season] or 0, *r[3:]) for r in split_rows
        ]
        return np.array(values, dtype=float).T

    if len(rows) > 500:
        coefficients = np.polyfit(*get_split_columns("train")[:2], deg=1)
        first_av, actual, predicted = get_split_columns("test")
        baseline_error = np.linalg.norm(np.polyval(coefficients, first_av) - actual)
        assert np.linalg.norm(predicted - actual) <= 1.1 * baseline_error


def test_models_handle_minimal_training_data(spark, tmp_path):
    saved_careers = [entry(3, successful=True), entry(4, draft_year=2025)]
    inputs = Tables.write(
        tmp_path,
        saved_careers=saved_careers,
        season_rows=[season(1, 0, "only", "2015")],
    )
    predictions = models.current_class_success_model(spark, inputs.dir).collect()
    assert [0 < row.probability < 1 for row in predictions] == [True, True]
    assert models.career_value_forecast(spark, inputs.dir).first().predicted_av == 0


@pytest.mark.parametrize(
    "job", [models.hidden_metric_discovery, crawl_log.approx_hot_urls]
)
def test_search_jobs_return_no_rows_for_empty_input(spark, tmp_path, job):
    assert job(spark, Tables.write(tmp_path).dir).isEmpty()


def assert_valid_clusters(points, labels, distances):
    points, labels = np.array(points, dtype=float), np.array(labels)
    assert sorted(set(labels)) == list(
        range(1, min(5, len(np.unique(points, axis=0))) + 1)
    )
    if len(points):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
        )
        assert (np.diff(centroids[:, 1]) > -1e-9).all()
        centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assigned_distances = centroid_distances[np.arange(len(points)), labels - 1]
        assert distances == pytest.approx(assigned_distances, abs=1e-7)
        assert (
            assigned_distances <= centroid_distances.min(axis=1) + 1e-9
        ).mean() >= 0.99


def test_archetype_clusters_converge_and_are_independent_of_row_order(
    spark, tables, tmp_path
):
    saved_careers = tables.rows("saved_careers")
    rates = {
        row["entry_id"]: [number(row[name]) for name in RATE_COLUMNS]
        for row in saved_careers
    }
    rows = models.receiver_archetypes(spark, tables.dir).collect()
    assert sorted(row.entry_id for row in rows) == sorted(
        k for k, v in rates.items() if None not in v
    )
    points = [np.divide(rates[row.entry_id], (10, 100, 1)) for row in rows]
    assert_valid_clusters(
        points, [row.archetype for row in rows], [row.distance for row in rows]
    )
    reordered_inputs = Tables.write(tmp_path, saved_careers=saved_careers[::-1])
    assert_same_rows(models.receiver_archetypes(spark, reordered_inputs.dir), rows)


@pytest.mark.parametrize(
    "points",
    [
        [(1.0, 1.0)] * 4,
        [(0.0, 0.0)] * 90 + [(0.0, 1.0), (3.0, 0.5)],
        [(0.0, 0.0)] * 90 + [(0.001 * n, 0.0) for n in range(5)] + [(1e6, 1e6)],
    ],
    ids=["one point", "three points", "a heap and an outlier"],
)
def test_clustering_produces_no_empty_clusters(spark, points):
    df = spark.createDataFrame(points, "x double, y double")
    rows = assign_clusters(df, ["x", "y"], 5, order_by="y").collect()
    assert_valid_clusters(
        [r[:2] for r in rows], [r.cluster for r in rows], [r.distance for r in rows]
    )


def test_rookie_forecast_matches_career_forecast(spark, data_root, tmp_path):
    inputs = Tables(data_root / "sf0.01")
    all_rows = inputs.rows("season_rows") + inputs.rows("rookie_rows")
    combined_inputs = Tables.write(tmp_path, season_rows=all_rows)
    expected_df = models.career_value_forecast(spark, combined_inputs.dir).filter(
        "first_season = 2025"
    )
    actual_df = models.rookie_value_forecast(spark, inputs.dir).select(
        "player_id", "predicted_av"
    )
    assert_same_rows(actual_df, expected_df.select("player_id", "predicted_av"))
    assert actual_df.count() > 20


def compute_ridge_effects(rows):
    levels = sorted(
        {level for *names, _ in rows for level in zip(("college", "team"), names)}
    )
    design = np.array(
        [[level in zip(("college", "team"), row) for level in levels] for row in rows]
    )
    outcome = np.array([row[2] for row in rows])
    if not rows:
        return
    augmented_design = np.vstack([design, np.sqrt(10) * np.eye(len(levels))])
    effects = np.linalg.lstsq(
        augmented_design, np.r_[outcome - outcome.mean(), np.zeros(len(levels))]
    )[0]
    for level, mask, effect in zip(levels, design.T, effects):
        raw_mean = outcome[mask].mean()
        adjusted_mean = outcome.mean() + effect
        yield *level, int(mask.sum()), float(raw_mean), float(adjusted_mean)


def test_effects_match_ridge_regression(spark, tables):
    rows = [
        (r["college"], r["team"], number(r["career_av"]))
        for r in tables.rows("saved_careers")
    ]
    complete_rows = [(*row[:2], float(row[2])) for row in rows if None not in row]
    assert_same_rows(
        models.college_team_effects(spark, tables.dir),
        compute_ridge_effects(complete_rows),
    )


def test_effects_match_ridge_regression_on_small_crossed_design(spark):
    rows = [(str(n % 7), str(n % 3), float(n * n % 23)) for n in range(100)]
    df = spark.createDataFrame(rows, "college string, team string, av double")
    effects_df = fit_additive_effects(df, ("college", "team"), "av", 10)
    assert_same_rows(effects_df, compute_ridge_effects(rows))


def find_five_nearest_neighbors(queries, candidates):
    ids = list(candidates)
    points = np.array(list(candidates.values()))
    for query_id, point in queries.items() if candidates else ():
        ranked = sorted(zip(np.linalg.norm(points - point, axis=1).tolist(), ids))
        for rank, (distance, match_id) in enumerate(ranked[:5], 1):
            yield query_id, rank, match_id, distance


def test_comparables_match_brute_force_nearest_neighbours(spark, tables):
    careers = careers_by_id(tables)
    points = {
        k: np.array([c.get(name) for name in TRAIT_COLUMNS], dtype=float)
        for k, c in careers.items()
    }
    valid_careers = [
        careers[key] for key, point in points.items() if np.isfinite(point).all()
    ]
    past_ids = [
        c["entry_id"]
        for c in valid_careers
        if c["draft_year"] < 2025 and c["successful"] is not None
    ]
    stddev = np.std([points[key] for key in past_ids], axis=0) if past_ids else 1
    current_ids = [c["entry_id"] for c in valid_careers if c["draft_year"] == 2025]
    pairs = find_five_nearest_neighbors(
        *(
            {key: points[key] / stddev for key in keys}
            for keys in (current_ids, past_ids)
        )
    )
    expected = [(*pair, careers[pair[2]]["successful"]) for pair in pairs]
    assert_same_rows(models.prospect_comparables(spark, tables.dir), expected)


@pytest.mark.parametrize("candidate_count", [3, 900])
def test_neighbours_are_exact_across_regions_tiles_and_ties(spark, candidate_count):
    grid = np.random.default_rng(1).integers(0, 9, (1200, 3)).astype(float)
    grid[::3] = 4
    points = list(enumerate(grid.tolist()))
    point_sets = points[900:], points[:candidate_count]
    dfs = [
        spark.createDataFrame(point_set, "id long, point array<double>")
        for point_set in point_sets
    ]
    actual_df = find_nearest_neighbours(*dfs, k=5, region_size=8, tile_size=6)
    expected = find_five_nearest_neighbors(*map(dict, point_sets))
    assert_same_rows(actual_df.select("id", "place", "match_id", "distance"), expected)


def test_discovery_recovers_synthetic_metric_with_high_holdout_correlation(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    saved_careers, prospects = [], []
    for n in range(900):
        traits = dict(
            zip(TRAIT_COLUMNS, rng.integers(50, 100, len(TRAIT_COLUMNS)).tolist())
        )
        label = traits["vertical_in"] / traits["weight_lb"] > 1
        year = (2015, 2021, 2025)[n % 3]
        pick = int(rng.integers(1, 250))
        saved_careers.append(
            entry(
                n, draft_year=year, pick=pick, successful=label if year < 2025 else None
            )
        )
        prospects.append({"entry_id": saved_careers[-1]["entry_id"], **traits})
    inputs = Tables.write(tmp_path, saved_careers=saved_careers, prospects=prospects)
    top_metric_rows = (
        models.hidden_metric_discovery(spark, inputs.dir).filter("place = 1").collect()
    )
    assert len(top_metric_rows) == 300
    assert set(top_metric_rows[0].metric.split(" / ")) == {"vertical_in", "weight_lb"}
    assert abs(top_metric_rows[0].held_out_correlation) > 0.7
    ratios = {
        row["entry_id"]: row["vertical_in"] / row["weight_lb"] for row in prospects
    }
    pairs = [(row.signal, ratios[row.entry_id]) for row in top_metric_rows]
    assert np.corrcoef(pairs, rowvar=False)[0, 1] > 0.9


def test_discovered_metrics_generalise_to_later_draft_classes(spark, large, tmp_path):
    models.hidden_metric_discovery(spark, large.dir, tmp_path)
    top_metrics = (
        OutputFolder(spark, tmp_path)
        .table("metric_ranking")
        .read()
        .filter("place <= 5")
        .collect()
    )
    assert Counter(row.known_at for row in top_metrics) == {
        "draft day": 5,
        "first season": 5,
    }
    assert all(
        row.held_out_correlation / row.learned_correlation > 0.5 for row in top_metrics
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, tables):
    groups = defaultdict(list)
    for row in tables.rows("saved_careers"):
        for metric in ("career_av", "games_played", *RATE_COLUMNS):
            if number(row[metric]) is not None:
                groups[row["draft_year"], metric].append(float(number(row[metric])))
    rows = analysis.approx_figure_quantiles(spark, tables.dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(v)) for key, v in groups.items()]
    )
    for row in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = np.flatnonzero(np.sort(groups[row[:2]]) == estimate) + 1
            assert np.abs(ranks - quantile * row.n).min() <= 0.005 * row.n + 1


def test_coverage_estimates_are_within_tolerance(spark, tables):
    fetches_by_day = defaultdict(list)
    for fetch in tables.rows("player_fetches"):
        fetches_by_day[fetch["fetched_at"].date()].append(fetch)
    rows = sorted(crawl_log.approx_crawl_coverage(spark, tables.dir).collect())
    cumulative_urls = set()
    assert [row[:2] for row in rows] == sorted(
        (day, len(fetches)) for day, fetches in fetches_by_day.items()
    )
    for day, _, *estimates in rows:
        successful_urls = {
            fetch["url"] for fetch in fetches_by_day[day] if kind(fetch) == "page"
        }
        cumulative_urls |= successful_urls
        exact_counts = [
            len({fetch["url"] for fetch in fetches_by_day[day]}),
            len(successful_urls),
            len(cumulative_urls),
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05)


@pytest.mark.parametrize("share", [0.01, 0.05])
def test_hot_urls_include_all_heavy_hitters_and_exclude_infrequent_urls(
    spark, large, share
):
    counts = Counter(large.arrow("player_fetches")["url"].to_pylist())
    rows = crawl_log.approx_hot_urls(spark, large.dir, min_share=share).collect()
    threshold = share * counts.total()
    assert {url for url, count in counts.items() if count >= threshold} <= {
        row.url for row in rows
    }
    for url, estimate, total in rows:
        assert counts[url] >= threshold / 2
        assert abs(estimate - counts[url]) <= threshold / 2
        assert total == counts.total()
