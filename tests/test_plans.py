"""Test that query plans scale to large, skewed tables where one key has a third of the rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from scoreframe.operators import fetch_log
from scoreframe.operators.keyed import lookup
from scoreframe.operators.ordering import (
    with_ordinal,
    with_previous,
    with_preceding_sums,
)
from scoreframe.plans import (
    crawl_log,
    drafts,
    enrich,
    page_figures,
    page_tables,
    page_text,
    resume,
    scoring,
)
from tests.brute_force import drafts as slow_drafts, enrichment as slow_enrichment
from tests.odd_rows import VALID_PAGE, entry, make_fetch
from tests.support import Tables, assert_same_rows

pytestmark = pytest.mark.usefixtures("like_large_data")


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 50).otherwise(col("id") % 101)
    return spark.range(6000).select(
        "id", key.alias("key"), xxhash64("id").alias("time")
    )


def test_ordinals_are_contiguous_across_partitions(skewed):
    numbered_df, count = with_ordinal(skewed, ["key", "time"])
    expected = row_number().over(Window.orderBy("key", "time")).cast("long") - 1
    assert count == 6000
    assert_same_rows(numbered_df, skewed.withColumn("ordinal", expected))


def test_prefix_sums_and_lag_handle_hot_key_split_across_partitions(skewed):
    key_window = Window.partitionBy("key").orderBy("time")
    totals_df = with_preceding_sums(skewed, ["key"], ["time"], {"before": col("id")})
    assert_same_rows(
        totals_df.select("id", "before"),
        skewed.select("id", F.sum("id").over(key_window) - col("id")),
    )
    assert (
        totals_df.filter("key = 50").select(spark_partition_id()).distinct().count() > 1
    )
    lagged_df = with_previous(skewed, ["key"], ["time"]).select("id", "previous.time")
    assert_same_rows(lagged_df, skewed.select("id", lag("time").over(key_window)))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def init_and_record_plan(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_and_record_plan)
    return plans


def iter_plan_nodes(plan):
    yield plan
    children = plan.children()
    for index in range(children.size()):
        yield from iter_plan_nodes(children.apply(index))


@pytest.mark.parametrize("step", [1, 10**15])
def test_selected_ids_are_split_into_ranges_within_bitmap_limit(
    spark, monkeypatch, step
):
    monkeypatch.setattr(fetch_log, "WORDS_PER_RANGE", 40 if step == 1 else 300)
    log_df = spark.range(-3000 * step, 3000 * step, step).toDF("fetch_id")
    keys_df = log_df.filter("fetch_id % 7 = 0")
    rows_per_range = [
        df.collect()
        for df in fetch_log.select_rows_by_key_range(log_df, keys_df.union(keys_df))
    ]
    assert_same_rows(sum(rows_per_range, []), keys_df)
    word_counts = [len({row.fetch_id >> 6 for row in rows}) for rows in rows_per_range]
    assert len(word_counts) == 3 and max(word_counts) <= fetch_log.WORDS_PER_RANGE


def test_log_scan_skips_row_groups_between_sparse_ids(spark, tmp_path):
    Tables.write(
        tmp_path, player_fetches=[{"fetch_id": fetch_id} for fetch_id in range(10_000)]
    )
    log_df = spark.read.parquet(f"{tmp_path}/player_fetches.parquet")
    keys_df = spark.createDataFrame([(700,), (800,), (9200,)], "fetch_id bigint")
    (result_df,) = fetch_log.select_rows_by_key_range(
        log_df.select("fetch_id"), keys_df
    )
    assert_same_rows(result_df, keys_df)
    scan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
        .head()
    )
    # Only 2 of the 20 row groups should be read.
    assert scan.metrics().apply("numOutputRows").value() == 1000


@pytest.mark.parametrize(
    "ids", [[], [None], [None, -65, -1, -1, 0, 63], [-(2**63), 64, 2**63 - 1]]
)
def test_key_selection_matches_semi_join_for_null_duplicate_and_extreme_ids(spark, ids):
    def make_ids_df(values):
        return spark.createDataFrame([(value,) for value in values], "fetch_id bigint")

    log_df = make_ids_df([None, -(2**63), -65, -64, -1, 0, 0, 63, 64, 2**63 - 1])
    (result_df,) = fetch_log.select_rows_by_key_range(log_df, make_ids_df(ids))
    assert_same_rows(result_df, log_df.join(make_ids_df(ids), "fetch_id", "left_semi"))


@pytest.mark.parametrize(
    ("job", "slow"),
    [
        (enrich.career_enrich_batch, slow_enrichment),
        (resume.career_resume_retry, slow_enrichment),
        (drafts.draft_to_scores, slow_drafts),
    ],
)
def test_html_is_not_shuffled_or_broadcast_with_multiple_key_ranges(
    spark, data_dir, monkeypatch, settings, written_plans, job, slow
):
    monkeypatch.setattr(fetch_log, "WORDS_PER_RANGE", 1)
    settings({"spark.sql.adaptive.enabled": "false"})
    assert_same_rows(
        job(spark, data_dir), getattr(slow, job.__name__)(Tables(data_dir))
    )
    nodes = [node for plan in written_plans for node in iter_plan_nodes(plan)]
    assert sum(node.nodeName() == "ArrowEvalPython" for node in nodes) > 1
    exchange_outputs = [
        node.output().toString() for node in nodes if "Exchange" in node.nodeName()
    ]
    assert exchange_outputs and not any(
        "html" in columns for columns in exchange_outputs
    )


@pytest.mark.parametrize("resumable", [False, True])
def test_skewed_player_is_distributed_across_partitions(
    spark, tmp_path, settings, resumable
):
    settings({"spark.sql.adaptive.enabled": "false"})
    rows = [entry(n, "hot" if n % 3 == 0 else f"p{n}") for n in range(900)]
    fetches = [make_fetch(1, "hot", VALID_PAGE)]
    inputs = Tables.write(
        tmp_path, roster=rows, saved_careers=rows, player_fetches=fetches
    )
    job = resume.full_enrich_patch if resumable else enrich.footer_totals_merge
    assignments = (
        job(spark, inputs.dir).select("player_id", spark_partition_id()).collect()
    )
    partition_counts = Counter(
        partition_id for player_id, partition_id in assignments if player_id == "hot"
    )
    assert len(partition_counts) >= 4 and sum(partition_counts.values()) == 300


@pytest.mark.parametrize(
    "job",
    [
        page_tables.extraction_source_yield,
        resume.full_enrich_patch,
        scoring.success_score_run,
    ],
)
def test_entry_shuffles_on_player_key_are_salted(
    spark, data_dir, settings, written_plans, job
):
    settings({"spark.sql.adaptive.enabled": "false"})
    job(spark, data_dir).write.format("noop").mode("append").save()
    nodes = [node for plan in written_plans for node in iter_plan_nodes(plan)]
    shuffles = [node for node in nodes if node.nodeName() == "Exchange"]
    entry_shuffles = [
        node for node in shuffles if "draft_year" in node.output().toString()
    ]
    partition_keys = [node.outputPartitioning().toString() for node in entry_shuffles]
    player_keys = [columns for columns in partition_keys if "_url" in columns]
    assert player_keys and all("_salt" in columns for columns in player_keys)


@pytest.mark.parametrize(
    "job",
    [
        crawl_log.rate_limit_streaks,
        scoring.fantasy_season_ranks,
        enrich.footer_totals_merge,
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, data_dir, job):
    result_df = job(spark, data_dir)
    expected = result_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df, expected)


def test_lookup_on_aggregated_table_uses_skew_join(skewed, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    joined_df = lookup(skewed, skewed.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 6000
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize(
    "job",
    [
        page_figures.page_career_summary,
        page_figures.footer_vs_season_sum,
        page_figures.hidden_footer_totals,
        page_figures.value_table_and_last_row,
        page_tables.table_inventory,
        page_text.meta_label_facts,
    ],
)
def test_pages_are_scanned_once_and_never_shuffled(spark, data_dir, job):
    plan = get_executed_plan(job(spark, data_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
    assert "LessThan(status,400)" in plan


def test_comment_search_uses_no_python_udf_or_shuffle(spark, data_dir):
    plan = get_executed_plan(page_text.comment_marker_search(spark, data_dir))
    assert not re.search("Python|Exchange", plan)


def test_latest_fetch_is_selected_without_reading_html(spark, data_dir, written_plans):
    plans = [
        get_executed_plan(enrich.footer_totals_merge(spark, data_dir)),
        *map(str, written_plans),
    ]
    scans = re.findall(r"FileScan parquet \[(.*?)\]", "".join(plans))
    assert [
        ("html" in scan, "fetched_at" in scan) for scan in scans if "fetch_id" in scan
    ] == [
        (True, False),
        (False, True),
    ]


@pytest.mark.parametrize(
    "job", [crawl_log.retry_outcomes, crawl_log.approx_crawl_coverage]
)
def test_log_reports_prune_html_column(spark, data_dir, job):
    assert "html" not in get_executed_plan(job(spark, data_dir))


@pytest.mark.parametrize("job", [scoring.class_leaderboard, scoring.pass_fail_criteria])
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, job):
    assert re.search(
        "WindowGroupLimit.*Partial", get_executed_plan(job(spark, data_dir))
    )
