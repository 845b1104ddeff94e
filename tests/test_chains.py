"""Integration tests for jobs run in sequence in a shared directory. All rows are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from scoreframe import cli
from scoreframe.plans import (
    archives,
    drafts,
    page_tables,
    page_text,
    probes,
    reports,
    resume,
    roster,
    scoring,
    snapshots,
)
from scoreframe.sources.outputs import OutputFolder
from scoreframe.sources.schemas import SCHEMAS
from scoreframe.streaming import careers
from tests.odd_rows import (
    FIRST_ID,
    VALID_PAGE,
    LISTINGS,
    entry,
    make_fetch,
    make_listing,
    table,
)
from tests.support import Tables, assert_same_rows

PLAYERS = "abcdef"
ENTRIES = [entry(number, player, pick=number) for number, player in enumerate(PLAYERS)]
FETCHES = [
    make_fetch(number, player, VALID_PAGE) for number, player in enumerate(PLAYERS)
]
RATE_LIMITED_FETCHES = [*FETCHES, make_fetch(10, "b", status=429)]


@pytest.fixture
def folder(tmp_path):
    """Return a function that writes the input tables to a directory also used for job output."""
    defaults = {"roster": ENTRIES, "saved_careers": ENTRIES, "player_fetches": FETCHES}
    return lambda **overrides: Tables.write(tmp_path, **defaults | overrides).dir


def test_cli_passes_working_table_to_next_job(spark, folder, tmp_path):
    common_args = ["--data", folder(), "--out", str(tmp_path / "out"), "--show", "0"]
    cli.main(["career_resume_skip_limited", *common_args])
    cli.main(["class_leaderboard", *common_args])
    leaderboard_df = (
        OutputFolder(spark, tmp_path / "out").table("results/class_leaderboard").read()
    )
    assert_same_rows(leaderboard_df.select("performance_score"), [(0.875,)] * 6)


def test_stream_raises_when_source_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="season_rows"):
        careers.stream_career_rollup(spark, str(tmp_path))


def test_partial_rebuild_preserves_careers_and_marks_downstream_incomplete(
    spark, folder
):
    output = OutputFolder(spark, data_dir := folder())
    resume.full_enrich_patch(spark, data_dir, data_dir)
    original_version = output.table("careers").newest()
    resume.full_enrich_rebuild(
        spark, folder(player_fetches=RATE_LIMITED_FETCHES), data_dir
    )
    assert output.table("careers").newest() == original_version
    for source, complete in (("careers", True), ("rebuilt_careers", False)):
        scoring.performance_score_run(
            spark, data_dir, data_dir, careers=f"{data_dir}/{source}"
        )
        assert output.table("performance_scores").newest().facts == {
            "complete": complete
        }


def test_restore_preserves_rows_completed_by_resume(spark, folder):
    resume.career_resume_retry(spark, data_dir := folder(), data_dir)
    restored_df = snapshots.restore_from_backup(spark, data_dir, data_dir)
    assert_same_rows(
        restored_df.select("source", "career_av", "pending"), [("saved", 7, False)] * 6
    )


def test_preserves_custom_columns_without_adding_others(spark, folder, tmp_path):
    data_dir = folder()
    custom_columns = ["action", "attempt", "update_id", "updates", "source"]
    saved_careers = Tables(data_dir).arrow("saved_careers")
    for name in custom_columns:
        saved_careers = saved_careers.append_column(
            name, [["mine"] * len(saved_careers)]
        )
    pq.write_table(saved_careers, tmp_path / "saved_careers.parquet")
    for job in (
        resume.career_resume_retry,
        resume.full_enrich_patch,
        snapshots.merge_overwrite,
        snapshots.merge_patch,
        snapshots.restore_from_backup,
    ):
        job(spark, data_dir, data_dir)
    careers_df = OutputFolder(spark, data_dir).table("careers").read()
    assert careers_df.columns == [*SCHEMAS["saved_careers"].names, *custom_columns]
    assert_same_rows(
        careers_df.select(custom_columns).distinct(), [("mine",) * len(custom_columns)]
    )


def test_restart_detects_input_change_with_same_file_size(spark, folder, tmp_path):
    def run_jobs(av, first_pick, second_pick):
        fetch = make_fetch(1, "tenths", table((2015, 16, av)))
        roster_rows = [entry(0, "a", pick=first_pick), entry(1, "b", pick=second_pick)]
        data_dir = folder(
            draft_pages=LISTINGS, player_fetches=[fetch], roster=roster_rows
        )
        file_sizes = [
            file.stat().st_size for file in sorted(tmp_path.glob("*.parquet"))
        ]
        scored_df = drafts.draft_to_scores(spark, data_dir, data_dir).filter(
            "player_id = 'tenths'"
        )
        first_entry_df = roster.checkpoint_batches(spark, data_dir, data_dir).filter(
            "ordinal = 0"
        )
        return (
            file_sizes,
            scored_df.first().career_av,
            first_entry_df.first().entry_id - FIRST_ID,
        )

    file_sizes, *results = run_jobs(7, 1, 2)
    assert results == [7, 0]
    assert run_jobs(9, 2, 1) == (file_sizes, 9, 1)


def test_report_pipeline_matches_individual_jobs(spark, tables, tmp_path):
    result_df = reports.refresh_to_reports(spark, tables.dir)
    patched_rows = resume.full_enrich_patch(spark, tables.dir, tmp_path).collect()

    def collect_as_dict(job, *columns):
        df = job(spark, tables.dir, careers=f"{tmp_path}/careers")
        return dict(df.select(*columns).collect())

    scores = collect_as_dict(
        scoring.performance_score_run, "entry_id", "performance_score"
    )
    ranks = collect_as_dict(scoring.class_leaderboard, "entry_id", "place")
    reasons = collect_as_dict(roster.pending_fetch_manifest, "player_id", "reason")
    draft_years = {
        row["entry_id"]: row["draft_year"] for row in tables.rows("saved_careers")
    }
    complete = all(row.action != "waiting" for row in patched_rows)

    def build_expected_row(row):
        entry_id = row.entry_id
        refreshed_values = (row.action, row.career_av, row.successful)
        downstream_values = (
            scores[entry_id],
            ranks.get(entry_id),
            reasons.get(row.player_id),
        )
        return (
            entry_id,
            row.player_id,
            draft_years[entry_id],
            *refreshed_values,
            *downstream_values,
            complete,
        )

    assert_same_rows(result_df, map(build_expected_row, patched_rows))


def test_rate_limited_reports_are_marked_incomplete_and_skipped_on_restart(
    spark, folder, crash_at
):
    output = OutputFolder(
        spark, data_dir := folder(player_fetches=RATE_LIMITED_FETCHES)
    )
    stages = ["careers", "performance_scores", "class_leaderboard", "fetch_manifest"]

    def get_completion_flags():
        return [
            [v.facts["complete"] for v in output.table(name).versions()]
            for name in stages
        ]

    crash_at("class_leaderboard")
    with pytest.raises(RuntimeError):
        reports.refresh_to_reports(spark, data_dir, data_dir)
    first_result = reports.refresh_to_reports(spark, data_dir, data_dir).collect()
    assert_same_rows(
        reports.refresh_to_reports(spark, data_dir, data_dir), first_result
    )
    assert get_completion_flags() == [[False]] * 4
    reports.refresh_to_reports(spark, folder(), data_dir)
    assert get_completion_flags() == [[True, False]] * 4


def test_unreadable_pages_are_reported(spark, folder):
    malformed_html = table((2015, "&#" + "9" * 5000 + ";", 1))
    listings = [
        make_listing(1, 2013, malformed_html.replace("receiving_and_rushing", "drafts"))
    ]
    fetches = [FETCHES[0], make_fetch(1, "b", f"<div id=meta>{malformed_html}")]
    data_dir = folder(player_fetches=fetches, draft_pages=listings)
    unreadable_df = probes.unreadable_pages(spark, data_dir).select("log", "fetch_id")
    assert_same_rows(
        unreadable_df, [("draft_pages", FIRST_ID + 1), ("player_fetches", FIRST_ID + 1)]
    )
    assert (
        drafts.draft_year_coverage(spark, data_dir, last_year=2013).first().outcome
        == "unreadable"
    )
    assert (
        "Unreadable"
        in page_text.meta_pattern_facts(spark, data_dir, players=["b"]).first().note
    )
    for job in (probes.player_probe, reports.pages_to_success_criteria):
        assert job(spark, data_dir, data_dir).count() == 6
        reported_df = OutputFolder(spark, data_dir).table("unreadable_pages").read()
        assert_same_rows(reported_df.select("fetch_id"), [(FIRST_ID + 1,)])


def test_player_filter_is_pushed_down_to_page_scan(spark, folder, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    expected_df = probes.player_probe(spark, data_dir := folder()).filter(
        "player_id in ('b', 'e')"
    )
    assert_same_rows(
        probes.player_probe(spark, data_dir, players=["b", "e", "unknown"]), expected_df
    )
    inventory_df = page_tables.table_inventory(spark, data_dir, players=["b"])
    plan = inventory_df._jdf.queryExecution().executedPlan().toString()
    assert (
        re.search(r"PushedFilters: \[[^]]*players/b/b\.htm", plan)
        and inventory_df.count() == 1
    )


def test_previews_user_supplied_csv_files(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": 500})
    lines = "".join(f'2013,"Doe, {n}",{n}.0\r\n' for n in range(300))
    (tmp_path / "own.csv").write_text("﻿Year,Player,Pick\r\n" + lines, encoding="utf-8")
    csv_path = str(tmp_path / "own.csv")
    profile = (
        archives.csv_first_look(spark, "unused", location=csv_path)
        .orderBy("position")
        .collect()
    )
    assert [(row.column_name, row.row_count, row.value_type) for row in profile] == [
        ("Year", 300, "integer"),
        ("Player", 300, "text"),
        ("Pick", 300, "integer"),
    ]
    assert profile[1].first_values == [f"Doe, {n}" for n in range(5)]
    assert profile[1].file_name.endswith("own.csv")
    head_tail_df = roster.roster_head_tail(
        spark, "unused", roster=csv_path, head=1, tail=1
    )
    assert_same_rows(head_tail_df.select("player"), [("Doe, 0",), ("Doe, 299",)])
