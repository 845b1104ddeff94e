"""Test job outputs and recovery after an early stop or a crash. All rows are synthetic."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scoreframe.plans import (
    archives,
    drafts,
    enrich,
    page_text,
    resume,
    roster,
    scoring,
    snapshots,
)
from scoreframe.plans.roster_sql import CHECKPOINT_BATCHES
from scoreframe.sources.outputs import OutputFolder
from scoreframe.sources.schemas import SCHEMAS
from tests.brute_force import drafts as slow_drafts, enrichment as slow_enrichment
from tests.odd_rows import (
    CSV_LINES,
    DRAFT_PAGE,
    FIRST_ID,
    VALID_PAGE,
    LISTINGS,
    entry,
    make_fetch,
    make_listing,
)
from tests.support import Tables, to_arrow_table, assert_matches_sql, assert_same_rows

PLAYERS = "abcdef"
ENTRIES = [entry(index, player, pick=index) for index, player in enumerate(PLAYERS)]
FETCHES = [
    make_fetch(index, player, VALID_PAGE) for index, player in enumerate(PLAYERS)
]


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, tmp_path / "out")


@pytest.fixture
def write_inputs(tmp_path):
    def write(**overrides):
        defaults = {
            "roster": ENTRIES,
            "saved_careers": ENTRIES,
            "player_fetches": FETCHES,
        }
        return Tables.write(tmp_path / "in", **defaults | overrides)

    return write


def read_latest_csv_rows(table):
    """Read the latest table version directly from its CSV files, as an external tool would."""
    rows = []
    for path in sorted(Path(table.newest().path).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def get_processed_fetch_ids(output, reader_name):
    progress_table = output.table(f"progress/{reader_name}")
    return sorted(
        row.fetch_id - FIRST_ID
        for row in progress_table.read(list(progress_table.versions())).collect()
    )


def test_rate_limited_run_is_marked_incomplete_and_rerun_completes_it(
    spark, write_inputs, output
):
    def run_job(fetches):
        saved_careers = [ENTRIES[0] | {"career_av": " 5d", "note": ""}, *ENTRIES[1:]]
        inputs = write_inputs(player_fetches=fetches, saved_careers=saved_careers)
        result_df = resume.career_resume_stop_on_limit(
            spark, inputs.dir, output.location
        )
        return [row.action for row in sorted(result_df.collect())]

    careers_table = output.table("careers")
    fetches_with_429 = [*FETCHES, make_fetch(10, "d", status=429)]
    assert run_job(fetches_with_429) == ["done"] + ["updated"] * 2 + ["waiting"] * 3
    assert careers_table.newest().facts == {"complete": False}
    assert get_processed_fetch_ids(output, "checked_av_and_games") == [1, 2]

    assert (
        run_job([*fetches_with_429, make_fetch(11, "d", VALID_PAGE)])
        == ["done"] * 3 + ["updated"] * 3
    )
    assert careers_table.newest().facts == {"complete": True}
    assert get_processed_fetch_ids(output, "checked_av_and_games") == [1, 2, 4, 5, 11]
    assert min(careers_table.read().select("entry_id", "career_av", "note").collect())[
        1:
    ] == (" 5d", "")
    assert set(SCHEMAS["saved_careers"].names) <= set(
        read_latest_csv_rows(careers_table)[0]
    )


def test_restart_after_crash_does_not_reprocess_checkpointed_pages(
    spark, write_inputs, output, crash_at
):
    inputs = write_inputs()
    crash_at("career_summary", write_no=2)
    with pytest.raises(RuntimeError):
        resume.full_enrich_patch(spark, inputs.dir, output.location, pages_per_batch=2)
    assert get_processed_fetch_ids(output, "career_summary") == [0, 1]
    assert output.table("careers").newest() is None

    result_df = resume.full_enrich_patch(
        spark, inputs.dir, output.location, pages_per_batch=2
    )
    assert_same_rows(result_df, slow_enrichment.full_enrich_patch(inputs))
    rerun_df = resume.full_enrich_patch(spark, inputs.dir, output.location)
    assert_same_rows(rerun_df, result_df)
    assert get_processed_fetch_ids(output, "career_summary") == list(range(6))


def test_uncommitted_snapshot_is_never_read(spark, write_inputs, output, crash_at):
    inputs = write_inputs(
        player_fetches=[FETCHES[0], make_fetch(1, "b", VALID_PAGE, after_s=86400 * 20)]
    )
    crash_at("careers_run_2")
    with pytest.raises(RuntimeError):
        resume.resume_across_crawls(spark, inputs.dir, output.location)
    assert output.table("careers_run_2").newest() is None
    result_df = resume.resume_across_crawls(spark, inputs.dir, output.location)
    assert_same_rows(result_df, slow_enrichment.resume_across_crawls(inputs))
    assert len(list(output.table("careers_run_1").versions())) == 1


def test_restart_skips_up_to_date_stages(spark, write_inputs, output, crash_at):
    inputs = write_inputs(
        draft_pages=LISTINGS, player_fetches=[make_fetch(1, "tenths", VALID_PAGE)]
    )
    crash_at("stage_scores")
    with pytest.raises(RuntimeError):
        drafts.draft_to_scores(spark, inputs.dir, output.location)
    result_df = drafts.draft_to_scores(spark, inputs.dir, output.location)
    assert_same_rows(result_df, slow_drafts.draft_to_scores(inputs))
    for stage in ("stage_roster", "stage_careers", "stage_scores"):
        assert len(list(output.table(stage).versions())) == 1

    updated_fetches = [
        make_fetch(1, "tenths", VALID_PAGE),
        make_fetch(2, "tenths", status=404),
    ]
    pq.write_table(
        to_arrow_table("player_fetches", updated_fetches),
        f"{inputs.dir}/player_fetches.parquet",
    )
    result_df = drafts.draft_to_scores(spark, inputs.dir, output.location)
    assert_same_rows(result_df, slow_drafts.draft_to_scores(inputs))
    assert len(list(output.table("stage_roster").versions())) == 1


def test_batches_are_written_exactly_once_across_restarts(
    spark, write_inputs, output, crash_at
):
    inputs = write_inputs(roster=[entry(index) for index in range(90)])
    crash_at("roster_batches", write_no=2)
    with pytest.raises(RuntimeError):
        roster.checkpoint_batches(
            spark, inputs.dir, output.location, batches_per_write=2
        )
    result_df = roster.checkpoint_batches(
        spark, inputs.dir, output.location, batches_per_write=2
    )
    assert_matches_sql(result_df, inputs, CHECKPOINT_BATCHES)
    assert len(list(output.table("roster_batches").versions())) == 3


def test_downstream_jobs_read_upstream_working_table(spark, write_inputs, output):
    inputs = write_inputs(
        saved_careers=[], backup_careers=[ENTRIES[0] | {"career_av": "120"}]
    )
    snapshots.restore_from_backup(spark, inputs.dir, output.location)
    resume.career_resume_skip_limited(spark, inputs.dir, output.location)
    scores_df = scoring.performance_score_run(spark, inputs.dir, output.location)
    assert_same_rows(scores_df.select("performance_score"), [(15.0,)] + [(0.875,)] * 5)
    assert len(read_latest_csv_rows(output.table("performance_scores"))) == 6


def test_new_league_is_ingested_from_draft_pages_into_working_table(
    spark, write_inputs, output
):
    inputs = write_inputs(
        draft_pages=LISTINGS, player_fetches=[make_fetch(1, "tenths", VALID_PAGE)]
    )
    extended_df = drafts.roster_extend(spark, inputs.dir, output.location)
    assert_same_rows(
        drafts.roster_extend(spark, inputs.dir, output.location), extended_df
    )
    roster_path = output.table("roster").location
    enrich.career_enrich_batch(spark, inputs.dir, output.location, roster=roster_path)
    resumed_df = resume.career_resume_skip_limited(spark, inputs.dir, output.location)
    counts_df = resumed_df.groupBy("action", "career_av").count()
    assert_same_rows(counts_df, [("done", 7, 3), ("updated", None, 7)])


def test_legacy_csv_is_accepted_as_working_table(spark, write_inputs, output, tmp_path):
    legacy_csv = tmp_path / "older.csv"
    legacy_csv.write_text(
        "Year,Player,Player_ID,Pick,Round,Career_AV,Rec/Game,OPOY,Scout's no.\n"
        '2014,"Late, Lee",b,3.0,,N/A,,False,7\n2013,Ann Early,a,9,,29.0,2.5,True,8\n'
    )
    inputs = write_inputs()
    resume.fallback_table_resume(
        spark, inputs.dir, output.location, careers=str(legacy_csv)
    )
    columns = [
        "entry_id",
        "player",
        "pick",
        "career_av",
        "rec_per_game",
        "pro_bowls",
        "scout's no.",
    ]
    output_rows = read_latest_csv_rows(output.table("fallback_careers"))
    assert sorted([row[name] for name in columns] for row in output_rows) == [
        ["1", "Ann Early", "9", "29.0", "2.5", "", "8"],
        ["2", "Late, Lee", "3", "7", "", "0", "7"],
    ]
    scores_without_awards_df = scoring.success_score_run(
        spark, inputs.dir, careers=str(legacy_csv)
    )
    assert_same_rows(
        scores_without_awards_df.select("success_score"), [(43.5,), (0.0,)]
    )


def test_trial_run_does_not_write_working_table(spark, write_inputs, output):
    trial_df = resume.fallback_table_resume(
        spark, write_inputs().dir, output.location, trial_rows=2
    )
    assert sorted(row.entry_id - FIRST_ID for row in trial_df.collect()) == [0, 1]
    assert output.table("careers").newest() is None


def test_no_scores_are_written_if_first_row_is_rate_limited(
    spark, write_inputs, output
):
    inputs = write_inputs(player_fetches=[*FETCHES, make_fetch(10, "a", status=429)])
    assert scoring.success_score_run(spark, inputs.dir, output.location).isEmpty()
    assert not Path(output.location, "success_scores").exists()


def test_reloading_a_year_overwrites_only_that_year(spark, write_inputs, output):
    inputs = write_inputs(
        draft_pages=[
            make_listing(1, 2013, DRAFT_PAGE),
            make_listing(2, 2014, DRAFT_PAGE),
        ]
    )
    drafts.draft_roster_recover_hidden(spark, inputs.dir, output.location)
    inputs = write_inputs(
        draft_pages=[
            make_listing(3, 2013, DRAFT_PAGE),
            make_listing(4, 2014, DRAFT_PAGE),
        ]
    )
    roster_df = drafts.draft_roster_recover_hidden(
        spark, inputs.dir, output.location, first_year=2014
    )
    expected = [(2013, FIRST_ID + 1, 3), (2014, FIRST_ID + 4, 3)]
    assert_same_rows(roster_df.groupBy("draft_year", "listing_id").count(), expected)


def test_roster_build_reports_skipped_drafts_and_receiver_counts(
    spark, write_inputs, output
):
    inputs = write_inputs(draft_pages=LISTINGS[:5])
    drafts.draft_roster_build(spark, inputs.dir, output.location, last_year=2017)
    skip_reasons = {
        row["draft_year"]: row["outcome"]
        for row in read_latest_csv_rows(output.table("skipped_drafts"))
    }
    assert skip_reasons == {
        "2014": "hidden",
        "2015": "failed",
        "2016": "no table",
        "2017": "not fetched",
    }
    assert_same_rows(
        output.table("receivers_per_year").read(), [("2013", 4), ("all", 4)]
    )
    assert len(read_latest_csv_rows(output.table("draft_roster"))) == 4


def test_missing_stats_are_marked_na_and_reported(spark, write_inputs, output):
    enrich.footer_snap_merge(
        spark, write_inputs(roster=ENTRIES[:1]).dir, output.location
    )
    (merged_row,) = read_latest_csv_rows(output.table("footer_snap_careers"))
    assert (
        merged_row["career_av"],
        merged_row["games_played"],
        merged_row["college"],
    ) == ("N/A", "N/A", "")
    gaps = {row["gap"] for row in read_latest_csv_rows(output.table("footer_gaps"))}
    assert gaps == {"no footer in receiving_and_rushing", "no table snap_counts"}


def test_archive_load_is_idempotent(spark, write_inputs, output):
    inputs = write_inputs(csv_lines=CSV_LINES)
    counts = [
        archives.csv_archive_load(spark, inputs.dir, output.location).count()
        for _ in "ab"
    ]
    assert counts == [8, 8]
    reason_counts_df = (
        output.table("archive_quarantine").read().groupBy("reason").count()
    )
    assert_same_rows(
        reason_counts_df,
        [("bad quoting", 2), ("no header", 2), ("wrong field count", 1)],
    )


def test_comment_dump_groups_comments_by_page(spark, write_inputs, output):
    page = make_fetch(1, "a", "<!-- 100% é\nb --><!---->")
    page_text.comment_dump(
        spark, write_inputs(player_fetches=[page]).dir, output.location
    )
    (dump_path,) = Path(output.table("comment_dump").newest().path).glob("*.txt")
    assert dump_path.read_text(encoding="utf-8") == (
        f"=== Fetch {page['fetch_id']}: {page['url']} ===\n"
        "--- Comment 1 ---\n100% é\nb\n--- End Comment ---\n"
        "--- Comment 2 ---\n\n--- End Comment ---\n"
    )
