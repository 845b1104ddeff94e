"""Tests for crawl replay results and the amount of data scanned. All rows are synthetic."""

import pytest

from scoreframe.plans import resume
from scoreframe.sources.outputs import OutputFolder
from tests.brute_force import enrichment as slow_enrichment
from tests.odd_rows import FIRST_ID, VALID_PAGE, entry, make_fetch, table
from tests.support import Tables, assert_same_rows

pytestmark = pytest.mark.usefixtures("like_large_data")

# Offsets in seconds from the default fetch timestamp to the first and second crawl cutoffs.
SECOND_CRAWL = 86400 * 8.5
THIRD_CRAWL = 86400 * 28.5
UPDATED_PAGE = table((2015, 12, 9))

FETCHES = [
    make_fetch(1, "early", VALID_PAGE),
    make_fetch(2, "early", UPDATED_PAGE, after_s=SECOND_CRAWL),
    make_fetch(3, "limited", status=429),
    make_fetch(4, "limited", VALID_PAGE, after_s=THIRD_CRAWL),
    make_fetch(5, "blank"),
    make_fetch(6, "blank", VALID_PAGE, after_s=SECOND_CRAWL),
    make_fetch(7, "blank", UPDATED_PAGE, after_s=SECOND_CRAWL),
    make_fetch(8, "broken", status=None, error="timed out"),
    make_fetch(9, "late", status=404, after_s=SECOND_CRAWL + 1),
    make_fetch(10, "late", VALID_PAGE, after_s=SECOND_CRAWL),
    make_fetch(11, "finished", status=429),
    make_fetch(12, "unlisted", VALID_PAGE),
]
PLAYERS = [
    "early",
    "limited",
    "blank",
    "broken",
    "late",
    "never fetched",
    None,
    "blank",
]
SAVED_CAREERS = [entry(number, player) for number, player in enumerate(PLAYERS)]
SAVED_CAREERS += [
    SAVED_CAREERS[1],
    entry(20, "finished", career_av="junk"),
    entry(21, "early", career_av="3"),
]


@pytest.fixture
def scans(spark, settings, monkeypatch):
    """Record the physical plan scans of every subsequent DataFrame write, count and collect."""
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    recorded_scans = []
    df_class = type(spark.range(0))

    def record_scans(action):
        def wrapper(df):
            leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
            recorded_scans.extend(
                leaves.apply(index).toString() for index in range(leaves.size())
            )
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(record_scans(df_class.write.fget)))
    monkeypatch.setattr(df_class, "count", record_scans(df_class.count))
    monkeypatch.setattr(df_class, "collect", record_scans(df_class.collect))
    return recorded_scans


@pytest.mark.parametrize(
    ("saved", "fetches", "pending", "complete"),
    [
        (SAVED_CAREERS, FETCHES, [8, 6, 4], [False, False, True]),
        (SAVED_CAREERS, [], [9, 9, 9], [True] * 3),
        ([], FETCHES, [0, 0, 0], [True] * 3),
    ],
    ids=["odd rows", "no fetches", "no careers"],
)
def test_replay_and_restart_report_every_run(
    spark, tmp_path, saved, fetches, pending, complete
):
    inputs = Tables.write(tmp_path / "in", saved_careers=saved, player_fetches=fetches)
    output = OutputFolder(spark, tmp_path / "out")
    for _ in range(2):
        result_df = resume.resume_across_crawls(spark, inputs.dir, output.location)
        assert_same_rows(result_df, slow_enrichment.resume_across_crawls(inputs))
        assert_same_rows(
            output.table("pending_after_run").read(), enumerate(pending, 1)
        )
    snapshots = [output.table(f"careers_run_{run_no}").newest() for run_no in (1, 2, 3)]
    assert [snapshot.facts["complete"] for snapshot in snapshots] == complete


def test_plans_runs_once_and_scans_each_snapshot_once(spark, tmp_path, scans):
    inputs = Tables.write(tmp_path, saved_careers=SAVED_CAREERS, player_fetches=FETCHES)
    resume.resume_across_crawls(spark, inputs.dir)
    table_names = ["saved_careers", "careers_run_1", "careers_run_2", "careers_run_3"]
    career_scans = [scan for scan in scans if "career_av" in scan]
    assert [sum(name in scan for scan in career_scans) for name in table_names] == [
        2,
        1,
        1,
        0,
    ]
    assert sum("player_fetches" in scan and "status" in scan for scan in scans) == 1


def test_skips_later_pages_for_completed_players(spark, tmp_path):
    inputs = Tables.write(
        tmp_path / "in", saved_careers=SAVED_CAREERS, player_fetches=FETCHES
    )
    output = OutputFolder(spark, tmp_path / "out")
    resume.resume_across_crawls(spark, inputs.dir, output.location)
    progress_table = output.table("progress/av_and_games")
    processed_rows = progress_table.read(list(progress_table.versions())).collect()
    assert sorted(row.fetch_id - FIRST_ID for row in processed_rows) == [1, 4, 5, 7]


def test_each_run_uses_its_own_fetches_regardless_of_cutoff_order(spark, tmp_path):
    players = ["undated", "refused later", "copied", None]
    fetches = [
        make_fetch(1, "undated", VALID_PAGE) | {"fetched_at": None},
        make_fetch(2, "refused later", VALID_PAGE),
        make_fetch(3, "refused later", status=404, after_s=SECOND_CRAWL),
        *[make_fetch(4, "copied", status=None, error="timed out")] * 2,
        make_fetch(5, "no address", VALID_PAGE) | {"url": None},
    ]
    saved_careers = [entry(number, player) for number, player in enumerate(players)]
    inputs = Tables.write(tmp_path, saved_careers=saved_careers, player_fetches=fetches)
    result_df = resume.resume_across_crawls(
        spark, inputs.dir, crawl_ends=resume.CRAWL_CUTOFFS[::-1]
    )
    assert [(row.note, row.done_in) for row in sorted(result_df.collect())] == [
        ("Success", 3),
        ("Success", 2),
        ("timed out", None),
        ("Request failed", None),
    ]
