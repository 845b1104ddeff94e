"""Test that parsing memory stays bounded as the page count grows. All pages are synthetic."""

import tracemalloc

import pytest

from scoreframe.markup.document import ALL_ORIGINS
from scoreframe.markup.grid import CELLS, SECTIONS
from scoreframe.markup.scanner import PageScanner
from scoreframe.operators.page_readers import av_and_games
from scoreframe.plans import drafts, resume, scoring
from tests.odd_rows import (
    FIRST_ID,
    BASE_TIMESTAMP,
    wrap_in_container,
    entry,
    make_fetch,
    hidden,
    table,
)
from tests.support import Tables, assert_same_rows

MB = 2**20

# The pages total 10 MB, but are few enough for Spark to send in a single batch.
NUMBERS = range(100)
FILLER = f"<p>{'x' * 100_000}</p>"


@pytest.fixture
def little_memory(monkeypatch):
    """Raise MemoryError if a task scans a multi-page batch larger than 4 MB."""
    original_scan = PageScanner.scan

    def scan_with_memory_limit(self, pages):
        if len(pages) > 1 and sum(map(len, pages)) > 4 * MB:
            raise MemoryError(f"{len(pages)} pages at once")
        return original_scan(self, pages)

    monkeypatch.setattr(PageScanner, "scan", scan_with_memory_limit)


def make_draft_table(player):
    return f"<table id=drafts><tr><td data-stat=pos>WR<td data-stat=player>{player}</table>"


def make_listing(listing_id, html):
    return {
        "listing_id": listing_id,
        "league_id": listing_id,
        "draft_year": 2015,
        "url": f"https://stats.example/leagues/{listing_id}/years/2015/draft.htm",
        "fetched_at": BASE_TIMESTAMP,
        "status": 200,
        "html": html + FILLER,
    }


def write_pending_careers(data_dir, pages):
    saved_careers = [entry(n, f"P{n}") for n in range(len(pages))]
    fetches = [make_fetch(n, f"P{n}", html + FILLER) for n, html in enumerate(pages)]
    return Tables.write(
        data_dir, saved_careers=saved_careers, player_fetches=fetches
    ).dir


def test_hidden_draft_recovery_stays_within_memory_limit(
    spark, tmp_path, little_memory
):
    pages = [make_listing(n, hidden(make_draft_table(f"P{n}"))) for n in NUMBERS]
    data_dir = Tables.write(tmp_path, draft_pages=pages).dir
    roster_df = drafts.draft_roster_recover_hidden(spark, data_dir)
    assert_same_rows(
        roster_df.select("listing_id", "origin", "player"),
        [(n, "hidden", f"P{n}") for n in NUMBERS],
    )


def test_preserves_rows_for_oversized_null_and_unreadable_pages(spark, little_memory):
    padding, oversized_entity_page = FILLER * 50, table(
        (2015, "&#" + "9" * 5000 + ";", 1)
    )
    pages = [
        padding + table((2015, 16, 1)),
        None,
        table((2015, 16, 2)),
        oversized_entity_page,
    ]
    pages += [padding + table((2015, 16, 3)), padding + table((2015, 16, 4)), ""]
    pages_df = spark.createDataFrame(
        list(enumerate(pages)), "id int, html string"
    ).coalesce(1)
    totals_df = av_and_games(pages_df).select("id", "career_av")
    assert_same_rows(totals_df, enumerate([1, None, 2, None, 3, 4, None]))


def test_roster_extend_stays_within_memory_limit(spark, tmp_path, little_memory):
    pages = [make_listing(n, make_draft_table(f"P{n}")) for n in NUMBERS]
    data_dir = Tables.write(
        tmp_path, draft_pages=pages, roster=[entry(0, player="Known")]
    ).dir
    roster_df = drafts.roster_extend(spark, data_dir)
    new_entries = [(FIRST_ID + 1 + n, f"P{n}") for n in NUMBERS]
    assert_same_rows(
        roster_df.select("entry_id", "player"), [(FIRST_ID, "Known"), *new_entries]
    )


@pytest.mark.parametrize(
    "page", ["<table><tr><td>{}</table>", "<table title={}></table>"]
)
def test_scanner_does_not_retain_large_cells_or_attributes(page):
    scanner = PageScanner(None, ALL_ORIGINS, SECTIONS, CELLS, False, None)
    scanner.scan([page])
    tracemalloc.start()
    try:
        for n in NUMBERS:
            scanner.scan([page.format(f"{n}{'x' * 100_000}")])
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < MB


def test_career_resume_stays_within_memory_limit(spark, tmp_path, little_memory):
    data_dir = write_pending_careers(tmp_path, [table((2015, 16, n)) for n in NUMBERS])
    careers_df = resume.career_resume_stop_on_limit(spark, data_dir)
    assert_same_rows(
        careers_df,
        [(FIRST_ID + n, f"P{n}", "updated", n, 16, "Success", True) for n in NUMBERS],
    )


def test_honours_resume_stays_within_memory_limit(spark, tmp_path, little_memory):
    pages = [
        wrap_in_container(hidden(table((2015, 16, n))))
        + hidden(f"Recognition {n}x Pro Bowl")
        for n in NUMBERS
    ]
    careers_df = resume.honours_resume_hidden_table(
        spark, write_pending_careers(tmp_path, pages)
    )
    assert_same_rows(
        careers_df.select("entry_id", "career_av", "pro_bowls", "note"),
        [(FIRST_ID + n, n, n, "Success") for n in NUMBERS],
    )


def test_career_scoring_stays_within_memory_limit(spark, tmp_path, little_memory):
    pages = [
        hidden(table(*[(2015, 1000)] * (n % 7), header=("Season", "Yds")))
        for n in NUMBERS
    ]
    scores_df = scoring.success_score_run(spark, write_pending_careers(tmp_path, pages))
    assert_same_rows(
        scores_df.select("entry_id", "yard_seasons"),
        [(FIRST_ID + n, n % 7) for n in NUMBERS],
    )
