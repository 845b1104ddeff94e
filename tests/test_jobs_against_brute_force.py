"""Test every HTML or CSV parsing job against its row-by-row reference of the same name."""

import pytest

from scoreframe.plans import (
    archives,
    drafts,
    enrich,
    page_figures,
    page_tables,
    page_text,
    probes,
    reports,
    resume,
    scoring,
)
from scoreframe.streaming import careers
from tests.brute_force import (
    archives as slow_archives,
    drafts as slow_drafts,
    enrichment as slow_enrichment,
    pages as slow_pages,
    reports as slow_reports,
)
from tests.brute_force.dom import parse
from tests.support import assert_same_rows

PAGE_JOBS = [
    page_figures.footer_games_fallback,
    page_figures.footer_vs_season_sum,
    page_figures.hidden_footer_totals,
    page_figures.hidden_year_tables_sum,
    page_figures.page_career_summary,
    page_figures.value_table_and_last_row,
    page_tables.page_cells,
    page_tables.season_table_extract,
    page_tables.season_table_preview,
    page_tables.table_headers_flatten,
    page_tables.table_inventory,
    page_text.comment_dump,
    page_text.comment_marker_search,
    page_text.comment_summary,
    page_text.honours_three_readings,
    page_text.meta_label_facts,
    page_text.meta_pattern_facts,
]

TABLE_JOBS = {
    archives.csv_archive_load: slow_archives,
    archives.csv_file_audit: slow_archives,
    archives.csv_first_look: slow_archives,
    drafts.draft_roster_build: slow_drafts,
    drafts.draft_roster_recover_hidden: slow_drafts,
    drafts.draft_to_scores: slow_drafts,
    drafts.draft_year_coverage: slow_drafts,
    drafts.roster_extend: slow_drafts,
    enrich.career_enrich_batch: slow_enrichment,
    enrich.footer_meta_merge: slow_enrichment,
    enrich.footer_snap_merge: slow_enrichment,
    enrich.footer_totals_merge: slow_enrichment,
    enrich.name_key_enrich: slow_enrichment,
    enrich.strict_label_from_pages: slow_enrichment,
    page_tables.extraction_source_yield: slow_enrichment,
    page_tables.layout_drift: slow_enrichment,
    page_tables.season_feed_build: slow_enrichment,
    probes.player_probe: slow_reports,
    reports.pages_to_success_criteria: slow_reports,
    resume.career_resume_retry: slow_enrichment,
    resume.career_resume_skip_limited: slow_enrichment,
    resume.career_resume_stop_on_limit: slow_enrichment,
    resume.fallback_table_resume: slow_enrichment,
    resume.full_enrich_patch: slow_enrichment,
    resume.full_enrich_rebuild: slow_enrichment,
    resume.honours_resume_hidden_table: slow_enrichment,
    resume.resume_across_crawls: slow_enrichment,
    scoring.success_score_run: slow_enrichment,
    careers.stream_page_enrich: slow_enrichment,
}


@pytest.mark.parametrize("job", PAGE_JOBS)
def test_page_job_matches_reference(spark, tables, job):
    reference_fn = getattr(slow_pages, job.__name__)
    pages = [
        fetch
        for fetch in tables.rows("player_fetches")
        if slow_enrichment.kind(fetch) == "page"
    ]
    expected = [
        (page["fetch_id"], *row)
        for page in pages
        for row in reference_fn(parse(page["html"]))
    ]
    assert_same_rows(job(spark, tables.dir), expected)


@pytest.mark.parametrize("job", TABLE_JOBS)
def test_table_job_matches_reference(spark, tables, job):
    expected = getattr(TABLE_JOBS[job], job.__name__)(tables)
    assert_same_rows(job(spark, tables.dir), expected)
