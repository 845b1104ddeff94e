"""Fuzz generated tables with nulls, ties, conflicts and duplicates, within their constraints.

All text corruption is synthetic and exists only for the tests.
"""

from random import Random

# Key columns of each table; values in all other columns may repeat.
KEY_COLUMNS = {
    "season_rows": ("capture_id", "row_idx"),
    "csv_lines": ("file_id", "line_no"),
}
TABLES_ALLOWING_DUPLICATES = ("season_rows", "stat_updates", "fantasy_seasons")

# Non-nullable columns other than the key.
ENTRY_COLUMNS = ("league_id", "draft_year")
NON_NULL_COLUMNS = {
    "player_fetches": ("attempt", "crawl_id", "fetched_at", "url"),
    "draft_pages": (*ENTRY_COLUMNS, "fetched_at", "url"),
    "roster": ENTRY_COLUMNS,
    "saved_careers": ENTRY_COLUMNS,
    "backup_careers": ENTRY_COLUMNS,
    "season_rows": ("captured_at", "player_id"),
    "stat_updates": ("rate_limited", "scraped_at"),
    "fantasy_seasons": ("league_id", "season"),
    "prospects": (),
    "csv_lines": ("file_name", "line"),
    "score_terms": ("metric", "scorecard", "weight"),
}


def fuzz_rows(table: str, rows: list[dict], rng: Random) -> list[dict]:
    """Randomly inject nulls, skewed values, truncated text and duplicate rows."""
    key_columns = KEY_COLUMNS.get(table, list(rows[0])[:1])
    sampled_rows = rng.sample(rows, 4)

    def fuzz_value(column, value):
        random_draw = rng.random()
        if column in key_columns or random_draw < 0.7:
            return value
        if random_draw < 0.8 and column not in NON_NULL_COLUMNS[table]:
            return None
        if random_draw < 0.9 and value and column == "html":
            return truncate_at_tag_boundary(value, rng.randrange(len(value)))
        if random_draw < 0.9 and value and column == "line":
            return value[: rng.randrange(len(value))]
        return rng.choice(sampled_rows)[column]

    # Rows that share a key must remain exact duplicates, so deduplicate before fuzzing.
    unique_rows = {
        tuple(row[column] for column in key_columns): row for row in rows
    }.values()
    rows = [
        {column: fuzz_value(column, value) for column, value in row.items()}
        for row in unique_rows
    ]
    if table in TABLES_ALLOWING_DUPLICATES:
        rows += rng.choices(rows[:50], k=len(rows) // 2)
    rng.shuffle(rows)
    return rows


def truncate_at_tag_boundary(html: str, max_length: int) -> str:
    """Truncate HTML to at most `max_length` characters, at a tag boundary outside any comment."""
    prefix = html[: html.rfind(">", 0, max_length) + 1]
    return (
        prefix[: prefix.rfind("<!--")]
        if prefix.rfind("<!--") > prefix.rfind("-->")
        else prefix
    )
