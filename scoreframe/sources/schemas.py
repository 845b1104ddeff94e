"""Schema definitions for the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()


def schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_ROSTER_FIELDS = {
    "entry_id": BIGINT,
    "league_id": BIGINT,
    "draft_year": INT,
    "player": TEXT,
    "player_id": TEXT,
    "college": TEXT,
    "pick": INT,
    "draft_round": INT,
    "team": TEXT,
}

# Career statistics. The working table stores them as strings so that jobs can pass through
# unmodified values verbatim.
TOTAL_COLUMNS = (
    "career_av",
    "games_played",
    "receptions",
    "receiving_yards",
    "receiving_tds",
)
RATE_COLUMNS = ("rec_per_game", "yards_per_game", "td_per_game")
STAT_COLUMNS = (*TOTAL_COLUMNS, *RATE_COLUMNS, "pro_bowls", "all_pros")

# All columns populated by enrichment.
RESULT_COLUMNS = (*STAT_COLUMNS, "opoy", "successful", "note")

_TRAIT_FIELDS = {
    "age": DOUBLE,
    "height_in": DOUBLE,
    "weight_lb": INT,
    "forty_s": DOUBLE,
    "vertical_in": DOUBLE,
    "college_games": INT,
    "college_rec": INT,
    "college_yds": INT,
    "college_td": INT,
}
TRAIT_COLUMNS = tuple(_TRAIT_FIELDS)

# The incoming draft class, which has no career data yet.
CURRENT_CLASS = 2025

SEASON_NUMERIC_COLUMNS = ("g", "rec", "rec_yds", "rec_td", "rush_yds", "rush_td", "av")
SEASON_TEXT_COLUMNS = (
    "season",
    "age",
    "team",
    "pos",
    *SEASON_NUMERIC_COLUMNS,
    "awards",
)
_SEASON_FEED_SCHEMA = schema(
    capture_id=BIGINT,
    row_idx=INT,
    player_id=TEXT,
    captured_at=TIMESTAMP,
    **dict.fromkeys(SEASON_TEXT_COLUMNS, TEXT),
)

SCHEMAS = {
    "player_fetches": schema(
        fetch_id=BIGINT,
        crawl_id=BIGINT,
        url=TEXT,
        attempt=INT,
        fetched_at=TIMESTAMP,
        status=INT,
        error=TEXT,
        html=TEXT,
    ),
    "draft_pages": schema(
        listing_id=BIGINT,
        league_id=BIGINT,
        draft_year=INT,
        url=TEXT,
        fetched_at=TIMESTAMP,
        status=INT,
        html=TEXT,
    ),
    "roster": schema(**_ROSTER_FIELDS),
    "saved_careers": schema(
        **_ROSTER_FIELDS,
        **dict.fromkeys(STAT_COLUMNS, TEXT),
        opoy=BOOLEAN,
        awards=TEXT,
        successful=BOOLEAN,
        note=TEXT,
    ),
    "backup_careers": schema(
        **_ROSTER_FIELDS, career_av=TEXT, games_played=TEXT, note=TEXT
    ),
    "season_rows": _SEASON_FEED_SCHEMA,
    "rookie_rows": _SEASON_FEED_SCHEMA,
    "stat_updates": schema(
        update_id=BIGINT,
        player_id=TEXT,
        scraped_at=TIMESTAMP,
        rate_limited=BOOLEAN,
        stats=ArrayType(schema(stat=TEXT, val=TEXT)),
    ),
    "fantasy_seasons": schema(
        record_id=BIGINT,
        league_id=BIGINT,
        season=INT,
        player_id=TEXT,
        pos=TEXT,
        points=DOUBLE,
    ),
    "prospects": schema(entry_id=BIGINT, **_TRAIT_FIELDS),
    "csv_lines": schema(file_id=BIGINT, line_no=INT, file_name=TEXT, line=TEXT),
    "score_terms": schema(
        term_id=BIGINT,
        scorecard=TEXT,
        metric=TEXT,
        threshold=DOUBLE,
        cap=DOUBLE,
        weight=DOUBLE,
    ),
}

# Maps lowercased legacy CSV headers to their current column names, where the two differ.
LEGACY_HEADERS = {
    "year": "draft_year",
    "round": "draft_round",
    "career_yards": "receiving_yards",
    "career_tds": "receiving_tds",
    "rec/game": "rec_per_game",
    "yards/game": "yards_per_game",
    "td/game": "td_per_game",
}
