"""Reference implementations of the draft page jobs. Each job function yields its output rows."""

from collections import defaultdict

from tests.brute_force.dom import parse
from tests.brute_force.enrichment import Site, full_result, kind
from tests.brute_force.values import first

YEARS = range(2013, 2023)

# Weight of each metric in the performance score.
SCORE_WEIGHTS = {
    "rec_per_game": 2,
    "yards_per_game": 0.3,
    "td_per_game": 20,
    "career_av": 0.125,
    "pro_bowls": 2,
    "all_pros": 5 / 3,
}


def group_listings_by_draft(tables):
    drafts = defaultdict(list)
    listings = tables.rows("draft_pages")
    for listing in sorted(
        listings, key=lambda row: (row["fetched_at"], row["listing_id"])
    )[::-1]:
        if listing["draft_year"] in YEARS:
            drafts[listing["league_id"], listing["draft_year"]].append(listing)
    return drafts


def draft_table(listing, origin=None):
    return (
        parse(listing["html"]).table(origin, "drafts")
        if kind(listing) == "page"
        else None
    )


def player_key(row, tags=("td",)):
    cell = row.cell("player", tags)
    return (cell and cell.attributes.get("data-append-csv")) or None


def receivers(listing):
    table = draft_table(listing, "visible")
    for row_no, row in enumerate(table.body if table else []):
        if row.text("pos") == "WR" and set(row.classes) != {"thead"}:
            player_info = row.text("player"), player_key(row), row.text("college_id")
            yield row_no, *player_info, row.whole("draft_pick"), row.whole(
                "draft_round"
            ), row.text("team")


def draft_roster_build(tables):
    for draft_key, listings in group_listings_by_draft(tables).items():
        for receiver in receivers(listings[0]):
            yield *draft_key, *receiver


def roster_extend(tables):
    roster = [tuple(row.values()) for row in tables.rows("roster")]
    existing_drafts = {row[1:3] for row in roster}
    next_id = max(roster, default=[0])[0] + 1
    new_rows = sorted(
        row for row in draft_roster_build(tables) if row[:2] not in existing_drafts
    )
    return roster + [
        (entry_id, *row[:2], *row[3:]) for entry_id, row in enumerate(new_rows, next_id)
    ]


def draft_year_coverage(tables):
    drafts = group_listings_by_draft(tables)
    for league in {listing["league_id"] for listing in tables.rows("draft_pages")}:
        for year in YEARS:
            outcome, receiver_rows = "not fetched", []
            if latest := first(drafts[league, year]):
                table = draft_table(latest)
                receiver_rows = list(receivers(latest))
                outcome = {
                    None: "no table",
                    "visible": "read",
                }.get(table and table.origin, "hidden")
                outcome = outcome if kind(latest) == "page" else "failed"
            yield league, year, len(drafts[league, year]), outcome, len(receiver_rows)


def draft_roster_recover_hidden(tables):
    tags = ("td", "th")
    for draft_key, listings in group_listings_by_draft(tables).items():
        listing = first(filter(draft_table, listings))
        seen = set()
        table = listing and draft_table(listing)
        for row_no, row in enumerate(table.body if table else []):
            pick_and_round = row.whole("draft_pick", tags), row.whole(
                "draft_round", tags
            )
            values = row.text("player", tags), player_key(row, tags), *pick_and_round
            if (
                row.text("pos", tags) == "WR"
                and "thead" not in row.classes
                and values not in seen
            ):
                seen.add(values)
                yield *draft_key, row_no, listing["listing_id"], table.origin, *values


def draft_to_scores(tables):
    site = Site(tables)
    for league, year, row_no, _, key, _, pick, _, _ in draft_roster_build(tables):
        result = (
            {}
            if kind(site.response(key)) == "limited"
            else full_result(site.response(key))
        )
        score = float(
            sum(
                weight * (result.get(name) or 0)
                for name, weight in SCORE_WEIGHTS.items()
            )
        )
        result_values = map(
            result.get, ("career_av", "games_played", "successful", "note")
        )
        yield league, year, row_no, key, pick, *result_values, score
