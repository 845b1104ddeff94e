"""Row-by-row reference implementations of the page-to-report pipelines and the player probe."""

from collections import defaultdict
from fractions import Fraction

from tests.brute_force import pages
from tests.brute_force.enrichment import Site, kind
from tests.brute_force.values import parse_cell_number, first, get_or_none


def player_probe(tables):
    site = Site(tables)
    for player_id in {row["player_id"] for row in tables.rows("roster")} - {None}:
        fetch, page = site.response(player_id), site.page(player_id)
        page_fields = [None] * 11
        if page:
            seasons = page.table("visible")
            stats = [
                *(seasons and seasons.total(column) for column in ("AV", "G")),
                *(page.footer_whole(stat) for stat in ("av", "g")),
                *first(pages.meta_pattern_facts(page))[:2],
                *(page.footer_whole(stat, "hidden", "value") for stat in ("av", "g")),
            ]
            max_distinct = max(len(set(stats[start::2]) - {None}) for start in (0, 1))
            named_tables = [table for table in page.tables if table.id]
            ids = [
                [t.id for t in named_tables if t.origin == origin]
                for origin in ("visible", "hidden")
            ]
            page_fields = [
                *ids,
                *stats,
                ("nothing", "consistent", "differs")[min(max_distinct, 2)],
            ]
        yield player_id, fetch and fetch["fetch_id"], kind(fetch), *page_fields


def fantasy_points(table):
    weights = {
        "rec": "0.5",
        "rec_yds": "0.1",
        "rush_yds": "0.1",
        "rec_td": 6,
        "rush_td": 6,
    }
    points = {}
    year_rows = table.year_rows() if table else []
    for row in table.rows if year_rows else ():
        if row.section != "thead" and row.spread() in year_rows:
            stats = {
                stat: Fraction(parse_cell_number(row.text(stat)) or 0)
                for stat in weights
            }
            terms = (Fraction(weight) * stats[stat] for stat, weight in weights.items())
            points.setdefault(
                get_or_none(row.spread(), table.position("Season")), sum(terms)
            )
    return points


def pages_to_success_criteria(tables):
    site = Site(tables)
    roster = tables.rows("roster")
    leagues = defaultdict(dict)
    for row in roster:
        if page := site.page(row["player_id"]):
            leagues[row["league_id"]][row["player_id"]] = fantasy_points(page.table())
    for row in roster:
        if not (page := site.page(row["player_id"])):
            yield row["entry_id"], *[None] * 9
            continue
        league, table = leagues[row["league_id"]], page.table()
        season_points = league[row["player_id"]]
        ranks = [
            sum(other.get(s, p) > p for other in league.values())
            for s, p in season_points.items()
        ]
        metrics = [
            *(table and table.total(column) for column in ("AV", "G")),
            *pages.loose_honours(page).values(),
            sum(rank < 30 for rank in ranks),
            sum(points >= 180 for points in season_points.values()),
        ]
        av, games, pro_bowls, all_pros, opoy, n_top_30, n_high_scoring = filled = [
            value or 0 for value in metrics
        ]
        criteria_met = sum(
            value >= cutoff for value, cutoff in zip(filled, (40, 80, 2, 1, 1, 2, 2))
        )
        score = min(av, 40) + min(games / 2, 40.0) + 5 * min(pro_bowls, 2)
        score += (
            10 * (all_pros >= 1)
            + 10 * opoy
            + 2 * min(n_top_30, 2)
            + 2 * min(n_high_scoring, 2)
        )
        yield row["entry_id"], *metrics, criteria_met, score
