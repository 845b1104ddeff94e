"""Reference implementations of the roster enrichment jobs. Each job function yields its output rows."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from tests.brute_force import pages
from tests.brute_force.dom import SEASON_TABLE, parse
from tests.brute_force.values import (
    parse_cell_number,
    first,
    get_or_none,
    is_missing,
    number,
    extract_int,
    to_float,
    to_int,
    trim,
)

AV_AND_GAMES = {"career_av": "AV", "games_played": "G"}
BASIC_COLUMNS = [*AV_AND_GAMES, "note"]
HONOUR_COLUMNS = ["pro_bowls", "all_pros", "opoy"]


def kind(fetch):
    if fetch is None:
        return "refused"
    if fetch["status"] in (None, 429):
        return "limited" if fetch["status"] else "broken"
    return "page" if fetch["status"] < 400 else "refused"


class Site:
    def __init__(self, tables, before=datetime.max):
        self.history = defaultdict(list)
        fetches = tables.rows("player_fetches")
        for fetch in sorted(fetches, key=lambda f: (f["fetched_at"], f["fetch_id"])):
            if fetch["fetched_at"] < before:
                self.history[fetch["url"]].append(fetch)

    def fetches(self, key):
        url = key is not None and f"https://stats.example/players/{key[:1]}/{key}.htm"
        return self.history.get(url, [])

    def response(self, key):
        return first(self.fetches(key)[::-1])

    def page(self, key):
        return (
            parse(self.response(key)["html"])
            if kind(self.response(key)) == "page"
            else None
        )


def sort_by_roster_order(rows):
    return sorted(
        rows,
        key=lambda r: (r["draft_year"], r["pick"] is None, r["pick"], r["entry_id"]),
    )


def report_values(row, columns):
    def get_typed_value(name):
        if name in pages.RATE_COLUMNS:
            return to_float(number(row.get(name)))
        is_count = name in (*pages.TOTAL_COLUMNS, "pro_bowls", "all_pros")
        needs_cast = is_count and isinstance(row.get(name), str)
        return to_int(number(row[name])) if needs_cast else row.get(name)

    return map(get_typed_value, columns)


def failure_result(fetch):
    return {"note": fetch["error"] if kind(fetch) == "broken" else "Request failed"}


def sum_season_columns(table, columns, empty=None, no_data=None, fold=str):
    if not table:
        return {"note": "Table not found"}
    if table.position("Season", fold) is None:
        return {"note": "No Season column"}
    totals = {
        name: table.total(column, empty, fold) for name, column in columns.items()
    }
    if no_data and totals["career_av"] is None and totals["games_played"] is None:
        return {"note": no_data}
    return totals | {"note": "Success"}


def basic_result(fetch):
    if kind(fetch) != "page":
        return failure_result(fetch)
    return sum_season_columns(
        parse(fetch["html"]).table("visible"), AV_AND_GAMES, empty=0
    )


def full_result(fetch):
    if kind(fetch) == "broken":
        return {"note": "Request error: " + (fetch["error"] or "")}
    return (
        pages.summarize_career(parse(fetch["html"]))
        if kind(fetch) == "page"
        else failure_result(fetch)
    )


def until_limit(tables, only_pending):
    """Yield ``(row, response)`` for each saved row in roster order.

    The response is False for rows excluded by ``only_pending`` and for all rows once the job hits
    a rate limit.
    """
    site, rate_limited = Site(tables), False
    for row in sort_by_roster_order(tables.rows("saved_careers")):
        needs_fetch = is_missing(row["career_av"]) or not only_pending
        fetch = site.response(row["player_id"])
        rate_limited = rate_limited or (needs_fetch and kind(fetch) == "limited")
        yield row, needs_fetch and not rate_limited and fetch


def resume_pending_rows(tables, extract_stats):
    for row, fetch in until_limit(tables, only_pending=True):
        if fetch is False:
            yield row, False, row
        else:
            yield row, True, (
                extract_stats(parse(fetch["html"]))
                if kind(fetch) == "page"
                else failure_result(fetch)
            )


def roster_pages(tables):
    site = Site(tables)
    return [
        (row, site.page(row["player_id"]) or parse("")) for row in tables.rows("roster")
    ]


def career_enrich_batch(tables):
    site = Site(tables)
    for row in tables.rows("roster"):
        result = basic_result(site.response(row["player_id"]))
        yield row["entry_id"], row["player_id"], row["draft_year"], *report_values(
            result, BASIC_COLUMNS
        )


def guessed_id(name):
    name = trim(name or "")
    parts = (
        name.split(",") if "," in name else [w for w in name.split(" ") if w][:2][::-1]
    )
    parts = [re.sub("[^A-Za-z]", "", part) for part in parts]
    return f"{parts[0][:4]}{parts[1][:2]}00" if len(parts) == 2 and all(parts) else None


def name_key_enrich(tables):
    site = Site(tables)
    for row in tables.rows("roster"):
        key = guessed_id(row["player"])
        page = site.page(key) or parse("")
        meta_text = page.meta.text() if page.meta else ""
        year_cells = [
            th
            for th in page.root.all("th")
            if th.attributes.get("data-stat") == "year_id"
        ]
        years = {th.text() for th in year_cells if re.fullmatch("[0-9]+", th.text())}
        meta_stats = (
            extract_int(rf"{label}\b.*?([0-9]+)", meta_text) for label in ("G", "AV")
        )
        footer_stats = map(page.footer_whole, ("rec_yds", "rec_td"))
        yield row["entry_id"], key, *meta_stats, *footer_stats, len(years) or None


def strict_label_from_pages(tables):
    site = Site(tables)
    for key in {row["player_id"] for row in tables.rows("roster")} - {None}:
        if page := site.page(key):
            record = pages.totals_and_rates(page, None)
            note = "Parsed by index-aware logic + per-game success check"
            yield key, *record.values(), pages.meets_rate_thresholds(
                record, (5, 65, 0.4)
            ), note
        else:
            yield key, *[None] * 9, "Request failed"


def footer_totals_merge(tables):
    for row, page in roster_pages(tables):
        yield row["entry_id"], row["player_id"], page.footer_whole(
            "av"
        ), page.footer_whole("g")


def footer_meta_merge(tables):
    for row, page in roster_pages(tables):
        label = page.meta and first(
            s for s in page.meta.all("strong") if s.text() == "Games"
        )
        games = pages.text_node_value(label and label.parent.children[-1])
        yield row["entry_id"], row["player_id"], page.footer_whole("av"), games


def footer_snap_merge(tables):
    for row, page in roster_pages(tables):
        games = page.footer_whole("g", table_id="snap_counts")
        yield row["entry_id"], row["player_id"], page.footer_whole("av"), games


def extraction_source_yield(tables):
    site = Site(tables)
    flags_by_year = defaultdict(list)
    for row in tables.rows("roster"):
        source_flags = [True] + [False] * 7
        if page := site.page(row["player_id"]):
            visible_table = page.table("visible")
            source_flags = [
                True,
                True,
                visible_table,
                page.table("hidden"),
                page.container_table(),
            ]
            source_flags += [
                visible_table and visible_table.footer,
                page.meta,
                not page.table(),
            ]
        flags_by_year[row["draft_year"]].append(map(bool, source_flags))
    for year, flags in flags_by_year.items():
        yield year, *map(sum, zip(*flags))


def season_feed_build(tables):
    for fetch in tables.rows("player_fetches"):
        url_match = re.fullmatch(
            r"https://stats\.example/players/(.?)/([^/]*)\.htm", fetch["url"]
        )
        is_player_page = (
            url_match and url_match[1] == url_match[2][:1] and kind(fetch) == "page"
        )
        table = is_player_page and parse(fetch["html"]).table()
        rows = [row for row in table.rows if row.section != "thead"] if table else []
        for row_idx, row in enumerate(rows):
            season_info = row.text("year_id", ["th"]), *map(
                row.text, ("age", "team", "pos")
            )
            raw_stats = map(
                row.text, "g rec rec_yds rec_td rush_yds rush_td av".split()
            )
            stats = [text and text.replace(",", "") for text in raw_stats]
            capture_info = fetch["fetch_id"], row_idx, url_match[2], fetch["fetched_at"]
            yield *capture_info, *season_info, *stats, row.text("awards")


def layout_drift(tables):
    urls_by_week_layout = defaultdict(list)
    weekly_counts = Counter()
    for fetch in tables.rows("player_fetches"):
        if kind(fetch) == "page":
            table = parse(fetch["html"]).table()
            day = fetch["fetched_at"].date()
            week = day - timedelta(days=day.weekday())
            layout = "|".join(table.columns) if table and table.columns else "(none)"
            urls_by_week_layout[week, layout].append(fetch["url"])
            weekly_counts[week] += 1
    for (week, layout), urls in urls_by_week_layout.items():
        is_new = not any(
            (earlier, layout) in urls_by_week_layout
            for earlier in weekly_counts
            if earlier < week
        )
        yield week, layout, len(urls), len(set(urls)), len(urls) / weekly_counts[
            week
        ], is_new


def career_resume_retry(tables):
    site = Site(tables)
    for row in tables.rows("saved_careers"):
        result, fetches = row, site.fetches(row["player_id"])
        if is_missing(row["career_av"]):
            result = {"note": "Max retries failed" if fetches else "Request failed"}
            attempts = [f for f in fetches if f["crawl_id"] == fetches[-1]["crawl_id"]]
            for fetch in sorted(attempts, key=lambda f: (f["attempt"], f["fetch_id"])):
                is_usable = 1 <= fetch["attempt"] <= 3 and kind(fetch) in (
                    "page",
                    "refused",
                )
                if is_usable and basic_result(fetch)["note"] != "No Season column":
                    result = basic_result(fetch) | {"attempt": fetch["attempt"]}
                    break
        yield row["entry_id"], row["player_id"], *report_values(
            result, [*BASIC_COLUMNS, "attempt"]
        )


def enrich_unless_rate_limited(site, row):
    fetch = site.response(row["player_id"])
    if isinstance(row["career_av"], int) or not is_missing(row["career_av"]):
        return row | {"action": "done"}
    if kind(fetch) == "limited":
        return row | {"action": "skipped"}
    return (
        row | dict.fromkeys(BASIC_COLUMNS) | basic_result(fetch) | {"action": "updated"}
    )


def career_resume_skip_limited(tables):
    site = Site(tables)
    for row in tables.rows("saved_careers"):
        yield tuple(
            report_values(
                enrich_unless_rate_limited(site, row),
                ["entry_id", "player_id", "action", *BASIC_COLUMNS],
            )
        )


def resume_across_crawls(tables):
    sites = [
        Site(tables, datetime(2025, 5, 21)),
        Site(tables, datetime(2025, 6, 10)),
        Site(tables),
    ]
    for row in tables.rows("saved_careers"):
        completed_run_no = None if is_missing(row["career_av"]) else 0
        for run_no, site in enumerate(sites, 1):
            row = enrich_unless_rate_limited(site, row)
            if row["action"] == "updated" and row["career_av"] is not None:
                completed_run_no = run_no
        yield row["entry_id"], *report_values(row, BASIC_COLUMNS), completed_run_no


def career_resume_stop_on_limit(tables):
    def extract_stats(page):
        no_data = "No valid data (e.g. opt out, suspension)"
        return sum_season_columns(page.table("visible"), AV_AND_GAMES, no_data=no_data)

    rows = list(resume_pending_rows(tables, extract_stats))
    is_complete = all(
        updated or not is_missing(row["career_av"]) for row, updated, _ in rows
    )
    for row, updated, result in rows:
        action = (
            "updated"
            if updated
            else "waiting" if is_missing(row["career_av"]) else "done"
        )
        yield row["entry_id"], row["player_id"], action, *report_values(
            result, BASIC_COLUMNS
        ), is_complete


def honours_resume_hidden_table(tables):
    columns = AV_AND_GAMES | {"receiving_yards": "Yds", "receiving_tds": "TD"}

    def extract_stats(page):
        no_data = "No valid data (opt out/suspension?)"
        totals = sum_season_columns(
            page.container_table(), columns, no_data=no_data, fold=str.lower
        )
        missing_season_column = totals["note"] == "No Season column"
        return (
            totals
            if missing_season_column
            else totals | pages.honours(page.recognition())
        )

    for row, updated, result in resume_pending_rows(tables, extract_stats):
        yield row["entry_id"], updated, *report_values(
            result, [*columns, *HONOUR_COLUMNS, "note"]
        )


def fallback_table_resume(tables):
    def extract_stats(page):
        totals = sum_season_columns(
            page.table(), AV_AND_GAMES, no_data="none", fold=str.lower
        )
        note = "Success" if totals["note"] == "Success" else "No valid data"
        return (
            totals | pages.honours(page.recognition(), fold=str.lower) | {"note": note}
        )

    for row, updated, result in resume_pending_rows(tables, extract_stats):
        yield row["entry_id"], updated, *report_values(
            result, [*AV_AND_GAMES, *HONOUR_COLUMNS, "note"]
        )


def full_enrich_patch(tables):
    for row, fetch in until_limit(tables, only_pending=False):
        result = {} if fetch is False else full_result(fetch)
        action = "replaced" if result.get("note") == "Parsed" else "waiting"
        if result and action != "replaced":
            action = "note_only"
            result = {"note": result["note"]}
        yield row["entry_id"], row["player_id"], action, *report_values(
            row | result, pages.RESULT_COLUMNS
        )


def full_enrich_rebuild(tables):
    for row, fetch in until_limit(tables, only_pending=False):
        result = {} if fetch is False else full_result(fetch)
        yield row["entry_id"], row["player_id"], bool(result), *report_values(
            result, pages.RESULT_COLUMNS
        )


def yard_seasons(page):
    comment_no = first(
        i for i, text in enumerate(page.comments, 1) if SEASON_TABLE in text
    )
    table = first(
        t for t in page.tables if (t.comment_no, t.id) == (comment_no, SEASON_TABLE)
    )
    yards = (
        [get_or_none(row, table.position("Yds")) for row in table.year_rows()]
        if table
        else []
    )
    return sum((parse_cell_number(text) or 0) >= 1000 for text in yards)


def success_score_run(tables):
    for row, fetch in until_limit(tables, only_pending=False):
        if fetch is False:
            break
        av, games = (to_int(number(row[name])) or 0 for name in AV_AND_GAMES)
        awards = row["awards"] or ""
        thousand_yard_seasons = (
            yard_seasons(parse(fetch["html"])) if kind(fetch) == "page" else 0
        )
        seasons = games and max(round(games / 16), 1)
        # (value, weight, threshold) for each metric.
        metrics = [
            (av, 1.5, 40),
            (games, 0.4, 65),
            (seasons, 5, 5),
            (len(re.findall("AP-[12]", awards)), 15, 1),
            (awards.count("PB"), 8, 2),
            (thousand_yard_seasons >= 2, 10, 1),
        ]
        score = sum(value * weight for value, weight, _ in metrics) + 15 * (
            "OPoY" in awards
        )
        thresholds_met = sum(value >= threshold for value, _, threshold in metrics)
        yield row["entry_id"], thousand_yard_seasons, seasons, score, int(
            thresholds_met >= 2
        )


def stream_page_enrich(tables):
    site = Site(tables)
    for key in {row["player_id"] for row in tables.rows("roster")}:
        if fetch := first(f for f in site.fetches(key)[::-1] if kind(f) == "page"):
            result = sum_season_columns(
                parse(fetch["html"]).table(), AV_AND_GAMES, no_data="No valid data"
            )
            result["note"] = result["note"].replace("No Season column", "No valid data")
            yield key, fetch["fetch_id"], fetch["fetched_at"], *report_values(
                result, BASIC_COLUMNS
            )
