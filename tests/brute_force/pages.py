"""Reference implementations of the per-page jobs. Each job yields the output rows for one page."""

from fractions import Fraction

from tests.brute_force.dom import SEASON_TABLE
from tests.brute_force.values import (
    sum_or_default,
    parse_cell_number,
    first,
    get_or_none,
    extract_int,
    to_int,
    trim,
)

TOTAL_COLUMNS = {
    "career_av": "AV",
    "games_played": "G",
    "receptions": "Rec",
    "receiving_yards": 9,
    "receiving_tds": 11,
}
RATE_COLUMNS = {
    "rec_per_game": "receptions",
    "yards_per_game": "receiving_yards",
    "td_per_game": "receiving_tds",
}
RESULT_COLUMNS = [
    *TOTAL_COLUMNS,
    *RATE_COLUMNS,
    "pro_bowls",
    "all_pros",
    "opoy",
    "successful",
    "note",
]

SEARCHES = {
    "season": lambda text: SEASON_TABLE in text,
    "career": lambda text: "table" in text
    and (SEASON_TABLE in text or "career" in text),
    "totals": lambda text: "tfoot" in text and 'data-stat="av"' in text,
    "value": lambda text: "value" in text,
    "honours": lambda text: "Recognition" in text,
}


def honours(text, separator="x ", fold=str):
    text = fold(text or "")
    return {
        "pro_bowls": extract_int(f"([0-9]+){separator}{fold('Pro Bowl')}", text, 0),
        "all_pros": extract_int(f"([0-9]+){separator}{fold('All-Pro')}", text, 0),
        "opoy": fold("OPOY") in text or fold("Offensive Player of the Year") in text,
    }


def loose_honours(page):
    text = page.recognition() or (page.meta and " ".join(page.meta.pieces()))
    return honours(text, "[-x ]+", str.lower)


def totals_and_rates(page, empty):
    table = page.table("visible")
    stats = {
        name: table and table.total(column, empty)
        for name, column in TOTAL_COLUMNS.items()
    }
    games = stats["games_played"] or 0
    for rate, total in RATE_COLUMNS.items():
        stats[rate] = (
            float(round(Fraction(stats[total] or 0, games), 2)) if games > 0 else None
        )
    return stats


def meets_rate_thresholds(record, thresholds):
    return (
        sum(
            (record[rate] or 0) >= cutoff
            for rate, cutoff in zip(RATE_COLUMNS, thresholds)
        )
        >= 2
    )


def summarize_career(page):
    table = page.table("visible")
    if table and "Season" not in table.columns:
        return dict.fromkeys(RESULT_COLUMNS) | {
            "note": "Request error: No Season column"
        }
    record = totals_and_rates(page, 0) | loose_honours(page) | {"successful": None}
    if record["rec_per_game"] is not None:
        meets_career_criteria = (record["career_av"] or 0) >= 40 or (
            record["pro_bowls"] or 0
        ) >= 2
        record["successful"] = meets_career_criteria or meets_rate_thresholds(
            record, (4.5, 55, 0.3)
        )
    return record | {"note": "Parsed"}


def page_career_summary(page):
    yield tuple(summarize_career(page).values())


def page_cells(page):
    for table in page.tables:
        for row_no, row in enumerate(table.rows):
            for cell_no, cell in enumerate(row.cells):
                location = (
                    table.comment_no,
                    table.table_no,
                    row_no,
                    cell_no,
                    table.id,
                    row.section,
                )
                yield *location, cell.tag, cell.attributes.get("data-stat"), cell.text()


def table_inventory(page):
    for t in page.tables:
        yield t.comment_no, t.table_no, t.id, t.container_id, len(t.body), bool(
            t.footer
        )


def season_table_extract(page):
    table = page.table()
    for row_no, row in enumerate(table.body if table else []):
        if "thead" not in row.classes:
            stats = map(row.whole, ("g", "rec", "rec_yds", "rec_td", "av"))
            season = row.text("year_id", ["th"])
            yield row_no, table.origin, season, row.text("team"), *stats, row.text(
                "awards"
            )


def season_table_preview(page):
    if table := page.table():
        rows = table.data
        yield table.columns if table.head else None, len(rows), rows[:5], rows[-3:]


def table_headers_flatten(page):
    table, seen = page.table(), set()
    for position, label in enumerate(table.columns if table else []):
        groups = table.head[-2].spread() if len(table.head) > 1 else []
        name = label.lower()
        flat_name = f"{name}_{position}" if name in seen else name
        seen.add(name)
        yield position, get_or_none(groups, position) or None, label, flat_name


def hidden_footer_totals(page):
    rules = {"stats": lambda text: 'id="stats"' in text}
    rules |= {name: SEARCHES[name] for name in ("career", "totals")}
    candidates = [
        t for t in page.tables if t.comment_no and t.table_no == 1 and t.footer
    ]
    for rule, predicate in rules.items():
        if t := first(
            t for t in candidates if predicate(page.comments[t.comment_no - 1])
        ):
            yield rule, t.comment_no, t.id, t.footer.whole("av"), t.footer.whole("g")


def footer_games_fallback(page):
    table = page.table("visible")
    if row := table and table.footer:
        texts = [cell.text() for cell in row.cells if cell.tag == "td"]
        digits = first(text for text in texts if text.isascii() and text.isdigit())
        if row.cell("g"):
            yield "named", row.whole("g"), row.whole("av")
        else:
            yield "digits" if digits else "none", to_int(
                parse_cell_number(digits)
            ), row.whole("av")


def value_table_and_last_row(page):
    seasons = page.table("visible")
    if seasons or page.table("hidden", "value"):
        last = seasons and first(
            row for row in seasons.body[::-1] if "thead" not in row.classes
        )
        totals = (page.footer_whole(stat, "hidden", "value") for stat in ("av", "g"))
        yield *totals, last and last.text("year_id", ["th"]), last and last.whole("g")


def hidden_year_tables_sum(page):
    def sum_column(table_id, column):
        result = None
        for comment_no in range(1, len(page.comments) + 1):
            table = first(
                t for t in page.tables if (t.comment_no, t.id) == (comment_no, table_id)
            )
            if table and {"Year", column} <= set(table.columns):
                rows = [
                    row
                    for row in table.data
                    if get_or_none(row, table.position("Year")) != "Career"
                ]
                result = sum_or_default(
                    (
                        parse_cell_number(get_or_none(r, table.position(column)))
                        for r in rows
                    ),
                    0,
                )
        return result

    av = sum_column("av", "AV")
    games = sum_column("games", "G")
    note = "No data found in tables" if av is None and games is None else "Success"
    yield av, games, sum_column("value", "AV"), note


def footer_vs_season_sum(page):
    table = page.table()
    if table and table.footer and "Season" in table.columns:
        for stat in {"G", "Rec", "Yds", "TD", "AV"} & set(table.columns):
            reported = to_int(
                parse_cell_number(
                    get_or_none(table.footer.spread(), table.position(stat))
                )
            )
            computed = table.total(stat)
            diff = None if None in (reported, computed) else reported - computed
            yield stat, reported, computed, diff, {None: "unknown", 0: "equal"}.get(
                diff, "differs"
            )


def comment_dump(page):
    yield from enumerate(map(trim, page.comments), 1)


def comment_summary(page):
    previews = [trim(text)[:1500] for text in page.comments[:5]]
    yield len(page.comments), sum("<table" in text for text in page.comments), previews


def comment_marker_search(page):
    for search, predicate in SEARCHES.items():
        matches = [
            (index, text)
            for index, text in enumerate(page.comments, 1)
            if predicate(text)
        ]
        for index, text in matches:
            yield index, search, index == matches[0][0], trim(text)[:1500]


def meta_label_facts(page):
    for p_no, paragraph in enumerate(page.meta.all("p") if page.meta else [], 1):
        if strong := first(paragraph.all("strong")):
            value = "".join(map(trim, paragraph.pieces())).replace(strong.text(), "")
            yield p_no, strong.text(), trim(value.strip(": ")) or None


def meta_pattern_facts(page):
    if not page.meta:
        yield None, None, "No meta div", None
        return
    text = "\n".join(filter(None, map(trim, page.meta.pieces())))
    av, games = (extract_int(rf"{label}:\s*([0-9]+)", text) for label in ("AV", "G"))
    parents = [
        s.parent
        for s in page.meta.all("strong")
        if "G" in s.text() and "GS" not in s.text()
    ]
    siblings = [
        get_or_none(p.parent.children, p.parent.children.index(p) + 1) for p in parents
    ]
    note = "Data not found in meta" if av is None and games is None else "Success"
    yield av, games, note, text_node_value(first(filter(None, siblings)))


def text_node_value(node):
    return (node and node.tag == "#text" and trim(node.data)) or None


def honours_three_readings(page):
    text = page.recognition()
    source = "comment" if text else "none"
    yield "strict", source, *honours(text).values()
    yield "lower", source, *honours(text, fold=str.lower).values()
    yield "loose", "meta" if page.meta and not text else source, *loose_honours(
        page
    ).values()
