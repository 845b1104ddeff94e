"""Edge-case rows for every input table, to be appended to the generated data.

All players, pages and malformed text are synthetic test data.
"""

from datetime import datetime, timedelta

FIRST_ID = 9_000_000_000
LEAGUE_ID = 900
BASE_TIMESTAMP = datetime(2025, 5, 12, 12)
NAN, INFINITY = float("nan"), float("inf")


def address(player_id):
    return f"https://stats.example/players/{player_id[:1]}/{player_id}.htm"


def row(*cells, tag="td"):
    return "<tr>" + "".join(f"<{tag}>{cell}</{tag}>" for cell in cells) + "</tr>"


def table(
    *rows, header=("Season", "G", "AV"), table_id="receiving_and_rushing", footer=""
):
    head = f"<thead>{row(*header, tag='th')}</thead>" if header else ""
    body = "".join(row(*cells) for cells in rows)
    return f'<table id="{table_id}">{head}<tbody>{body}</tbody><tfoot>{footer}</tfoot></table>'


def hidden(markup):
    return f"<!--{markup}-->"


def wrap_in_container(markup):
    return f'<div id="all_receiving_and_rushing">{markup}</div>'


def meta(markup, after=""):
    return f'<div id="meta">{markup}</div>{after}'


TOTALS_ROW = '<tr><td data-stat="g">1,016</td><td data-stat="av">7.9</td></tr>'
BASIC_HEADERS = ("Year", "AV", "G")
WIDE_HEADERS = ("Season", "G", "AV", "Rec", *"abcde", "Yds", "f", "TD")

PAGES = {
    "null": None,
    "empty": "",
    "tenths": table(
        *[(2010 + n, "1.5", "0.1") for n in range(10)], (2020, "-.75", "1e-30")
    ),
    "huge": table(
        (2015, "999999999", "1e9"), (2016, "999999999", "1e999"), (2017, "5.", "٣")
    ),
    "halves": table(
        (2015, 200, 39, 899, *"abcde", 10999, "f", 61), header=WIDE_HEADERS
    ),
    "negative": table((2015, -3, 50, 9, *"abcde", 9, "f", 9), header=WIDE_HEADERS),
    "ragged": table(
        (2015,), (2016, 1, 2, 3, 4), ("2017*", 9, 9), ("２０１８", 9, 9), (2015, 9, 9)
    ),
    "bare": table(),
    "headless": table((2015, 1, 2), header=None, footer=TOTALS_ROW),
    "case": wrap_in_container(
        hidden(table((2015, 1, 2, 1200), header=("SEASON", "g", "Av", "yds")))
    ),
    "doubled": table(
        (2015, 1, 2, 3, 2016), header=("Season", "G", "G", "AV", "Season")
    ),
    "unclosed": (
        "<TABLE ID = receiving_and_rushing title='a > b' id=other><THEAD><TH>Season<TH colspan=2>G"
        "<TH>AV<TBODY><TR class=' thead '><TD>Season<TR><TH data-stat=year_id>2015"
        "<TD colspan=0 data-stat=g>4<TD colspan=x>5<TD>&#54;<TFOOT><TR><TD>1.5<TD>1,2<TD>012"
    ),
    "nested": '<div id="outer"><div>'
    + table(
        (
            2015,
            '<div id="in">' + table((1,), header=None, table_id="inner") + "</div>",
            3,
        )
    )
    + "</div></div>",
    "loose_rows": '<table id="receiving_and_rushing">'
    + row(2015, "<b>1</b><!-- c -->2&nbsp;"),
    "twice": table((2015, 1, 1)) + table((2015, 2, 2)) + hidden(table((2015, 3, 3))),
    "hidden_first": hidden(table((2015, 3, 3)))
    + table((2015, 1, 1), footer=TOTALS_ROW),
    "scripted": f"<SCRIPT a=b>{table((2015, 9, 9))}<!-- Recognition 9x Pro Bowl --></SCRIPT >"
    + hidden(f"<script>{table((2015, 8, 8))}</script>{table((2015, 1, 2))}"),
    "decoy": hidden(" receiving_and_rushing ")
    + wrap_in_container(
        hidden("") + hidden(table((2015, 1000), header=("Season", "Yds")))
    ),
    "yards": wrap_in_container(
        hidden(
            table((2015, "1,000"), (2015, 1e3), (2016, 999.9), header=("Season", "Yds"))
        )
    ),
    "years": hidden(
        table(
            (2015, 1, 2),
            ("Career", 1, 2),
            ("", 1, 2),
            header=BASIC_HEADERS,
            table_id="av",
        )
    )
    + hidden(
        table(header=("AV",), table_id="av")
        + table((2015, 9), header=BASIC_HEADERS, table_id="av")
    )
    + hidden(table(header=BASIC_HEADERS, table_id="games"))
    + hidden(table(table_id="value", footer=TOTALS_ROW) + ' id="stats" career'),
    "honours": hidden(
        "Recognition: 2019 pro bowl, 007x Pro Bowl, 3-X ALL-PRO 2x All-Pro, Opoy"
    )
    + table((2015, 1, 1)),
    "many_honours": hidden("Recognition 12345678901234567890x Pro Bowl " + "🏈" * 2000),
    "badges": meta("<b>4</b><i>x</i>Pro Bowl<br>Offensive Player of the Year"),
    "label_in_box": meta("<strong>Games</strong>: 12 ", after=" G after <b>x</b>"),
    "label_last": "<div>" + meta("<strong>G</strong>") + "</div> outside",
    "labels": meta(
        "<p>plain<p><strong></strong>x</p><p><b><strong> A V:</strong></b> A V: 1 :</p>"
        "<div><p><strong>G</strong></p></div><p><strong>Ga<i>mes</i></strong> 3<!-- c --></p> y "
        "<p>AVG: 7 AV:\n<b>8</b> Gé 5 G_ 6</p>"
    ),
    "open_box": '<div id=meta><p><strong>G</strong> 5</p>&nbsp;<div id="meta"><p>AV 6',
}


def make_fetch(
    number,
    player_id,
    html=None,
    *,
    status=200,
    attempt=1,
    crawl=0,
    after_s=0,
    error=None,
):
    return {
        "fetch_id": FIRST_ID + number,
        "crawl_id": FIRST_ID + crawl,
        "url": address(player_id),
        "attempt": attempt,
        "fetched_at": BASE_TIMESTAMP + timedelta(seconds=after_s),
        "status": status,
        "error": error,
        "html": html,
    }


VALID_PAGE = table((2015, 16, 7))
FETCHES = [make_fetch(number, *page) for number, page in enumerate(PAGES.items())] + [
    make_fetch(100, "retried", PAGES["headless"], crawl=1),
    make_fetch(101, "retried", status=429, attempt=2, crawl=1, after_s=240),
    make_fetch(102, "retried", VALID_PAGE, attempt=3, crawl=1, after_s=480.000001),
    make_fetch(103, "fourth", VALID_PAGE, attempt=4, crawl=1, after_s=481),
    make_fetch(104, "fourth", VALID_PAGE, attempt=0, crawl=1, after_s=481),
    make_fetch(105, "silent", VALID_PAGE, status=None),
    make_fetch(106, "loud", status=None, error=' peer said "no",\r\nthen \\ left\r'),
    make_fetch(107, "moved", VALID_PAGE, status=301),
    make_fetch(108, "gone", VALID_PAGE, status=400),
    make_fetch(109, "", VALID_PAGE),
    make_fetch(110, "🏈 late", VALID_PAGE, after_s=86400 * 35),
    make_fetch(111, "🏈 late", status=429),
]

NAMES = [
    None,
    ",",
    " , ",
    "Solo",
    "o'neal,d.j.",
    "de la Vega, Éric",
    "a,b,c",
    "\xa0Jo  van Dam\t",
    "Jo\xa0Dam",
    "Ñ Ø",
    "ス1ab,Cd",
]
TEXTS = [
    None,
    "",
    " N/A ",
    "n/a",
    "NaN",
    "-0.5",
    " 1e2 ",
    "1,234",
    "1e9",
    "72",
    ".5",
    '"\\\n',
]
PLAYER_IDS = [
    None,
    "never fetched",
    *PAGES,
    "retried",
    "fourth",
    "silent",
    "loud",
    "moved",
    "gone",
]
PLAYER_IDS += ["", "🏈 late", "tenths", " "]
STAT_COLUMNS = (
    "career_av games_played receptions receiving_yards receiving_tds rec_per_game yards_per_game "
    "td_per_game pro_bowls all_pros"
).split()


def pick(values, number):
    return values[number % len(values)]


def entry(number, player_id=None, **overrides):
    return {
        "entry_id": FIRST_ID + number,
        "league_id": LEAGUE_ID,
        "draft_year": 2012,
        "player": pick(NAMES, number),
        "player_id": player_id,
        "college": pick([None, "(none)", "", "Elm"], number),
        "pick": pick([None, -33, 0, 1, 1, 2**31 - 1, 11], number),
        "team": pick(["N/A", "Elm", None], number),
        **overrides,
    }


ROSTER = [entry(number, player_id) for number, player_id in enumerate(PLAYER_IDS)]
SAVED_CAREERS = [
    roster_entry | {"games_played": "5d", "note": ""} for roster_entry in ROSTER
] + [
    entry(
        100 + number,
        pick(PLAYER_IDS, number),
        draft_year=pick([2012, 2025, 2030], number),
        **{
            name: pick(TEXTS, number + offset)
            for offset, name in enumerate(STAT_COLUMNS)
        },
        awards=pick([None, "PBPB,AP-10,AP-2", "opoy", "OPoY-3"], number),
        successful=pick([True, False, None, True], number),
        note=pick(TEXTS, number),
    )
    for number in range(24)
]
BACKUP_CAREERS = [
    entry(90 + n, career_av=pick(TEXTS, n), note=pick(TEXTS, n + 1)) for n in range(20)
]
BACKUP_CAREERS += [entry(2, career_av="junk"), entry(3, career_av=" ")]

PROSPECTS = [
    {
        "entry_id": FIRST_ID + 100 + n,
        "age": pick([NAN, INFINITY, 22.0, -0.0], n),
        "college_games": 0,
    }
    for n in range(30)
]


def season(capture_number, row_idx, player_id, season_label, after_s=0, **overrides):
    return {
        "capture_id": FIRST_ID + capture_number,
        "row_idx": row_idx,
        "player_id": player_id,
        "captured_at": BASE_TIMESTAMP + timedelta(seconds=after_s),
        "season": season_label,
        **overrides,
    }


SEASON_ROWS = [
    season(1, 0, "pieces", "2015", av="45", g="16", rec_yds="1000", awards="PB,PB"),
    season(1, 1, "pieces", "2016", 60, av="-10"),
    season(1, 2, "pieces", "2019", 60, av="10.5", rec_yds="999.9"),
    season(1, 2, "pieces", "2019", 60, av="10.5", rec_yds="999.9"),
    season(1, 3, "pieces", "2019", 60, av="99", rec_yds="2000", awards="OPoY"),
    season(1, 4, "pieces", "\xa0CAREER", 60, av="1"),
    season(2, 0, "pieces", "2015", 30, av="45.0", rec="1"),
    season(2, 1, "pieces", "0000", 30),
    season(3, 0, "no seasons", "2015"),
    season(4, -1, "no seasons", "Career", av="3", awards="PB"),
    season(4, 7, "no seasons", "2015\n", g="4"),
    *[
        season(5, n, "tenths", str(2010 + n), av="0.1", g="20", rec=str(n))
        for n in range(10)
    ],
]


def update(number, player_id, stats, after_s=0, rate_limited=False):
    return {
        "update_id": FIRST_ID + number,
        "player_id": player_id,
        "scraped_at": BASE_TIMESTAMP + timedelta(seconds=after_s),
        "rate_limited": rate_limited,
        "stats": stats
        and [pair and dict(zip(("stat", "val"), pair)) for pair in stats],
    }


STAT_UPDATES = [
    update(
        1,
        "tenths",
        [("career_av", "1"), None, (None, "2"), ("career_av", "3"), ("x", "y")],
    ),
    update(2, "tenths", [("note", " kept "), ("games_played", None), ("opoy", "True")]),
    update(3, "tenths", [("career_av", "9")], after_s=5, rate_limited=True),
    update(4, "huge", None),
    update(4, "huge", None),
    update(5, "huge", [("note", "older")], after_s=-5),
]

FANTASY_SEASONS = [
    {
        "record_id": FIRST_ID + 100 * year + number,
        "league_id": LEAGUE_ID,
        "season": year,
        "player_id": player_id,
        "pos": "WR",
        "points": pick(
            [180.0, 180.0, 180.0, 0.0, -0.0, NAN, INFINITY], number * (year - 2015)
        ),
    }
    for year in (2015, 2016)
    for number, player_id in enumerate(PLAYER_IDS)
]

CSV_FILES = [
    [
        '\ufeffNOTE,"Year",note',
        '"a ""b"", c",2010.0,x',
        'a"b,1e3,',
        '"a"b,1,2',
        '"a,1,2',
        ",,",
    ],
    ['"Year,Pick', "2010,1", '"Year,Pick', " "],
    [None, "2010,1"],
    ["", "x", "x", "x,y", ""],
    [
        "Note,OPOY",
        "\ufeffNote,OPOY",
        '"' + 'x"",' * 50_000 + '",True',
        ' "x",true',
        '"",False',
    ],
    ["Year"],
]
CSV_LINES = [
    {
        "file_id": FIRST_ID + number,
        "line_no": line_no,
        "file_name": "odd.csv",
        "line": line,
    }
    for number, lines in enumerate(CSV_FILES)
    for line_no, line in enumerate(lines, 1)
    if line is not None
]

RECEIVER_CELLS = (
    "<td data-stat=pos> WR</td><td data-stat=player data-append-csv=tenths>A&amp;B</td>"
)
DRAFT_PAGE = (
    f'<table id="drafts"><tr class="thead">{RECEIVER_CELLS}<tr class="thead x">{RECEIVER_CELLS}<tr>{RECEIVER_CELLS}'
    f"<tr>{RECEIVER_CELLS}<tr><th data-stat=pos>WR<th data-stat=draft_pick>1,001"
    '<tr><td data-stat=pos>WR<td data-stat=player data-append-csv=""><td data-stat=draft_pick>7.0'
)


def make_listing(number, year, html, status=200, league=LEAGUE_ID):
    return {
        "listing_id": FIRST_ID + number,
        "league_id": league,
        "draft_year": year,
        "url": "",
        "fetched_at": BASE_TIMESTAMP,
        "status": status,
        "html": html,
    }


LISTINGS = [
    make_listing(1, 2013, DRAFT_PAGE),
    make_listing(2, 2014, hidden(DRAFT_PAGE)),
    make_listing(3, 2015, DRAFT_PAGE),
    make_listing(4, 2015, DRAFT_PAGE, status=None),
    make_listing(5, 2016, None),
    make_listing(6, 1999, DRAFT_PAGE, league=LEAGUE_ID + 1),
]

SCORE_TERMS = [
    {"term_id": FIRST_ID, "scorecard": "", "metric": "Career_AV", "weight": 1.0},
    {
        "term_id": FIRST_ID + 1,
        "scorecard": "it's",
        "metric": "pro_bowls",
        "weight": 2.0,
        "cap": NAN,
    },
    {
        "term_id": FIRST_ID + 2,
        "scorecard": "it's",
        "metric": "all_pros",
        "weight": 1.0,
        "cap": -1.0,
    },
    {"term_id": FIRST_ID + 3, "scorecard": "it's", "metric": "pick", "weight": 1.0},
]

EDGE_CASE_ROWS = {
    "player_fetches": FETCHES,
    "draft_pages": LISTINGS,
    "roster": ROSTER,
    "saved_careers": SAVED_CAREERS,
    "backup_careers": BACKUP_CAREERS,
    "season_rows": SEASON_ROWS,
    "stat_updates": STAT_UPDATES,
    "fantasy_seasons": FANTASY_SEASONS,
    "prospects": PROSPECTS,
    "csv_lines": CSV_LINES,
    "score_terms": SCORE_TERMS,
}
