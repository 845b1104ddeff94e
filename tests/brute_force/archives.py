"""Reference implementations of the CSV archive jobs, using ``csv.reader`` in strict mode."""

import csv
from collections import Counter, defaultdict

from tests.brute_force.values import is_missing, number, to_float, to_int, trim


def as_text(field):
    return None if is_missing(field) else field


def as_int(field):
    return to_int(number(field))


AS_FLAG = {"True": True, "False": False}.get
FIELD_PARSERS = {
    "year": as_int,
    "player": as_text,
    "player_id": as_text,
    "college": as_text,
    "pick": as_int,
    "team": as_text,
    "career_av": as_int,
    "games_played": as_int,
    "pro_bowls": as_int,
    "all_pros": as_int,
    "rec/game": lambda field: to_float(number(field)),
    "opoy": AS_FLAG,
    "successful": AS_FLAG,
    "note": as_text,
}


def split(line):
    csv.field_size_limit(2**31 - 1)
    try:
        return next(csv.reader([line], strict=True)) or [""]
    except csv.Error:
        return None


def files(tables):
    """Yield each file's id, header and remaining lines as ``(line_no, line, status)`` tuples."""
    lines_by_file = defaultdict(dict)
    for row in tables.rows("csv_lines"):
        lines_by_file[row["file_id"]][row["line_no"]] = row["line"].removeprefix(
            "\ufeff"
        )
    for file_id, lines in lines_by_file.items():
        header = split(lines[1]) if 1 in lines else None
        classified_lines = []
        for line_no, line in lines.items():
            status = (
                "good"
                if header and len(split(line) or []) == len(header)
                else "malformed"
            )
            status = (
                "blank"
                if not trim(line)
                else "header" if line == lines.get(1) else status
            )
            if line_no > 1:
                classified_lines.append((line_no, line, status))
        yield file_id, header, classified_lines


def csv_archive_load(tables):
    for file_id, header, lines in files(tables):
        for line_no, line, status in lines:
            if status == "good":
                fields = dict(zip(map(str.lower, header[::-1]), split(line)[::-1]))
                yield file_id, line_no, *(
                    parser(fields.get(name)) for name, parser in FIELD_PARSERS.items()
                )


def csv_file_audit(tables):
    for file_id, header, lines in files(tables):
        counts = Counter(status for _, _, status in lines)
        duplicate_count = counts["good"] - len(
            {line for _, line, status in lines if status == "good"}
        )
        status_counts = (
            counts[status] for status in ("blank", "header", "malformed", "good")
        )
        yield file_id, header, *status_counts, duplicate_count


def value_type(values):
    numbers = list(map(number, values))
    if None not in numbers:
        return (
            "empty"
            if not values
            else "double" if any(n % 1 for n in numbers) else "integer"
        )
    return "boolean" if set(values) <= {"True", "False"} else "text"


def csv_first_look(tables):
    for file_id, header, lines in files(tables):
        rows = [split(line) for _, line, status in sorted(lines) if status == "good"]
        for position, name in enumerate(header or ()):
            values = [as_text(row[position]) for row in rows]
            inferred_type = value_type([value for value in values if value is not None])
            yield file_id, position, name, len(values), values.count(
                None
            ), inferred_type, values[:5]
